"""Size-bounded stratified sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.llm.tasks import to_valid_utf8
from scorekit.llm.texts import Texts
from scorekit.runtime.workspace import broadcast_if_small

# Oversample by this factor, since some candidate rows will be duplicates or have null text.
_OVERSAMPLING_FACTOR = 4

# Texts larger than this fraction of the byte budget are included last, and only if they still fit.
_FAIR_SHARE = 1 / 32


@dataclass(frozen=True)
class LabelledSample:
    """Untruncated texts in random order, with their labels and each label's row count in the source table."""

    texts: Texts
    labels: np.ndarray
    label_rows: np.ndarray

    @classmethod
    def draw(
        cls,
        docs: DataFrame,
        label_column: str,
        max_rows: int,
        max_bytes: int,
        seed: int,
    ) -> "LabelledSample":
        """Sample at most ``max_rows`` rows and ``max_bytes`` of text, balancing labels as far as the data allows.

        Sampling is hash-based, so the result does not depend on how the table is partitioned. Rows
        with a null label or text are dropped, and identical rows are deduplicated.
        """
        labelled = docs.select(
            "doc_id", to_valid_utf8().alias("text"), F.col(label_column).alias("label")
        )
        labelled = labelled.where("label IS NOT NULL")
        label_counts = broadcast_if_small(
            labelled.groupBy("label").agg(F.count("*").alias("label_rows"))
        )
        min_label_count = label_counts.agg(F.min("label_rows")).first()[0] or 1
        # An id-only prefilter is pushed down to the scans, so few texts pass through any joins upstream of ``docs``.
        uniform_hash = F.when(F.col("doc_id").isNull(), 0).otherwise(
            F.xxhash64("doc_id", F.lit(seed)) / 2.0**64 + 0.5
        )
        prefiltered = labelled.where(
            (uniform_hash <= _OVERSAMPLING_FACTOR * max_rows / min_label_count)
            & F.col("text").isNotNull()
        )
        prefiltered = prefiltered.withColumn(
            "digest", F.xxhash64("doc_id", "text", "label")
        )
        candidates = (
            prefiltered.join(label_counts, "label")
            .select(
                "digest",
                "label_rows",
                F.octet_length("text").alias("size"),
                uniform_hash.alias("chance"),
            )
            .withColumn("place_in_label", F.col("chance") * F.col("label_rows"))
            .where(
                (F.col("size") <= max_bytes)
                & (F.col("place_in_label") <= _OVERSAMPLING_FACTOR * max_rows)
            )
            .distinct()
            .orderBy(
                F.col("size") > _FAIR_SHARE * max_bytes, "place_in_label", "digest"
            )
            .limit(max_rows)
            .toArrow()
        )
        selected = candidates.filter(
            np.cumsum(candidates["size"].to_numpy()) <= max_bytes
        )
        selected_digests = docs.sparkSession.createDataFrame(
            selected.select(["digest", "label_rows"])
        )
        sample = (
            prefiltered.join(F.broadcast(selected_digests), "digest")
            .distinct()
            .toArrow()
            .sort_by("digest")
        )
        sample = sample.take(np.random.default_rng(seed).permutation(len(sample)))
        return cls(
            Texts.of(sample["text"]),
            sample["label"].to_numpy(),
            sample["label_rows"].to_numpy(),
        )
