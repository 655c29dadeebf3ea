"""A unigram model with add-one (Laplace) smoothing, used as the baseline for language model scores."""

from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.llm import ragged
from scorekit.llm.rows import pack_row, unpack_row
from scorekit.llm.tasks import Columns, BroadcastModel, map_texts, apply_text_udf
from scorekit.llm.texts import Texts
from scorekit.runtime.workspace import checkpoint

# The end-of-text token is a space, so it cannot collide with a word.
_END_TOKEN = " "
_MAX_COMMON_WORD_LENGTH = 32


@dataclass(frozen=True)
class UnigramModel:
    """Exact token counts. Tokens are words with ASCII letters lowercased, plus one end token per text."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(cls, docs: DataFrame) -> "UnigramModel":
        """Count the tokens of all rows with a non-null id. A null text contributes only its end token."""
        partial_counts_df = map_texts(docs, _count_tokens, "word string, n long")
        counts_df = checkpoint(
            partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))
        )
        return cls(
            counts_df, *counts_df.selectExpr("coalesce(sum(n), 0)", "count(*)").first()
        )

    def score(self, docs: DataFrame, common_words: int = 1 << 20) -> DataFrame:
        """Add ``n_tokens``, ``n_known`` and the log10 ``base_score`` to every row, and drop ``text``.

        Short words with a relative frequency of at least ``1 / common_words`` are broadcast, as there can be
        at most ``common_words`` of them. Only the remaining words need a shuffle join to get their counts.
        """
        is_short = F.octet_length("word") <= _MAX_COMMON_WORD_LENGTH
        is_common = is_short & (F.col("n") >= self.n_tokens / common_words) | (
            F.col("word") == _END_TOKEN
        )
        common = BroadcastModel(
            docs.sparkSession, self.counts.where(is_common).toArrow().combine_chunks()
        )
        schema = "n_tokens long, n_known long, logs double, rare array<string>"
        scored_df = pack_row(
            docs,
            own=apply_text_udf(
                lambda texts: _score_common_tokens(texts, common.value), schema
            ),
        )
        # The generated row ids are non-deterministic, so checkpoint them before using them as a join key.
        new_columns = {
            "row": F.col("row").dropFields("text"),
            "row_no": F.monotonically_increasing_id(),
        }
        scored_df = checkpoint(scored_df.withColumns(new_columns))
        rare_scores_df = (
            scored_df.select("row_no", F.explode("own.rare").alias("word"))
            .join(self.counts.where(~is_common), "word")
            .groupBy("row_no")
            .agg(
                F.count("*").alias("n_known"),
                F.sum(F.log10(F.col("n") + 1)).alias("logs"),
            )
        )
        log_denominator = log10(self.n_tokens + self.n_distinct + 1)
        return unpack_row(
            scored_df.withColumn("own", F.col("own").dropFields("rare")).join(
                rare_scores_df, "row_no", "left"
            ),
            n_tokens=F.col("own.n_tokens"),
            n_known=F.expr("own.n_known + coalesce(n_known, 0)"),
            base_score=F.expr("own.logs + coalesce(logs, 0)")
            - F.col("own.n_tokens") * log_denominator,
        )


def _count_tokens(_: np.ndarray, texts: Texts) -> Columns:
    vocabulary, word_ids = texts.words().distinct()
    return {
        "word": pa.concat_arrays(
            [vocabulary.cast(pa.string()), pa.array([_END_TOKEN])]
        ),
        "n": np.append(np.bincount(word_ids), len(texts)),
    }


def _score_common_tokens(texts: Texts, common_counts: pa.Table) -> Columns:
    """Return each text's totals over its common tokens, and a list of its remaining (rare) words."""
    words = texts.words()
    vocabulary, word_ids = words.distinct()
    tokens = pa.concat_arrays([vocabulary.cast(pa.string()), pa.array([_END_TOKEN])])
    counts = (
        common_counts["n"]
        .take(pc.index_in(tokens, common_counts["word"]))
        .fill_null(0)
        .to_numpy()
    )
    is_rare = (counts == 0)[word_ids]
    rare_offsets = ragged.lengths_to_offsets(is_rare)[words.offsets]
    log_counts = np.log10(counts + 1)
    return {
        "n_tokens": words.counts + 1,
        "n_known": words.counts - np.diff(rare_offsets) + (counts[-1] > 0),
        "logs": ragged.sums(log_counts[word_ids], words.offsets) + log_counts[-1],
        "rare": ragged.to_lists(tokens.take(word_ids[is_rare]), rare_offsets),
    }
