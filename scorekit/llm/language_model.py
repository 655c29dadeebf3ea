"""A context-mixing language model, trained on a whole corpus, that scores texts in bits per byte.

Spark counts every event (see :mod:`scorekit.llm.mixing`) in the corpus and partitions the counts into
as many shards as needed. The shard key is the last three context bytes, so a task can build all
long-context predictors from a single shard. One mixer is trained online per shard, and their
parameters are averaged.

Coding costs for the most frequent events are broadcast. The remaining events are shuffled to their
shards, and both paths give identical costs. Scoring never updates the model, so each text's score is
independent of the other texts being scored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from math import ceil, log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorekit.llm import ragged, tasks
from scorekit.llm.lookups import query_shards
from scorekit.llm.mixing import (
    CONTEXT_BYTES,
    LONG_CONTEXTS,
    SHORT_CONTEXTS,
    Counters,
    Mixer,
    Opinions,
    iter_event_batches,
    hashed,
)
from scorekit.llm.rows import pack_row, unpack_row
from scorekit.llm.tasks import (
    Columns,
    BroadcastModel,
    apply_text_udf,
    release_memory,
    scan_texts,
)
from scorekit.llm.texts import Texts, hash_uint64
from scorekit.runtime.workspace import ScratchTable, checkpoint

_BATCHES_PER_COUNT = 8
_EVENTS_PER_BATCH = 2048
_LOOKUPS_PER_BATCH = 1 << 17

# Costs are fixed-point integers (ticks), so their sum does not depend on aggregation order.
_TICKS_PER_BIT = 1 << 28

_PARTIAL_SCORE_COLUMN = "context_mixing_reading"


@dataclass(frozen=True)
class MixingSettings:
    """Sharding, training and lookup settings for the context-mixing model.

    Each shard holds about ``shard_events`` distinct events and trains its mixer for ``learning_steps`` steps.
    Costs are broadcast for at most ``common_events`` events, and each task looks up about ``task_lookups``
    of the rest. Neither ``common_events`` nor ``task_lookups`` affects scores.
    """

    shard_events: int = 100_000
    learning_steps: int = 500
    learning_rate: float = 0.05
    common_events: int = 1 << 20
    task_lookups: int = 1 << 20


@dataclass(frozen=True)
class ContextMixingModel:
    """A fitted context-mixing model.

    ``events`` holds the count ``n`` and ``shard`` of each ``event`` and stays distributed in Spark.
    """

    events: DataFrame
    n_shards: int
    short_counters: Counters
    mixer: Mixer
    settings: MixingSettings

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: MixingSettings = MixingSettings()
    ) -> "ContextMixingModel":
        """Train on the full text of every row with an id. If there are none, each byte costs 8 bits."""
        partial_counts = scan_texts(docs, _count_events, "event long, n long")
        events = ScratchTable(
            partial_counts.groupBy("event").agg(F.sum("n").alias("n"))
        ).rows
        n_shards = ceil(events.count() / settings.shard_events) or 1
        events, short_counters = events.withColumn(
            "shard", _event_shard_id(n_shards)
        ), _count_short_contexts(events)
        return cls(
            events,
            n_shards,
            short_counters,
            _train_mixer(events, n_shards, short_counters, settings),
            settings,
        )

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the text's log10 probability) and ``bits_per_byte`` to each row.

        ASCII case and whitespace are normalised. Null and empty texts cost only the end-of-text marker,
        and duplicate rows get the same score. All columns are shuffled once; to avoid shuffling the text
        column, drop it between :meth:`read` and :meth:`score`.
        """
        return self.score(self.read(docs))

    def read(self, docs: DataFrame) -> DataFrame:
        """Add a partial score column holding everything :meth:`score` needs from the text, without a shuffle."""
        broadcast = BroadcastModel(docs.sparkSession, self._common_costs())
        schema = "n_bytes long, ticks long, rare array<long>"
        return docs.withColumn(
            _PARTIAL_SCORE_COLUMN,
            apply_text_udf(
                lambda texts: _score_common_events(texts, *broadcast.value), schema
            ),
        )

    def score(self, partial_scores: DataFrame) -> DataFrame:
        """Replace the partial score column added by :meth:`read` with ``score`` and ``bits_per_byte``."""
        # Materialize the generated row ids before using them as a join key.
        df = checkpoint(
            pack_row(partial_scores, row_no=F.monotonically_increasing_id())
        )
        partial_score = F.col("row")[_PARTIAL_SCORE_COLUMN]
        rare_costs = self._rare_costs(
            df.select("row_no", F.explode(partial_score["rare"]).alias("event"))
        )
        df = df.withColumn(
            "row", F.col("row").dropFields(f"{_PARTIAL_SCORE_COLUMN}.rare")
        ).join(rare_costs, "row_no", "left")
        bits = (partial_score["ticks"] + F.coalesce("ticks", F.lit(0))) / _TICKS_PER_BIT
        return unpack_row(
            df, score=-bits * log10(2), bits_per_byte=bits / partial_score["n_bytes"]
        ).drop(_PARTIAL_SCORE_COLUMN)

    def _common_costs(self) -> tuple[pd.Index, np.ndarray]:
        """Collect the hashes and costs of each shard's most frequent events, up to ``common_events`` in total."""
        limit_per_shard = self.settings.common_events // self.n_shards
        broadcast = BroadcastModel(
            self.events.sparkSession, (self.short_counters, self.mixer)
        )

        def score_top_events(shard: pa.Table) -> pa.Table:
            top_events = shard.sort_by([("n", "descending")])[:limit_per_shard]
            ticks = _compute_event_costs(
                top_events["event"].to_numpy(), shard, *broadcast.value
            )
            return top_events.select(["event", "n"]).append_column(
                "ticks", pa.array(ticks)
            )

        shards = self.events.repartition(self.n_shards, "shard").groupBy("shard")
        costs = shards.applyInArrow(
            score_top_events, "event long, n long, ticks long"
        ).toArrow()
        broadcast.release()
        # Insert frequent events first so they need only one hash probe and their costs are adjacent in memory.
        costs = costs.sort_by([("n", "descending")])
        return pd.Index(hashed(costs["event"].to_numpy())), costs["ticks"].to_numpy()

    def _rare_costs(self, queries: DataFrame) -> DataFrame:
        """Score each event against its shard and sum the costs by ``row_no``."""
        broadcast = BroadcastModel(
            queries.sparkSession, (self.short_counters, self.mixer)
        )

        def score_lookups(shard: pa.Table, lookups: pa.Table) -> pa.Table:
            codes, events = pd.factorize(lookups["event"].to_numpy())
            costs = pa.table(
                {
                    "row_no": lookups["row_no"],
                    "ticks": _compute_event_costs(events, shard, *broadcast.value)[
                        codes
                    ],
                }
            )
            totals = costs.group_by("row_no", use_threads=False).aggregate(
                [("ticks", "sum")]
            )
            return totals.rename_columns({"ticks_sum": "ticks"})

        queries = queries.withColumn("shard", _event_shard_id(self.n_shards))
        schema = "row_no long, ticks long"
        costs = query_shards(
            self.events,
            queries,
            "shard",
            score_lookups,
            schema,
            self.settings.task_lookups,
            ["row_no", "event"],
        )
        return costs.groupBy("row_no").agg(F.sum("ticks").alias("ticks"))


def _event_shard_id(n_shards: int) -> Column:
    """Compute the shard id of an ``event`` by hashing the suffix shared by all of its long contexts."""
    n_bytes = LONG_CONTEXTS[0]
    suffix = F.shiftright("event", 8 * (CONTEXT_BYTES - n_bytes)).bitwiseAND(
        256**n_bytes - 1
    )
    return F.pmod(F.xxhash64(suffix), F.lit(n_shards))


def _build_counters(shard: pa.Table, short_counters: Counters) -> list[Counters]:
    return [
        short_counters,
        Counters.of(shard["event"].to_numpy(), shard["n"].to_numpy(), LONG_CONTEXTS),
    ]


def _compute_event_costs(
    events: np.ndarray, shard: pa.Table, short_counters: Counters, mixer: Mixer
) -> np.ndarray:
    """Compute the coding cost, in ticks, of each event's target byte from the shard's counts."""
    counters = _build_counters(shard, short_counters)
    batches = np.array_split(events, len(events) // _EVENTS_PER_BATCH + 1)
    bits = np.concatenate(
        [mixer.cost(Opinions.about(batch, counters)) for batch in batches]
    )
    release_memory()
    return np.rint(bits * _TICKS_PER_BIT).astype(np.int64)


def _score_common_events(
    texts: Texts, common_events: pd.Index, common_costs: np.ndarray
) -> Columns:
    """Return each text's event count, the total cost of its common events, and a list of its rare events."""
    (n_bytes, ticks, n_rare), rare_events = np.zeros((3, len(texts)), np.int64), [
        np.zeros(0, np.int64)
    ]
    for events, offsets in iter_event_batches(texts, _LOOKUPS_PER_BATCH):
        indices = common_events.get_indexer(hashed(events))
        missing = np.flatnonzero(indices < 0)
        rare_offsets = np.searchsorted(missing, offsets)
        ticks += ragged.sums(
            common_costs[indices[indices >= 0]], offsets - rare_offsets
        )
        n_bytes += np.diff(offsets)
        n_rare += np.diff(rare_offsets)
        rare_events.append(events[missing])
    return {
        "n_bytes": n_bytes,
        "ticks": ticks,
        "rare": ragged.to_lists(
            np.hstack(rare_events), ragged.lengths_to_offsets(n_rare)
        ),
    }


def _count_events(batches: Iterator[tuple[np.ndarray, Texts]]) -> Iterator[Columns]:
    event_batches = (
        events
        for _, texts in batches
        for events, _ in iter_event_batches(
            texts, tasks.BATCH_BYTES + _LOOKUPS_PER_BATCH
        )
    )
    for group in batched(
        (np.unique(events, return_counts=True) for events in event_batches),
        _BATCHES_PER_COUNT,
    ):
        events, counts = map(np.concatenate, zip(*group))
        order = np.argsort(events, kind="stable")
        starts = np.flatnonzero(ragged.run_starts(events[order]))
        yield {
            "event": events[order[starts]],
            "n": np.add.reduceat(counts[order], starts),
        }


def _count_short_contexts(events: DataFrame) -> Counters:
    """Build the short-context counters shared by all shards: at most 255 per context, regardless of corpus size."""

    def count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counters = Counters.of(
                batch["event"].to_numpy(), batch["n"].to_numpy(), SHORT_CONTEXTS
            )
            zeros, ones = counters.counts[:-1].T
            yield pa.record_batch(
                {"context": counters.contexts.to_numpy(), "zeros": zeros, "ones": ones}
            )

    event_suffix = (
        F.col("event")
        .bitwiseAND(-(256 ** (CONTEXT_BYTES - SHORT_CONTEXTS[-1])))
        .alias("event")
    )
    suffix_counts = events.groupBy(event_suffix).agg(F.sum("n").alias("n"))
    bit_counts = (
        suffix_counts.mapInArrow(count_bits, "context long, zeros long, ones long")
        .groupBy("context")
        .sum("zeros", "ones")
    )
    contexts, *counts = (
        column.to_numpy() for column in bit_counts.toArrow().sort_by("context").columns
    )
    return Counters(SHORT_CONTEXTS, contexts, np.column_stack(counts))


def _train_mixer(
    events: DataFrame, n_shards: int, short_counters: Counters, settings: MixingSettings
) -> Mixer:
    """Train one mixer per shard and average their parameters, weighted by each shard's training byte count."""
    broadcast = BroadcastModel(events.sparkSession, short_counters)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("event")
        counts = shard["n"].to_numpy()
        counters = _build_counters(shard, broadcast.value)
        mixer = Mixer()
        event_batches = _iter_training_batches(
            shard["event"].to_numpy(), counts, settings.learning_steps
        )
        batches = (
            (Opinions.about(batch, counters, counted=True), sample_weights)
            for batch, sample_weights in event_batches
        )
        mixer.learn(batches, settings.learning_rate)
        release_memory()
        params = np.concatenate([mixer.weights.ravel(), mixer.corrections]).astype(
            float
        )
        return pa.table(
            {
                "place": np.arange(len(params)),
                "value": params,
                "n": np.full(len(params), counts.sum()),
            }
        )

    shards = events.repartition(n_shards, "shard").groupBy("shard")
    shard_params = shards.applyInArrow(
        train_shard, "place long, value double, n long"
    ).groupBy("place")
    mean_params = (
        shard_params.agg(F.expr("CAST(sum(value * n) / sum(n) AS FLOAT) AS value"))
        .toArrow()
        .sort_by("place")
    )
    broadcast.release()
    default_mixer = Mixer()
    if not len(mean_params):
        return default_mixer
    weights, corrections = np.split(
        mean_params["value"].to_numpy(), [default_mixer.weights.size]
    )
    return Mixer(weights.reshape(default_mixer.weights.shape), corrections)


def _iter_training_batches(
    events: np.ndarray, counts: np.ndarray, n_steps: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield shuffled batches of events and their sample weights.

    Frequent events are replicated across steps so that no sample represents more than the mean count.
    """
    n_copies = np.ceil(counts / counts.mean()).astype(np.int64)
    sample_weights = (counts / n_copies / counts.mean()).astype(np.float32)
    indices = np.repeat(np.arange(len(events)), n_copies)
    indices = indices[np.argsort(hash_uint64(np.arange(len(indices), dtype=np.uint64)))]
    for batch_indices in np.array_split(indices, min(n_steps, len(indices))):
        yield events[batch_indices], sample_weights[batch_indices]
