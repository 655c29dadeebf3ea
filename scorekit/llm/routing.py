"""Partition documents into size-bounded shards that co-locate lexical neighbours.

Documents are bucketed by their highest-weighted terms, and each is linked to its best-scoring neighbour
in those buckets. Documents are then sorted by connected component and split into shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorekit.llm import bm25, ragged
from scorekit.llm.components import connected_components
from scorekit.llm.exchange import BUNDLE_SCHEMA, Exchange, coalesce_batches
from scorekit.llm.tasks import Columns, BroadcastModel
from scorekit.llm.terms import CorpusTerms, Postings, look_up
from scorekit.runtime.matrices import iter_batch_arrays
from scorekit.runtime.workspace import Checkpoint, ScratchTable, checkpoint

# Terms with more postings than this are salted across buckets, so no term overloads a task.
_POSTINGS_PER_PARTITION = 4096

# Scores are summed as fixed-point integers, so totals do not depend on row order.
_SCORE_SCALE = 1 << 16

_CANDIDATE_DTYPE = np.dtype(
    [("key", "<i8"), ("term", "<i8"), ("saturation", "<f4"), ("frequency", "<i8")]
)
_POSTING_DTYPE = np.dtype(
    [("meeting", "<i8"), ("key", "<i8"), ("saturation", "<f4"), ("rarity", "<f4")]
)
_HIT_DTYPE = np.dtype([("key", "<i8"), ("partner", "<i8"), ("score", "<i4")])


def route_to_shards(
    terms: CorpusTerms, query_terms: int, shard_bytes: int, overhead: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``copies`` of each ``key`` per ``shard``, and each shard's rare terms with their ``frequency``.

    Rows with the same key must have the same text; ``is_repeated`` flags keys with multiple rows. Each row
    counts as its text size plus ``overhead`` bytes towards the shard size.
    """
    search = _NeighbourSearch(
        terms.common, terms.n_documents, terms.mean_length, query_terms
    )
    uncommon_postings = search.unlisted_terms(terms.postings)
    rare_postings = (
        None
        if terms.rare.isEmpty()
        else ScratchTable(uncommon_postings.join(terms.rare, "term"))
    )
    neighbours = Checkpoint(
        search.partners(terms.postings, rare_postings and rare_postings.rows)
    )

    sizes = terms.sizes.groupBy("key").agg(
        (F.max("n_bytes") + overhead).alias("size"), F.count("*").alias("copies")
    )
    roots = connected_components(neighbours.rows).withColumnRenamed("node", "key")
    joined = sizes.join(neighbours.rows, "key", "left").join(roots, "key", "left")
    grouped = Checkpoint(joined.withColumn("root", F.coalesce("root", "key")))
    routes = _split_into_shards(grouped.rows, ["root", "partner", "key"], shard_bytes)
    neighbours.drop()
    grouped.drop()
    if rare_postings is None:
        return routes, routes.sparkSession.range(0).selectExpr(
            "id AS shard", "id AS term", "id AS frequency"
        )
    doc_freqs = checkpoint(
        rare_postings.rows.join(routes, "key")
        .select("shard", "term", "frequency")
        .distinct()
    )
    rare_postings.drop()
    return routes, doc_freqs


@dataclass(frozen=True)
class _NeighbourSearch:
    common: BroadcastModel[pa.Table]
    n_documents: int
    mean_length: float
    query_terms: int

    def unlisted_terms(self, postings: DataFrame) -> DataFrame:
        """Return ``key``, ``term`` and ``saturation`` for postings whose term is not in the common-term table."""

        def select_uncommon(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for candidates in self._candidates(batches, listed=False):
                yield pa.record_batch(
                    {
                        name: candidates[name].copy()
                        for name in _CANDIDATE_DTYPE.names[:-1]
                    }
                )

        return postings.mapInArrow(
            select_uncommon, "key long, term long, saturation float"
        ).distinct()

    def partners(
        self, postings: DataFrame, rare_postings: DataFrame | None
    ) -> DataFrame:
        """Find the ``partner`` of each ``key``: among the best matches for its top terms, the highest total scorer."""
        n_selected = self.n_documents * self.query_terms
        posting_exchange = Exchange(_POSTING_DTYPE, n_selected)
        hits = Exchange(_HIT_DTYPE, n_selected)

        def bucket_by_term(candidates: np.ndarray) -> pa.RecordBatch:
            keys, terms, saturation, doc_freqs = (
                candidates[name] for name in _CANDIDATE_DTYPE.names
            )
            buckets = terms + keys % -(-doc_freqs // _POSTINGS_PER_PARTITION)
            idf = bm25.inverse_document_frequency(doc_freqs, self.n_documents)
            return posting_exchange.bundles(
                posting_exchange.records(buckets, keys, saturation, idf)
            )

        if rare_postings is None:
            bucketed = postings.mapInArrow(
                lambda batches: map(
                    bucket_by_term, coalesce_batches(self._candidates(batches))
                ),
                BUNDLE_SCHEMA,
            )
        else:
            # Shuffle by key first, so each document's rare and common terms are ranked together.
            by_key = Exchange(_CANDIDATE_DTYPE, n_selected + rare_postings.count())
            common_bundles = postings.mapInArrow(
                lambda batches: map(
                    by_key.bundles, coalesce_batches(self._candidates(batches))
                ),
                BUNDLE_SCHEMA,
            )
            rare_bundles = rare_postings.select(*_CANDIDATE_DTYPE.names).mapInArrow(
                lambda batches: map(
                    by_key.bundles,
                    coalesce_batches(
                        starmap(by_key.records, iter_batch_arrays(batches))
                    ),
                ),
                BUNDLE_SCHEMA,
            )
            bucketed = by_key.reduce(
                common_bundles.union(rare_bundles),
                lambda records: bucket_by_term(self._weightiest(records)),
                BUNDLE_SCHEMA,
            )
        term_hits = posting_exchange.reduce(
            bucketed,
            lambda records: hits.bundles(
                hits.records(*_find_best_term_neighbours(records))
            ),
            BUNDLE_SCHEMA,
        )
        return hits.reduce(term_hits, _select_best_neighbours, "key long, partner long")

    def _candidates(
        self, batches: Iterator[pa.RecordBatch], listed: bool = True
    ) -> Iterator[np.ndarray]:
        """Yield each document's top common terms if ``listed``, otherwise all its uncommon terms.

        Keys already seen in the current or previous batch are skipped.
        """
        previous_keys = np.zeros(0, np.int64)
        for block in starmap(Postings, iter_batch_arrays(batches)):
            is_new_key = np.zeros(len(block.keys), bool)
            is_new_key[np.unique(block.keys, return_index=True)[1]] = True
            is_new_key = is_new_key & ~np.isin(block.keys, previous_keys)
            previous_keys = block.keys

            rows = ragged.segment_ids(block.offsets)
            doc_freqs = look_up(block.terms, self.common.value)
            saturation = bm25.tf_saturation(
                block.repeats, block.lengths[rows], self.mean_length
            ).astype(np.float32)
            idf = np.where(
                doc_freqs > 0,
                bm25.inverse_document_frequency(doc_freqs, self.n_documents),
                0,
            )
            neg_scores = (-idf).take(block.places) * saturation
            selected = np.flatnonzero(
                is_new_key[rows]
                & (
                    self._lowest(neg_scores, block.offsets)
                    if listed
                    else neg_scores == 0
                )
            )
            term_indices = block.places[selected]
            fields = (
                block.keys[rows[selected]],
                block.terms[term_indices],
                saturation[selected],
                doc_freqs[term_indices],
            )
            yield Exchange(_CANDIDATE_DTYPE, len(selected)).records(*fields)

    def _lowest(self, neg_scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Flag the ``query_terms`` lowest negative values of each text, breaking ties by first occurrence."""
        kth = self.query_terms - 1
        counts = np.diff(offsets)
        cutoffs = np.zeros(len(counts))
        for row in np.flatnonzero(counts > kth).tolist():
            cutoffs[row] = np.partition(
                neg_scores[offsets[row] : offsets[row + 1]], kth
            )[kth]
        cutoffs = np.repeat(cutoffs, counts)
        selected = neg_scores < cutoffs
        tied = np.flatnonzero((neg_scores == cutoffs) & (neg_scores < 0))
        rows = np.searchsorted(offsets, tied, "right") - 1
        remaining_slots = self.query_terms - np.diff(
            np.searchsorted(np.flatnonzero(selected), offsets)
        )
        selected[tied[_rank_within_groups(rows) < remaining_slots[rows]]] = True
        return selected

    def _weightiest(self, candidates: np.ndarray) -> np.ndarray:
        weights = (
            bm25.inverse_document_frequency(candidates["frequency"], self.n_documents)
            * candidates["saturation"]
        )
        ranked = _deduplicate_sorted(
            candidates.take(
                np.lexsort([candidates["term"], -weights, candidates["key"]])
            )
        )
        return ranked[_rank_within_groups(ranked["key"]) < self.query_terms]


def _rank_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each entry's 0-based position within its run of equal values."""
    indices = np.arange(len(groups))
    return indices - np.maximum.accumulate(indices * ragged.run_starts(groups))


def _is_group_start(records: np.ndarray) -> np.ndarray:
    """Flag records that differ from the previous record in either of their first two fields."""
    first, second = records.dtype.names[:2]
    return ragged.run_starts(records[first]) | ragged.run_starts(records[second])


def _deduplicate_sorted(records: np.ndarray) -> np.ndarray:
    return records.take(np.flatnonzero(_is_group_start(records)))


def _find_best_term_neighbours(
    postings: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each posting that shares a bucket, return its key and the key and score of the best other posting."""
    postings = _deduplicate_sorted(
        postings.take(
            np.lexsort([postings["key"], -postings["saturation"], postings["meeting"]])
        )
    )
    indices = np.arange(len(postings))
    ranks = _rank_within_groups(postings["meeting"])
    has_neighbour = (ranks > 0) | np.append(ranks[1:] > 0, False)
    best = postings.take(
        np.where(ranks > 0, indices - ranks, indices + 1)[has_neighbour]
    )
    return (
        postings["key"][has_neighbour],
        best["key"],
        best["rarity"] * best["saturation"] * _SCORE_SCALE,
    )


def _select_best_neighbours(hits: np.ndarray) -> Columns:
    hits = hits.take(np.lexsort([hits["partner"], hits["key"]]))
    pair_starts = np.flatnonzero(_is_group_start(hits))
    totals = np.add.reduceat(hits["score"].astype(np.int64), pair_starts)
    key_starts = np.flatnonzero(ragged.run_starts(hits["key"][pair_starts]))
    best = np.maximum.reduceat(totals * len(hits) + pair_starts, key_starts) % len(hits)
    return {"key": hits["key"][best], "partner": hits["partner"][best]}


def _split_into_shards(
    df: DataFrame, sort_columns: list[str], shard_bytes: int
) -> DataFrame:
    """Assign the ``copies`` of each ``key`` to a ``shard`` by the cumulative byte offset at which each copy starts."""
    weighted = df.selectExpr("*", "size * copies AS weight")
    ranges = Checkpoint(
        weighted.repartitionByRange(*sort_columns).withColumn(
            "range", F.spark_partition_id()
        )
    )
    partition_ids, totals = zip(
        *sorted(ranges.rows.groupBy("range").sum("weight").collect())
    )
    partition_offsets = F.map_from_arrays(
        F.lit(list(partition_ids)), F.lit(list(accumulate(totals[:-1], initial=0)))
    )
    end_offset = partition_offsets[F.col("range")] + F.sum("weight").over(
        Window.partitionBy("range").orderBy(*sort_columns)
    )

    def count_copies_before(shard: str) -> str:
        return f"least(copies, greatest({shard} * {shard_bytes} - before + size - 1, 0) DIV size)"

    shards = f"sequence(before DIV {shard_bytes}, (before + weight - size) DIV {shard_bytes})"
    copies_in_shard = (
        f"{count_copies_before('(shard + 1)')} - {count_copies_before('shard')}"
    )
    routes = checkpoint(
        ranges.rows.withColumn("before", end_offset - F.col("weight"))
        .selectExpr("*", f"explode({shards}) AS shard", "copies > 1 AS is_repeated")
        .selectExpr("key", "shard", f"{copies_in_shard} AS copies", "is_repeated")
        .where("copies > 0")
    )
    ranges.drop()
    return routes
