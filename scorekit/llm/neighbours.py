"""Approximate maximum inner product search over balanced posting lists (Chen et al., 2021).

Each vector is assigned to the posting list of its nearest centroid and replicated to lists whose
centroids are almost as close. A query searches a centroid graph and probes the lists whose distance is
within a given ratio of the nearest. The ratio is tuned against brute-force results for a query sample.

The top-level graph is broadcast. Oversized lists are split further by :mod:`scorekit.llm.list_tree`.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from scorekit.llm import ragged
from scorekit.llm.centroids import (
    CentroidGraph,
    SphericalProjection,
    fit_balanced_centroids,
    boundary_centroids,
)
from scorekit.llm.list_tree import (
    IndexSettings,
    Level,
    count_required_lists,
    prune_lists,
)
from scorekit.llm.tasks import BroadcastModel
from scorekit.runtime.workspace import broadcast_if_small, checkpoint

logger = logging.getLogger(__name__)

_MIN_BEAM_WIDTH = 32
_HIT_FIELDS = "query_id long, hits array<struct<negated_score: double, vec_id: long>>"


@dataclass(frozen=True)
class PruningSettings:
    """Limits a query to those of its ``beam`` nearest lists within ``ratio`` times the nearest distance."""

    beam: int
    ratio: float
    measured_recall: float


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and a finite, non-zero vector."""
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    vectors = df.select(F.col("vec_id").cast("long"), "embedding")
    return vectors.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


@dataclass(frozen=True)
class VectorIndex:
    """Posting list index. ``entries`` holds each vector with its leaf-level ``lists``, nearest first."""

    entries: DataFrame
    sphere: SphericalProjection
    graph: CentroidGraph
    levels: Sequence[Level]
    settings: IndexSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> "VectorIndex":
        """Index the distinct rows that pass :func:`filter_valid_vectors`, zero-padding shorter vectors."""
        valid_df = filter_valid_vectors(vectors)
        norm = "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x))"
        n_rows, dimensions, radius = valid_df.selectExpr(
            "count(*)", "max(size(embedding))", f"max({norm})"
        ).first()
        sphere = SphericalProjection(dimensions or 1, radius or 1.0)

        sample_key = F.xxhash64("embedding", F.lit(settings.seed))
        # Pre-filter to about twice the sample size to keep the shuffle small.
        candidates = valid_df.where(
            F.xxhash64("vec_id") / 2.0**64 + 0.5
            <= 2 * settings.sample_rows / max(n_rows, 1)
        )
        sample = (
            candidates.select("embedding")
            .distinct()
            .orderBy(sample_key)
            .limit(settings.sample_rows)
            .toArrow()
        )
        points = sphere.stored(
            sphere.matrix(sample["embedding"] if len(sample) else pa.array([[0.0]]))
        )
        centroids = fit_balanced_centroids(
            points, settings.n_lists(n_rows), settings.seed
        )
        centroids_bc = BroadcastModel(vectors.sparkSession, centroids)

        def assign_lists(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            projected = sphere.stored(matrix)
            ids, _, mask = boundary_centroids(
                projected,
                centroids_bc.value,
                settings.replicas,
                settings.boundary_ratio,
            )
            return ids, mask

        entries = checkpoint(
            valid_df.distinct().withColumn("lists", _choose_lists(assign_lists, sphere))
        )
        centroids_bc.release()
        entries, levels = _split_lists(entries, n_rows, sphere, settings)
        return cls(
            entries,
            sphere,
            CentroidGraph.of(centroids, settings.graph_degree),
            levels,
            settings,
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's approximate top ``k``.

        Queries are filtered with :func:`filter_valid_vectors` and never match their own id. The score is
        the double-precision inner product, with ties broken by the smaller id. If there are at most ``k``
        other rows, all are returned. Queries with the same id are merged into one result set.
        """
        queries = checkpoint(filter_valid_vectors(queries).distinct())
        # Keep the k + 1 smallest ids among identical vectors: they win ties, and one may be the query's own.
        copy_no = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
        entries = checkpoint(
            self.entries.withColumn("copy", copy_no)
            .where(F.col("copy") <= k + 1)
            .drop("copy")
        )
        postings = entries.select(
            "vec_id", "embedding", F.posexplode("lists").alias("replica", "list_no")
        )
        prunings = self.tune(queries, k)
        logger.info("searching with %s", prunings)
        probes = self._probes(queries, prunings, k).select(
            "vec_id", "embedding", F.explode("lists").alias("list_no")
        )

        hits_by_query = self._scan_lists(postings.drop("replica"), probes, k).groupBy(
            "query_id"
        )
        top_hits = F.slice(
            F.sort_array(F.flatten(F.collect_list("hits"))),
            1,
            k * self.settings.replicas,
        )
        return (
            hits_by_query.agg(F.slice(F.array_distinct(top_hits), 1, k).alias("hits"))
            .select("query_id", F.posexplode("hits"))
            .selectExpr(
                "query_id",
                "pos + 1 AS rank",
                "col.vec_id",
                "0 - col.negated_score AS score",
            )
        )

    def tune(self, queries: DataFrame, k: int) -> list[PruningSettings]:
        """Find the tightest pruning settings for each level that meet the target recall on a query sample.

        The allowed recall loss is divided equally among the levels.
        """
        sample_key = F.xxhash64("vec_id", F.lit(self.settings.seed))
        sample = (
            filter_valid_vectors(queries)
            .orderBy(sample_key, "embedding")
            .limit(self.settings.tuning_queries)
            .toArrow()
        )
        ground_truth = self._brute_force(
            sample["vec_id"].to_numpy(), self.sphere.matrix(sample["embedding"]), k
        )
        sizes = [len(self.graph.centroids), *(level.n_lists for level in self.levels)]
        if not len(ground_truth):
            return [PruningSettings(_MIN_BEAM_WIDTH, 1.0, 1.0)] * len(sizes)
        leaf_lists, offsets = ragged.from_lists(ground_truth["lists"])
        query_no = ground_truth["query_no"].to_numpy()[ragged.segment_ids(offsets)]
        prunings = []
        for depth, n_lists in enumerate(sizes, 1):
            target_lists = leaf_lists // self.settings.fanout ** (len(sizes) - depth)
            recall = self.settings.recall + (1 - self.settings.recall) * (
                1 - depth / len(sizes)
            )
            prunings.append(
                _tune_pruning(
                    self._ratios(sample, query_no, target_lists, prunings, k),
                    offsets,
                    n_lists,
                    recall,
                )
            )
        return prunings

    def _ratios(
        self,
        sample: pa.Table,
        asker: np.ndarray,
        wanted: np.ndarray,
        upper_prunings: Sequence[PruningSettings],
        k: int,
    ) -> Callable[[int], np.ndarray]:
        """Return a function from beam width to the next level's distance ratio for each (query, target list) pair."""
        if not upper_prunings:
            points = self.sphere.query(self.sphere.matrix(sample["embedding"]))
            return partial(_ratios_in_graph, self.graph, points, asker, wanted)
        indexed_sample = pa.table(
            {"vec_id": np.arange(len(sample)), "embedding": sample["embedding"]}
        )
        queries = self._probes(
            self.entries.sparkSession.createDataFrame(indexed_sample), upper_prunings, k
        )
        return partial(
            _ratios_in_level,
            self.levels[len(upper_prunings) - 1],
            queries,
            asker,
            wanted,
        )

    def _brute_force(
        self, query_ids: np.ndarray, query_vectors: np.ndarray, k: int
    ) -> pa.Table:
        """Scan all rows to find the exact neighbours of a small query set, along with their posting lists."""
        sphere = self.sphere

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                query_no, row_no, scores = _find_top_k_rows(
                    query_ids, query_vectors, batch, sphere, k
                )
                top_k = batch.select(["vec_id", "lists"]).take(row_no)
                yield top_k.append_column("query_no", pa.array(query_no)).append_column(
                    "score", pa.array(scores)
                )

        hits = self.entries.mapInArrow(
            scan_partition,
            "vec_id long, lists array<long>, query_no long, score double",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_no").orderBy(F.desc("score"), "vec_id")
        )
        return hits.withColumn("rank", rank).where(F.col("rank") <= k).toArrow()

    def _probes(
        self, queries: DataFrame, prunings: Sequence[PruningSettings], k: int
    ) -> DataFrame:
        """Add the ``lists`` to probe, descending one level per pruning setting and keeping enough for ``k`` hits."""
        root_pruning, *lower_prunings = prunings
        list_sizes = np.zeros(len(self.graph.centroids), np.int64)
        for list_no, count in _count_rows_per_list(
            self.entries, self.settings.fanout ** len(self.levels)
        ).collect():
            list_sizes[list_no] = count
        beam = max(root_pruning.beam, count_required_lists(list_sizes, k + 1))
        graph_bc = BroadcastModel(queries.sparkSession, self.graph)
        sphere = self.sphere

        def find_nearest_lists(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            list_ids, distances = graph_bc.value.search(sphere.query(matrix), beam)
            rows_before = np.cumsum(list_sizes[list_ids], axis=1) - list_sizes[list_ids]
            return list_ids, (distances / distances[:, :1] <= root_pruning.ratio) | (
                rows_before <= k
            )

        probes = checkpoint(
            queries.withColumn("lists", _choose_lists(find_nearest_lists, sphere))
        )
        for level, pruning in zip(self.levels, lower_prunings):
            probes = checkpoint(
                prune_lists(
                    level.search(probes, pruning.beam, k + 1),
                    pruning.beam,
                    pruning.ratio,
                    k + 1,
                )
            )
        return probes

    def _scan_lists(self, postings: DataFrame, probes: DataFrame, k: int) -> DataFrame:
        """Return each query's top hits per probed list, salting large lists and query groups to limit skew."""
        sphere = self.sphere

        def count_blocks(df: DataFrame, name: str) -> DataFrame:
            return df.groupBy("list_no").agg(
                F.ceil(F.count("*") / self.settings.block_rows).alias(name)
            )

        splits = broadcast_if_small(
            count_blocks(postings, "part").join(
                count_blocks(probes, "crowd"), "list_no"
            )
        )

        def salt_and_group(
            df: DataFrame, salt_col: str, other_salt_col: str
        ) -> GroupedData:
            salted = df.join(splits, "list_no").withColumn(
                salt_col, F.pmod(F.xxhash64("vec_id"), F.col(salt_col))
            )
            replicated = salted.withColumn(
                other_salt_col, F.expr(f"explode(sequence(0L, {other_salt_col} - 1))")
            )
            return replicated.toDF(*replicated.columns).groupBy(
                "list_no", "part", "crowd"
            )

        def scan_block(rows: pa.Table, queries: pa.Table) -> pa.Table:
            query_ids = queries["vec_id"].to_numpy()
            query_no, row_no, scores = _find_top_k_rows(
                query_ids, sphere.matrix(queries["embedding"]), rows, sphere, k
            )
            hits = pa.StructArray.from_arrays(
                [-scores, rows["vec_id"].to_numpy()[row_no]],
                ["negated_score", "vec_id"],
            )
            offsets = np.searchsorted(query_no, np.arange(len(query_ids) + 1))
            return pa.table(
                {"query_id": query_ids, "hits": ragged.to_lists(hits, offsets)}
            )

        return (
            salt_and_group(postings, "part", "crowd")
            .cogroup(salt_and_group(probes, "crowd", "part"))
            .applyInArrow(scan_block, _HIT_FIELDS)
        )


def _split_lists(
    entries: DataFrame,
    n_rows: int,
    sphere: SphericalProjection,
    settings: IndexSettings,
) -> tuple[DataFrame, list[Level]]:
    """Add levels until no list needs further splitting. Return the leaf-level entries and the levels."""
    levels, max_parent_rows = [], n_rows
    while (
        settings.overflows(max_parent_rows)
        and settings.fanout ** (len(levels) + 2) < 2**63
    ):
        level = Level.fit(entries, sphere, settings)
        entries, levels = level.place(entries), [*levels, level]
        # Vectors that differ only by rounding cannot be separated. Their list stays large and is scanned in blocks.
        if level.largest_parent == max_parent_rows:
            break
        max_parent_rows = level.largest_parent
    spans = (settings.fanout**height for height in reversed(range(len(levels))))
    return entries, [
        level.counting(_count_rows_per_list(entries, span))
        for level, span in zip(levels, spans)
    ]


def _count_rows_per_list(entries: DataFrame, span: int) -> DataFrame:
    """Count rows per ``list_no`` at the level where each list covers ``span`` leaf lists."""
    return entries.groupBy(F.expr(f"lists[0] div {span} AS list_no")).count()


def _tune_pruning(
    ratios_fn: Callable[[int], np.ndarray],
    offsets: np.ndarray,
    n_lists: int,
    recall: float,
) -> PruningSettings:
    """Double the beam until ``recall`` is met. ``offsets`` delimits each neighbour's lists; a hit in any counts."""
    beam = _MIN_BEAM_WIDTH
    while True:
        min_ratios = np.minimum.reduceat(ratios_fn(beam), offsets[:-1])
        ratio = float(np.quantile(min_ratios, recall, method="higher"))
        if np.isfinite(ratio) or beam >= n_lists:
            return PruningSettings(beam, ratio, float(np.mean(min_ratios <= ratio)))
        beam *= 2


def _ratios_in_graph(
    graph: CentroidGraph,
    points: np.ndarray,
    asker: np.ndarray,
    wanted: np.ndarray,
    beam: int,
) -> np.ndarray:
    list_ids, distances = graph.search(points, beam)
    ratios = np.full((len(points), len(graph.centroids)), np.inf)
    np.put_along_axis(ratios, list_ids, distances / distances[:, :1], 1)
    return ratios[asker, wanted]


def _ratios_in_level(
    level: Level, queries: DataFrame, asker: np.ndarray, wanted: np.ndarray, beam: int
) -> np.ndarray:
    """Collect distance ratios only for the requested (query, list) pairs, a few per true neighbour."""
    pairs = queries.sparkSession.createDataFrame(
        pa.table({"vec_id": asker, "list_no": wanted})
    )
    candidates = level.search(queries, beam).selectExpr(
        "*", "near[0].distance AS nearest", f"inline(slice(near, 1, {beam}))"
    )
    matched = candidates.join(
        F.broadcast(pairs), pairs.columns, "left_semi"
    ).selectExpr(*pairs.columns, "distance / nearest")
    ratios = {
        (query_no, list_no): ratio for query_no, list_no, ratio in matched.collect()
    }
    return np.array(
        [ratios.get(pair, np.inf) for pair in zip(asker.tolist(), wanted.tolist())]
    )


def _choose_lists(
    select_fn: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    sphere: SphericalProjection,
) -> Column:
    """Select the list ids for each ``embedding``. ``select_fn`` returns candidate ids and a selection mask."""

    def select_lists(embeddings: pa.Array) -> pa.Array:
        list_ids, mask = select_fn(sphere.matrix(embeddings))
        return ragged.to_lists(
            list_ids[mask], ragged.lengths_to_offsets(mask.sum(axis=1))
        )

    return F.arrow_udf(select_lists, "array<long>")("embedding")


def _find_top_k_rows(
    query_ids: np.ndarray,
    queries: np.ndarray,
    rows: pa.Table | pa.RecordBatch,
    sphere: SphericalProjection,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, row index and score of each query's top ``k`` rows, sorted by query and rank.

    Matrix multiplication rounds differently across blocks, so it is only used to select candidates.
    These are rescored pairwise so that a pair gets the same score in every list.
    """
    ids = rows["vec_id"].to_numpy()
    vectors = sphere.matrix(rows["embedding"])
    is_candidate = query_ids[:, None] != ids
    if len(ids) > k:
        approx_scores = np.where(is_candidate, queries @ vectors.T, -np.inf)
        tolerance = 1e-12 * sphere.radius * np.linalg.norm(queries, axis=1)
        is_candidate &= (
            approx_scores
            >= (np.partition(approx_scores, -k, axis=1)[:, -k] - tolerance)[:, None]
        )
    query_no, row_no = np.nonzero(is_candidate)
    scores = np.zeros(len(row_no))
    for query_column, vector_column in zip(queries.T, vectors.T):
        scores += query_column[query_no] * vector_column[row_no]
    order = np.lexsort([ids[row_no], -scores, query_no])
    top_k = order[np.arange(len(order)) - np.searchsorted(query_no, query_no) < k]
    return query_no[top_k], row_no[top_k], scores[top_k]
