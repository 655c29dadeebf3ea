"""Hierarchical splitting of posting lists in Spark, so that list count rather than list size grows with the table.

Each split list gets its own centroids and graph, stored in a table. The children of list ``n`` are
``n * fanout``, ``n * fanout + 1`` and so on, so a list's id encodes all of its ancestors.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.llm import ragged
from scorekit.llm.centroids import (
    CentroidGraph,
    SphericalProjection,
    fit_balanced_centroids,
    boundary_centroids,
)
from scorekit.llm.lookups import query_shards
from scorekit.runtime.workspace import broadcast_if_small, checkpoint

_GRAPH_FIELDS = "list_no long, n_children long, centroids binary, links binary"
_NEAREST_LISTS_TYPE = "array<struct<distance: double, list_no: long, own_rows: long>>"

# (graph, row count per list excluding replicas, vectors) -> (list ids, distances, selection mask)
_ListSelector = Callable[
    [CentroidGraph, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching the vector index.

    Each graph's centroids are fitted on at most ``sample_rows`` distinct vectors, but every row is indexed.

    There is about one list per ``list_rows`` rows. A graph holds at most ``fanout`` lists, and levels are added
    until there are enough. Each vector is assigned to up to ``replicas`` lists, within ``boundary_ratio`` times
    its nearest distance. Each task compares about ``block_rows`` rows of a list with the same number of queries.
    Searches are tuned to reach ``recall`` on a sample of ``tuning_queries`` queries.
    """

    sample_rows: int = 65_536
    list_rows: int = 128
    fanout: int = 4096
    replicas: int = 4
    boundary_ratio: float = 1.3
    graph_degree: int = 24
    block_rows: int = 2048
    recall: float = 0.96
    tuning_queries: int = 256
    seed: int = 0

    def n_lists(self, n_rows: int) -> int:
        """Return the number of lists that a single graph splits ``n_rows`` rows into."""
        return min(ceil(max(n_rows, 1) / self.list_rows), self.fanout, self.sample_rows)

    def overflows(self, n_rows: int) -> bool:
        return n_rows > self.n_lists(n_rows) * self.list_rows


@dataclass(frozen=True)
class Level:
    """One level of the posting list tree.

    ``graphs`` has one row per parent list, and ``largest_parent`` is the vector count of the largest parent.
    """

    graphs: DataFrame
    n_lists: int
    largest_parent: int
    sphere: SphericalProjection
    settings: IndexSettings

    @classmethod
    def fit(
        cls,
        entries: DataFrame,
        projection: SphericalProjection,
        settings: IndexSettings,
    ) -> "Level":
        """Split each list by clustering the distinct vectors nearest to it. Each task receives only a sample."""

        def split_list(candidates: pa.Table) -> pa.Table:
            sample = candidates.sort_by("draw")[: settings.sample_rows]
            points = projection.stored(projection.matrix(sample["embedding"]))
            count = sample["count"][0].as_py()
            centroids = fit_balanced_centroids(
                points, settings.n_lists(count), settings.seed
            )
            links = CentroidGraph.of(centroids, settings.graph_degree).links.astype(
                np.int32
            )
            graph = {
                "n_children": [len(centroids)],
                "centroids": [centroids.tobytes()],
                "links": [links.tobytes()],
            }
            return pa.table({"list_no": sample["list_no"][:1], **graph})

        members = entries.selectExpr("lists[0] AS list_no", "embedding").distinct()
        members = members.withColumn(
            "draw",
            F.xxhash64("embedding", "list_no", F.lit(settings.seed)) / 2.0**64 + 0.5,
        )
        by_list = members.groupBy("list_no")
        sizes = broadcast_if_small(
            by_list.agg(F.count("*").alias("count"), F.min("draw").alias("first_draw"))
        )
        sampled = members.join(sizes, "list_no").where(
            f"draw * count <= {2 * settings.sample_rows} OR draw = first_draw"
        )
        graphs = checkpoint(
            sampled.groupBy("list_no").applyInArrow(split_list, _GRAPH_FIELDS)
        )
        n_lists, max_parent_size = (
            graphs.join(sizes, "list_no")
            .selectExpr("sum(n_children)", "max(count)")
            .first()
        )
        empty_counts = F.array().cast("array<struct<list_no: long, count: long>>")
        return cls(
            graphs.withColumn("own_rows", empty_counts),
            n_lists,
            max_parent_size,
            projection,
            settings,
        )

    def counting(self, row_counts: DataFrame) -> "Level":
        """Return a copy of this level with per-list row counts attached.

        For each ``list_no``, ``count`` is the number of rows whose nearest list is that list or a descendant.
        """
        by_parent = row_counts.groupBy(
            F.expr(f"list_no div {self.settings.fanout} AS parent")
        )
        counts = by_parent.agg(F.collect_list(F.struct("list_no", "count"))).toDF(
            "list_no", "own_rows"
        )
        return replace(
            self,
            graphs=checkpoint(
                self.graphs.drop("own_rows").join(counts, "list_no", "left")
            ),
        )

    def place(self, entries: DataFrame) -> DataFrame:
        """Assign indexed vectors to ``lists`` at this level, chosen from the children of their current lists."""
        projection = self.sphere
        replicas = self.settings.replicas
        ratio = self.settings.boundary_ratio

        def assign_lists(
            graph: CentroidGraph, _: np.ndarray, vectors: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            return boundary_centroids(
                projection.stored(vectors), graph.centroids, replicas, ratio
            )

        return checkpoint(
            prune_lists(self._descend(entries, assign_lists), replicas, ratio)
        )

    def search(self, queries: DataFrame, beam: int, min_rows: int = 0) -> DataFrame:
        """Return each query with the nearest children of its ``lists`` in a ``near`` column.

        Searches for ``beam`` children per parent list, or more if needed to cover ``min_rows`` rows.
        """
        projection = self.sphere

        def find_nearest_lists(
            graph: CentroidGraph, row_counts: np.ndarray, vectors: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            child_ids, distances = graph.search(
                projection.query(vectors),
                max(beam, count_required_lists(row_counts, min_rows)),
            )
            return child_ids, distances, np.isfinite(distances)

        return self._descend(queries, find_nearest_lists)

    def _descend(self, df: DataFrame, selector: _ListSelector) -> DataFrame:
        """Apply ``selector`` to the children of each vector's ``lists``.

        Returns ``vec_id``, ``embedding`` and ``near``, which holds the selected children, nearest first.
        """
        projection = self.sphere
        fanout = self.settings.fanout
        vector_cols = ["vec_id", "embedding"]

        def select_children(parent: pa.Table, batch: pa.Table) -> pa.Table:
            # A list that holds only replicas was not split, and its vectors are found through their other lists.
            if not len(parent) or not len(batch):
                return pa.table({})
            (graph_row,) = parent.to_pylist()
            centroids = np.frombuffer(graph_row["centroids"], np.float32).reshape(
                graph_row["n_children"], -1
            )
            graph = CentroidGraph(
                centroids,
                np.frombuffer(graph_row["links"], np.int32).reshape(len(centroids), -1),
            )
            row_counts = np.zeros(len(centroids), np.int64)
            for child in graph_row["own_rows"] or ():
                row_counts[child["list_no"] % fanout] = child["count"]
            child_ids, distances, mask = selector(
                graph, row_counts, projection.matrix(batch["embedding"])
            )
            fields = (
                distances.astype(float),
                graph_row["list_no"] * fanout + child_ids,
                row_counts[child_ids],
            )
            near = pa.StructArray.from_arrays(
                [values[mask] for values in fields], ["distance", "list_no", "own_rows"]
            )
            return batch.select(vector_cols).append_column(
                "near", ragged.to_lists(near, ragged.lengths_to_offsets(mask.sum(1)))
            )

        schema = f"vec_id long, embedding {dict(df.dtypes)['embedding']}, near {_NEAREST_LISTS_TYPE}"
        queries = df.select(*vector_cols, F.explode("lists").alias("list_no"))
        candidates = query_shards(
            self.graphs,
            queries,
            "list_no",
            select_children,
            schema,
            self.settings.block_rows,
            vector_cols,
        )
        return candidates.groupBy(vector_cols).agg(
            F.sort_array(F.flatten(F.collect_list("near"))).alias("near")
        )


def count_required_lists(row_counts: np.ndarray, min_rows: int) -> int:
    """Return the worst-case number of lists needed to cover ``min_rows`` rows, assuming enough rows exist."""
    return int(np.searchsorted(np.cumsum(np.sort(row_counts)), min_rows)) + 1


def prune_lists(df: DataFrame, beam: int, ratio: float, min_rows: int = 0) -> DataFrame:
    """Prune the ``near`` candidates and return the remaining list ids as ``lists``.

    Keeps up to ``beam`` lists within ``ratio`` times the nearest distance, or more if needed to cover
    ``min_rows`` rows.
    """
    near = F.col("near")
    n_within_ratio = F.size(
        F.filter(
            near, lambda candidate: candidate["distance"] / near[0]["distance"] <= ratio
        )
    )
    n_required = F.expr(
        f"""aggregate(near.own_rows, array(0L, 0L),
                      (taken, n) -> if(taken[1] < {min_rows}, array(taken[0] + 1, taken[1] + n), taken))[0]"""
    )
    n_selected = F.greatest(F.least(n_within_ratio, F.lit(beam)), n_required).cast(
        "int"
    )
    return df.select(
        "vec_id", "embedding", F.slice("near.list_no", 1, n_selected).alias("lists")
    )
