"""k-means on quantised vectors, using only integer arithmetic and Spark SQL expressions.

Each iteration embeds the centroids as array literals. ``zip_with`` and ``aggregate`` compute the distance
to each centroid, ``array_min`` over structs selects the nearest, and per-dimension sums update the centroids.
Each task therefore shuffles one row per cluster, regardless of skew. Integer sums are order-independent,
so the result is deterministic across partitionings and task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched, starmap
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorekit.functions.sql import array, lookup
from scorekit.llm.rows import pack_row, unpack_row
from scorekit.runtime.workspace import ScratchTable

MAX_DISTANCE = 2**63 - 1


@dataclass(frozen=True)
class ClusterSettings:
    """Settings for k-means (Lloyd's algorithm) on vectors of length ``dimensions``.

    ``n_clusters`` clusters are fitted in at most ``n_passes`` iterations. Each component x is quantised
    to floor(``scale`` * x). ``seed`` determines which vectors are the initial centroids.
    """

    n_clusters: int = 8
    dimensions: int = 64
    n_passes: int = 10
    scale: int = 1024
    seed: int = 3

    def __post_init__(self) -> None:
        if min(self.n_clusters, self.dimensions, self.scale) < 1 or self.n_passes < 0:
            raise ValueError(
                "clusters, dimensions and scale must be positive, and passes cannot be negative"
            )

    def accepts(self, embedding: Column) -> Column:
        all_finite = F.forall(
            embedding, lambda x: F.abs(x.cast("double")) < float("inf")
        )
        return (F.size(embedding) == self.dimensions) & all_finite

    def quantised(self, embedding: Column) -> Column:
        return F.transform(embedding, lambda x: F.floor(x.cast("double") * self.scale))


@dataclass(frozen=True)
class Clusters:
    """A fitted k-means model, with ``centroids`` in the quantised units defined by ``settings``."""

    centroids: Sequence[Sequence[int]]
    settings: ClusterSettings

    @classmethod
    def fit(
        cls, vectors: DataFrame, settings: ClusterSettings = ClusterSettings()
    ) -> "Clusters":
        """Fit the model on the ``vec_id`` and ``embedding`` columns, with one scan per iteration.

        Vectors that are null, have the wrong length or contain a null or non-finite component are ignored.
        The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``; ties are
        broken by component values, and null ids sort last. With fewer vectors than clusters, each vector
        gets a cluster. Duplicate rows are all counted, and an empty cluster keeps its previous centroid.
        """
        embedding = F.col("embedding")
        valid_vectors = vectors.where(settings.accepts(embedding))
        points = ScratchTable(
            valid_vectors.select("vec_id", settings.quantised(embedding).alias("point"))
        )
        try:
            seeded_hash = F.sha2(
                F.concat(F.lit(f"{settings.seed}:"), F.col("vec_id").cast("string")),
                256,
            )
            seeds = points.rows.select(seeded_hash.alias("draw"), "point").orderBy(
                F.asc_nulls_last("draw"), "point"
            )
            model = cls(
                [seed.point for seed in seeds.take(settings.n_clusters)], settings
            )
            sum_type = _exact_sum_type(points.rows)
            for _ in range(settings.n_passes if model.centroids else 0):
                model, previous_model = model._moved(points.rows, sum_type), model
                if model == previous_model:
                    break
            return model
        finally:
            points.drop()

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Add the nearest ``cluster`` and its squared ``distance``, dropping rows with invalid vectors.

        Ties go to the lowest cluster id. Distances that overflow 64 bits are capped at ``MAX_DISTANCE``.
        """
        embedding = F.col("embedding")
        packed = pack_row(
            vectors.where(self.settings.accepts(embedding)),
            point=self.settings.quantised(embedding),
        )
        # Use a generator so Spark evaluates the nearest centroid once per row, not once per field access.
        assigned = packed.select("row", F.inline(F.array(self._nearest())))
        return unpack_row(
            assigned, cluster=F.col("cluster"), distance=F.col("distance")
        )

    @property
    def digests(self) -> list[str]:
        """The SHA-256 of each centroid, serialised as comma-separated decimal integers."""
        return [
            sha256(",".join(map(str, centroid)).encode()).hexdigest()
            for centroid in self.centroids
        ]

    def with_inertia(self, assigned: DataFrame) -> DataFrame:
        """Add ``cluster_inertia`` and ``inertia``, the per-cluster and overall sums of ``distance``.

        Requires one extra scan. Both values are capped at ``MAX_DISTANCE``.
        """
        totals = dict(
            assigned.groupBy("cluster")
            .agg(F.sum(F.col("distance").cast("decimal(38, 0)")))
            .collect()
        )
        by_cluster = [
            min(int(totals.get(cluster_id, 0)), MAX_DISTANCE)
            for cluster_id in range(len(self.centroids))
        ]
        total_inertia = F.lit(min(sum(by_cluster), MAX_DISTANCE)).cast("long")
        cluster_inertia = F.expr(lookup(by_cluster, "bigint", "cluster"))
        return assigned.withColumns(
            {"cluster_inertia": cluster_inertia, "inertia": total_inertia}
        )

    def _nearest(self) -> Column:
        """Return a struct with the ``distance`` and ``cluster`` of the centroid nearest to ``point``."""
        if not self.centroids:
            return F.expr("struct(bigint(NULL) AS distance, int(NULL) AS cluster)")
        checked_sql = _nearest_centroid_checked_sql(self.centroids)
        bound = isqrt((2**31 - 1) // self.settings.dimensions)
        if any(abs(c) > bound for centroid in self.centroids for c in centroid):
            return F.expr(checked_sql)
        in_bounds = f"array_min(point) >= -{bound} AND array_max(point) <= {bound}"
        return F.expr(
            f"if({in_bounds}, {_nearest_centroid_packed_sql(self.centroids)}, {checked_sql})"
        )

    def _moved(self, points: DataFrame, sum_type: str) -> "Clusters":
        assigned = points.select("point", self._nearest()["cluster"].alias("cluster"))
        sums = (
            F.expr(f"sum(CAST(point[{i}] AS {sum_type}))")
            for i in range(self.settings.dimensions)
        )
        centroids = list(self.centroids)
        for cluster_id, n_vectors, *totals in (
            assigned.groupBy("cluster").agg(F.count("*"), *sums).collect()
        ):
            centroids[cluster_id] = [int(total) // n_vectors for total in totals]
        return Clusters(centroids, self.settings)


def _nearest_centroid_checked_sql(centroids: Sequence[Sequence[int]]) -> str:
    """Build SQL that finds the nearest centroid by squared distance, checking every step for overflow."""

    def build_candidate_sql(cluster_id: int, centroid: Sequence[int]) -> str:
        square = "try_multiply(try_subtract(x, c), try_subtract(x, c))"
        squares = (
            f"zip_with(point, {array(f'{c}L' for c in centroid)}, (x, c) -> {square})"
        )
        total = f"aggregate({squares}, 0L, (total, square) -> try_add(total, square))"
        return f"struct(coalesce({total}, {MAX_DISTANCE}L) AS distance, {cluster_id} AS cluster)"

    return f"array_min({array(starmap(build_candidate_sql, enumerate(centroids)))})"


def _nearest_centroid_packed_sql(centroids: Sequence[Sequence[int]]) -> str:
    """Build nearest-centroid SQL that halves the work, provided every dot product fits in 32 bits.

    The squared distance is |x|^2 - 2 * dot(x, c) + |c|^2. Two centroids are packed into the low and high
    32 bits of each element of one array literal, so a single sum of products yields both dot products.
    """

    def build_pair_sql(pair: Sequence[tuple[int, Sequence[int]]]) -> str:
        packed = (
            sum(c << 32 * half for half, c in enumerate(cs))
            for cs in zip(*(centroid for _, centroid in pair))
        )
        products = f"zip_with(point, {array(f'{c}L' for c in packed)}, (x, c) -> x * c)"
        dot_products = (
            "shiftright(shiftleft(total, 32), 32)",
            f"shiftright(total + {2**31}L, 32)",
        )
        candidates = (
            f"struct({sum(c * c for c in centroid)}L - 2 * {dot_product} AS distance, {cluster_id} AS cluster)"
            for (cluster_id, centroid), dot_product in zip(pair, dot_products)
        )
        return f"aggregate({products}, 0L, (total, x) -> total + x, total -> array_min({array(candidates)}))"

    nearest = (
        f"array_min({array(map(build_pair_sql, batched(enumerate(centroids), 2)))})"
    )
    distance = "aggregate(point, near.distance, (total, x) -> total + x * x)"
    return f"transform(array({nearest}), near -> struct({distance} AS distance, near.cluster AS cluster))[0]"


def _exact_sum_type(points: DataFrame) -> str:
    """Return the cheapest SQL type that can sum the components without overflow."""
    n_points, low, high = points.selectExpr(
        "count(1)", "min(array_min(point))", "max(array_max(point))"
    ).first()
    return (
        "BIGINT"
        if not n_points or n_points * max(-low, high) < 2**63
        else "DECIMAL(38, 0)"
    )
