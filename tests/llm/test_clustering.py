from hashlib import sha256
from math import floor, inf, isfinite, nan

import numpy as np
import pyarrow as pa
import pytest

from scorekit.llm.clustering import MAX_DISTANCE, Clusters, ClusterSettings
from tests.llm.corpora import collect_sorted_by_id, with_clashing_columns
from tests.support import physical_plan

SMALL_SETTINGS = ClusterSettings(n_clusters=3, dimensions=2, n_passes=4, scale=4)


def embeddings(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table(
            {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
        )
    )


def reference_kmeans(ids, vectors, settings: ClusterSettings) -> tuple[list, list]:
    """Run k-means in pure Python and return the centroids and each valid vector's (id, cluster, distance)."""
    points = [
        (vec_id, [floor(settings.scale * x) for x in vector])
        for vec_id, vector in zip(ids, vectors)
        if vector
        and len(vector) == settings.dimensions
        and all(x is not None and isfinite(x) for x in vector)
    ]
    shuffled_points = sorted(
        (i is None, sha256(f"{settings.seed}:{i}".encode()).hexdigest(), p)
        for i, p in points
    )
    centroids = [point for *_, point in shuffled_points[: settings.n_clusters]]

    def find_nearest_centroid(point):
        return min(
            (sum((x - c) ** 2 for x, c in zip(point, centroid)), n)
            for n, centroid in enumerate(centroids)
        )

    for _ in range(settings.n_passes):
        groups = [
            [point for _, point in points if find_nearest_centroid(point)[1] == n]
            for n in range(len(centroids))
        ]
        centroids = [
            [sum(xs) // len(group) for xs in zip(*group)] or previous
            for group, previous in zip(groups, centroids)
        ]
    return centroids, [
        (vec_id, *reversed(find_nearest_centroid(point))) for vec_id, point in points
    ]


def assert_matches_reference_kmeans(spark, vectors, ids, settings):
    df = embeddings(spark, vectors, ids).repartition(3)
    model = Clusters.fit(df, settings)
    centroids, expected = reference_kmeans(ids, vectors, settings)
    assert model.centroids == centroids
    rows = model.with_inertia(model.transform(df)).collect()
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in rows), key=str) == sorted(
        expected, key=str
    )
    for row in rows:
        assert row.cluster_inertia == sum(
            distance for _, cluster, distance in expected if cluster == row.cluster
        )
        assert row.inertia == sum(distance for *_, distance in expected)


def test_kmeans_matches_reference_with_edge_case_and_duplicate_vectors(spark):
    random_vectors = np.random.default_rng(0).normal(size=(120, 5)).tolist()
    edge_cases = [
        None,
        [],
        [1.0] * 4,
        [1.0] * 6,
        *([0.0] * 4 + [x] for x in (None, nan, inf, -inf, -0.0, -1e-9)),
    ]
    vectors = random_vectors + edge_cases + [random_vectors[0]] * 60
    ids = [*range(-5, 125), *[7] * 30, *[None] * 30]
    assert_matches_reference_kmeans(
        spark, vectors, ids, ClusterSettings(n_clusters=5, dimensions=5, n_passes=4)
    )


@pytest.mark.parametrize(
    "vectors",
    [
        [[1.0, -1.0]] * 5,
        [[-0.3, 2.0]],
        [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0], [0.0, 1.0], [0.0, -1.0]],
        [None],
        [],
    ],
    ids=["empty clusters", "fewer than clusters", "ties", "none usable", "no rows"],
)
def test_kmeans_matches_reference_on_degenerate_inputs(spark, vectors):
    assert_matches_reference_kmeans(spark, vectors, range(len(vectors)), SMALL_SETTINGS)


@pytest.mark.parametrize("largest", [32767, 40_000, 2**27])
def test_distances_are_exact_across_32_bit_overflow_boundary(spark, largest):
    corners = [[largest / 4, sign * largest / 4] for sign in (1, -1, 1)] + [
        [-largest / 4] * 2
    ]
    vectors = (
        corners
        + (np.random.default_rng(0).integers(-largest, largest, (4, 2)) / 4).tolist()
    )
    assert_matches_reference_kmeans(
        spark,
        vectors,
        range(8),
        ClusterSettings(n_clusters=7, dimensions=2, n_passes=1, scale=4),
    )


def test_large_values_give_exact_centroids_and_clamped_distances(spark):
    df = embeddings(spark, [[2.0**60, 0.0]] * 3 + [[-(2.0**60), 1.0]])
    model = Clusters.fit(df, ClusterSettings(n_clusters=1, dimensions=2, scale=4))
    assert model.centroids == [[2**61, 1]]
    metrics = model.with_inertia(model.transform(df)).select(
        "distance", "cluster_inertia", "inertia"
    )
    assert metrics.distinct().collect() == [(MAX_DISTANCE,) * 3]


def test_transform_preserves_other_columns_and_avoids_python_udfs_and_shuffles(spark):
    df = with_clashing_columns(embeddings(spark, [[0.0, 0.0], [2.0, 2.25]]))
    df = df.selectExpr("*", "1 AS point", "'x' AS cluster")
    model = Clusters([[0, 1], [8, 8]], SMALL_SETTINGS)
    assigned_df = model.transform(df)
    expected = [
        row | {"cluster": n, "distance": 1}
        for n, row in enumerate(collect_sorted_by_id(df, "vec_id"))
    ]
    assert collect_sorted_by_id(assigned_df, "vec_id") == expected
    assert not any(
        operator in physical_plan(assigned_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
    assert model.digests[0] == sha256(b"0,1").hexdigest()
