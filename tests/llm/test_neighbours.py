from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from scorekit.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    boundary_centroids,
    nearest_centroids,
)
from scorekit.llm.neighbours import IndexSettings, VectorIndex
from tests.llm.corpora import collect_sorted_by_id, with_clashing_columns

SMALL_SETTINGS = IndexSettings(sample_rows=2000, list_rows=40, block_rows=100)


def make_vectors_df(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    embedding = pa.array(list(vectors), pa.list_(pa.float32()))
    return spark.createDataFrame(pa.table({"vec_id": ids, "embedding": embedding}))


def make_clustered_vectors(n_rows: int, dimensions: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, dimensions))
    points = centres[rng.zipf(1.5, n_rows) % 30] + rng.normal(
        0, 0.5, (n_rows, dimensions)
    )
    return (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)


def collect_neighbours(result) -> dict[int, list[tuple[int, float]]]:
    neighbours = defaultdict(list)
    for row in collect_sorted_by_id(result, "rank"):
        neighbours[row["query_id"]].append((row["vec_id"], row["score"]))
        assert row["rank"] == len(neighbours[row["query_id"]])
    return neighbours


@pytest.mark.parametrize(
    "settings",
    [SMALL_SETTINGS, replace(SMALL_SETTINGS, fanout=8, sample_rows=200)],
    ids=["one graph", "split"],
)
def test_recall_is_high_with_varying_norms_and_duplicate_vectors(spark, settings):
    norms = np.random.default_rng(1).lognormal(0, 0.3, (4500, 1))
    points = (make_clustered_vectors(4500, 16) * norms).astype(np.float32)
    points[::3] = 3 * points[0]
    vectors = make_vectors_df(spark, points)
    index = VectorIndex.build(vectors, settings)
    list_counts = (
        index.entries.selectExpr("lists[0] AS list_no", "embedding")
        .distinct()
        .groupBy("list_no")
        .count()
    )
    sizes = list_counts.toPandas()["count"]
    assert bool(index.levels) == (settings != SMALL_SETTINGS)
    assert (
        sizes.mean() < 1.2 * SMALL_SETTINGS.list_rows
        and sizes.max() < 6 * SMALL_SETTINGS.list_rows
    )
    neighbours = collect_neighbours(index.search(vectors.where("vec_id % 10 = 0"), 10))
    recalls = []
    assert index.entries.count() == 4500 and len(neighbours) == 450
    for query_id, hits in neighbours.items():
        scores = (points.astype(float) * points[query_id]).sum(axis=1)
        ids = [vec_id for vec_id, _ in hits]
        assert len(set(ids) - {query_id}) == 10 and hits == sorted(
            hits, key=lambda hit: (-hit[1], hit[0])
        )
        np.testing.assert_allclose(
            [score for _, score in hits], scores[ids], rtol=1e-12
        )
        scores[query_id] = -np.inf
        recalls.append(np.isin(np.argsort(-scores, kind="stable")[:10], ids).mean())
    assert np.mean(recalls) > 0.92


def test_tune_selects_larger_ratio_for_higher_target_recall(spark):
    vectors = make_vectors_df(spark, make_clustered_vectors(3000, 32))
    index = VectorIndex.build(vectors, SMALL_SETTINGS)
    low, high = (
        replace(index, settings=replace(SMALL_SETTINGS, recall=r)).tune(vectors, 10)[0]
        for r in (0.8, 0.99)
    )
    assert (
        low.ratio < high.ratio
        and 0.8 <= low.measured_recall < 0.99 <= high.measured_recall
    )
    assert (
        1
        < index.entries.selectExpr("avg(size(lists))").first()[0]
        < SMALL_SETTINGS.replicas
    )


@pytest.mark.parametrize("fanout", [SMALL_SETTINGS.fanout, 3])
def test_search_skips_invalid_vectors_and_returns_all_neighbours_in_small_table(
    spark, fanout
):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    embeddings = [[1, 0], [0, 2], [0, 2], [3], [-1, 0], [9, 9], *invalid_vectors]
    vectors = with_clashing_columns(
        make_vectors_df(spark, embeddings, [0, 1, 1, 2, 3, None, *range(10, 16)])
    )
    index = VectorIndex.build(
        vectors, replace(SMALL_SETTINGS, list_rows=1, replicas=1, fanout=fanout)
    )
    assert collect_neighbours(index.search(vectors, 20)) == {
        0: [(2, 3), (1, 0), (3, -1)],
        1: [(0, 0), (2, 0), (3, 0)],
        2: [(0, 3), (1, 0), (3, -3)],
        3: [(1, 0), (0, -1), (2, -3)],
    }


def test_single_vector_has_no_neighbours(spark):
    vectors = make_vectors_df(spark, [[1, 2]])
    assert VectorIndex.build(vectors).search(vectors, 3).collect() == []


def test_posting_lists_are_balanced_for_skewed_clusters():
    points = make_clustered_vectors(6000, 16)
    nearest, _ = nearest_centroids(
        points, fit_balanced_centroids(points, 60, seed=0), 1
    )
    assert np.bincount(nearest[:, 0]).max() < 2.5 * 100


def test_replica_assignment_skips_centroids_close_to_selected_centroid():
    angles = np.radians([0, 20, 22, -24, 90])
    point, centroids = np.split(np.column_stack([np.cos(angles), np.sin(angles)]), [1])
    centroid_ids, _, selected = boundary_centroids(point, centroids, count=4, ratio=1.3)
    assert centroid_ids[selected].tolist() == [0, 2]


def test_graph_search_finds_nearest_centroids_and_reaches_all_nodes():
    centroids, queries = np.split(make_clustered_vectors(700, 16), [600])
    graph = CentroidGraph.of(centroids, degree=16)
    exact, _ = nearest_centroids(queries, centroids, 5)
    assert (graph.search(queries, beam=32)[0][:, :5] == exact).mean() > 0.9
    assert all(
        len(set(reached)) == 600 for reached in graph.search(queries[:3], beam=600)[0]
    )
