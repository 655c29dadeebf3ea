from math import nan

import numpy as np
import pytest

from scorekit.models.outliers import (
    IsolationForest,
    expected_path_length,
    flag_low_scores,
    mark_outliers,
)
from tests.support import assert_same_rows, column, make_df


def make_points_with_outliers(spark, n_rows: int):
    """Return normally distributed points with the first five shifted to make them outliers."""
    points = np.random.default_rng(0).normal(size=(n_rows, 2))
    points[:5] += 8
    return make_df(spark, id=range(n_rows), x=points[:, 0], y=points[:, 1])


def score_outliers(df):
    return IsolationForest.fit(df, "id", df.columns[1:]).transform(df)


def test_injected_outliers_score_lowest_regardless_of_row_order(spark):
    df = make_points_with_outliers(spark, 500)
    scored_df = score_outliers(df)
    assert set(np.argsort(column(scored_df, "score"))[:5]) == set(range(5))
    assert_same_rows(score_outliers(df.sort("x").repartition(3)), scored_df)


def test_every_tree_uses_full_sample_size_on_large_input(spark):
    forest = IsolationForest.fit(
        spark.range(200_000).selectExpr("id", "1D AS x"), "id", ["x"]
    )
    assert forest.trees.value.max(axis=1).tolist() == [expected_path_length(100)] * 100


@pytest.mark.parametrize(
    ("values", "paths"),
    [
        ([4.0], [0]),
        ([1.0, 2.0], [1, 1]),
        ([0.0, 0.0, 0.0, 9.0], [1 + expected_path_length(3)] * 3 + [1]),
    ],
)
def test_path_lengths_match_known_values_on_tiny_inputs(spark, values, paths):
    scored_df = score_outliers(make_df(spark, id=range(len(values)), x=values))
    assert column(scored_df, "mean_path") == pytest.approx(paths)
    normalizer = expected_path_length(len(values)) or 1
    assert column(scored_df, "score") == pytest.approx(
        [-(2 ** (-length / normalizer)) for length in paths]
    )


def test_scores_equal_to_the_threshold_are_not_flagged(spark):
    df = make_df(spark, id=range(12), s=[0.0, 1.0, 1.0, *range(2, 10), nan])
    flagged_df = flag_low_scores(df, ["s"], keep=["id"])
    assert column(flagged_df, "threshold") == [1] * 11
    assert column(flagged_df, "anomaly") == [-1] + [1] * 10


def test_mark_outliers_preserves_nulls(spark):
    df = make_points_with_outliers(spark, 201).selectExpr(
        "id", "x", "if(id % 4 = 3, NULL, y) AS y"
    )
    flagged_df = mark_outliers(df, "id", ["x", "y"])
    inlier_flags = column(flagged_df, "kept")
    assert inlier_flags.count(False) == 20 and not any(inlier_flags[:5])
    assert_same_rows(flagged_df.drop("score", "kept"), df)
