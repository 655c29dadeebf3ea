from math import nan, sqrt

import numpy as np
import pandas as pd
import pytest

from scorekit.operators import metrics, sampling
from tests.support import assert_same_rows, column, make_df


@pytest.fixture
def labelled(spark):
    return spark.range(0, 20_000, 1, 3).selectExpr("id", "int(id % 11 = 0) AS y")


def test_holdout_split_is_uniform_deterministic_and_seed_dependent(labelled):
    split_df = sampling.holdout_split(labelled, "id", 0.2, seed=1)
    assert_same_rows(
        split_df, sampling.holdout_split(labelled.repartition(7), "id", 0.2, seed=1)
    )
    rows = split_df.toPandas().sort_values("id")
    for segment in (rows, rows[rows["y"] == 1], rows[rows["id"] < 10_000]):
        assert abs(
            (segment["subset"] == "holdout").sum() - 0.2 * len(segment)
        ) < 1.6 * sqrt(len(segment))
    reseeded = np.array(
        column(sampling.holdout_split(labelled, "id", 0.2, seed=10), "subset")
    )
    assert np.mean(
        (rows["subset"] == "holdout") & (reseeded == "holdout")
    ) == pytest.approx(0.04, abs=0.01)


def test_stratified_folds_are_balanced_and_independent_of_partitioning(labelled):
    folds_df = sampling.stratified_folds(labelled, "id", "y", 3)
    assert_same_rows(
        folds_df, sampling.stratified_folds(labelled.repartition(7), "id", "y", 3)
    )
    rows = folds_df.toPandas()
    fold_sizes = pd.crosstab(rows["y"], rows["fold"])
    assert (
        list(fold_sizes.columns) == [0, 1, 2]
        and (np.ptp(fold_sizes, axis=1) <= 1).all()
    )


def test_balanced_weights_equalize_class_totals(spark):
    df = make_df(spark, id=range(10), y=[0] * 9 + [1])
    assert column(sampling.balanced_weights(df, "y"), "weight") == [5 / 9] * 9 + [5]
    assert (
        column(sampling.balanced_weights(df.where("y = 0"), "y"), "weight") == [1] * 9
    )
    with pytest.raises(ValueError, match="must be 0 or 1"):
        sampling.balanced_weights(df, "id")


def test_auc_gives_ties_half_credit_and_reports_every_group(spark, either_ordering):
    df = make_df(
        spark,
        group=["a"] * 6 + ["one class", None],
        score=[0.1, 0.4, 0.4, 0.8, nan, None, 1.0, None],
        y=[0, 0, 1, 1, 0, 1, 1, 0],
    )
    assert set(metrics.roc_auc(df, "score", "y", ["group"]).collect()) == {
        ("a", 2, 2, 0.875),
        ("one class", 1, 0, None),
        (None, 0, 0, None),
    }
    assert metrics.roc_auc(df, "score", "y").collect() == [(3, 2, 5.5 / 6)]


def test_accuracy_is_per_fold_and_unweighted(spark):
    df = make_df(spark, fold=[0, 0, 0, 0, 1], y=[0, 0, 0, 1, 1], guess=[0, 0, 0, 0, 1])
    assert sorted(metrics.accuracy(df, "guess", "y", ["fold"]).collect()) == [
        (0, 4, 3, 0.75),
        (1, 1, 1, 1),
    ]
