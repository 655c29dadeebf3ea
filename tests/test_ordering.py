from itertools import accumulate
from math import nan
from random import Random

import numpy as np
import pytest

from scorekit.operators.ordering import TASK_ROWS_SETTING, OrderedGroups
from scorekit.operators.quantiles import (
    Histogram,
    approx_quantile_edges,
    quantile_edges,
)
from tests.support import column, make_df, session_settings


def test_running_totals_reset_for_each_group(spark, either_ordering):
    groups = ["a"] * 20 + [None] * 7 + ["b"]
    df = make_df(spark, id=range(28), group=groups, n=range(28)).repartition(3)
    totals_df = OrderedGroups.of(df, ["group"], ["id"]).running_totals(["n"])
    assert column(totals_df, "n_through") == [
        *accumulate(range(20)),
        *accumulate(range(20, 27)),
        27,
    ]
    assert column(totals_df, "n_total") == [190] * 20 + [161] * 7 + [27]
    assert column(totals_df, "successor") == [
        *range(1, 20),
        None,
        *range(21, 27),
        None,
        None,
    ]


def test_large_group_is_split_into_balanced_range_partitions(spark):
    df = spark.range(4000).selectExpr("'only' AS group", "1e9 + exp(id / 400) AS x")
    with session_settings(spark, {TASK_ROWS_SETTING: "200"}):
        range_sizes_df = (
            OrderedGroups.of(df, ["group"], ["x"]).rows.groupBy("range_no").count()
        )
    assert max(column(range_sizes_df, "count", by="range_no")) < 400


def test_single_quantile_is_interpolated(spark):
    df = make_df(spark, x=[10.0, 0.0, 30.0], blank=[nan] * 3)
    assert Histogram.of(df, ["x", "blank"]).quantile(0.1) == [2.0, None]


def test_approx_quantile_edges_stay_within_rank_error_bound(spark):
    df = spark.range(0, 200_000, 1, 16).selectExpr(
        "exp(id / 2e4) AS rising", "if(id % 3 = 0, 0, hash(id)) AS lumpy"
    )
    arrow_table = df.toArrow()
    for row in approx_quantile_edges(df, df.columns, 20).collect():
        values = arrow_table[row.column_name].to_numpy()
        quantile = row.edge_no / 20
        assert row.edge in values and row.n_values == len(values)
        assert np.mean(values < row.edge) <= (quantile + 0.001 if row.edge_no else 0)
        assert np.mean(values <= row.edge) >= (
            quantile - 0.001 if row.edge_no < 20 else 1
        )
