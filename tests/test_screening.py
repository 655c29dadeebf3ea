from math import log, nan
from random import Random

import numpy as np
import pytest

from scorekit.operators import binning, evidence
from scorekit.operators.ordering import TASK_ROWS_SETTING
from scorekit.operators.quantiles import Histogram
from scorekit.plans import screening, screening_sql
from tests.support import assert_same_rows, column, make_df, run_sql, session_settings

SAMPLE_DATA = {"x": range(1, 13), "y": [0, 0, 0, 0, 1, 1, 0, 0, 1, 1, 1, 0]}


def test_bins_are_right_closed_and_out_of_range_values_get_null(spark):
    values_df = make_df(
        spark, id=range(8), slot=[0] * 7 + [1], value=[0, 1, 2, 2.5, 4, 4.5, None, 1]
    )
    edges_df = make_df(spark, slot=[0, 1], edges=[[1.0, 2.0, 3.0, 4.0], [1.0]])
    assert column(binning.assign_bins(values_df, edges_df, 3), "bin") == [
        None,
        0,
        0,
        1,
        2,
        None,
        None,
        None,
    ]


def test_spearman_uses_average_rank_for_tied_rates(spark):
    histogram = Histogram.of(make_df(spark, **SAMPLE_DATA), ["x"], "y")
    correlations_df = binning.bin_spearman(histogram, max_bins=4)
    assert column(correlations_df, "spearman", by="n_bins") == [1, 1, 0.632455532]


@pytest.mark.parametrize(
    ("others", "bins"),
    [
        ([1, 2, 5], [(0, 1, 8), (1, 5, 2)]),
        ([0.25, 0.5, 1], [(0, 1, 10)]),
        ([-8, -3, -1], [(-8, 0, 10), (0, 1, 0)]),
    ],
)
def test_median_fallback_bins_cover_all_values(spark, others, bins):
    histogram = Histogram.of(make_df(spark, x=[0.0] * 7 + others), ["x"])
    actual_df = binning.fallback_bins(histogram).select(
        "lower_edge", "upper_edge", "n_rows"
    )
    assert sorted(actual_df.collect()) == bins


def test_numeric_woe_uses_finest_monotonic_binning(spark):
    bins_df = evidence.woe_numeric(
        make_df(spark, **SAMPLE_DATA), ["x"], "y", max_bins=4
    )
    assert column(bins_df, "max_value", by="bin") == [4, 8, 12]
    assert column(bins_df, "woe", by="bin") == pytest.approx(
        [0, 0.336472, 1.435085], abs=1e-6
    )
    assert column(bins_df, "iv", by="bin") == pytest.approx([0.694493] * 3, abs=1e-6)


def test_single_class_bin_has_zero_woe_and_nulls_sort_last(spark, either_ordering):
    df = make_df(
        spark, x=[*"AAAABBBBCC", None, None], y=[1, 0, 0, 0, 1, 1, 1, 0, 0, 0, 1, 0]
    )
    bins_df = evidence.woe_discrete(df, ["x"], "y")
    assert column(bins_df, "level", by="bin") == ["A", "B", "C", None]
    assert column(bins_df, "woe", by="bin") == pytest.approx(
        [-0.76214, 1.435085, 0, 0.336472], abs=1e-6
    )
    assert column(bins_df, "iv", by="bin") == pytest.approx([0.849469] * 4, abs=1e-6)


def test_null_counts_as_distinct_value_when_choosing_binning_strategy(spark):
    df = make_df(
        spark,
        flag=[0, 0, 0, 1, 1],
        gappy=[0, 0, 0, 1, None],
        yes=[True] * 4 + [False],
        y=[0] * 5,
    )
    bins_df = evidence.woe_table(df, ["flag", "gappy", "yes"], "y")
    actual_df = bins_df.select(
        "var_name", "bin", "level", "min_value", "max_value", "woe", "iv"
    )
    assert sorted(actual_df.collect()) == [
        ("flag", 0, None, 0, 0, None, 0),
        ("flag", 1, None, 1, 1, None, 0),
        ("gappy", 0, None, 0, 1, None, 0),
        ("gappy", 1, None, None, None, None, 0),
        ("yes", 0, "false", None, None, None, 0),
        ("yes", 1, "true", None, None, None, 0),
    ]


def test_woe_table_matches_sql_with_range_partitioning(spark, awkward_dir):
    with session_settings(spark, {TASK_ROWS_SETTING: "50"}):
        bins_df = screening.woe_table(spark, awkward_dir)
    assert_same_rows(bins_df, run_sql(screening_sql.WOE_TABLE_SQL, awkward_dir))


def test_job_count_does_not_grow_with_column_count(spark):
    def count_jobs(n_columns: int) -> int:
        columns = {
            f"x{i}": [(7 * row + i) % 23 for row in range(40)] for i in range(n_columns)
        }
        spark.sparkContext.setJobGroup(f"screening {n_columns}", "")
        evidence.woe_table(
            make_df(spark, y=[0, 1] * 20, **columns), list(columns), "y"
        ).collect()
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(
                f"screening {n_columns}"
            )
        )

    assert count_jobs(40) <= count_jobs(2) + 2


def test_approx_woe_has_exact_counts_for_approximate_edges(spark):
    rng = np.random.default_rng(0)
    x = np.where(rng.random(5000) < 0.35, 0, rng.normal(size=5000))
    y = (rng.random(5000) < 1 / (1 + np.exp(2 - x))).astype(int)
    x[:100] = nan
    bins = (
        evidence.approx_woe(make_df(spark, x=x, y=y).repartition(4), ["x"], "y")
        .sort("bin")
        .collect()
    )

    assert [row.bin for row in bins] == list(range(11))
    edges = [row.upper_edge for row in bins[1:]]
    assert edges == sorted(edges) and edges[-1] == np.nanmax(x) and len(set(edges)) < 10
    bin_indices = np.where(np.isnan(x), 0, np.searchsorted(edges, x) + 1)
    iv = 0
    for row in bins:
        assert [row.nonevent, row.event] == np.bincount(
            y[bin_indices == row.bin], minlength=2
        ).tolist()
        event_share = row.event / y.sum()
        nonevent_share = row.nonevent / (1 - y).sum()
        assert row.woe == pytest.approx(
            log(event_share / nonevent_share) if event_share * nonevent_share else 0
        )
        iv += (event_share - nonevent_share) * row.woe
    assert bins[0].iv == pytest.approx(iv)
