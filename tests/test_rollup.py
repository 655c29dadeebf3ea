from dataclasses import replace
from math import nan

import pytest

from scorekit.operators.rollup import Rollup, add_rollups
from scorekit.plans.features import add_all_features
from scorekit.plans.lending import APPLICANT_HISTORY, TRAIN
from scorekit.sources.tables import load_tables
from tests.support import assert_same_rows, make_df, physical_plan, session_settings

ROLLUP = Rollup(
    "loan_",
    means=["credit"],
    shares={"kind": ["Car", "Card"]},
    row_count="n_loans",
    distinct={"n_kinds": "kind"},
    ratios={"debt_ratio": ("debt", "credit")},
)


@pytest.fixture
def loans(spark):
    return make_df(
        spark,
        id=[1, 1, 1, 2, 3, 9],
        kind=["Card", "Car", None, "Card", "Card", "Car"],
        credit=[100, 300, nan, 0, None, 5],
        debt=[50, None, 150, 40, 0, 5],
    )


def test_fills_undefined_features_with_zero_and_preserves_parent_nulls(spark, loans):
    parent_df = make_df(spark, id=[1, 2, 3, 4], own=[None, 2, 3, 4])
    enriched_df, labels = add_rollups(parent_df, [(ROLLUP, loans)], "id")
    assert list(labels) == [
        "n_loans",
        "loan_credit",
        "loan_kind_Car",
        "loan_kind_Card",
        "n_kinds",
        "debt_ratio",
    ]
    assert sorted(enriched_df.collect()) == [
        (1, None, 3, 200, 1 / 3, 1 / 3, 2, 0.5),
        (2, 2, 1, 0, 0, 1, 1, 0),
        (3, 3, 1, 0, 0, 1, 1, 0),
        (4, 4, 0, 0, 0, 0, 0, 0),
    ]


def test_distinct_counts_match_with_and_without_shares(loans):
    direct_df, derived_df = (
        rollup.apply(loans, "id") for rollup in (replace(ROLLUP, shares={}), ROLLUP)
    )
    assert_same_rows(direct_df, derived_df.select(direct_df.columns))


def test_merged_partial_totals_match_full_aggregation(loans):
    partials = [
        ROLLUP.totals(loans.where(predicate), "id")
        for predicate in ("debt <=> 50", "NOT debt <=> 50")
    ]
    merged_df = ROLLUP.add_totals(partials[0].union(partials[1]), "id")
    assert_same_rows(ROLLUP.features(merged_df, ["id"]), ROLLUP.apply(loans, "id"))


def test_add_totals_rejects_non_additive_distinct_counts(loans):
    with pytest.raises(ValueError, match="do not add up"):
        ROLLUP.add_totals(replace(ROLLUP, shares={}).totals(loans, "id"), "id")


def test_feature_table_shuffles_each_table_once_and_preaggregates_history(
    spark, tiny_dir
):
    tables = load_tables(spark, tiny_dir, [TRAIN, *APPLICANT_HISTORY])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(add_all_features(tables[TRAIN], tables)[0])
    assert plan.count("Exchange") == plan.count("FileScan") == 6
    assert plan.count("functions=[partial_") == 5
    assert "booked_at" not in plan and "sk_id_prev" not in plan
