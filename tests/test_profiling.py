from math import nan

import pytest

from scorekit.operators import integrity, profiling
from scorekit.runtime import workspace
from tests.support import column, make_df


def test_column_profile_compares_values_in_native_type(spark):
    df = make_df(
        spark,
        big=[2**60, 2**60 + 1, None, None],
        x=[0.0, -0.0, nan, 1.0],
        text=["", "a", "A", "a "],
    )
    profile_df = profiling.column_profile(df)
    assert column(profile_df, "n_distinct", by="position") == [2, 2, 4]
    assert column(profile_df, "missing_percent", by="position") == [50, 25, 0]


def test_cardinality_thresholds_are_exact_at_the_boundary(spark):
    cardinalities = (10, 999, 1000, 1001, 5000)
    df = spark.range(5000).selectExpr(
        *(f"id % {cardinality} AS n{cardinality}" for cardinality in cardinalities)
    )
    assert profiling.find_high_cardinality_columns(df, df.columns, than=1000) == [
        "n1001",
        "n5000",
    ]


def test_levels_rank_by_count_and_then_by_code_point(spark, either_ordering):
    counts_df = profiling.value_counts(
        make_df(spark, x=["😀", "～", "b", "b", "a", "B", None]), ["x"]
    )
    ranked_df = profiling.rank_levels(counts_df)
    assert column(ranked_df, "level", by="level_rank") == ["b", "B", "a", "～", "😀"]
    assert column(ranked_df, "share", by="level_rank") == [1 / 3] + [1 / 6] * 4


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_reports_every_row_of_large_duplicate_group(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", broadcast_rows)
    df = spark.range(1, 9001).selectExpr("id", "if(id % 3 = 0, NULL, id) AS x")
    duplicates_df = integrity.find_duplicate_rows(df, "id")
    assert sorted(duplicates_df.collect()) == [(i, 3, 3000) for i in range(3, 9001, 3)]


def test_hash_collisions_are_not_reported_as_duplicates(spark):
    # Spark's hash skips nulls, so the first two rows collide.
    df = make_df(spark, id=range(4), a=[1.0, None, nan, None], b=[None, 1.0, 0.0, -0.0])
    assert column(integrity.find_duplicate_rows(df, "id"), "id") == [2, 3]


def test_duplicate_parent_keys_do_not_cause_join_fanout(spark):
    parent_df = make_df(spark, k=[1, 1, 2, 3])
    child_df = make_df(spark, k=[1, 1, 1, 8, 8, 9])
    report_df = integrity.check_referential_integrity(
        parent_df, {"full": child_df, "empty": child_df.limit(0)}, "k"
    )
    assert sorted(report_df.collect()) == [
        ("empty", "k", 0, 0, 0, 0, 3, 0),
        ("full", "k", 6, 3, 3, 2, 2, 3),
    ]
