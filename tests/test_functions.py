from decimal import ROUND_HALF_EVEN, Decimal
from math import inf, nan

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scorekit.functions import scalar, schema, sql
from tests.extracts import EDGE_CASE_LEVELS
from tests.support import column, make_df


def test_sql_literals_round_trip(spark):
    values = [*EDGE_CASE_LEVELS, "\0", 0.1, -1e-300, 1e22, inf, -(2**63), True, None]
    assert list(spark.range(1).selectExpr(*map(sql.literal, values)).first()) == values


def test_sanitized_column_names_round_trip_through_parquet(spark, tmp_path):
    names = schema.sanitize_column_names(
        [f"x_{level}" for level in (*EDGE_CASE_LEVELS, "I", "i", "İ", "ı")]
    )
    spark.range(1).selectExpr(
        *(f"{i} AS {sql.quote_identifier(name)}" for i, name in enumerate(names))
    ).write.parquet(str(tmp_path / "wide"))
    row = (
        spark.read.parquet(str(tmp_path / "wide"))
        .selectExpr(*sql.quote_identifiers(names))
        .first()
    )
    assert row.asDict() == {name: i for i, name in enumerate(names)}


@given(st.lists(st.text("aAb#2", max_size=3)))
def test_sanitized_column_names_never_collide(labels):
    names = schema.sanitize_column_names(labels, taken=["a"])
    assert len({"a", *map(str.lower, names)}) == len(labels) + 1
    assert all(name.startswith(label) for name, label in zip(names, labels))


@pytest.mark.parametrize("digits", [0, 2])
def test_percentages_round_half_to_even(spark, digits):
    pairs = [
        (1, 8),
        (3, 8),
        (201, 20_000),
        (203, 20_000),
        (1, 3),
        (2, 3),
        (0, 5),
        (10**13, 10**13),
    ]
    counts_df = make_df(
        spark, id=range(len(pairs) + 1), **dict(zip("ab", zip(*pairs, (0, 0))))
    )
    result_df = counts_df.selectExpr(
        "id", f"{sql.rounded_percent('a', 'b', digits)} AS percent"
    )
    precision = Decimal(10) ** -digits
    expected = [
        float((Decimal(100 * a) / b).quantize(precision, ROUND_HALF_EVEN))
        for a, b in pairs
    ]
    assert column(result_df, "percent") == [*expected, None]


def test_selects_columns_by_type_name_range_and_position(spark):
    df = make_df(spark, a=[1], b=["x"], c=[1.5], d=[True], e=["y"])
    assert schema.numeric_columns(df, exclude=["a"]) == ["c"]
    assert schema.text_columns(df) == ["b", "e"]
    assert schema.columns_between(df, "b", "d") == ["b", "c", "d"]
    assert schema.columns_at(df, 4, range(0, 2)) == ["e", "a", "b"]
    with pytest.raises(ValueError, match="no column 'z'"):
        schema.columns_between(df, "a", "z")


def test_ratios_and_flags_treat_nan_as_missing(spark):
    df = make_df(
        spark,
        id=range(8),
        a=[3.0, nan, 1.0, None, 0.0, -5.0, 1e300, -1.0],
        b=[2.0, 1.0, nan, 1.0, 0.0, 0.0, 1.0, 4.0],
    ).select(
        "id",
        scalar.greater_flag("a", "b").alias("flag"),
        scalar.percent_ratio("a", "b").alias("percent"),
        scalar.finite_ratio("a", "b").alias("ratio"),
    )
    assert column(df, "flag") == [True, False, False, False, False, False, True, False]
    assert column(df, "percent") == [150, None, None, None, None, None, 1e302, -25]
    assert column(df, "ratio") == [1.5, None, None, None, None, 0, 0, -0.25]


def test_replaces_infinities_and_preserves_nulls(spark):
    df = make_df(spark, id=range(4), x=[inf, -inf, None, 2.0])
    assert column(df.withColumn("x", scalar.replace_infinite(F.col("x"))), "x") == [
        0,
        0,
        None,
        2,
    ]
