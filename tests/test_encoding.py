from math import nan

import pytest

from scorekit.operators.cleaning import Sentinel, exclude_keys, fill_constant, map_flags
from scorekit.operators.encoding import (
    MAX_LEVELS_SETTING,
    OneHot,
    categorize,
    low_cardinality_columns,
)
from scorekit.operators.reshape import (
    align_columns,
    column_difference,
    stack_tables,
    unstack_table,
)
from tests.support import column, make_df, session_settings


def test_one_hot_encodes_null_baseline_and_unseen_levels_as_zeros(spark):
    encoder = OneHot.fit(
        make_df(spark, x=["c", "a", "b", None]), ["x"], drop_first=True
    )
    encoded_df = encoder.transform(make_df(spark, id=range(4), x=["a", "b", "d", None]))
    assert encoded_df.columns == ["id", "x_b", "x_c"]
    assert sorted(encoded_df.collect()) == [(0, 0, 0), (1, 1, 0), (2, 0, 0), (3, 0, 0)]


def test_one_hot_levels_are_case_sensitive(spark):
    df = make_df(spark, id=range(3), x_shop=[7, 8, 9], x=["Shop", "shop", "shop "])
    encoder = OneHot.fit(df, ["x"])
    assert list(encoder.labels(df).values()) == [
        "id",
        "x_shop",
        "x_Shop",
        "x_shop",
        "x_shop ",
    ]
    assert sorted(encoder.transform(df).collect()) == [
        (0, 7, 1, 0, 0),
        (1, 8, 0, 1, 0),
        (2, 9, 0, 0, 1),
    ]


def test_one_hot_enforces_configurable_max_levels(spark):
    df = make_df(spark, x="abcd")
    with session_settings(spark, {MAX_LEVELS_SETTING: "3"}), pytest.raises(
        ValueError, match="too many"
    ):
        OneHot.fit(df, ["x"])
    with session_settings(spark, {MAX_LEVELS_SETTING: "4"}):
        assert OneHot.fit(df, ["x"]).levels == {"x": list("abcd")}


def test_categorize_formats_numbers_without_scientific_notation(spark):
    df = make_df(
        spark,
        id=range(5),
        x=[1e-5, 1e22, -0.0, 0.0, nan],
        n=[2**60 + 1, -3, 0, 0, None],
    )
    categorized_df = categorize(df, ["x", "n"])
    assert column(categorized_df, "x") == [
        "0.00001",
        f"1{'0' * 22}.0",
        "0.0",
        "0.0",
        None,
    ]
    assert column(categorized_df, "n") == [str(2**60 + 1), "-3", "0", "0", None]


def test_fill_value_counts_towards_cardinality(spark):
    df = make_df(spark, thirty=[*range(29), None, None], more=[*range(30), None])
    assert low_cardinality_columns(
        fill_constant(df, df.columns, 10000), df.columns, 30
    ) == ["thirty"]


def test_fill_constant_casts_value_to_each_column_type(spark):
    df = make_df(
        spark, id=[0, 1], n=[None, 1], x=[nan, 0.5], text=[None, ""], kept=[None, 1]
    )
    filled_df = fill_constant(df, ["n", "x", "text"], 10000)
    assert filled_df.dtypes == df.dtypes
    assert sorted(filled_df.collect()) == [
        (0, 10000, 10000.0, "10000", None),
        (1, 1, 0.5, "", 1),
    ]


def test_unmapped_flags_become_null(spark):
    df = make_df(spark, id=range(4), x=["Y", "N", "y", None])
    assert column(map_flags(df, {"x": {"Y": 1, "N": 0}}), "x") == [1, 0, None, None]


def test_sentinel_replaces_only_fitted_maximum_with_null(spark):
    sentinel = Sentinel.largest(make_df(spark, x=[-5, 999, nan]), "x")
    cleaned_df = sentinel.transform(
        make_df(spark, id=range(4), x=[-7, 999, 1000, None])
    )
    assert column(cleaned_df, "x") == [-7, None, 1000, None]


def test_exclude_keys_drops_matches_and_keeps_null_keys(spark):
    filtered_df = exclude_keys(
        make_df(spark, id=[1, 2, 2, None]), make_df(spark, id=[1, 1, 9, None]), "id"
    )
    assert column(filtered_df, "id") == [2, 2, None]


def test_stack_unions_by_name_and_unstack_selects_source_rows(spark):
    stacked_df = stack_tables(
        {"a": make_df(spark, x=[1], y=[2]), "b": make_df(spark, y=[3, 3])}, "from"
    )
    assert unstack_table(stacked_df, "from", "b").collect() == [(None, 3), (None, 3)]


def test_align_columns_keeps_shared_columns_and_label(spark):
    left = make_df(spark, a=[1], y=[1], b=[1], c=[1])
    right = make_df(spark, d=[1], b=[1], a=[1])
    assert column_difference(left, right) == ["y", "c"]
    assert [df.columns for df in align_columns(left, right, keep=["y"])] == [
        ["a", "y", "b"],
        ["a", "b"],
    ]
