"""Detect duplicate rows and referential integrity violations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.functions.schema import other_columns
from scorekit.functions.sql import (
    array,
    literal,
    observed,
    quote_identifier,
    quote_identifiers,
)
from scorekit.operators.reshape import union_all
from scorekit.runtime.workspace import broadcast_if_small, checkpoint

# Each group of duplicate rows is salted across this many buckets to avoid skew.
_NUM_SALT_BUCKETS = 1024


def find_duplicate_groups(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Return one row per group of duplicates, with the row count as ``copies``.

    Columns in ``ignore`` are not compared. Comparison is null-safe, and NaN is treated as null.
    """
    compare_cols = other_columns(df, ignore)
    normalized_df = df.selectExpr(
        *(f"{observed(df, name)} AS {quote_identifier(name)}" for name in compare_cols)
    )
    return (
        normalized_df.groupBy(*quote_identifiers(compare_cols))
        .agg(F.expr("count(1) AS copies"))
        .where("copies > 1")
    )


def find_duplicate_rows(
    df: DataFrame, key: str, ignore: Sequence[str] = ()
) -> DataFrame:
    """Find all duplicate rows, comparing every column except the unique ``key`` and those in ``ignore``.

    Returns the excluded columns, the group's lowest key as ``first_id``, and ``group_size``. A first
    pass over 8-byte hashes filters out most rows; the remaining candidates are compared in full.
    """
    passthrough_cols = quote_identifiers([key, *ignore])
    content_sql = ", ".join(
        observed(df, name) for name in other_columns(df, [key, *ignore])
    )
    hashed_df = df.selectExpr(
        *passthrough_cols,
        f"struct({content_sql}) AS content",
        f"pmod(xxhash64({quote_identifier(key)}), {_NUM_SALT_BUCKETS}) AS salt",
    ).selectExpr("*", "xxhash64(content) AS fingerprint")
    duplicate_hashes_df = broadcast_if_small(
        _salted_duplicate_totals(hashed_df, "fingerprint", key).select(
            "fingerprint", "salt"
        )
    )
    candidates_df = checkpoint(
        hashed_df.join(duplicate_hashes_df, ["fingerprint", "salt"], "left_semi")
    )
    groups_df = _salted_duplicate_totals(candidates_df, "content", key).hint("merge")
    return candidates_df.join(groups_df, ["content", "salt"]).select(
        *passthrough_cols, "first_id", "group_size"
    )


def _salted_duplicate_totals(df: DataFrame, group_col: str, key: str) -> DataFrame:
    """Return the totals for each duplicated value, once per salt, to avoid skew when joining them back."""
    return (
        df.groupBy(group_col, "salt")
        .agg(
            F.expr(f"min({quote_identifier(key)}) AS first_id"),
            F.expr("count(1) AS group_size"),
        )
        .selectExpr(
            group_col,
            "salt",
            f"min(first_id) OVER (PARTITION BY {group_col}) AS first_id",
            f"sum(group_size) OVER (PARTITION BY {group_col}) AS group_size",
        )
        .where("group_size > 1")
    )


def check_referential_integrity(
    parent_df: DataFrame, child_dfs: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Report orphans, childless parents and the maximum rows per ``key`` for each child table.

    All tables are counted by key in one shuffle, which avoids join fan-out on duplicate or skewed
    keys and reads the parent only once.
    """
    tables = [parent_df, *child_dfs.values()]
    tagged_df = union_all(
        df.selectExpr(quote_identifier(key), f"{i} AS source")
        for i, df in enumerate(tables)
    )
    key_counts_df = tagged_df.groupBy(quote_identifier(key)).agg(
        *(F.expr(f"count_if(source = {i}) AS rows_{i}") for i in range(len(tables)))
    )
    child_stats_sql = array(
        f"""struct(
            {literal(name)} AS child_table,
            {literal(key)} AS key_column,
            coalesce(sum(rows_{i}), 0) AS n_rows,
            count_if(rows_{i} > 0) AS n_keys,
            coalesce(sum(if(rows_0 = 0, rows_{i}, 0)), 0) AS orphan_rows,
            count_if(rows_0 = 0 AND rows_{i} > 0) AS orphan_keys,
            count_if(rows_0 > 0 AND rows_{i} = 0) AS childless_parents,
            coalesce(max(rows_{i}), 0) AS max_rows_per_key)"""
        for i, name in enumerate(child_dfs, start=1)
    )
    return key_counts_df.selectExpr(f"{child_stats_sql} AS links").selectExpr(
        "inline(links)"
    )
