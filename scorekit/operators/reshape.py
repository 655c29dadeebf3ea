"""Union, align and unpivot DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.functions.sql import (
    array,
    as_double,
    literal,
    lookup,
    quote_identifier,
    quote_identifiers,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stack_tables(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Combine ``tables`` with :func:`union_all`, adding a leading ``source_col`` with each row's table name."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {quote_identifier(source_col)}", "*")
        for name, df in tables.items()
    )


def unstack_table(stacked_df: DataFrame, source_col: str, table_name: str) -> DataFrame:
    """Select the rows that came from ``table_name`` and drop ``source_col``."""
    return stacked_df.where(
        f"{quote_identifier(source_col)} = {literal(table_name)}"
    ).drop(source_col)


def column_difference(left: DataFrame, right: DataFrame) -> list[str]:
    """Return the columns of ``left`` that are not in ``right``."""
    right_cols = set(right.columns)
    return [name for name in left.columns if name not in right_cols]


def align_columns(
    left: DataFrame, right: DataFrame, keep: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Restrict both DataFrames to their common columns, ordered as in ``left``, which also retains ``keep``."""
    left_only_cols = set(column_difference(left, right))
    common_cols = [name for name in left.columns if name not in left_only_cols]
    return left.drop(*left_only_cols.difference(keep)), right.select(
        *quote_identifiers(common_cols)
    )


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions, in a single projection."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def melt(
    df: DataFrame, value_exprs: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``keep``, ``slot`` and ``value``, with one row per input row and expression in ``value_exprs``.

    This lets an operator process any number of columns in one scan and one shuffle. ``slot`` is
    the expression's index, which is cheaper to group and sort by than a name.
    """
    return df.selectExpr(*keep, f"posexplode({array(value_exprs)}) AS (slot, value)")


def melt_numbers(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`melt` to numeric columns, casting them to double and treating NaN as null."""
    melted_df = melt(df, (as_double(df, name) for name in columns), keep)
    return (
        melted_df
        if columns
        else with_expressions(melted_df, {"value": "CAST(value AS DOUBLE)"})
    )


def map_slots_to_names(
    df: DataFrame, names: Iterable[str], output_col: str
) -> DataFrame:
    """Replace ``slot`` with an ``output_col`` holding the slot's name, preserving column order."""
    name_expr = f"{lookup(names, 'string')} AS {quote_identifier(output_col)}"
    return df.selectExpr(
        *(name_expr if c == "slot" else quote_identifier(c) for c in df.columns)
    )


def pad_slots(df: DataFrame, n_slots: int) -> DataFrame:
    """Append a null row per slot, so that grouping by slot returns every slot even for empty input."""
    slots = df.sparkSession.range(0, n_slots, 1, 1).selectExpr("int(id) AS slot")
    return union_all([df, slots])


def to_long(df: DataFrame, keep: Sequence[str], labels: Mapping[str, str]) -> DataFrame:
    """Unpivot a wide table to ``keep``, ``feature`` and ``value``. ``labels`` maps columns to feature names."""
    return map_slots_to_names(
        melt_numbers(df, list(labels), quote_identifiers(keep)),
        labels.values(),
        "feature",
    )
