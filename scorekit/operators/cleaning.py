"""Fill missing values, recode flags and sentinels, and exclude rows by key."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from scorekit.functions.sql import Scalar, literal, observed, quote_identifier
from scorekit.operators.reshape import with_expressions


def _typed_literal(df: DataFrame, column: str, value: Scalar) -> str:
    return f"CAST({literal(value)} AS {df.schema[column].dataType.simpleString()})"


def fill_constant(
    df: DataFrame, columns: Sequence[str], value: int | float
) -> DataFrame:
    """Fill null and NaN with ``value`` cast to each column's type, including string columns."""
    return with_expressions(
        df,
        {
            name: f"coalesce({observed(df, name)}, {_typed_literal(df, name, value)})"
            for name in columns
        },
    )


def map_flags(df: DataFrame, codes: Mapping[str, Mapping[str, int]]) -> DataFrame:
    """Map the given string columns to integer codes. Unmapped values become null."""

    def build_case_sql(name: str) -> str:
        branches = (
            f"WHEN {literal(text)} THEN {code}" for text, code in codes[name].items()
        )
        return f"CASE {quote_identifier(name)} {' '.join(branches)} END"

    return with_expressions(df, {name: build_case_sql(name) for name in codes})


def exclude_keys(df: DataFrame, exclusions_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` is not in ``exclusions_df``, which may be large and have duplicate keys."""
    return df.join(
        exclusions_df.select(quote_identifier(key)).distinct(), key, "left_anti"
    )


@dataclass(frozen=True)
class Sentinel:
    """A value that a source system writes in a numeric column to mean "not applicable"."""

    column: str
    value: int | float | None

    @classmethod
    def largest(cls, df: DataFrame, column: str) -> "Sentinel":
        """Use the column's maximum as its sentinel."""
        return cls(column, df.selectExpr(f"max({observed(df, column)})").first()[0])

    def constant(self, df: DataFrame) -> str:
        return _typed_literal(df, self.column, self.value)

    def matches(self, df: DataFrame) -> str:
        return f"coalesce({quote_identifier(self.column)} = {self.constant(df)}, false)"

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the sentinel with null."""
        replacement_sql = (
            f"if({self.matches(df)}, NULL, {quote_identifier(self.column)})"
        )
        return with_expressions(df, {self.column: replacement_sql})
