"""One-hot encode categorical columns as 0/1 indicator columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from scorekit.functions.schema import other_columns, sanitize_column_names
from scorekit.functions.sql import (
    array,
    literal,
    lookup,
    quote_identifier,
    quote_identifiers,
)
from scorekit.operators.ordering import OrderedGroups
from scorekit.operators.profiling import (
    column_profile,
    find_high_cardinality_columns,
    value_counts,
)
from scorekit.operators.reshape import (
    melt,
    map_slots_to_names,
    stack_tables,
    to_long,
    with_expressions,
)

# Session config for the maximum number of levels to encode. Far more suggests an ID, not a category.
MAX_LEVELS_SETTING = "spark.scorekit.maxLevels"

Level = str | int | float


def format_level(level: Level) -> str:
    """Format a level for use in a column name. Floats use the shortest plain decimal: 0.05, 10000.0."""
    return (
        np.format_float_positional(level, trim="0")
        if isinstance(level, float)
        else str(level)
    )


def get_max_levels(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_LEVELS_SETTING, "10000"))


def collect_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[Level]]:
    """Collect each column's distinct non-null values in one scan, sorted ascending (strings by code point).

    Raises ``ValueError`` rather than truncating if the total exceeds the ``MAX_LEVELS_SETTING`` limit.
    """
    if not columns:
        return {}
    limit = get_max_levels(df.sparkSession)
    level_rows = (
        value_counts(df, columns).select("column_name", "level").take(limit + 1)
    )
    if len(level_rows) > limit:
        raise ValueError(
            f"{list(columns)} have too many levels; raise {MAX_LEVELS_SETTING} from {limit}"
        )
    raw_levels = {name: [] for name in columns}
    for name, level in level_rows:
        raw_levels[name].append(level)
    return {
        name: sorted(map(_python_type(df, name), raw_levels[name])) for name in columns
    }


def _python_type(df: DataFrame, name: str) -> type:
    data_type = df.schema[name].dataType
    if isinstance(data_type, NumericType):
        return int if isinstance(data_type, IntegralType) else float
    return str


def low_cardinality_columns(
    df: DataFrame, columns: Sequence[str], max_distinct: int
) -> list[str]:
    """Return the ``columns`` that have at most ``max_distinct`` distinct non-null values."""
    high_cardinality_cols = set(
        find_high_cardinality_columns(df, columns, than=max_distinct)
    )
    return [name for name in columns if name not in high_cardinality_cols]


def categorize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert low-cardinality numeric columns to strings formatted by :func:`format_level`."""

    def build_mapping_sql(name: str, levels: list[Level]) -> str:
        pairs = ", ".join(
            f"{literal(level)}, {literal(format_level(level))}" for level in levels
        )
        return (
            f"map({pairs})[{quote_identifier(name)}]"
            if levels
            else "CAST(NULL AS STRING)"
        )

    levels_by_column = collect_levels(df, columns)
    return with_expressions(
        df, {name: build_mapping_sql(name, levels_by_column[name]) for name in columns}
    )


class Indicator(NamedTuple):
    source: str
    level: Level

    @property
    def label(self) -> str:
        return f"{self.source}_{format_level(self.level)}"

    @property
    def test(self) -> str:
        return f"{quote_identifier(self.source)} <=> {literal(self.level)}"


@dataclass(frozen=True)
class OneHot:
    """One-hot encoder that replaces each column with one ``<column>_<level>`` indicator per level.

    Nulls and values not in ``levels`` are encoded as all zeros.
    """

    levels: Mapping[str, Sequence[Level]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], drop_first: bool = False
    ) -> "OneHot":
        """Learn the levels. With ``drop_first``, each column's first level is its baseline."""
        levels_by_column = collect_levels(df, columns)
        return cls(
            {
                name: levels[1:] if drop_first else levels
                for name, levels in levels_by_column.items()
            }
        )

    @property
    def indicators(self) -> list[Indicator]:
        return [
            Indicator(name, level)
            for name, levels in self.levels.items()
            for level in levels
        ]

    def labels(self, df: DataFrame) -> dict[str, str]:
        """Map the columns of ``transform(df)`` to their unsanitized names, which may differ only in case."""
        passthrough_cols = other_columns(df, self.levels)
        labels = [indicator.label for indicator in self.indicators]
        return dict(
            zip(
                passthrough_cols + sanitize_column_names(labels, passthrough_cols),
                passthrough_cols + labels,
            )
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Return the passthrough columns followed by the indicator columns in order."""
        exprs = quote_identifiers(other_columns(df, self.levels))
        exprs += [f"CAST({indicator.test} AS INT)" for indicator in self.indicators]
        names = quote_identifiers(self.labels(df))
        return df.selectExpr(*(f"{expr} AS {name}" for expr, name in zip(exprs, names)))

    def _positions(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the ``position`` of the active indicator, if any, for each row and encoded column.

        This is a sparse representation, so its cost does not grow with the number of zeros.
        """
        position_exprs, offset = [], 0
        for name, levels in self.levels.items():
            level_index_sql = f"nullif(array_position({array(map(literal, levels))}, {quote_identifier(name)}), 0)"
            position_exprs.append(
                f"{level_index_sql} + {offset - 1}" if levels else "NULL"
            )
            offset += len(levels)
        long_df = melt(df, position_exprs, quote_identifiers(keep))
        return long_df.selectExpr(
            *quote_identifiers(keep), "slot", "int(value) AS position"
        )

    def _name_positions(self, positions_df: DataFrame) -> DataFrame:
        label_sql = lookup(
            (indicator.label for indicator in self.indicators), "string", "position"
        )
        named_df = map_slots_to_names(
            positions_df.where("position IS NOT NULL"), self.levels, "column_name"
        )
        return named_df.selectExpr(
            "* EXCEPT (position)", f"{label_sql} AS indicator", "position"
        )

    def set_indicators(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return a row for each indicator equal to 1. ``position`` is its zero-based index among all indicators."""
        return self._name_positions(self._positions(df, keep))

    def nonzero_cells(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the non-zero cells of ``transform(df)`` in long format: ``keep``, ``feature`` and ``value``."""
        numeric_cols = {name: name for name in other_columns(df, [*keep, *self.levels])}
        indicators_df = self.set_indicators(df, keep).selectExpr(
            *quote_identifiers(keep), "indicator", "1D"
        )
        return (
            to_long(df, keep, numeric_cols)
            .where("NOT value <=> 0")
            .union(indicators_df)
        )

    def profile(self, df: DataFrame) -> DataFrame:
        """Profile missing, distinct and non-zero values per column after encoding ``df``, the data used to fit."""
        numeric_profile_df = column_profile(
            df, other_columns(df, self.levels)
        ).selectExpr(
            "column_name AS source_column",
            "column_name",
            "'numeric' AS kind",
            "missing_percent",
            "n_distinct",
            "n_nonzero",
        )
        counts_df = (
            self._positions(df)
            .groupBy("slot", "position")
            .count()
            .selectExpr(
                "*", "least(count(1) OVER (PARTITION BY slot), 2) AS n_distinct"
            )
        )
        return numeric_profile_df.union(
            self._name_positions(counts_df).selectExpr(
                "column_name", "indicator", "'indicator'", "0D", "n_distinct", "count"
            )
        )


def count_levels_by_table(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count ``train_rows`` and ``test_rows`` for each ``column_name`` and non-null ``level`` in either table."""
    splits = {"train": train_df, "test": test_df}
    return (
        stack_tables(
            {split: value_counts(df, columns) for split, df in splits.items()}, "side"
        )
        .groupBy("column_name", "level")
        .agg(
            *(
                F.expr(f"sum(if(side = '{split}', n_rows, 0)) AS {split}_rows")
                for split in splits
            )
        )
    )


def compare_indicators(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare the indicators two tables would get if encoded separately with the first level dropped.

    Only those marked ``kept`` would remain after aligning the schemas, which is why jobs fit one encoder.
    """
    level_groups = OrderedGroups.of(
        count_levels_by_table(train_df, test_df, columns), ["column_name"], ["level"]
    )
    in_train, in_test = (
        f"{column} > 0 AND {column}_through > {column}"
        for column in ("train_rows", "test_rows")
    )
    return (
        level_groups.running_totals(["train_rows", "test_rows"])
        .where(f"{in_train} OR {in_test}")
        .selectExpr(
            "column_name",
            "level",
            f"{in_train} AS in_train",
            f"{in_test} AS in_test",
            f"{in_train} AND {in_test} AS kept",
            "train_rows",
            "test_rows",
        )
    )
