"""Aggregate a table with many rows per key into one row of features per key."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.functions.schema import sanitize_column_names
from scorekit.functions.sql import (
    array,
    as_double,
    quote_identifier,
    quote_identifiers,
    ratio_or_zero,
)
from scorekit.operators.encoding import Indicator, Level, OneHot
from scorekit.operators.reshape import union_all
from scorekit.runtime.workspace import broadcast_if_small


@dataclass(frozen=True)
class Rollup:
    """Specification of the features to compute per key. Undefined feature values default to 0.

    Features are expressions over *totals* (sums and counts). A single aggregation computes all
    totals, combining the rows of skewed keys before the shuffle. Totals are additive across batches,
    so batch, incremental and streaming jobs share the same definition.

    Attributes:
        prefix: Prefix for the names of mean and share features.
        means: Numeric columns to average, ignoring null and NaN.
        shares: Maps columns to levels; each level yields the fraction of the key's rows with that value.
        row_count: Name of the feature that counts the key's rows.
        distinct: Maps feature names to the column whose distinct non-null values are counted.
        sums: Maps feature names to the column to sum.
        ratios: Maps feature names to (numerator, denominator) columns, giving the ratio of their sums.
        lists_all_levels: Whether ``shares`` lists every possible level of its columns.
    """

    prefix: str = ""
    means: Sequence[str] = ()
    shares: Mapping[str, Sequence[Level]] = field(default_factory=dict)
    row_count: str | None = None
    distinct: Mapping[str, str] = field(default_factory=dict)
    sums: Mapping[str, str] = field(default_factory=dict)
    ratios: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    lists_all_levels: bool = True

    @property
    def _summed(self) -> list[str]:
        ratio_cols = [name for pair in self.ratios.values() for name in pair]
        return list(dict.fromkeys([*self.means, *self.sums.values(), *ratio_cols]))

    @property
    def _indicators(self) -> list[Indicator]:
        return OneHot(self.shares).indicators

    def _is_listed(self, column: str) -> bool:
        return self.lists_all_levels and column in self.shares

    def totals(self, df: DataFrame, key: str) -> DataFrame:
        """Aggregate ``df`` to one row of totals per key. Supports streaming input."""
        agg_exprs = {"total_rows": "count(1)"}
        for i, name in enumerate(self._summed):
            agg_exprs[f"total_sum_{i}"] = f"sum({as_double(df, name)})"
        for i, name in enumerate(self.means):
            agg_exprs[f"total_values_{i}"] = f"count({as_double(df, name)})"
        for i, indicator in enumerate(self._indicators):
            agg_exprs[f"total_level_{i}"] = f"sum(CAST({indicator.test} AS INT))"
        distinct_cols = {
            f"distinct_{i}": c
            for i, c in enumerate(self.distinct.values())
            if not self._is_listed(c)
        }
        if df.isStreaming and distinct_cols:
            # Streaming does not support distinct aggregates, so count deduplicated (key, value) pairs instead.
            deduped_dfs = (
                _deduplicate_key_values(df, key, column, name)
                for name, column in distinct_cols.items()
            )
            df = union_all([df.selectExpr("*", "true AS total_rows"), *deduped_dfs])
            agg_exprs |= {
                name: f"count({name})" for name in ("total_rows", *distinct_cols)
            }
        else:
            agg_exprs |= {
                name: f"count(DISTINCT {quote_identifier(column)})"
                for name, column in distinct_cols.items()
            }
        return df.groupBy(quote_identifier(key)).agg(
            *(F.expr(f"{v} AS {k}") for k, v in agg_exprs.items())
        )

    def totals_through(
        self, df: DataFrame, bridge_df: DataFrame, join_key: str, key: str
    ) -> DataFrame:
        """Compute :meth:`totals` per ``key`` through a bridge table of distinct (join_key, key) pairs.

        Rows are pre-aggregated by ``join_key``. Those totals are materialized because Spark only
        splits a skewed join if neither side comes directly from an aggregation.
        """
        return self.add_totals(
            bridge_df.join(broadcast_if_small(self.totals(df, join_key)), join_key), key
        )

    @staticmethod
    def add_totals(totals: DataFrame, key: str, *extra_aggs: str) -> DataFrame:
        """Sum rows of :meth:`totals` by ``key``, and compute any SQL aggregates in ``extra_aggs``."""
        if any(name.startswith("distinct_") for name in totals.columns):
            raise ValueError(
                "distinct counts do not add up; list the column's levels in `shares`"
            )
        sum_exprs = [
            f"sum({name}) AS {name}"
            for name in totals.columns
            if name.startswith("total_")
        ]
        return totals.groupBy(quote_identifier(key)).agg(
            *map(F.expr, [*sum_exprs, *extra_aggs])
        )

    def totals_from(self, other: "Rollup", totals: DataFrame, key: str) -> DataFrame:
        """Derive :meth:`totals` from the ``totals`` of ``other``, a rollup of the same rows that lists all levels.

        Columns and levels are matched by name. Levels missing from ``other`` get a count of 0, and levels
        found only in ``other`` still contribute to the distinct counts.
        """
        coverage_checks = [(self._summed, other._summed), (self.means, other.means)]
        coverage_checks.append(
            (
                [*self.shares, *self.distinct.values()],
                filter(other._is_listed, other.shares),
            )
        )
        if missing := {
            name
            for required, available in coverage_checks
            for name in set(required) - set(available)
        }:
            raise ValueError(f"the totals do not cover the columns {sorted(missing)}")
        level_cols = {
            indicator: f"total_level_{i}"
            for i, indicator in enumerate(other._indicators)
        }
        return totals.selectExpr(
            quote_identifier(key),
            "total_rows",
            *(
                f"total_sum_{other._summed.index(name)} AS total_sum_{i}"
                for i, name in enumerate(self._summed)
            ),
            *(
                f"total_values_{other.means.index(name)} AS total_values_{i}"
                for i, name in enumerate(self.means)
            ),
            *(
                f"{level_cols.get(indicator, '0L')} AS total_level_{i}"
                for i, indicator in enumerate(self._indicators)
            ),
            *(
                f"{other._levels_met(name)} AS distinct_{i}"
                for i, name in enumerate(self.distinct.values())
            ),
        )

    @property
    def formulas(self) -> list[tuple[str, str]]:
        """Each feature's unsanitized name and its SQL expression over the totals."""
        sum_cols = {name: f"total_sum_{i}" for i, name in enumerate(self._summed)}
        formulas = [(self.row_count, "total_rows")] if self.row_count else []
        for i, name in enumerate(self.means):
            formulas.append(
                (self.prefix + name, ratio_or_zero(sum_cols[name], f"total_values_{i}"))
            )
        for i, indicator in enumerate(self._indicators):
            formulas.append(
                (self.prefix + indicator.label, f"total_level_{i} / total_rows")
            )
        for i, (label, name) in enumerate(self.distinct.items()):
            formulas.append(
                (
                    label,
                    (
                        self._levels_met(name)
                        if self._is_listed(name)
                        else f"distinct_{i}"
                    ),
                )
            )
        for label, name in self.sums.items():
            formulas.append((label, f"coalesce({sum_cols[name]}, 0D)"))
        for label, (numerator, denominator) in self.ratios.items():
            formulas.append(
                (label, ratio_or_zero(sum_cols[numerator], sum_cols[denominator]))
            )
        return formulas

    def _levels_met(self, column: str) -> str:
        """Build SQL that derives a distinct count from the level totals, avoiding a second shuffle."""
        indices = [
            i
            for i, indicator in enumerate(self._indicators)
            if indicator.source == column
        ]
        level_totals = array(f"total_level_{i}" for i in indices)
        return f"bigint(size(array_remove({level_totals}, 0L)))"

    def features(
        self, totals: DataFrame, keep: Sequence[str], names: Sequence[str] | None = None
    ) -> DataFrame:
        """Select the ``keep`` columns and the features, aliasing the features to ``names`` if given."""
        formulas = self.formulas
        names = names or sanitize_column_names((label for label, _ in formulas), keep)
        feature_exprs = (
            f"{sql} AS {quote_identifier(name)}"
            for (_, sql), name in zip(formulas, names)
        )
        return totals.selectExpr(*quote_identifiers(keep), *feature_exprs)

    def apply(self, df: DataFrame, key: str) -> DataFrame:
        """Return ``key`` and the features, with one row per key in ``df``."""
        return self.features(self.totals(df, key), [key])

    def labels(self, reserved_names: Sequence[str]) -> dict[str, str]:
        """Map sanitized column names to the original feature names, avoiding ``reserved_names``."""
        labels = [label for label, _ in self.formulas]
        return dict(zip(sanitize_column_names(labels, reserved_names), labels))


def _deduplicate_key_values(
    stream: DataFrame, key: str, column: str, flag_col: str
) -> DataFrame:
    """Emit a row of ``key`` and ``flag_col`` for the first occurrence of each non-null value per key.

    State is one fixed-size row per (key, value) pair, so a key's values are spread across all tasks. Each task
    deduplicates its own batches first, because Spark would otherwise shuffle every duplicate to the state store.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    pairs = stream.selectExpr(
        f"{quote_identifier(key)} AS key", f"{quote_identifier(column)} AS value"
    ).where("value IS NOT NULL")
    deduped_df = pairs.mapInArrow(deduplicate_batches, pairs.schema).dropDuplicates()
    return deduped_df.selectExpr(
        f"key AS {quote_identifier(key)}", f"true AS {flag_col}"
    )


def left_join_features(
    parent_df: DataFrame, feature_dfs: Sequence[DataFrame], key: str
) -> DataFrame:
    """Left join numeric feature tables, each with one row per key, to ``parent_df``.

    Unmatched keys get zeros; nulls in the parent's own columns are preserved. All joins use the same key,
    so the parent is shuffled at most once. Each table's features are packed into one array for the joins,
    because Spark disables whole-stage codegen for operators with more than 100 columns.
    """
    joined_df, feature_exprs = parent_df, []
    for i, feature_df in enumerate(feature_dfs):
        column_types = {
            quote_identifier(name): sql_type
            for name, sql_type in feature_df.dtypes
            if name != key
        }
        packed_df = feature_df.selectExpr(
            quote_identifier(key), f"{array(column_types)} AS packed_{i}"
        )
        # Force a sort-merge join: Spark sizes arrays as one element and would broadcast far above its threshold.
        joined_df = joined_df.join(packed_df.hint("merge"), key, "left")
        feature_exprs += [
            f"coalesce(CAST(get(packed_{i}, {position}) AS {sql_type}), 0) AS {name}"
            for position, (name, sql_type) in enumerate(column_types.items())
        ]
    return joined_df.selectExpr(*quote_identifiers(parent_df.columns), *feature_exprs)


def add_rollups(
    parent_df: DataFrame, children: Sequence[tuple[Rollup, DataFrame]], key: str
) -> tuple[DataFrame, dict[str, str]]:
    """Return ``parent_df`` with each child table's features, and a map of new columns to unsanitized names."""
    return add_features(
        parent_df,
        [(rollup, rollup.totals(child_df, key)) for rollup, child_df in children],
        key,
    )


def add_features(
    parent_df: DataFrame, children: Sequence[tuple[Rollup, DataFrame]], key: str
) -> tuple[DataFrame, dict[str, str]]:
    """Like :func:`add_rollups`, but takes precomputed totals for each child table."""
    labels, feature_dfs = {}, []
    for rollup, totals in children:
        new_labels = rollup.labels([*parent_df.columns, *labels])
        feature_dfs.append(rollup.features(totals, [key], list(new_labels)))
        labels |= new_labels
    return left_join_features(parent_df, feature_dfs, key), labels
