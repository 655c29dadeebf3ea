"""Ranks and running totals within groups of any size.

A window function sorts each group in a single task. Quantiles, AUC and level ranks have a few groups
that grow with the table, so large groups are range-partitioned first. Running totals are computed
within each range, then offset by the totals of the preceding ranges.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.functions.sql import quote_identifier, quote_identifiers
from scorekit.runtime.workspace import broadcast_if_small, checkpoint

# Session config key: the maximum number of rows of a group to sort in a single task.
TASK_ROWS_SETTING = "spark.scorekit.sortedRowsPerTask"

# Smaller ranges allow more rows to be pruned, but the range totals should stay small enough to broadcast.
_SHORT_RANGE = 256
_MANY_RANGES = 100_000


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, "1000000"))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by the ``by`` columns, with each group in ascending order of the ``order`` columns.

    ``order`` must be unique within a group. Call the constructor directly only for groups of a
    small, fixed size; otherwise use :meth:`of`.
    """

    rows: DataFrame
    by: Sequence[str]
    order: Sequence[str]
    in_ranges: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        max_group_size: int | None = None,
    ) -> "OrderedGroups":
        """Checkpoint and count ``df``, and range-partition it if a group could overload a task.

        The checkpoint and count are skipped if the upper bound ``max_group_size`` fits in one task.
        """
        rows_per_task = get_rows_per_task(df.sparkSession)
        if max_group_size is not None and max_group_size <= rows_per_task:
            return cls(df, by, order)
        checkpointed_df = checkpoint(df)
        n_rows = checkpointed_df.count()
        if n_rows <= rows_per_task:
            return cls(checkpointed_df, by, order)
        return cls(
            _range_partition(checkpointed_df, [*by, *order], n_rows, rows_per_task),
            by,
            order,
            in_ranges=True,
        )

    def where(self, condition: str) -> "OrderedGroups":
        return replace(self, rows=self.rows.where(condition))

    def running_totals(
        self, measures: Sequence[str], needed: str = "true"
    ) -> DataFrame:
        """Add ``<measure>_through`` (inclusive running total), ``<measure>_total`` (group total)
        and ``successor`` (the next row's value of the first order column).

        ``needed`` is a SQL predicate for pruning ranges. It is evaluated on one aggregated row per
        range, with its measures and both totals. Ranges that fail are dropped before the window sort.
        """
        if not self.in_ranges:
            return self._accumulate(self.rows, self.order, measures)
        sort_col = quote_identifier(self.order[0])
        range_key = f"struct({', '.join(quote_identifiers([*self.by, 'range_no']))}) AS range_key"
        range_totals = self.rows.groupBy(*quote_identifiers(self.by), "range_no").agg(
            F.expr(f"min({sort_col}) AS {sort_col}"),
            *(F.expr(f"sum({m}) AS {m}") for m in measures),
        )
        offsets = (
            self._accumulate(range_totals, ["range_no"], measures)
            .where(needed)
            .selectExpr(
                range_key,
                "successor AS next_range",
                *(f"{m}_through - {m} AS {m}_before" for m in measures),
                *(f"{m}_total" for m in measures),
            )
        )
        range_window = _window_spec_sql(["range_key"], self.order)
        return (
            self.rows.selectExpr("*", range_key)
            .join(broadcast_if_small(offsets), "range_key")
            .selectExpr(
                *quote_identifiers(
                    name for name in self.rows.columns if name != "range_no"
                ),
                *(
                    f"{m}_before + {_running_sum_sql(m, range_window)} AS {m}_through"
                    for m in measures
                ),
                *(f"{m}_total" for m in measures),
                f"coalesce(lead({sort_col}) OVER ({range_window}), next_range) AS successor",
            )
        )

    def _accumulate(
        self, df: DataFrame, order: Sequence[str], measures: Sequence[str]
    ) -> DataFrame:
        window = _window_spec_sql(self.by, order)
        unbounded_window = (
            f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )
        return df.selectExpr(
            "*",
            *(f"{_running_sum_sql(m, window)} AS {m}_through" for m in measures),
            *(f"sum({m}) OVER ({unbounded_window}) AS {m}_total" for m in measures),
            f"lead({quote_identifier(self.order[0])}) OVER ({window}) AS successor",
        )

    def with_group_sum(self, df: DataFrame, expression: str, name: str) -> DataFrame:
        """Add the per-group sum of ``expression`` to each row. ``df`` must have the same groups as ``self``."""
        if not self.in_ranges:
            return df.selectExpr(
                "*", f"sum({expression}) OVER ({_window_spec_sql(self.by)}) AS {name}"
            )
        keyed_df = df.withColumn("group_key", F.struct(*quote_identifiers(self.by)))
        group_sums = keyed_df.groupBy("group_key").agg(
            F.expr(f"sum({expression}) AS {name}")
        )
        return keyed_df.join(broadcast_if_small(group_sums), "group_key").drop(
            "group_key"
        )


def _range_partition(
    df: DataFrame, order: Sequence[str], n_rows: int, rows_per_task: int
) -> DataFrame:
    """Sort ``df`` globally and assign an increasing ``range_no`` to each block of consecutive rows.

    Partition bounds are sampled, so the result is checkpointed to keep the range numbers stable.
    """
    n_partitions = max(
        ceil(n_rows / rows_per_task), df.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_range = min(
        max(n_rows // _MANY_RANGES, _SHORT_RANGE), ceil(rows_per_task / 2)
    )
    sorted_df = df.repartitionByRange(
        n_partitions, *quote_identifiers(order)
    ).sortWithinPartitions(*quote_identifiers(order))
    return checkpoint(
        sorted_df.selectExpr(
            "*", f"monotonically_increasing_id() div {rows_per_range} AS range_no"
        )
    )


def _window_spec_sql(by: Sequence[str], order: Sequence[str] = ()) -> str:
    clauses = {"PARTITION BY": by, "ORDER BY": order}
    return " ".join(
        f"{keyword} {', '.join(quote_identifiers(names))}"
        for keyword, names in clauses.items()
        if names
    )


def _running_sum_sql(measure: str, window: str) -> str:
    return f"sum({measure}) OVER ({window} ROWS UNBOUNDED PRECEDING)"


def rank_report(
    report: DataFrame, by: str, tiebreaker: str, rank_col: str
) -> DataFrame:
    """Add a 1-based rank, ordered by the expression ``by`` descending, then by the ``tiebreaker`` column.

    The sort runs in a single task, so use this only for reports with one row per column or per class.
    """
    rank_expr = f"row_number() OVER (ORDER BY {by} DESC, {quote_identifier(tiebreaker)}) AS {quote_identifier(rank_col)}"
    return report.selectExpr("*", rank_expr)
