"""Missing value imputation for numeric columns, using column means or chained regressions.

Chained regressions (van Buuren and Groothuis-Oudshoorn, 2011) regress each column on all the others
for up to ten iterations. One table scan per fit would add up to hundreds of scans, but a regression
only needs a moment matrix, and :mod:`scorekit.models.moments` computes many of those in one scan.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.functions.sql import array, as_double, literal
from scorekit.models.moments import ChainedImputationMoments, Step, replay
from scorekit.models.ridge import bayesian_ridge
from scorekit.operators.reshape import melt_numbers, with_expressions
from scorekit.runtime.matrices import apply_batch_udf, aggregate_arrays
from scorekit.runtime.parallel import map_concurrently

# Checking convergence requires a scan of the data. Check after this many iterations, which often
# suffice, and otherwise once more after the final iteration.
_EARLY_ITERATIONS = 3


@dataclass(frozen=True)
class ColumnStatistics:
    n_gaps: int
    mean: float
    magnitude: float


def compute_column_statistics(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStatistics]:
    """Return statistics for each column with at least one observed value, in the given order."""
    stats_df = (
        melt_numbers(df, columns)
        .groupBy("slot")
        .agg(
            F.expr("count_if(value IS NULL)"),
            # Clamp to [min, max] so that rounding error cannot shift the mean of a constant column.
            F.expr("greatest(min(value), least(max(value), avg(value))) AS mean"),
            F.expr("max(abs(value))"),
        )
        .where("mean IS NOT NULL")
    )
    return {
        columns[slot]: ColumnStatistics(*values)
        for slot, *values in sorted(stats_df.collect())
    }


@dataclass(frozen=True)
class MeanImputer:
    """Imputes missing values with one fitted value per column. The columns are cast to double."""

    fills: Mapping[str, float | None]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], default: float | None = None
    ) -> "MeanImputer":
        """Compute the column means, falling back to ``default`` for columns with no observed values."""
        column_stats = compute_column_statistics(df, columns)
        return cls(
            {
                name: column_stats[name].mean if name in column_stats else default
                for name in columns
            }
        )

    def transform(self, df: DataFrame) -> DataFrame:
        imputed_exprs = {
            name: f"coalesce({as_double(df, name)}, {literal(fill_value)})"
            for name, fill_value in self.fills.items()
        }
        return with_expressions(df, imputed_exprs)


@dataclass(frozen=True)
class IterativeImputer:
    """Imputes missing values by applying fitted regressions in order, starting from the column ``means``.

    The regressions operate on centred rows of the form (1, column - mean, ...). Observed values are
    preserved. Columns that had no observed values at fit time are left unchanged.
    """

    means: Mapping[str, float]
    steps: Sequence[Step]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        max_sweeps: int = 10,
        tolerance: float = 1e-3,
    ) -> "IterativeImputer":
        """Fit the imputer in at most four scans of ``df``, regardless of the number of columns.

        Each iteration visits the columns in ascending order of missing count and fits a Bayesian ridge
        regression of each on the others, using the rows where it is observed. The chain ends with the
        first iteration in which every row's total absolute change is below ``tolerance`` times the
        largest observed absolute value.
        """
        column_stats = compute_column_statistics(df, columns)
        means = {name: stats.mean for name, stats in column_stats.items()}
        if len(means) < 2:
            return cls(means, [])
        centred_df = df.selectExpr(f"{_centred_array_sql(df, means)} AS cells")
        missing_counts = {
            i: stats.n_gaps for i, stats in enumerate(column_stats.values(), start=1)
        }
        imputation_order = sorted(missing_counts, key=missing_counts.get)
        scaled_tolerance = tolerance * max(s.magnitude for s in column_stats.values())
        iterations = []
        with closing(
            ChainedImputationMoments(
                centred_df,
                len(means) + 1,
                [i for i in imputation_order if missing_counts[i]],
            )
        ) as moments:
            for n_iterations in range(1, max_sweeps + 1):
                iterations.append(list(_run_iteration(moments, imputation_order)))
                if n_iterations in (_EARLY_ITERATIONS, max_sweeps):
                    converged = (
                        aggregate_arrays(
                            centred_df,
                            partial(_max_change_per_iteration, iterations),
                            np.maximum,
                        )
                        < scaled_tolerance
                    )
                    if converged.any():
                        del iterations[converged.argmax() + 1 :]
                        break
        return cls(means, [step for iteration in iterations for step in iteration])

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute missing values row by row, without a shuffle. The columns are cast to double."""
        if not self.steps:
            return MeanImputer(self.means).transform(df)
        fill_values = apply_batch_udf(
            partial(replay, self.steps),
            "array<double>",
            _centred_array_sql(df, self.means),
        )
        imputed_exprs = {
            name: f"coalesce({as_double(df, name)}, chain_fills[{i}] + {literal(mean)})"
            for i, (name, mean) in enumerate(self.means.items(), start=1)
        }
        return with_expressions(
            df.withColumn("chain_fills", fill_values), imputed_exprs
        ).drop("chain_fills")


def impute_blocks(df: DataFrame, blocks: Sequence[Sequence[str]]) -> DataFrame:
    """Impute each block of columns independently. All blocks stay in one DataFrame, so no join is needed."""
    imputers = map_concurrently(
        df.sparkSession, lambda block: IterativeImputer.fit(df, block), blocks
    )
    imputed_df = df
    for imputer in imputers:
        imputed_df = imputer.transform(imputed_df)
    return imputed_df


def _centred_array_sql(df: DataFrame, means: Mapping[str, float]) -> str:
    return array(
        ["1D", *(f"{as_double(df, c)} - {literal(mean)}" for c, mean in means.items())]
    )


def _run_iteration(
    moments: ChainedImputationMoments, imputation_order: Sequence[int]
) -> Iterator[Step]:
    for position in imputation_order:
        weights = bayesian_ridge(moments.observed(position), position).tolist()
        moments.fill(position, weights)
        yield position, weights


def _max_change_per_iteration(
    sweeps: Sequence[Sequence[Step]], cells: np.ndarray
) -> np.ndarray:
    """Return the largest total absolute change to any row, for each iteration."""
    cells = cells[np.isnan(cells).any(axis=1)]
    missing_mask = np.isnan(cells)
    imputed = replay([], cells)
    max_changes = []
    for steps in sweeps:
        previous = imputed
        imputed = replay(steps, imputed, missing_mask)
        max_changes.append(np.abs(imputed - previous).sum(axis=1).max(initial=0))
    return np.array(max_changes)
