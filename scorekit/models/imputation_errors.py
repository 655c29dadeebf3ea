"""Imputer evaluation: mask known values and compare the imputed values with the ground truth."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.functions.scalar import deterministic_uniform
from scorekit.functions.schema import sanitize_column_names
from scorekit.functions.sql import as_double, quote_identifier
from scorekit.models.imputation import IterativeImputer, MeanImputer
from scorekit.operators.reshape import melt, map_slots_to_names, stack_tables, pad_slots
from scorekit.runtime.parallel import map_concurrently
from scorekit.runtime.workspace import ScratchTable, checkpoint

ImputerFit = Callable[[DataFrame, Sequence[str]], MeanImputer | IterativeImputer]


def mask_cells(
    df: DataFrame, key: str, columns: Sequence[str], fraction: float, seed: int = 0
) -> tuple[DataFrame, list[str]]:
    """Mask about ``fraction`` of the values in ``columns`` by moving them to new ground-truth columns.

    Return the masked DataFrame and the ground-truth column names. Masking is determined by the row's ``key``
    and the column name, so it is stable across task retries, and rows with equal keys get the same mask.
    """
    truth_columns = sanitize_column_names((f"true_{name}" for name in columns), columns)
    values = {name: F.expr(as_double(df, name)) for name in columns}
    is_masked = {
        name: deterministic_uniform(
            quote_identifier(key), seed=seed, purpose=f"hide {name}"
        )
        < fraction
        for name in columns
    }
    masked_exprs = (
        F.when(~is_masked[name], values[name]).alias(name) for name in columns
    )
    truth_exprs = (
        F.when(is_masked[name], values[name]).alias(truth_column)
        for name, truth_column in zip(columns, truth_columns)
    )
    return df.select(*masked_exprs, *truth_exprs), truth_columns


def evaluate_imputers(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    imputers: Mapping[str, ImputerFit],
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Return error metrics per ``imputer`` and ``column_name``, computed over the ``n_hidden`` masked values.

    All imputers are fitted on the same masked table. ``bias`` is the mean of imputed minus true values,
    ``mae`` the mean absolute error and ``rmse`` the root mean squared error. The metrics are null if none or
    all of a column's values were masked. Only per-column partial aggregates are shuffled.
    """
    if not 0 < fraction < 1 or not columns:
        raise ValueError(
            "there must be columns, and the share to hide must lie between 0 and 1"
        )
    masked_df, truth_columns = mask_cells(df, key, columns, fraction, seed)
    masked_table = ScratchTable(masked_df)

    def compute_error_metrics(fit: ImputerFit) -> DataFrame:
        imputed_df = fit(masked_table.rows, columns).transform(masked_table.rows)
        pair_exprs = (
            f"struct({quote_identifier(name)} AS fill, {quote_identifier(truth_column)} AS truth)"
            for name, truth_column in zip(columns, truth_columns)
        )
        pairs_df = melt(imputed_df, pair_exprs).where("value.truth IS NOT NULL")
        errors_df = pairs_df.selectExpr(
            "slot", "value.truth", "value.fill - value.truth AS error"
        )
        by_column = pad_slots(errors_df, len(columns)).groupBy("slot")
        return by_column.agg(
            F.count("truth").alias("n_hidden"),
            F.avg("error").alias("bias"),
            F.expr("avg(abs(error)) AS mae"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
        )

    try:
        reports = map_concurrently(
            df.sparkSession, compute_error_metrics, list(imputers.values())
        )
        return checkpoint(
            map_slots_to_names(
                stack_tables(dict(zip(imputers, reports)), "imputer"),
                columns,
                "column_name",
            )
        )
    finally:
        masked_table.drop()
