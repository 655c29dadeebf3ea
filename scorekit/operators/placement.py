"""Assign new rows to fitted bins for weight of evidence (WoE) encoding and drift monitoring."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from scorekit.functions.schema import numeric_columns
from scorekit.functions.sql import (
    array,
    as_double,
    as_text,
    literal,
    lookup,
    quote_identifier,
    quote_identifiers,
)
from scorekit.operators.encoding import MAX_LEVELS_SETTING, get_max_levels
from scorekit.operators.reshape import melt, map_slots_to_names, with_expressions
from scorekit.runtime.workspace import broadcast_if_small, checkpoint

NO_BIN = -1

_POPULATIONS = ("train", "later")


class Bin(NamedTuple):
    """A row of a bin table, with a categorical ``level`` or numeric bounds. The null bin has neither."""

    bin: int
    level: str | None
    min_value: float | None
    max_value: float | None
    woe: float


def collect_bins(bins: DataFrame) -> dict[str, list[Bin]]:
    """Collect each column's bins in order. Raise instead of truncating if they exceed ``MAX_LEVELS_SETTING``."""
    limit = get_max_levels(bins.sparkSession)
    bins_by_column = defaultdict(list)
    rows = bins.select("var_name", *Bin._fields).fillna({"woe": 0.0}).take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"there are too many bins; leave out id columns, or raise {MAX_LEVELS_SETTING} from {limit}"
        )
    for name, *fields in sorted(rows):
        bins_by_column[name].append(Bin(*fields))
    return dict(bins_by_column)


def bin_lookup_sql(
    df: DataFrame,
    name: str,
    bins: Sequence[Bin],
    values: Sequence[float],
    sql_type: str,
) -> str:
    """Build SQL mapping a column's bin (see :func:`map_cells_to_bins`) to its entry in ``values``, or 0 if unmatched."""
    if any(b.max_value is not None for b in bins):
        bin_expr = _bin_number(as_double(df, name), bins)
    else:
        text_expr = as_text(df, name)
        levels = [b.level for b in bins if b.level is not None]
        position = f"array_position(CAST({array(map(literal, levels))} AS ARRAY<STRING>), {text_expr})"
        bin_expr = f"coalesce(int({position}) - 1, {bins[-1].bin if len(levels) < len(bins) else NO_BIN})"
    return lookup([0, *values], sql_type, f"{bin_expr} + 1")


def with_weights_of_evidence(
    df: DataFrame, bins_by_column: Mapping[str, Sequence[Bin]]
) -> DataFrame:
    """Like :func:`recode_as_woe`, but for collected bins. Keeps all other columns and needs no key or shuffle."""
    woe_exprs = {
        name: bin_lookup_sql(df, name, bins, [b.woe for b in bins], "double")
        for name, bins in bins_by_column.items()
    }
    return with_expressions(df, woe_exprs)


def map_cells_to_bins(
    df: DataFrame, bins: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to ``keep``, ``var_name``, and the ``bin`` and ``woe`` from the materialized ``bins``.

    In an interval-binned column, a value maps to the first bin whose ``max_value`` it does not exceed,
    falling back to the last. Other values must match exactly, and missing values map to the null bin.
    Unmatched values get ``NO_BIN`` and a WoE of 0.
    """
    numeric_cols = [name for name in numeric_columns(df) if name in columns]
    is_numeric = F.col("var_name").isin(numeric_cols)
    # Collect only numeric bins: there are few per column, whereas categorical bins grow with cardinality.
    bounds = defaultdict(list)
    for row in sorted(
        bins.where(is_numeric)
        .select("bin", "var_name", "min_value", "max_value")
        .collect()
    ):
        bounds[row.var_name].append(row)

    def join_key_sql(name: str) -> str:
        if name not in numeric_cols:
            return as_text(df, name)
        return f"string({_bin_number(as_double(df, name), bounds[name])})"

    melted_df = map_slots_to_names(
        melt(df, map(join_key_sql, columns), quote_identifiers(keep)),
        columns,
        "var_name",
    )
    join_value = (
        F.when(is_numeric, F.col("bin").cast("string"))
        .otherwise(F.col("level"))
        .alias("value")
    )
    lookup_df = broadcast_if_small(
        bins.select(F.struct("var_name", join_value).alias("match"), "bin", "woe")
    )
    return (
        melted_df.selectExpr("*", "struct(var_name, string(value) AS value) AS match")
        .join(lookup_df, "match", "left")
        .selectExpr(
            *quote_identifiers(keep),
            "var_name",
            f"coalesce(bin, {NO_BIN}) AS bin",
            "coalesce(woe, 0D) AS woe",
        )
    )


def _bin_number(value: str, bins: Sequence[Row | Bin]) -> str:
    """Build SQL for a numeric value's bin. Columns fitted on at most two values, including null, match exactly."""
    non_null_bins = [row for row in bins if row.max_value is not None]
    has_intervals = len(bins) > 2 or any(
        row.min_value < row.max_value for row in non_null_bins
    )
    null_bin = bins[-1].bin if len(non_null_bins) < len(bins) else NO_BIN
    when_clauses = (
        f"WHEN {value} {'<=' if has_intervals else '='} {literal(row.max_value)} THEN {row.bin}"
        for row in non_null_bins
    )
    default_bin = non_null_bins[-1].bin if has_intervals else NO_BIN
    return f"CASE WHEN {value} IS NULL THEN {null_bin} {' '.join(when_clauses)} ELSE {default_bin} END"


def recode_as_woe(
    df: DataFrame, bins: DataFrame, columns: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Return the unique ``key``, the WoE-encoded ``columns``, and ``n_unbinned``, the count of unmatched values."""
    if not columns:
        return df.selectExpr(*quote_identifiers(key), "0 AS n_unbinned")
    woe_exprs = (
        f"max(if(var_name = {literal(name)}, woe, NULL)) AS {quote_identifier(name)}"
        for name in columns
    )
    by_key = map_cells_to_bins(df, bins, columns, key).groupBy(*quote_identifiers(key))
    return by_key.agg(
        *map(F.expr, [*woe_exprs, f"int(count_if(bin = {NO_BIN})) AS n_unbinned"])
    )


def population_stability(
    bins: DataFrame, later_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each bin's row count and share in the training data and ``later_df``, and each column's ``psi``.

    The population stability index sums (later - train) * ln(later / train) over bins where both shares are positive.
    """
    train_counts = bins.selectExpr(
        "var_name", "bin", "n_rows AS train_rows", "0 AS later_rows"
    )
    binned_df = map_cells_to_bins(later_df, bins, columns).selectExpr(
        "var_name", "bin", "0", "1"
    )
    by_bin = train_counts.union(binned_df).groupBy("var_name", "bin")
    counts = checkpoint(
        by_bin.agg(*(F.expr(f"sum({pop}_rows) AS {pop}_rows") for pop in _POPULATIONS))
    )
    # Each row is counted exactly once per column, so divide by the number of columns.
    totals = counts.selectExpr(
        *(f"sum({pop}_rows) div {max(len(columns), 1)}" for pop in _POPULATIONS)
    ).first()
    shares = counts.selectExpr(
        "*",
        *(
            f"{pop}_rows / {n or 1} AS {pop}_share"
            for pop, n in zip(_POPULATIONS, totals)
        ),
    )
    psi_term = "(later_share - train_share) * ln(try_divide(later_share, train_share))"
    psi = shares.groupBy("var_name").agg(
        F.expr(f"coalesce(sum({psi_term}), 0D) AS psi")
    )
    return shares.join(F.broadcast(psi), "var_name")
