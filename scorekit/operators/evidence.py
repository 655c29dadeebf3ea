"""Weight of evidence (WoE) and information value (IV): how well a column separates a 0/1 label.

If e and g are a bin's shares of all events (label 1) and all non-events, its WoE is ln(e / g), so
positive means riskier. A column's IV is the sum of (e - g) * WoE over its bins. No smoothing is
applied: a bin missing either class has WoE 0. If the label has one class, WoE is null and IV is 0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.functions.schema import numeric_columns
from scorekit.functions.sql import as_text, literal, lookup, quote_identifier
from scorekit.operators.binning import MAX_BINS, assign_bins, numeric_bins
from scorekit.operators.ordering import OrderedGroups, rank_report
from scorekit.operators.quantiles import Histogram, sketch_edges
from scorekit.operators.reshape import melt, melt_numbers, map_slots_to_names, union_all
from scorekit.runtime.workspace import checkpoint

# A column is selected if its IV is strictly above this threshold.
IV_THRESHOLD = 0.02


def discrete_bins(
    df: DataFrame, columns: Sequence[str], label: str, weight: str | None = None
) -> DataFrame:
    """Build one bin per column and distinct value, including null. Supports streaming DataFrames.

    Numeric values are reported as ``min_value`` and ``max_value``, all others as ``level``. For
    pre-aggregated input, ``weight`` names the column that holds the row counts.
    """
    weight_sql = quote_identifier(weight) if weight else "1"
    long_df = melt(
        df,
        (as_text(df, name) for name in columns),
        [
            f"{weight_sql} AS n_rows",
            f"{weight_sql} * int({quote_identifier(label)}) AS event",
        ],
    )
    numeric_cols = set(numeric_columns(df))
    is_numeric = lookup((name in numeric_cols for name in columns), "boolean")
    bins_df = (
        long_df.groupBy("slot", "value")
        .agg(F.expr("sum(n_rows) AS n_rows"), F.expr("sum(event) AS event"))
        .selectExpr(
            "slot",
            f"string(if({is_numeric}, NULL, value)) AS level",
            f"double(if({is_numeric}, value, NULL)) AS min_value",
            f"double(if({is_numeric}, value, NULL)) AS max_value",
            "n_rows",
            "event",
        )
    )
    return map_slots_to_names(bins_df, columns, "var_name")


def weigh(bins: DataFrame, most_bins: int | None = None) -> DataFrame:
    """Build the WoE table: number each variable's ``bins`` from 0, nulls last, and add rates, WoE and IV.

    ``iv`` is the variable's total, repeated on each of its rows. ``most_bins`` is an upper bound on
    the number of bins per variable, if known; otherwise the number is treated as unbounded.
    """
    if "level" not in bins.columns:
        bins = bins.selectExpr("*", "CAST(NULL AS STRING) AS level")
    counts_df = bins.selectExpr(
        "*",
        "n_rows - event AS nonevent",
        "1 AS bins",
        "level IS NULL AND min_value IS NULL AS is_null_bin",
    )
    groups = OrderedGroups.of(
        counts_df, ["var_name"], ["is_null_bin", "min_value", "level"], most_bins
    )
    totals_df = groups.running_totals(["bins", "event", "nonevent"])
    return groups.with_group_sum(
        totals_df, _iv_sql("event", "nonevent"), "iv"
    ).selectExpr(
        "var_name",
        "int(bins_through - 1) AS bin",
        "level",
        "min_value",
        "max_value",
        "n_rows",
        "event",
        "nonevent",
        "event / n_rows AS event_rate",
        "nonevent / n_rows AS non_event_rate",
        "try_divide(event, event_total) AS dist_event",
        "try_divide(nonevent, nonevent_total) AS dist_non_event",
        f"{_woe_sql('event', 'nonevent')} AS woe",
        "iv",
    )


def _woe_sql(event: str, nonevent: str) -> str:
    return f"""CASE WHEN event_total = 0 OR nonevent_total = 0 THEN NULL
                    WHEN {event} = 0 OR {nonevent} = 0 THEN 0D
                    ELSE ln(({event} / event_total) / ({nonevent} / nonevent_total)) END"""


def _iv_sql(event: str, nonevent: str) -> str:
    share_diff_sql = f"{event} / event_total - {nonevent} / nonevent_total"
    return f"if({event} > 0 AND {nonevent} > 0, ({share_diff_sql}) * {_woe_sql(event, nonevent)}, 0D)"


def woe_numeric(
    df: DataFrame, columns: Sequence[str], label: str, max_bins: int = MAX_BINS
) -> DataFrame:
    """Build the WoE table for numeric columns using monotonic bins."""
    return weigh(
        numeric_bins(Histogram.of(df, columns, label), max_bins), most_bins=max_bins + 2
    )


def woe_discrete(
    df: DataFrame, columns: Sequence[str], label: str, weight: str | None = None
) -> DataFrame:
    """Build the WoE table for columns of any type, with one bin per distinct value."""
    return weigh(discrete_bins(df, columns, label, weight))


def woe_table(
    df: DataFrame, columns: Sequence[str], label: str, max_bins: int = MAX_BINS
) -> DataFrame:
    """Build the WoE table for columns of mixed types.

    Numeric columns with more than two distinct values, including null, get monotonic bins; all others
    get one bin per value. The number of Spark jobs does not depend on the number of columns.
    """
    all_numeric_cols = set(numeric_columns(df))
    numeric_cols = [name for name in columns if name in all_numeric_cols]
    categorical_cols = [name for name in columns if name not in all_numeric_cols]
    numeric_bins_df = numeric_bins(
        Histogram.of(df, numeric_cols, label), max_bins, flags_by_value=True
    )
    if not categorical_cols:
        return weigh(numeric_bins_df, most_bins=max_bins + 2)
    return weigh(
        union_all([discrete_bins(df, categorical_cols, label), numeric_bins_df])
    )


def iv_summary(woe_df: DataFrame) -> DataFrame:
    """Aggregate a WoE table to one row per variable, with ``n_bins`` and ``iv``."""
    return woe_df.groupBy("var_name").agg(
        F.expr("int(count(1)) AS n_bins"), F.expr("max(iv) AS iv")
    )


def rank_by_iv(summary_df: DataFrame) -> DataFrame:
    """Add ``iv_rank``. IV is rounded first so that floating-point summation order cannot break a tie."""
    return rank_report(summary_df, "round(iv, 9)", "var_name", "iv_rank")


def mark_informative(
    summary_df: DataFrame, threshold: float = IV_THRESHOLD
) -> DataFrame:
    """Add a ``kept`` flag that is true when ``iv`` is strictly above the threshold."""
    return summary_df.selectExpr("*", f"iv > {literal(threshold)} AS kept")


def select_by_iv(
    df: DataFrame, columns: Sequence[str], label: str, threshold: float = IV_THRESHOLD
) -> dict[str, float]:
    """Return the IV of each column that exceeds the threshold, in the order of ``columns``."""
    summary_df = mark_informative(iv_summary(woe_table(df, columns, label)), threshold)
    selected_ivs = dict(summary_df.where("kept").select("var_name", "iv").collect())
    return {name: selected_ivs[name] for name in columns if name in selected_ivs}


def indicator_iv(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute the IV each level of the string columns, except the first, would have as a 0/1 indicator.

    An indicator's two bins are derived from the level's counts, so no indicator is materialized.
    """
    levels_df = discrete_bins(df, columns, label).selectExpr(
        "*", "n_rows - event AS nonevent", "int(level IS NOT NULL) AS levels"
    )
    complement_iv_sql = _iv_sql("(event_total - event)", "(nonevent_total - nonevent)")
    return (
        OrderedGroups.of(levels_df, ["var_name"], ["level"])
        .running_totals(["levels", "event", "nonevent"])
        .where("levels_through > 1")
        .selectExpr(
            "var_name AS column_name",
            "level",
            "n_rows",
            "event",
            f"{_iv_sql('event', 'nonevent')} + {complement_iv_sql} AS iv",
        )
    )


def approx_woe(
    df: DataFrame, columns: Sequence[str], label: str, n_bins: int = 10
) -> DataFrame:
    """Build a WoE table from approximate quantiles in two scans; shuffle size does not grow with row count.

    Bins 1 to ``n_bins`` hold the non-null values and are kept even if empty; bin 0 holds any nulls.
    Counts are exact for the edges returned.
    """
    # Quantile sketches depend on merge order, so checkpoint to give both consumers the same edges.
    edges_df = checkpoint(sketch_edges(df, columns, n_bins))
    long_df = melt_numbers(df, columns, [f"int({quote_identifier(label)}) AS event"])
    binned_df = assign_bins(long_df, edges_df, n_bins).selectExpr(
        "slot", "coalesce(bin + 1, 0) AS bin", "event", "1 - event AS nonevent"
    )
    placeholder_bins_df = edges_df.selectExpr(
        "slot", "posexplode(edges) AS (bin, upper_edge)", "0 AS event", "0 AS nonevent"
    ).where("bin > 0")
    bins_df = (
        union_all([binned_df, placeholder_bins_df])
        .groupBy("slot", "bin")
        .agg(
            F.expr("max(upper_edge) AS upper_edge"),
            F.expr("sum(event) AS event"),
            F.expr("sum(nonevent) AS nonevent"),
        )
    )
    groups = OrderedGroups(bins_df, ["slot"], ["bin"])
    totals_df = groups.running_totals(["event", "nonevent"])
    woe_df = groups.with_group_sum(
        totals_df, _iv_sql("event", "nonevent"), "iv"
    ).selectExpr(
        "slot",
        "bin",
        "upper_edge",
        "event",
        "nonevent",
        f"{_woe_sql('event', 'nonevent')} AS woe",
        "iv",
    )
    return map_slots_to_names(woe_df, columns, "var_name")
