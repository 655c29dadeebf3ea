"""Discretize numeric columns into right-closed bins and search for monotonic binnings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.functions.sql import quote_identifiers
from scorekit.operators.quantiles import Histogram
from scorekit.operators.reshape import melt_numbers, pad_slots, with_expressions

MAX_BINS = 20

_CANDIDATE_WINDOW = "OVER (PARTITION BY slot, n_bins ORDER BY edge_no)"


def assign_bins(long_df: DataFrame, edges_df: DataFrame, max_bins: int) -> DataFrame:
    """Add a zero-based ``bin`` for each value, given an ascending ``edges`` array per slot.

    Bins include their upper edge but not their lower edge; bin 0 includes both. The bin is null for
    null or out-of-range values and for slots with fewer than two edges. ``edges_df`` has one row
    per column, so it is broadcast. The binary search is unrolled into plain SQL expressions.
    """
    binned_df = long_df.join(
        F.broadcast(edges_df.select("slot", "edges")), "slot", "left"
    ).selectExpr(
        "*",
        """if(size(edges) > 1 AND value BETWEEN get(edges, 0) AND get(edges, size(edges) - 1),
              0, NULL) AS bin""",
    )
    for power in reversed(range((max_bins - 1).bit_length())):
        step_sql = f"bin + if(get(edges, bin + {2**power}) < value, {2**power}, 0)"
        binned_df = with_expressions(binned_df, {"bin": step_sql})
    return binned_df.drop("edges")


def bin_by_quantiles(
    reference_df: DataFrame,
    df: DataFrame,
    columns: Sequence[str],
    n_bins: int,
    keep: Sequence[str],
) -> DataFrame:
    """Unpivot ``df`` and bin each value, using the distinct exact quantiles of ``reference_df`` as edges."""
    histogram = Histogram.of(reference_df, columns)
    edges_df = (
        histogram.edges([n_bins])
        .groupBy("slot")
        .agg(F.expr("array_sort(collect_set(edge)) AS edges"))
    )
    binned_df = assign_bins(
        melt_numbers(df, columns, quote_identifiers(keep)), edges_df, n_bins
    )
    return histogram.named(
        binned_df.select(*quote_identifiers(keep), "slot", "value", "bin")
    )


def _candidate_bins(histogram: Histogram, max_bins: int) -> DataFrame:
    """Return the bins of all equal-frequency binnings of size 2 to ``max_bins``, indexed by upper ``edge_no``.

    Counts are differences of running totals, so all candidates share a single histogram.
    """
    return (
        histogram.edges(range(2, max_bins + 1))
        .selectExpr(
            "*",
            f"lag(edge) {_CANDIDATE_WINDOW} AS lower_edge",
            *(
                f"{measure}_through - if(edge_no = 1, 0, lag({measure}_through) {_CANDIDATE_WINDOW}) AS {measure}"
                for measure in ("n_rows", "event")
            ),
        )
        .where("edge_no > 0")
    )


def _compare_rates(a: str, b: str) -> str:
    """Build SQL for the exact sign of the event rate of ``a`` minus that of ``b``, both bin count structs."""
    product_template = "CAST({}.event AS DECIMAL(19)) * CAST({}.n_rows AS DECIMAL(19))"
    return f"signum({product_template.format(a, b)} - {product_template.format(b, a)})"


def bin_spearman(histogram: Histogram, max_bins: int = MAX_BINS) -> DataFrame:
    """Compute the Spearman correlation of bin order and event rate for each binning with distinct edges.

    Tied rates get their average rank. The result is null if a bin is empty or all rates are equal.
    """
    # Twice a bin's centered rank equals the number of bins ranked below it minus the number above.
    rate_rank_sql = (
        f"aggregate(bins, 0D, (total, b) -> total + {_compare_rates('a', 'b')})"
    )
    sum_over_ranks = "aggregate(ranks, 0D, (total, r) -> total + {})".format
    pearson_sql = f"try_divide({sum_over_ranks('r.x * r.y')}, sqrt({sum_over_ranks('r.x * r.x')} * {sum_over_ranks('r.y * r.y')}))"
    return histogram.named(
        _candidate_bins(histogram, max_bins)
        .groupBy("slot", "n_bins")
        .agg(
            F.expr("bool_or(repeats) AS repeats"),
            F.expr("int(count_if(n_rows = 0)) AS n_empty"),
            F.expr("collect_list(struct(edge_no, n_rows, event)) AS bins"),
        )
        .where("NOT repeats")
        .selectExpr(
            "*",
            f"""transform(bins, a -> struct(2 * a.edge_no - n_bins - 1 AS x, {rate_rank_sql} AS y))
                AS ranks""",
        )
        .selectExpr(
            "slot",
            "n_bins",
            "n_empty",
            f"if(n_empty = 0, round({pearson_sql}, 9), NULL) AS spearman",
        )
    )


def _find_best_binning(histogram: Histogram, max_bins: int) -> DataFrame:
    """Return ``best`` (the valid binning with the most bins, if any) and ``halves`` per non-empty slot.

    ``best.edges`` are observed values that split the rows exactly as the interpolated edges do.
    ``halves`` holds the minimum, the median and the maximum.
    """
    trend_sql = _compare_rates("this", "previous")
    min_edge_sql = "array(min(lower_edge))"
    candidates_df = (
        _candidate_bins(histogram, max_bins)
        .selectExpr("*", "struct(n_rows, event) AS this")
        .selectExpr("*", f"lag(this) {_CANDIDATE_WINDOW} AS previous")
        .groupBy("slot", "n_bins")
        .agg(
            F.expr(
                f"""CASE WHEN bool_or(repeats) THEN NULL
                         WHEN min(n_rows) = 0 THEN 'empty_bin'
                         WHEN min({trend_sql}) > 0 THEN 'rising'
                         WHEN max({trend_sql}) < 0 THEN 'falling'
                         WHEN min({trend_sql}) = max({trend_sql}) THEN 'flat' END AS outcome"""
            ),
            F.expr(f"concat({min_edge_sql}, array_sort(collect_list(value))) AS edges"),
            F.expr(f"concat({min_edge_sql}, array(min(edge), max(edge))) AS halves"),
            F.expr("sum(n_rows) AS n_values"),
        )
    )
    return candidates_df.groupBy("slot").agg(
        F.expr(
            "max(if(outcome IS NULL, NULL, struct(n_bins, outcome, edges))) AS best"
        ),
        F.expr("min_by(halves, n_bins) AS halves"),
        F.expr("max(n_values) AS n_values"),
    )


def monotonic_bins(histogram: Histogram, max_bins: int = MAX_BINS) -> DataFrame:
    """Find the largest number of equal-frequency bins with a monotonic event rate for each column.

    A binning is valid if its edges are distinct and its ``outcome`` is strictly 'rising' or 'falling',
    'flat' or 'empty_bin'. If no binning is valid, ``n_bins`` is null and the outcome is 'none'.
    """
    return histogram.named(
        pad_slots(_find_best_binning(histogram, max_bins), len(histogram.columns))
        .groupBy("slot")
        .agg(
            F.expr("coalesce(max(n_values), 0) AS n_values"),
            F.expr("max(best.n_bins) AS n_bins"),
            F.expr("coalesce(max(best.outcome), 'none') AS outcome"),
        )
    )


# Edges for a column whose median equals its minimum or maximum, such as a mostly-zero count:
# 1, half the minimum, the median and the maximum. The first edge is lowered to cover all values.
_MEDIAN_RULE_SQL = """transform(
    array_sort(array_distinct(array(1D, halves[0] / 2, halves[1], halves[2]))),
    (edge, i) -> if(i = 0, least(edge, halves[0]), edge))"""


def fallback_bins(histogram: Histogram) -> DataFrame:
    """Bin each column with at least two distinct values by the median rule. Empty bins are included."""
    edges_df = (
        histogram.edges([2])
        .groupBy("slot")
        .agg(
            F.expr("array_sort(collect_list(edge)) AS halves"),
            F.expr("bool_or(repeats) AS repeats"),
        )
        .where("halves[0] < halves[2]")
        .selectExpr("slot", f"if(repeats, {_MEDIAN_RULE_SQL}, halves) AS edges")
    )
    counts_df = (
        assign_bins(histogram.counts, edges_df, max_bins=3)
        .groupBy("slot", "bin")
        .agg(F.expr("sum(n_rows) AS n_rows"), F.expr("sum(event) AS event"))
    )
    bins_df = edges_df.selectExpr(
        "*", "posexplode(slice(edges, 2, size(edges) - 1)) AS (bin, upper_edge)"
    )
    return histogram.named(
        bins_df.join(F.broadcast(counts_df), ["slot", "bin"], "left").selectExpr(
            "slot",
            "bin",
            "edges[bin] AS lower_edge",
            "upper_edge",
            "coalesce(n_rows, 0) AS n_rows",
            "coalesce(event, 0) AS event",
        )
    )


def numeric_bins(
    histogram: Histogram, max_bins: int = MAX_BINS, flags_by_value: bool = False
) -> DataFrame:
    """Return counts and observed min/max for each column's non-empty bins; nulls get a separate bin.

    Columns are binned as in :func:`monotonic_bins`, falling back to the median rule. With
    ``flags_by_value``, a column with at most two distinct values, including null, gets one bin per value.
    """
    binning_df = _find_best_binning(histogram, max_bins)
    edges_sql = f"coalesce(best.edges, {_MEDIAN_RULE_SQL})"
    if flags_by_value:
        cardinality_df = histogram.counts.groupBy("slot").agg(
            F.expr("count(1) AS n_levels")
        )
        binning_df = binning_df.join(cardinality_df, "slot")
        edges_sql = (
            f"if(n_levels <= 2, array(halves[0], halves[0], halves[2]), {edges_sql})"
        )
    edges_df = binning_df.selectExpr("slot", f"{edges_sql} AS edges")
    return histogram.named(
        assign_bins(histogram.counts, edges_df, max(max_bins, 3))
        .groupBy("slot", "bin")
        .agg(
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(event) AS event"),
        )
        .drop("bin")
    )
