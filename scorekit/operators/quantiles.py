"""Exact and approximate quantiles of many columns at once."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.functions.sql import array, literal, quote_identifier
from scorekit.operators.ordering import OrderedGroups
from scorekit.operators.reshape import melt_numbers, map_slots_to_names

# A sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4000

# The first and last edge whose position falls within a histogram row's run of equal values.
_SPAN = "greatest(n_rows_total - 1, 1)"
_FIRST_EDGE = f"((n_rows_through - n_rows) * n_bins + {_SPAN} - 1) div {_SPAN}"
_LAST_EDGE = f"if(n_rows_through = n_rows_total, n_bins, (n_rows_through * n_bins - 1) div {_SPAN})"


@dataclass(frozen=True)
class Histogram:
    """Row and event counts for each distinct value of the given numeric columns, including null.

    Built in one scan with map-side aggregation, so heavily skewed values add no cost. Quantiles
    and bins are then computed without rescanning the table. In contrast, Spark's ``percentile``
    would gather all distinct values of a column in a single task.
    """

    columns: Sequence[str]
    values: OrderedGroups

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], label: str | None = None
    ) -> "Histogram":
        event_expr = f"int({quote_identifier(label) if label else 0}) AS event"
        return cls.of_cells(melt_numbers(df, columns, [event_expr]), columns)

    @classmethod
    def of_cells(cls, melted_df: DataFrame, columns: Sequence[str]) -> "Histogram":
        """Build a histogram from rows already melted to ``slot``, ``value`` and ``event``."""
        counts = melted_df.groupBy("slot", "value").agg(
            F.expr("count(1) AS n_rows"), F.expr("sum(event) AS event")
        )
        return cls(columns, OrderedGroups.of(counts, ["slot"], ["value"]))

    @property
    def counts(self) -> DataFrame:
        return self.values.rows.select("slot", "value", "n_rows", "event")

    def named(self, df: DataFrame) -> DataFrame:
        """Replace ``slot`` in ``df`` with the corresponding column name, as ``var_name``."""
        return map_slots_to_names(df, self.columns, "var_name")

    def edges(self, bin_counts: Sequence[int]) -> DataFrame:
        """Compute the ``edge_no / n_bins`` quantiles of each slot, for every ``n_bins`` in ``bin_counts``.

        For N sorted values indexed from 0, ``edge`` is linearly interpolated at ``edge_no * (N - 1) / n_bins``.
        ``value`` is the largest value at or below the edge, ``n_rows_through`` and ``event_through`` are
        the cumulative counts at that value, and ``repeats`` flags an edge equal to the previous one.
        Everything except ``edge`` uses integer positions, so rounding cannot move a row to another bin.
        """
        bin_counts_sql = array(map(str, bin_counts))
        contains_edge = (
            f"exists({bin_counts_sql}, n_bins -> {_FIRST_EDGE} <= {_LAST_EDGE})"
        )
        position = "edge_no * (n_rows_total - 1)"
        return (
            self.values.where("value IS NOT NULL")
            .running_totals(["n_rows", "event"], needed=contains_edge)
            .where(_near_edge_predicate(bin_counts))
            .selectExpr("*", f"explode({bin_counts_sql}) AS n_bins")
            .selectExpr("*", f"{_FIRST_EDGE} AS first", f"{_LAST_EDGE} AS last")
            .where("first <= last")
            .selectExpr("*", "explode(sequence(int(first), int(last))) AS edge_no")
            .selectExpr(
                "*",
                f"if({position} div n_bins = n_rows_through - 1, {position} % n_bins, 0) AS past",
            )
            .selectExpr(
                "slot",
                "n_bins",
                "edge_no",
                "if(past = 0, value, value + (successor - value) * past / n_bins) AS edge",
                "edge_no > first AND past = 0 AS repeats",
                "value",
                "n_rows_through",
                "event_through",
            )
        )

    def quantile(self, probability: float) -> list[float | None]:
        """Return the exact quantile of each column, in order, or None for a column with no values."""
        fraction = Fraction(probability).limit_denominator(10_000)
        edges = self.edges([fraction.denominator]).where(
            f"edge_no = {fraction.numerator}"
        )
        quantile_by_slot = dict(edges.select("slot", "edge").collect())
        return [quantile_by_slot.get(slot) for slot in range(len(self.columns))]


def _near_edge_predicate(bin_counts: Sequence[int]) -> str:
    """Build a cheap prefilter so that most rows skip the exact edge check for each bin count.

    Positions are bucketed into a fixed grid. A row is dropped only if it lies within a bucket with no edge.
    """
    n_buckets = 4096
    edge_buckets = sorted(
        {i * n_buckets // n for n in bin_counts for i in range(n + 1)}
    )
    first, last = (
        f"({bound}) * {n_buckets} div {_SPAN}"
        for bound in ("n_rows_through - n_rows", "n_rows_through")
    )
    return f"{first} < {last} OR int({first}) IN ({', '.join(map(str, edge_buckets))})"


def quantile_edges(df: DataFrame, columns: Sequence[str], n_bins: int) -> DataFrame:
    """Compute exact equal-frequency bin edges. ``usable`` is true if a column's edges are all distinct."""
    histogram = Histogram.of(df, columns)
    return histogram.named(
        histogram.edges([n_bins]).selectExpr(
            "slot",
            "edge_no",
            "edge",
            "n_rows_through AS n_at_or_below",
            "NOT bool_or(repeats) OVER (PARTITION BY slot) AS usable",
        )
    )


def sketch_edges(df: DataFrame, columns: Sequence[str], n_bins: int) -> DataFrame:
    """Compute ``n_values`` and an array of ``n_bins + 1`` approximate ``edges`` for each non-empty slot.

    Only fixed-size sketches are shuffled. Every edge is a value in the column; the min and max are exact.
    """
    probabilities = array(literal(i / n_bins) for i in range(1, n_bins))
    inner_edges = f"percentile_approx(value, {probabilities}, {SKETCH_ACCURACY})"
    return (
        melt_numbers(df, columns)
        .where("value IS NOT NULL")
        .groupBy("slot")
        .agg(
            F.expr("count(1) AS n_values"),
            F.expr(
                f"concat(array(min(value)), {inner_edges}, array(max(value))) AS edges"
            ),
        )
    )


def approx_quantile_edges(
    df: DataFrame, columns: Sequence[str], n_bins: int
) -> DataFrame:
    """Explode :func:`sketch_edges` to one row per ``column_name`` and ``edge_no``."""
    sketches = sketch_edges(df, columns, n_bins)
    edges = sketches.selectExpr(
        "slot", "n_values", "posexplode(edges) AS (edge_no, edge)"
    )
    return map_slots_to_names(
        edges.select("slot", "edge_no", "n_values", "edge"), columns, "column_name"
    )
