"""Data profiling reports. Each report processes all of its columns in a single pass."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, LongType

from scorekit.functions.schema import numeric_columns, text_columns, type_name
from scorekit.functions.sql import (
    array,
    as_double,
    as_text,
    literal,
    lookup,
    observed,
    quote_identifier,
    quote_identifiers,
    rounded_percent,
)
from scorekit.operators.ordering import OrderedGroups, rank_report
from scorekit.operators.quantiles import Histogram
from scorekit.operators.reshape import (
    melt,
    melt_numbers,
    map_slots_to_names,
    union_all,
    pad_slots,
)

# Each HyperLogLog sketch has 2 ** 14 registers, giving a standard error of 0.8%.
_SKETCH_BITS = 14
# Trust an estimate only if it differs from the threshold by this factor, about 30 standard errors.
_SKETCH_MARGIN = 1.25


def _slot_metadata_exprs(frame: DataFrame, columns: Sequence[str]) -> list[str]:
    """Build SQL expressions for the name, 1-based position and data type of each slot's column."""
    positions = {name: position for position, name in enumerate(frame.columns, start=1)}
    types = (type_name(frame.schema[name].dataType) for name in columns)
    return [
        f"{lookup(columns, 'string')} AS column_name",
        f"{lookup(map(positions.get, columns), 'int')} AS position",
        f"{lookup(types, 'string')} AS data_type",
    ]


def column_profile(
    frame: DataFrame, columns: Sequence[str] | None = None, digits: int = 2
) -> DataFrame:
    """Report each column's position, type, missing rate and exact distinct count, with the table shape.

    ``missing_percent`` is rounded half-even to ``digits`` places. ``n_nonzero`` applies to numeric columns.
    """
    columns = frame.columns if columns is None else columns
    numeric_cols = set(numeric_columns(frame))
    slots_by_type = defaultdict(list)
    for slot, name in enumerate(columns):
        data_type = frame.schema[name].dataType
        slots_by_type[
            LongType() if isinstance(data_type, IntegralType) else data_type
        ].append(slot)

    def count_by_value(slots: list[int]) -> DataFrame:
        """Count values for columns of the same type together, so comparing them needs no cast."""
        names = [columns[slot] for slot in slots]
        counts = (
            melt(frame, (observed(frame, name) for name in names))
            .groupBy("slot", "value")
            .count()
        )
        return counts.selectExpr(
            f"{lookup(slots, 'int')} AS slot",
            "count",
            "value IS NULL AS is_gap",
            f"{'value != 0' if numeric_cols.issuperset(names) else 'false'} AS is_nonzero",
        )

    counts_df = union_all(map(count_by_value, slots_by_type.values() or [[]]))
    return (
        pad_slots(counts_df, len(columns))
        .groupBy("slot")
        .agg(
            F.expr("coalesce(sum(count), 0) AS n_rows"),
            F.expr("sum(if(is_gap, count, 0)) AS n_missing"),
            F.expr("count_if(NOT is_gap) AS n_distinct"),
            F.expr("sum(if(is_nonzero, count, 0)) AS n_nonzero"),
        )
        .selectExpr(
            *_slot_metadata_exprs(frame, columns),
            "n_rows",
            f"{len(frame.columns)} AS n_columns",
            f"{rounded_percent('n_missing', 'n_rows', digits)} AS missing_percent",
            "n_distinct",
            "n_nonzero",
        )
    )


def approx_distinct_counts(
    frame: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute ``approx_distinct`` and the exact ``n_values`` per column. Only sketches are shuffled."""
    columns = frame.columns if columns is None else columns
    hash_exprs = (
        f"nvl2({observed(frame, name)}, xxhash64({quote_identifier(name)}), NULL)"
        for name in columns
    )
    estimate_expr = (
        f"hll_sketch_estimate(hll_sketch_agg(bigint(value), {_SKETCH_BITS}))"
    )
    counts = (
        pad_slots(melt(frame, hash_exprs), len(columns))
        .groupBy("slot")
        .agg(
            F.expr("count(value) AS n_values"),
            F.expr(f"least({estimate_expr}, count(value)) AS approx_distinct"),
        )
    )
    return map_slots_to_names(counts, columns, "column_name")


def find_high_cardinality_columns(
    frame: DataFrame, columns: Sequence[str], than: int
) -> list[str]:
    """Return the ``columns`` whose non-null distinct count strictly exceeds the threshold ``than``.

    Sketches decide the clear cases, which are the costliest to count. Only borderline ones are counted exactly.
    """
    estimates = approx_distinct_counts(frame, columns)
    counts = dict(estimates.select("column_name", "approx_distinct").collect())
    if borderline_cols := [
        c
        for c in columns
        if than / _SKETCH_MARGIN <= counts[c] <= than * _SKETCH_MARGIN
    ]:
        counts.update(
            column_profile(frame, borderline_cols)
            .select("column_name", "n_distinct")
            .collect()
        )
    return [name for name in columns if counts[name] > than]


def missing_counts(frame: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute ``n_rows``, ``missing_total`` and ``missing_percent`` per column. Supports streaming input."""
    columns = frame.columns if columns is None else columns
    non_null_counts = array(f"count({observed(frame, name)})" for name in columns)
    counts = (
        frame.selectExpr(
            "count(1) AS n_rows", f"CAST({non_null_counts} AS ARRAY<BIGINT>) AS present"
        )
        .selectExpr("n_rows", "posexplode(present) AS (slot, n_values)")
        .selectExpr(
            "slot",
            "n_rows",
            "n_rows - n_values AS missing_total",
            "try_divide(100D * (n_rows - n_values), n_rows) AS missing_percent",
        )
    )
    return map_slots_to_names(counts, columns, "column_name")


def missing_report(frame: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rank columns by missing value count, highest first."""
    counts = missing_counts(frame, columns).drop("n_rows")
    return rank_report(counts, "missing_total", "column_name", "missing_rank")


def content_report(frame: DataFrame) -> DataFrame:
    """Compute per-column control totals to validate a load: null count, numeric min/max and text length."""
    columns = frame.columns
    numeric_cols = set(numeric_columns(frame))
    text_cols = set(text_columns(frame))

    def measure_sql(name: str) -> str:
        if name in numeric_cols:
            return as_double(frame, name)
        return (
            f"double(length({quote_identifier(name)}))"
            if name in text_cols
            else f"nvl2({quote_identifier(name)}, 0D, NULL)"
        )

    def restrict_to_columns(names: set[str], aggregate: str) -> str:
        return f"if({lookup((name in names for name in columns), 'boolean')}, {aggregate}, NULL)"

    totals = (
        pad_slots(
            melt(frame, map(measure_sql, columns), ["1 AS is_cell"]), len(columns)
        )
        .groupBy("slot")
        .agg(
            F.expr("count(is_cell) AS n_rows"),
            F.expr("count(is_cell) - count(value) AS n_null"),
            F.expr(f"{restrict_to_columns(numeric_cols, 'min(value)')} AS min_value"),
            F.expr(f"{restrict_to_columns(numeric_cols, 'max(value)')} AS max_value"),
            F.expr(
                f"{restrict_to_columns(text_cols, 'bigint(coalesce(sum(value), 0))')} AS text_chars"
            ),
        )
    )
    return totals.selectExpr(*_slot_metadata_exprs(frame, columns), *totals.columns[1:])


def value_counts(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per ``column_name`` and non-null ``level``."""
    melted_df = melt(frame, (as_text(frame, name) for name in columns)).where(
        "value IS NOT NULL"
    )
    counts = melted_df.groupBy("slot", F.expr("string(value) AS level")).agg(
        F.expr("count(1) AS n_rows")
    )
    return map_slots_to_names(counts, columns, "column_name")


def rank_levels(counts: DataFrame, by: Sequence[str] = ("column_name",)) -> DataFrame:
    """Add each level's ``share`` and ``level_rank`` (most frequent first) to :func:`value_counts` output."""
    levels = counts.selectExpr("*", "-n_rows AS rarity", "1 AS levels")
    return (
        OrderedGroups.of(levels, by, ["rarity", "level"])
        .running_totals(["n_rows", "levels"])
        .selectExpr(
            *quote_identifiers(counts.columns),
            "n_rows / n_rows_total AS share",
            "int(levels_through) AS level_rank",
        )
    )


def label_distribution(frame: DataFrame, label: str) -> DataFrame:
    """Compute ``n_rows`` and ``percent`` for each class of the ``label`` column."""
    counts = frame.groupBy(quote_identifier(label)).agg(F.expr("count(1) AS n_rows"))
    return counts.selectExpr("*", "100D * n_rows / sum(n_rows) OVER () AS percent")


def label_balance(frame: DataFrame, label: str) -> DataFrame:
    """Extend :func:`label_distribution` with ``class_rank`` and the ratio of the two largest classes."""
    class_size_sql = "max(if(class_rank = {}, n_rows, NULL)) OVER ()".format
    ranked_df = rank_report(
        label_distribution(frame, label), "n_rows", label, "class_rank"
    )
    return ranked_df.selectExpr(
        "*", f"{class_size_sql(1)} / {class_size_sql(2)} AS imbalance_ratio"
    )


def describe_scaled(
    frame: DataFrame, columns: Sequence[str], divisor: float = 1
) -> DataFrame:
    """Compute the count, mean, sample standard deviation and exact quartiles of each column divided by ``divisor``."""
    scaled_df = frame.selectExpr(
        *(
            f"{as_double(frame, name)} / {literal(divisor)} AS {quote_identifier(name)}"
            for name in columns
        )
    )
    moments = (
        pad_slots(melt_numbers(scaled_df, columns), len(columns))
        .groupBy("slot")
        .agg(
            F.expr("count(value) AS n_values"),
            F.expr("avg(value) AS mean"),
            F.expr("stddev_samp(value) AS std"),
        )
    )
    quartile_names = ("min_value", "q25", "q50", "q75", "max_value")
    quartiles = (
        Histogram.of(scaled_df, columns)
        .edges([4])
        .groupBy("slot")
        .agg(
            *(
                F.expr(f"max(if(edge_no = {i}, edge, NULL)) AS {q}")
                for i, q in enumerate(quartile_names)
            )
        )
    )
    return map_slots_to_names(
        moments.join(F.broadcast(quartiles), "slot", "left"), columns, "column_name"
    )
