"""Row-level arithmetic that treats NaN as null, with safe division that never raises or returns infinity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def nan_to_null(value: ColumnOrName) -> Column:
    """Convert a numeric column to double, replacing NaN with null."""
    return F.nanvl(value, F.expr("CAST(NULL AS DOUBLE)"))


def greater_flag(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return ``left > right``, or false (never null) if either operand is null or NaN."""
    return F.coalesce(nan_to_null(left) > nan_to_null(right), F.lit(False))


def percent_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a percentage, or null if either operand is missing or ``denominator`` is 0."""
    return F.try_divide(nan_to_null(numerator), nan_to_null(denominator)) * 100


def replace_infinite(value: Column, replacement: float = 0) -> Column:
    """Replace positive and negative infinity with ``replacement``, preserving null and NaN."""
    return F.when(F.abs(value) == float("inf"), replacement).otherwise(value)


def downcast_float(value: Column) -> Column:
    """Cast ``value`` to single precision, replacing infinite results with 0."""
    return replace_infinite(value.cast("float")).cast("float")


def finite_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a single-precision ratio with infinity replaced by 0. Missing operands and 0 / 0 yield null."""
    num = nan_to_null(numerator)
    denom = nan_to_null(denominator)
    return downcast_float(
        F.when((denom == 0) & (num != 0), 0).otherwise(F.try_divide(num, denom))
    )


def deterministic_uniform(*keys: ColumnOrName, seed: int, purpose: str) -> Column:
    """Return a pseudo-random number in [0, 1) determined only by ``keys``, ``seed`` and ``purpose``.

    Unlike ``rand``, the result is stable across row orderings and task retries. ``purpose`` salts the
    hash to give independent draws, so a split does not bias the folds sampled within it.
    """
    key_hash = F.xxhash64(*keys, F.lit(f"{purpose}:{seed}"))
    return F.shiftrightunsigned(key_hash, 11) * 2.0**-53
