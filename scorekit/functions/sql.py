"""Builders for Spark SQL expression strings.

Operators generate one expression per column, often hundreds at a time. A SQL string reaches the JVM in a
single call, whereas the ``Column`` API makes several calls per operation, which adds seconds of overhead
on a wide table. All identifiers and literals in generated SQL go through this module.
"""

import math
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

Scalar = str | int | float | bool | None

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9_ .,/=+-]*")


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quote_identifier(name) for name in names]


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal. Strings with special characters are hex-encoded to avoid escaping."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        is_plain = _PLAIN_TEXT.fullmatch(value)
        return (
            f"'{value}'" if is_plain else f"CAST(X'{value.encode().hex()}' AS STRING)"
        )
    if isinstance(value, float):
        return (
            f"{float(value)!r}D"
            if math.isfinite(value)
            else f"CAST('{value}' AS DOUBLE)"
        )
    return str(value)


def array(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def lookup(values: Iterable[Scalar], sql_type: str, index: str = "slot") -> str:
    """Build an expression that selects the literal at zero-based ``index`` from ``values``."""
    return f"CAST({array(map(literal, values))} AS ARRAY<{sql_type}>)[{index}]"


def _is_floating(frame: DataFrame, name: str) -> bool:
    return isinstance(frame.schema[name].dataType, (DoubleType, FloatType))


def observed(frame: DataFrame, name: str) -> str:
    """Replace NaN with null, preserving the column type. Spark would otherwise sort NaN above every number."""
    return (
        f"nanvl({quote_identifier(name)}, NULL)"
        if _is_floating(frame, name)
        else quote_identifier(name)
    )


def as_double(frame: DataFrame, name: str) -> str:
    return f"CAST({observed(frame, name)} AS DOUBLE)"


def as_text(frame: DataFrame, name: str) -> str:
    """Cast a column to string, preserving equality semantics. Adding 0 normalizes -0.0 to 0.0."""
    value = observed(frame, name)
    return (
        f"CAST({value} + 0 AS STRING)"
        if _is_floating(frame, name)
        else f"CAST({value} AS STRING)"
    )


def vector(frame: DataFrame, names: Iterable[str]) -> str:
    """Combine numeric columns into an array of doubles."""
    return array(as_double(frame, name) for name in names)


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Build a division expression that returns 0 if either operand is null or ``denominator`` is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def rounded_percent(count: str, total: str, digits: int) -> str:
    """Express ``count`` as a percentage of ``total``, rounded half to even, or null if ``total`` is 0.

    Uses integer arithmetic because ties such as 1.005 cannot be represented exactly as doubles.
    """
    scaled = f"{count} * {10 ** (digits + 2)}L"
    divisor = f"nullif({total}, 0)"
    quotient = f"({scaled} div {divisor})"
    remainder = f"({scaled} % {divisor})"
    return f"({quotient} + if(2 * {remainder} + {quotient} % 2 > {total}, 1, 0)) / {10**digits}D"
