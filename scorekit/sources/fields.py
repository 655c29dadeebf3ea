"""Parse CSV fields and classify them as missing, integer, decimal, timestamp or text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType

from scorekit.functions.sql import array, literal

# Strings that are treated as missing values.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")

# Spark's casts also accept padding, type suffixes and "Infinity", so the format is validated first.
_INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?\z"
)

FIELD_KINDS = ("missing", "integer", "decimal", "timestamp", "text")


def is_missing(field: str) -> str:
    return f"coalesce(array_contains({array(map(literal, MISSING_TOKENS))}, {field}), true)"


def parse_field(field: str, data_type: DataType) -> str:
    """Return SQL that casts a field to ``data_type``, or to null if it is missing or invalid for that type."""
    if isinstance(data_type, IntegralType):
        return _cast_if_matches(field, _INTEGER_PATTERN, data_type.simpleString())
    if isinstance(data_type, DoubleType):
        return _parse_finite_double(field)
    return f"if({is_missing(field)}, NULL, try_cast({field} AS {data_type.simpleString()}))"


def _cast_if_matches(field: str, pattern: str, sql_type: str) -> str:
    return f"if({field} RLIKE r'{pattern}', try_cast({field} AS {sql_type}), NULL)"


def _parse_finite_double(field: str) -> str:
    cast_expr = f"try_cast({field} AS DOUBLE)"
    return f"if({field} RLIKE r'{_DECIMAL_PATTERN}' AND abs({cast_expr}) < double('inf'), {cast_expr}, NULL)"


def count_field_kinds(records: DataFrame, fields: str, width: int) -> DataFrame:
    """Count values by kind at each ``position`` (1 to ``width``) of the ``fields`` array, in a single pass.

    The result has an ``n_<kind>`` column for each of ``FIELD_KINDS``, and ``data_type``: the narrowest of
    bigint, double and string that fits every value. A column with no values defaults to double.
    """
    kind_expr = f"""CASE
        WHEN {is_missing("field")} THEN 'missing'
        WHEN {_cast_if_matches("field", _INTEGER_PATTERN, "BIGINT")} IS NOT NULL THEN 'integer'
        WHEN {_parse_finite_double("field")} IS NOT NULL THEN 'decimal'
        WHEN {_cast_if_matches("field", _TIMESTAMP_PATTERN, "TIMESTAMP_NTZ")} IS NOT NULL THEN 'timestamp'
        ELSE 'text' END"""
    counts = (
        records.selectExpr(f"posexplode({fields}) AS (slot, field)")
        .groupBy("slot", F.expr(f"{kind_expr} AS kind"))
        .count()
    )
    all_positions = records.sparkSession.range(0, width, 1, 1).selectExpr(
        "int(id) AS slot"
    )
    return (
        counts.unionByName(all_positions, allowMissingColumns=True)
        .groupBy(F.expr("slot + 1 AS position"))
        .agg(
            *(
                F.expr(f"sum(if(kind = '{kind}', count, 0)) AS n_{kind}")
                for kind in FIELD_KINDS
            )
        )
        .selectExpr(
            "*",
            """CASE WHEN n_text + n_timestamp > 0 THEN 'string'
                    WHEN n_integer > 0 AND n_decimal = 0 THEN 'bigint'
                    ELSE 'double' END AS data_type""",
        )
    )
