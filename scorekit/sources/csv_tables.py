"""Read and write CSV files with a header, preserving whitespace, quotes and precision."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from scorekit.functions.sql import array, quote_identifiers
from scorekit.sources.csv_records import OPEN_RECORD_PATTERN, read_records
from scorekit.sources.fields import count_field_kinds, is_missing

# Session config: "true" if quoted fields may contain line breaks, "false" if they never do.
MULTILINE_SETTING = "spark.scorekit.csv.multiLine"

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark's parser can drop U+0000, and treats U+FFFF as the end of a record. The few records that contain either
# are escaped with these sequences before parsing.
_ESCAPE_SEQUENCES = [
    (r"\uFFFE", r"\uFFFE0"),
    (r"\uFFFF", r"\uFFFE1"),
    (r"\u0000", r"\uFFFE2"),
]

# Columns that locate a record in its source file.
LINEAGE_COLUMNS = ("file_name", "record_no", "first_line", "n_lines")


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files, each with a header. Nulls become empty fields."""
    df.write.options(
        **_DIALECT,
        timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV file or directory, converting all missing-value tokens to null.

    With a ``schema``, the header must match its column names in order. Without one, types are inferred
    from all rows. A record with the wrong number of fields fails the job; for files that may contain
    such records, use :mod:`scorekit.sources.csv_lines`, which quarantines them.
    """
    raw_df = read_fields(spark, path, schema)
    return cast_fields(
        raw_df, infer_types(raw_df) if schema is None else _get_column_types(schema)
    )


def read_csv_with_lineage(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Like :func:`read_csv`, but prepend ``LINEAGE_COLUMNS``. Each file's data records are numbered from 1."""
    require_no_lineage_columns(schema)
    raw_df = _parse_records(spark, path, schema.names).select(
        *LINEAGE_COLUMNS, "fields.*"
    )
    return raw_df.selectExpr(
        *LINEAGE_COLUMNS, *_build_cast_exprs(_get_column_types(schema))
    )


def require_no_lineage_columns(schema: StructType) -> None:
    if conflicting_cols := [
        name for name in schema.names if name.lower() in LINEAGE_COLUMNS
    ]:
        raise ValueError(
            f"the columns {conflicting_cols} are named like those that trace a record"
        )


def read_fields(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV file or directory with every column as a string."""
    reader = spark.read.options(**_DIALECT, mode="FAILFAST", enforceSchema=False)
    if not _is_multiline(spark, path):
        return reader.csv(path, schema and _string_schema(schema.names))
    columns = schema.names if schema else reader.csv(path, multiLine=True).columns
    return _parse_records(spark, path, columns).select("fields.*")


def _parse_records(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Parse records into ``LINEAGE_COLUMNS`` and a struct of string ``fields``. Every header must match ``columns``."""
    options = {
        name: str(value) for name, value in _DIALECT.items() if name != "header"
    } | {"mode": "FAILFAST"}
    needs_escaping = " OR ".join(
        f"contains(record, '{character}')" for character, _ in _ESCAPE_SEQUENCES[1:]
    )
    records = read_records(spark, path).selectExpr(
        "*", f"{needs_escaping} AS is_masked"
    )
    parsed = F.from_csv(
        F.expr(_replace_if_escaped("record", _ESCAPE_SEQUENCES)),
        _string_schema(columns).toDDL(),
        options,
    )

    expected_header = F.struct(*(F.lit(name).alias(name) for name in columns))
    header_error = F.raise_error(
        F.concat(F.lit(f"the header does not name {list(columns)} in "), "file_name")
    )
    header_check = F.when(
        F.lower(F.to_json(parsed)) != F.lower(F.to_json(expected_header)),
        header_error.cast("boolean"),
    )
    data_df = records.where(
        F.when(F.col("record_no") > 0, True).otherwise(header_check)
    )

    unescape_pairs = [pair[::-1] for pair in reversed(_ESCAPE_SEQUENCES)]
    field_exprs = (
        f"{_replace_if_escaped(f'parsed.{name}', unescape_pairs)} AS {name}"
        for name in quote_identifiers(columns)
    )
    return data_df.withColumn("parsed", parsed).selectExpr(
        *LINEAGE_COLUMNS, f"struct({', '.join(field_exprs)}) AS fields"
    )


def _replace_if_escaped(expr: str, replacements: Sequence[tuple[str, str]]) -> str:
    replace_expr = reduce(
        lambda acc, pair: f"replace({acc}, '{pair[0]}', '{pair[1]}')",
        replacements,
        expr,
    )
    return f"if(is_masked, {replace_expr}, {expr})"


def _string_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def infer_types(raw_df: DataFrame) -> dict[str, str | None]:
    """Infer the narrowest type that fits all values in each column, or None if all values are missing."""
    kind_counts = count_field_kinds(
        raw_df, array(quote_identifiers(raw_df.columns)), len(raw_df.columns)
    )
    type_expr = """CASE WHEN n_integer + n_decimal + n_text > 0 THEN data_type
                       WHEN n_timestamp > 0 THEN 'timestamp_ntz' END"""
    type_rows = sorted(kind_counts.selectExpr("position", type_expr).collect())
    return {name: sql_type for name, (_, sql_type) in zip(raw_df.columns, type_rows)}


def cast_fields(raw_df: DataFrame, column_types: Mapping[str, str | None]) -> DataFrame:
    """Cast each column to its given type, or to double if the type is None. Missing values become null."""
    return raw_df.selectExpr(
        *_build_cast_exprs({name: column_types[name] for name in raw_df.columns})
    )


def _build_cast_exprs(column_types: Mapping[str, str | None]) -> list[str]:
    return [
        f"CAST(if({is_missing(field)}, NULL, {field}) AS {sql_type or 'double'}) AS {field}"
        for field, sql_type in zip(
            quote_identifiers(column_types), column_types.values()
        )
    ]


def _is_multiline(spark: SparkSession, path: str) -> bool:
    """Return whether records may span multiple lines, which requires detecting record boundaries.

    If ``MULTILINE_SETTING`` is not set, a parallel scan looks for a line that ends inside a quoted field.
    """
    setting = spark.conf.get(MULTILINE_SETTING, None)
    if setting is not None:
        return setting.lower() == "true"
    lines = spark.read.text(path)
    return not lines.where(
        lines["value"].contains('"') & lines["value"].rlike(OPEN_RECORD_PATTERN)
    ).isEmpty()
