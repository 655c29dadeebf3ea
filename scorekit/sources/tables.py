"""Locate and load tables by name from a directory.

The table ``name`` is the file or directory ``name.parquet`` or ``name.csv``, matched case-insensitively.
Column names are lower-cased, so jobs work on extracts with upper-case headers too.
"""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from scorekit.runtime.files import SharedPath, join_path
from scorekit.runtime.parallel import map_concurrently
from scorekit.sources.csv_tables import cast_fields, infer_types, read_csv, read_fields

# Session config: the maximum input size of a streaming micro-batch, such as "64g".
BATCH_BYTES_SETTING = "spark.scorekit.stream.maxBytesPerTrigger"


def locate_tables(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    formats: Sequence[str] = ("parquet", "csv"),
) -> dict[str, str]:
    """Return each table's path, trying ``formats`` in order. If any are missing, raise an error listing them all."""
    entries = {entry.lower(): entry for entry in SharedPath(spark, data_dir).children()}
    paths = {}
    for name in names:
        for suffix in formats:
            if entry := entries.get(f"{name.lower()}.{suffix}"):
                paths.setdefault(name, join_path(data_dir, entry))
    if missing_tables := [name for name in names if name not in paths]:
        raise FileNotFoundError(
            f"no {' or '.join(formats)} table in {data_dir}: {', '.join(missing_tables)}"
        )
    return paths


def load_tables(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    schemas: Mapping[str, StructType] | None = None,
    expected_types: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Load tables by name, inferring column types for CSV tables with no entry in ``schemas``.

    In a small delivery, a column may be empty or contain only digits, which makes its type ambiguous. Inference
    therefore also uses ``expected_types``, keyed by lower-case column name, and the types of other tables whose
    columns are a subset or superset of the table's own.
    """
    paths = locate_tables(spark, data_dir, names)
    inferred_schemas = {}

    def read_table(name: str) -> DataFrame:
        pattern = escape_glob(paths[name])
        if not pattern.lower().endswith(".csv"):
            return _lowercase_column_names(spark.read.parquet(pattern))
        if schemas and name in schemas:
            return _lowercase_column_names(read_csv(spark, pattern, schemas[name]))
        raw_df = _lowercase_column_names(read_fields(spark, pattern))
        inferred_schemas[name] = infer_types(raw_df)
        return raw_df

    tables = dict(zip(names, map_concurrently(spark, read_table, names)))
    all_schemas = (
        [inferred_schemas.get(name) or dict(df.dtypes) for name, df in tables.items()]
        if inferred_schemas
        else []
    )
    for name, schema in inferred_schemas.items():
        matching_schemas = [
            other
            for other in all_schemas
            if schema.keys() <= other.keys() or other.keys() <= schema.keys()
        ]
        candidate_schemas = [schema, expected_types or {}, *matching_schemas]
        tables[name] = cast_fields(
            tables[name],
            {
                c: _resolve_type(types.get(c) for types in candidate_schemas)
                for c in schema
            },
        )
    return tables


def _resolve_type(candidate_types: Iterable[str | None]) -> str | None:
    """Return "string" if it is among the candidates, otherwise the first known type, if any."""
    known_types = list(filter(None, candidate_types))
    return "string" if "string" in known_types else next(iter(known_types), None)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load_tables(spark, data_dir, [name])[name]


def fingerprint_tables(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Hash the paths, sizes and modification times of the tables' files, without reading their contents."""
    patterns = list(map(escape_glob, locate_tables(spark, data_dir, names).values()))
    files_df = spark.read.format("binaryFile").load(patterns, recursiveFileLookup=True)
    fingerprint_expr = "bit_xor(xxhash64(path, length, modificationTime))"
    return files_df.selectExpr(f"hex(coalesce({fingerprint_expr}, 0))").first()[0]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table as a stream. If it is a directory, files added later arrive as new rows."""
    pattern = escape_glob(locate_tables(spark, data_dir, [name], ["parquet"])[name])
    reader = stream_reader(spark).schema(spark.read.parquet(pattern).schema)
    # The file stream source accepts a single file only through a glob pattern.
    return _lowercase_column_names(reader.parquet(f"{pattern[:-1]}[{pattern[-1]}]"))


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that limits the micro-batch size and accepts files of any age."""
    return spark.readStream.options(
        maxBytesPerTrigger=_parse_byte_size(
            spark, spark.conf.get(BATCH_BYTES_SETTING, "256g")
        ),
        # By default Spark ignores files more than a week older than the newest one it has seen.
        maxFileAge="36500d",
    )


def _parse_byte_size(spark: SparkSession, size: str) -> int:
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(size)


def escape_glob(path: str) -> str:
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def _lowercase_column_names(df: DataFrame) -> DataFrame:
    names = [name.lower() for name in df.columns]
    return df if names == df.columns else df.toDF(*names)
