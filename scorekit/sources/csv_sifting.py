"""Validate multiline CSV files and separate them into typed records and a quarantine table.

Malformed content never fails the load. Every non-empty line is covered by a header, an accepted record,
or the ``first_line`` and ``n_lines`` range of a quarantined row.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.functions.schema import sanitize_column_names
from scorekit.functions.sql import array, literal, quote_identifiers
from scorekit.runtime.workspace import ScratchTable, broadcast_if_small
from scorekit.sources.csv_lines import RecordLayout, split_fields
from scorekit.sources.csv_records import read_records
from scorekit.sources.csv_tables import LINEAGE_COLUMNS, require_no_lineage_columns

# A record with more lines than this is assumed to be caused by an accidentally unclosed quote.
MAX_RECORD_LINES = 100_000


@contextmanager
def sifted_records(
    spark: SparkSession,
    path: str,
    layout: RecordLayout,
    max_lines: int = MAX_RECORD_LINES,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the accepted and quarantined records. Both DataFrames are only valid inside the ``with`` block.

    Both start with ``LINEAGE_COLUMNS``. Accepted records add their typed fields; quarantined rows add their
    first ``fault``, its ``reason`` and the ``raw_text``. Error codes in addition to those of the ``layout``:

    - ``too_long``: the record exceeds ``max_lines`` lines. Its ``raw_text`` is truncated to that limit, so a
      single unclosed quote cannot make a task buffer the rest of the file.
    - ``bad_header``: the header does not match the field names in order, ignoring case. Values may be in the
      wrong columns, so the whole file is quarantined as one row, with the header as its ``raw_text``.
    """
    require_no_lineage_columns(layout.schema)
    validated = ScratchTable(
        _validate_records(read_records(spark, path, max_lines), layout, max_lines)
    )
    try:
        bad_header_files = broadcast_if_small(
            validated.rows.where("fault = 'bad_header'").select("file_name")
        )
        records = validated.rows.join(bad_header_files, "file_name", "left_anti")
        rejected_files_df = _collapse_to_header_rows(
            validated.rows.join(bad_header_files, "file_name", "left_semi")
        )
        accepted_df = records.where("record_no > 0 AND fault IS NULL").select(
            *LINEAGE_COLUMNS, "fields.*"
        )
        yield accepted_df, records.where("fault IS NOT NULL").drop(
            "fields"
        ).unionByName(rejected_files_df)
    finally:
        validated.drop()


def _validate_records(
    records: DataFrame, layout: RecordLayout, max_lines: int
) -> DataFrame:
    """Return ``LINEAGE_COLUMNS`` and typed ``fields``, plus ``fault``, ``reason`` and ``raw_text`` if invalid."""
    names = layout.schema.names
    source_col, raw_fields_col = quote_identifiers(
        sanitize_column_names(["source", "texts"], names)
    )
    expected_header = array(f"lower({literal(name)})" for name in names)
    first_fault_expr = f"""CASE
        WHEN {source_col}.record_no = 0
        THEN if(transform({raw_fields_col}, name -> lower(name)) <=> {expected_header}, NULL, array('bad_header', 'unexpected header'))
        WHEN {source_col}.n_lines > {max_lines} THEN array('too_long', 'over {max_lines} lines')
        ELSE {layout.first_fault(raw_fields_col)} END"""
    return (
        records.selectExpr(
            f"struct(*) AS {source_col}",
            f"{split_fields('record')} AS {raw_fields_col}",
        )
        .selectExpr("*", *layout.typed_fields(raw_fields_col))
        .selectExpr(
            f"{source_col}.*",
            f"{first_fault_expr} AS first_fault",
            f"struct({', '.join(quote_identifiers(names))}) AS fields",
        )
        .selectExpr(
            *LINEAGE_COLUMNS,
            "first_fault[0] AS fault",
            "first_fault[1] AS reason",
            "nvl2(first_fault, record, NULL) AS raw_text",
            "fields",
        )
    )


def _collapse_to_header_rows(records: DataFrame) -> DataFrame:
    """Collapse each file's records into its header row, with ``n_lines`` spanning the whole file."""
    header_aggs = (
        f"max(if(record_no = 0, {name}, NULL)) AS {name}"
        for name in ("fault", "reason", "raw_text")
    )
    return records.groupBy("file_name").agg(
        F.min("record_no").alias("record_no"),
        F.expr("max(first_line + n_lines) - min(first_line) AS n_lines"),
        F.min("first_line").alias("first_line"),
        *map(F.expr, header_aggs),
    )
