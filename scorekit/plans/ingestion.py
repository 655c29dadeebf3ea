"""Jobs that ingest source files and run data quality checks."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from scorekit.operators.integrity import (
    check_referential_integrity,
    find_duplicate_groups,
    find_duplicate_rows,
)
from scorekit.operators.profiling import content_report
from scorekit.operators.reshape import union_all
from scorekit.plans.lending import (
    APPLICANT_KEY,
    APPLICANT_HISTORY,
    BUREAU,
    BUREAU_BALANCE,
    CARDS,
    HISTORY_TABLES,
    INTAKE,
    KNOWN_TYPES,
    LABEL,
    LOAN_KEY,
    BUREAU_KEY,
    PAYMENTS,
    POS,
    PREVIOUS,
    TEST,
    TRAIN,
    Applications,
    report_per_table,
)
from scorekit.runtime.workspace import Checkpoint
from scorekit.sources.csv_lines import RecordLayout, infer_columns
from scorekit.sources.csv_sifting import MAX_RECORD_LINES, sifted_records
from scorekit.sources.csv_tables import LINEAGE_COLUMNS, read_csv_with_lineage
from scorekit.sources.outputs import Outputs
from scorekit.sources.tables import escape_glob, load_table, load_tables
from scorekit.sources.text_files import numbered_lines, read_lines

# Schema of an incoming application record, in CSV header order.
INTAKE_LAYOUT = RecordLayout(
    StructType()
    .add(APPLICANT_KEY, LongType())
    .add("name_contract_type", StringType())
    .add("flag_own_car", StringType())
    .add("employer_sector", StringType())
    .add("amt_income_total", DoubleType())
    .add("amt_credit", DoubleType())
    .add("amt_annuity", DoubleType())
    .add("days_birth", IntegerType())
    .add("days_employed", IntegerType())
    .add("emergencystate_mode", StringType())
    .add("amt_req_credit_bureau_year", DoubleType()),
    required=[APPLICANT_KEY],
)
INTAKE_FILE_LAYOUT = replace(INTAKE_LAYOUT, line_key=("file_name", "line_no"))


def table_inventory(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schemas: Mapping[str, StructType] | None = None,
) -> DataFrame:
    """Load the eight tables of an extract and report control totals for every column.

    Fails if a table is missing. CSV tables use the matching entry in ``schemas``, if any.
    If ``out_dir`` is set, the tables are also written there as Parquet, so that downstream jobs
    avoid reparsing CSV on every scan.
    """
    tables = load_tables(
        spark, data_dir, [TRAIN, TEST, *HISTORY_TABLES], schemas, KNOWN_TYPES
    )
    if out_dir:
        tables = dict(
            zip(tables, Outputs(spark, out_dir, "table_inventory").tables(tables))
        )
    return report_per_table(tables, content_report)


def csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw application lines into a typed table and quarantine invalid lines.

    Writes ``applications`` and ``quarantine``, and returns ``applications``.
    """
    outputs = Outputs(spark, out_dir, "csv_ingest")
    accepted_df, _ = _ingest(
        load_table(spark, data_dir, INTAKE), INTAKE_LAYOUT, outputs
    )
    return accepted_df


def csv_files_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse a directory of CSV files into a typed table and quarantine invalid lines.

    Writes ``applications`` and ``quarantine``, and returns the audit table from :func:`build_line_audit`.
    """
    outputs = Outputs(spark, out_dir, "csv_files_ingest")
    with numbered_lines(read_lines(spark.read, data_dir)) as lines_df:
        return build_line_audit(*_ingest(lines_df, INTAKE_FILE_LAYOUT, outputs))


def csv_records_ingest(
    spark: SparkSession,
    data_dir: str,
    schema: StructType | str,
    out_dir: str | None = None,
) -> DataFrame:
    """Load a CSV file or directory with multiline quoted fields, splitting each file across tasks.

    Writes and returns the typed table ``records``, with lineage columns ``file_name``, ``record_no``,
    ``first_line`` and ``n_lines``. The job fails if a record does not match ``schema``.
    """
    outputs = Outputs(spark, out_dir, "csv_records_ingest")
    record_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return outputs.table(
        "records",
        read_csv_with_lineage(spark, escape_glob(str(data_dir)), record_schema),
    )


def csv_records_sift(
    spark: SparkSession,
    data_dir: str,
    schema: StructType | str,
    out_dir: str | None = None,
    required: Sequence[str] = (),
    max_lines: int = MAX_RECORD_LINES,
) -> DataFrame:
    """Load CSV files with multiline quoted fields, quarantining invalid records and files.

    Writes the typed table ``records``, and ``quarantine`` with the raw text and first error of each rejection.
    Returns the lineage columns, ``status`` and any rejection ``reason`` for every row of both tables.
    """
    outputs = Outputs(spark, out_dir, "csv_records_sift")
    layout = RecordLayout(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema, required
    )
    with sifted_records(spark, escape_glob(str(data_dir)), layout, max_lines) as (
        accepted_df,
        rejected_df,
    ):
        records_df, quarantine_df = outputs.tables(
            {"records": accepted_df, "quarantine": rejected_df}
        )
    errors_df = quarantine_df.selectExpr(*LINEAGE_COLUMNS, "fault AS status", "reason")
    return union_all(
        [errors_df, records_df.selectExpr(*LINEAGE_COLUMNS, "'accepted' AS status")]
    )


def _ingest(
    lines_df: DataFrame, layout: RecordLayout, outputs: Outputs
) -> list[DataFrame]:
    checkpoint = Checkpoint(layout.parse(lines_df))
    tables = {
        "applications": layout.accepted(checkpoint.rows),
        "quarantine": layout.rejected(checkpoint.rows),
    }
    output_dfs = outputs.tables(tables)
    checkpoint.drop()
    return output_dfs


def build_line_audit(applications: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return each record's file name, line number and ``status``, with its parsed fields or rejected ``raw_text``."""
    rejected_df = quarantine.selectExpr(
        "file_name", "line_no", "fault AS status", "line_text AS raw_text"
    )
    return union_all(
        [rejected_df, applications.selectExpr("*", "'accepted' AS status")]
    )


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each source CSV column and count its nonconforming values."""
    return infer_columns(
        load_table(spark, data_dir, INTAKE), width=len(INTAKE_LAYOUT.schema)
    )


def history_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all nine foreign key relationships for orphan records, parents without children and key skew."""
    tables = load_tables(spark, data_dir, [TRAIN, TEST, *HISTORY_TABLES])
    relationships = [
        (Applications.among(tables).stacked(), APPLICANT_HISTORY, APPLICANT_KEY),
        (tables[PREVIOUS], [POS, PAYMENTS, CARDS], LOAN_KEY),
        (tables[BUREAU], [BUREAU_BALANCE], BUREAU_KEY),
    ]
    return union_all(
        check_referential_integrity(
            parent_df, {name: tables[name] for name in child_tables}, join_key
        )
        for parent_df, child_tables, join_key in relationships
    )


def duplicate_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate applications in the training set, ignoring the key and label columns."""
    return find_duplicate_rows(
        load_table(spark, data_dir, TRAIN), APPLICANT_KEY, ignore=[LABEL]
    )


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payment records, which are double-counted in every rollup."""
    return find_duplicate_groups(
        load_table(spark, data_dir, PAYMENTS), ignore=["booked_at"]
    )
