"""Data profiling jobs for the source tables."""

from pyspark.sql import DataFrame, SparkSession

from scorekit.functions.schema import columns_between, other_columns, text_columns
from scorekit.functions.sql import quote_identifiers
from scorekit.operators import profiling, quantiles
from scorekit.operators.binning import MAX_BINS
from scorekit.plans.lending import (
    APPLICANT_KEY,
    APPLICANT_HISTORY,
    BUREAU,
    BUREAU_BALANCE,
    CARDS,
    LOW_CARDINALITY_THRESHOLD,
    FORM_RANGE,
    HISTORY_TABLES,
    LABEL,
    HIGH_CARDINALITY_THRESHOLD,
    POS,
    PREVIOUS,
    TRAIN,
    Applications,
    numeric_features,
    report_per_table,
)
from scorekit.sources.outputs import Outputs
from scorekit.sources.tables import load_table, load_tables

# Columns measured in days relative to the extract date. Negative values are in the past.
DAY_OFFSETS = (
    "days_birth",
    "days_employed",
    "days_registration",
    "days_id_publish",
    "days_last_phone_change",
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the form columns of all applications: type, missing rate in whole percent, and distinct count."""
    stacked_df = Applications.load(spark, data_dir).stacked()
    form_df = stacked_df.select(
        *quote_identifiers(columns_between(stacked_df, *FORM_RANGE))
    )
    profile_df = profiling.column_profile(form_df, digits=0)
    return profile_df.select(
        "column_name", "position", "data_type", "missing_percent", "n_distinct"
    )


def history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every history column: table shape, type, missing rate and exact distinct count."""
    tables = load_tables(spark, data_dir, HISTORY_TABLES)
    return report_per_table(tables, profiling.column_profile).drop(
        "position", "n_nonzero"
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every history column, and classify it as low, middle or high."""
    band_expr = f"""CASE WHEN approx_distinct <= {LOW_CARDINALITY_THRESHOLD} THEN 'low'
                    WHEN approx_distinct > {HIGH_CARDINALITY_THRESHOLD} THEN 'high' ELSE 'middle' END"""
    tables = load_tables(spark, data_dir, HISTORY_TABLES)
    return report_per_table(tables, profiling.approx_distinct_counts).selectExpr(
        "*", f"{band_expr} AS band"
    )


def approx_quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the edges of 20 equal-frequency bins for every numeric history column."""
    return report_per_table(
        load_tables(spark, data_dir, APPLICANT_HISTORY),
        lambda df: quantiles.approx_quantile_edges(df, numeric_features(df), MAX_BINS),
    )


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the training table's columns by missing value count."""
    train = load_table(spark, data_dir, TRAIN)
    return profiling.missing_report(train, other_columns(train, [LABEL]))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of every string column in the history tables, and rank them by frequency."""
    counts_df = report_per_table(
        load_tables(spark, data_dir, [BUREAU, BUREAU_BALANCE, PREVIOUS, POS, CARDS]),
        lambda df: profiling.value_counts(df, text_columns(df)),
    )
    return profiling.rank_levels(counts_df, by=["table_name", "column_name"])


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure class imbalance: applicants per label, and the majority-to-minority ratio."""
    return profiling.label_balance(load_table(spark, data_dir, TRAIN), LABEL)


def describe_day_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the day offsets in years before the extract date, to expose impossible values."""
    return profiling.describe_scaled(
        load_table(spark, data_dir, TRAIN), DAY_OFFSETS, divisor=-365
    )


def high_cardinality_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count distinct values per numeric column, and select columns with over 1,000 as continuous features.

    Writes ``measurements``: the labelled applicants' keys and the selected columns.
    """
    train = load_table(spark, data_dir, TRAIN)
    cardinality_df = profiling.column_profile(
        train, numeric_features(train)
    ).selectExpr(
        "column_name",
        "position",
        "n_distinct",
        f"n_distinct > {HIGH_CARDINALITY_THRESHOLD} AS selected",
    )
    report = cardinality_df.toArrow().sort_by("position")
    selected_columns = report["column_name"].filter(report["selected"]).to_pylist()
    outputs = Outputs(spark, out_dir, "high_cardinality_columns")
    outputs.table(
        "measurements",
        train.select(APPLICANT_KEY, *quote_identifiers(selected_columns)),
    )
    return spark.createDataFrame(report)
