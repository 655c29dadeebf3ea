"""Jobs that build applicant features from application form ratios and history rollups."""

from collections.abc import Callable, Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from scorekit.functions.scalar import finite_ratio, greater_flag, percent_ratio
from scorekit.functions.schema import text_columns
from scorekit.operators.encoding import collect_levels
from scorekit.operators.profiling import label_distribution
from scorekit.operators.reshape import to_long
from scorekit.operators.rollup import Rollup, add_features, add_rollups
from scorekit.plans.lending import (
    APPLICANT_KEY,
    APPLICANT_HISTORY,
    BUREAU,
    BUREAU_BALANCE,
    CARDS,
    LABEL,
    ORIGIN,
    BUREAU_KEY,
    PAYMENTS,
    POS,
    PREVIOUS,
    TEST,
    TRAIN,
    Applications,
    load_extract,
    numeric_features,
)
from scorekit.runtime.parallel import map_concurrently
from scorekit.sources.outputs import Outputs
from scorekit.sources.tables import load_table, load_tables

# Feature name -> (numerator, denominator).
FORM_PERCENTAGES = {
    "percent_days_employed": ("days_employed", "days_birth"),
    "annuity_as_percent_income": ("amt_annuity", "amt_income_total"),
    "credit_as_percent_income": ("amt_credit", "amt_income_total"),
}
DEBT_RATIOS = {
    "debt_credit_ratio": ("amt_credit_sum_debt", "amt_credit_sum"),
    "overdue_debt_ratio": ("amt_credit_sum_overdue", "amt_credit_sum_debt"),
}
FORM_FEATURES = ("credit_flag", *FORM_PERCENTAGES)

# Column prefix for each history table, plus any aggregations beyond means and category proportions.
HISTORY_ROLLUPS = {
    BUREAU: Rollup(
        "bureau_",
        row_count="bureau_loan_count",
        distinct={"bureau_loan_types": "credit_type"},
        ratios=DEBT_RATIOS,
    ),
    PREVIOUS: Rollup("prev_", row_count="prev_app_count"),
    POS: Rollup("pos_"),
    PAYMENTS: Rollup("insta_"),
    CARDS: Rollup("credit_"),
    BUREAU_BALANCE: Rollup("balance_"),
}

# History tables by name, or a function that returns a table's rollup totals without needing its raw rows.
type History = Mapping[str, DataFrame] | Callable[[str, Rollup], DataFrame]

# Applicants whose outstanding debt exceeds half of their total bureau credit.
_HIGH_DEBT_FILTER = "debt_credit_ratio > 0.5"


def build_mean_rollup(table: str, rows: DataFrame) -> Rollup:
    """Build a rollup that computes only the means of a history table's numeric columns."""
    return Rollup(HISTORY_ROLLUPS[table].prefix, means=numeric_features(rows))


def fit_full_rollup(table: str, rows: DataFrame) -> Rollup:
    """Fit a rollup with all features of a history table. Scans the string columns to collect their levels."""
    levels = collect_levels(rows, text_columns(rows))
    return replace(HISTORY_ROLLUPS[table], means=numeric_features(rows), shares=levels)


def add_form_features(applicants_df: DataFrame) -> DataFrame:
    """Add an income-exceeds-credit flag and three percentage ratios, which are null when undefined."""
    return applicants_df.withColumns(
        {
            "credit_flag": greater_flag("amt_income_total", "amt_credit"),
            **{
                name: percent_ratio(*operands)
                for name, operands in FORM_PERCENTAGES.items()
            },
        }
    )


def fit_history_rollups(tables: Mapping[str, DataFrame]) -> dict[str, Rollup]:
    """Run :func:`fit_full_rollup` on each of the five history tables that contain the applicant key."""
    spark = tables[BUREAU].sparkSession
    rollups = map_concurrently(
        spark, lambda name: fit_full_rollup(name, tables[name]), APPLICANT_HISTORY
    )
    return dict(zip(APPLICANT_HISTORY, rollups))


def restore_rollups(serialized: Mapping[str, Mapping[str, Any]]) -> dict[str, Rollup]:
    """Deserialize rollups, allowing for levels that were not seen during fitting."""
    return {
        name: replace(Rollup(**fields), lists_all_levels=False)
        for name, fields in serialized.items()
    }


def add_all_features(
    applicants_df: DataFrame,
    history: History,
    rollups: Mapping[str, Rollup] | None = None,
) -> tuple[DataFrame, dict[str, str]]:
    """Return ``applicants_df`` with numeric form and history features, and a column-to-feature-name mapping.

    Pass ``rollups`` from a previous run to reproduce its columns, regardless of the levels now in the tables.
    ``rollups`` is required when ``history`` is a function that returns totals.
    """
    get_totals = (
        history
        if callable(history)
        else lambda name, rollup: rollup.totals(history[name], APPLICANT_KEY)
    )
    rollup_totals = [
        (rollup, get_totals(name, rollup))
        for name, rollup in (rollups or fit_history_rollups(history)).items()
    ]
    form_df = add_form_features(applicants_df)
    form_df = form_df.withColumn("credit_flag", form_df["credit_flag"].cast("int"))
    enriched_df, feature_names = add_features(form_df, rollup_totals, APPLICANT_KEY)
    return enriched_df, {name: name for name in FORM_FEATURES} | feature_names


def feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich every applicant with the form ratios and the rollups of five history tables.

    Writes the enriched ``applications``, partitioned by origin, and ``debt_segment_labels``.
    Returns the added features, one row per applicant and feature.
    """
    outputs = Outputs(spark, out_dir, "feature_table")
    tables = load_extract(spark, data_dir, [TRAIN, TEST, *APPLICANT_HISTORY])
    enriched_df, feature_names = add_all_features(
        Applications.among(tables).stacked(), tables
    )
    output_df = outputs.table("applications", enriched_df, partition_by=ORIGIN)
    high_debt_df = Applications.unstack(output_df).train.where(_HIGH_DEBT_FILTER)
    outputs.table("debt_segment_labels", label_distribution(high_debt_df, LABEL))
    return to_long(output_df, [ORIGIN, APPLICANT_KEY], feature_names)


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the income flag and three percentage ratios from each application."""
    applicants_df = add_form_features(Applications.load(spark, data_dir).stacked())
    return applicants_df.select(ORIGIN, APPLICANT_KEY, *FORM_FEATURES)


def _load_and_roll_up(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, dict[str, str]]:
    tables = load_extract(spark, data_dir, [TRAIN, TEST, table])
    applicants_df = Applications.among(tables).stacked().select(ORIGIN, APPLICANT_KEY)
    return add_rollups(
        applicants_df,
        [(fit_full_rollup(table, tables[table]), tables[table])],
        APPLICANT_KEY,
    )


def _write_history_features(
    spark: SparkSession, data_dir: str, out_dir: str | None, table: str
) -> DataFrame:
    """Write ``features`` in wide format and return one row per applicant and feature."""
    wide_df, feature_names = _load_and_roll_up(spark, data_dir, table)
    output_df = Outputs(spark, out_dir, f"{table}_features").table("features", wide_df)
    return to_long(output_df, [ORIGIN, APPLICANT_KEY], feature_names)


def bureau_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate bureau loans by applicant: means, category proportions, counts and debt ratios."""
    return _write_history_features(spark, data_dir, out_dir, BUREAU)


def previous_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate previous applications by applicant: count, means and category proportions."""
    return _write_history_features(spark, data_dir, out_dir, PREVIOUS)


def pos_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate monthly point-of-sale and cash loan balances by applicant: means and status proportions."""
    return _write_history_features(spark, data_dir, out_dir, POS)


def card_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate monthly credit card balances by applicant: means and status proportions."""
    return _write_history_features(spark, data_dir, out_dir, CARDS)


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate installment payments into one row of means per applicant."""
    wide_df, _ = _load_and_roll_up(spark, data_dir, PAYMENTS)
    return wide_df


def bureau_balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly bureau loan statuses by applicant.

    Monthly rows are pre-aggregated by loan, so the join shuffles one row per loan instead of one per month.
    """
    tables = load_tables(spark, data_dir, [BUREAU, BUREAU_BALANCE])
    rollup = fit_full_rollup(BUREAU_BALANCE, tables[BUREAU_BALANCE])
    bridge_df = tables[BUREAU].select(BUREAU_KEY, APPLICANT_KEY).distinct()
    totals_df = rollup.totals_through(
        tables[BUREAU_BALANCE], bridge_df, BUREAU_KEY, APPLICANT_KEY
    )
    return to_long(
        rollup.features(totals_df, [APPLICANT_KEY]),
        [APPLICANT_KEY],
        rollup.labels([APPLICANT_KEY]),
    )


def bureau_debt_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each borrower's bureau credit, debt and overdue amounts, and compute debt ratios from the totals."""
    sums = {
        "total_credit": "amt_credit_sum",
        "total_debt": "amt_credit_sum_debt",
        "total_overdue": "amt_credit_sum_overdue",
    }
    return Rollup(sums=sums, ratios=DEBT_RATIOS).apply(
        load_table(spark, data_dir, BUREAU), APPLICANT_KEY
    )


def debt_segment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label distribution of applicants whose bureau debt-to-credit ratio exceeds 0.5."""
    tables = load_tables(spark, data_dir, [TRAIN, BUREAU])
    high_debt_df = (
        Rollup(ratios=DEBT_RATIOS)
        .apply(tables[BUREAU], APPLICANT_KEY)
        .where(_HIGH_DEBT_FILTER)
    )
    return label_distribution(
        tables[TRAIN].join(high_debt_df, APPLICANT_KEY, "left_semi"), LABEL
    )


def finite_loan_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute single-precision debt ratios for each bureau record, replacing infinity with 0."""
    ratios = (
        finite_ratio(*operands).alias(name) for name, operands in DEBT_RATIOS.items()
    )
    return load_table(spark, data_dir, BUREAU).select(
        APPLICANT_KEY, BUREAU_KEY, *ratios
    )
