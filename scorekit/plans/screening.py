"""Jobs that bin applicant features and measure how well each one predicts default."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.functions.schema import other_columns, text_columns
from scorekit.functions.sql import array, literal, quote_identifier, quote_identifiers
from scorekit.operators import binning, evidence, quantiles
from scorekit.operators.binning import MAX_BINS
from scorekit.operators.profiling import missing_counts
from scorekit.operators.quantiles import Histogram
from scorekit.operators.reshape import with_expressions
from scorekit.operators.rollup import add_rollups
from scorekit.plans.encoding import FLAG_CODES
from scorekit.plans.features import HISTORY_ROLLUPS, add_all_features, build_mean_rollup
from scorekit.plans.lending import (
    APPLICANT_KEY,
    APPLICANT_HISTORY,
    BUREAU,
    LABEL,
    ORIGIN,
    POS,
    PREVIOUS,
    TRAIN,
    Applications,
    numeric_features,
)
from scorekit.sources.outputs import Outputs
from scorekit.sources.tables import load_table, load_tables

# Columns whose bin assignments are returned for every application.
BINNED_COLUMNS = (
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "days_birth",
    "ext_score_2",
)


def _form_histogram(spark: SparkSession, data_dir: str) -> Histogram:
    train = load_table(spark, data_dir, TRAIN)
    return Histogram.of(train, numeric_features(train), LABEL)


def _feature_columns(train: DataFrame) -> list[str]:
    return other_columns(train, [APPLICANT_KEY, LABEL])


def quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact edges of 20 equal-frequency bins for every numeric applicant column."""
    train = load_table(spark, data_dir, TRAIN)
    return quantiles.quantile_edges(train, numeric_features(train), MAX_BINS)


def cut_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every applicant to equal-frequency bins fitted on the training table."""
    applications = Applications.load(spark, data_dir)
    return binning.bin_by_quantiles(
        applications.train,
        applications.stacked(),
        BINNED_COLUMNS,
        MAX_BINS,
        [ORIGIN, APPLICANT_KEY],
    )


def bin_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation between bin and default rate for each numeric column and bin count."""
    return binning.bin_spearman(_form_histogram(spark, data_dir))


def monotonic_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each numeric column's finest equal-frequency binning with a monotonic default rate."""
    return binning.monotonic_bins(_form_histogram(spark, data_dir))


def fallback_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each numeric column by the median rule, the fallback when no monotonic binning exists."""
    return binning.fallback_bins(_form_histogram(spark, data_dir))


def form_bins(train: DataFrame) -> DataFrame:
    """Build the weight of evidence (WoE) table for every training column except the key and the label."""
    return evidence.woe_table(train, _feature_columns(train), LABEL)


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bins, counts, WoE and information value (IV) of every applicant column."""
    return form_bins(load_table(spark, data_dir, TRAIN))


def iv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every applicant column by information value."""
    return evidence.rank_by_iv(
        evidence.iv_summary(woe_table(spark, data_dir)).drop("n_bins")
    )


def select_by_iv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select the features whose information value exceeds 0.02 from both application tables.

    Writes both tables, and returns each selected column's IV and its non-missing count in each table.
    """
    outputs = Outputs(spark, out_dir, "select_by_iv")
    applications = Applications.load(spark, data_dir)
    selected_ivs = evidence.select_by_iv(
        applications.train, _feature_columns(applications.train), LABEL
    )
    projected = applications.map(
        lambda df: df.drop(*other_columns(df, [APPLICANT_KEY, LABEL, *selected_ivs]))
    ).write(outputs)
    iv_by_name = f"map_from_arrays({array(map(literal, selected_ivs))}, {array(map(literal, selected_ivs.values()))})"
    return (
        projected.map(lambda df: missing_counts(df, list(selected_ivs)))
        .stacked()
        .selectExpr(
            ORIGIN,
            "column_name AS var_name",
            f"CAST({iv_by_name} AS MAP<STRING, DOUBLE>)[column_name] AS iv",
            "n_rows - missing_total AS n_values",
        )
    )


def indicator_iv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each one-hot indicator of the application form individually by information value."""
    train = load_table(spark, data_dir, TRAIN)
    categorical_columns = text_columns(train, exclude=FLAG_CODES)
    return evidence.mark_informative(
        evidence.indicator_iv(train, categorical_columns, LABEL)
    )


def approx_decile_woe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the numeric columns quickly, using approximate deciles and skipping the monotonic search."""
    train = load_table(spark, data_dir, TRAIN)
    return evidence.approx_woe(train, numeric_features(train), LABEL, n_bins=10)


def woe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute WoE for the applicants' mean loan balances using monotonic bins."""
    tables = load_tables(spark, data_dir, [TRAIN, POS])
    balance_rollup = (build_mean_rollup(POS, tables[POS]), tables[POS])
    means_df, feature_labels = add_rollups(
        tables[TRAIN].select(APPLICANT_KEY, LABEL), [balance_rollup], APPLICANT_KEY
    )
    return evidence.woe_numeric(means_df, list(feature_labels), LABEL).select(
        "var_name", "bin", "min_value", "max_value", "event", "nonevent", "woe", "iv"
    )


def woe_discrete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute WoE for the categorical columns of previous applications, using each applicant's label."""
    tables = load_tables(spark, data_dir, [TRAIN, PREVIOUS])
    categorical_columns = text_columns(tables[PREVIOUS])
    # Pre-aggregate applications with identical categories so high-volume applicants cannot skew the join.
    counts_df = (
        tables[PREVIOUS]
        .groupBy(APPLICANT_KEY, *quote_identifiers(categorical_columns))
        .agg(F.expr("count(1) AS copies"))
    )
    labelled_df = counts_df.join(
        tables[TRAIN].select(APPLICANT_KEY, LABEL), APPLICANT_KEY
    )
    return evidence.woe_discrete(
        labelled_df, categorical_columns, LABEL, weight="copies"
    ).select(
        "var_name",
        "bin",
        "level",
        "n_rows",
        "event",
        "nonevent",
        "event_rate",
        "woe",
        "iv",
    )


def history_count_iv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the credit history counts and the form's categorical columns together by information value."""
    tables = load_tables(spark, data_dir, [TRAIN, BUREAU, PREVIOUS])
    rollups = [
        (replace(HISTORY_ROLLUPS[name], ratios={}), tables[name])
        for name in (BUREAU, PREVIOUS)
    ]
    enriched_df, count_columns = add_rollups(tables[TRAIN], rollups, APPLICANT_KEY)
    bins_df = evidence.woe_discrete(
        enriched_df, [*count_columns, *text_columns(enriched_df)], LABEL
    )
    return evidence.rank_by_iv(evidence.iv_summary(bins_df))


def round_features(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Round engineered features to six decimals before binning.

    Floating-point error in a mean depends on summation order and must not break ties.
    """
    return with_expressions(
        df, {name: f"round({quote_identifier(name)}, 6)" for name in columns}
    )


def feature_woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all form and history features, and return the bins and WoE of each."""
    tables = load_tables(spark, data_dir, [TRAIN, *APPLICANT_HISTORY])
    enriched_df, feature_labels = add_all_features(tables[TRAIN], tables)
    bins_df = evidence.woe_table(
        round_features(enriched_df, feature_labels), list(feature_labels), LABEL
    )
    renames = {name: label for name, label in feature_labels.items() if name != label}
    return bins_df.replace(renames, subset="var_name")


def feature_iv_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all form and history features, and screen each by its information value."""
    return evidence.mark_informative(
        evidence.iv_summary(feature_woe_table(spark, data_dir))
    )
