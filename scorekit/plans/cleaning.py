"""Jobs that handle sentinel values, missing values and outliers in the application tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scorekit.functions.schema import columns_at, other_columns
from scorekit.functions.sql import as_double, lookup, quote_identifiers, vector
from scorekit.models.imputation import IterativeImputer, MeanImputer, impute_blocks
from scorekit.models.imputation_errors import evaluate_imputers
from scorekit.models.outliers import IsolationForest, flag_low_scores, mark_outliers
from scorekit.operators.cleaning import Sentinel, exclude_keys
from scorekit.operators.integrity import find_duplicate_groups
from scorekit.operators.profiling import (
    find_high_cardinality_columns,
    label_distribution,
    missing_report,
)
from scorekit.operators.reshape import melt, melt_numbers, map_slots_to_names
from scorekit.plans.lending import (
    APPLICANT_KEY,
    BUREAU,
    LABEL,
    HIGH_CARDINALITY_THRESHOLD,
    ORIGIN,
    TRAIN,
    Applications,
    load_extract,
    numeric_features,
)
from scorekit.runtime.workspace import checkpoint
from scorekit.sources.outputs import Outputs
from scorekit.sources.tables import load_table, load_tables

# This column's maximum is a sentinel value meaning unemployed.
EMPLOYMENT_COLUMN = "days_employed"

AMOUNT_COLUMNS = ("amt_income_total", "amt_credit", "amt_annuity", "amt_goods_value")
# Credit scores from external agencies; higher means lower risk.
EXTERNAL_SCORES = ("ext_score_1", "ext_score_2", "ext_score_3")
IMPUTED_COLUMNS = (*AMOUNT_COLUMNS, "days_birth", *EXTERNAL_SCORES)
ISOLATION_COLUMNS = (
    *AMOUNT_COLUMNS,
    "days_birth",
    "days_registration",
    "days_id_publish",
    "ext_score_2",
)
# Zero-based positions of the amount columns and the external score columns in the labelled table.
IMPUTATION_BLOCKS = (range(6, 10), range(30, 33))


def mark_unusual_applicants(train: DataFrame) -> DataFrame:
    """Add an anomaly ``score`` and a ``kept`` flag, based on the high-cardinality numeric columns."""
    continuous_columns = find_high_cardinality_columns(
        train, numeric_features(train), HIGH_CARDINALITY_THRESHOLD
    )
    return mark_outliers(train, APPLICANT_KEY, continuous_columns)


def drop_outliers(flagged: DataFrame) -> DataFrame:
    return flagged.where("kept").drop("score", "kept")


def clean_applicants(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop the most anomalous 10% of labelled applicants and replace the unemployment sentinel with null.

    Writes both cleaned tables and three reports on the labelled one: ``missing_report``,
    ``duplicate_report`` and ``label_report``. Returns every applicant with a ``kept`` flag.
    """
    outputs = Outputs(spark, out_dir, "clean_applicants")
    applications = Applications.load(spark, data_dir)
    flagged = mark_unusual_applicants(applications.train)
    filtered = Applications(drop_outliers(flagged), applications.test)
    sentinel = Sentinel.largest(filtered.train, EMPLOYMENT_COLUMN)

    train = filtered.map(sentinel.transform).write(outputs).train
    duplicates = find_duplicate_groups(train, ignore=[APPLICANT_KEY, LABEL])
    outputs.tables(
        {
            "missing_report": missing_report(train, other_columns(train, [LABEL])),
            "duplicate_report": duplicates.selectExpr(
                "coalesce(sum(copies), 0) AS n_duplicates"
            ),
            "label_report": label_distribution(train, LABEL),
        }
    )
    all_applicants = Applications(
        flagged, applications.test.selectExpr("*", "true AS kept")
    ).stacked()
    return sentinel.transform(
        all_applicants.select(ORIGIN, APPLICANT_KEY, LABEL, "kept", EMPLOYMENT_COLUMN)
    )


def remove_outliers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the labelled applicants with an isolation forest and drop the most anomalous 10%.

    Writes the remaining rows with their original values, and returns every applicant's score.
    """
    outputs = Outputs(spark, out_dir, "remove_outliers")
    flagged = mark_unusual_applicants(load_table(spark, data_dir, TRAIN))
    outputs.table(TRAIN, drop_outliers(flagged))
    return flagged.select(APPLICANT_KEY, LABEL, "amt_annuity", "score", "kept")


def isolation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled applicant's anomaly score from the amounts, ages and main external score."""
    inputs = load_table(spark, data_dir, TRAIN).select(
        APPLICANT_KEY, *ISOLATION_COLUMNS
    )
    imputed = MeanImputer.fit(inputs, ISOLATION_COLUMNS, default=0.0).transform(inputs)
    forest = IsolationForest.fit(imputed, APPLICANT_KEY, ISOLATION_COLUMNS)
    return forest.transform(imputed).select(APPLICANT_KEY, "mean_path", "score")


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag values below the exact 10th percentile of each external score."""
    return flag_low_scores(
        load_table(spark, data_dir, TRAIN), EXTERNAL_SCORES, keep=[APPLICANT_KEY]
    )


def null_employment_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the unemployment sentinel with null in both application tables, and flag the affected rows."""
    applications = Applications.load(spark, data_dir)
    sentinel = Sentinel.largest(applications.train, EMPLOYMENT_COLUMN)
    stacked = applications.stacked()
    audited = stacked.selectExpr(
        ORIGIN,
        APPLICANT_KEY,
        EMPLOYMENT_COLUMN,
        f"{sentinel.constant(stacked)} AS sentinel",
        f"{sentinel.matches(stacked)} AS replaced",
    )
    return sentinel.transform(audited)


def exclude_listed_applicants(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop the labelled applicants who are in arrears at another lender.

    Writes the remaining applicants with all their columns, and returns their main loan terms.
    """
    tables = load_tables(spark, data_dir, [TRAIN, BUREAU])
    in_arrears = tables[BUREAU].where(
        "amt_credit_sum_overdue > 0 AND NOT isnan(amt_credit_sum_overdue)"
    )
    filtered = exclude_keys(tables[TRAIN], in_arrears, APPLICANT_KEY)
    written = Outputs(spark, out_dir, "exclude_listed_applicants").table(
        TRAIN, filtered
    )
    return written.select(
        APPLICANT_KEY,
        LABEL,
        "name_contract_type",
        "amt_income_total",
        "amt_credit",
        "amt_annuity",
    )


def mean_impute(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing numeric values in both application tables with the labelled table's means.

    Writes both imputed tables, and returns one row per imputed value.
    """
    applications = Applications.load(spark, data_dir)
    columns = numeric_features(applications.train)
    imputer = MeanImputer.fit(applications.train, columns)
    applications.map(imputer.transform).write(Outputs(spark, out_dir, "mean_impute"))
    missing = melt_numbers(
        applications.stacked(), columns, [ORIGIN, APPLICANT_KEY]
    ).where("value IS NULL")
    fill_expr = f"{lookup(imputer.fills.values(), 'double')} AS value"
    return map_slots_to_names(
        missing.selectExpr(ORIGIN, APPLICANT_KEY, "slot", fill_expr),
        columns,
        "column_name",
    )


def _snapshot_original_values(
    df: DataFrame, keep: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return df.selectExpr(
        *quote_identifiers([*keep, *columns]), f"{vector(df, columns)} AS original"
    )


def _melt_observed_and_imputed(
    imputed: DataFrame, keep: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot a table from :func:`_snapshot_original_values` to one row per cell, with ``observed`` and ``value``."""
    struct_exprs = (
        f"struct(original[{i}] AS observed, {as_double(imputed, name)} AS value)"
        for i, name in enumerate(columns)
    )
    return melt(imputed, struct_exprs, keep).select(*keep, "slot", "value.*")


def iterative_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the amounts, age and external scores in both tables using regressions fitted on train."""
    applications = Applications.load(spark, data_dir)
    imputer = IterativeImputer.fit(applications.train, IMPUTED_COLUMNS)
    id_columns = [ORIGIN, APPLICANT_KEY]
    imputed = imputer.transform(
        _snapshot_original_values(applications.stacked(), id_columns, IMPUTED_COLUMNS)
    )
    melted = _melt_observed_and_imputed(imputed, id_columns, IMPUTED_COLUMNS)
    return map_slots_to_names(melted, IMPUTED_COLUMNS, "column_name")


def imputation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask 10% of the labelled applicants' numeric values, and measure how well each imputer recovers them.

    Returns one row per imputer and numeric column. Where 'chained' is no better than 'mean', the other columns
    do not predict that column, and its imputed values are no more reliable than a constant.
    """
    train = load_extract(spark, data_dir, [TRAIN])[TRAIN]
    imputers = {"mean": MeanImputer.fit, "chained": IterativeImputer.fit}
    return evaluate_imputers(train, APPLICANT_KEY, numeric_features(train), imputers)


def block_impute(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute the amounts and the external scores as separate blocks, each using only its own columns.

    Writes ``completed`` with the columns of both blocks, and returns every value before and after imputation.
    """
    outputs = Outputs(spark, out_dir, "block_impute")
    train = load_table(spark, data_dir, TRAIN)
    blocks = [columns_at(train, positions) for positions in IMPUTATION_BLOCKS]
    block_by_column = {
        name: block_id
        for block_id, block in enumerate(blocks, start=1)
        for name in block
    }
    columns = list(block_by_column)
    imputed = checkpoint(
        impute_blocks(
            _snapshot_original_values(train, [APPLICANT_KEY], columns), blocks
        )
    )
    outputs.table("completed", imputed.drop("original"))
    melted = _melt_observed_and_imputed(imputed, [APPLICANT_KEY], columns).selectExpr(
        APPLICANT_KEY,
        "slot",
        f"{lookup(block_by_column.values(), 'int')} AS block",
        "observed",
        "value",
    )
    return map_slots_to_names(melted, columns, "column_name")
