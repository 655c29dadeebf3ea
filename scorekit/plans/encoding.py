"""Jobs that encode application data as numeric features."""

from pyspark.sql import DataFrame, SparkSession

from scorekit.functions.schema import columns_between, other_columns, text_columns
from scorekit.operators.cleaning import fill_constant, map_flags
from scorekit.operators.encoding import (
    OneHot,
    categorize,
    compare_indicators,
    count_levels_by_table,
    low_cardinality_columns,
)
from scorekit.plans.lending import (
    APPLICANT_KEY,
    LOW_CARDINALITY_THRESHOLD,
    FORM_RANGE,
    MISSING_SENTINEL,
    LABEL,
    LOAN_KEY,
    ORIGIN,
    PREVIOUS,
    Applications,
    numeric_features,
)
from scorekit.sources.outputs import Outputs
from scorekit.sources.tables import load_table

# Binary encoding for each yes/no column of the application form.
FLAG_CODES = {
    "flag_own_car": {"Y": 1, "N": 0},
    "flag_own_realty": {"Y": 1, "N": 0},
    "emergencystate_mode": {"Yes": 1, "No": 0},
}

_NON_FEATURE_COLUMNS = (ORIGIN, APPLICANT_KEY, LABEL)


def fit_baseline_encoder(train: DataFrame) -> OneHot:
    """Fit a one-hot encoder on the non-flag string columns, dropping each column's first level as the baseline.

    Levels are learned from the training set only, so train and test get the same features.
    """
    return OneHot.fit(train, text_columns(train, exclude=FLAG_CODES), drop_first=True)


def fill_form_nulls(applications: Applications) -> Applications:
    """Select the key, label and form columns, and fill form nulls with the missing-value sentinel."""

    def fill_nulls(df: DataFrame) -> DataFrame:
        form_cols = columns_between(df, *FORM_RANGE)
        return fill_constant(
            df.drop(*other_columns(df, [*_NON_FEATURE_COLUMNS, *form_cols])),
            form_cols,
            MISSING_SENTINEL,
        )

    return applications.map(fill_nulls)


def fit_tree_encoder(applications: Applications) -> OneHot:
    """Fit a one-hot encoder on the string and low-cardinality columns, using levels from both train and test."""
    combined_df = applications.stacked()
    categorical_cols = {
        *text_columns(applications.train),
        *low_cardinality_columns(
            combined_df, numeric_features(combined_df), LOW_CARDINALITY_THRESHOLD
        ),
    }
    return OneHot.fit(
        combined_df, [name for name in combined_df.columns if name in categorical_cols]
    )


def profile_encoded_forms(applications: Applications, encoder: OneHot) -> DataFrame:
    return encoder.profile(applications.stacked().drop(*_NON_FEATURE_COLUMNS))


def encode_applicants(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode train and test with the same numeric columns: flags as 0/1, other strings as one-hot indicators.

    Writes both tables in wide format and returns their nonzero values in long format.
    """
    applications = (
        Applications.load(spark, data_dir)
        .aligned()
        .map(lambda df: map_flags(df, FLAG_CODES))
    )
    encoder = fit_baseline_encoder(applications.train)
    applications.map(encoder.transform).write(
        Outputs(spark, out_dir, "encode_applicants")
    )
    return encoder.nonzero_cells(
        applications.stacked().drop(LABEL), keep=[ORIGIN, APPLICANT_KEY]
    )


def boosting_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode train and test with the same non-null numeric columns for boosted trees.

    Writes both tables in wide format and returns their nonzero values in long format.
    """
    applications = fill_form_nulls(Applications.load(spark, data_dir))
    encoder = fit_tree_encoder(applications)
    applications.map(encoder.transform).write(
        Outputs(spark, out_dir, "boosting_matrix")
    )
    nonzero_df = encoder.nonzero_cells(
        applications.stacked(), keep=_NON_FEATURE_COLUMNS
    )
    return nonzero_df.select(ORIGIN, APPLICANT_KEY, "feature", "value", LABEL)


def encoded_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the boosting matrix to confirm that no nulls remain and to identify sparse columns."""
    applications = fill_form_nulls(Applications.load(spark, data_dir))
    return profile_encoded_forms(applications, fit_tree_encoder(applications))


def encoded_column_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which one-hot columns would differ if train and test were encoded separately."""
    applications = Applications.load(spark, data_dir)
    categorical_cols = text_columns(applications.train, exclude=FLAG_CODES)
    return compare_indicators(applications.train, applications.test, categorical_cols)


def stack_and_fill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union train and test, filling nulls in the form columns with the missing-value sentinel.

    Writes ``applications``, partitioned by origin, and returns a subset of its columns.
    """
    filled_df = fill_form_nulls(Applications.load(spark, data_dir)).stacked()
    output_df = Outputs(spark, out_dir, "stack_and_fill").table(
        "applications", filled_df, ORIGIN
    )
    return output_df.select(
        *_NON_FEATURE_COLUMNS,
        "name_contract_type",
        "amt_annuity",
        "days_employed",
        "car_age",
        "occupation",
        "ext_score_1",
        "emergencystate_mode",
        "amt_req_credit_bureau_year",
    )


def categorize_low_cardinality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert numeric columns with at most 30 distinct values, including the missing-value sentinel, to categorical.

    Writes the combined ``applications`` table and returns train and test row counts for each level.
    """
    combined_df = Applications.load(spark, data_dir).stacked()
    numeric_cols = numeric_features(combined_df)
    filled_df = fill_constant(combined_df, numeric_cols, MISSING_SENTINEL)
    categorical_cols = low_cardinality_columns(
        filled_df, numeric_cols, LOW_CARDINALITY_THRESHOLD
    )
    outputs = Outputs(spark, out_dir, "categorize_low_cardinality")
    applications = Applications.unstack(
        outputs.table("applications", categorize(filled_df, categorical_cols))
    )
    return count_levels_by_table(
        applications.train, applications.test, categorical_cols
    )


def one_hot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One-hot encode every string column of the previous applications table.

    Writes the wide table and returns the indicators equal to 1.
    """
    previous_df = load_table(spark, data_dir, PREVIOUS)
    encoder = OneHot.fit(previous_df, text_columns(previous_df))
    Outputs(spark, out_dir, "one_hot").table(PREVIOUS, encoder.transform(previous_df))
    active_indicators_df = encoder.set_indicators(previous_df, keep=[LOAN_KEY])
    return active_indicators_df.selectExpr(
        "*", f"{len(encoder.indicators)} AS n_indicators"
    )
