"""Check every job that can be expressed in SQL against its reference query."""

import pytest

from scorekit.plans import (
    cleaning,
    cleaning_sql,
    encoding,
    encoding_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    history_store,
    history_store_sql,
    ingestion,
    ingestion_sql,
    profiles,
    profiles_sql,
    scorecard,
    scorecard_sql,
    screening,
    screening_sql,
    stored_stages,
    stored_stages_sql,
)
from scorekit.streaming import jobs, jobs_sql
from tests.support import assert_same_rows, physical_plan, run_sql

REFERENCE_SQL = {
    ingestion.table_inventory: ingestion_sql.TABLE_INVENTORY_SQL,
    ingestion.csv_ingest: ingestion_sql.CSV_INGEST_SQL,
    ingestion.csv_infer_schema: ingestion_sql.CSV_INFER_SCHEMA_SQL,
    ingestion.history_key_check: ingestion_sql.HISTORY_KEY_CHECK_SQL,
    ingestion.duplicate_applicants: ingestion_sql.DUPLICATE_APPLICANTS_SQL,
    ingestion.duplicate_payments: ingestion_sql.DUPLICATE_PAYMENTS_SQL,
    profiles.column_profile: profiles_sql.COLUMN_PROFILE_SQL,
    profiles.history_profile: profiles_sql.HISTORY_PROFILE_SQL,
    profiles.missing_report: profiles_sql.MISSING_REPORT_SQL,
    profiles.value_counts: profiles_sql.VALUE_COUNTS_SQL,
    profiles.label_balance: profiles_sql.LABEL_BALANCE_SQL,
    profiles.describe_day_offsets: profiles_sql.DESCRIBE_DAY_OFFSETS_SQL,
    profiles.high_cardinality_columns: profiles_sql.HIGH_CARDINALITY_COLUMNS_SQL,
    encoding.encode_applicants: encoding_sql.ENCODE_APPLICANTS_SQL,
    encoding.boosting_matrix: encoding_sql.BOOSTING_MATRIX_SQL,
    encoding.encoded_profile: encoding_sql.ENCODED_PROFILE_SQL,
    encoding.categorize_low_cardinality: encoding_sql.CATEGORIZE_LOW_CARDINALITY_SQL,
    encoding.encoded_column_difference: encoding_sql.ENCODED_COLUMN_DIFFERENCE_SQL,
    encoding.stack_and_fill: encoding_sql.STACK_AND_FILL_SQL,
    encoding.one_hot: encoding_sql.ONE_HOT_SQL,
    features.application_features: features_sql.APPLICATION_FEATURES_SQL,
    features.bureau_features: features_sql.BUREAU_FEATURES_SQL,
    features.previous_features: features_sql.PREVIOUS_FEATURES_SQL,
    features.pos_features: features_sql.POS_FEATURES_SQL,
    features.card_features: features_sql.CARD_FEATURES_SQL,
    features.installment_features: features_sql.INSTALLMENT_FEATURES_SQL,
    features.feature_table: features_sql.FEATURE_TABLE_SQL,
    features.bureau_balance_features: features_sql.BUREAU_BALANCE_FEATURES_SQL,
    features.bureau_debt_ratios: features_sql.BUREAU_DEBT_RATIOS_SQL,
    features.debt_segment_labels: features_sql.DEBT_SEGMENT_LABELS_SQL,
    features.finite_loan_ratios: features_sql.FINITE_LOAN_RATIOS_SQL,
    screening.quantile_edges: screening_sql.QUANTILE_EDGES_SQL,
    screening.cut_bins: screening_sql.CUT_BINS_SQL,
    screening.bin_spearman: screening_sql.BIN_SPEARMAN_SQL,
    screening.monotonic_bins: screening_sql.MONOTONIC_BINS_SQL,
    screening.fallback_bins: screening_sql.FALLBACK_BINS_SQL,
    screening.woe_table: screening_sql.WOE_TABLE_SQL,
    screening.iv_summary: screening_sql.IV_SUMMARY_SQL,
    screening.select_by_iv: screening_sql.SELECT_BY_IV_SQL,
    screening.indicator_iv: screening_sql.INDICATOR_IV_SQL,
    screening.woe_numeric: screening_sql.WOE_NUMERIC_SQL,
    screening.feature_woe_table: screening_sql.FEATURE_WOE_TABLE_SQL,
    screening.feature_iv_screen: screening_sql.FEATURE_IV_SCREEN_SQL,
    screening.woe_discrete: screening_sql.WOE_DISCRETE_SQL,
    screening.history_count_iv: screening_sql.HISTORY_COUNT_IV_SQL,
    scorecard.delivery_drift: scorecard_sql.DELIVERY_DRIFT_SQL,
    cleaning.null_employment_sentinel: cleaning_sql.NULL_EMPLOYMENT_SENTINEL_SQL,
    cleaning.exclude_listed_applicants: cleaning_sql.EXCLUDE_LISTED_APPLICANTS_SQL,
    cleaning.mean_impute: cleaning_sql.MEAN_IMPUTE_SQL,
    cleaning.flag_outliers: cleaning_sql.FLAG_OUTLIERS_SQL,
    evaluation.balanced_weights: evaluation_sql.BALANCED_WEIGHTS_SQL,
    evaluation.roc_auc: evaluation_sql.ROC_AUC_SQL,
    history_store.feature_store: history_store_sql.REBUILT_HISTORY_FEATURES_SQL,
    history_store.feature_store_as_of: history_store_sql.POINT_IN_TIME_FEATURES_SQL,
    stored_stages.stored_preparation: stored_stages_sql.PREPARED_FEATURES_SQL,
    jobs.stream_csv_ingest: jobs_sql.LINE_COUNTS_SQL,
    jobs.stream_installment_means: jobs_sql.INSTALLMENT_MEANS_SQL,
    jobs.stream_bureau_ratios: jobs_sql.BUREAU_RATIOS_SQL,
    jobs.stream_status_shares: jobs_sql.STATUS_SHARES_SQL,
    jobs.stream_missing_report: jobs_sql.CARD_MISSING_VALUES_SQL,
    jobs.stream_woe_discrete: jobs_sql.TEXT_ATTRIBUTE_WOE_SQL,
    jobs.stream_applicant_features: jobs_sql.APPLICANT_FEATURES_SQL,
}


@pytest.mark.parametrize("extract", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_result_matches_reference_sql(spark, request, job, extract):
    data_dir = request.getfixturevalue(extract)
    result_df = job(spark, data_dir)
    assert_same_rows(result_df, run_sql(REFERENCE_SQL[job], data_dir))
    for operator in ("Cartesian", "NestedLoop", "EvalPython"):
        assert operator not in physical_plan(result_df)
