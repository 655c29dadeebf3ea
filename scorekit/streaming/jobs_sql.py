"""DuckDB reference queries for the streaming jobs' results after all input has been processed."""

from scorekit.plans.features_sql import (
    BUREAU_SUMMARY_SQL,
    PAYMENT_MEAN_COLUMNS,
    PREVIOUS_COUNT_SQL,
)
from scorekit.plans.ingestion_sql import CSV_INGEST_SQL, INTAKE_TYPES
from scorekit.plans.lending_sql import (
    COLUMN_TYPES,
    FORM_TEXT_COLUMNS,
    table_rows_sql,
    union,
)
from scorekit.plans.screening_sql import categorical_bins, with_woe_iv

LINE_COUNTS_SQL = f"""
SELECT file_name, count(*) FILTER (line_no = 1 OR coalesce(line_text, '') = '') AS n_skipped,
       count(*) - n_skipped - count(sk_id_curr) AS n_rejected, count(sk_id_curr) AS n_accepted,
       11 * n_accepted - {" - ".join(f"count({name})" for name in INTAKE_TYPES)} AS n_missing
FROM intake_lines LEFT JOIN ({CSV_INGEST_SQL}) USING (line_id) GROUP BY file_name
"""

INSTALLMENT_MEANS_SQL = f"""
SELECT sk_id_curr, count(*) AS n_rows, {PAYMENT_MEAN_COLUMNS}
FROM {table_rows_sql("installments_payments")} GROUP BY sk_id_curr
"""

BUREAU_RATIOS_SQL = BUREAU_SUMMARY_SQL

STATUS_SHARES_SQL = """
SELECT sk_id_curr, contract_status AS level, count(*) AS n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY sk_id_curr) AS share
FROM pos_cash_balance GROUP BY sk_id_curr, contract_status
QUALIFY contract_status IS NOT NULL
"""

CARD_MISSING_VALUES_SQL = union(
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows, n_rows - count({name}) AS missing_total,
               100 * missing_total / nullif(n_rows, 0) AS missing_percent
        FROM {table_rows_sql("credit_card_balance")}"""
    for name in COLUMN_TYPES["credit_card_balance"]
)

TEXT_ATTRIBUTE_WOE_SQL = f"""
SELECT var_name, bin, level, event, nonevent, woe, iv
FROM ({with_woe_iv(categorical_bins("application_train", FORM_TEXT_COLUMNS))})
"""

APPLICANT_FEATURES_SQL = f"""
SELECT sk_id_curr, 100 * amt_credit / nullif(amt_income_total, 0) AS credit_as_percent_income,
       coalesce(bureau_loan_count, 0) AS bureau_loan_count,
       coalesce(bureau_loan_types, 0) AS bureau_loan_types,
       coalesce(prev_app_count, 0) AS prev_app_count,
       coalesce(debt_credit_ratio, 0) AS debt_credit_ratio,
       coalesce(insta_amt_paid, 0) AS insta_amt_paid
FROM {table_rows_sql("application_test")}
LEFT JOIN ({BUREAU_SUMMARY_SQL}) USING (sk_id_curr)
LEFT JOIN ({PREVIOUS_COUNT_SQL}) USING (sk_id_curr)
LEFT JOIN ({INSTALLMENT_MEANS_SQL}) USING (sk_id_curr)
"""
