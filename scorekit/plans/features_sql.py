"""DuckDB reference queries for the feature jobs."""

from scorekit.plans.lending_sql import (
    APPLICANT_ROWS,
    unpivot_sql,
    numeric_feature_columns,
    table_rows_sql,
    texts,
    union,
)


def _ratio_of_sums(numerator: str, denominator: str) -> str:
    return f"coalesce(sum({numerator}) / nullif(sum({denominator}), 0), 0)"


DEBT_RATIO_COLUMNS = f"""
    {_ratio_of_sums("amt_credit_sum_debt", "amt_credit_sum")} AS debt_credit_ratio,
    {_ratio_of_sums("amt_credit_sum_overdue", "amt_credit_sum_debt")} AS overdue_debt_ratio"""

PAYMENT_MEAN_COLUMNS = ", ".join(
    f"coalesce(avg({name}), 0) AS insta_{name}"
    for name in numeric_feature_columns("installments_payments")
)

BUREAU_SUMMARY_SQL = f"""
SELECT sk_id_curr, count(*) AS bureau_loan_count, count(DISTINCT credit_type) AS bureau_loan_types,
       {DEBT_RATIO_COLUMNS}
FROM {table_rows_sql("bureau")} GROUP BY sk_id_curr
"""


def _means_and_shares(table: str, prefix: str, rows: str, people: str, who: str) -> str:
    """Build a query for a history table's means and category proportions per applicant in ``people``."""
    names_sql = f"""
        SELECT '{prefix}' || unnest({numeric_feature_columns(table)}) AS feature
        UNION SELECT '{prefix}' || name || '_' || x FROM {unpivot_sql(table, texts(table), "VARCHAR")}"""
    values_sql = f"""
        SELECT sk_id_curr, '{prefix}' || name AS feature, avg(x) AS value
        FROM {unpivot_sql(rows, numeric_feature_columns(table), "DOUBLE", "sk_id_curr")} GROUP BY sk_id_curr, name
        UNION ALL
        SELECT sk_id_curr, '{prefix}' || name || '_' || x,
               count(*) / sum(count(*)) OVER (PARTITION BY sk_id_curr, name)
        FROM {unpivot_sql(rows, texts(table), "VARCHAR", "sk_id_curr")} GROUP BY sk_id_curr, name, x"""
    return f"""
        SELECT {who}, feature, coalesce(value, 0) AS value
        FROM (SELECT {who}, unnest((SELECT list(feature) FROM ({names_sql}))) AS feature FROM {people})
        LEFT JOIN ({values_sql}) USING (sk_id_curr, feature)
        WHERE feature IS NOT NULL"""


def _applicant_rollup_sql(table: str, prefix: str) -> str:
    return _means_and_shares(
        table, prefix, table_rows_sql(table), APPLICANT_ROWS, "origin, sk_id_curr"
    )


def _summary_features(summary_sql: str, *feature_cols: str) -> str:
    join_sql = f"{APPLICANT_ROWS} LEFT JOIN ({summary_sql}) USING (sk_id_curr)"
    return f"""SELECT origin, sk_id_curr, name, coalesce(x, 0)
               FROM {unpivot_sql(join_sql, feature_cols, "DOUBLE", "origin, sk_id_curr")}"""


APPLICATION_FEATURES_SQL = f"""
SELECT origin, sk_id_curr, coalesce(amt_income_total > amt_credit, false) AS credit_flag,
       100 * (days_employed / nullif(days_birth, 0)) AS percent_days_employed,
       100 * (amt_annuity / nullif(amt_income_total, 0)) AS annuity_as_percent_income,
       100 * (amt_credit / nullif(amt_income_total, 0)) AS credit_as_percent_income
FROM {APPLICANT_ROWS}
"""

BUREAU_FEATURES_SQL = union(
    [
        _applicant_rollup_sql("bureau", "bureau_"),
        _summary_features(
            BUREAU_SUMMARY_SQL,
            "bureau_loan_count",
            "bureau_loan_types",
            "debt_credit_ratio",
            "overdue_debt_ratio",
        ),
    ]
)

PREVIOUS_COUNT_SQL = """
SELECT sk_id_curr, count(*) AS prev_app_count FROM previous_application GROUP BY sk_id_curr
"""

PREVIOUS_FEATURES_SQL = union(
    [
        _applicant_rollup_sql("previous_application", "prev_"),
        _summary_features(PREVIOUS_COUNT_SQL, "prev_app_count"),
    ]
)

POS_FEATURES_SQL = _applicant_rollup_sql("pos_cash_balance", "pos_")

CARD_FEATURES_SQL = _applicant_rollup_sql("credit_card_balance", "credit_")

INSTALLMENT_FEATURES_SQL = f"""
SELECT origin, sk_id_curr, {PAYMENT_MEAN_COLUMNS}
FROM {APPLICANT_ROWS} LEFT JOIN {table_rows_sql("installments_payments")} USING (sk_id_curr)
GROUP BY origin, sk_id_curr
"""

_FORM_FEATURES = (
    "credit_flag",
    "percent_days_employed",
    "annuity_as_percent_income",
    "credit_as_percent_income",
)

HISTORY_FEATURES_SQL = union(
    [
        BUREAU_FEATURES_SQL,
        PREVIOUS_FEATURES_SQL,
        POS_FEATURES_SQL,
        CARD_FEATURES_SQL,
        _applicant_rollup_sql("installments_payments", "insta_"),
    ]
)

FEATURE_TABLE_SQL = union(
    [
        HISTORY_FEATURES_SQL,
        "FROM "
        + unpivot_sql(
            f"({APPLICATION_FEATURES_SQL})",
            _FORM_FEATURES,
            "DOUBLE",
            "origin, sk_id_curr",
        ),
    ]
)

_BALANCE_WITH_APPLICANT = """(
    SELECT * FROM bureau_balance
    JOIN (SELECT DISTINCT sk_id_bureau, sk_id_curr FROM bureau) USING (sk_id_bureau))"""

BUREAU_BALANCE_FEATURES_SQL = _means_and_shares(
    "bureau_balance",
    "balance_",
    rows=_BALANCE_WITH_APPLICANT,
    people=f"(SELECT DISTINCT sk_id_curr FROM {_BALANCE_WITH_APPLICANT})",
    who="sk_id_curr",
)

BUREAU_DEBT_RATIOS_SQL = f"""
SELECT sk_id_curr, coalesce(sum(amt_credit_sum), 0) AS total_credit,
       coalesce(sum(amt_credit_sum_debt), 0) AS total_debt,
       coalesce(sum(amt_credit_sum_overdue), 0) AS total_overdue, {DEBT_RATIO_COLUMNS}
FROM {table_rows_sql("bureau")} GROUP BY sk_id_curr
"""

DEBT_SEGMENT_LABELS_SQL = f"""
SELECT target, count(*) AS n_rows, 100 * n_rows / sum(n_rows) OVER () AS percent
FROM application_train JOIN ({BUREAU_SUMMARY_SQL}) USING (sk_id_curr)
WHERE debt_credit_ratio > 0.5 GROUP BY target
"""


def _finite_ratio_sql(numerator: str, denominator: str) -> str:
    is_undefined = f"{numerator} + {denominator} IS NULL OR ({numerator} = 0 AND {denominator} = 0)"
    quotient = f"try_cast({numerator} / nullif({denominator}, 0) AS FLOAT)"
    return f"if({is_undefined}, NULL, if(isfinite({quotient}), {quotient}, 0))"


FINITE_LOAN_RATIOS_SQL = f"""
SELECT sk_id_curr, sk_id_bureau,
       {_finite_ratio_sql("amt_credit_sum_debt", "amt_credit_sum")} AS debt_credit_ratio,
       {_finite_ratio_sql("amt_credit_sum_overdue", "amt_credit_sum_debt")} AS overdue_debt_ratio
FROM {table_rows_sql("bureau")}
"""
