"""DuckDB reference queries for the cleaning jobs that do not involve a fitted model."""

from scorekit.plans.lending_sql import (
    APPLICANT_ROWS,
    FORM_NUMERIC_COLUMNS,
    EXTERNAL_SCORES,
    TRAIN_ROWS,
    unpivot_sql,
    exact_edges_sql,
    table_rows_sql,
)

NULL_EMPLOYMENT_SENTINEL_SQL = f"""
SELECT origin, sk_id_curr, nullif(days, sentinel) AS days_employed, sentinel,
       coalesce(days = sentinel, false) AS replaced
FROM (SELECT origin, sk_id_curr, days_employed AS days,
             (SELECT max(days_employed) FROM application_train) AS sentinel
      FROM {APPLICANT_ROWS})
"""

EXCLUDE_LISTED_APPLICANTS_SQL = f"""
SELECT sk_id_curr, target, name_contract_type, amt_income_total, amt_credit, amt_annuity
FROM application_train
WHERE sk_id_curr NOT IN (SELECT sk_id_curr FROM {table_rows_sql("bureau")} WHERE amt_credit_sum_overdue > 0)
"""

MEAN_IMPUTE_SQL = f"""
SELECT origin, sk_id_curr, name AS column_name,
       avg(x) FILTER (origin = 'train') OVER (PARTITION BY name) AS value
FROM {unpivot_sql(APPLICANT_ROWS, FORM_NUMERIC_COLUMNS, "DOUBLE", "origin, sk_id_curr")}
QUALIFY x IS NULL
"""

FLAG_OUTLIERS_SQL = f"""
WITH scores AS {unpivot_sql(TRAIN_ROWS, EXTERNAL_SCORES, "DOUBLE", "sk_id_curr")}
SELECT sk_id_curr, name AS score_name, x AS score, edge AS threshold, if(x < edge, -1, 1) AS anomaly
FROM scores JOIN {exact_edges_sql("scores", "[10]")} USING (name)
WHERE i = 1 AND x IS NOT NULL
"""
