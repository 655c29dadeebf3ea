"""DuckDB reference queries for the encoding jobs."""

from scorekit.plans.lending_sql import (
    APPLICANT_ROWS,
    FORM_CATEGORIES,
    FORM_FLAGS,
    FORM_NUMERIC_COLUMNS,
    FORM_TEXT_COLUMNS,
    FORM_TYPES,
    unpivot_sql,
    texts,
)

_NON_FEATURE_COLUMNS = "origin, sk_id_curr, target"

ENCODE_APPLICANTS_SQL = f"""
WITH applicants AS {APPLICANT_ROWS},
categories AS {unpivot_sql("applicants", FORM_CATEGORIES, "VARCHAR", _NON_FEATURE_COLUMNS)},
indicators AS (SELECT name, x FROM categories WHERE origin = 'train' GROUP BY name, x
               QUALIFY x > min(x) OVER (PARTITION BY name)),
encoded AS (
    SELECT origin, sk_id_curr, name AS feature, x AS value
    FROM {unpivot_sql("applicants", FORM_NUMERIC_COLUMNS, "DOUBLE", _NON_FEATURE_COLUMNS)}
    UNION ALL
    SELECT origin, sk_id_curr, name,
           list_position(if(name = 'emergencystate_mode', ['No', 'Yes'], ['N', 'Y']), x) - 1
    FROM {unpivot_sql("applicants", FORM_FLAGS, "VARCHAR", _NON_FEATURE_COLUMNS)}
    UNION ALL
    SELECT origin, sk_id_curr, name || '_' || x, 1 FROM categories JOIN indicators USING (name, x))
SELECT * FROM encoded WHERE value IS DISTINCT FROM 0
"""

_INTEGERS = tuple(name for name, dtype in FORM_TYPES.items() if dtype == "int")

# Unpivoted, null-filled numeric values, each with its string representation and a categorical-column flag.
_FILLED_NUMBERS = f"""(
    SELECT {_NON_FEATURE_COLUMNS}, name, coalesce(x, 10000) + 0 AS value,
           if(name IN {_INTEGERS}, try_cast(value AS BIGINT)::VARCHAR, value::VARCHAR) AS level,
           count(DISTINCT value) OVER (PARTITION BY name) <= 30 AS is_category
    FROM {unpivot_sql(APPLICANT_ROWS, FORM_NUMERIC_COLUMNS, "DOUBLE", _NON_FEATURE_COLUMNS)})"""

# The boosting matrix in long format, excluding indicators equal to 0.
_TREE_CELLS = f"""(
    SELECT {_NON_FEATURE_COLUMNS}, name, is_category, if(is_category, name || '_' || level, name) AS feature,
           if(is_category, 1, value) AS value
    FROM {_FILLED_NUMBERS}
    UNION ALL
    SELECT {_NON_FEATURE_COLUMNS}, name, true, name || '_' || coalesce(x, '10000'), 1
    FROM {unpivot_sql(APPLICANT_ROWS, FORM_TEXT_COLUMNS, "VARCHAR", _NON_FEATURE_COLUMNS)})"""

BOOSTING_MATRIX_SQL = f"""
SELECT origin, sk_id_curr, feature, value, target FROM {_TREE_CELLS} WHERE value != 0
"""

ENCODED_PROFILE_SQL = f"""
SELECT name AS source_column, feature AS column_name,
       if(is_category, 'indicator', 'numeric') AS kind, 0::DOUBLE AS missing_percent,
       count(DISTINCT value) + (count(*) < (SELECT count(*) FROM {APPLICANT_ROWS}))::INT AS n_distinct,
       count(*) FILTER (value != 0) AS n_nonzero
FROM {_TREE_CELLS} GROUP BY name, feature, is_category
"""

CATEGORIZE_LOW_CARDINALITY_SQL = f"""
SELECT name AS column_name, level, count(*) FILTER (origin = 'train') AS train_rows,
       count(*) FILTER (origin = 'test') AS test_rows
FROM {_FILLED_NUMBERS} WHERE is_category GROUP BY name, level
"""

ENCODED_COLUMN_DIFFERENCE_SQL = f"""
WITH levels AS (
    SELECT name, x, count(*) FILTER (origin = 'train') AS train_rows,
           count(*) FILTER (origin = 'test') AS test_rows
    FROM {unpivot_sql(APPLICANT_ROWS, FORM_CATEGORIES, "VARCHAR", "origin")}
    WHERE x IS NOT NULL GROUP BY name, x)
SELECT name AS column_name, x AS level,
       train_rows > 0 AND sum(train_rows) OVER so_far > train_rows AS in_train,
       test_rows > 0 AND sum(test_rows) OVER so_far > test_rows AS in_test,
       in_train AND in_test AS kept, train_rows, test_rows
FROM levels WINDOW so_far AS (PARTITION BY name ORDER BY x)
QUALIFY in_train OR in_test
"""

STACK_AND_FILL_SQL = f"""
SELECT {_NON_FEATURE_COLUMNS},
       coalesce(name_contract_type, '10000') AS name_contract_type,
       coalesce(amt_annuity, 10000) AS amt_annuity,
       coalesce(days_employed, 10000) AS days_employed,
       coalesce(car_age, 10000) AS car_age,
       coalesce(occupation, '10000') AS occupation,
       coalesce(ext_score_1, 10000) AS ext_score_1,
       coalesce(emergencystate_mode, '10000') AS emergencystate_mode,
       coalesce(amt_req_credit_bureau_year, 10000) AS amt_req_credit_bureau_year
FROM {APPLICANT_ROWS}
"""

_PREVIOUS_TEXTS = texts("previous_application")

ONE_HOT_SQL = f"""
WITH answers AS {unpivot_sql("previous_application", _PREVIOUS_TEXTS, "VARCHAR", "sk_id_prev")},
indicators AS (
    SELECT name, x, count(*) OVER ()::INT AS n_indicators,
           row_number() OVER (ORDER BY list_position({_PREVIOUS_TEXTS}, name), x)::INT - 1 AS position
    FROM answers WHERE x IS NOT NULL GROUP BY name, x)
SELECT sk_id_prev, name AS column_name, name || '_' || x AS indicator, position, n_indicators
FROM answers JOIN indicators USING (name, x)
"""
