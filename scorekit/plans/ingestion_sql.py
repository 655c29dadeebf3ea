"""DuckDB reference queries for the expected results of the ingestion jobs."""

from scorekit.plans.lending_sql import (
    APPLICANT_ROWS,
    COLUMN_TYPES,
    FORM_TYPES,
    TRAIN_ROWS,
    table_rows_sql,
    union,
)

_FIELD = """("([^"]|"")*"|[^",]*)"""

# Parse each line: `raw` holds the unquoted fields, and `f` the same fields with missing values as null.
_SPLIT_LINES = f"""(
    SELECT *, [if(v IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null'), NULL, v) FOR v IN raw] AS f
    FROM (SELECT *, if(regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*'),
                       [if(v[1] = '"', replace(v[2:-2], '""', '"'), v)
                        FOR v IN regexp_extract_all(line_text || ',', '{_FIELD},', 1)], NULL) AS raw
          FROM intake_lines))"""


def _safe_cast_sql(field: str, sql_type: str) -> str:
    if sql_type == "VARCHAR":
        return field
    decimal_pattern = r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    format_check = f"regexp_full_match({field}, '[+-]?{decimal_pattern if sql_type == 'DOUBLE' else '[0-9]+'}')"
    return f"if({format_check} AND isfinite(try_cast({field} AS DOUBLE)), try_cast({field} AS {sql_type}), NULL)"


INTAKE_TYPES = {
    "sk_id_curr": "BIGINT",
    "name_contract_type": "VARCHAR",
    "flag_own_car": "VARCHAR",
    "employer_sector": "VARCHAR",
    "amt_income_total": "DOUBLE",
    "amt_credit": "DOUBLE",
    "amt_annuity": "DOUBLE",
    "days_birth": "INT",
    "days_employed": "INT",
    "emergencystate_mode": "VARCHAR",
    "amt_req_credit_bureau_year": "DOUBLE",
}
_INTAKE_FIELDS = {name: f"f[{i}]" for i, name in enumerate(INTAKE_TYPES, start=1)}

CSV_INGEST_SQL = f"""
SELECT line_id, {", ".join(f"{_safe_cast_sql(f, INTAKE_TYPES[c])} AS {c}" for c, f in _INTAKE_FIELDS.items())}
FROM {_SPLIT_LINES}
WHERE line_no != 1 AND len(f) = 11 AND sk_id_curr IS NOT NULL
  AND {" AND ".join(f"({f} IS NULL OR {c} IS NOT NULL)" for c, f in _INTAKE_FIELDS.items())}
"""

LINE_AUDIT_SQL = f"""
SELECT file_name, line_no,
       CASE WHEN raw IS NULL THEN 'bad_quote' WHEN len(raw) != 11 THEN 'field_count'
            WHEN f[1] IS NULL THEN 'missing_key' WHEN sk_id_curr IS NULL THEN 'bad_number'
            ELSE 'accepted' END AS status,
       if(sk_id_curr IS NULL, line_text, NULL) AS raw_text, {", ".join(INTAKE_TYPES)}
FROM {_SPLIT_LINES} LEFT JOIN ({CSV_INGEST_SQL}) USING (line_id)
WHERE line_no != 1 AND line_text != ''
"""

CSV_INFER_SCHEMA_SQL = f"""
WITH lines AS {_SPLIT_LINES},
fields AS (SELECT unnest(range(1, 12)) AS position, unnest(f) AS v
           FROM lines WHERE line_no != 1 AND len(f) = 11),
counts AS (SELECT position, count(fields.position) - count(v) AS n_missing,
                  count({_safe_cast_sql("v", "BIGINT")}) AS n_integer,
                  count({_safe_cast_sql("v", "DOUBLE")}) - n_integer AS n_decimal,
                  count(v) - n_integer - n_decimal AS n_text
           FROM range(1, 12) AS positions(position) LEFT JOIN fields USING (position)
           GROUP BY position)
SELECT position::INT AS position,
       (SELECT raw FROM lines WHERE line_no = 1 ORDER BY line_id LIMIT 1)[position] AS column_name,
       CASE WHEN n_text > 0 THEN 'string' WHEN n_integer > 0 AND n_decimal = 0 THEN 'bigint'
            ELSE 'double' END AS data_type,
       n_missing, n_integer, n_decimal, n_text
FROM counts
"""


def control_totals_sql(value_template: str) -> str:
    """Build the control totals query for all columns. ``value_template`` is the SQL that reads column ``{0}``."""

    def column_totals_sql(table: str, position: int, name: str, dtype: str) -> str:
        numeric_expr = "x" if dtype in ("int", "bigint", "double") else "NULL"
        char_count_expr = "coalesce(sum(length(x)), 0)" if dtype == "string" else "NULL"
        return f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS position,
                          '{dtype}' AS data_type, count(*) AS n_rows, n_rows - count(x) AS n_null,
                          min({numeric_expr})::DOUBLE AS min_value, max({numeric_expr})::DOUBLE AS max_value,
                          {char_count_expr}::BIGINT AS text_chars
                   FROM (SELECT {value_template.format(name)} AS x FROM {table_rows_sql(table)})"""

    return union(
        column_totals_sql(table, position, name, dtype)
        for table, column_types in COLUMN_TYPES.items()
        for position, (name, dtype) in enumerate(column_types.items(), start=1)
    )


TABLE_INVENTORY_SQL = control_totals_sql("{0}")

_LOAN_HISTORY = ("pos_cash_balance", "installments_payments", "credit_card_balance")
_FOREIGN_KEYS = [
    *(
        (child, "sk_id_curr", APPLICANT_ROWS)
        for child in ("bureau", "previous_application")
    ),
    *((child, "sk_id_curr", APPLICANT_ROWS) for child in _LOAN_HISTORY),
    *((child, "sk_id_prev", "previous_application") for child in _LOAN_HISTORY),
    ("bureau_balance", "sk_id_bureau", "bureau"),
]

HISTORY_KEY_CHECK_SQL = union(
    f"""SELECT '{child}' AS child_table, '{key}' AS key_column,
               count(*) AS n_rows, count(DISTINCT k) AS n_keys,
               count(*) FILTER (orphan) AS orphan_rows,
               count(DISTINCT k) FILTER (orphan) AS orphan_keys,
               (SELECT count(DISTINCT {key}) FROM {parent}
                WHERE {key} NOT IN (SELECT {key} FROM {child})) AS childless_parents,
               (SELECT coalesce(max(n), 0)
                FROM (SELECT count(*) AS n FROM {child} GROUP BY {key})) AS max_rows_per_key
        FROM (SELECT {key} AS k, {key} NOT IN (SELECT {key} FROM {parent}) AS orphan FROM {child})"""
    for child, key, parent in _FOREIGN_KEYS
)

DUPLICATE_APPLICANTS_SQL = f"""
SELECT sk_id_curr, target, min(sk_id_curr) OVER form AS first_id, count(*) OVER form AS group_size
FROM {TRAIN_ROWS}
WINDOW form AS (PARTITION BY {", ".join(FORM_TYPES)})
QUALIFY group_size > 1
"""

DUPLICATE_PAYMENTS_SQL = f"""
SELECT * EXCLUDE (booked_at), count(*) AS copies
FROM {table_rows_sql("installments_payments")}
GROUP BY ALL HAVING copies > 1
"""
