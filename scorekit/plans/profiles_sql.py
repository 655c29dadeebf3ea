"""DuckDB reference queries for the expected results of the profiling jobs."""

from scorekit.plans.lending import HISTORY_TABLES
from scorekit.plans.lending_sql import (
    APPLICANT_ROWS,
    COLUMN_TYPES,
    FORM_NUMERIC_COLUMNS,
    FORM_TYPES,
    TRAIN_ROWS,
    unpivot_sql,
    table_rows_sql,
    texts,
    union,
)


def _missing_percent(column: str, digits: int) -> str:
    scaled_expr = (
        f"{10 ** (digits + 2)} * (count(*) - count({column})) / nullif(count(*), 0)"
    )
    return f"round_even({scaled_expr}, 0) / {10**digits}"


COLUMN_PROFILE_SQL = f"WITH applicants AS {APPLICANT_ROWS} " + union(
    f"""SELECT '{name}' AS column_name, {position} AS position, '{dtype}' AS data_type,
               {_missing_percent(name, 0)} AS missing_percent, count(DISTINCT {name}) AS n_distinct
        FROM applicants"""
    for position, (name, dtype) in enumerate(FORM_TYPES.items(), start=1)
)

HISTORY_PROFILE_SQL = union(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, '{dtype}' AS data_type,
               count(*) AS n_rows, {len(COLUMN_TYPES[table])} AS n_columns,
               {_missing_percent(name, 2)} AS missing_percent, count(DISTINCT {name}) AS n_distinct
        FROM {table_rows_sql(table)}"""
    for table in HISTORY_TABLES
    for name, dtype in COLUMN_TYPES[table].items()
)

MISSING_REPORT_SQL = f"""
WITH train AS {TRAIN_ROWS}
SELECT column_name, missing_total, 100 * missing_total / nullif(n_rows, 0) AS missing_percent,
       row_number() OVER (ORDER BY missing_total DESC, column_name)::INT AS missing_rank
FROM ({
    union(
        f"SELECT '{name}', count(*) - count({name}), count(*) FROM train"
        for name in ["sk_id_curr", *FORM_TYPES]
    )
}) AS counts(column_name, missing_total, n_rows)
"""

VALUE_COUNTS_SQL = union(
    f"""SELECT '{table}' AS table_name, name AS column_name, x AS level, count(*) AS n_rows,
               n_rows / sum(n_rows) OVER (PARTITION BY name) AS share,
               row_number() OVER (PARTITION BY name ORDER BY n_rows DESC, x)::INT AS level_rank
        FROM {unpivot_sql(table, texts(table), "VARCHAR")} WHERE x IS NOT NULL GROUP BY name, x"""
    for table in HISTORY_TABLES
    if texts(table)
)

LABEL_BALANCE_SQL = """
WITH classes AS (SELECT target, count(*) AS n_rows FROM application_train GROUP BY target)
SELECT target, n_rows, 100 * n_rows / sum(n_rows) OVER () AS percent,
       row_number() OVER (ORDER BY n_rows DESC, target)::INT AS class_rank,
       (SELECT max(n_rows) / min(n_rows) FROM classes HAVING count(*) = 2) AS imbalance_ratio
FROM classes
"""

DESCRIBE_DAY_OFFSETS_SQL = union(
    f"""SELECT '{name}' AS column_name, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std,
               min(x) AS min_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
               quantile_cont(x, 0.75) AS q75, max(x) AS max_value
        FROM (SELECT {name} / -365 AS x FROM {TRAIN_ROWS})"""
    for name in FORM_NUMERIC_COLUMNS
    if name.startswith("days_")
)

HIGH_CARDINALITY_COLUMNS_SQL = f"WITH train AS {TRAIN_ROWS} " + union(
    f"""SELECT '{name}' AS column_name, {position} AS position,
               count(DISTINCT {name}) AS n_distinct, n_distinct > 1000 AS selected
        FROM train"""
    for position, name in enumerate(COLUMN_TYPES["application_train"], start=1)
    if name in FORM_NUMERIC_COLUMNS
)
