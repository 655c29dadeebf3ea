"""Shared schemas and helpers for the DuckDB reference queries.

The queries define each job's expected result as simply as possible, without regard for scalability,
and share no logic with the jobs. Each table must be registered as a view of the same name.
"""

from collections.abc import Iterable

_FORM_SCHEMA = """
    name_contract_type string, flag_own_car string, flag_own_realty string, cnt_children int,
    amt_income_total double, amt_credit double, amt_annuity double, amt_goods_value double,
    income_source string, schooling string, household_status string, housing_kind string,
    district_density double, district_rating int, days_birth int, days_employed int,
    days_registration double, days_id_publish int, days_last_phone_change double, car_age int,
    flag_mobile int, flag_work_phone int, flag_email int, occupation string, employer_sector string,
    cnt_household int, apply_weekday string, apply_hour int, ext_score_1 double, ext_score_2 double,
    ext_score_3 double, home_area_avg double, home_area_mode double, home_floors_avg double,
    home_yard_avg double, wall_material string, emergencystate_mode string, cnt_circle_seen int,
    cnt_circle_late int, flag_doc_1 int, flag_doc_2 int, flag_doc_3 int, flag_doc_4 int,
    amt_req_credit_bureau_month double, amt_req_credit_bureau_year double"""

_TABLE_SCHEMAS = {
    "application_train": f"sk_id_curr bigint, target int, {_FORM_SCHEMA}",
    "application_test": f"sk_id_curr bigint, {_FORM_SCHEMA}",
    "bureau": """
        sk_id_curr bigint, sk_id_bureau bigint, credit_status string, credit_currency string,
        credit_type string, days_credit int, days_credit_end int, days_overdue int,
        cnt_prolonged int, amt_max_overdue double, amt_credit_sum double,
        amt_credit_sum_debt double, amt_credit_sum_overdue double, booked_at timestamp""",
    "bureau_balance": "sk_id_bureau bigint, months_balance int, status string",
    "previous_application": """
        sk_id_prev bigint, sk_id_curr bigint, name_contract_type string, amt_requested double,
        amt_credit double, amt_annuity double, amt_down_payment double, rate_interest double,
        days_decision int, cnt_payment int, flag_insured int, decision string,
        decline_reason string, goods_category string, sales_channel string""",
    "pos_cash_balance": """
        sk_id_prev bigint, sk_id_curr bigint, months_balance int, cnt_terms int, cnt_terms_left int,
        days_past_due int, days_past_grace int, contract_status string""",
    "installments_payments": """
        sk_id_prev bigint, sk_id_curr bigint, plan_version int, payment_number int, days_due int,
        days_paid int, amt_due double, amt_paid double, booked_at timestamp""",
    "credit_card_balance": """
        sk_id_prev bigint, sk_id_curr bigint, months_balance int, amt_balance double,
        amt_limit double, amt_drawn double, amt_min_payment double, amt_payment double,
        cnt_drawings int, days_past_due int, contract_status string""",
}

# Column types for each table, in schema order.
COLUMN_TYPES = {
    table: dict(column.split() for column in schema.split(","))
    for table, schema in _TABLE_SCHEMAS.items()
}
FORM_TYPES = dict(column.split() for column in _FORM_SCHEMA.split(","))


def numeric_feature_columns(table: str) -> list[str]:
    """Return a table's numeric columns, excluding IDs and the label."""
    column_types = COLUMN_TYPES[table]
    return [
        name
        for name in column_types
        if column_types[name] in ("int", "double") and name != "target"
    ]


def texts(table: str) -> list[str]:
    return [name for name, dtype in COLUMN_TYPES[table].items() if dtype == "string"]


def table_rows_sql(table: str) -> str:
    """Build a subquery that reads a table with NaN replaced by null."""
    select_exprs = (
        f"if(isnan({name}), NULL, {name}) AS {name}" if dtype == "double" else name
        for name, dtype in COLUMN_TYPES[table].items()
    )
    return f"(SELECT {', '.join(select_exprs)} FROM {table})"


def union(queries: Iterable[str]) -> str:
    return "\nUNION ALL ".join(f"({query})" for query in queries)


def unpivot_sql(
    source: str,
    columns: Iterable[str],
    sql_type: str,
    id_columns: str = "NULL AS unused",
) -> str:
    """Build a subquery that unpivots ``columns`` into rows of ``id_columns``, column ``name`` and value ``x``."""
    columns = list(columns)
    names = ", ".join(f"'{name}'" for name in columns)
    values = ", ".join(f"{name}::{sql_type}" for name in columns)
    return f"(SELECT {id_columns}, unnest([{names}]) AS name, unnest([{values}]) AS x FROM {source})"


def exact_edges_sql(source: str, bin_counts: str) -> str:
    """Build a subquery for the exact ``i / n`` quantiles of non-null ``x``, grouped by ``name``.

    ``bin_counts`` is a SQL list of the values of ``n``.
    """
    return f"""(
        SELECT name, n::INT AS n, i::INT AS i,
               if(r = 0, xs[p + 1], xs[p + 1] + (xs[p + 2] - xs[p + 1]) * r / n) AS edge
        FROM (SELECT *, i * (len(xs) - 1) // n AS p, i * (len(xs) - 1) % n AS r
              FROM (SELECT *, unnest(range(n + 1)) AS i
                    FROM (SELECT *, unnest({bin_counts}) AS n
                          FROM (SELECT name, list(x ORDER BY x) AS xs
                                FROM {source} WHERE x IS NOT NULL GROUP BY name)))))"""


TRAIN_ROWS = table_rows_sql("application_train")
APPLICANT_ROWS = f"""(
    SELECT 'train' AS origin, * FROM {TRAIN_ROWS}
    UNION ALL BY NAME SELECT 'test' AS origin, * FROM {table_rows_sql("application_test")})"""

FORM_NUMERIC_COLUMNS = numeric_feature_columns("application_train")
FORM_TEXT_COLUMNS = texts("application_train")
FORM_FLAGS = ("flag_own_car", "flag_own_realty", "emergencystate_mode")
FORM_CATEGORIES = [name for name in FORM_TEXT_COLUMNS if name not in FORM_FLAGS]
EXTERNAL_SCORES = ("ext_score_1", "ext_score_2", "ext_score_3")
