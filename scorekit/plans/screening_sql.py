"""DuckDB reference queries for the screening jobs. They bin every row for each candidate binning."""

from scorekit.plans.features_sql import (
    BUREAU_SUMMARY_SQL,
    FEATURE_TABLE_SQL,
    POS_FEATURES_SQL,
    PREVIOUS_COUNT_SQL,
)
from scorekit.plans.lending_sql import (
    APPLICANT_ROWS,
    FORM_CATEGORIES,
    FORM_NUMERIC_COLUMNS,
    FORM_TEXT_COLUMNS,
    FORM_TYPES,
    TRAIN_ROWS,
    unpivot_sql,
    exact_edges_sql,
    texts,
)

_FORM_VALUES = unpivot_sql(TRAIN_ROWS, FORM_NUMERIC_COLUMNS, "DOUBLE", "target")


def _monotonic_search_ctes(source: str) -> str:
    """Build the CTEs for the monotonic binning search over ``source``, with columns (name, x, target)."""
    return f"""
    vals AS MATERIALIZED (SELECT name, x + 0 AS x, target FROM {source}),
    cuts AS (SELECT name, n, list(edge ORDER BY i) AS edges
             FROM {exact_edges_sql("vals", "range(2, 21)")} GROUP BY name, n),
    filled_bins AS (
        SELECT name, n, len([e FOR e IN edges[2:] IF e < x]) AS bin, sum(target) / count(*) AS rate
        FROM vals JOIN cuts USING (name)
        WHERE x IS NOT NULL AND list_unique(edges) = n + 1 GROUP BY ALL),
    steps AS (
        SELECT *, sign(rate - lag(rate) OVER (PARTITION BY name, n ORDER BY bin)) AS step,
               rank() OVER (PARTITION BY name, n ORDER BY rate)
               + (count(*) OVER (PARTITION BY name, n, rate) - 1) / 2 AS rate_rank
        FROM filled_bins),
    candidates AS (
        SELECT name, n, (n - count(*))::INT AS n_empty, corr(bin, rate_rank) AS spearman,
               CASE WHEN count(*) < n THEN 'empty_bin' WHEN max(abs(step)) = 0 THEN 'flat'
                    WHEN min(step) = 1 THEN 'rising' WHEN max(step) = -1 THEN 'falling' END AS outcome
        FROM steps GROUP BY name, n),
    best AS (SELECT name, max(n) AS n, arg_max(outcome, n) AS outcome
             FROM candidates WHERE outcome IS NOT NULL GROUP BY name),
    median_rule AS (
        SELECT name, edges AS halves,
               list_sort(list_distinct([1, edges[1] / 2, edges[2], edges[3]])) AS edges
        FROM cuts WHERE n = 2)"""


def _numeric_bins(source: str, max_discrete_levels: int) -> str:
    return f"""
    WITH {_monotonic_search_ctes(source)},
    levels AS (SELECT name, count(*) AS n_levels FROM (SELECT DISTINCT name, x FROM vals) GROUP BY name),
    chosen AS (SELECT name, coalesce(found.edges, median_rule.edges) AS edges
               FROM median_rule LEFT JOIN (FROM best JOIN cuts USING (name, n)) AS found USING (name))
    SELECT name, NULL::VARCHAR AS level, min(x) AS min_value, max(x) AS max_value,
           count(*) AS n_rows, sum(target)::BIGINT AS event
    FROM vals JOIN levels USING (name) LEFT JOIN chosen USING (name)
    GROUP BY name, x IS NULL, if(n_levels <= {max_discrete_levels}, x, len([e FOR e IN edges[2:] IF e < x]))"""


def categorical_bins(source: str, columns: list[str]) -> str:
    return f"""
    SELECT name, x AS level, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value,
           count(*) AS n_rows, sum(target)::BIGINT AS event
    FROM {unpivot_sql(source, columns, "VARCHAR", "target")} GROUP BY name, x"""


def with_woe_iv(bins_sql: str) -> str:
    return f"""
    SELECT *, coalesce(sum((dist_event - dist_non_event) * woe) OVER (PARTITION BY var_name), 0) AS iv
    FROM (SELECT *, if(dist_event * dist_non_event = 0, 0, ln(dist_event / dist_non_event)) AS woe
          FROM (SELECT name AS var_name,
                       row_number() OVER (variable ORDER BY min_value, level)::INT - 1 AS bin,
                       level, min_value, max_value, n_rows, event, n_rows - event AS nonevent,
                       event / n_rows AS event_rate, nonevent / n_rows AS non_event_rate,
                       event / nullif(sum(event) OVER variable, 0) AS dist_event,
                       nonevent / nullif(sum(nonevent) OVER variable, 0) AS dist_non_event
                FROM ({bins_sql}) WINDOW variable AS (PARTITION BY name)))"""


def _iv_summary(woe_sql: str) -> str:
    return f"""(
    SELECT *, row_number() OVER (ORDER BY round(iv, 9) DESC, var_name)::INT AS iv_rank, iv > 0.02 AS kept
    FROM (SELECT var_name, count(*)::INT AS n_bins, max(iv) AS iv FROM ({woe_sql}) GROUP BY var_name))"""


QUANTILE_EDGES_SQL = f"""
WITH vals AS {_FORM_VALUES}
SELECT name AS var_name, i AS edge_no, edge,
       (SELECT count(*) FROM vals WHERE vals.name = edges.name AND x <= edge) AS n_at_or_below,
       count(DISTINCT edge) OVER (PARTITION BY name) = 21 AS usable
FROM {exact_edges_sql("vals", "[20]")} AS edges
"""

_BINNED_COLUMNS = (
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "days_birth",
    "ext_score_2",
)

CUT_BINS_SQL = f"""
WITH vals AS {unpivot_sql(APPLICANT_ROWS, _BINNED_COLUMNS, "DOUBLE", "origin, sk_id_curr")},
cuts AS (SELECT name, list_sort(list(DISTINCT edge)) AS edges
         FROM {exact_edges_sql("(FROM vals WHERE origin = 'train')", "[20]")} GROUP BY name)
SELECT origin, sk_id_curr, name AS var_name, x AS value,
       if(len(edges) > 1 AND x BETWEEN edges[1] AND edges[-1],
          len([e FOR e IN edges[2:] IF e < x]), NULL)::INT AS bin
FROM vals LEFT JOIN cuts USING (name)
"""

BIN_SPEARMAN_SQL = f"""
WITH {_monotonic_search_ctes(_FORM_VALUES)}
SELECT name AS var_name, n AS n_bins, n_empty,
       if(outcome IN ('empty_bin', 'flat'), NULL, round(spearman, 9)) AS spearman
FROM candidates
"""

MONOTONIC_BINS_SQL = f"""
WITH {_monotonic_search_ctes(_FORM_VALUES)}
SELECT name AS var_name, n_values, n AS n_bins, coalesce(outcome, 'none') AS outcome
FROM (SELECT name, count(x) AS n_values
      FROM (SELECT unnest({FORM_NUMERIC_COLUMNS}) AS name) LEFT JOIN vals USING (name) GROUP BY name)
LEFT JOIN best USING (name)
"""

FALLBACK_BINS_SQL = f"""
WITH {_monotonic_search_ctes(_FORM_VALUES)},
chosen AS (SELECT name, if(list_unique(halves) = 3, halves,
                           [least(edges[1], halves[1])] || edges[2:]) AS edges
           FROM median_rule WHERE halves[1] < halves[3]),
bins AS (SELECT name, unnest(range(len(edges) - 1))::INT AS bin,
                unnest(edges[:-2]) AS lower_edge, unnest(edges[2:]) AS upper_edge FROM chosen)
SELECT bins.name AS var_name, bin, lower_edge, upper_edge, count(x) AS n_rows,
       count(*) FILTER (target = 1) AS event
FROM bins LEFT JOIN vals
  ON bins.name = vals.name AND x <= upper_edge AND (x > lower_edge OR bin = 0 AND x = lower_edge)
GROUP BY ALL
"""


def numeric_iv(source: str) -> str:
    """Build a query for the ``iv`` and ``kept`` flag per ``var_name``. ``source`` has columns (name, x, target)."""
    return _iv_summary(with_woe_iv(_numeric_bins(source, 2)))


WOE_TABLE_SQL = with_woe_iv(
    f"({_numeric_bins(_FORM_VALUES, 2)}) UNION ALL ({categorical_bins('application_train', FORM_TEXT_COLUMNS)})"
)

IV_SUMMARY_SQL = f"SELECT var_name, iv, iv_rank FROM {_iv_summary(WOE_TABLE_SQL)}"

SELECT_BY_IV_SQL = f"""
SELECT origin, var_name, iv, count(x) AS n_values
FROM (SELECT unnest(['train', 'test']) AS origin, * FROM {_iv_summary(WOE_TABLE_SQL)} WHERE kept)
LEFT JOIN (SELECT origin, name AS var_name, x
           FROM {unpivot_sql(APPLICANT_ROWS, FORM_TYPES, "VARCHAR", "origin")}) USING (origin, var_name)
GROUP BY ALL
"""

_INDICATOR_BINS = f"""
    WITH answers AS {unpivot_sql("application_train", FORM_CATEGORIES, "VARCHAR", "target")},
    indicators AS (SELECT name, x AS held FROM answers GROUP BY name, x
                   QUALIFY x > min(x) OVER (PARTITION BY name))
    SELECT [answers.name, held] AS name, (x IS NOT DISTINCT FROM held)::VARCHAR AS level,
           NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value,
           count(*) AS n_rows, sum(target)::BIGINT AS event
    FROM answers JOIN indicators USING (name) GROUP BY 1, 2"""

INDICATOR_IV_SQL = f"""
SELECT var_name[1] AS column_name, var_name[2] AS level, n_rows, event, iv, iv > 0.02 AS kept
FROM ({with_woe_iv(_INDICATOR_BINS)}) AS bins WHERE bins.level = 'true'
"""


def _labelled_values(features_sql: str, value_expr: str) -> str:
    return f"""(SELECT feature AS name, {value_expr} AS x, target
                FROM ({features_sql}) JOIN application_train USING (sk_id_curr) WHERE origin = 'train')"""


_POS_MEANS = (
    f"FROM ({POS_FEATURES_SQL}) WHERE NOT starts_with(feature, 'pos_contract_status_')"
)

WOE_NUMERIC_SQL = f"""
SELECT var_name, bin, min_value, max_value, event, nonevent, woe, iv
FROM ({with_woe_iv(_numeric_bins(_labelled_values(_POS_MEANS, "value"), 0))})
"""

FEATURE_WOE_TABLE_SQL = with_woe_iv(
    _numeric_bins(_labelled_values(FEATURE_TABLE_SQL, "round(value, 6)"), 2)
)

FEATURE_IV_SCREEN_SQL = (
    f"SELECT var_name, n_bins, iv, kept FROM {_iv_summary(FEATURE_WOE_TABLE_SQL)}"
)

_LABELLED_PREVIOUS = """previous_application
    JOIN (SELECT sk_id_curr, target FROM application_train) USING (sk_id_curr)"""

WOE_DISCRETE_SQL = f"""
SELECT var_name, bin, level, n_rows, event, nonevent, event_rate, woe, iv
FROM ({with_woe_iv(categorical_bins(_LABELLED_PREVIOUS, texts("previous_application")))})
"""

_COUNT_COLUMNS = ["bureau_loan_count", "bureau_loan_types", "prev_app_count"]
_APPLICANTS_WITH_COUNTS = f"""(
    SELECT * REPLACE ({", ".join(f"coalesce({name}, 0) AS {name}" for name in _COUNT_COLUMNS)})
    FROM application_train LEFT JOIN ({BUREAU_SUMMARY_SQL}) USING (sk_id_curr)
                           LEFT JOIN ({PREVIOUS_COUNT_SQL}) USING (sk_id_curr))"""

HISTORY_COUNT_IV_SQL = f"""
SELECT var_name, n_bins, iv, iv_rank
FROM {_iv_summary(with_woe_iv(categorical_bins(_APPLICANTS_WITH_COUNTS, _COUNT_COLUMNS + FORM_TEXT_COLUMNS)))}
"""
