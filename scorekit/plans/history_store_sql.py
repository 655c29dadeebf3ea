"""DuckDB reference queries that recompute the feature store's output from the full history."""

from scorekit.plans.features_sql import HISTORY_FEATURES_SQL

_HISTORY = (
    "bureau",
    "previous_application",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)
_WITH_LATER_ROWS = ", ".join(
    f"{name} AS (FROM main.{name} UNION ALL FROM {name}_later)" for name in _HISTORY
)

REBUILT_HISTORY_FEATURES_SQL = f"""
SELECT *, feature NOT IN (SELECT feature FROM ({HISTORY_FEATURES_SQL})) AS is_new
FROM (WITH {_WITH_LATER_ROWS}
      FROM ({HISTORY_FEATURES_SQL})
      UNION ALL
      SELECT * REPLACE ('later' AS origin)
      FROM (WITH application_test AS (FROM application_later) FROM ({HISTORY_FEATURES_SQL})) WHERE origin = 'test')
"""

POINT_IN_TIME_FEATURES_SQL = f"""
SELECT origin, sk_id_curr, if(origin = 'later', 'later', 'earlier') AS as_of, feature,
       if(origin = 'later', rebuilt.value, coalesce(original.value, 0)) AS value
FROM ({REBUILT_HISTORY_FEATURES_SQL}) rebuilt
LEFT JOIN ({HISTORY_FEATURES_SQL}) original USING (origin, sk_id_curr, feature)
"""
