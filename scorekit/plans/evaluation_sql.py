"""DuckDB reference queries for the evaluation jobs that do not use random sampling."""

from scorekit.plans.lending_sql import EXTERNAL_SCORES, TRAIN_ROWS, unpivot_sql

BALANCED_WEIGHTS_SQL = """
SELECT sk_id_curr, target,
       count(*) OVER () / (count(DISTINCT target) OVER () * count(*) OVER (PARTITION BY target)) AS weight
FROM application_train
"""

# Compute AUC from the Mann-Whitney rank sum of the non-events.
ROC_AUC_SQL = f"""
WITH scores AS (
    SELECT *, unnest(['all', coalesce('contract=' || name_contract_type, 'no contract')]) AS segment
    FROM {unpivot_sql(TRAIN_ROWS, EXTERNAL_SCORES, "DOUBLE", "target, name_contract_type")}
    UNION ALL BY NAME SELECT unnest({list(EXTERNAL_SCORES)}) AS name, 'all' AS segment),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY name, segment ORDER BY x)
              + (count(*) OVER (PARTITION BY name, segment, x) - 1) / 2 AS mean_rank
    FROM scores)
SELECT name AS score_name, segment,
       count(x) FILTER (target = 1) AS event, count(x) FILTER (target = 0) AS nonevent,
       (sum(mean_rank) FILTER (target = 0 AND x IS NOT NULL) - nonevent * (nonevent + 1) / 2)
       / nullif(event * nonevent, 0) AS auc
FROM ranked GROUP BY name, segment
"""
