"""DuckDB reference query for the saved encoding, sentinel removal and feature selection pipeline."""

from scorekit.plans.lending_sql import (
    FORM_CATEGORIES,
    FORM_FLAGS,
    FORM_NUMERIC_COLUMNS,
    unpivot_sql,
)
from scorekit.plans.screening_sql import numeric_iv

_KEY_AND_LABEL_COLUMNS = "origin, sk_id_curr, target"

PREPARED_FEATURES_SQL = f"""
WITH applicants AS (
    SELECT 'train' AS origin, * FROM application_train
    UNION ALL BY NAME SELECT 'later' AS origin, * FROM application_later),
categories AS {unpivot_sql("applicants", FORM_CATEGORIES, "VARCHAR", _KEY_AND_LABEL_COLUMNS)},
indicators AS (SELECT name, x AS level FROM categories WHERE origin = 'train' GROUP BY name, x
               QUALIFY x > min(x) OVER (PARTITION BY name)),
encoded AS MATERIALIZED (
    SELECT {_KEY_AND_LABEL_COLUMNS}, name,
           if(isnan(x) OR name = 'days_employed' AND x = (SELECT max(days_employed) FROM application_train),
              NULL, x) AS x
    FROM {unpivot_sql("applicants", FORM_NUMERIC_COLUMNS, "DOUBLE", _KEY_AND_LABEL_COLUMNS)}
    UNION ALL
    SELECT {_KEY_AND_LABEL_COLUMNS}, name, list_position(if(name = 'emergencystate_mode', ['No', 'Yes'], ['N', 'Y']), x) - 1
    FROM {unpivot_sql("applicants", FORM_FLAGS, "VARCHAR", _KEY_AND_LABEL_COLUMNS)}
    UNION ALL
    SELECT {_KEY_AND_LABEL_COLUMNS}, name || '_' || level, (x IS NOT DISTINCT FROM level)::INT
    FROM categories JOIN indicators USING (name))
SELECT origin, sk_id_curr, name AS feature, x AS value, iv
FROM encoded JOIN {numeric_iv("(FROM encoded WHERE origin = 'train')")} ON name = var_name WHERE kept
"""
