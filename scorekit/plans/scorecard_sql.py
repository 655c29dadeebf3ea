"""DuckDB reference queries for the expected results of the jobs that apply fitted bins."""

from scorekit.plans.lending_sql import (
    APPLICANT_ROWS,
    FORM_NUMERIC_COLUMNS,
    FORM_TEXT_COLUMNS,
    TRAIN_ROWS,
    unpivot_sql,
    table_rows_sql,
)
from scorekit.plans.screening_sql import WOE_TABLE_SQL

_LATER_ROWS = table_rows_sql("application_test").replace(
    "application_test", "application_later"
)


def _bin_assignment_ctes(source: str, id_columns: str) -> str:
    """Build the ``bins`` and ``placed`` CTEs. ``placed`` maps each value in ``source`` to its bin, or null."""
    return f"""
    bins AS MATERIALIZED ({WOE_TABLE_SQL}),
    cut AS (SELECT name, count(DISTINCT x) + max((x IS NULL)::INT) > 2 AS is_cut, max(x) AS top
            FROM {unpivot_sql(TRAIN_ROWS, FORM_NUMERIC_COLUMNS, "DOUBLE")} GROUP BY name),
    placed AS (
        SELECT {id_columns}, name AS var_name, min(bin) AS bin
        FROM {unpivot_sql(source, FORM_NUMERIC_COLUMNS, "DOUBLE", id_columns)} LEFT JOIN cut USING (name)
        LEFT JOIN bins ON name = bins.var_name
         AND if(is_cut AND x IS NOT NULL, least(x, top) <= max_value, x IS NOT DISTINCT FROM max_value)
        GROUP BY {id_columns}, name
        UNION ALL
        SELECT {id_columns}, name, bin
        FROM {unpivot_sql(source, FORM_TEXT_COLUMNS, "VARCHAR", id_columns)}
        LEFT JOIN bins ON name = bins.var_name AND x IS NOT DISTINCT FROM level)"""


WOE_INPUTS_SQL = f"""
WITH {_bin_assignment_ctes(APPLICANT_ROWS, "origin, sk_id_curr, target")}
SELECT origin, sk_id_curr, target, var_name, coalesce(woe, 0) AS woe, bin IS NULL AS is_unbinned
FROM placed LEFT JOIN bins USING (var_name, bin)
WHERE var_name IN (SELECT var_name FROM bins WHERE iv > 0.02)
"""

DELIVERY_DRIFT_SQL = f"""
WITH {_bin_assignment_ctes(_LATER_ROWS, "sk_id_curr")},
later AS (SELECT var_name, coalesce(bin, -1) AS bin, count(*) AS n_later FROM placed GROUP BY ALL),
shares AS (
    SELECT var_name, bin, coalesce(n_rows, 0) AS train_rows, coalesce(n_later, 0) AS later_rows,
           train_rows / (SELECT greatest(count(*), 1) FROM application_train) AS train_share,
           later_rows / (SELECT greatest(count(*), 1) FROM application_later) AS later_share
    FROM bins FULL JOIN later USING (var_name, bin))
SELECT *, sum(if(train_rows * later_rows > 0, (later_share - train_share) * ln(later_share / train_share), 0))
          OVER (PARTITION BY var_name) AS psi
FROM shares
"""
