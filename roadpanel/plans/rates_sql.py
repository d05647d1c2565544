"""DuckDB SQL equivalents of the jobs in :mod:`roadpanel.plans.rates`."""

from roadpanel.plans.sql_fragments import (
    BOUNDED_RATE,
    LATEST_RATE_INPUTS,
    rate_inputs_within_fences,
    reports,
)

BOUNDED_ACCIDENT_RATE = f"""
SELECT *, {BOUNDED_RATE} AS accident_rate,
       CASE WHEN vct_vehicle IS NULL OR coalesce(no_issue_warn_8_14pt, 0) = 0 THEN 'undefined'
            WHEN vct_vehicle / no_issue_warn_8_14pt BETWEEN 0 AND 1 THEN 'ok'
            ELSE 'clamped' END AS status
FROM (SELECT DISTINCT * FROM {reports("accident_counts", ["vct_vehicle"])})
FULL JOIN (SELECT DISTINCT * FROM {reports("offence_points", ["no_issue_warn_8_14pt"])})
USING (district_id, month_start)"""

COMBINED_MONTHLY_RATE = f"""
SELECT *, {BOUNDED_RATE} AS accident_rate, NOT ({rate_inputs_within_fences()}) AS is_outlier
FROM (SELECT month_start, count(*) AS n_districts, sum(vct_vehicle)::BIGINT AS vct_vehicle,
             sum(no_issue_warn_8_14pt)::BIGINT AS no_issue_warn_8_14pt
      FROM {LATEST_RATE_INPUTS}
      WHERE vct_vehicle IS NOT NULL AND no_issue_warn_8_14pt IS NOT NULL
      GROUP BY month_start)"""
