"""DuckDB SQL equivalents of :mod:`roadpanel.streaming.monitors` jobs after processing all input."""

from roadpanel.layout import RATE_INPUTS
from roadpanel.plans.sql_fragments import (
    CASUALTY_SUMMARY,
    DATED_RATES,
    ERROR_METRICS,
    VALID_HOLDOUT_SCORES,
    OBSERVED,
    cells,
)

_MONTH_START = "date_trunc('month', obs_date)::DATE AS month_start"

STREAM_MONTHLY_SUMMARY = f"""
SELECT {_MONTH_START}, {CASUALTY_SUMMARY}
FROM {OBSERVED}
WHERE obs_date IS NOT NULL
GROUP BY month_start"""

STREAM_ROLLING_MEAN = f"""
SELECT window_end, count(*) AS n, avg(value) AS rolling_rate
FROM (SELECT obs_date + unnest(range(30))::INT AS window_end, value FROM {DATED_RATES})
GROUP BY window_end"""

STREAM_MODEL_ERRORS = f"""
SELECT model, {_MONTH_START}, {ERROR_METRICS}
FROM {VALID_HOLDOUT_SCORES}
WHERE obs_date IS NOT NULL
GROUP BY model, month_start"""

STREAM_OUTLIER_ALERTS = f"""
WITH cell AS {cells(OBSERVED, RATE_INPUTS, "row_id, authority_id, obs_date, year,")},
quartiles AS (
    SELECT authority_id, column_name, quantile_cont(value::DOUBLE, 0.25) AS q1,
           quantile_cont(value::DOUBLE, 0.75) AS q3
    FROM cell WHERE year < 2025 GROUP BY authority_id, column_name)
SELECT row_id, column_name, authority_id, obs_date, value, q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence
FROM cell JOIN quartiles USING (authority_id, column_name)
WHERE year >= 2025 AND (value < lower_fence OR value > upper_fence)"""
