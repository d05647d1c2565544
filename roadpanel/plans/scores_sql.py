"""DuckDB reference queries for the jobs in :mod:`roadpanel.plans.scores`."""

from roadpanel.plans.sql_fragments import (
    ERROR_METRICS,
    VALID_HOLDOUT_SCORES,
    OBSERVED,
    box_plot_stats,
    combined_charts,
    grid_bin,
    mean_intervals,
    rolling_mean_per_row,
)

ALIGN_PREDICTIONS = """
WITH latest AS (
    SELECT * REPLACE (if(isfinite(actual), actual, NULL) AS actual,
                      if(isfinite(prediction), prediction, NULL) AS prediction)
    FROM score_log WHERE segment = 'holdout'
    QUALIFY row_number() OVER (
        PARTITION BY case_id, model ORDER BY scored_at DESC, score_id DESC) = 1)
SELECT case_id, rf.obs_date, rf.actual, rf.prediction AS rf_prediction,
       gbt.prediction AS gbt_prediction
FROM latest rf JOIN latest gbt USING (case_id)
WHERE rf.model = 'rf' AND gbt.model = 'gbt'"""

UNPIVOT_SERIES = f"""
SELECT case_id, unnest(['Actual', 'RF Prediction', 'GBT Prediction']) AS series, obs_date,
       month(obs_date)::INT AS month, unnest([actual, rf_prediction, gbt_prediction]) AS value
FROM ({ALIGN_PREDICTIONS})"""

_COMPLETE_CASES = f"""(
    FROM ({UNPIVOT_SERIES}) WHERE month IS NOT NULL
    QUALIFY count(value) OVER (PARTITION BY case_id) = 3)"""
MONTHLY_COMPARISON = (
    f"SELECT * EXCLUDE mean FROM ({box_plot_stats(_COMPLETE_CASES, 'month, series')})"
)

_SERIES = """(
    FROM (SELECT *, 'Actual' AS series, actual AS value
          FROM score_log WHERE model = 'rf' AND segment = 'holdout'
          UNION ALL SELECT *, 'RF Prediction', prediction FROM score_log WHERE model = 'rf'
          UNION ALL SELECT *, 'GBT Prediction', prediction FROM score_log WHERE model = 'gbt')
    WHERE obs_date IS NOT NULL AND segment IN ('holdout', 'future') AND isfinite(value))"""
_HOLDOUT_SERIES = (
    f"(SELECT *, month(obs_date) AS month FROM {_SERIES} WHERE segment = 'holdout')"
)

PREDICTION_SERIES = mean_intervals(_HOLDOUT_SERIES, "authority_id, series, obs_date")

_SERIES_KEYS = "series, authority_id, segment"
ROLLING_COMPARISON = rolling_mean_per_row(
    _SERIES, f"score_id, {_SERIES_KEYS}, obs_date", _SERIES_KEYS, "score_id"
)

FORECAST_COMPARISON_REPORT = combined_charts(
    "date", "obs_date", _HOLDOUT_SERIES, rolling_rows=_SERIES, by="segment, series, "
)

MODEL_ERROR_METRICS = f"""
SELECT model, authority_id, {ERROR_METRICS} FROM {VALID_HOLDOUT_SCORES} GROUP BY model, authority_id
UNION ALL
SELECT model, NULL, {ERROR_METRICS} FROM {VALID_HOLDOUT_SCORES} GROUP BY model"""

ACTUAL_VS_PREDICTED = f"""
SELECT model, {grid_bin("actual", "lo", "hi")} AS actual_bin,
       {grid_bin("prediction", "lo", "hi")} AS prediction_bin, count(*) AS n, lo, hi
FROM (SELECT *, min(least(actual, prediction)) OVER (PARTITION BY model) AS lo,
             max(greatest(actual, prediction)) OVER (PARTITION BY model) AS hi
      FROM {VALID_HOLDOUT_SCORES})
GROUP BY ALL"""

RESIDUALS = f"""
SELECT score_id, model, actual, prediction, actual - prediction AS error,
       CASE WHEN min(actual) OVER own < max(actual) OVER own
            THEN prediction - regr_intercept(prediction, actual) OVER own
                 - regr_slope(prediction, actual) OVER own * actual END AS line_residual
FROM {VALID_HOLDOUT_SCORES}
WINDOW own AS (PARTITION BY model)"""

FORECAST_AGAINST_OBSERVED = f"""
WITH latest AS (
    FROM score_log WHERE segment = 'future' AND model IN ('rf', 'gbt')
    QUALIFY row_number() OVER (PARTITION BY case_id, model
                               ORDER BY scored_at DESC, score_id DESC) = 1),
forecasts AS (
    SELECT authority_id, model, date_trunc('month', obs_date)::DATE AS month_start,
           count(*) AS n_cases, avg(prediction) AS forecast_rate
    FROM latest WHERE obs_date IS NOT NULL AND isfinite(prediction) GROUP BY ALL),
compared AS (
    SELECT f.*,
           count(o.accident_rate) FILTER (o.year = year(f.month_start)) AS n_observed,
           avg(o.accident_rate) FILTER (o.year = year(f.month_start)) AS observed_rate,
           avg(o.accident_rate) FILTER (o.year < year(f.month_start)) AS seasonal_rate
    FROM forecasts f
    LEFT JOIN {OBSERVED} o ON o.authority_id = f.authority_id AND o.month = month(f.month_start)
    GROUP BY ALL)
SELECT *, observed_rate - forecast_rate AS forecast_error,
       observed_rate - seasonal_rate AS seasonal_error
FROM compared"""
