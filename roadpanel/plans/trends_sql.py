"""DuckDB reference queries for the jobs in :mod:`roadpanel.plans.trends`."""

from roadpanel.plans.sql_fragments import (
    DATED_RATES,
    HISTORY,
    MEASURES,
    OBSERVED,
    box_plot_stats,
    each,
    combined_charts,
    mean_intervals,
    rolling_mean_per_row,
)

_DATED = (
    f"(SELECT *, accident_rate AS value FROM {OBSERVED} WHERE obs_date IS NOT NULL)"
)

RATE_EXPLORATION_REPORT = combined_charts("year", "year", DATED_RATES, DATED_RATES)

YEARLY_TREND = mean_intervals(DATED_RATES, "authority_id, year")

BOX_STATS = (
    f"SELECT * EXCLUDE mean FROM ({box_plot_stats(DATED_RATES, 'authority_id, month')})"
)

SEASONAL_PROFILE = f"""
SELECT district_id, month, count(*) AS n_rows, {each("avg(@) AS @", MEASURES)}
FROM {HISTORY}
GROUP BY district_id, month"""

ROLLING_MEAN = rolling_mean_per_row(
    _DATED, "row_id, obs_date", by="true", tie_key="row_id"
)

ROLLING_MEAN_BY_AUTHORITY = f"""
SELECT row_id, authority_id, obs_date, count(*) OVER days AS n_rows,
       avg(accident_rate) OVER days AS rolling_rate, avg(vct_vehicle) OVER days AS rolling_vehicle,
       avg(no_issue_warn_8_14pt) OVER days AS rolling_warnings
FROM {_DATED}
WINDOW days AS (PARTITION BY authority_id ORDER BY obs_date RANGE INTERVAL 29 DAY PRECEDING)"""
