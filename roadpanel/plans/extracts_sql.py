"""DuckDB SQL equivalents of the jobs in :mod:`roadpanel.plans.extracts`."""

from roadpanel.layout import MODEL_COLUMNS
from roadpanel.plans.sql_fragments import HISTORY, OBSERVED

HISTORY_ROWS = f"""
SELECT row_id, district_id, obs_date, year, month, make_date(year, month, 1) AS month_start,
       accident_rate
FROM {HISTORY}"""

SORT_BY_PERIOD = f"""
SELECT row_id, row_number() OVER (ORDER BY obs_date NULLS LAST, row_id) - 1 AS row_no, obs_date,
       district_id
FROM {OBSERVED}"""

FIRST_ROWS_BY_DISTRICT = f"""
SELECT district_id,
       (row_number() OVER (PARTITION BY district_id ORDER BY obs_date, row_id))::INT AS place,
       row_id, obs_date, vct_vehicle, no_issue_warn_8_14pt, accident_rate
FROM {OBSERVED}
WHERE obs_date IS NOT NULL
QUALIFY place <= 3"""

EXPORT_CSV_ROUND_TRIP = f"""
SELECT row_id, obs_date, {", ".join(name for name in MODEL_COLUMNS if name != "date_str")}
FROM {OBSERVED}"""
