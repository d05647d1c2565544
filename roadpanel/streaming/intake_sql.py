"""DuckDB SQL equivalents of :mod:`roadpanel.streaming.intake` jobs after processing all input."""

from roadpanel.plans.rates_sql import BOUNDED_ACCIDENT_RATE
from roadpanel.plans.sql_fragments import LANDED_COUNTS, each, reports
from roadpanel.plans.warehouse_sql import PARSED_LINES

STREAM_LOAD_UPLOADS = f"""
SELECT upload_id, count(*) FILTER (loads) AS n_loaded, count(*) FILTER (NOT loads) AS n_refused,
       (sum(psg) FILTER (loads))::BIGINT AS total_psg
FROM ({PARSED_LINES})
GROUP BY upload_id"""

STREAM_DISTINCT_REPORTS = f"SELECT DISTINCT * FROM {reports('casualty_counts')}"

_TYPE_AND_ARRIVAL = (
    "trim(dri_license_holder_type_code, ' ') AS holder_type, received_at,"
)
STREAM_LATEST_LICENCES = f"""
SELECT * EXCLUDE received_at
FROM {reports("licence_holders", also=_TYPE_AND_ARRIVAL)}
WHERE holder_type <> ''
QUALIFY row_number() OVER (
    PARTITION BY district_id, month_start, holder_type
    ORDER BY received_at DESC, {each("@ DESC NULLS LAST", LANDED_COUNTS["licence_holders"])}) = 1"""

STREAM_RATE_JOIN = f"""
SELECT * EXCLUDE status
FROM ({BOUNDED_ACCIDENT_RATE})
WHERE vct_vehicle IS NOT NULL AND no_issue_warn_8_14pt IS NOT NULL"""
