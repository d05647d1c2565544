"""DuckDB SQL equivalents of the jobs in :mod:`roadpanel.plans.revisions`."""

from roadpanel.layout import ACCIDENT_COUNTS
from roadpanel.plans.sql_fragments import (
    BOUNDED_RATE,
    LATEST_RATE_INPUTS,
    each,
    rate_inputs_within_fences,
    reports,
)

UPSERT_REVISED_COUNTS = f"""
SELECT * EXCLUDE received_at
FROM {reports("accident_counts", also="received_at,")}
QUALIFY row_number() OVER (
    PARTITION BY district_id, month_start
    ORDER BY received_at DESC, {each("@ DESC NULLS LAST", ACCIDENT_COUNTS)}) = 1"""

REFRESH_DISTRICT_RATES = f"""
SELECT *, {BOUNDED_RATE} AS accident_rate
FROM {LATEST_RATE_INPUTS}
QUALIFY {rate_inputs_within_fences("PARTITION BY district_id")}"""
