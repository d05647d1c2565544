"""DuckDB SQL equivalents of the jobs in :mod:`roadpanel.plans.panels`."""

from roadpanel.layout import CLASS_CODES, CLASS_COUNTS, PANEL_COUNTS
from roadpanel.plans.sql_fragments import (
    BOUNDED_RATE,
    PIVOTED_HOLDERS,
    rate_inputs_within_fences,
    reports,
)

_MERGED = f"""
(SELECT DISTINCT * FROM {reports("casualty_counts")})
FULL JOIN (SELECT DISTINCT * FROM {reports("accident_counts")}) USING (district_id, month_start)
FULL JOIN (SELECT DISTINCT * FROM {reports("offence_points")}) USING (district_id, month_start)
FULL JOIN {PIVOTED_HOLDERS} USING (district_id, month_start)"""

RATE_PANEL = f"""
SELECT district_id, month_start, {", ".join(PANEL_COUNTS)}, {BOUNDED_RATE} AS accident_rate
FROM {_MERGED}
QUALIFY {rate_inputs_within_fences()}"""

MODEL_INPUT_PANEL = f"""
SELECT district_id, month_start, {", ".join(PANEL_COUNTS + CLASS_CODES + CLASS_COUNTS)},
       {BOUNDED_RATE} AS accident_rate
FROM {_MERGED}
FULL JOIN (SELECT DISTINCT * FROM {reports("class_licences", CLASS_CODES + CLASS_COUNTS)})
USING (district_id, month_start)
QUALIFY {rate_inputs_within_fences("PARTITION BY district_id")}"""
