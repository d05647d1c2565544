"""DuckDB SQL equivalents of the jobs in :mod:`roadpanel.plans.audits`."""

from roadpanel.layout import LANDED_SOURCES
from roadpanel.plans.sql_fragments import (
    PARSE_COUNT,
    LANDED_COUNTS,
    VALID_MONTH,
    cells,
    each,
    reports,
    union_all,
)

_CELLS = union_all(
    f"""SELECT '{table}' AS source, *, {each(PARSE_COUNT, ["value"])} AS number
        FROM {cells(table, count_cols, "district_id,")}"""
    for table, count_cols in LANDED_COUNTS.items()
)
_KEYS = union_all(
    f"SELECT '{table}' AS source, district_id, month_start FROM {reports(table)}"
    for table in LANDED_SOURCES
)
_FAN_OUT_SOURCES = [table for table in LANDED_SOURCES if table != "licence_holders"]

INVALID_PERIODS = f"""
SELECT source, yr_mth, count(*) AS n_rows, count(DISTINCT district_id) AS n_districts
FROM ({each("SELECT '@' AS source, yr_mth, district_id FROM @", LANDED_SOURCES, " UNION ALL ")})
WHERE NOT {VALID_MONTH}
GROUP BY source, yr_mth"""

CELL_QUALITY_PROFILE = f"""
SELECT source, column_name, count(*) AS n_cells,
       count(*) FILTER (
           coalesce(value, '') IN ('', ' ', 'NA', 'N/A', '#N/A', 'NaN', 'NULL', 'null', '#')
       ) AS n_missing,
       count(number) AS n_numbers, n_cells - n_missing - n_numbers AS n_malformed
FROM ({_CELLS})
GROUP BY source, column_name"""

EMPTY_COLUMNS_BY_DISTRICT = f"""
SELECT district_id, source, column_name, count(*) AS n_rows
FROM ({_CELLS})
GROUP BY district_id, source, column_name
HAVING count(number) = 0"""

MERGE_INTEGRITY_AUDIT = f"""
SELECT district_id, month_start, {each("count(*) FILTER (source = '@') AS n_@", LANDED_SOURCES)},
       count(DISTINCT source)::INT AS n_sources,
       {each("greatest(n_@, 1)", _FAN_OUT_SOURCES, " * ")} AS merged_rows
FROM ({_KEYS})
GROUP BY district_id, month_start"""

RECONCILE_ACCIDENT_TOTALS = f"""
SELECT DISTINCT district_id, month_start, t_tfc_acc,
       soa_fatal + soa_serious + soa_slight AS severity_total,
       vct_vehicle + vct_pds + vct_obj + vct_noncol AS collision_total
FROM {reports("casualty_counts")} JOIN {reports("accident_counts")} USING (district_id, month_start)
WHERE t_tfc_acc <> severity_total OR t_tfc_acc <> collision_total
   OR severity_total <> collision_total"""
