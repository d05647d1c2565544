"""DuckDB SQL equivalents of the jobs in :mod:`roadpanel.plans.cleaning`."""

from roadpanel.layout import CLASS_CODES, CLASS_SOURCES
from roadpanel.plans.sql_fragments import (
    LANDED_COUNTS,
    PIVOTED_HOLDERS,
    cells,
    each,
    reports,
    union_all,
)

CLEAN_ACCIDENT_COUNTS = f"SELECT DISTINCT * FROM {reports('accident_counts')}"

PIVOT_LICENCE_HOLDERS = f"SELECT * FROM {PIVOTED_HOLDERS}"


def _with_codes(table: str, code_cols: tuple[str, ...]) -> str:
    trim_exprs = each(f"trim(@, ' ') AS @_{table},", code_cols, " ")
    return f"(SELECT DISTINCT * FROM {reports(table, also=trim_exprs)})"


OUTER_MERGE_SOURCES = f"""
SELECT * FROM {_with_codes("class_licences", CLASS_CODES)}
FULL JOIN {_with_codes("probation_licences", CLASS_CODES)} USING (district_id, month_start)
FULL JOIN {_with_codes("vehicle_involvements", CLASS_CODES[:1])} USING (district_id, month_start)"""


def _non_conflicting_rows(table: str) -> str:
    subquery = reports(
        table, also="trim(vehicle_class_code, ' ') AS vehicle_class_code,"
    )
    return f"""(
        FROM (SELECT DISTINCT * FROM {subquery} WHERE vehicle_class_code <> '')
        QUALIFY count(*) OVER (PARTITION BY district_id, month_start, vehicle_class_code) = 1)"""


_CLASS_TABLES = " NATURAL FULL JOIN ".join(map(_non_conflicting_rows, CLASS_SOURCES))
MERGE_SOURCES_BY_CLASS = f"SELECT * FROM {_CLASS_TABLES}"

_CATEGORY = {"licence_holders": "dri_license_holder_type_code"}
_CATEGORY |= dict.fromkeys(CLASS_SOURCES, "vehicle_class_code")


def _unpivot_indicators(table: str) -> str:
    subquery = reports(
        table, also=f"trim({_CATEGORY.get(table, 'NULL::VARCHAR')}, ' ') AS category,"
    )
    return f"""
        SELECT '{table}' AS source, district_id, month_start, category, column_name AS measure,
               value
        FROM {cells(subquery, LANDED_COUNTS[table], "district_id, month_start, category,")}
        WHERE value IS NOT NULL"""


STACK_SOURCES_LONG = union_all(map(_unpivot_indicators, LANDED_COUNTS))
