"""DuckDB reference queries for the jobs in :mod:`roadpanel.plans.warehouse`."""

from roadpanel.layout import MODEL_COLUMNS, MODEL_TYPES
from roadpanel.plans.sql_fragments import CASUALTY_SUMMARY

_FIELD_PARSERS = {
    "int": r"""if(regexp_full_match(@, '-?[0-9]+(\.0)?'),
                  try_cast(replace(@, '.0', '') AS INT), NULL)""",
    "double": r"""if(regexp_full_match(@, '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?')
                     AND isfinite(try_cast(@ AS DOUBLE)), try_cast(@ AS DOUBLE), NULL)""",
    "string": "nullif(@, '')",
}
_NUMBERED_COLUMNS = list(enumerate(MODEL_COLUMNS, start=1))
_VALUES = ", ".join(
    _FIELD_PARSERS[MODEL_TYPES[name]].replace("@", f"fields[{i}]") + f" AS {name}"
    for i, name in _NUMBERED_COLUMNS
)
_ALL_FIELDS_VALID = " AND ".join(
    f"(fields[{i}] = '' OR {name} IS NOT NULL)" for i, name in _NUMBERED_COLUMNS
)

PARSED_LINES = f"""
SELECT *, coalesce(len(fields) = 35 AND {_ALL_FIELDS_VALID}, false) AS loads
FROM (SELECT *, {_VALUES}
      FROM (SELECT DISTINCT line_id, upload_id, string_split(line, ',') AS fields
            FROM upload_lines))"""

LOAD_TEXT_TABLE = (
    f"SELECT line_id, {', '.join(MODEL_COLUMNS)} FROM ({PARSED_LINES}) WHERE loads"
)

WAREHOUSE_LOAD_SUMMARY = f"SELECT {CASUALTY_SUMMARY} FROM ({PARSED_LINES}) WHERE loads"
