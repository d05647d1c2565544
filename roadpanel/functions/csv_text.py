"""Split CSV text stored in a string column.

``from_csv`` parses a single record with a known schema. Here each row holds an entire delivered
file and the schema varies between rows, so the text is split into arrays instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpanel.functions.names import ColumnOrName

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}")?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD_PATTERN = (
    rf"(?!\A{BYTE_ORDER_MARK}|\r?(?:\n|\z)){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
)
_CELL_AFTER_COMMA_PATTERN = rf',"?+((?<="){_QUOTED_CONTENT_PATTERN}|[^,]*+)[^,]*+'


def csv_records(text: ColumnOrName) -> Column:
    """Split CSV text into records, dropping the byte-order mark, line endings and empty lines.

    A line break inside double quotes does not end a record.
    """
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def csv_cells(record: ColumnOrName) -> Column:
    """Split a record into cells, unquoting them without trimming whitespace."""
    cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_CELL_AFTER_COMMA_PATTERN), 1
    )
    unquoted = F.transform(cells, lambda cell: F.replace(cell, F.lit('""'), F.lit('"')))
    return F.when(F.contains(record, F.lit('"')), unquoted).otherwise(
        F.split(record, ",")
    )
