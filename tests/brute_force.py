"""Pure Python reference implementation of the source file rules, used to verify the Spark jobs."""

import csv
import datetime as dt
import io
import re
from collections import Counter, defaultdict
from itertools import product, zip_longest

import numpy as np

from roadpanel import layout

MISSING_VALUES = {"", " ", "NA", "N/A", "#N/A", "NaN", "NULL", "null", "#"}
SOURCE_COUNTS = {
    "casualties": layout.CASUALTY_COUNTS,
    "accidents": layout.ACCIDENT_COUNTS,
    "offences": layout.OFFENCE_COUNTS,
    "holders": layout.HOLDER_MEASURES,
}


def count_in(cell: str | None) -> int | None:
    match = re.fullmatch(r"(-?[0-9]+)(\.0)?", (cell or "").replace(",", "").strip(" "))
    return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None


def parse_month(cell: str | None) -> dt.date | None:
    match = re.fullmatch(r"([0-9]{4})(0[1-9]|1[0-2])", (cell or "").strip(" "))
    return dt.date(int(match[1]), int(match[2]), 1) if match else None


class CsvFile:
    """One row of ``source_files``, parsed with the standard library CSV reader."""

    def __init__(self, row: dict):
        self.row = row
        text = (row["content"] or "").removeprefix("\N{BYTE ORDER MARK}")
        lines = [cells for cells in csv.reader(io.StringIO(text, newline="")) if cells]
        self.header = lines[0] if lines else []
        self.records = lines[1:]
        self.period = next((name for name in self.header if "YR_MTH" in name), None)

    def column(self, index: int) -> list[str]:
        return [cells[index] if index < len(cells) else "" for cells in self.records]

    def named(self, name: str) -> list[str]:
        if name not in self.header:
            return [""] * len(self.records)
        return self.column(self.header.index(name))

    def months(self) -> list[dt.date | None]:
        return [parse_month(cell) for cell in self.named(self.period)]

    def types(self) -> list[str]:
        return [cell.strip(" ") for cell in self.named(layout.HOLDER_TYPE.upper())]

    def findings(self) -> tuple:
        """Return the invalid month count, duplicate (month, type) count and validation status."""
        if self.period is None:
            return None, None, "no_period_column"
        n_invalid = self.months().count(None)
        key_counts = Counter(key for key in zip(self.months(), self.types()) if key[0])
        n_duplicates = (
            sum(n > 1 for n in key_counts.values())
            if self.row["source_name"] == "holders"
            else 0
        )
        return (
            n_invalid,
            n_duplicates,
            "bad_month" if n_invalid else "repeated_type" if n_duplicates else "ok",
        )

    def cells(self):
        for record_no, record in enumerate(self.records, start=1):
            pairs = zip_longest(self.header, record[: len(self.header)], fillvalue="")
            for column_no, (name, cell) in enumerate(pairs, start=1):
                yield record_no, column_no, name, (
                    None if cell in MISSING_VALUES else cell
                )

    def reports(self) -> dict[dt.date, list[dict]]:
        """Return the file's distinct rows of counts, grouped by month."""
        names = SOURCE_COUNTS[self.row["source_name"]]
        counts = zip(
            *([count_in(cell) for cell in self.named(name.upper())] for name in names)
        )
        by_month = defaultdict(list)
        for month, type_code, values in zip(self.months(), self.types(), counts):
            if self.row["source_name"] == "holders":
                pivoted = {
                    f"{name}_type{type_code}": value
                    for name, value in zip(names, values)
                }
                by_month[month] = [(by_month[month] or [{}])[0] | pivoted]
            elif dict(zip(names, values)) not in by_month[month]:
                by_month[month].append(dict(zip(names, values)))
        return by_month


def get_latest_files_by_district(rows: list[dict]) -> dict[int, list[CsvFile]]:
    sorted_rows = sorted(rows, key=lambda row: (row["received_at"], row["file_id"]))
    latest = {(row["district_id"], row["source_name"]): row for row in sorted_rows}
    files_by_district = defaultdict(list)
    for (district, _), row in latest.items():
        files_by_district[district].append(CsvFile(row))
    return files_by_district


def fences(values: list) -> tuple[float, float]:
    q1, q3 = np.percentile(
        [value for value in values if value is not None] or [np.nan], [25, 75]
    )
    return q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)


def build_panel_from_files(rows: list[dict]) -> list[tuple]:
    panel = []
    known_source_rows = [row for row in rows if row["source_name"] in SOURCE_COUNTS]
    for district, files in get_latest_files_by_district(known_source_rows).items():
        if any(file.findings()[-1] != "ok" for file in files):
            continue
        sources = [file.reports() for file in files]
        merged = [
            (month, {name: value for part in parts for name, value in part.items()})
            for month in set().union(*sources)
            for parts in product(*(source.get(month, [{}]) for source in sources))
        ]
        iqr_bounds = [
            fences([row.get(name) for _, row in merged]) for name in layout.RATE_INPUTS
        ]
        for month, row in merged:
            inputs = [row.get(name) for name in layout.RATE_INPUTS]
            if None not in inputs and all(
                lo <= x <= hi for x, (lo, hi) in zip(inputs, iqr_bounds)
            ):
                rate = min(max(inputs[0] / inputs[1], 0.0), 1.0) if inputs[1] else 0.0
                panel.append(
                    (district, month, *map(row.get, layout.PANEL_COUNTS), rate)
                )
    return panel
