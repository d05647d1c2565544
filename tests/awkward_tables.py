"""Small input tables full of edge cases. All values, including malformed ones, are synthetic."""

import csv
import datetime as dt
import io
import math
from pathlib import Path
from random import Random

from roadpanel import layout
from roadpanel.functions.cells import MISSING_TOKENS
from roadpanel.functions.csv_text import BYTE_ORDER_MARK
from tests.tables import SCHEMAS, write_tables

MONTHS = [
    f"{year}{month:02}" for year in (2019, 2024, 2025) for month in (1, 2, 3, 6, 12)
]
INVALID_MONTHS = [
    None,
    "",
    "201913",
    "201900",
    "20194",
    "2019-06",
    "２０１９０６",
    "201906\n",
    "\t201906",
]
EDGE_CASE_CELLS = [None, *MISSING_TOKENS]
EDGE_CASE_CELLS += ["12.5", "12.00", "+7", "<5", "４２", "9" * 22, "1e3", "7\n", "\t7"]
EDGE_CASE_CELLS += [
    "-",
    ".0",
    "1 2",
    "0",
    "-0",
    "-15",
    "007",
    ", 8",
    "1,2,3",
    'say "no",\r\ntwice',
    "na",
]
CODES = ["1", "2", "3", "4", " 2 ", "01", "1.0", "99", "X", "", " ", None]
INVALID_DATES = [
    None,
    "",
    "2019/2/30",
    "14/3/2018",
    "202207",
    "2019-3-1",
    " 2019/3/1",
    "2019/3/1\n",
]
ARRIVAL_TIMES = [
    dt.datetime(*date_parts, tzinfo=dt.UTC)
    for date_parts in [
        (2019, 7, 1),
        (2019, 12, 31, 23),
        (2020, 1, 1),
        (2024, 12, 31, 23),
        (2025, 1, 1),
    ]
]
FILE_SOURCES = dict(
    zip(("casualties", "accidents", "offences", "holders"), layout.MONTHLY_SOURCES)
)


def write_input_tables(folder: Path, empty: bool = False, seed: int = 7) -> str:
    """Write every input table and return the data folder."""
    rng = Random(seed)
    tables = {name: _generate_landed_rows(rng, name) for name in layout.LANDED_SOURCES}
    tables["source_files"] = _generate_source_files(rng)
    tables["observations"] = _generate_observations(rng)
    tables["upload_lines"] = _generate_upload_lines(rng)
    tables["score_log"] = _generate_score_log(rng)
    return write_tables(
        folder, **{name: [] if empty else rows for name, rows in tables.items()}
    )


def _maybe_inject_edge_case(rng, value, edge_cases, probability=0.2):
    return rng.choice(edge_cases) if rng.random() < probability else value


def _skewed_id(rng, max_id):
    return 1 if rng.random() < 1 / 3 else rng.randint(2, max_id)


def _random_count_cell(rng):
    count = _maybe_inject_edge_case(rng, rng.randint(900, 1100), [0, 3, 11_000], 0.1)
    return _maybe_inject_edge_case(
        rng,
        rng.choice(["{}", "{:,}", "{}.0", " {:,}.0 "]).format(count),
        EDGE_CASE_CELLS,
    )


def _random_landed_cell(rng, column):
    if column == "yr_mth":
        return _maybe_inject_edge_case(
            rng,
            rng.choice(["{}", " {} "]).format(rng.choice(MONTHS)),
            INVALID_MONTHS,
            0.1,
        )
    if column.endswith("code"):
        return _maybe_inject_edge_case(rng, rng.choice("1234"), CODES, 0.3)
    return (
        rng.choice(["#", "", None])
        if column.endswith("_indi")
        else _random_count_cell(rng)
    )


def _generate_landed_rows(rng, table):
    columns = SCHEMAS[table].names[1:-1]
    rows = [
        {column: _random_landed_cell(rng, column) for column in columns}
        | {"district_id": _skewed_id(rng, 9), "received_at": rng.choice(ARRIVAL_TIMES)}
        for _ in range(150)
    ]
    for row in rows:
        if row["district_id"] == 4:
            row[columns[-1].removesuffix("_indi")] = "NA"
    redelivered_rows = [
        row | {"received_at": rng.choice(ARRIVAL_TIMES)} for row in rng.sample(rows, 20)
    ]
    return rows + redelivered_rows + [rows[0]] * 80


def _generate_source_files(rng):
    files = [
        {
            "district_id": district,
            "source_name": source,
            "content": _generate_csv_text(rng, table),
        }
        for district in range(1, 41)
        for source, table in FILE_SOURCES.items()
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 3]))
    ]
    for district, text in enumerate(
        [None, "", BYTE_ORDER_MARK, "\r\n\n", "YR_MTH", " \n,\n"], 41
    ):
        files.append(
            {"district_id": district, "source_name": "holders", "content": text}
        )
    files.append(
        {
            "district_id": 1,
            "source_name": "weather",
            "content": "YR_MTH,RAIN\n201901,1.5",
        }
    )
    return [file | {"received_at": rng.choice(ARRIVAL_TIMES)} for file in files]


def _generate_csv_text(rng, table):
    columns = [column for column in SCHEMAS[table].names[1:-1] if rng.random() > 0.02]
    columns += _maybe_inject_edge_case(
        rng, [], [["remark"], ["published_yr_mth"], [columns[-1]], ["", "é, x"]]
    )
    rng.shuffle(columns)
    holder_types = (
        ["1", " 2", "3", "4", "X", ""] if table == "licence_holders" else [None]
    )
    keys = [(month, code) for month in rng.sample(MONTHS, 12) for code in holder_types]
    keys += _maybe_inject_edge_case(
        rng, [], [keys[:1], keys[:2] * 2, [(rng.choice(INVALID_MONTHS), "1")]], 0.15
    )

    records = [[column.upper() for column in columns]]
    for month, code in keys:
        key_values = {"yr_mth": month, layout.HOLDER_TYPE: code}
        cells = [
            key_values[c] if c in key_values else _random_landed_cell(rng, c)
            for c in columns
        ]
        records += _maybe_inject_edge_case(
            rng, [cells], [[cells[:-1]], [[*cells, "more"]], [[], cells]], 0.03
        )

    buffer = io.StringIO()
    line_end = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(records)
    body = buffer.getvalue().removesuffix(rng.choice(["", line_end]))
    return rng.choice([BYTE_ORDER_MARK, "", BYTE_ORDER_MARK + line_end]) + body


def _rate(rng):
    return _maybe_inject_edge_case(
        rng, rng.random(), [None, math.nan, math.inf, -math.inf, 0.0, 0.25], 0.15
    )


def _day(rng):
    start = dt.date(rng.choice([2022, 2023, 2024, 2025]), 1, 1)
    return start + dt.timedelta(
        rng.choice([0, 0, 0, 29, 30, 31, 59, 364, rng.randrange(365)])
    )


def _generate_observations(rng):
    rows = []
    for row_id in rng.sample(range(-(10**15), 10**15), 1_200):
        district, day = _skewed_id(rng, 60), _day(rng)
        date_str = rng.choice(
            [f"{day.year}/{day.month}/{day.day}", f"{day:%Y/%m/%d}", str(day)]
        )
        row = {
            name: _maybe_inject_edge_case(
                rng, rng.randint(0, 40), [None, None, -3, 400], 0.04
            )
            for name in layout.MODEL_COLUMNS
        }
        row |= {
            "row_id": row_id,
            "district_id": district,
            "authority_id": district // 2,
        }
        row |= {
            "date_str": _maybe_inject_edge_case(rng, date_str, INVALID_DATES, 0.08),
            layout.RATE: _rate(rng),
        }
        row["no_issue_since_1984"] = 2_147_483_647 - rng.randint(0, 1_000)
        row["no_valid_lic_type4"] = _maybe_inject_edge_case(rng, 5, [None])
        row["no_exp_learner"] = rng.randint(1, 9) if day.year == 2025 else None
        row["no_exp_over_3yr"] = 7 if day.year == 2025 else rng.randint(0, 900)
        row["code"] = (
            77 if day.year == 2025 and district > 50 else rng.choice([2, 10, 3, None])
        )
        if district in (6, 7):
            row |= {layout.RATE: 0.3, "pds": 4}
        rows.append(row)
    singleton_row = rows[0] | {
        "row_id": 0,
        "district_id": 999,
        "authority_id": 999,
        layout.RATE: 0.5,
    }
    return [
        *rows,
        singleton_row,
        *(rows[1] | {"row_id": row_id} for row_id in range(1, 200)),
    ]


def _generate_upload_lines(rng):
    edge_case_fields = [
        "",
        "5.0",
        "-3",
        "007",
        "2147483647",
        "2147483648",
        "NA",
        " 1",
        "1.5",
        '"1,207"',
    ]
    edge_case_rates = [
        "",
        "1e-3",
        "2E+2",
        "-0.5",
        "3",
        "1e999",
        "nan",
        "Infinity",
        "0x1p3",
        "1d",
        "0.5 ",
    ]
    edge_case_dates = [
        "",
        " pad ",
        '"quoted"',
        "back\\slash",
        "50%0A",
        "two\nlines",
        "tab\there",
        "#",
    ]
    header = ",".join(layout.MODEL_COLUMNS).upper()
    rows = []
    for line_id in range(300):
        fields = [
            _maybe_inject_edge_case(
                rng, str(rng.randint(0, 99)), edge_case_fields, 0.02
            )
            for _ in range(35)
        ]
        fields[4] = _maybe_inject_edge_case(rng, "2019/3/1", edge_case_dates, 0.4)
        fields[34] = _maybe_inject_edge_case(
            rng, str(rng.random()), edge_case_rates, 0.3
        )
        line = ",".join(fields)
        edge_case_lines = [
            None,
            "",
            header,
            BYTE_ORDER_MARK + header,
            BYTE_ORDER_MARK + line,
            line + ",",
        ]
        upload_id = _skewed_id(rng, 10)
        rows.append(
            {
                "line_id": line_id,
                "upload_id": upload_id,
                "line": _maybe_inject_edge_case(rng, line, edge_case_lines, 0.15),
            }
            | {"received_at": ARRIVAL_TIMES[upload_id % len(ARRIVAL_TIMES)]}
        )
    return rows + rng.choices(rows, k=60) + [rows[0]] * 100


def _generate_score_log(rng):
    rows = [
        {
            "case_id": _skewed_id(rng, 150),
            "authority_id": _skewed_id(rng, 12),
            "model": _maybe_inject_edge_case(
                rng, rng.choice(["rf", "gbt"]), ["linear", "RF", "gbt ", None]
            ),
            "segment": _maybe_inject_edge_case(
                rng, "holdout", ["future", "future", "trial", None], 0.3
            ),
            "obs_date": _maybe_inject_edge_case(rng, _day(rng), [None], 0.05),
            "actual": _rate(rng),
            "prediction": _rate(rng),
            "scored_at": rng.choice(ARRIVAL_TIMES),
        }
        for _ in range(1_200)
    ]
    zero_variance_row = rows[0] | {
        "model": "flat",
        "segment": "holdout",
        "actual": 0.1,
        "prediction": 0.1,
    }
    return rows + [zero_variance_row] * 7
