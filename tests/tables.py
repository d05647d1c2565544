"""Helpers for writing small input tables. Omitted columns are null or take a default value."""

import datetime as dt
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from roadpanel import layout

DEFAULT_ARRIVAL_TIME = dt.datetime(2024, 1, 1, tzinfo=dt.UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
_MODEL_TYPES = {"int": pa.int32(), "string": pa.string(), "double": pa.float64()}


def _id_fields(*names):
    return [(name, pa.int64()) for name in names]


def _string_fields(*names):
    return [(name, pa.string()) for name in names]


def _landed_fields(*names):
    return [
        *_id_fields("district_id"),
        *_string_fields("yr_mth", *names),
        ("received_at", _TIMESTAMP_TYPE),
    ]


def _with_indicator_columns(count_columns):
    return [name for column in count_columns for name in (column, f"{column}_indi")]


SCHEMAS = {
    name: pa.schema(fields)
    for name, fields in {
        "casualty_counts": _landed_fields(
            *_with_indicator_columns(layout.CASUALTY_COUNTS)
        ),
        "accident_counts": _landed_fields(
            *_with_indicator_columns(layout.ACCIDENT_COUNTS)
        ),
        "offence_points": _landed_fields(*layout.OFFENCE_COUNTS),
        "licence_holders": _landed_fields(
            layout.HOLDER_TYPE, *layout.HOLDER_MEASURES, "exp_lic"
        ),
        "class_licences": _landed_fields(*layout.CLASS_CODES, *layout.CLASS_COUNTS),
        "probation_licences": _landed_fields(
            *layout.CLASS_CODES, "no_probat_new_issue", "no_probat_endorse"
        ),
        "vehicle_involvements": _landed_fields("vehicle_class_code", "no_vehicle"),
        "source_files": [
            *_id_fields("file_id", "district_id"),
            ("received_at", _TIMESTAMP_TYPE),
            *_string_fields("source_name", "content"),
        ],
        "observations": [
            *_id_fields(*layout.OBSERVATION_IDS),
            *(
                (name, _MODEL_TYPES[dtype])
                for name, dtype in layout.MODEL_TYPES.items()
            ),
            ("received_at", _TIMESTAMP_TYPE),
        ],
        "upload_lines": [
            *_id_fields("line_id", "upload_id"),
            ("received_at", _TIMESTAMP_TYPE),
            *_string_fields("line"),
        ],
        "score_log": [
            *_id_fields("score_id", "case_id", "authority_id"),
            *_string_fields("model", "segment"),
            ("obs_date", pa.date32()),
            ("actual", pa.float64()),
            ("prediction", pa.float64()),
            ("scored_at", _TIMESTAMP_TYPE),
        ],
    }.items()
}


def make_table(name: str, rows: list[dict]) -> pa.Table:
    """Build a table, defaulting to sequential row IDs and district, authority and upload ID 1."""
    defaults = {"district_id": 1, "authority_id": 1, "upload_id": 1}
    defaults |= {"received_at": DEFAULT_ARRIVAL_TIME, "scored_at": DEFAULT_ARRIVAL_TIME}
    id_columns = ("row_id", "file_id", "line_id", "score_id", "case_id")
    records = [
        dict.fromkeys(id_columns, i) | defaults | row
        for i, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, SCHEMAS[name])


def write_tables(data_dir: Path, **tables: list[dict] | pa.Table) -> str:
    """Write each table as a single Parquet file and return the data directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        table = rows if isinstance(rows, pa.Table) else make_table(name, rows)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def append_table_file(data_dir: Path, name: str, rows: list[dict] | pa.Table) -> str:
    """Append a Parquet file to a table's directory and return the data directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_table(name, rows)
    # Streaming queries ignore hidden files, so writing then renaming prevents partial reads.
    staging_path = table_dir / ".incoming"
    pq.write_table(table, staging_path)
    staging_path.rename(table_dir / f"{len(list(table_dir.iterdir())):03}.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_shuffled_copy(
    data_dir: str, name: str, output_dir: Path, n_files: int = 3
) -> str:
    """Copy a table's rows into several files in random order and return the new data directory."""
    for split in split_table_randomly(data_dir, name, n_files):
        append_table_file(output_dir, name, split)
    return str(output_dir)


def split_table_randomly(data_dir: str, name: str, n_splits: int) -> list[pa.Table]:
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    order = np.random.default_rng(len(name)).permutation(len(table))
    return [table.take(indices) for indices in np.array_split(order, n_splits)]
