"""Ingestion from CSV files as an alternative to the input tables.

A source is a file, or a directory of files with the same header. Column names are case-insensitive.
A source without a ``DISTRICT_ID`` column is treated as a single region, district 0.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpanel.functions.numeric import UNIT_INTERVAL
from roadpanel.layout import CLASS_CODES, MODEL_TYPES, RATE, RATE_INPUTS
from roadpanel.operators.cell_types import (
    PARSE_ERRORS_COL,
    infer_types,
    parse_typed_columns,
)
from roadpanel.operators.columns import require_columns, normalize_column_names
from roadpanel.operators.ordering import with_global_row_number
from roadpanel.operators.outliers import FENCE_MULTIPLIER
from roadpanel.plans.landed import (
    LandedSource,
    code_columns,
    count_columns,
    land_source,
    parse_source,
)
from roadpanel.plans.panels import merge_landed, write_panel
from roadpanel.plans.quarantine import raw_record_struct, write_quarantine
from roadpanel.plans.rates import compute_inlier_rates
from roadpanel.runtime import run_concurrently, fresh_dir, stage, stage_all
from roadpanel.sources.csv_files import read_cells
from roadpanel.sources.versions import publish

# Accepted names for the date column, in order of preference.
DATE_HEADERS = ("date_str", "date", "obs_date", "month_start")

# Bits reserved for row numbers in an import's ID block. A content checksum selects the block.
_ID_BLOCK_BITS = 40


def rate_panel_from_csv(
    spark: SparkSession,
    paths: Mapping[str, str],
    *,
    output_dir: str | None = None,
    table: str | None = None,
    fence_multiplier: float = FENCE_MULTIPLIER,
    rate_bounds: tuple[float, float] = UNIT_INTERVAL,
    strict: bool = True,
) -> DataFrame:
    """Build and write the rate panel from any number of named monthly CSV sources.

    Code and text columns remain strings, and columns with fractional values become ``double``.
    Sources with a holder type are pivoted on every type present. Rows with an invalid district or
    month, and text in a mostly numeric column, are written to ``quarantine``, or fail the job if
    ``strict``. Returns the panel as written to ``panel``, which backs the catalog table ``table``.
    """
    output_dir = output_dir or fresh_dir(spark, "csv-panel")
    landed_tables = stage_all(
        {name: _read_as_landed_table(spark, path) for name, path in paths.items()}
    )
    merged = merge_landed(landed_tables, output_dir, strict, _build_panel_source)
    rates = compute_inlier_rates(
        merged, fence_multiplier=fence_multiplier, bounds=rate_bounds
    )
    return write_panel(rates, output_dir, table)


def typed_sources_from_csv(
    spark: SparkSession, paths: Mapping[str, str], output_dir: str
) -> dict[str, DataFrame]:
    """Load each named monthly CSV source as a typed, deduplicated table without marker columns.

    Each column is cast losslessly to the narrowest type that fits all its values. Rows with an
    invalid district or month are written to ``quarantine``.
    """

    def load_source(name: str, path: str) -> LandedSource:
        cells = stage(_read_as_landed_table(spark, path))
        values_df = cells.drop("district_id")
        value_cols = {*code_columns(values_df), *count_columns(values_df)}
        ordered_cols = [column for column in cells.columns if column in value_cols]
        return parse_source(
            name, cells, infer_types(cells, ordered_cols, numeric_share=1)
        )

    sources = run_concurrently(
        spark, *(partial(load_source, *item) for item in paths.items())
    )
    write_quarantine((source.refused for source in sources), output_dir)
    return {
        name: source.reports.distinct()
        for name, source in zip(paths, sources, strict=True)
    }


def observations_from_csv(
    spark: SparkSession,
    path: str,
    *,
    output_dir: str | None = None,
    first_row_id: int | None = None,
) -> DataFrame:
    """Read model input from CSV and conform it to the ``observations`` schema.

    The files must have a header, a date and the rate. Other missing model columns are filled with
    nulls, and ``authority_id`` defaults to ``district_id``. Unparseable cells are written to
    ``refused_cells``.

    Row IDs are deterministic because rows are numbered in sorted order. IDs start at
    ``first_row_id``, which defaults to an offset derived from a content checksum, making
    collisions between different imports very unlikely.
    """
    report_path = f"{output_dir or fresh_dir(spark, 'csv-observations')}/refused_cells"
    df = import_rate_table(spark, path, report_path, MODEL_TYPES)
    missing_cols = {
        name: dtype for name, dtype in MODEL_TYPES.items() if name not in df.columns
    }
    df = df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in missing_cols.items()}
    )
    columns = ["authority_id", "district_id", *MODEL_TYPES]
    if first_row_id is None:
        (checksum,) = df.agg(F.sum(F.xxhash64(*columns).cast("decimal(38)"))).first()
        first_row_id = int(checksum or 0) % 2 ** (63 - _ID_BLOCK_BITS) << _ID_BLOCK_BITS
    # Duplicate rows have interchangeable IDs. Break ties by partition ID to avoid skew in the sort.
    numbered_df = with_global_row_number(
        df.withColumn("_copy", F.spark_partition_id()), [*columns, "_copy"]
    )
    row_id = (F.col("row_no") + first_row_id).alias("row_id")
    return numbered_df.select(row_id, *columns, "received_at")


def import_rate_table(
    spark: SparkSession,
    path: str,
    report_path: str,
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse a CSV with a date and rate into IDs, ``date_str``, typed values and ``received_at``.

    Reads the columns in ``types`` that exist in the files, or all columns with inferred types if
    ``types`` is omitted. Unparseable cells become null, and rows with missing IDs are dropped. Both
    are reported at ``report_path`` with the failing ``column_name`` and the raw ``record``.
    """
    cells = _read_as_landed_table(spark, path)
    date_col = next(
        (name for name in DATE_HEADERS if name in cells.columns), DATE_HEADERS[0]
    )
    cells = require_columns(cells, [date_col, RATE]).withColumnRenamed(
        date_col, "date_str"
    )
    cells = cells.drop(*DATE_HEADERS[1:])
    raw_record = raw_record_struct(cells).alias("_record")
    id_cols = [
        name for name in ("authority_id", "district_id") if name in cells.columns
    ]
    if types is None:
        types = infer_types(cells, cells.drop(*id_cols, "received_at").columns)
        types |= dict.fromkeys([*CLASS_CODES, "date_str"], "string") | {RATE: "double"}
    types = dict.fromkeys(id_cols, "bigint") | {
        name: dtype for name, dtype in types.items() if name in cells.columns
    }

    null_id_cols = F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in id_cols))
    )
    typed_df = parse_typed_columns(cells, types, "received_at", raw_record)
    typed_df = typed_df.withColumn(
        PARSE_ERRORS_COL, F.array_union(null_id_cols, PARSE_ERRORS_COL)
    )
    typed_df = stage(
        typed_df.withColumn(
            "_record", F.when(F.size(PARSE_ERRORS_COL) > 0, F.to_json("_record"))
        )
    )
    rejected_df = typed_df.select(F.explode(PARSE_ERRORS_COL), "_record").toDF(
        "column_name", "record"
    )
    publish(rejected_df, report_path)
    valid_df = typed_df.dropna(subset=id_cols).drop(PARSE_ERRORS_COL, "_record")
    return valid_df.withColumn("authority_id", F.col(id_cols[0]))


def _read_as_landed_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV source as a landed table: string columns, ``district_id`` and ``received_at``."""
    cells = normalize_column_names(read_cells(spark, path))
    if "district_id" not in cells.columns:
        cells = cells.withColumn("district_id", F.lit("0"))
    return cells.withColumn("received_at", F.current_timestamp())


def _build_panel_source(name: str, cells: DataFrame) -> LandedSource:
    code_cols = code_columns(cells)
    types = infer_types(cells, count_columns(cells.drop("district_id")))
    types |= {
        column: "double" for column in RATE_INPUTS if types.get(column) == "string"
    }
    trimmed_df = cells.withColumns({column: F.trim(column) for column in code_cols})
    return land_source(
        name, trimmed_df, None, dict.fromkeys(code_cols, "string") | types
    )
