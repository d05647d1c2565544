"""Parse, validate and load delivered CSV files, stored one per row in ``source_files``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpanel.functions.cells import null_tokens, parse_decimal, parse_integer
from roadpanel.functions.csv_text import csv_cells, csv_records
from roadpanel.functions.dates import is_year_month, parse_year_month
from roadpanel.layout import HOLDER_TYPE, RATE_INPUTS
from roadpanel.operators.columns import with_columns_computed_once
from roadpanel.operators.ordering import top_n_per_group
from roadpanel.operators.periods import PERIOD_TAG
from roadpanel.runtime import fresh_dir, stage
from roadpanel.sources.inputs import read_table
from roadpanel.sources.versions import publish

MARKER_TAG = "_INDI"
HOLDERS = "holders"
FILE_ID = ("file_id", "district_id", "source_name")

_TYPED_READERS = {
    "bigint": parse_integer,
    "double": parse_decimal,
    "string": null_tokens,
}


def read_source_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered files into one row per record and header column.

    Cells are unquoted but not trimmed. Missing cells and missing-value tokens become null.
    """
    files = parse_files(read_table(spark, data_dir, "source_files"))
    return explode_file_cells(files, ["file_id"])


def infer_source_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the role and narrowest data type of each column in each delivered file."""
    files = parse_files(read_table(spark, data_dir, "source_files"))
    return explode_file_columns(files, ["file_id", "period_no"]).select(
        "file_id",
        "column_no",
        "column_name",
        _column_role(F.col("column_no"), F.col("column_name")).alias("role"),
        _narrowest_type(F.col("values")).alias("data_type"),
        F.size("values").cast("bigint").alias("n_values"),
    )


def load_typed_sources(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load valid files as one row per non-null cell, using each column's inferred type.

    A single fractional value widens a file's column to ``double`` and a single non-numeric value
    widens it to ``string``, so no cell is lost. Records are deduplicated by month and values within
    each file. Rejected files are listed in ``quarantine``. Files are processed independently,
    without a shuffle.
    """
    output_dir = output_dir or fresh_dir(spark, "typed-sources")
    validated = stage(validate_files(read_table(spark, data_dir, "source_files")))
    publish(get_rejected_files(validated), f"{output_dir}/quarantine")

    def describe_column(name: Column, index: Column) -> Column:
        data_type = _narrowest_type(_non_null_cells(index)).alias("data_type")
        return F.struct(
            (index + 1).alias("column_no"), name.alias("column_name"), data_type
        )

    def parse_record(cells: Column, index: Column) -> Column:
        month = parse_year_month(cell_at(cells, "period_no")).alias("month_start")
        values = F.transform(
            "columns",
            lambda col: _typed_cell_struct(cell_at(cells, col.column_no), col),
        )
        return F.struct(
            F.struct(month, values.alias("cells")).alias("content"), index.alias("at")
        )

    def is_first_occurrence(record: Column, index: Column) -> Column:
        return ~record.content.eqNullSafe(F.get("in_order", index - 1).content)

    columns = F.transform("header", describe_column)
    columns = F.filter(
        columns, lambda col: _column_role(col.column_no, col.column_name) == "value"
    )
    files = with_columns_computed_once(
        validated.filter(F.col("verdict") == "ok"), columns=columns
    )
    files = with_columns_computed_once(
        files, in_order=F.sort_array(F.transform("records", parse_record))
    )
    records = files.select(
        *FILE_ID, F.inline(F.filter("in_order", is_first_occurrence))
    )
    cells = records.select(
        *FILE_ID, "at", "content.month_start", F.inline("content.cells")
    )
    value_columns = [f"{data_type}_value" for data_type in _TYPED_READERS]
    return cells.dropna("all", subset=value_columns).select(
        "file_id",
        (F.col("at") + 1).alias("record_no"),
        "column_no",
        "district_id",
        "source_name",
        "month_start",
        "column_name",
        *value_columns,
    )


def validate_source_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Check that each file has a month column, valid months and unique holder types per month.

    Rejected files are listed in ``quarantine`` with their header and invalid month values.
    """
    output_dir = output_dir or fresh_dir(spark, "file-verdicts")
    validated = stage(
        validate_files(read_table(spark, data_dir, "source_files")).drop("records")
    )
    publish(get_rejected_files(validated), f"{output_dir}/quarantine")
    return validated.select(
        *FILE_ID,
        "period_column",
        "n_records",
        "bad_months",
        "repeated_types",
        "verdict",
    )


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each district's latest files populate both accident rate inputs.

    ``available`` lists the populated value columns, and ``missing`` lists the inputs with no data.
    """
    files = parse_files(get_latest_files(read_table(spark, data_dir, "source_files")))

    def is_available(name: Column, index: Column) -> Column:
        has_values = F.exists(
            "records", lambda cells: null_tokens(F.get(cells, index)).isNotNull()
        )
        return ~name.contains(PERIOD_TAG) & ~name.contains(MARKER_TAG) & has_values

    exploded_name = F.explode_outer(F.filter("header", is_available))
    names = files.select("district_id", exploded_name.alias("name"))
    available = F.array_sort(F.collect_set("name"))
    missing = F.array_except(
        F.lit(sorted(name.upper() for name in RATE_INPUTS)), available
    )
    return names.groupBy("district_id").agg(
        (F.size(missing) == 0).alias("ready"),
        F.concat_ws(",", missing).alias("missing"),
        F.concat_ws(",", available).alias("available"),
    )


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest file for each district and source."""
    newest_first = [F.desc("received_at"), F.desc("file_id")]
    return top_n_per_group(files, ["district_id", "source_name"], newest_first, 1).drop(
        "place"
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Replace ``content`` with its ``header`` and ``records``, as arrays of cells.

    ``period_no`` is the 1-based position of the month column, or null if there is none.
    """
    rows = F.transform(csv_records(F.coalesce("content", F.lit(""))), csv_cells)
    header = F.get("_rows", 0)
    is_period = F.transform(header, lambda name: name.contains(PERIOD_TAG))
    return with_columns_computed_once(
        with_columns_computed_once(files, _rows=rows),
        header=header,
        records=F.slice("_rows", 2, F.size("_rows")),
        period_no=F.nullifzero(F.array_position(is_period, True)).cast("int"),
    ).drop("content", "_rows")


def validate_files(files: DataFrame) -> DataFrame:
    """Parse files and add each file's ``verdict`` and validation details, without a shuffle."""
    parsed = with_columns_computed_once(
        parse_files(files), _type_no=column_number(HOLDER_TYPE.upper())
    )
    has_period = F.isnotnull("period_no")

    def build_record_key(cells: Column) -> Column:
        month = cell_at(cells, "period_no")
        holder_type = cell_at(cells, "_type_no")
        # Valid months have six digits, so no separator is needed. A null type is treated as empty.
        return F.when(
            is_year_month(month), F.concat_ws("", F.trim(month), F.trim(holder_type))
        )

    months = F.transform("records", lambda cells: cell_at(cells, "period_no"))
    keys = F.sort_array(F.array_compact(F.transform("records", build_record_key)))
    checked = with_columns_computed_once(
        parsed,
        _bad=F.when(has_period, F.filter(months, lambda month: ~is_year_month(month))),
        _keys=F.when(F.col("source_name") == HOLDERS, keys).otherwise(F.array()),
    )
    duplicate_keys = F.array_distinct(
        F.filter("_keys", lambda key, i: key == F.get("_keys", i + 1))
    )
    verdict = (
        F.when(~has_period, "no_period_column")
        .when(F.col("bad_months") > 0, "bad_month")
        .when(F.col("repeated_types") > 0, "repeated_type")
        .otherwise("ok")
    )
    diagnostics = {
        "period_column": cell_at("header", "period_no"),
        "n_records": F.array_size("records").cast("bigint"),
        "bad_months": F.array_size("_bad").cast("bigint"),
        "bad_month_values": F.array_distinct("_bad"),
        "repeated_types": F.when(has_period, F.array_size(duplicate_keys)).cast(
            "bigint"
        ),
    }
    validated = checked.withColumns(diagnostics).withColumn("verdict", verdict)
    return validated.drop("_type_no", "_bad", "_keys")


def get_rejected_files(validated: DataFrame) -> DataFrame:
    """Return the files that failed validation, with error details for the sender."""
    return validated.filter(F.col("verdict") != "ok").select(
        *FILE_ID,
        "received_at",
        F.col("verdict").alias("reason"),
        "header",
        "bad_month_values",
    )


def explode_file_cells(
    parsed: DataFrame, keep: Sequence[str], *more: Column
) -> DataFrame:
    """Explode parsed files into one row per record and header column.

    Adds ``record_no``, ``column_no``, ``column_name`` and ``value``. Expressions in ``more`` may
    reference these columns, ``header`` and the record's ``_cells``.
    """
    records = parsed.select(
        *keep, "header", F.posexplode("records").alias("_record", "_cells")
    )
    cells = records.select("*", F.posexplode("header").alias("_column", "column_name"))
    cell_columns = {
        "record_no": F.col("_record") + 1,
        "column_no": F.col("_column") + 1,
        "column_name": F.col("column_name"),
        "value": null_tokens(F.get("_cells", "_column")),
    }
    return cells.withColumns(cell_columns).select(*keep, *cell_columns, *more)


def explode_file_columns(parsed: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per header column with its ``column_no``, name and non-null ``values``."""

    def describe_column(name: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("column_no"),
            name.alias("column_name"),
            _non_null_cells(index).alias("values"),
        )

    return parsed.select(*keep, F.inline(F.transform("header", describe_column)))


def column_number(header: str) -> Column:
    """Return the 1-based position of a file's first column named exactly ``header``, or null."""
    return F.nullifzero(F.array_position("header", header)).cast("int")


def cell_at(cells: Column | str, number: Column | str) -> Column:
    """Return the cell at a 1-based position, or null if the record is too short."""
    return F.try_element_at(cells, number)


def _non_null_cells(index: Column) -> Column:
    return F.array_compact(
        F.transform("records", lambda cells: null_tokens(F.get(cells, index)))
    )


def _column_role(column_no: Column, name: Column) -> Column:
    return (
        F.when(column_no == F.col("period_no"), "period")
        .when(name.contains(MARKER_TAG), "marker")
        .otherwise("value")
    )


def _narrowest_type(values: Column) -> Column:
    return (
        F.when(F.size(values) == 0, "empty")
        .when(F.forall(values, lambda cell: parse_integer(cell).isNotNull()), "bigint")
        .when(F.forall(values, lambda cell: parse_decimal(cell).isNotNull()), "double")
        .otherwise("string")
    )


def _typed_cell_struct(cell: Column, column: Column) -> Column:
    """Build a struct of a cell's column metadata and its value in the matching typed field."""
    values = (
        F.when(column.data_type == data_type, parse(cell)).alias(f"{data_type}_value")
        for data_type, parse in _TYPED_READERS.items()
    )
    return F.struct(column.column_no, column.column_name, *values)
