"""Load uploaded text lines into typed warehouse tables."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadpanel.functions.csv_text import BYTE_ORDER_MARK
from roadpanel.functions.dates import utc_year
from roadpanel.functions.numeric import finite
from roadpanel.layout import MODEL_COLUMNS, MODEL_TYPES, RATE
from roadpanel.operators.columns import with_columns_computed_once
from roadpanel.operators.reshape import column_name_at, union_all
from roadpanel.plans.quarantine import raise_if_rejected
from roadpanel.runtime import run_concurrently, fresh_dir, stage
from roadpanel.sources import catalog
from roadpanel.sources.inputs import read_table, split_by_arrival
from roadpanel.sources.landing import land_lines
from roadpanel.sources.stored import AppendTable
from roadpanel.sources.versions import publish

_ORIGIN = "line_id bigint, upload_id bigint, received_at timestamp"
_COLUMNS = ", ".join(f"{name} {data_type}" for name, data_type in MODEL_TYPES.items())

# Uploads are machine-generated, so unlike landed cells their numbers have no commas or spaces.
_INTEGER = r"\A-?[0-9]+(?:\.0)?\z"
_DECIMAL = r"\A[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?\z"
_HEADER = rf'(?i)\A{BYTE_ORDER_MARK}?"?{MODEL_COLUMNS[0]}"?,'


def load_text_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    table: str | None = None,
    cutoff: dt.date = dt.date(2020, 1, 1),
    strict: bool = False,
) -> DataFrame:
    """Append uploaded lines to a typed catalog table, loading those before ``cutoff`` first.

    Loads are idempotent across redeliveries and reruns. Rejected lines go to ``quarantine``; with
    ``strict``, any rejected line other than a header fails its batch instead.
    """
    warehouse = Warehouse(spark, output_dir or fresh_dir(spark, "warehouse"), table)
    for batch_df in split_by_arrival(
        read_table(spark, data_dir, "upload_lines"), cutoff
    ):
        warehouse.load(batch_df, strict)
    return warehouse.rows().select("line_id", *MODEL_COLUMNS)


def warehouse_load_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Load all uploads into a 35-column text table and summarise casualties and severity from it.

    Lines are first written to the ``landing`` directory; rejected lines go to ``quarantine``.
    A rerun overwrites the table.
    """
    output_dir = output_dir or fresh_dir(spark, "text-warehouse")
    path = f"{output_dir}/model_input"
    table = table or catalog.table_name_for("model_input", path)
    uploads_df = read_table(spark, data_dir, "upload_lines").select(
        "line_id", "upload_id", "line"
    )
    parsed_df = stage(
        parse_lines(land_lines(uploads_df.distinct(), f"{output_dir}/landing"))
    )

    catalog.create_text_table(spark, table, StructType.fromDDL(_COLUMNS), path)
    rejected_df = _rejected_rows(parsed_df).select(
        "line_id", "upload_id", "reason", "line"
    )
    run_concurrently(
        spark,
        lambda: catalog.overwrite_text_table(_valid_rows(parsed_df), table, path),
        lambda: publish(rejected_df, f"{output_dir}/quarantine"),
    )
    return spark.table(table).agg(*casualty_summary_aggregates())


def casualty_summary_aggregates() -> list[Column]:
    """Return aggregates for the row count and the seven standard casualty and severity metrics."""
    return [
        F.count("*").alias("n_rows"),
        F.avg("pds").alias("avg_pds"),
        F.sum("psg").alias("total_psg"),
        F.max("dri").alias("max_dri"),
        F.min("t_tfc_acc").alias("min_t_tfc_acc"),
        F.avg("soa_fatal").alias("avg_soa_fatal"),
        F.sum("soa_serious").alias("total_soa_serious"),
        F.sum("soa_slight").alias("total_soa_slight"),
    ]


class Warehouse:
    """A catalog table of loaded lines and its quarantine table, both deduplicated by ``line_id``.

    A redelivered line keeps its original arrival time, so each batch is deduplicated only against
    stored lines from the same time range.
    """

    def __init__(self, spark: SparkSession, folder: str, table: str | None = None):
        def make_append_table(
            path: str, columns_ddl: str, name: str | None = None
        ) -> AppendTable:
            schema = StructType.fromDDL(f"{_ORIGIN}, {columns_ddl}")
            return AppendTable(
                spark, path, schema, ["line_id"], "received_at", utc_year, name
            )

        self._spark = spark
        self._loaded = make_append_table(f"{folder}/lines", _COLUMNS, table)
        self._quarantine = make_append_table(
            f"{folder}/quarantine", "reason string, line string"
        )

    def load(self, lines: DataFrame, strict: bool = False) -> None:
        """Load one batch. In strict mode, fail before writing if a non-header line is rejected."""
        parsed_df = stage(parse_lines(lines.distinct()))
        rejected_df = _rejected_rows(parsed_df).select(*self._quarantine.schema.names)
        if strict:
            raise_if_rejected(rejected_df.filter(F.col("reason") != "header"))
        run_concurrently(
            self._spark,
            lambda: self._loaded.append_new(_valid_rows(parsed_df)),
            lambda: self._quarantine.append_new(rejected_df),
        )

    def rows(self) -> DataFrame:
        """Read the loaded lines through the catalog."""
        self._loaded.register()
        return self._spark.table(self._loaded.name).select(*self._loaded.schema.names)

    def refused(self) -> DataFrame:
        """Return the rejected lines with their upload ID and ``reason``."""
        return self._quarantine.read()

    def near(self, lines: DataFrame) -> DataFrame:
        """Return the loaded and rejected lines in the arrival time range of ``lines``."""
        return union_all(
            table.near(lines) for table in (self._loaded, self._quarantine)
        )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into 35 typed columns, with a rejection ``reason`` if it is invalid.

    Lines are split on every comma and empty fields become null. Only rejected rows keep the raw text.
    """
    date_index = MODEL_COLUMNS.index("date_str")
    rate_index = MODEL_COLUMNS.index(RATE)
    rate_text = F.get("_fields", rate_index)

    def parse_int(field: Column) -> Column:
        return F.when(
            field.rlike(_INTEGER), F.substring_index(field, ".", 1).try_cast("int")
        )

    def is_valid_field(field: Column, i: Column) -> Column:
        number = F.when(i == rate_index, F.col("_rate")).otherwise(F.get("_ints", i))
        return number.isNotNull() | (field == "") | (i == date_index)

    first_invalid_index = (
        F.array_position(F.transform("_fields", is_valid_field), False) - 1
    )
    reason = (
        F.when(F.isnull("line"), "null_line")
        .when(F.col("line").rlike(_HEADER), "header")
        .when(F.size("_fields") != len(MODEL_COLUMNS), "field_count")
        .otherwise(
            F.concat(F.lit("bad_"), column_name_at(MODEL_COLUMNS, first_invalid_index))
        )
    )
    typed_df = with_columns_computed_once(
        with_columns_computed_once(lines, _fields=F.split("line", ",")),
        _ints=F.transform("_fields", parse_int),
        _date=F.nullif(F.get("_fields", date_index), F.lit("")),
        _rate=finite(F.when(rate_text.rlike(_DECIMAL), rate_text.cast("double"))),
    )
    column_exprs = {name: f"get(_ints, {i})" for i, name in enumerate(MODEL_COLUMNS)}
    column_exprs |= {"date_str": "_date", RATE: "_rate"}
    return with_columns_computed_once(typed_df, reason=reason).selectExpr(
        *lines.drop("line").columns,
        *(f"{expr} AS {name}" for name, expr in column_exprs.items()),
        "reason",
        "IF(reason IS NULL, NULL, line) AS line",
    )


def _valid_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.isnull("reason"))


def _rejected_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.isnotnull("reason"))
