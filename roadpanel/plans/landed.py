"""Parse the string columns of landed tables into typed reports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpanel.functions.cells import parse_count
from roadpanel.functions.dates import parse_year_month
from roadpanel.functions.names import quoted
from roadpanel.layout import HOLDER_MEASURES, HOLDER_TYPE, HOLDER_TYPES, PANEL_KEY
from roadpanel.operators.cell_types import PARSE_ERRORS_COL, parse_typed_columns
from roadpanel.operators.columns import drop_marker_columns, with_columns_computed_once
from roadpanel.operators.joins import join_lookup
from roadpanel.operators.periods import resolve_period_column, with_month_start
from roadpanel.operators.reshape import pivot_measures
from roadpanel.plans.quarantine import raw_record_struct
from roadpanel.runtime import stage

_METADATA_COLUMNS = ("received_at", "_record", "_reasons")


def code_columns(landed: DataFrame) -> list[str]:
    """Return the names of the class and type code columns."""
    return [name for name in landed.columns if name.endswith("code")]


def count_columns(landed: DataFrame) -> list[str]:
    """Return the names of the string columns, excluding month, code and marker columns."""
    excluded = {resolve_period_column(landed), *code_columns(landed)}
    columns = drop_marker_columns(landed).dtypes
    return [
        name
        for name, data_type in columns
        if data_type == "string" and name not in excluded
    ]


def has_code(name: str) -> Column:
    """Return whether a code cell is non-blank. The result is never null."""
    return F.coalesce(F.trim(name), F.lit("")) != ""


def parse_reports(
    landed: DataFrame,
    counts: Sequence[str] | None = None,
    codes: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the key, trimmed ``codes``, parsed ``counts`` and ``keep`` for valid months."""
    return with_month_start(landed).select(
        *PANEL_KEY,
        *(F.trim(name).alias(name) for name in codes),
        *(parse_count(name).alias(name) for name in counts or count_columns(landed)),
        *keep,
    )


@dataclass(frozen=True)
class LandedSource:
    """A landed table's typed ``reports`` and rejected rows (``refused``, in quarantine schema)."""

    reports: DataFrame
    refused: DataFrame


def land_source(
    name: str,
    landed: DataFrame,
    holder_types: Sequence[str] | None = HOLDER_TYPES,
    types: Mapping[str, str] | None = None,
) -> LandedSource:
    """Parse a table of strings once, rejecting rows without a district or a valid month.

    A table with a holder type is pivoted on ``holder_types``, or on all types present if ``None``.
    District-months with a duplicate holder type are rejected. Codes and counts are parsed as
    integers. If ``types`` is given instead, cells that fail to parse are rejected individually.
    """
    if HOLDER_TYPE not in landed.columns:
        return parse_source(name, landed, types)
    parsed = _parse(landed, types, HOLDER_MEASURES, F.trim(HOLDER_TYPE).alias("_type"))
    parsed = stage(parsed, plain=True)
    reports = _valid_rows(parsed)
    measures = reports.drop(
        *PANEL_KEY, *_METADATA_COLUMNS, "_type", HOLDER_TYPE
    ).columns
    pivoted = stage(pivot_measures(reports, PANEL_KEY, "_type", measures, holder_types))
    duplicates = join_lookup(
        reports, pivoted.filter("repeated").select(*PANEL_KEY), PANEL_KEY
    )
    duplicates = duplicates.withColumn("_reasons", F.array(F.lit("repeated_type")))
    rejected = _rejected_rows(parsed, name).union(_rejected_rows(duplicates, name))
    return LandedSource(pivoted.filter(~F.col("repeated")).drop("repeated"), rejected)


def parse_source(
    name: str, landed: DataFrame, types: Mapping[str, str] | None
) -> LandedSource:
    """Parse a table like :func:`land_source`, but without pivoting on holder type."""
    parsed = _parse(landed, types, [*code_columns(landed), *count_columns(landed)])
    parsed = stage(
        parsed.withColumn("_record", F.when(F.size("_reasons") > 0, F.col("_record")))
    )
    return LandedSource(
        _valid_rows(parsed).drop(*_METADATA_COLUMNS), _rejected_rows(parsed, name)
    )


def _parse(
    landed: DataFrame,
    types: Mapping[str, str] | None,
    counts: Sequence[str],
    *extra_columns: Column
) -> DataFrame:
    """Parse each row's key and values, adding the raw ``_record`` and rejection ``_reasons``."""
    district = F.col("district_id")
    is_bigint = ("district_id", "bigint") in landed.dtypes
    key_exprs = {
        "_district": district if is_bigint else parse_count(district.cast("string")),
        "_month": parse_year_month(quoted(resolve_period_column(landed))),
    }
    key_columns = F.col("_district").alias("district_id"), F.col("_month").alias(
        "month_start"
    )
    typed = parse_typed_columns(
        with_columns_computed_once(landed, **key_exprs),
        dict.fromkeys(counts, "bigint") if types is None else types,
        *key_columns,
        "received_at",
        raw_record_struct(landed).alias("_record"),
        *extra_columns,
    )
    cell_errors = F.transform(
        PARSE_ERRORS_COL, lambda column: F.concat(F.lit("bad_"), column)
    )
    reasons = (
        F.when(F.isnull("district_id"), F.array(F.lit("bad_district_id")))
        .when(F.isnull("month_start"), F.array(F.lit("bad_month")))
        .otherwise(F.array() if types is None else cell_errors)
    )
    return typed.withColumn("_reasons", reasons).drop(PARSE_ERRORS_COL)


def _valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.dropna(subset=PANEL_KEY)


def _rejected_rows(parsed: DataFrame, source: str) -> DataFrame:
    return parsed.select(
        F.lit(source).alias("source"),
        F.explode("_reasons").alias("reason"),
        "district_id",
        "received_at",
        F.to_json("_record").alias("record"),
    )
