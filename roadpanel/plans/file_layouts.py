"""Column layouts for each source, either agreed with the senders or inferred from the files."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from roadpanel.functions.cells import null_tokens, parse_number
from roadpanel.functions.dates import parse_year_month
from roadpanel.functions.names import sanitize_column_names
from roadpanel.layout import (
    ACCIDENT_COUNTS,
    CASUALTY_COUNTS,
    HOLDER_MEASURES,
    HOLDER_TYPE,
    HOLDER_TYPES,
    OFFENCE_COUNTS,
    PANEL_KEY,
    RATE_INPUTS,
)
from roadpanel.operators.cell_types import (
    CELL_PARSERS,
    infer_column_type,
    type_inference_aggregates,
)
from roadpanel.operators.columns import MissingColumnsError, with_columns_computed_once
from roadpanel.operators.periods import PERIOD_TAG
from roadpanel.operators.reshape import pivot_measures
from roadpanel.plans.deliveries import (
    FILE_ID,
    HOLDERS,
    MARKER_TAG,
    cell_at,
    column_number,
    explode_file_cells,
)


@dataclass(frozen=True)
class Measure:
    """A measure column's source header, panel column name and data type."""

    header: str
    name: str
    data_type: str = "bigint"


@dataclass(frozen=True)
class SourceLayout:
    """A source's measures and, for long-format sources, the pivot column and pivot values."""

    measures: list[Measure]
    code_header: str | None = None
    codes: Sequence[str] = ()

    def read(self, parsed: DataFrame) -> DataFrame:
        """Read typed monthly rows from parsed files that have passed validation."""
        headers = [measure.header for measure in self.measures]
        headers += [self.code_header] if self.code_header else []
        with_positions = with_columns_computed_once(
            parsed, places=F.array(*map(column_number, headers))
        )
        records = with_positions.select(
            "district_id", "period_no", "places", F.explode("records").alias("cells")
        )
        cells = [cell_at("cells", F.get("places", i)) for i in range(len(headers))]
        values = [
            CELL_PARSERS[measure.data_type](cell).alias(measure.name)
            for measure, cell in zip(self.measures, cells)
        ]
        key = "district_id", parse_year_month(cell_at("cells", "period_no")).alias(
            "month_start"
        )
        if self.code_header is None:
            return records.select(*key, *values)
        long_df = records.select(*key, F.trim(cells[-1]).alias("_code"), *values)
        names = [measure.name for measure in self.measures]
        return pivot_measures(long_df, PANEL_KEY, "_code", names, self.codes).drop(
            "repeated"
        )

    def refused_cells(self, parsed: DataFrame) -> DataFrame:
        """Return the measure cells that :meth:`read` drops, with their position and ``reason``."""
        name = F.col("column_name")
        numeric_headers = [
            measure.header for measure in self.measures if measure.data_type != "string"
        ]
        code = F.trim(cell_at("_cells", column_number(self.code_header or "")))
        reason = (
            F.when(
                F.array_position("header", name) != F.col("column_no"),
                "repeated_column",
            )
            .when(
                F.lit(bool(self.code_header)) & null_tokens(code).isNull(),
                "no_holder_type",
            )
            .when(
                name.isin(numeric_headers) & parse_number("value").isNull(),
                "not_a_number",
            )
        )
        cells = explode_file_cells(parsed, FILE_ID, reason.alias("reason"))
        measure_cells = cells.filter(
            name.isin([measure.header for measure in self.measures])
        )
        return measure_cells.dropna(subset=["value", "reason"])


def _build_count_measures(names: Iterable[str]) -> list[Measure]:
    return [Measure(name.upper(), name) for name in names]


DEFAULT_LAYOUTS = {
    "casualties": SourceLayout(_build_count_measures(CASUALTY_COUNTS)),
    "accidents": SourceLayout(_build_count_measures(ACCIDENT_COUNTS)),
    "offences": SourceLayout(_build_count_measures(OFFENCE_COUNTS)),
    HOLDERS: SourceLayout(
        _build_count_measures(HOLDER_MEASURES), HOLDER_TYPE.upper(), HOLDER_TYPES
    ),
}


def discover_layouts(
    parsed: DataFrame, max_columns: int | None = None
) -> dict[str, SourceLayout]:
    """Infer each source's measures, data types and holder types from parsed files.

    Every column with a non-null value becomes a measure, except month and marker columns. Raises
    ``ValueError`` if ``max_columns`` is set and the panel would have more measure columns.
    """
    name, value = F.col("column_name"), F.col("value")
    is_code = (F.col("source_name") == HOLDERS) & (name == HOLDER_TYPE.upper())
    column_stats = (
        explode_file_cells(parsed, ["source_name"])
        .filter(
            value.isNotNull() & ~name.contains(PERIOD_TAG) & ~name.contains(MARKER_TAG)
        )
        .groupBy("source_name", name, F.when(is_code, F.trim(value)).alias("code"))
        .agg(F.avg("column_no").alias("usual_place"), *type_inference_aggregates(value))
        .orderBy("source_name", "code", "usual_place", "column_name")
        .collect()
    )
    by_source = defaultdict(list)
    for column in column_stats:
        by_source[column.source_name].append(column)
    input_sources = _resolve_rate_input_sources(column_stats)
    layouts = {
        source: _build_layout(
            columns,
            reserved=[name for name in input_sources if input_sources[name] != source],
        )
        for source, columns in by_source.items()
    }
    width = sum(
        len(layout.measures) * max(len(layout.codes), 1) for layout in layouts.values()
    )
    if max_columns is not None and width > max_columns:
        raise ValueError(
            f"The files make {width} columns, which is more than {max_columns}"
        )
    return {source: layout for source, layout in layouts.items() if layout.measures}


def _resolve_rate_input_sources(columns: list[Row]) -> dict[str, str]:
    """Map each rate input to its source, choosing the one with most values if several have it."""
    by_count = sorted(columns, key=lambda column: column.n_values)
    sources = {
        column.column_name.strip().lower(): column.source_name for column in by_count
    }
    if missing := [name for name in RATE_INPUTS if name not in sources]:
        raise MissingColumnsError(missing, sorted(sources))
    return {name: sources[name] for name in RATE_INPUTS}


def _build_layout(columns: list[Row], reserved: list[str]) -> SourceLayout:
    codes = [column.code for column in columns if column.code is not None]
    value_columns = [column for column in columns if column.code is None]
    # When sanitized headers collide, the one with the most values gets the unsuffixed name.
    by_count = sorted(value_columns, key=lambda column: -column.n_values)
    names = sanitize_column_names(
        (column.column_name for column in by_count), taken=[*PANEL_KEY, *reserved]
    )
    measures = [
        Measure(c.column_name, names[c.column_name], _resolve_column_type(c))
        for c in value_columns
    ]
    return SourceLayout(measures, HOLDER_TYPE.upper() if codes else None, codes)


def _resolve_column_type(column: Row) -> str:
    """Infer a column's type, forcing codes to string and rate inputs to a numeric type."""
    name = column.column_name.strip().lower()
    if name.endswith("code"):
        return "string"
    return (
        infer_column_type(column, numeric_share=0)
        if name in RATE_INPUTS
        else infer_column_type(column)
    )
