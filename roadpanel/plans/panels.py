"""Build the monthly panel: join all sources, remove outlier months and add the accident rate."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpanel.functions.numeric import UNIT_INTERVAL
from roadpanel.layout import (
    CLASS_CODES,
    CLASS_COUNTS,
    MODEL_COLUMNS,
    MONTHLY_SOURCES,
    PANEL_COUNTS,
    PANEL_KEY,
    RATE,
    RATE_INPUTS,
)
from roadpanel.operators.columns import drop_empty_columns, require_columns
from roadpanel.operators.merge import outer_merge
from roadpanel.operators.outliers import FENCE_MULTIPLIER
from roadpanel.plans.landed import LandedSource, land_source
from roadpanel.plans.quarantine import write_quarantine
from roadpanel.plans.rates import compute_inlier_rates
from roadpanel.runtime import run_concurrently, fresh_dir, stage
from roadpanel.sources.catalog import table_name_for
from roadpanel.sources.csv_files import write_csv
from roadpanel.sources.inputs import read_tables


def rate_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    table: str | None = None,
    fence_multiplier: float = FENCE_MULTIPLIER,
    rate_bounds: tuple[float, float] = UNIT_INTERVAL,
    strict: bool = False,
) -> DataFrame:
    """Clean and join the four monthly sources, drop outlier months and compute the accident rate.

    A month is an outlier if either rate input is outside the IQR fences computed across all
    districts. The panel is also written as CSV to ``panel``, and the catalog entry ``table`` points
    to the latest run. Rows with an invalid month or a duplicate holder type are written to
    ``quarantine``, and fail the job if ``strict`` is set.
    """
    output_dir = output_dir or fresh_dir(spark, "rate-panel")
    merged = merge_landed(
        read_tables(spark, data_dir, MONTHLY_SOURCES), output_dir, strict
    )
    rates = compute_inlier_rates(
        merged, fence_multiplier=fence_multiplier, bounds=rate_bounds
    )
    panel = rates.select(*PANEL_KEY, *PANEL_COUNTS, RATE)
    write_panel(panel, output_dir, table)
    return panel


def model_input_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the model and warehouse input table: the panel with one row per vehicle class.

    Outlier months are detected per district. The rows are also written as CSV to ``model_input``,
    using the column order and date format of the warehouse feed.
    """
    output_dir = output_dir or fresh_dir(spark, "model-input")
    sources = read_tables(spark, data_dir, [*MONTHLY_SOURCES, "class_licences"])
    rates = compute_inlier_rates(
        merge_landed(sources, output_dir, strict), by=["district_id"]
    )
    export_df = rates.withColumn("date_str", F.date_format("month_start", "yyyy/M/d"))
    write_csv(
        export_df.select("district_id", *MODEL_COLUMNS), f"{output_dir}/model_input"
    )
    return rates.select(*PANEL_KEY, *PANEL_COUNTS, *CLASS_CODES, *CLASS_COUNTS, RATE)


def merge_landed(
    tables: Mapping[str, DataFrame],
    output_dir: str,
    strict: bool = False,
    parse_source: Callable[[str, DataFrame], LandedSource] = land_source,
) -> DataFrame:
    """Parse landed tables, quarantine invalid rows and outer join the rest on district and month.

    Licence holder tables are pivoted by holder type; all other tables are deduplicated. Raises if
    a rate input column is missing from the result or is entirely null.
    """
    spark = next(iter(tables.values())).sparkSession
    sources = run_concurrently(
        spark, *(partial(parse_source, *item) for item in tables.items())
    )

    def quarantine_rejects() -> None:
        write_quarantine((source.refused for source in sources), output_dir, strict)

    def merge_sources() -> DataFrame:
        reports = {
            name: source.reports for name, source in zip(tables, sources, strict=True)
        }
        return stage(outer_merge(reports, PANEL_KEY, distinct=True))

    if strict:
        quarantine_rejects()
        merged = merge_sources()
    else:
        _, merged = run_concurrently(spark, quarantine_rejects, merge_sources)
    return require_columns(merged, RATE_INPUTS, filled=True)


def write_panel(
    panel: DataFrame, output_dir: str, table: str | None = None
) -> DataFrame:
    """Drop empty columns, sort the panel, write it as CSV for spreadsheets and return it."""
    sort_cols = ["month_start", "district_id"]
    path = f"{output_dir}/panel"
    pruned_df = drop_empty_columns(panel, keep=sort_cols)
    # Salt the sort key with a row hash so a skewed district-month can be split across partitions.
    sorted_df = pruned_df.orderBy(*sort_cols, F.xxhash64(*pruned_df.columns))
    write_csv(sorted_df, path, bom=True, view=table or table_name_for("panel", path))
    return sorted_df
