"""Rate panels built from the CSV files that districts delivered."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpanel.functions.names import sanitize_column_names
from roadpanel.layout import PANEL_COUNTS, PANEL_KEY, RATE, RATE_INPUTS
from roadpanel.operators.columns import drop_empty_columns
from roadpanel.operators.merge import outer_merge
from roadpanel.operators.reshape import union_all
from roadpanel.plans.deliveries import (
    validate_files,
    get_latest_files,
    get_rejected_files,
)
from roadpanel.plans.file_layouts import DEFAULT_LAYOUTS, SourceLayout, discover_layouts
from roadpanel.plans.panels import write_panel
from roadpanel.plans.rates import compute_inlier_rates
from roadpanel.runtime import run_concurrently, fresh_dir, stage, stage_all
from roadpanel.sources.inputs import read_table
from roadpanel.sources.versions import publish


def rate_panel_from_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build each district's monthly rate panel from its latest delivered files.

    A single rejected file excludes its whole district; see ``refused_districts``.
    ``missing_inputs`` lists the rate inputs that accepted districts never populate. Outliers are
    detected per district, and the panel is also written as CSV to ``panel``.
    """
    output_dir = output_dir or fresh_dir(spark, "file-panel")
    files = read_table(spark, data_dir, "source_files")
    accepted = _filter_accepted_files(
        files.filter(F.col("source_name").isin(*DEFAULT_LAYOUTS)), output_dir
    )
    merged = _merge_files(accepted, DEFAULT_LAYOUTS)

    def build_and_write_panel() -> DataFrame:
        panel = compute_inlier_rates(merged, by=["district_id"]).select(
            *PANEL_KEY, *PANEL_COUNTS, RATE
        )
        write_panel(panel, output_dir)
        return panel

    def report_missing_inputs() -> None:
        publish(_find_missing_inputs(accepted, merged), f"{output_dir}/missing_inputs")

    return run_concurrently(spark, build_and_write_panel, report_missing_inputs)[0]


def discovered_schema_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    max_columns: int | None = None,
) -> DataFrame:
    """Build the districts' rate panel using a schema inferred from their files.

    Like :func:`rate_panel_from_files`, but new sources, columns and holder types are picked up
    without code changes. A column with any fractional value is ``double``, so no number is lost.
    Text in a mostly numeric column is listed in ``refused_cells``, along with all other rejected
    cells. Records that differ in any column are kept as separate reports. All-null columns are
    dropped. The number of columns is unlimited unless ``max_columns`` is set.
    """
    output_dir = output_dir or fresh_dir(spark, "discovered-panel")
    accepted = _filter_accepted_files(
        read_table(spark, data_dir, "source_files"), output_dir
    )
    layouts = discover_layouts(accepted, max_columns)
    rejected_cells = union_all(
        layout.refused_cells(accepted.filter(F.col("source_name") == source))
        for source, layout in layouts.items()
    )
    merged, _ = run_concurrently(
        spark,
        lambda: _merge_files(accepted, layouts),
        lambda: publish(rejected_cells, f"{output_dir}/refused_cells"),
    )
    rates = compute_inlier_rates(merged, by=["district_id"])
    return drop_empty_columns(rates, keep=[*PANEL_KEY, *RATE_INPUTS, RATE])


def _filter_accepted_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Return the parsed latest files of districts with no rejections, and publish the rejections."""
    validated = stage(validate_files(get_latest_files(files)))
    rejected = get_rejected_files(validated)
    publish(rejected, f"{output_dir}/refused_districts")
    return validated.join(rejected.select("district_id"), "district_id", "left_anti")


def _merge_files(accepted: DataFrame, layouts: Mapping[str, SourceLayout]) -> DataFrame:
    names = sanitize_column_names(layouts)
    sources = {
        names[source]: layout.read(accepted.filter(F.col("source_name") == source))
        for source, layout in layouts.items()
    }
    return stage(outer_merge(stage_all(sources), PANEL_KEY, distinct=True))


def _find_missing_inputs(accepted: DataFrame, merged: DataFrame) -> DataFrame:
    inputs = merged.select("district_id", *RATE_INPUTS)
    districts = union_all([inputs, accepted.select("district_id")])
    missing = F.array_compact(
        F.array(*(F.when(F.count(name) == 0, name) for name in RATE_INPUTS))
    )
    missing_by_district = districts.groupBy("district_id").agg(missing.alias("names"))
    return missing_by_district.select(
        "district_id", F.explode("names").alias("missing_input")
    )
