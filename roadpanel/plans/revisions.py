"""Incrementally update stored tables with late-arriving and revised reports."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadpanel.layout import PANEL_KEY
from roadpanel.operators.joins import join_lookup
from roadpanel.plans.landed import parse_reports
from roadpanel.plans.quarantine import invalid_month_rejects, append_quarantine
from roadpanel.plans.rates import (
    RATE_COLUMNS,
    RATE_SOURCES,
    get_latest_rate_inputs,
    compute_inlier_rates,
    union_rate_inputs,
)
from roadpanel.runtime import checkpoint, run_concurrently, fresh_dir, stage
from roadpanel.sources.inputs import read_table, read_tables, split_by_arrival
from roadpanel.sources.stored import MergeTable, hash_part


def upsert_revised_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    table: str | None = None,
    cutoff: dt.date = dt.date(2020, 1, 1),
) -> DataFrame:
    """Upsert the latest accident counts for each district-month into the ``current`` table.

    Reports received before ``cutoff`` are loaded first; the rest are upserted as a second batch.
    """
    output_dir = output_dir or fresh_dir(spark, "current-accidents")
    initial_reports, new_reports = split_by_arrival(
        read_table(spark, data_dir, "accident_counts"), cutoff
    )
    merge_accident_reports(initial_reports, output_dir, table)
    return merge_accident_reports(new_reports, output_dir, table)


def merge_accident_reports(
    raw_df: DataFrame, output_dir: str, name: str | None = None
) -> DataFrame:
    """Upsert one batch, keeping the latest report per key, and return the updated counts."""
    spark = raw_df.sparkSession
    reports = parse_reports(raw_df, keep=["received_at"])
    path = f"{output_dir}/current"
    table = MergeTable(spark, path, reports.schema, PANEL_KEY, "month_start", name=name)
    run_concurrently(
        spark,
        lambda: table.upsert(reports, order=["received_at"]),
        lambda: append_quarantine(
            [invalid_month_rejects(raw_df, "accident_counts")], output_dir
        ),
    )
    return table.read().drop("received_at")


def refresh_district_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    table: str | None = None,
    cutoff: dt.date = dt.date(2025, 1, 1),
) -> DataFrame:
    """Refresh the ``rates`` table of non-outlier district-months with late-arriving reports.

    ``cutoff`` is the date up to which the table is known to be current. If the table does not exist
    yet, it is built from reports received before that date, then refreshed with the rest.
    """
    path = f"{output_dir or fresh_dir(spark, 'district-rates')}/rates"
    reports = union_rate_inputs(read_tables(spark, data_dir, list(RATE_SOURCES)))
    initial_reports, new_reports = split_by_arrival(reports, cutoff)
    rate_table = district_rate_table(spark, path, table)
    if not rate_table.folders():
        rate_table.put(_compute_district_rates(initial_reports))
    refresh_rates(rate_table, reports, new_reports)
    return rate_table.read()


def district_rate_table(
    spark: SparkSession, path: str, name: str | None = None
) -> MergeTable:
    """Return the stored rates table, hash-partitioned by district."""
    schema = StructType.fromDDL(RATE_COLUMNS)
    return MergeTable(
        spark, path, schema, ["district_id"], "district_id", hash_part, name
    )


def refresh_rates(
    table: MergeTable, all_reports: DataFrame, new_reports: DataFrame
) -> None:
    """Recompute and overwrite rates only for the districts that have new reports.

    One report can shift a district's IQR fences, so all of that district's months are re-evaluated.
    """
    affected_districts = checkpoint(new_reports.select("district_id").distinct())
    updated_rates = _compute_district_rates(
        join_lookup(all_reports, affected_districts, ["district_id"])
    )
    table.put(updated_rates, superseded=affected_districts)


def _compute_district_rates(reports: DataFrame) -> DataFrame:
    return compute_inlier_rates(
        stage(get_latest_rate_inputs(reports)), by=["district_id"]
    )
