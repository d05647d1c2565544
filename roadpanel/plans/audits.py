"""Data quality checks on the landed tables, to review before relying on merged output."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpanel.functions.cells import null_tokens, parse_count
from roadpanel.layout import (
    COLLISION_COUNTS,
    LANDED_SOURCES,
    PANEL_KEY,
    SEVERITY_COUNTS,
)
from roadpanel.operators.merge import inner_merge, count_rows_by_key
from roadpanel.operators.periods import invalid_period_rows, with_month_start
from roadpanel.operators.reshape import unpivot_by_position, union_all
from roadpanel.plans.landed import count_columns, parse_reports
from roadpanel.runtime import create_local_dataframe
from roadpanel.sources.inputs import read_tables


def invalid_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source's unparseable raw month keys with their row and district counts."""
    invalid_df = union_all(
        invalid_period_rows(landed_df).select(
            F.lit(name).alias("source"), "yr_mth", "district_id"
        )
        for name, landed_df in read_tables(spark, data_dir, LANDED_SOURCES).items()
    )
    return invalid_df.groupBy("source", "yr_mth").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("district_id").alias("n_districts"),
    )


def cell_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, missing and malformed cells in every landed count column."""
    cells, column_lookup = _read_count_cells(spark, data_dir)
    counts_df = cells.groupBy("_column").agg(
        F.count("*").alias("n_cells"),
        F.count_if(null_tokens("value").isNull()).alias("n_missing"),
        F.count(parse_count("value")).alias("n_numbers"),
    )
    n_malformed = F.col("n_cells") - F.col("n_missing") - F.col("n_numbers")
    profile_df = column_lookup.join(counts_df, "_column", "left").drop("_column")
    return profile_df.fillna(0).withColumn("n_malformed", n_malformed)


def empty_columns_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find count columns with no valid values for each district present in a source."""
    cells, column_lookup = _read_count_cells(spark, data_dir)
    counts_df = cells.groupBy("district_id", "_column").agg(
        F.count("*").alias("n_rows"), F.count(parse_count("value")).alias("n_numbers")
    )
    empty_columns_df = counts_df.filter(F.col("n_numbers") == 0).join(
        F.broadcast(column_lookup), "_column"
    )
    return empty_columns_df.select("district_id", "source", "column_name", "n_rows")


def merge_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source coverage and the expected merged row count for each district-month.

    Licence holders are pivoted before the merge, so they cause no join fan-out.
    """
    landed_tables = read_tables(spark, data_dir, LANDED_SOURCES)
    counts_df = count_rows_by_key(
        {name: with_month_start(df) for name, df in landed_tables.items()}, PANEL_KEY
    )
    fan_out_factors = (
        F.greatest(f"n_{name}", F.lit(1))
        for name in landed_tables
        if name != "licence_holders"
    )
    return counts_df.withColumns(
        {
            "n_sources": sum(
                (F.col(f"n_{name}") > 0).cast("int") for name in landed_tables
            ),
            "merged_rows": reduce(F.try_multiply, fan_out_factors),
        }
    )


def reconcile_accident_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find district-months whose accident total differs from either of its two breakdowns."""
    landed_tables = read_tables(spark, data_dir, ["casualty_counts", "accident_counts"])
    sources = {
        "totals": parse_reports(landed_tables["casualty_counts"], ["t_tfc_acc"]),
        "breakdowns": parse_reports(landed_tables["accident_counts"]).select(
            *PANEL_KEY,
            reduce(F.try_add, SEVERITY_COUNTS).alias("severity_total"),
            reduce(F.try_add, COLLISION_COUNTS).alias("collision_total"),
        ),
    }
    total_cols = "t_tfc_acc", "severity_total", "collision_total"
    joined_df = inner_merge(sources, PANEL_KEY, distinct=True)
    return joined_df.filter(F.least(*total_cols) < F.greatest(*total_cols))


def _read_count_cells(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return unpivoted count cells and a lookup from ``_column`` index to source and column name."""
    cell_dfs, lookup_rows = [], []
    for source, landed_df in read_tables(spark, data_dir, LANDED_SOURCES).items():
        count_cols, offset = count_columns(landed_df), len(lookup_rows)
        long_df = unpivot_by_position(landed_df, count_cols, keep=["district_id"])
        cell_dfs.append(long_df.withColumn("_column", F.col("_position") + offset))
        lookup_rows += [
            (index, source, name) for index, name in enumerate(count_cols, start=offset)
        ]
    column_lookup = create_local_dataframe(
        spark, lookup_rows, "_column int, source string, column_name string"
    )
    return union_all(cell_dfs), column_lookup
