"""The accident rate: collisions between vehicles per penalty-point warning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpanel.functions.numeric import UNIT_INTERVAL, bounded_rate, safe_ratio
from roadpanel.layout import DENOMINATOR, NUMERATOR, PANEL_KEY, RATE, RATE_INPUTS
from roadpanel.operators.merge import outer_merge
from roadpanel.operators.outliers import FENCE_MULTIPLIER, flag_outliers, iqr_filter
from roadpanel.operators.reshape import union_all
from roadpanel.plans.landed import parse_reports
from roadpanel.runtime import checkpoint
from roadpanel.sources.inputs import read_tables

# The landed tables that provide the rate's numerator and denominator.
RATE_SOURCES = dict(
    zip(("accident_counts", "offence_points"), RATE_INPUTS, strict=True)
)

RATE_COLUMNS = f"district_id bigint, month_start date, {NUMERATOR} bigint, {DENOMINATOR} bigint, {RATE} double"


def bounded_accident_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate for each pair of reports joined on district and month, keeping outliers.

    ``status`` shows where the ratio was ``undefined`` and defaulted to 0, or ``clamped`` to [0, 1].
    """
    sources = {
        name: parse_reports(raw_df, [RATE_SOURCES[name]])
        for name, raw_df in read_tables(spark, data_dir, list(RATE_SOURCES)).items()
    }
    ratio = safe_ratio(*RATE_INPUTS)
    status = (
        F.when(ratio.isNull(), "undefined")
        .when(ratio.between(*UNIT_INTERVAL), "ok")
        .otherwise("clamped")
    )
    return with_rate(outer_merge(sources, PANEL_KEY, distinct=True)).withColumn(
        "status", status
    )


def combined_monthly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all districts' latest counts into one monthly rate series and flag outlier months.

    Only district-months with both inputs are included, so the two sums cover the same districts.
    """
    reports = union_rate_inputs(read_tables(spark, data_dir, list(RATE_SOURCES)))
    monthly_totals = (
        get_latest_rate_inputs(reports)
        .dropna(subset=RATE_INPUTS)
        .groupBy("month_start")
        .agg(
            F.count("*").alias("n_districts"),
            *(F.sum(name).alias(name) for name in RATE_INPUTS),
        )
    )
    return flag_outliers(checkpoint(with_rate(monthly_totals)), RATE_INPUTS)


def with_rate(df: DataFrame, bounds: Sequence[float] = UNIT_INTERVAL) -> DataFrame:
    """Add the bounded accident rate, computed from the two rate input columns."""
    return df.withColumn(RATE, bounded_rate(*RATE_INPUTS, bounds))


def compute_inlier_rates(
    df: DataFrame,
    by: Sequence[str] = (),
    fence_multiplier: float = FENCE_MULTIPLIER,
    bounds: Sequence[float] = UNIT_INTERVAL,
) -> DataFrame:
    """Drop rows where a rate input is missing or an outlier within its group, then add the rate."""
    return with_rate(iqr_filter(df, RATE_INPUTS, by, fence_multiplier), bounds)


def union_rate_inputs(tables: dict[str, DataFrame]) -> DataFrame:
    """Union both rate sources in long format: key, ``received_at``, ``input`` and ``value``."""
    return union_all(
        parse_reports(tables[source], [name], keep=["received_at"])
        .withColumnRenamed(name, "value")
        .withColumn("input", F.lit(name))
        for source, name in RATE_SOURCES.items()
    )


def get_latest_rate_inputs(reports: DataFrame) -> DataFrame:
    """Return the latest value of each rate input per district-month.

    Ties on ``received_at`` are broken by the largest value, with nulls ranked lowest.
    """
    report = F.struct("received_at", "value")
    return reports.groupBy(*PANEL_KEY).agg(
        *(
            F.max(F.when(F.col("input") == name, report))["value"].alias(name)
            for name in RATE_INPUTS
        )
    )
