"""Cleaning, reshaping and merging the landed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpanel.layout import CLASS_SOURCES, LANDED_SOURCES, PANEL_KEY
from roadpanel.operators.columns import empty_columns
from roadpanel.operators.merge import merge_one_to_one, outer_merge
from roadpanel.operators.periods import with_month_start
from roadpanel.operators.reshape import column_name_at, unpivot_by_position, union_all
from roadpanel.plans.landed import (
    code_columns,
    count_columns,
    has_code,
    land_source,
    parse_reports,
)
from roadpanel.plans.quarantine import (
    invalid_month_rejects,
    to_quarantine_rows,
    write_quarantine,
)
from roadpanel.runtime import run_concurrently, fresh_dir, stage
from roadpanel.sources.inputs import read_table, read_tables
from roadpanel.sources.versions import publish, publish_rows, read_published


def clean_accident_counts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse and deduplicate the accident reports.

    Rows that differ only in markers, arrival time or number format are duplicates; all revisions
    are retained. Rows with an invalid month are written to ``quarantine``.
    """
    output_dir = output_dir or fresh_dir(spark, "clean-accidents")
    landed_df = read_table(spark, data_dir, "accident_counts")
    write_quarantine([invalid_month_rejects(landed_df, "accident_counts")], output_dir)
    return parse_reports(landed_df).distinct()


def pivot_licence_holders(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Pivot licence reports to one row per district-month and one column per measure and type.

    A district-month with a duplicate holder type is ambiguous. Ambiguous rows and rows with an
    invalid month are written to ``quarantine``, or fail the job if ``strict``. The result's
    all-null columns are listed in ``empty_columns``.
    """
    output_dir = output_dir or fresh_dir(spark, "licence-pivot")
    source = "licence_holders"
    holders = land_source(source, read_table(spark, data_dir, source))

    def report_empty_columns() -> None:
        name_rows = zip(empty_columns(holders.reports))
        publish_rows(
            spark, name_rows, "column_name string", f"{output_dir}/empty_columns"
        )

    run_concurrently(
        spark,
        lambda: write_quarantine([holders.refused], output_dir, strict),
        report_empty_columns,
    )
    return holders.reports


def outer_merge_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the three class-level sources on district and month only.

    Vehicle class is not in the join key, so rows fan out within a month. Code columns are suffixed
    with their source name.
    """
    sources = {
        name: parse_reports(landed_df, codes=code_columns(landed_df))
        for name, landed_df in read_tables(spark, data_dir, CLASS_SOURCES).items()
    }
    return outer_merge(sources, PANEL_KEY, distinct=True)


def merge_sources_by_class(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Join the three class-level sources one-to-one on district, month and vehicle class.

    A key with conflicting counts within a source is rejected from that source only and listed in
    ``conflicts``. Rows without a valid month or class are written to ``quarantine``.
    """
    output_dir = output_dir or fresh_dir(spark, "class-merge")
    class_col = "vehicle_class_code"
    join_keys = [*PANEL_KEY, class_col]
    sources, rejected_dfs = {}, []
    for name, landed_df in read_tables(spark, data_dir, CLASS_SOURCES).items():
        sources[name] = parse_reports(
            landed_df.filter(has_code(class_col)), codes=[class_col]
        )
        missing_class_df = with_month_start(landed_df).filter(~has_code(class_col))
        rejected_dfs += [
            invalid_month_rejects(landed_df, name),
            to_quarantine_rows(missing_class_df, name, "no_class"),
        ]

    merged_df, _ = run_concurrently(
        spark,
        lambda: stage(merge_one_to_one(sources, join_keys)),
        lambda: write_quarantine(rejected_dfs, output_dir),
    )
    publish(
        merged_df.select(F.explode("conflicts").alias("source"), *join_keys),
        f"{output_dir}/conflicts",
    )
    return merged_df.filter(F.col("n_sources") > 0).drop("conflicts", "n_sources")


def stack_sources_long(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Unpivot the counts of all seven landed sources into one long table, partitioned by year."""
    path = f"{output_dir or fresh_dir(spark, 'long-table')}/indicators"
    sources = read_tables(spark, data_dir, LANDED_SOURCES)
    long_df = union_all(
        _unpivot_indicators(name, landed_df) for name, landed_df in sources.items()
    )
    output_df = long_df.withColumn("year", F.year("month_start"))
    publish(output_df, path, partition_by=["year"])
    return read_published(spark, path, output_df.schema).drop("year")


def _unpivot_indicators(source: str, landed_df: DataFrame) -> DataFrame:
    count_cols = count_columns(landed_df)
    code_cols = code_columns(landed_df)[:1]
    cells = unpivot_by_position(
        parse_reports(landed_df, count_cols, code_cols),
        count_cols,
        keep=[*PANEL_KEY, *code_cols],
    )
    return cells.filter(F.isnotnull("value")).select(
        F.lit(source).alias("source"),
        *PANEL_KEY,
        (F.col(*code_cols) if code_cols else F.lit(None).cast("string")).alias(
            "category"
        ),
        column_name_at(count_cols).alias("measure"),
        "value",
    )
