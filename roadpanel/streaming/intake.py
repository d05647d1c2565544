"""Streaming ingestion of uploads, files and reports.

Duplicates can arrive arbitrarily late, so deduplication needs the full history. It therefore uses
the target table rather than operator state: each batch is first reduced to its distinct rows, which
avoids skew from heavily duplicated records, and then compared with the partitions it affects.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadpanel.functions.dates import utc_year
from roadpanel.layout import HOLDER_TYPE, PANEL_KEY, RATE_INPUTS
from roadpanel.operators.joins import join_lookup
from roadpanel.operators.merge import inner_merge
from roadpanel.operators.periods import with_month_start
from roadpanel.plans.deliveries import validate_files, get_rejected_files
from roadpanel.plans.landed import has_code, parse_reports
from roadpanel.plans.quarantine import (
    invalid_month_rejects,
    append_quarantine,
    to_quarantine_rows,
)
from roadpanel.plans.rates import (
    RATE_COLUMNS,
    RATE_SOURCES,
    union_rate_inputs,
    with_rate,
)
from roadpanel.plans.warehouse import Warehouse
from roadpanel.runtime import checkpoint, run_concurrently
from roadpanel.sources.stored import AppendTable, MergeTable, hash_part
from roadpanel.streaming.runner import DEFAULT_TRIGGER, Pace, StreamJob

_FILE_SLOT = ("district_id", "source_name")


def stream_load_uploads(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    table: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Load uploaded lines into the warehouse table exactly once and return totals per upload.

    After every batch, the ``tally`` table holds the totals by upload and arrival time.
    """
    job = StreamJob(spark, "upload-stream", data_dir, output_dir, pace)
    warehouse = Warehouse(spark, job.folder, table)
    counts_table = upload_counts_table(spark, job.folder)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.load(batch_df)
        # Recompute counts from the stored rows so that replaying a batch is idempotent.
        batch_keys_df = checkpoint(batch_df.select(*counts_table.key).distinct())
        lines_df = join_lookup(
            warehouse.near(batch_keys_df), batch_keys_df, counts_table.key
        )
        counts_df = lines_df.groupBy(*counts_table.key).agg(
            F.count_if(F.isnull("reason")).alias("n_loaded"),
            F.count("reason").alias("n_refused"),
            F.sum("psg").alias("total_psg"),
        )
        counts_table.put(counts_df)

    job.absorb(job.read("upload_lines"), process_batch)
    totals = (
        F.sum(name).alias(name)
        for name in counts_table.schema.names
        if name not in counts_table.key
    )
    return counts_table.read().groupBy("upload_id").agg(*totals)


def upload_counts_table(spark: SparkSession, output_dir: str) -> MergeTable:
    """Return the upload counts table maintained by :func:`stream_load_uploads`."""
    schema = StructType.fromDDL(
        "upload_id bigint, received_at timestamp, "
        "n_loaded bigint, n_refused bigint, total_psg bigint"
    )
    key = ["upload_id", "received_at"]
    return MergeTable(
        spark, f"{output_dir}/tally", schema, key, "received_at", utc_year
    )


def stream_source_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Validate incoming CSV files and track the latest valid file per district and source.

    A file is valid if it has a month column with no invalid values. The ``current`` table holds the
    latest valid file and the file counts; rejected files are recorded in ``quarantine``.
    """
    job = StreamJob(spark, "file-stream", data_dir, output_dir, pace)
    is_valid = F.col("bad_months").eqNullSafe(0)
    validated_df = (
        validate_files(job.read("source_files"))
        .drop("records")
        .withColumn("usable", is_valid)
    )
    schema = _aggregate_file_stats(validated_df, batch_id=0).schema
    path = f"{job.folder}/current"
    stats_table = MergeTable(spark, path, schema, _FILE_SLOT, "district_id", hash_part)
    quarantine_table = rejected_file_table(spark, job.folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        files_df = checkpoint(batch_df)
        run_concurrently(
            spark,
            lambda: stats_table.put(
                _merge_file_stats(stats_table.near(files_df), files_df, batch_id)
            ),
            lambda: quarantine_table.append_new(
                get_rejected_files(files_df.filter(~is_valid))
            ),
        )

    job.absorb(validated_df, process_batch)
    latest_file_cols = "newest.file_id", "newest.n_records"
    return stats_table.read().select(
        *_FILE_SLOT, "n_files", "n_refused", *latest_file_cols
    )


def rejected_file_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the quarantine table maintained by :func:`stream_source_files`."""
    schema = StructType.fromDDL(
        "file_id bigint, district_id bigint, source_name string, received_at timestamp, "
        "reason string, header array<string>, bad_month_values array<string>"
    )
    path = f"{output_dir}/quarantine"
    return AppendTable(spark, path, schema, ["file_id"], "received_at", utc_year)


def stream_distinct_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Clean and deduplicate incoming casualty reports, and append them to ``reports``."""
    job = StreamJob(spark, "report-stream", data_dir, output_dir, pace)
    source = "casualty_counts"
    landed_df = job.read(source)
    schema = parse_reports(landed_df).schema
    reports_table = AppendTable(
        spark, f"{job.folder}/reports", schema, schema.names, "month_start"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        run_concurrently(
            spark,
            lambda: reports_table.append_new(parse_reports(batch_df).distinct()),
            lambda: append_quarantine(
                [invalid_month_rejects(batch_df, source)], job.folder
            ),
        )

    job.absorb(landed_df, process_batch)
    return reports_table.read()


def stream_latest_licences(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Upsert the latest report for each district, month and holder type into ``licences``."""
    job = StreamJob(spark, "licence-stream", data_dir, output_dir, pace)
    source = "licence_holders"
    landed_df = job.read(source)
    schema = _licence_reports(landed_df).schema
    key = [*PANEL_KEY, "holder_type"]
    licences_table = MergeTable(
        spark, f"{job.folder}/licences", schema, key, "month_start"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        missing_type_df = with_month_start(batch_df).filter(~has_code(HOLDER_TYPE))
        rejected_dfs = [
            invalid_month_rejects(batch_df, source),
            to_quarantine_rows(missing_type_df, source, "no_holder_type"),
        ]
        run_concurrently(
            spark,
            lambda: licences_table.upsert(
                _licence_reports(batch_df), order=["received_at"]
            ),
            lambda: append_quarantine(rejected_dfs, job.folder),
        )

    job.absorb(landed_df, process_batch)
    return licences_table.read().drop("received_at")


def stream_rate_join(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Append a district-month's rate to ``rates`` as soon as both streams have reported it.

    Values are retained in ``inputs`` indefinitely so that late arrivals can still be joined. A
    revised count is joined again, producing additional rows.
    """
    job = StreamJob(spark, "rate-stream", data_dir, output_dir, pace)
    reports_df = union_rate_inputs(
        {source: job.read(source) for source in RATE_SOURCES}
    )
    values_df = reports_df.drop("received_at").dropna(subset="value")
    inputs_table, rates_table = (
        AppendTable(spark, f"{job.folder}/{name}", schema, schema.names, "month_start")
        for name, schema in (
            ("inputs", values_df.schema),
            ("rates", StructType.fromDDL(RATE_COLUMNS)),
        )
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        deduped_df = checkpoint(batch_df.distinct())
        inputs_table.append_new(deduped_df)
        batch_keys_df = deduped_df.select(*PANEL_KEY).distinct()
        inputs_df = checkpoint(
            join_lookup(inputs_table.near(deduped_df), batch_keys_df, PANEL_KEY)
        )
        join_sides = {
            name: inputs_df.filter(F.col("input") == name).select(
                *PANEL_KEY, F.col("value").alias(name)
            )
            for name in RATE_INPUTS
        }
        rates_table.append_new(with_rate(inner_merge(join_sides, PANEL_KEY)))

    job.absorb(values_df, process_batch)
    return rates_table.read()


def _aggregate_file_stats(files_df: DataFrame, batch_id: int) -> DataFrame:
    valid_file = F.when(
        F.col("usable"), F.struct("received_at", "file_id", "n_records")
    )
    return files_df.groupBy(*_FILE_SLOT).agg(
        F.count("*").alias("n_files"),
        F.count_if(~F.col("usable")).alias("n_refused"),
        F.max(valid_file).alias("newest"),
        F.lit(batch_id).cast("bigint").alias("last_batch"),
    )


def _merge_file_stats(
    existing_df: DataFrame, files_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return updated stats for the batch's keys, skipping any already applied before a restart."""
    applied_df = existing_df.filter(F.col("last_batch") == batch_id)
    new_stats_df = _aggregate_file_stats(files_df, batch_id).join(
        applied_df, list(_FILE_SLOT), "left_anti"
    )
    previous_stats_df = existing_df.join(new_stats_df, list(_FILE_SLOT), "left_semi")
    grouped = previous_stats_df.unionByName(new_stats_df).groupBy(*_FILE_SLOT)
    return grouped.agg(
        *(F.sum(name).alias(name) for name in ("n_files", "n_refused")),
        *(F.max(name).alias(name) for name in ("newest", "last_batch")),
    )


def _licence_reports(landed_df: DataFrame) -> DataFrame:
    with_type_df = landed_df.filter(has_code(HOLDER_TYPE))
    reports_df = parse_reports(with_type_df, codes=[HOLDER_TYPE], keep=["received_at"])
    return reports_df.withColumnRenamed(HOLDER_TYPE, "holder_type")
