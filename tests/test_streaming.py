"""Streaming jobs produce the same result regardless of row arrival order, batching or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from roadpanel.layout import RATE
from roadpanel.models.training import load_pipeline
from roadpanel.operators import joins
from roadpanel.plans.observations import read_observations, filter_recent
from roadpanel.plans.quarantine import quarantine_table
from roadpanel.sources import files
from roadpanel.sources.versions import read_published
from roadpanel.streaming import intake, intake_sql, monitors, monitors_sql
from roadpanel.streaming.runner import Pace, StreamJob
from tests.brute_force import CsvFile
from tests.compare import assert_matches_sql, assert_same_rows, observed, run_sql
from tests.physical_plans import explain_plan
from tests.tables import append_table_file, split_table_randomly, read_table_rows

SINGLE_FILE_TRIGGER = Pace(files_per_batch=1)

STREAM_SQL_CASES = [
    (intake.stream_load_uploads, ["upload_lines"], intake_sql.STREAM_LOAD_UPLOADS),
    (
        intake.stream_distinct_reports,
        ["casualty_counts"],
        intake_sql.STREAM_DISTINCT_REPORTS,
    ),
    (
        intake.stream_latest_licences,
        ["licence_holders"],
        intake_sql.STREAM_LATEST_LICENCES,
    ),
    (
        intake.stream_rate_join,
        ["accident_counts", "offence_points"],
        intake_sql.STREAM_RATE_JOIN,
    ),
    (
        monitors.stream_monthly_summary,
        ["observations"],
        monitors_sql.STREAM_MONTHLY_SUMMARY,
    ),
    (monitors.stream_rolling_mean, ["observations"], monitors_sql.STREAM_ROLLING_MEAN),
    (monitors.stream_model_errors, ["score_log"], monitors_sql.STREAM_MODEL_ERRORS),
]


def run_with_injected_failures(spark, job, data_dir, tables, folder, monkeypatch):
    """Stream the tables in random chunks, failing once just before a commit and once just after."""
    original_touch = files.touch

    def fail_before_commit(*_):
        raise InterruptedError

    def fail_after_commit(*args):
        original_touch(*args)
        raise InterruptedError

    def run_job():
        return job(
            spark,
            str(folder / "in"),
            output_dir=str(folder / "out"),
            pace=SINGLE_FILE_TRIGGER,
        )

    chunks = {table: split_table_randomly(data_dir, table, 3) for table in tables}
    for table in tables:
        append_table_file(folder / "in", table, chunks[table].pop())
    run_job()
    for failing_touch in (fail_before_commit, fail_after_commit):
        for table in tables:
            append_table_file(folder / "in", table, chunks[table].pop())
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(files, "touch", failing_touch)
            run_job()
    run_job()
    return run_job()


def stream_forecast_year(spark, job, data_dir, folder):
    """Run on history plus half the 2025 rows, then on late-arriving history plus the other half."""
    rows = read_table_rows(data_dir, "observations")
    is_recent = [(row["date_str"] or "").startswith("2025") for row in rows]
    recent_rows = [row for row, flag in zip(rows, is_recent) if flag]
    historical_rows = [row for row, flag in zip(rows, is_recent) if not flag]
    late_rows = [row | {"vct_vehicle": 10**6, RATE: 1.0} for row in historical_rows]
    for chunk in (historical_rows + recent_rows[::2], late_rows + recent_rows[1::2]):
        input_dir = append_table_file(folder / "in", "observations", chunk)
        result_df = job(
            spark, input_dir, output_dir=str(folder / "out"), pace=SINGLE_FILE_TRIGGER
        )
    return result_df


@pytest.mark.parametrize(
    "job, tables, sql",
    STREAM_SQL_CASES,
    ids=[job.__name__ for job, *_ in STREAM_SQL_CASES],
)
def test_stream_recovers_from_failures(
    spark, awkward_dir, tmp_path, monkeypatch, job, tables, sql
):
    result_df = run_with_injected_failures(
        spark, job, awkward_dir, tables, tmp_path, monkeypatch
    )
    assert_matches_sql(result_df, awkward_dir, sql)


def make_published_reader(name, column):
    schema = StructType().add(column, "long")
    return lambda spark, folder: read_published(
        spark, f"{folder}/{name}", schema
    ).distinct()


def refused_lines(spark, folder):
    return intake.upload_counts_table(spark, folder).read().select("n_refused")


@pytest.mark.parametrize(
    "job, table, read_count",
    [
        (
            monitors.stream_monthly_summary,
            "observations",
            make_published_reader("summary", "n_rows"),
        ),
        (
            monitors.stream_rolling_mean,
            "observations",
            make_published_reader("rolling_mean", "n"),
        ),
        (intake.stream_load_uploads, "upload_lines", refused_lines),
    ],
)
def test_output_is_readable_while_stream_runs(spark, tmp_path, job, table, read_count):
    def append_row(line_id):
        row = {"date_str": "2020/1/1", RATE: 0.5, "line_id": line_id}
        return append_table_file(tmp_path / "in", table, [row])

    def wait_for_rows(n_rows):
        deadline = time.monotonic() + 120
        while read_count(spark, str(tmp_path)).collect() != [(n_rows,)]:
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.2)

    options = {"output_dir": str(tmp_path), "pace": Pace(interval="200 milliseconds")}
    with ThreadPoolExecutor() as pool:
        job_future = pool.submit(job, spark, append_row(1), **options)
        try:
            wait_for_rows(1)
            append_row(2)
            wait_for_rows(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert 2 in list(job_future.result().first())


def test_keeps_latest_valid_file_per_source(spark, data_dir, tmp_path, monkeypatch):
    expected_state, expected_rejected = {}, []
    rows = read_table_rows(data_dir, "source_files")
    rows.sort(key=lambda row: (row["received_at"], row["file_id"]))
    for file in map(CsvFile, rows):
        key = file.row["district_id"], file.row["source_name"]
        state = expected_state.setdefault(key, [0, 0, None, None])
        state[0] += 1
        if file.findings()[0] == 0:
            state[2:] = file.row["file_id"], len(file.records)
        else:
            state[1] += 1
            expected_rejected.append((file.row["file_id"], file.findings()[-1]))

    job = intake.stream_source_files
    latest_df = run_with_injected_failures(
        spark, job, data_dir, ["source_files"], tmp_path, monkeypatch
    )
    assert_same_rows(
        latest_df, [(*key, *state) for key, state in expected_state.items()]
    )
    quarantine_df = intake.rejected_file_table(spark, str(tmp_path / "out")).read()
    assert_same_rows(quarantine_df.select("file_id", "reason"), expected_rejected)


def test_rows_with_invalid_keys_are_quarantined_once(spark, awkward_dir, tmp_path):
    for _ in range(2):
        intake.stream_latest_licences(spark, awkward_dir, output_dir=str(tmp_path))
    invalid_rows_sql = """
        SELECT DISTINCT * FROM licence_holders
        WHERE NOT coalesce(regexp_full_match(yr_mth, ' *[0-9]{4}(0[1-9]|1[0-2]) *')
                           AND trim(dri_license_holder_type_code) <> '', false)"""
    quarantine_df = quarantine_table(spark, str(tmp_path)).read()
    assert quarantine_df.count() == len(run_sql(awkward_dir, invalid_rows_sql))


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_alerts_keep_initial_outlier_bounds(
    spark, awkward_dir, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "HEAVY_KEY_ROWS", 20)
    alerts_df = stream_forecast_year(
        spark, monitors.stream_outlier_alerts, awkward_dir, tmp_path
    )
    assert alerts_df.count() > 0
    assert_matches_sql(alerts_df, awkward_dir, monitors_sql.STREAM_OUTLIER_ALERTS)


def test_alerts_split_skewed_join_with_only_historical_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HEAVY_KEY_ROWS", 20)
    monkeypatch.setattr(StreamJob, "append", lambda job, df, name: df)
    base_row = {"date_str": "2020/1/1", "vct_vehicle": 1}
    rows = [base_row | {"authority_id": min(n, 5)} for n in range(30)]
    alerts_df = monitors.stream_outlier_alerts(
        spark, append_table_file(tmp_path, "observations", rows)
    )
    assert "BroadcastHashJoin" in explain_plan(
        alerts_df
    ) and "SortMergeJoin" in explain_plan(alerts_df)


def test_streaming_scores_match_batch_scores_from_saved_model(
    spark, data_dir, tmp_path
):
    scores_df = stream_forecast_year(
        spark, monitors.stream_score_observations, data_dir, tmp_path
    )
    model = load_pipeline(spark, f"{tmp_path}/out/model")
    batch_df = model.transform(filter_recent(read_observations(spark, data_dir)))
    assert_same_rows(
        scores_df, batch_df.select("row_id", "obs_date", RATE, "prediction")
    )

    observations = observed(data_dir)
    scores = scores_df.toPandas()
    labels = observations.query("year < 2025")[RATE].dropna()
    assert sorted(scores.row_id) == sorted(observations.query("year >= 2025").row_id)
    assert scores.prediction.between(labels.min(), labels.max()).all()
    if len(labels) >= 10_000:
        model_error = scores.actual - scores.prediction
        baseline_error = scores.actual - labels.mean()
        assert np.mean(model_error**2) < np.mean(baseline_error**2)
