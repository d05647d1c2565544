"""Tests for tree-based models, evaluated on holdout data."""

import datetime as dt
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from roadpanel import layout
from roadpanel.layout import RATE
from roadpanel.plans import analysis, factors, forecasts, panels_sql
from roadpanel.sources.versions import current_version, read_published
from tests.compare import assert_same_rows, observed, run_sql
from tests.tables import write_shuffled_copy, read_table_rows, write_tables

MODELS = ["rf_prediction", "gbt_prediction"]
COUNTS = layout.PANEL_COUNTS + layout.CLASS_COUNTS


def rmse(actual, predicted):
    return np.sqrt(np.mean((actual - predicted) ** 2))


@pytest.fixture(scope="module")
def result_of(spark, pool, tiny_dir, sample_dir, awkward_dir, planted_dir):
    """Start the jobs concurrently, as boosting is slow, and return a blocking result lookup."""
    runs = [
        (forecasts.forecast_accident_rate, tiny_dir),
        (analysis.full_analysis_run, sample_dir),
        (forecasts.district_forecasts, sample_dir),
        (forecasts.district_forecasts, awkward_dir),
        (forecasts.compare_models_on_last_year, sample_dir),
        (forecasts.compare_models_on_last_year, planted_dir),
        (forecasts.boosting_error_curve, tiny_dir),
    ]
    futures = {
        (job, input_dir): pool.submit(job, spark, input_dir) for job, input_dir in runs
    }
    return lambda job, input_dir: futures[job, input_dir].result()


@pytest.fixture(scope="module")
def forecast(result_of, tiny_dir):
    return result_of(forecasts.forecast_accident_rate, tiny_dir).toArrow()


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write synthetic data: ``psg`` determines the rate, ``dri`` is constant, the rest is noise."""
    rng = Random(0)
    rows = [{name: rng.randrange(50) for name in COUNTS} for _ in range(2_000)]
    for row in rows:
        row |= {
            RATE: row["psg"] / 50,
            "dri": 3,
            "date_str": f"2020/{rng.randint(1, 12)}/1",
        }
        row |= {"code": rng.randrange(5)}
    return write_tables(tmp_path_factory.mktemp("planted"), observations=rows)


def test_forecast_covers_labelled_history_and_every_month(forecast, tiny_dir):
    rows = forecast.to_pandas()
    labelled = rows[rows.segment != "future"]
    future = rows[rows.segment == "future"]
    history = observed(tiny_dir, complete=[RATE]).query("year < 2025")
    assert dict(zip(labelled.row_id, labelled.actual)) == dict(
        zip(history.row_id, history[RATE])
    )
    assert (labelled.segment == "train").mean() == pytest.approx(0.7, abs=0.06)
    assert sorted(future.obs_date) == [
        dt.date(2025, month, 1) for month in range(1, 13)
    ]
    assert future[["row_id", "actual"]].isna().all(axis=None)
    assert np.isfinite(rows[MODELS]).all(axis=None)


@pytest.mark.parametrize("model", MODELS)
def test_forecast_beats_mean_baseline_on_holdout(forecast, model):
    rows = forecast.to_pandas()
    train = rows[rows.segment == "train"]
    holdout = rows[rows.segment == "holdout"]
    assert rmse(holdout.actual, holdout[model]) < rmse(
        holdout.actual, train.actual.mean()
    )


def test_forecast_ignores_holdout_labels_future_rows_and_row_order(
    spark, forecast, tiny_dir, tmp_path
):
    holdout_ids = {
        row["row_id"] for row in forecast.to_pylist() if row["segment"] == "holdout"
    }
    rows = read_table_rows(tiny_dir, "observations")
    for row in rows:
        if row["row_id"] in holdout_ids:
            row[RATE] = 0.99
        if (row["date_str"] or "").startswith("2025"):
            row |= dict.fromkeys(COUNTS, 12_345)
    altered_dir = write_tables(tmp_path / "altered", observations=rows)
    rerun = forecasts.forecast_accident_rate(
        spark, write_shuffled_copy(altered_dir, "observations", tmp_path)
    )
    assert_same_rows(rerun.drop("actual"), forecast.drop_columns("actual"))


def test_forecast_handles_small_input_with_missing_months(spark, tmp_path):
    rows = [
        {"date_str": f"2021/{m}/9", RATE: m / 20, "code": m, "pds": m}
        for m in (1, 2, 3, 5, 8)
    ]
    input_dir = write_tables(tmp_path, observations=[*rows, {"date_str": "2021/9/1"}])
    future = forecasts.forecast_accident_rate(spark, input_dir, year=2022).where(
        "segment = 'future'"
    )
    scored = future.dropna(subset=MODELS).select("obs_date")
    assert_same_rows(
        scored, [(dt.date(2022, month, 1),) for month in (1, 2, 3, 5, 8, 9)]
    )


def test_training_without_labels_raises(spark, tmp_path):
    input_dir = write_tables(tmp_path, observations=[{"date_str": "2021/1/1"}])
    with pytest.raises(ValueError, match="no row with a finite accident_rate"):
        forecasts.forecast_accident_rate(spark, input_dir)


def test_district_forecasts_are_consistent_with_history(result_of, data_dir):
    history = observed(data_dir).query("year < 2025")
    monthly_stats = history.groupby(["district_id", "month"])[RATE].agg(
        ["size", "mean"]
    )
    result = result_of(forecasts.district_forecasts, data_dir).toPandas()
    result = result.sort_values(["district_id", "month_start"])
    months = [day.month for day in result.month_start]
    assert list(zip(result.district_id, months)) == list(monthly_stats.index)
    assert np.allclose(
        result[["history_rows", "history_rate"]], monthly_stats, equal_nan=True
    )
    assert result.rf_prediction.between(history[RATE].min(), history[RATE].max()).all()
    assert np.isfinite(result.gbt_prediction).all()
    assert all(result[model].corr(result.history_rate) > 0.2 for model in MODELS)


def test_models_are_compared_on_holdout_year(result_of, sample_dir):
    rows = observed(sample_dir, complete=[RATE])
    train = rows.query("year < 2024")
    test = rows.query("year == 2024")
    metrics = result_of(forecasts.compare_models_on_last_year, sample_dir).toPandas()
    metrics = metrics.set_index("model")
    assert (metrics[["n_train", "n_test"]] == [len(train), len(test)]).all(axis=None)
    assert np.allclose(metrics.r2, 1 - metrics.rmse**2 / test[RATE].var(ddof=0))
    assert metrics.rmse["mean"] == pytest.approx(rmse(test[RATE], train[RATE].mean()))
    assert max(metrics.rmse["rf"], metrics.rmse["gbt"]) < metrics.rmse["mean"]

    count_cols = list(layout.PROFILE_COUNTS)
    medians = train[count_cols].quantile(0.5, interpolation="lower")
    x_train, x_test = (
        split[count_cols].fillna(medians).assign(one=1) for split in (train, test)
    )
    coefficients = np.linalg.lstsq(x_train, train[RATE], rcond=None)[0]
    assert metrics.rmse["linear"] == pytest.approx(
        rmse(test[RATE], x_test @ coefficients)
    )


def test_empty_holdout_year_gives_null_metrics(result_of, planted_dir):
    expected = [
        (model, 2_000, 0, None, None) for model in ("mean", "linear", "rf", "gbt")
    ]
    assert_same_rows(
        result_of(forecasts.compare_models_on_last_year, planted_dir), expected
    )


def test_training_error_decreases_each_boosting_round(result_of, tiny_dir):
    rates = observed(tiny_dir, complete=[RATE]).query("year < 2025")[RATE]
    curve = (
        result_of(forecasts.boosting_error_curve, tiny_dir)
        .toPandas()
        .sort_values("round_no")
    )
    assert list(curve.round_no) == list(range(1, 51))
    assert set(curve.n_rows) == {len(rates)}
    assert (np.diff(curve.train_rmse) < 0).all()
    assert curve.train_rmse.iloc[-1] < curve.holdout_rmse.iloc[-1] < rates.std()


def test_ranking_puts_predictive_feature_first_and_publishes_input_profile(
    spark, planted_dir, tmp_path
):
    top_features = factors.rank_rate_factors(
        spark, planted_dir, output_dir=str(tmp_path)
    )
    ranked = sorted(top_features.collect())
    assert [row.place for row in ranked] == list(range(1, 11))
    assert ranked[0].feature == "psg" and ranked[0].importance > 0.5
    assert ranked == sorted(ranked, key=lambda row: (-row.importance, row.feature))

    feature_flags = dict(read_published(spark, f"{tmp_path}/features").collect())
    assert set(feature_flags) == {
        *COUNTS,
        "year",
        "month",
        *layout.CODE_INDEXES.values(),
    }
    assert {name for name in feature_flags if feature_flags[name]} == {
        "dri",
        "year",
        "vehicle_class_index",
    }
    columns = pq.read_schema(f"{planted_dir}/observations.parquet").names
    schema = read_published(spark, f"{tmp_path}/schema")
    assert_same_rows(schema.select("column_name"), zip(columns))
    assert read_published(spark, f"{tmp_path}/statistics").count() == 34


def test_importances_sum_to_one_and_exclude_rate_inputs(
    spark, planted_dir, awkward_dir
):
    for input_dir, constant_col in (
        (awkward_dir, "no_valid_lic_type4"),
        (planted_dir, "dri"),
    ):
        importances = dict(
            factors.feature_importance(spark, input_dir).drop("n_rows").collect()
        )
        assert len(importances) == 33 and not set(importances) & set(layout.RATE_INPUTS)
        assert sum(importances.values()) == pytest.approx(1)
        assert min(importances.values()) == importances[constant_col] == 0
    assert max(importances, key=importances.get) == "psg"


def test_importances_are_zero_for_constant_label(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, observations=[{RATE: 0.3, "pds": i % 97} for i in range(3_000)]
    )
    assert {
        row.importance for row in factors.feature_importance(spark, input_dir).collect()
    } == {0}


def test_interrupted_analysis_resumes_with_same_result(
    spark, result_of, sample_dir, tmp_path, monkeypatch
):
    uninterrupted = result_of(analysis.full_analysis_run, sample_dir)

    def fail_after_partial_write(spark, *args):
        spark.range(3).write.parquet(f"{args[-1]}/forecast")
        raise InterruptedError

    for stage in ("build_scores", "build_report"):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(analysis, stage, fail_after_partial_write)
            analysis.full_analysis_run(spark, sample_dir, output_dir=str(tmp_path))
    for completed_stage in ("build_panel", "build_scores"):
        monkeypatch.setattr(analysis, completed_stage, fail_after_partial_write)
    resumed = analysis.full_analysis_run(spark, sample_dir, output_dir=str(tmp_path))
    assert_same_rows(resumed, uninterrupted)
    for input_dir, year in ((sample_dir, 2024), (f"{sample_dir}-other", 2025)):
        with pytest.raises(ValueError, match="use a new folder"):
            analysis.full_analysis_run(
                spark, input_dir, output_dir=str(tmp_path), year=year
            )

    monthly_stats_sql = f"""
        SELECT make_date(2025, month(month_start), 1), count(*), avg(accident_rate)
        FROM ({panels_sql.RATE_PANEL}) WHERE year(month_start) < 2025 GROUP BY 1"""
    assert_same_rows(resumed.drop(*MODELS), run_sql(sample_dir, monthly_stats_sql))
    scores_dir = current_version(spark, f"{tmp_path}/scores")
    holdout = spark.read.parquet(f"{scores_dir}/holdout").toPandas()
    for model in MODELS:
        assert rmse(holdout.actual, holdout[model]) < holdout.actual.std(ddof=0)
    assert read_published(spark, f"{tmp_path}/factors").count() == 10
    curves = read_published(spark, f"{tmp_path}/report").select(
        "chart", "segment", "series"
    )
    assert curves.distinct().count() == 3 + 3 + 5
