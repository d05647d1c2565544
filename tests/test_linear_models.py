"""Check feature preprocessing, least squares and error metrics against NumPy and MLlib."""

import math

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.ml.regression import LinearRegression

from roadpanel import layout
from roadpanel.models import features
from roadpanel.models.linear import fit_linear
from roadpanel.models.training import load_pipeline
from roadpanel.plans import preparation, regressions
from roadpanel.plans.observations import (
    filter_labelled,
    read_observations,
    filter_recent,
)
from roadpanel.plans.regressions import PEOPLE_HURT, SEPARATE_COUNTS
from roadpanel.runtime import create_local_dataframe
from roadpanel.sources.versions import read_published
from tests.compare import assert_same_rows, observed


def build_design_matrix(rows, cols):
    return np.column_stack([np.ones(len(rows)), rows[list(cols)].to_numpy(float)])


def least_squares(rows, cols):
    return np.linalg.lstsq(
        build_design_matrix(rows, cols), rows[layout.RATE].to_numpy(), rcond=None
    )[0]


def error_figures(actual, predicted):
    mse = np.mean((actual - predicted) ** 2)
    r2 = 1 - mse / np.var(actual) if actual.nunique() > 1 else None
    return math.sqrt(mse), r2


def test_missing_values_are_imputed_with_lower_median(spark):
    rows = [*((n, float(n), None) for n in (1, 2, 3, 10)), (None, math.nan, None)]
    df = create_local_dataframe(spark, rows, "a int, b double, blank int")
    imputed = features.fit_median_imputer(df, df.columns).transform(df)
    assert imputed.dtypes == df.dtypes
    assert_same_rows(imputed, [*rows[:4], (2, 2.0, None)])


def test_scaling_preserves_nulls_and_zeroes_constant_columns(spark):
    df = create_local_dataframe(
        spark, [(1, 0.1), (2, 0.1), (3, 0.1), (None, None)], "a int, b double"
    )
    scaled = features.fit_scaler(df, df.columns).transform(df)
    assert scaled.collect() == [(-1, 0), (0, 0), (1, 0), (None, None)]


def test_features_exclude_label_and_ids_and_treat_codes_as_categories(spark):
    schema = "id bigint, x int, y decimal(5, 2), code int, note string, label double"
    df = create_local_dataframe(spark, [], schema)
    feature_set = features.select_features(
        df, "label", {"code": "index", "absent": "other"}, ["id"]
    )
    assert feature_set.names == ["x", "y", "index"]


def test_assembly_publishes_feature_names_and_rejects_nulls_in_strict_mode(
    spark, awkward_dir, tmp_path
):
    options = {"output_dir": str(tmp_path), "strict": True}
    assembled = preparation.assemble_features(spark, awkward_dir, **options)
    names = [*layout.PANEL_COUNTS, *layout.CLASS_COUNTS, "year", "month"]
    assert_same_rows(
        read_published(spark, f"{tmp_path}/feature_names"), enumerate(names)
    )
    with pytest.raises(Py4JJavaError, match="Encountered null"):
        assembled.collect()


def test_saved_pipelines_can_be_loaded_and_applied(spark, awkward_dir, tmp_path):
    df = filter_recent(read_observations(spark, awkward_dir))
    imputed = preparation.impute_from_training(
        spark, awkward_dir, output_dir=str(tmp_path)
    )
    imputer = load_pipeline(spark, f"{tmp_path}/imputer")
    assert_same_rows(imputer.transform(df).select(imputed.columns), imputed)

    prepared = preparation.prepare_model_features(
        spark, awkward_dir, output_dir=str(tmp_path)
    )
    expected = {row_id: values for row_id, *values in prepared.collect()}
    vectors = load_pipeline(spark, f"{tmp_path}/preparation").transform(df).collect()
    assert vectors and all(
        list(row.features.toArray()) == expected[row.row_id] for row in vectors
    )


def test_linear_fit_matches_mllib(spark, tiny_dir):
    df = filter_labelled(read_observations(spark, tiny_dir))
    vectors = features.assemble_features(df, SEPARATE_COUNTS)
    expected = LinearRegression(labelCol=layout.RATE).fit(vectors)
    model = fit_linear(df, SEPARATE_COUNTS, layout.RATE)
    assert model.intercept == pytest.approx(expected.intercept)
    assert list(model.coefficients.values()) == pytest.approx(
        list(expected.coefficients)
    )


def test_collinear_and_constant_features_still_fit_exactly(spark):
    rows = [(a, b, a + b, 7, 1.0 + 2 * a - b) for a in range(5) for b in range(4)]
    df = create_local_dataframe(
        spark, rows, "a int, b int, total int, flat int, y double"
    )
    model = fit_linear(df, ["a", "b", "total", "flat"], "y")
    assert model.coefficients["flat"] == 0
    scored = model.as_stage().transform(df).collect()
    assert [row.prediction for row in scored] == pytest.approx(
        [row.y for row in scored], abs=1e-10
    )


def test_coefficients_match_numpy(spark, data_dir):
    rows = observed(data_dir, complete=[*SEPARATE_COUNTS, layout.RATE])
    terms = zip(
        ["intercept", *SEPARATE_COUNTS], least_squares(rows, SEPARATE_COUNTS).tolist()
    )
    expected = [(term, len(rows), coefficient) for term, coefficient in terms]
    assert_same_rows(regressions.linear_coefficients(spark, data_dir), expected)


def test_fits_least_squares_model_per_authority(spark, data_dir):
    groups = observed(data_dir, complete=[*PEOPLE_HURT, layout.RATE]).groupby(
        "authority_id"
    )
    fits = regressions.authority_linear_models(spark, data_dir).collect()
    assert len(fits) == groups.ngroups
    for authority, n_rows, *coefficients, rmse, r2 in fits:
        rows = groups.get_group(authority)
        expected = build_design_matrix(rows, PEOPLE_HURT) @ least_squares(
            rows, PEOPLE_HURT
        )
        assert n_rows == len(rows)
        assert build_design_matrix(rows, PEOPLE_HURT) @ coefficients == pytest.approx(
            expected, abs=1e-8
        )
        assert (rmse, r2) == pytest.approx(
            error_figures(rows[layout.RATE], expected), abs=1e-6
        )


def test_backtest_equals_refitting_every_year(spark, data_dir):
    rows = observed(data_dir, complete=[*SEPARATE_COUNTS, layout.RATE, "year"])
    expected = []
    for year, test in rows.groupby("year"):
        train = rows[rows.year < year]
        if len(train) >= 100:
            predicted = build_design_matrix(test, SEPARATE_COUNTS) @ least_squares(
                train, SEPARATE_COUNTS
            )
            rmse, r2 = error_figures(test[layout.RATE], predicted)
            baseline_rmse, _ = error_figures(
                test[layout.RATE], train[layout.RATE].mean()
            )
            expected.append((int(year), len(train), len(test), rmse, r2, baseline_rmse))
    assert_same_rows(regressions.yearly_backtest(spark, data_dir), expected)


def test_holdout_is_scored_by_model_fit_on_training_split(spark, data_dir, tmp_path):
    rows = observed(data_dir, complete=[*layout.PROFILE_COUNTS, layout.RATE])
    scored = regressions.linear_rate_holdout(
        spark, data_dir, output_dir=str(tmp_path)
    ).toPandas()
    assert sorted(scored.row_id) == sorted(rows.row_id)
    rows = rows.merge(scored, on="row_id")
    train = rows[rows.segment == "train"]
    holdout = rows[rows.segment == "holdout"]
    assert abs(len(train) - len(holdout)) <= 5 * math.sqrt(len(rows))

    expected = build_design_matrix(rows, layout.PROFILE_COUNTS) @ least_squares(
        train, layout.PROFILE_COUNTS
    )
    assert np.allclose(rows.prediction, expected, rtol=0, atol=1e-9)
    metrics = error_figures(holdout.actual, holdout.prediction)
    assert np.allclose(rows[["holdout_rmse", "holdout_r2"]], metrics, rtol=0, atol=1e-9)
    residuals = read_published(spark, f"{tmp_path}/residuals").toPandas()
    assert sorted(residuals.row_id) == sorted(holdout.row_id)
    assert residuals.line_residual.sum() == pytest.approx(0, abs=1e-9)
    grid = read_published(spark, f"{tmp_path}/actual_vs_predicted").toPandas()
    assert grid.n.sum() == len(holdout)


def test_saved_model_predictions_match_fit_on_imputed_history(spark, data_dir):
    cols = [*SEPARATE_COUNTS, "year", "month"]
    rows = observed(data_dir, complete=["year"])
    train = rows[(rows.year < 2025) & rows[layout.RATE].notna()]
    new_rows = rows[rows.year >= 2025]
    medians = train[cols].quantile(0.5, interpolation="lower")
    predicted = build_design_matrix(new_rows.fillna(medians), cols) @ least_squares(
        train.fillna(medians), cols
    )
    expected = zip(new_rows.row_id, new_rows.obs_date, predicted.tolist())
    assert_same_rows(regressions.score_with_saved_model(spark, data_dir), expected)
