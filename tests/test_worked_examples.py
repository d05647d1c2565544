"""Small test cases with hand-computed results, covering ties, nulls and boundary values."""

import datetime as dt
import math

import pytest

from roadpanel.jobs import all_jobs
from roadpanel.layout import ACCIDENT_COUNTS, DENOMINATOR, NUMERATOR, RATE
from tests.compare import assert_same_rows
from tests.tables import SCHEMAS, write_tables

Z = 1.959964
NAN, INF = math.nan, math.inf
LATER_ARRIVAL_TIME = dt.datetime(2024, 6, 1, tzinfo=dt.UTC)
JAN_1, JAN_30, JAN_31 = (dt.date(2020, 1, day) for day in (1, 30, 31))
ACTUAL = "Actual"
FOREST = "RF Prediction"
BOOSTED = "GBT Prediction"


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given rows. All other tables are empty."""

    def run_job(name, **tables):
        input_dir = write_tables(tmp_path / name, **dict.fromkeys(SCHEMAS, []) | tables)
        return all_jobs()[name](spark, input_dir)

    return run_job


def rows(columns: str, *values) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def month(number: int, year: int = 2020) -> dt.date:
    return dt.date(year, number, 1)


def test_invalid_periods(run):
    valid = [" 202001 ", "000101", "999912"]
    invalid = ["000012", "202013", "202000", "20201", "２０２００１", "", " Total"]
    reports = rows("district_id yr_mth", (1, None), (1, None), (2, None))
    reports += [{"yr_mth": period} for period in valid + invalid]
    result_df = run(
        "invalid_periods", offence_points=reports, class_licences=[{"yr_mth": "202001"}]
    )
    expected = [("offence_points", period, 1, 1) for period in invalid]
    assert_same_rows(result_df, [*expected, ("offence_points", None, 3, 2)])


def test_cell_quality_profile(run):
    missing, numeric = [None, "", " ", "#N/A"], [" 1,2 ", "-3.0", str(2**63 - 1)]
    malformed = ["na", "  ", "12.5", "3.00", str(2**63)]
    cells = [{"no_vehicle": cell} for cell in missing + numeric + malformed]
    result_rows = run("cell_quality_profile", vehicle_involvements=cells).collect()
    assert [row for row in result_rows if row.n_cells] == [
        ("vehicle_involvements", "no_vehicle", 12, 4, 3, 5)
    ]
    assert [row[2:] for row in result_rows].count((0, 0, 0, 0)) == 27


def test_empty_columns_by_district(run):
    columns = "district_id no_probat_new_issue no_probat_endorse"
    reports = rows(
        columns, (1, "0", "NA"), (1, None, "12.5"), (2, "x", None), (3, "1", "2")
    )
    result_df = run("empty_columns_by_district", probation_licences=reports).drop(
        "source"
    )
    assert_same_rows(
        result_df,
        [
            (1, "no_probat_endorse", 2),
            (2, "no_probat_new_issue", 1),
            (2, "no_probat_endorse", 1),
        ],
    )


def test_merge_integrity_audit(run):
    january = {"yr_mth": "202001"}
    february = {"yr_mth": " 202002"}
    result_df = run(
        "merge_integrity_audit",
        casualty_counts=[january, january, {"yr_mth": "Total"}],
        licence_holders=[january] * 4 + [february] * 2,
        vehicle_involvements=[january] * 3,
    )
    expected = [
        (1, month(1), 2, 0, 0, 4, 0, 0, 3, 3, 6),
        (1, month(2), 0, 0, 0, 2, 0, 0, 0, 1, 1),
    ]
    assert_same_rows(result_df, expected)


def test_reconcile_accident_totals(run):
    def make_accident_row(period, *counts):
        return {"yr_mth": period, **dict(zip(ACCIDENT_COUNTS, counts, strict=True))}

    breakdowns = [
        make_accident_row("202001", *"123", *"1113"),
        make_accident_row("202001", *"321", *"3111"),
        make_accident_row("202002", None, *"23", *"1113"),
        make_accident_row("202003", *"123", *"1112"),
        make_accident_row("202004", *"123", *"1112"),
    ]
    totals = [("202001", "6"), ("202001", "7"), ("202002", "6"), ("202003", "NA")]
    totals = rows("yr_mth t_tfc_acc", *totals)
    result_df = run(
        "reconcile_accident_totals", accident_counts=breakdowns, casualty_counts=totals
    )
    assert_same_rows(result_df, [(1, month(1), 7, 6, 6), (1, month(3), None, 6, 5)])


def test_combined_monthly_rate(run):
    # The sums 1, 2, 3, 4, 7 have an upper IQR bound of 7; denominators 0, 4, 4, 4, 4 have both at 4.
    periods = [f"20200{number}" for number in range(1, 6)]
    collisions = rows(
        f"yr_mth {NUMERATOR}", *zip(periods, "19344"), ("202003", None), ("202003", "2")
    )
    warnings = rows(f"yr_mth {DENOMINATOR}", *zip(periods, "04443"))
    collisions += [
        {"yr_mth": "202002", NUMERATOR: "2", "received_at": LATER_ARRIVAL_TIME}
    ]
    collisions += rows(
        f"district_id yr_mth {NUMERATOR}", (2, "202005", "3"), (3, "202005", "50")
    )
    warnings += rows(f"district_id yr_mth {DENOMINATOR}", (2, "202005", "1"))
    assert_same_rows(
        run(
            "combined_monthly_rate", accident_counts=collisions, offence_points=warnings
        ),
        [
            (month(1), 1, 1, 0, 0.0, True),
            (month(2), 1, 2, 4, 0.5, False),
            (month(3), 1, 3, 4, 0.75, False),
            (month(4), 1, 4, 4, 1.0, False),
            (month(5), 2, 7, 4, 1.0, False),
        ],
    )


def test_authority_year_summary(run):
    observations = rows(
        "date_str pds psg dri t_tfc_acc soa_fatal soa_serious soa_slight",
        ("2020/1/1", 1, 2**31 - 1, 5, 9, None, 1, None),
        ("2020-12-31", 2, 1, 7, 8, 3, 2, None),
        ("2021/2/29", 4, 4, 4, 4, 4, 4, 4),
    )
    assert_same_rows(
        run("authority_year_summary", observations=observations),
        [
            (1, 2020, 2, 1.5, 2**31, 7, 8, 3.0, 3, None),
            (1, None, 1, 4.0, 4, 4, 4, 4.0, 4, 4),
        ],
    )


def test_describe_columns(run):
    observations = rows(f"pds {RATE}", (1, 0.5), (3, NAN), (5, INF), (None, None))
    result_df = run("describe_columns", observations=observations)
    assert_same_rows(
        result_df.filter(result_df.column_name.isin("pds", "code", RATE)),
        [
            ("pds", "int", 3, 1, 3.0, 2.0, 1.0, 5.0),
            ("code", "int", 0, 4, None, None, None, None),
            (RATE, "double", 1, 3, 0.5, None, 0.5, 0.5),
        ],
    )


def test_constant_columns(run):
    observations = rows(
        "district_id pds psg dri code",
        (1, 0, 5, 1, 9),
        (1, 0, None, 2, 9),
        (1, None, None, 1, 9),
        (2, 0, 5, 1, 9),
    )
    assert_same_rows(
        run("constant_columns", observations=observations), [(1, "pds", 0, 2)]
    )


def test_pair_density(run):
    base_row = {"psg": 7, "dri": 7, "t_tfc_acc": 7, "soa_fatal": 7}
    values = rows(
        f"pds {RATE}", (0, 0.0), (4, 0.5), (5, 0.5), (100, 1.0), (900, NAN), (None, 9.0)
    )
    result_df = run("pair_density", observations=[base_row | row for row in values])
    assert_same_rows(
        result_df.filter(f"column_a = 'pds' AND column_b IN ('psg', '{RATE}')").drop(
            "column_a"
        ),
        [
            ("psg", 0, 0, 2, 0.25),
            ("psg", 1, 0, 1, 0.5),
            ("psg", 19, 0, 1, 1.0),
            (RATE, 0, 0, 1, 0.0),
            (RATE, 0, 10, 1, 0.5),
            (RATE, 1, 10, 1, 0.5),
            (RATE, 19, 19, 1, 1.0),
        ],
    )


def test_top_correlates_by_authority(run):
    observations = rows(
        f"{RATE} psg pds dri soa_fatal soa_slight",
        (0.1, 1, 9, 1, 4, 1),
        (0.2, 2, None, 3, 4, None),
        (0.3, 3, 5, 2, 4, None),
        (NAN, 0, 0, 0, 0, 0),
    )
    assert_same_rows(
        run("top_correlates_by_authority", observations=observations),
        [(1, 1, "pds", 2, -1.0), (1, 2, "psg", 3, 1.0), (1, 3, "dri", 3, 0.5)],
    )


DATED_RATES = rows(
    f"date_str {RATE}",
    ("2020/1/1", 0.1),
    ("2020/01/30", 0.2),
    ("2020-01-31", 0.3),
    ("2025/1/1", 1.0),
    ("2020/2/30", 0.9),
    ("2020/3/1", NAN),
)
MARGIN_OF_ERROR = Z * 0.1 / math.sqrt(3)


def test_yearly_trend(run):
    assert_same_rows(
        run("yearly_trend", observations=DATED_RATES),
        [
            (1, 2020, 3, 0.2, 0.2 - MARGIN_OF_ERROR, 0.2 + MARGIN_OF_ERROR),
            (1, 2025, 1, 1.0, None, None),
        ],
    )


def test_rate_exploration_report(run):
    null_stats = [None] * 5
    assert_same_rows(
        run("rate_exploration_report", observations=DATED_RATES),
        [
            (
                "year",
                "2020",
                3,
                0.2,
                0.2 - MARGIN_OF_ERROR,
                None,
                None,
                None,
                0.2 + MARGIN_OF_ERROR,
            ),
            ("year", "2025", 1, 1.0, *null_stats),
            # The upper IQR bound is 0.475 + 1.5 * 0.3, so the upper whisker excludes the value 1.
            ("month", "01", 4, 0.4, 0.1, 0.175, 0.25, 0.475, 0.3),
            ("rolling", "2020-01-01", 1, 0.1, *null_stats),
            ("rolling", "2020-01-30", 2, 0.15, *null_stats),
            ("rolling", "2020-01-31", 2, 0.25, *null_stats),
            ("rolling", "2025-01-01", 1, 1.0, *null_stats),
        ],
    )


SEASONAL_ROWS = rows(
    f"district_id date_str pds code {RATE}",
    (1, "2019/12/1", 1, 10, NAN),
    (1, "2024/12/31", 4, 9, 0.5),
    (1, "2025/1/1", 99, 1, 0.9),
    (2, "2020/12/1", None, None, None),
    (2, "2020/2/29", 7, None, 0.25),
    (2, None, 99, 1, 0.9),
)


def test_seasonal_profile(run):
    result_df = run("seasonal_profile", observations=SEASONAL_ROWS)
    assert_same_rows(
        result_df.select("district_id", "month", "n_rows", "pds", "psg", RATE),
        [
            (1, 12, 2, 2.5, None, 0.5),
            (2, 12, 1, None, None, None),
            (2, 2, 1, 7.0, None, 0.25),
        ],
    )


def test_future_frame(run):
    result_df = run("future_frame", observations=SEASONAL_ROWS)
    assert_same_rows(
        result_df.select("month_start", "year", "month", "pds", "psg", "code"),
        [
            (month(12, 2025), 2025, 12, 2.5, None, 9),
            (month(2, 2025), 2025, 2, 7.0, None, None),
        ],
    )


def test_feature_dispersion(run):
    # Imputing with the lower median gives pds values 1, 7, 1 and years 2020, 2020, 2020.
    observations = rows("pds date_str", (1, "2020/1/1"), (7, "soon"), (None, None))
    result_df = run("feature_dispersion", observations=observations)
    assert_same_rows(
        result_df.filter(result_df.feature.isin("pds", "psg", "year")),
        [
            ("pds", 12.0, math.sqrt(12), False),
            ("psg", None, None, False),
            ("year", 0.0, 0.0, True),
        ],
    )


RESCORED_ROWS = rows(
    "case_id model segment obs_date actual prediction",
    (1, "rf", "holdout", JAN_1, 0.5, 0.1),
    (1, "rf", "holdout", JAN_30, 0.4, 0.2),
    (1, "gbt", "holdout", JAN_31, 0.9, 0.3),
    (2, "rf", "holdout", JAN_1, 0.5, 0.5),
    (2, "gbt", "holdout", JAN_1, 0.5, 0.6),
    (3, "rf", "holdout", JAN_1, 0.5, 0.5),
    (3, "GBT", "holdout", JAN_1, 0.5, 0.5),
    (3, "gbt", "future", JAN_1, 0.5, 0.5),
)
RESCORED_ROWS.insert(
    0,
    RESCORED_ROWS[3]
    | {"obs_date": None, "prediction": NAN, "scored_at": LATER_ARRIVAL_TIME},
)


def test_align_predictions(run):
    result_df = run("align_predictions", score_log=RESCORED_ROWS)
    assert_same_rows(result_df, [(1, JAN_30, 0.4, 0.2, 0.3), (2, None, 0.5, None, 0.6)])


def test_unpivot_series(run):
    assert_same_rows(
        run("unpivot_series", score_log=RESCORED_ROWS),
        [
            (1, ACTUAL, JAN_30, 1, 0.4),
            (1, FOREST, JAN_30, 1, 0.2),
            (1, BOOSTED, JAN_30, 1, 0.3),
            (2, ACTUAL, None, None, 0.5),
            (2, FOREST, None, None, None),
            (2, BOOSTED, None, None, 0.6),
        ],
    )


def test_monthly_comparison(run):
    cases = [(1, 1, 5), (2, 2, 5), (3, 3, 5), (4, 4, 5), (7, 7.5, 5), (99, 99, INF)]
    score_log = [
        {"case_id": case_id, "model": model, "actual": actual, "prediction": prediction}
        | {"segment": "holdout", "obs_date": month(3, 2010 + case_id)}
        for case_id, (actual, *predictions) in enumerate(cases)
        for model, prediction in zip(("rf", "gbt"), predictions)
    ]
    assert_same_rows(
        run("monthly_comparison", score_log=score_log),
        [
            (3, ACTUAL, 5, 2.0, 3.0, 4.0, 1.0, 7.0, 0),
            (3, FOREST, 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1),
            (3, BOOSTED, 5, 5.0, 5.0, 5.0, 5.0, 5.0, 0),
        ],
    )


CURVE_ROWS = rows(
    "model segment obs_date actual prediction",
    ("rf", "holdout", JAN_1, 0.5, 0.1),
    ("rf", "holdout", JAN_30, None, 0.2),
    ("rf", "holdout", JAN_30, NAN, 0.6),
    ("rf", "holdout", JAN_31, None, 0.7),
    ("rf", "future", JAN_31, 0.9, 0.8),
    ("gbt", "holdout", JAN_1, 0.9, 0.3),
    ("gbt", "holdout", None, 0.9, 0.9),
    ("linear", "holdout", JAN_1, 0.9, 0.9),
)


def test_prediction_series(run):
    assert_same_rows(
        run("prediction_series", score_log=CURVE_ROWS).drop("authority_id"),
        [
            (ACTUAL, JAN_1, 1, 0.5, None, None),
            (FOREST, JAN_1, 1, 0.1, None, None),
            (FOREST, JAN_30, 2, 0.4, 0.4 - 0.2 * Z, 0.4 + 0.2 * Z),
            (FOREST, JAN_31, 1, 0.7, None, None),
            (BOOSTED, JAN_1, 1, 0.3, None, None),
        ],
    )


def test_rolling_comparison(run):
    assert_same_rows(
        run("rolling_comparison", score_log=CURVE_ROWS).drop(
            "authority_id", "obs_date"
        ),
        [
            (1, ACTUAL, "holdout", 1, 0.5),
            (1, FOREST, "holdout", 1, 0.1),
            (2, FOREST, "holdout", 2, 0.15),
            (3, FOREST, "holdout", 3, 0.3),
            (4, FOREST, "holdout", 3, 0.5),
            (5, FOREST, "future", 1, 0.8),
            (6, BOOSTED, "holdout", 1, 0.3),
        ],
    )


def test_forecast_comparison_report(run):
    result_rows = run("forecast_comparison_report", score_log=CURVE_ROWS).collect()
    null_stats = [None] * 5
    confidence_interval = 0.4 - 0.2 * Z, None, None, None, 0.4 + 0.2 * Z
    assert_same_rows(
        [(*row[:2], *row[3:]) for row in result_rows if row.series == FOREST],
        [
            ("date", "holdout", "2020-01-01", 1, 0.1, *null_stats),
            ("date", "holdout", "2020-01-30", 2, 0.4, *confidence_interval),
            ("date", "holdout", "2020-01-31", 1, 0.7, *null_stats),
            ("month", "holdout", "01", 4, 0.4, 0.1, 0.175, 0.4, 0.625, 0.7),
            ("rolling", "holdout", "2020-01-01", 1, 0.1, *null_stats),
            ("rolling", "holdout", "2020-01-30", 3, 0.3, *null_stats),
            ("rolling", "holdout", "2020-01-31", 3, 0.5, *null_stats),
            ("rolling", "future", "2020-01-31", 1, 0.8, *null_stats),
        ],
    )
    other_series = [
        (row.series, row.n, row.mean) for row in result_rows if row.series != FOREST
    ]
    assert_same_rows(other_series, [(ACTUAL, 1, 0.5), (BOOSTED, 1, 0.3)] * 3)


def test_forecast_against_observed(run):
    score_log = rows(
        "case_id model obs_date prediction",
        (1, "rf", month(1, 2025), 0.9),
        (1, "rf", month(1, 2025), 0.5),
        (2, "rf", dt.date(2025, 1, 31), 0.7),
        (2, "gbt", month(1, 2025), 0.4),
        (2, "gbt", month(1, 2025), NAN),
        (3, "gbt", month(3, 2025), 0.4),
    )
    score_log = [row | {"segment": "future"} for row in score_log]
    assert_same_rows(
        run("forecast_against_observed", score_log=score_log, observations=DATED_RATES),
        [
            (1, "rf", month(1, 2025), 2, 0.6, 1, 1.0, 0.2, 0.4, 0.8),
            (1, "gbt", month(3, 2025), 1, 0.4, 0, None, None, None, None),
        ],
    )
