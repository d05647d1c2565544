import datetime as dt

import pytest

from roadpanel import cli, layout
from roadpanel.jobs import all_jobs
from roadpanel.operators.columns import MissingColumnsError
from roadpanel.sources.csv_files import read_csv
from roadpanel.streaming.runner import Pace
from tests.compare import assert_same_rows


def parse(command_line: str):
    return cli.build_parser().parse_args(command_line.split())


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in all_jobs())


def test_options_are_parsed_as_job_parameter_types():
    args = parse("rate_panel data --strict --rate-bounds 0 100 --fence-multiplier 3")
    assert (args.strict, args.rate_bounds, args.fence_multiplier) == (True, [0, 100], 3)
    assert parse("load_text_table data --cutoff 2021-02-03").cutoff == dt.date(
        2021, 2, 3
    )
    assert parse("stream_rate_join data --pace 1hour").pace == Pace(interval="1hour")


def test_prints_job_result(spark, awkward_dir, capsys):
    cli.main(["first_rows_by_district", awkward_dir, "--n", "1"])
    assert "|district_id|place|" in capsys.readouterr().out


def test_panel_from_csv_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("YR_MTH,VCT_VEHICLE\n202001,10\n")
    (tmp_path / "o.csv").write_text("YR_MTH,NO_ISSUE_WARN_8_14PT\n202001,40\n")
    sources = f"accidents={tmp_path}/a.csv", f"offences={tmp_path}/o.csv"
    cli.main(["rate_panel_from_csv", *sources, "--output-dir", f"{tmp_path}/out"])
    output_df = read_csv(spark, f"{tmp_path}/out/panel")
    assert_same_rows(output_df, [(0, dt.date(2020, 1, 1), 10, 40, 0.25)])


def test_imported_observations_are_readable_by_downstream_jobs(spark, tmp_path):
    header = ",".join(layout.MODEL_COLUMNS).upper().replace("DATE_STR", "DATE")
    line = ",".join(["1471.0", "NA", "3", "4", "2013/1/1", *["5"] * 29, "1e-1"])
    (tmp_path / "input.csv").write_text(
        f"{header}\n{line}\n{line}\n", encoding="utf-8-sig"
    )
    table_path = f"{tmp_path}/observations.parquet"
    options = "--save", table_path, "--first-row-id", "0"
    cli.main(["observations_from_csv", f"{tmp_path}/input.csv", *options])

    saved_df = spark.read.parquet(table_path)
    assert_same_rows(
        saved_df.select("pds", "psg", "authority_id"), [(1471, None, 0)] * 2
    )
    history_df = all_jobs()["history_rows"](spark, str(tmp_path)).select(
        "row_id", "year", layout.RATE
    )
    assert_same_rows(history_df, [(0, 2013, 0.1), (1, 2013, 0.1)])


def test_import_error_lists_missing_columns(spark, tmp_path):
    (tmp_path / "input.csv").write_text("PDS\n1\n")
    with pytest.raises(MissingColumnsError, match="date_str.*accident_rate"):
        cli.main(["observations_from_csv", f"{tmp_path}/input.csv"])
