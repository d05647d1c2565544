"""Tests for the CSV ingestion jobs against a standard-library reference implementation."""

import datetime as dt
import re

import pytest

from roadpanel import layout
from roadpanel.operators.columns import MissingColumnsError
from roadpanel.plans import csv_import, deliveries, file_panels
from roadpanel.plans.quarantine import RejectedRowsError
from roadpanel.sources.csv_files import read_cells, read_csv
from roadpanel.sources.versions import read_published
from tests.brute_force import (
    MISSING_VALUES,
    CsvFile,
    get_latest_files_by_district,
    build_panel_from_files,
)
from tests.compare import assert_same_rows
from tests.tables import read_table_rows, write_tables

JANUARY = dt.date(2020, 1, 1)
FEBRUARY = dt.date(2020, 2, 1)
ACCIDENTS_CSV = "YR_MTH,VCT_VEHICLE,VCT_VEHICLE_INDI\n202001,10,#\n202002,30,\n"
OFFENCES_CSV = "YR_MTH,NO_ISSUE_WARN_8_14PT\n202001,40\n202002,60\n"
INVALID_COUNT_PATTERN = re.compile(
    r"\.(?!0\b)[0-9]+|[0-9]{19,}|(?<=[0-9])[eE](?=[0-9])"
)


def read_source_files(data_dir):
    return [CsvFile(row) for row in read_table_rows(data_dir, "source_files")]


def make_source_file_row(district_id, source_name, content):
    return {"district_id": district_id, "source_name": source_name, "content": content}


def make_csv_text(header, *columns):
    return "\n".join([header, *map(",".join, zip(*columns))])


def infer_narrowest_type(cells):
    cleaned = [cell.replace(",", "").strip(" ") for cell in cells]
    if not cleaned:
        return "empty"
    if all(
        re.fullmatch("-?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        for text in cleaned
    ):
        return "bigint"
    if all(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) for text in cleaned):
        return "double"
    return "string"


def test_source_cells_match_reference(spark, data_dir):
    files = read_source_files(data_dir)
    expected = [(file.row["file_id"], *cell) for file in files for cell in file.cells()]
    assert_same_rows(deliveries.read_source_cells(spark, data_dir), expected)


def test_inferred_schemas_match_reference(spark, data_dir):
    expected = []
    for file in read_source_files(data_dir):
        for index, name in enumerate(file.header):
            is_period = name == file.period and index == file.header.index(name)
            role = "period" if is_period else "marker" if "_INDI" in name else "value"
            cells = [cell for cell in file.column(index) if cell not in MISSING_VALUES]
            inferred = name, role, infer_narrowest_type(cells), len(cells)
            expected.append((file.row["file_id"], index + 1, *inferred))
    assert_same_rows(deliveries.infer_source_schemas(spark, data_dir), expected)


def parse_typed_records(file):
    """Return a valid file's deduplicated records as {record number: (month, typed cells)}."""

    def cast_cell(cell, dtype):
        converter = {"bigint": int, "double": float}.get(dtype)
        return converter(cell.replace(",", "")) if converter else cell

    columns = [
        (
            index,
            name,
            infer_narrowest_type(
                [cell for cell in file.column(index) if cell not in MISSING_VALUES]
            ),
        )
        for index, name in enumerate(file.header)
        if index != file.header.index(file.period) and "_INDI" not in name
    ]
    first_seen = {}
    for record_no, (month, cells) in enumerate(
        zip(file.months(), file.records), start=1
    ):
        typed_cells = tuple(
            (index + 1, name, dtype, cast_cell(cell, dtype))
            for index, name, dtype in columns
            if (cell := "".join(cells[index : index + 1])) not in MISSING_VALUES
        )
        first_seen.setdefault((month, typed_cells), record_no)
    return {record_no: record for record, record_no in first_seen.items()}


def test_typed_load_preserves_all_cells_of_distinct_records(spark, data_dir, tmp_path):
    files, expected = read_source_files(data_dir), []
    valid_files = [file for file in files if file.findings()[-1] == "ok"]
    for file in valid_files:
        file_id, *metadata = map(file.row.get, deliveries.FILE_ID)
        for record_no, (month, cells) in parse_typed_records(file).items():
            for column_no, name, dtype, value in cells:
                values = (
                    value if dtype == t else None
                    for t in ("bigint", "double", "string")
                )
                expected.append(
                    (file_id, record_no, column_no, *metadata, month, name, *values)
                )
    loaded_df = deliveries.load_typed_sources(spark, data_dir, output_dir=str(tmp_path))
    assert_same_rows(loaded_df, expected)
    assert read_published(spark, f"{tmp_path}/quarantine").count() == len(files) - len(
        valid_files
    )


def test_validation_matches_reference_and_quarantines_invalid_files(
    spark, data_dir, tmp_path
):
    files = read_source_files(data_dir)
    expected = [
        (
            *map(file.row.get, deliveries.FILE_ID),
            file.period,
            len(file.records),
            *file.findings(),
        )
        for file in files
    ]
    validation_df = deliveries.validate_source_files(
        spark, data_dir, output_dir=str(tmp_path)
    )
    assert_same_rows(validation_df, expected)

    rejected_files = {
        file.row["file_id"]: file for file in files if file.findings()[-1] != "ok"
    }
    quarantined_rows = read_published(spark, f"{tmp_path}/quarantine").collect()
    assert sorted(row.file_id for row in quarantined_rows) == sorted(rejected_files)
    for row in quarantined_rows:
        assert (row.header or []) == rejected_files[row.file_id].header
        assert bool(row.bad_month_values) == (row.reason == "bad_month")


def test_required_columns_check_matches_reference(spark, data_dir):
    expected = []
    for district_id, files in get_latest_files_by_district(
        read_table_rows(data_dir, "source_files")
    ).items():
        populated = {
            name
            for file in files
            for *_, name, value in file.cells()
            if value is not None
        }
        available = {
            name for name in populated if "YR_MTH" not in name and "_INDI" not in name
        }
        missing = {"NO_ISSUE_WARN_8_14PT", "VCT_VEHICLE"} - available
        column_lists = (",".join(sorted(names)) for names in (missing, available))
        expected.append((district_id, not missing, *column_lists))
    assert_same_rows(deliveries.required_columns_check(spark, data_dir), expected)


def test_panel_from_files_matches_reference(spark, data_dir):
    expected = build_panel_from_files(read_table_rows(data_dir, "source_files"))
    assert len(expected) > 50
    assert_same_rows(file_panels.rate_panel_from_files(spark, data_dir), expected)


def test_panel_from_files_reports_districts_with_invalid_or_missing_inputs(
    spark, tmp_path
):
    files = [
        make_source_file_row(1, "accidents", "superseded, and without a month column"),
        make_source_file_row(1, "accidents", ACCIDENTS_CSV),
        make_source_file_row(1, "offences", OFFENCES_CSV),
        make_source_file_row(2, "accidents", ACCIDENTS_CSV),
        make_source_file_row(2, "offences", OFFENCES_CSV + "Total,100\n"),
        make_source_file_row(3, "accidents", ACCIDENTS_CSV),
        make_source_file_row(4, "casualties", "YR_MTH,PDS"),
    ]
    input_dir = write_tables(tmp_path / "in", source_files=files)
    output_dir = str(tmp_path / "out")
    file_panels.rate_panel_from_files(spark, input_dir, output_dir=output_dir)

    output_df = read_csv(spark, f"{output_dir}/panel")
    assert output_df.columns == [*layout.PANEL_KEY, *layout.RATE_INPUTS, layout.RATE]
    assert_same_rows(
        output_df, [(1, JANUARY, 10, 40, 0.25), (1, FEBRUARY, 30, 60, 0.5)]
    )
    rejected_df = read_published(spark, f"{output_dir}/refused_districts")
    assert_same_rows(
        rejected_df.select("district_id", "file_id", "reason"), [(2, 5, "bad_month")]
    )
    assert_same_rows(
        read_published(spark, f"{output_dir}/missing_inputs"),
        [(3, layout.DENOMINATOR), (4, layout.DENOMINATOR), (4, layout.NUMERATOR)],
    )


def test_discovered_schema_panel_matches_fixed_schema_panel(
    spark, sample_dir, tmp_path
):
    # The fixed schema only accepts counts, so rewrite other numbers as valid counts first.
    files = read_table_rows(sample_dir, "source_files")
    for file in files:
        file["content"] = INVALID_COUNT_PATTERN.sub("0", file["content"] or "")
    input_dir = write_tables(tmp_path, source_files=files)
    discovered_df = file_panels.discovered_schema_panel(spark, input_dir)
    assert "exp_lic_type4" in discovered_df.columns
    assert "exp_lic_type1" not in discovered_df.columns
    projected_df = discovered_df.select(
        *layout.PANEL_KEY, *layout.PANEL_COUNTS, layout.RATE
    )
    assert_same_rows(projected_df, build_panel_from_files(files))


def test_schema_discovery_preserves_rare_decimals_and_reports_rejected_cells(
    spark, tmp_path
):
    months = [
        f"{year}{month:02}" for year in range(2020, 2025) for month in range(1, 13)
    ]
    cells = ["12.5", "12.5", "<5", *["7"] * 48]
    files = [
        make_source_file_row(
            1,
            "accidents",
            make_csv_text("YR_MTH,VCT_VEHICLE,VCT_PDS", months, ["1"] * 51, cells),
        ),
        make_source_file_row(
            1,
            "offences",
            make_csv_text("YR_MTH,NO_ISSUE_WARN_8_14PT", months, ["2"] * 51),
        ),
        make_source_file_row(
            1,
            "holders",
            "YR_MTH,DRI_LICENSE_HOLDER_TYPE_CODE,N,N\n202001,1,5,6\n202001,,8,",
        ),
    ]
    input_dir = write_tables(tmp_path / "in", source_files=files)
    panel_df = file_panels.discovered_schema_panel(
        spark, input_dir, output_dir=str(tmp_path)
    )
    assert_same_rows(
        panel_df.groupBy("vct_pds").count(), [(12.5, 2), (7.0, 48), (None, 1)]
    )
    rejected_df = read_published(spark, f"{tmp_path}/refused_cells")
    assert_same_rows(
        rejected_df.select("record_no", "column_no", "value", "reason"),
        [
            (3, 3, "<5", "not_a_number"),
            (1, 4, "6", "repeated_column"),
            (2, 3, "8", "no_holder_type"),
        ],
    )


def test_high_cardinality_codes_in_one_district_do_not_block_any_district(
    spark, tmp_path
):
    codes = [str(code) for code in range(501)]
    holders_csv = make_csv_text(
        "YR_MTH,DRI_LICENSE_HOLDER_TYPE_CODE,N", ["202001"] * 501, codes, codes
    )
    files = [
        make_source_file_row(d, *source)
        for d in (1, 2)
        for source in (("a", ACCIDENTS_CSV), ("o", OFFENCES_CSV))
    ]
    input_dir = write_tables(
        tmp_path, source_files=[*files, make_source_file_row(2, "holders", holders_csv)]
    )
    panel_df = file_panels.discovered_schema_panel(spark, input_dir)
    expected = [(1, None), (1, None), (2, 500), (2, None)]
    assert_same_rows(panel_df.select("district_id", "n_type500"), expected)


def test_schema_discovery_finds_new_sources_columns_and_types(spark, tmp_path):
    holders_csv = (
        "YR_MTH,DRI_LICENSE_HOLDER_TYPE_CODE,HELD,LAPSED\n202001,1,5,\n202001,9,6,7\n"
    )
    files = [
        make_source_file_row(1, "accidents", ACCIDENTS_CSV),
        make_source_file_row(1, "offences", OFFENCES_CSV),
        make_source_file_row(1, "holders", holders_csv),
        make_source_file_row(
            1, "Met Office", "YR_MTH,Rain (mm),NOTE,UNUSED\n202001,1.5,wet,NA\n"
        ),
        make_source_file_row(
            1, "works", "YR_MTH,NOTE,VCT_VEHICLE\n202002,bridge shut,2\n"
        ),
    ]
    panel_df = file_panels.discovered_schema_panel(
        spark, write_tables(tmp_path, source_files=files)
    )
    january, february = (
        row.asDict() for row in panel_df.orderBy("month_start").collect()
    )
    assert january == {
        "district_id": 1,
        "month_start": JANUARY,
        "vct_vehicle": 10,
        "no_issue_warn_8_14pt": 40,
        "held_type1": 5,
        "held_type9": 6,
        "lapsed_type9": 7,
        "rain_mm": 1.5,
        "note_met_office": "wet",
        "note_works": None,
        "vct_vehicle_2": None,
        "accident_rate": 0.25,
    }
    assert february["note_works"] == "bridge shut"


def test_records_differing_only_in_discovered_column_are_not_deduplicated(
    spark, tmp_path
):
    accidents_csv = "YR_MTH,VCT_VEHICLE,REMARK\n202001,10,draft\n202001,10,final\n"
    files = [
        make_source_file_row(1, "accidents", accidents_csv),
        make_source_file_row(1, "offences", OFFENCES_CSV),
    ]
    input_dir = write_tables(tmp_path, source_files=files)
    remarks_df = file_panels.discovered_schema_panel(spark, input_dir).select("remark")
    assert_same_rows(remarks_df, [("draft",), ("final",)])
    assert file_panels.rate_panel_from_files(spark, input_dir).count() == 1


def test_schema_discovery_raises_when_max_columns_is_exceeded(spark, awkward_dir):
    with pytest.raises(ValueError, match="more than 10"):
        file_panels.discovered_schema_panel(spark, awkward_dir, max_columns=10)


@pytest.fixture
def csv_paths(tmp_path):
    texts = {
        "accidents": ACCIDENTS_CSV + "202001,10,\n",
        "offences": '" YR_MTH ","NO_ISSUE_WARN_8_14PT","UNUSED"\r\n'
        '"202001","1,000",#\r\n202002,60.0,NA',
        "holders": "YR_MTH,DRI_LICENSE_HOLDER_TYPE_CODE,NO_VALID_LIC,NO_NOVER_3YR_EXP_LIC,"
        "NO_OVER_3YR_EXP_LIC\n202001,4,8,,\n",
    }
    for name, text in texts.items():
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8-sig", newline="")
    return {name: str(tmp_path / f"{name}.csv") for name in texts}


def test_panel_from_csv_files_on_disk(spark, csv_paths, tmp_path):
    panel_df = csv_import.rate_panel_from_csv(
        spark, csv_paths, output_dir=str(tmp_path / "out")
    )
    count_columns = [*layout.RATE_INPUTS, "no_valid_lic_type4"]
    assert panel_df.columns == [*layout.PANEL_KEY, *count_columns, layout.RATE]
    assert panel_df.collect() == [
        (0, JANUARY, 10, 1000, 8, 0.01),
        (0, FEBRUARY, 30, 60, None, 0.5),
    ]
    assert_same_rows(read_csv(spark, str(tmp_path / "out/panel")), panel_df)


@pytest.mark.parametrize(
    "text, error, message",
    [
        (ACCIDENTS_CSV + "Total,40,\n", RejectedRowsError, "Total"),
        (ACCIDENTS_CSV + "202003,many,\n", RejectedRowsError, "bad_vct_vehicle"),
        ("PERIOD,VCT_VEHICLE\n202001,1\n", MissingColumnsError, "YR_MTH"),
        ("YR_MTH,VCT_PDS\n202001,1\n", MissingColumnsError, "vct_vehicle"),
    ],
)
def test_csv_panel_raises_on_invalid_source(
    spark, csv_paths, tmp_path, text, error, message
):
    (tmp_path / "accidents.csv").write_text(text)
    with pytest.raises(error, match=message):
        csv_import.rate_panel_from_csv(
            spark, csv_paths, output_dir=str(tmp_path / "out")
        )


def test_csv_panel_preserves_strings_and_decimals_and_pivots_available_measures(
    spark, csv_paths, tmp_path
):
    (tmp_path / "classes.csv").write_text(
        "YR_MTH,CLASS,KM\n202001,A,1.5\n202001,B,2\n202001,C,2"
    )
    holders_csv = (
        "YR_MTH,DRI_LICENSE_HOLDER_TYPE_CODE,NO_VALID_LIC\n202001,1,8\n202001,2,9\n"
    )
    (tmp_path / "holders.csv").write_text(holders_csv)
    panel_df = csv_import.rate_panel_from_csv(
        spark, csv_paths | {"c": str(tmp_path / "classes.csv")}
    )
    assert_same_rows(
        panel_df.select("class", "km", "no_valid_lic_type1", "no_valid_lic_type2"),
        [("A", 1.5, 8, 9), ("B", 2.0, 8, 9), ("C", 2.0, 8, 9)],
    )


def test_csv_panel_quarantines_bad_districts_and_cells(spark, csv_paths, tmp_path):
    accidents_csv = "DISTRICT_ID,YR_MTH,VCT_VEHICLE,VCT_PDS\n0,202001,10,1\n,202001,9,1\n0,202002,30,?"
    (tmp_path / "accidents.csv").write_text(accidents_csv)
    panel_df = csv_import.rate_panel_from_csv(
        spark, csv_paths, output_dir=str(tmp_path), strict=False
    )
    assert_same_rows(panel_df.select("vct_vehicle", "vct_pds"), [(10, 1), (30, None)])
    rejected_df = read_published(spark, f"{tmp_path}/quarantine").select(
        "source", "reason"
    )
    assert_same_rows(
        rejected_df, [("accidents", "bad_district_id"), ("accidents", "bad_vct_pds")]
    )


def test_sources_on_disk_load_as_typed_tables(spark, tmp_path):
    records = [
        "202001,1,#,2,3",
        "202001,1,,2.0,3",
        '202002,"1,000",,12.5,"see\nnote"',
        "Total,,,,",
    ]
    (tmp_path / "s.csv").write_text("\n".join(["YR_MTH,A,A_INDI,B,C", *records]))
    tables = csv_import.typed_sources_from_csv(
        spark, {"s": f"{tmp_path}/s.csv"}, str(tmp_path)
    )
    assert tables["s"].dtypes[2:] == [("a", "bigint"), ("b", "double"), ("c", "string")]
    expected = [(0, JANUARY, 1, 2.0, "3"), (0, FEBRUARY, 1000, 12.5, "see\nnote")]
    assert_same_rows(tables["s"], expected)
    assert read_published(spark, f"{tmp_path}/quarantine").first().reason == "bad_month"


def test_large_file_is_split_into_partitions_with_stable_row_ids(spark, tmp_path):
    lines = [f"{n % 7},2020/1/{n % 28 + 1},0.5,{n % 1_000}" for n in range(9_000)]
    lines += [",2020/1/1,0.5,1", "1,2020/1/1,high,1.5"]
    (tmp_path / "a.csv").write_text(
        "\n".join(["DISTRICT_ID,DATE,ACCIDENT_RATE,PDS", *lines])
    )
    (tmp_path / "b.csv").write_text("DATE,ACCIDENT_RATE\n2020/1/1,0.5")
    split_session = spark.newSession()
    path = f"{tmp_path}/a.csv"
    split_session.conf.set("spark.sql.files.maxPartitionBytes", 16_000)
    split_session.conf.set("spark.sql.shuffle.partitions", 3)
    assert (
        read_cells(split_session, path)
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        >= 10
    )

    baseline_df = csv_import.observations_from_csv(
        spark, path, output_dir=str(tmp_path)
    )
    split_df = csv_import.observations_from_csv(split_session, path)
    assert_same_rows(baseline_df.drop("received_at"), split_df.drop("received_at"))
    other_file_df = csv_import.observations_from_csv(spark, f"{tmp_path}/b.csv")
    assert (
        baseline_df.union(other_file_df).select("row_id").distinct().count()
        == 9_001 + 1
    )
    rejected_df = read_published(spark, f"{tmp_path}/refused_cells").select(
        "column_name"
    )
    assert_same_rows(rejected_df, [("district_id",), ("accident_rate",), ("pds",)])
