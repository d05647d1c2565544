"""Tests for JVM code generation and scratch directory usage when building the panel."""

import re

import pytest

from roadpanel import runtime
from roadpanel.operators.cell_types import (
    CELL_PARSERS,
    PARSE_ERRORS_COL,
    parse_typed_columns,
)
from roadpanel.plans import analysis, landed
from roadpanel.runtime import create_local_dataframe, stage
from roadpanel.sources.files import resolve_hadoop_path
from tests.physical_plans import explain_plan
from tests.test_preparation_load import JIT_METHOD_SIZE_LIMIT

# Synthetic test values, most of them intentionally malformed.
CELLS = [
    "12",
    " -1,234.0 ",
    "12.5",
    "1e3",
    "+5",
    "5\n",
    "N/A",
    "",
    None,
    "3000000000",
    "9" * 20,
]


@pytest.mark.parametrize("kind", CELL_PARSERS)
def test_narrow_schema_parsing_uses_codegen_and_matches_wide_schema(spark, kind):
    names = [f"c{i}" for i in range(40)]
    schema = ", ".join(f"{name} string" for name in names)
    raw_df = stage(
        create_local_dataframe(
            spark, [[cell] * len(names) for cell in CELLS], schema
        ).coalesce(1)
    )
    narrow_df, wide_df = (
        parse_typed_columns(raw_df, dict.fromkeys(cols, kind))
        for cols in (names[:8], names)
    )
    assert re.search(r"\*\(\d+\) Generate", explain_plan(narrow_df))
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        explain_plan(narrow_df.drop(PARSE_ERRORS_COL), "codegen"),
    )
    assert max(map(int, method_sizes)) <= JIT_METHOD_SIZE_LIMIT
    assert narrow_df.collect() == [
        (*row[:8], row[PARSE_ERRORS_COL][:8]) for row in wide_df.collect()
    ]


def test_numeric_and_string_district_ids_parse_identically(spark):
    ids = [-(2**63), -1, 0, 2**63 - 1]
    schema = "district_id bigint, yr_mth string, pds string, received_at timestamp"
    numeric_df = create_local_dataframe(
        spark, [(n, "202001", "1", None) for n in [*ids, None]], schema
    )
    for df in (
        numeric_df,
        numeric_df.withColumn("district_id", numeric_df.district_id.cast("string")),
    ):
        source = landed.land_source("casualty_counts", df, types={"pds": "bigint"})
        assert sorted(row.district_id for row in source.reports.collect()) == ids
        assert [row.reason for row in source.refused.collect()] == ["bad_district_id"]


def test_build_panel_cleans_up_staging_dirs(spark, awkward_dir, tmp_path, monkeypatch):
    def spy_fresh_dir(session, label):
        staging_dirs.append(staging_dir := original_fresh_dir(session, label))
        return staging_dir

    staging_dirs = []
    original_fresh_dir = runtime.fresh_dir
    monkeypatch.setattr(runtime, "fresh_dir", spy_fresh_dir)
    analysis.build_panel(spark, awkward_dir, str(tmp_path))
    hadoop_paths = [
        resolve_hadoop_path(spark, staging_dir) for staging_dir in staging_dirs
    ]
    assert hadoop_paths and not any(
        file_system.exists(path) for file_system, path in hadoop_paths
    )
    assert spark.read.parquet(f"{tmp_path}/rows").count() > 0
