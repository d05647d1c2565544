"""Tests for the size of generated JVM methods when preprocessing many features."""

import re

from roadpanel.models.features import (
    FEATURES_COL,
    FeatureSet,
    fit_preprocessing_pipeline,
)
from roadpanel.runtime import stage
from tests.physical_plans import explain_plan

JIT_METHOD_SIZE_LIMIT = 8_000


def test_binning_many_features_stays_within_jit_method_size_limit(spark):
    names = [f"x{i}" for i in range(35)]
    df = stage(spark.range(8).selectExpr(*(f"int(id % 4) AS {name}" for name in names)))
    prepared = (
        fit_preprocessing_pipeline(df, FeatureSet(names), bins=4)
        .transform(df)
        .select(FEATURES_COL)
    )
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain_plan(prepared, "codegen")
    )
    assert max(map(int, method_sizes)) <= JIT_METHOD_SIZE_LIMIT
    actual = sorted(row[FEATURES_COL].toArray().tolist() for row in prepared.collect())
    assert actual == [[n // 2] * 35 for n in range(8)]
