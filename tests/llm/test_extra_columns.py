"""Test operators with extra input columns that collide with their output and temporary columns."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpanel.llm import bpe
from roadpanel.llm.chat import format_chats
from roadpanel.llm.decontamination import decontaminate
from roadpanel.llm.licences import scan_licences
from roadpanel.llm.quality import fit_quality_model, score_quality
from roadpanel.llm.secret_scan import SecretModel, scan_secrets
from roadpanel.llm.simhash import drop_near_duplicates
from roadpanel.llm.suffix_dedup import drop_repeated_substrings
from roadpanel.llm.toxicity import fit_toxicity_model, score_toxicity
from roadpanel.llm.unit_dedup import drop_repeated_units
from roadpanel.runtime import run_concurrently
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents_from_rows, generate_text

CONFLICTING_COLUMNS = """
    _work0 _work1 _rows _right_doc_id _right_text_hash document text_hash count label draw features
    fingerprint root token_ids N_TOKENS decoded n_words kept Score rank units start runs routes
    removed_spans kept_text kept_bytes hit_words item_ids secrets redacted_text matches phrases
    place json part call_id
""".split()
PASSTHROUGH_COLUMN = "odd.`name"
RANKS = {bytes([byte]): byte for byte in range(256)}


def add_labels(documents_df: DataFrame) -> DataFrame:
    return documents_df.withColumns(
        {name: F.col("doc_id") % 2 for name in ("quality", "toxic")}
    )


def as_messages(documents_df: DataFrame) -> DataFrame:
    return documents_df.selectExpr(
        "*", "1 AS conv_id", "doc_id AS turn", "'user' AS role"
    )


OPERATORS = {
    "simhash": drop_near_duplicates,
    "bpe": lambda df: bpe.decode(bpe.encode(df, RANKS), RANKS),
    "quality": lambda df: score_quality(df, fit_quality_model(df, add_labels(df))),
    "chat": lambda df: format_chats(as_messages(df), {}),
    "suffixes": drop_repeated_substrings,
    "toxicity": lambda df: score_toxicity(df, fit_toxicity_model(df, add_labels(df))),
    "lines": drop_repeated_units,
    "benchmark": lambda df: decontaminate(
        df, df.withColumn("item_id", F.lit(1)), block_bytes=500
    ),
    "secrets": lambda df: scan_secrets(
        df, SecretModel(frozenset(["the"]), ("features[0]",))
    ),
    "licences": scan_licences,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through_without_affecting_results(spark, name):
    shared_text = f"{generate_text(0, 60)} internationalisation under the MIT license"
    base_df = make_documents_from_rows(
        spark,
        [
            (1, shared_text),
            (1, shared_text),
            (2, shared_text),
            (3, generate_text(1, 60)),
            (4, None),
        ],
    )
    extra_columns = {
        name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, PASSTHROUGH_COLUMN]
    }
    expected, result = run_concurrently(
        spark,
        lambda: OPERATORS[name](base_df).toArrow(),
        lambda: OPERATORS[name](base_df.withColumns(extra_columns)).toArrow(),
    )
    assert_same_rows(result.select(expected.column_names), expected)
    if "text" in expected.column_names:
        passthrough_columns = [
            name for name in extra_columns if name.lower() not in expected.column_names
        ]
        assert sorted(result.column_names) == sorted(
            [*expected.column_names, *passthrough_columns]
        )
        assert all(
            set(result[name].to_pylist()) == {"mine"} for name in passthrough_columns
        )
