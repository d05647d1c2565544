"""Corpus-level queries. Each applies one operator to the tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpanel.llm import bpe
from roadpanel.llm.chat import format_chats
from roadpanel.llm.decontamination import decontaminate
from roadpanel.llm.licences import scan_licences
from roadpanel.llm.quality import fit_quality_model, score_quality
from roadpanel.llm.secret_examples import generate_synthetic_findings
from roadpanel.llm.secret_scan import fit_secret_model, scan_secrets
from roadpanel.llm.simhash import fingerprint_hex, group_near_duplicates
from roadpanel.llm.suffix_dedup import drop_repeated_substrings
from roadpanel.llm.toxicity import fit_toxicity_model, score_toxicity
from roadpanel.llm.unit_dedup import drop_repeated_units
from roadpanel.sources.inputs import read_table

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
HOLDOUT_FOLDS = 5


def default_vocabulary() -> Path:
    """Return the path to the multilingual vocabulary under ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum ID in its near-duplicate group."""
    groups = group_near_duplicates(_read_texts(spark, data_dir))
    fingerprint = fingerprint_hex(F.col("fingerprint")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id", "group_size")


def token_round_trip(
    spark: SparkSession, data_dir: str, *, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token IDs and decoded text."""
    ranks = bpe.read_ranks(vocabulary or default_vocabulary())
    return bpe.encode(_read_texts(spark, data_dir), ranks, round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on ``labels`` and return per-document statistics and filter results."""
    documents = _read_texts(spark, data_dir)
    model = fit_quality_model(documents, read_table(spark, data_dir, "labels"))
    return score_quality(documents, model).drop("text")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each logged conversation as canonical JSON, with no tool definitions."""
    return format_chats(read_table(spark, data_dir, "conversations"), tools={})


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by 200-byte substrings repeated in the corpus."""
    deduplicated = drop_repeated_substrings(_read_texts(spark, data_dir))
    n_removed = _sum_span_lengths(F.col("removed_spans"))
    return deduplicated.select(
        "doc_id",
        (F.length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        _array_length("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a fifth of the labels from training."""
    documents = _read_texts(spark, data_dir)
    is_holdout = (F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_FOLDS).eqNullSafe(0)
    model = fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "offending_sentences",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and sentences, keeping the first occurrence in document ID order."""
    return drop_repeated_units(_read_texts(spark, data_dir), sentences=True).select(
        "doc_id",
        _array_length("removed_spans").alias("n_removed"),
        _sum_span_lengths(F.col("removed_spans")).alias("n_removed_bytes"),
        "removed_spans",
        F.col("kept_text").alias("text"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap with ``benchmark``, and which items match."""
    scanned = decontaminate(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return scanned.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_length("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def secret_findings(
    spark: SparkSession, data_dir: str, *, reviewed: str | None = None
) -> DataFrame:
    """Return the detected credential spans and the redacted text for each document.

    The model is trained on the Parquet table at ``reviewed`` if given, else on synthetic examples.
    """
    documents = read_table(spark, data_dir, "documents")
    labelled_findings = (
        spark.read.parquet(reviewed)
        if reviewed
        else generate_synthetic_findings(documents)
    )
    model = fit_secret_model(labelled_findings, corpus=documents)
    return scan_secrets(documents, model, path="source").select(
        "doc_id",
        "n_candidates",
        _array_length("secrets").alias("n_secrets"),
        "secrets",
        F.col("redacted_text").alias("text"),
    )


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its declared licences using exact phrase and template matching."""
    return scan_licences(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_length("phrases").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("phrases.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "matches",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _array_length(col_name: str) -> Column:
    return F.size(col_name).cast("bigint")


def _sum_span_lengths(spans: Column) -> Column:
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans, zero, lambda acc, span: acc + span["stop"] - span["start"]
    )
