"""Pipeline stages that turn raw documents into training tokens.

Each stage takes ``(spark, documents, data_dir)``, and all except :func:`tokenize` preserve the
input columns. Unaffected documents pass through unchanged, and empty input produces empty output.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpanel.functions.names import quoted
from roadpanel.llm import bpe
from roadpanel.llm.decontamination import decontaminate
from roadpanel.llm.quality import fit_quality_model, score_quality
from roadpanel.llm.queries import default_vocabulary
from roadpanel.llm.secret_examples import generate_synthetic_findings
from roadpanel.llm.secret_scan import fit_secret_model, scan_secrets
from roadpanel.llm.simhash import drop_near_duplicates
from roadpanel.runtime import StagingScope, stage
from roadpanel.sources.inputs import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Documents that are mostly benchmark text are dropped, as the remainder is not worth keeping.
MAX_BENCHMARK_OVERLAP = 0.5


def run_stages(
    spark: SparkSession, stages: Iterable[Stage], data_dir: str
) -> DataFrame:
    """Run the stages in order on the ``documents`` table, materialising each result as Parquet.

    A stage's files are freed once the next finishes, so at most two results are stored at a time.
    """
    documents = read_table(spark, data_dir, "documents")
    previous_scope = StagingScope(spark)
    for stage_fn in stages:
        with StagingScope(spark) as current_scope:
            documents = stage(stage_fn(spark, documents, data_dir))
        previous_scope.free()
        previous_scope = current_scope
    return documents


def filter_quality(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents rejected by the quality rules or by a model trained on ``labels``.

    This includes documents with null or empty text.
    """
    model = fit_quality_model(documents, read_table(spark, data_dir, "labels"))
    return (
        score_quality(_nest_original_columns(documents), model)
        .filter("kept")
        .select("original.*")
    )


def deduplicate(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of SimHash near-duplicates."""
    return drop_near_duplicates(documents)


def remove_benchmark_text(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages found in ``benchmark``, and drop documents that consist mostly of them."""
    scanned = decontaminate(
        _nest_original_columns(documents), read_table(spark, data_dir, "benchmark")
    )
    low_overlap = scanned.filter(
        F.col("n_hit") <= MAX_BENCHMARK_OVERLAP * F.col("n_words")
    )
    return _restore_with_updated_text(
        low_overlap, F.col("n_hit") > 0, F.col("kept_text")
    )


def redact_secrets(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Replace credentials with a redaction marker. No documents are dropped."""
    model = fit_secret_model(generate_synthetic_findings(documents), corpus=documents)
    path_col = "original.source" if "source" in documents.columns else None
    scanned = scan_secrets(_nest_original_columns(documents), model, path_col)
    return _restore_with_updated_text(
        scanned, F.size("secrets") > 0, F.col("redacted_text")
    )


def tokenize(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's packed ``token_ids``, with SHA-256 hashes of ids and decoded text."""
    ranks = bpe.read_ranks(default_vocabulary())
    return bpe.encode(
        documents.select("doc_id", "text"), ranks, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _nest_original_columns(documents: DataFrame) -> DataFrame:
    """Nest all columns in an ``original`` struct so operator outputs cannot overwrite them."""
    original = F.struct(*map(quoted, documents.columns))
    return documents.select("doc_id", "text", original.alias("original"))


def _restore_with_updated_text(
    scanned: DataFrame, is_changed: Column, new_text: Column
) -> DataFrame:
    """Restore the original columns, updating ``text`` and ``n_chars`` for changed rows."""
    replacements = {"text": new_text, "n_chars": F.length(new_text)}

    def restore_column(name: str) -> Column:
        value = F.col("original")[name]
        if name in replacements:
            value = F.when(is_changed, replacements[name]).otherwise(value)
        return value.alias(name)

    return scanned.select(
        *map(restore_column, scanned.schema["original"].dataType.names)
    )
