"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, redact, tokenize."""

from pyspark.sql import DataFrame, SparkSession

from roadpanel.llm import stages

STAGES: list[tuple[str, stages.Stage]] = [
    ("quality_rules", stages.filter_quality),
    ("simhash_near_dedup", stages.deduplicate),
    ("benchmark_decontamination", stages.remove_benchmark_text),
    ("secret_scan", stages.redact_secrets),
    ("bpe_tokens", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table in ``sf_dir`` and return the final output."""
    return stages.run_stages(spark, (stage for _, stage in STAGES), sf_dir)
