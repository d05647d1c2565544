"""Helpers for joining results to documents of any schema and sampling labelled documents."""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpanel.functions.names import quoted
from roadpanel.functions.numeric import uniform_draw
from roadpanel.operators.joins import null_safe_join
from roadpanel.runtime import stage

# Ids may be null or duplicated, so the document key combines the id with a hash of the text.
DOCUMENT_KEY = ("doc_id", "text_hash")

_SAMPLE_MARGIN = 100
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_hash() -> Column:
    """Return the ``text_hash`` column of ``DOCUMENT_KEY``."""
    return F.xxhash64("text").alias("text_hash")


def select_keyed_texts(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``DOCUMENT_KEY``, ``text`` and the given expressions."""
    return documents.select("doc_id", text_hash(), "text", *extra_columns)


def make_temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(name for i in count() if (name := f"_work{i}") not in existing_names)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once per row and expand its fields into top-level columns."""
    temp_name = make_temp_column_name(df)
    packed = df.withColumn(temp_name, struct)
    fields = packed.schema[temp_name].dataType.names
    return packed.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def let(body: Callable[..., Column], *values: Column) -> Column:
    """Evaluate values once for ``body``. Catalyst would recompute them per element in a lambda."""
    bindings = F.struct(*(value.alias(f"value{i}") for i, value in enumerate(values)))
    results = F.transform(
        F.array(bindings),
        lambda row: body(*(row[f"value{i}"] for i in range(len(values)))),
    )
    return results[0]


def join_back(
    df: DataFrame, results: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to results that have one row per join key and grow with the corpus.

    Uses a shuffled hash join regardless of size, so rows are never sorted or broadcast. The results
    are materialized first so that Spark can split partitions skewed by a hot key.
    """
    return null_safe_join(
        df, materialize_and_cleanup(results).hint("shuffle_hash"), on, how
    )


def materialize_and_cleanup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and let Spark eagerly delete the shuffle files it no longer needs."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        return stage(df)
    finally:
        if previous_value != "true":
            conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)


def join_on_document_key(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join results with one row per ``DOCUMENT_KEY``; unmatched documents get nulls."""
    document_struct = F.struct(*map(quoted, documents.columns)).alias("document")
    packed = documents.select("doc_id", text_hash(), document_struct)
    columns = {
        name.lower(): F.col("document")[name].alias(name) for name in documents.columns
    }
    columns |= {
        name: F.col(name) for name in results.columns if name not in DOCUMENT_KEY
    }
    return join_back(packed, results, DOCUMENT_KEY).select(*columns.values())


def bounded_sample(df: DataFrame, key: Sequence[str], size: int) -> DataFrame:
    """Sample up to ``size`` rows by taking those with the lowest key hash, ``draw``.

    Keys must be unique. Only about ``2 * size`` rows are sorted, regardless of table size.
    """
    hashed = df.withColumn("draw", uniform_draw(key, seed=0))
    candidates = hashed.filter(F.col("draw") * df.count() < 2 * size + _SAMPLE_MARGIN)
    return candidates.orderBy("draw").limit(size)


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_column: str, max_documents: int
) -> DataFrame:
    """Sample up to ``max_documents`` labelled documents as ``doc_id``, ``text`` and 0/1 ``label``.

    Sampling uses a hash of the id, returned as ``draw``. Null ids and labels are skipped. Multiple
    labels for an id are resolved by majority vote, with ties going to 1. If an id has multiple
    texts, the one that sorts first is used.
    """
    majority_labels = (
        labels.select("doc_id", F.col(label_column).cast("int").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg((F.avg("label") >= 0.5).cast("int").alias("label"))
    )
    sampled_labels = bounded_sample(majority_labels, ["doc_id"], max_documents)
    labelled = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return labelled.groupBy("doc_id", "label", "draw").agg(F.min("text").alias("text"))
