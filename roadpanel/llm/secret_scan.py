"""Detect and redact credentials.

Regex matching produces many false positives, such as hashes, identifiers and long words. A random
forest trained on labelled findings filters them out. The forest is fitted with MLlib and compiled
to CASE expressions, so a scan is a single projection with no Python UDFs or shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpanel.functions.names import ColumnOrName, column
from roadpanel.llm.documents import (
    expand_struct,
    bounded_sample,
    let,
    make_temp_column_name,
)
from roadpanel.llm.secret_candidates import (
    LONGEST_WORD,
    SHORTEST_WORD,
    extract_candidate_features,
    with_candidates,
)
from roadpanel.runtime import stage

REDACTION = "[SECRET]"

# Common words in identifiers and placeholders, regardless of the corpus language.
CODE_WORDS = """
    access account admin api application auth base change client config connection data database
    default dummy example factory file get handler here host index insert key local manager name
    none null pass password placeholder project replace request response sample secret server
    service set source string test the this todo token user value word your
""".split()

_TREE_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class SecretModel:
    """A dictionary for feature extraction, and trees compiled to SQL over a ``features`` array."""

    dictionary: frozenset[str]
    trees: tuple[str, ...]


def fit_secret_model(
    findings: DataFrame,
    max_findings: int = 20_000,
    dictionary_words: int = 400,
    n_trees: int = 15,
    max_depth: int = 8,
    seed: int = 42,
    corpus: DataFrame | None = None,
) -> SecretModel:
    """Fit a random forest on up to ``max_findings`` distinct findings, sampled by hash.

    Each finding has a ``value``, ``before`` and ``after`` context, a ``path`` and an ``is_secret``
    label. Rows with a null value or label are dropped; if none remain, the model classifies every
    candidate as a secret.

    The dictionary is ``CODE_WORDS`` plus the ``dictionary_words`` most frequent words in
    ``corpus``, or in the context of all valid findings if no corpus is given. Sampling applies only
    to fitting the forest.
    """
    context_cols = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("before", "after")
    ]
    valid_findings = findings.dropna(subset=["value", "is_secret"])
    valid_findings = valid_findings.select(
        "value", *context_cols, "path", F.col("is_secret").cast("double")
    )
    valid_findings = stage(valid_findings.distinct())
    sample = stage(bounded_sample(valid_findings, valid_findings.columns, max_findings))
    if sample.isEmpty():
        return SecretModel(frozenset(CODE_WORDS), ("1",))

    if corpus is None:
        corpus = valid_findings.select(
            F.concat_ws(" ", "before", "after").alias("text")
        )
    dictionary = frozenset(
        [*CODE_WORDS, *_get_most_frequent_words(corpus, dictionary_words)]
    )
    features = extract_candidate_features(
        F.struct("value", "before", "after"), F.col("path"), dictionary
    )
    train_df = sample.select(array_to_vector(features).alias("features"), "is_secret")
    forest = RandomForestClassifier(
        labelCol="is_secret",
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="0.5",
        seed=seed,
    ).fit(stage(train_df))
    tree_dumps = (
        map(str.strip, tree.toDebugString.splitlines()[1:]) for tree in forest.trees
    )
    return SecretModel(dictionary, tuple(map(_tree_to_sql, tree_dumps)))


def scan_secrets(
    documents: DataFrame,
    model: SecretModel,
    path: ColumnOrName | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``n_candidates``, ``secrets`` and ``redacted_text`` (secrets replaced by ``REDACTION``).

    Each secret is a character span whose ``score``, the fraction of trees voting for it, is at
    least ``min_score``. ``path`` is the document's source path and may be null. Null or empty text
    has no candidates and is left unchanged. Each row is scored independently, including duplicates.
    """
    path_col = F.lit(None) if path is None else column(path)

    def extract_features(candidates: Column, segments: Column) -> Column:
        def with_features(candidate: Column) -> Column:
            return candidate.withField(
                "features",
                extract_candidate_features(candidate, path_col, model.dictionary),
            )

        candidates_with_features = F.transform(candidates, with_features)
        return F.struct(
            candidates_with_features.alias("candidates"), segments.alias("stretches")
        )

    # A generator is evaluated once per row, however Catalyst rewrites the surrounding projections.
    parsed_col = make_temp_column_name(documents)
    parsed = F.explode(F.array(with_candidates(F.col("text"), extract_features)))
    score_sql = f"({' + '.join(model.trees)}) / {len(model.trees)}"
    scores = F.expr(
        f"transform({parsed_col}.candidates.features, features -> {score_sql})"
    )
    scan_result = let(
        lambda bound_scores: _build_scan_result(
            F.col(parsed_col), bound_scores, min_score
        ),
        scores,
    )
    return expand_struct(documents.withColumn(parsed_col, parsed), scan_result).drop(
        parsed_col
    )


def _build_scan_result(parsed: Column, scores: Column, min_score: float) -> Column:
    def build_span(candidate: Column, score: Column) -> Column:
        stop = candidate["start"] + F.length(candidate["value"])
        return F.struct(
            candidate["start"].alias("start"), stop.alias("stop"), score.alias("score")
        )

    def redact_if_secret(candidate: Column, score: Column) -> Column:
        return F.when(score >= min_score, REDACTION).otherwise(candidate["value"])

    spans, values = (
        F.zip_with(parsed["candidates"], scores, fn)
        for fn in (build_span, redact_if_secret)
    )
    redacted_parts = F.zip_with(
        parsed["stretches"],
        values,
        lambda segment, value: F.concat_ws("", segment, value),
    )
    return F.struct(
        F.size(scores).cast("bigint").alias("n_candidates"),
        F.filter(spans, lambda span: span["score"] >= min_score).alias("secrets"),
        F.when(F.isnotnull("text"), F.concat_ws("", redacted_parts)).alias(
            "redacted_text"
        ),
    )


def _get_most_frequent_words(corpus: DataFrame, n_words: int) -> list[str]:
    pattern = F.lit(rf"(?U)\b[a-z]{{{SHORTEST_WORD},{LONGEST_WORD}}}\b")
    text = F.make_valid_utf8(F.col("text").cast("string"))
    words = F.regexp_extract_all(F.lower(text), pattern, 0)
    counts = corpus.select(F.explode(words).alias("word")).groupBy("word").count()
    return [
        row.word
        for row in counts.orderBy(F.desc("count"), "word").limit(n_words).collect()
    ]


def _tree_to_sql(outline: Iterator[str]) -> str:
    """Parse one subtree from MLlib ``toDebugString`` lines and compile it to a SQL expression.

    A split node consists of an If line, the left subtree, an Else line and the right subtree.
    """
    line = next(outline)
    split = _TREE_SPLIT_PATTERN.fullmatch(line)
    if split is None:
        return str(int(float(line.removeprefix("Predict: "))))
    left_sql = _tree_to_sql(outline)
    _else = next(outline)
    right_sql = _tree_to_sql(outline)
    return f"CASE WHEN features[{split[1]}] <= {split[2]}D THEN {left_sql} ELSE {right_sql} END"
