import re
from collections import Counter

import numpy as np

from roadpanel.llm.boosted_trees import fit_boosted_trees
from roadpanel.llm.quality import fit_quality_model, score_quality
from roadpanel.llm.queries import quality_verdicts
from roadpanel.runtime import create_local_dataframe
from roadpanel.sources.inputs import read_table
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents_from_texts,
    read_texts,
)
from tests.physical_plans import count_shuffles, explain_plan

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def compute_text_statistics(text: str) -> tuple:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_statistics_match_python_reference(spark, corpus_dir):
    rows = quality_verdicts(spark, corpus_dir).collect()
    expected = [
        (i, *compute_text_statistics(text)) for i, text in read_texts(corpus_dir)
    ]
    assert_same_rows([row[:7] for row in rows], expected)
    assert all(
        row.kept == (row.quality_score >= 0.5 and not row.base_failed) for row in rows
    )


def test_quality_model_is_accurate_on_holdout_set(spark, sample_dir):
    documents_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(documents_df, labels_df.filter("doc_id % 2 = 0"))
    scored_df = score_quality(documents_df, model)
    holdout_rows = scored_df.join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    ).collect()
    assert (
        np.mean([(row.quality_score >= 0.5) == row.quality for row in holdout_rows])
        > 0.97
    )
    assert count_shuffles(scored_df) == 0
    assert explain_plan(scored_df.filter("kept")).count("ArrowEvalPython") == 1


def test_falls_back_to_exact_rule_thresholds_without_labels(spark):
    def make_distinct_words(n: int) -> str:
        return " ".join(map(str, range(n)))

    repeated_ngram = "a b c d e a b c d e "
    texts = [
        make_distinct_words(9),
        make_distinct_words(10),
        repeated_ngram + make_distinct_words(40),
        repeated_ngram + make_distinct_words(39),
    ]
    documents_df = make_documents_from_texts(spark, texts)
    model = fit_quality_model(
        documents_df, create_local_dataframe(spark, [], "doc_id bigint, quality int")
    )
    scored_rows = collect_sorted_by_id(score_quality(documents_df, model))
    assert [row.kept for row in scored_rows] == [False, True, True, False]


def test_monotonic_constraints_hold_for_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((2_000, 3))
    signal = np.sin(12 * features).sum(axis=1) + 3 * (features[:, 0] - features[:, 1])
    model = fit_boosted_trees(features, (signal > 0).astype(int), [1, -1, 0], depth=4)

    def compute_score_deltas(feature_index: int) -> np.ndarray:
        points = np.repeat(rng.random((50, 3)), 100, axis=0)
        points[:, feature_index] = np.tile(np.linspace(0, 1, 100), 50)
        return np.diff(model.probability(points).reshape(50, 100))

    increasing, decreasing, unconstrained = map(compute_score_deltas, range(3))
    assert increasing.min() >= -1e-12 and increasing.max() > 0.05
    assert decreasing.max() <= 1e-12 and decreasing.min() < -0.05
    assert unconstrained.min() < -0.05 and unconstrained.max() > 0.05


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).random((3_000, 2))
    labels = (features[:, 0] > 0.3) != (features[:, 1] > 0.6)
    model = fit_boosted_trees(features[:2_000], labels[:2_000].astype(int), [0, 0])
    assert np.mean((model.probability(features[2_000:]) > 0.5) == labels[2_000:]) > 0.97
