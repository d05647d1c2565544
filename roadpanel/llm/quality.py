"""Score document quality from text statistics using two heuristic rules and boosted trees.

Statistics and scores are computed in the same pass over the texts, with no shuffle.
"""

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadpanel.llm.batches import Columns, add_columns_in_batches, sum_segments
from roadpanel.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from roadpanel.llm.documents import labelled_sample
from roadpanel.llm.words import WHITE_SPACE, Words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 5

# Model features as (numerator, denominator, monotonic constraint). A constraint of -1 means that
# increasing the feature can never increase the score.
FEATURES = (
    ("n_words", None, 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_short_words", "n_words", 0),
    ("n_stops", "n_words", 0),
    ("n_symbols", "n_words", -1),
    ("n_exclamations", "n_words", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_echoed_words", "n_words", -1),
)

_OUTPUT_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_SHORT_WORD_BYTES = 3


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 20_000,
) -> BoostedTrees:
    """Fit a classifier on up to ``max_documents`` labelled documents, with 1 as the positive class.

    Only their ``FEATURES`` are collected to the driver, not their text. If there are no labels,
    the model accepts every document.
    """
    sample = labelled_sample(documents, labels, label_col, max_documents)
    features_df = add_columns_in_batches(
        sample, _extract_feature_rows, "features array<double>"
    )
    table = features_df.select("draw", "label", "features").toArrow().sort_by("draw")
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_boosted_trees(
        features, table["label"].to_numpy(), [constraint for *_, constraint in FEATURES]
    )


def score_quality(
    documents: DataFrame,
    model: BoostedTrees,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_score: float = 0.5,
) -> DataFrame:
    """Add text statistics, a quality score and filter flags. Words are split on ASCII whitespace.

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (count of ``SYMBOLS``).
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: number of words covered by a five-word window that repeats in the text.
    * ``base_failed``: too few words or too many repeated words. Null and empty texts also fail.
    * ``quality_score``: the model's predicted probability.
    * ``kept``: both rules pass and the score is at least ``min_score``.

    The result depends only on the text, so duplicate rows get identical results.
    """
    stats_schema = ", ".join(f"{name} bigint" for name in _OUTPUT_STATISTICS)
    schema = f"{stats_schema}, base_failed boolean, kept boolean, quality_score double"
    score_fn = partial(_score_batch, model, min_words, max_repeat_percent, min_score)
    return add_columns_in_batches(documents, score_fn, schema)


def _score_batch(
    model: BoostedTrees,
    min_words: int,
    max_percent: int,
    min_score: float,
    texts: list[bytes],
) -> Columns:
    stats = _compute_text_statistics(texts)
    n_words = stats["n_words"]
    fails_rules = (n_words < min_words) | (
        100 * stats["n_repeat_words"] > max_percent * n_words
    )
    score = model.probability(_build_feature_matrix(stats))
    passes_filter = ~fails_rules & (score >= min_score)
    return stats | {
        "base_failed": fails_rules,
        "quality_score": score,
        "kept": passes_filter,
    }


def _extract_feature_rows(texts: list[bytes]) -> Columns:
    return {"features": list(_build_feature_matrix(_compute_text_statistics(texts)))}


def _build_feature_matrix(stats: dict[str, np.ndarray]) -> np.ndarray:
    ratios = [
        stats[numerator] / np.maximum(stats.get(denominator, 1), 1)
        for numerator, denominator, _ in FEATURES
    ]
    return np.column_stack(ratios)


def _compute_text_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    words = Words(texts, WHITE_SPACE)
    word_ids, _ = words.intern()
    byte_counts = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )

    def count_bytes(values: Iterable[int]) -> np.ndarray:
        return byte_counts[:, list(values)].sum(axis=1)

    lengths = words.stops - words.starts
    repeats_previous = (np.diff(word_ids, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    return {
        "n_words": words.counts,
        # Every UTF-8 code point has exactly one byte that is not a continuation byte.
        "word_chars": sum_segments(lengths, words.bounds)
        - count_bytes(range(0x80, 0xC0)),
        "n_symbols": count_bytes(SYMBOLS),
        "n_stops": count_bytes(b".,;:?"),
        "n_exclamations": count_bytes(b"!"),
        "n_capitals": count_bytes(range(ord("A"), ord("Z") + 1)),
        "n_digits": count_bytes(b"0123456789"),
        "n_lines": count_bytes(b"\n") + 1,
        "n_dup_lines": np.array([_count_duplicate_lines(text) for text in texts]),
        "n_short_words": sum_segments(lengths <= _SHORT_WORD_BYTES, words.bounds),
        "n_echoed_words": sum_segments(repeats_previous, words.bounds),
        "n_repeat_words": sum_segments(
            _flag_repeated_window_words(words, word_ids), words.bounds
        ),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _flag_repeated_window_words(words: Words, word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of words in repeated windows. Windows are compared exactly, not by hash."""
    starts = words.window_starts(REPEAT_WINDOW_WORDS)
    offsets = range(REPEAT_WINDOW_WORDS)
    key_parts = [
        words.owners[starts],
        *(word_ids[offset:][starts] for offset in offsets),
    ]
    keys = np.stack(key_parts, axis=1, dtype=np.int32)
    key_type = pa.binary(keys.itemsize * len(key_parts))
    windows = pa.Array.from_buffers(key_type, len(keys), [None, pa.py_buffer(keys)])
    window_ids = windows.dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    mask = np.zeros(len(words), bool)
    for offset in offsets:
        mask[repeated_starts + offset] = True
    return mask
