"""Detect and remove evaluation benchmark passages from training documents.

The benchmark is compiled into a suffix automaton and broadcast, so documents are scanned without a
shuffle. A benchmark too large to broadcast is split into blocks, with one pass per block.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpanel.llm.batches import Columns, add_columns_in_batches, text_bytes
from roadpanel.llm.documents import (
    DOCUMENT_KEY,
    join_on_document_key,
    select_keyed_texts,
)
from roadpanel.llm.spans import SPANS_TYPE, remove_spans
from roadpanel.llm.suffix_automaton import SuffixAutomaton
from roadpanel.llm.words import Words, plain_words, build_vocabulary
from roadpanel.operators.reshape import union_all
from roadpanel.runtime import stage

_MATCH_COLUMN_TYPES = {"hit_words": SPANS_TYPE, "item_ids": "array<string>"}
_RESULT_COLUMN_TYPES = {
    "n_words": "bigint",
    "n_hit": "bigint",
    **_MATCH_COLUMN_TYPES,
    "removed_spans": SPANS_TYPE,
}

Span = tuple[int, int]


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    block_bytes: int = 2 * 2**20,
) -> DataFrame:
    """Remove passages that match a benchmark item (``item_id``, ``text``) from each document.

    A word sequence matches if it occurs in an item and has at least ``min_words`` words or covers
    at least the fraction ``min_coverage`` of it. ASCII case and punctuation are ignored. Adds:

    * ``n_words``, ``n_hit``, and ``hit_words``: the maximal matched spans, as word offsets.
    * ``item_ids``: the distinct ids of the matched items, as sorted strings.
    * ``removed_spans``, the same spans as byte offsets, and ``kept_text``, the text without them.

    Null or empty text has no words, and such an item matches nothing. Matches of an item with a
    null id are removed but not listed; duplicate ids are listed once. Duplicate documents get the
    same result. An automaton holds about ``block_bytes`` of items, which does not affect results.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and min_coverage above 0 and at most 1"
        )
    block_matches = []
    for block, is_last in _blocks(benchmark, block_bytes):
        matcher = _BenchmarkMatcher(block, min_words, min_coverage)
        if not is_last:
            scanned = _scan(_join_matches(select_keyed_texts(documents), []), matcher)
            block_matches.append(
                stage(
                    scanned.filter("n_hit > 0").select(
                        *DOCUMENT_KEY, *_MATCH_COLUMN_TYPES
                    )
                )
            )
    clean_text = remove_spans(text_bytes(), F.col("removed_spans")).cast("string")
    return _scan(_join_matches(documents, block_matches), matcher).withColumn(
        "kept_text", clean_text
    )


class _BenchmarkMatcher:
    """Matches texts against one block of benchmark items."""

    def __init__(self, block: pa.Table, min_words: int, min_coverage: float):
        item_words = map(plain_words, block["text"].to_pylist())
        items = [
            (i, words)
            for i, words in zip(block["item_id"].to_pylist(), item_words)
            if words
        ]
        word_ids: dict[bytes, int] = {}
        tokens = [
            [word_ids.setdefault(word, len(word_ids)) for word in words]
            for _, words in items
        ]
        window_sizes = [
            min(min_words, math.ceil(round(min_coverage * len(t), 9))) for t in tokens
        ]
        self._item_ids = [item_id for item_id, _ in items]
        self._vocabulary = build_vocabulary(word_ids)
        self._automaton = SuffixAutomaton(tokens, window_sizes)

    def scan(
        self, texts: list[bytes], prior_hits: pa.Array, prior_ids: pa.Array
    ) -> Columns:
        """Return the match results for each text, merged with those from earlier blocks."""
        words = Words.plain(texts)
        tokens = memoryview(words.find(self._vocabulary))
        rows = []
        for i, (prior_spans, ids) in enumerate(
            zip(prior_hits.to_pylist(), prior_ids.to_pylist())
        ):
            doc_slice = slice(words.bounds[i], words.bounds[i + 1])
            new_hits, new_ids = self._quoted_in(tokens[doc_slice])
            hits = _merge_overlapping_spans(
                new_hits + [(span["start"], span["stop"]) for span in prior_spans or ()]
            )
            ids = sorted(new_ids.union(ids or ()))
            starts, stops, offset = (
                words.starts[doc_slice],
                words.stops[doc_slice],
                words.text_starts[i],
            )
            byte_spans = [
                (starts[start] - offset, stops[stop - 1] - offset)
                for start, stop in hits
            ]
            n_hit = sum(stop - start for start, stop in hits)
            rows.append((len(starts), n_hit, hits, ids, byte_spans))
        return dict(zip(_RESULT_COLUMN_TYPES, zip(*rows)))

    def _quoted_in(self, tokens: memoryview) -> tuple[list[Span], set[str]]:
        hits, item_groups = [], set()
        for start, stop, items in self._automaton.quotations(tokens):
            hits.append((start, stop))
            item_groups.add(items)
        return hits, {
            self._item_ids[item] for items in item_groups for item in items
        } - {None}


def _merge_overlapping_spans(spans: list[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
        else:
            merged.append((start, stop))
    return merged


def _scan(documents: DataFrame, matcher: _BenchmarkMatcher) -> DataFrame:
    broadcast_matcher = documents.sparkSession.sparkContext.broadcast(matcher)
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_COLUMN_TYPES.items()
    )
    inputs = [text_bytes(), *map(F.col, _MATCH_COLUMN_TYPES)]
    return add_columns_in_batches(
        documents, lambda *batch: broadcast_matcher.value.scan(*batch), schema, *inputs
    )


def _join_matches(documents: DataFrame, block_matches: list[DataFrame]) -> DataFrame:
    """Join the matches from earlier passes to each document."""
    if not block_matches:
        return documents.withColumns(
            {n: F.lit(None).cast(t) for n, t in _MATCH_COLUMN_TYPES.items()}
        )
    aggregations = (
        F.flatten(F.collect_set(name)).alias(name) for name in _MATCH_COLUMN_TYPES
    )
    return join_on_document_key(
        documents, union_all(block_matches).groupBy(*DOCUMENT_KEY).agg(*aggregations)
    )


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[tuple[pa.Table, bool]]:
    """Hash-partition distinct items by the target block size and yield ``(block, is_last)``."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    )
    items = stage(items.distinct())
    (n_bytes,) = items.agg(F.sum(F.octet_length("text") + 1)).first()
    n_blocks = math.ceil((n_bytes or 1) / block_bytes)
    for block_id in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        yield block.toArrow(), block_id == n_blocks - 1
