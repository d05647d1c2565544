import hashlib
import re
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from roadpanel.llm.decontamination import decontaminate
from roadpanel.llm.queries import benchmark_overlap
from roadpanel.llm.suffix_automaton import SuffixAutomaton
from roadpanel.runtime import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    BENCHMARK,
    collect_sorted_by_id,
    make_documents_from_texts,
    make_documents_from_rows,
    make_edge_case_documents,
    read_rows,
    read_texts,
)
from tests.physical_plans import count_shuffles

TOKENS = st.lists(st.integers(0, 2), min_size=1, max_size=14)


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def make_benchmark_df(spark, rows):
    return create_local_dataframe(spark, rows, "item_id bigint, text string")


def test_overlap_matches_brute_force_ngram_lookup(spark, corpus_dir):
    ngram_index = defaultdict(set)
    for item_id, text in read_rows(corpus_dir, "benchmark", "item_id", "text"):
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item_id)
    expected = []
    for doc_id, text in read_texts(corpus_dir):
        words = tokenize_words(text)
        hit_positions = set()
        item_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if matches := ngram_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    item_ids.update(str(item) for item in matches if item is not None)
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    result_df = benchmark_overlap(spark, corpus_dir)
    assert count_shuffles(result_df) == 0
    assert_same_rows(result_df, expected)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.tuples(TOKENS, st.integers(1, 6))),
    st.lists(st.integers(-1, 2), max_size=40),
)
def test_suffix_automaton_matches_brute_force_search(entries, stream):
    items = [t for t, _ in entries]
    window_sizes = [min(size, len(t)) for t, size in entries]
    expected = {
        (start, start + size, item)
        for item, (tokens, size) in enumerate(zip(items, window_sizes))
        for start in range(len(stream))
        for offset in range(len(tokens) - size + 1)
        if stream[start : start + size] == tokens[offset : offset + size]
    }
    matches = SuffixAutomaton(items, window_sizes).quotations(stream)
    assert {
        (start, stop, item)
        for start, stop, matched_items in matches
        for item in matched_items
    } == expected


def test_removes_spans_meeting_length_or_coverage_threshold(spark):
    benchmark_df = make_benchmark_df(
        spark, [(1, "a b c d e f g h i j k l"), (2, "u v w x")]
    )
    documents_df = make_documents_from_texts(
        spark, ["é: B, c d E f!", "b c d e", "so V-W-X.", "v w"]
    )
    rows = collect_sorted_by_id(
        decontaminate(documents_df, benchmark_df, min_words=5, min_coverage=0.75)
    )
    assert [row.kept_text for row in rows] == ["é: !", "b c d e", "so .", "v w"]
    assert [row.item_ids for row in rows] == [["1"], [], ["2"], []]
    assert (rows[0].hit_words, rows[0].removed_spans) == ([(1, 6)], [(4, 14)])


def test_result_is_independent_of_benchmark_block_size(spark):
    documents_df = make_documents_from_rows(spark, make_edge_case_documents())
    benchmark_df = make_benchmark_df(spark, BENCHMARK)
    multi_block_df = decontaminate(documents_df, benchmark_df, block_bytes=70)
    assert_same_rows(multi_block_df, decontaminate(documents_df, benchmark_df))
