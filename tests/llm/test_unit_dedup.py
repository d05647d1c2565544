import re
import string
import unicodedata
from collections import Counter

from pyspark.sql import functions as F

from roadpanel.llm import unit_dedup
from roadpanel.llm.documents import join_back
from roadpanel.llm.queries import deduplicated_lines
from roadpanel.llm.unit_dedup import drop_repeated_units
from roadpanel.sources.files import exists
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents_from_texts,
    make_documents_from_rows,
    read_texts,
)


def split_units(
    text: str, pattern: str, start: int, stop: int
) -> list[tuple[str, range]]:
    return [
        (normalized, range(*match.span()))
        for match in re.compile(pattern).finditer(text, start, stop)
        if (
            normalized := " ".join(
                unicodedata.normalize("NFKC", match[0]).casefold().split()
            )
        )
    ]


def split_lines(text: str) -> list[tuple[str, range]]:
    return split_units(text, r"[^\n]*\n?", 0, len(text))


def split_sentences(text: str) -> list[tuple[str, range]]:
    sentences = []
    for line, span in split_lines(text):
        body = text[span.start : span.stop].rstrip(string.whitespace)
        parts = split_units(
            text, r"(?a).*?[.!?]\s+|.+", span.start, span.start + len(body)
        )
        sentences += parts if len(parts) > 1 else [(line, span)]
    return sentences


def find_unit_windows(units: list[tuple[str, range]]):
    """Yield the full sequence, then each window of 30+ characters with fewer than 30 between its end units."""
    if units:
        yield tuple(zip(*units))
    for first in range(len(units)):
        for last in range(first, len(units)):
            unit_texts, spans = zip(*units[first : last + 1])
            if len(" ".join(unit_texts[1:-1])) >= 30:
                break
            if len(" ".join(unit_texts)) >= 30:
                yield unit_texts, spans


def test_dedup_matches_sequential_reference_in_id_order(spark, corpus_dir):
    rows = read_texts(corpus_dir)
    first_seen = {}
    deduped = {}
    texts = {text for _, text in rows if split_lines(text)}
    counts = Counter(line for text in texts for line in dict(split_lines(text)))
    frequent_lines = {
        line for line, n in counts.items() if n >= 3 + len(texts) // 2 ** len(line)
    }

    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, removed_offsets = split_lines(text), set()
        windows = [(line, [span]) for line, span in lines if line in frequent_lines]
        windows += [
            *find_unit_windows(lines),
            *find_unit_windows(split_sentences(text)),
        ]
        for content, spans in sorted(windows, key=lambda window: window[1][0].start):
            occurrence = (doc_id, text, spans[0].start)
            if first_seen.setdefault(content, occurrence) != occurrence:
                removed_offsets.update(*spans)
        deduped[doc_id, text] = "".join(
            char for i, char in enumerate(text) if i not in removed_offsets
        )
    expected = [
        (row[0], deduped[row], len(row[1].encode()) - len(deduped[row].encode()))
        for row in rows
    ]
    result_df = deduplicated_lines(spark, corpus_dir)
    assert_same_rows(result_df.select("doc_id", "text", "n_removed_bytes"), expected)


def test_removed_spans_use_original_offsets_and_reference_first_occurrence(spark):
    texts = ["ok\nÉté ﬁn\nété fin", "ok\n  ÉTÉ \t FIN\r\nrest"]
    first, second = collect_sorted_by_id(
        drop_repeated_units(make_documents_from_texts(spark, texts), min_chars=3)
    )
    assert (first.kept_text, first.removed_spans) == ("ok\nÉté ﬁn\n", [(14, 23, 0, 3)])
    assert (second.kept_text, second.removed_spans) == (
        "rest",
        [(0, 3, 0, 0), (3, 18, 0, 3)],
    )


def test_removes_duplicate_passage_of_short_lines_regardless_of_context(spark):
    passage = "flour\nsugar\nthree eggs\nmilk\nsalt\n"
    texts = [f"Cake\n{passage}Bake it", f"Buy\ntoday\n{passage}soap", "Buy\ntoday\ntea"]
    rows = collect_sorted_by_id(
        drop_repeated_units(make_documents_from_texts(spark, texts))
    )
    assert [row.kept_text for row in rows] == [texts[0], "Buy\ntoday\nsoap", texts[2]]
    for span in rows[1].removed_spans:
        assert texts[0].startswith(texts[1][span.start : span.stop], span.first_start)


def test_removes_duplicate_document_text_regardless_of_length(spark):
    deduped_df = drop_repeated_units(
        make_documents_from_texts(spark, ["Hi", "Hi", "Hi\nyou", "Hi\nyou"])
    )
    assert [row.kept_text for row in collect_sorted_by_id(deduped_df)] == [
        "Hi",
        "",
        "Hi\nyou",
        "",
    ]


def test_removes_isolated_short_line_only_when_frequency_threshold_is_met(spark):
    def make_page(n: int, line: str) -> str:
        return f"The opening line of page number {n}\n{line}The closing line of page number {n}"

    texts = [
        make_page(n, line)
        for n, line in enumerate(["Share this page\n"] * 4 + ["}\n"] * 4)
    ]
    actual = [
        row.kept_text
        for row in collect_sorted_by_id(
            drop_repeated_units(make_documents_from_texts(spark, texts))
        )
    ]
    assert actual == [
        texts[0],
        make_page(1, ""),
        make_page(2, ""),
        make_page(3, ""),
        *texts[4:],
    ]


def test_removes_passage_within_line_only_when_sentence_dedup_is_enabled(spark):
    documents_df = make_documents_from_texts(
        spark, ["Me. One two. Three four.\n", "Own! One two. Three four.\nx"]
    )
    for use_sentences, expected in (
        (False, "Own! One two. Three four.\nx"),
        (True, "Own! \nx"),
    ):
        deduped_df = drop_repeated_units(
            documents_df, min_chars=6, sentences=use_sentences
        )
        assert collect_sorted_by_id(deduped_df)[1].kept_text == expected


def test_paragraph_dedup_ignores_line_breaks_and_respects_rank(spark):
    texts = ["one two\nthree\n\nmine", "own\n \none\ntwo three", "one two three"]
    rank = F.when(F.col("doc_id") > 0, 5)
    deduped_df = drop_repeated_units(
        make_documents_from_texts(spark, texts), "paragraph", min_chars=1, rank=rank
    )
    assert [row.kept_text for row in collect_sorted_by_id(deduped_df)] == [
        "mine",
        texts[1],
        "",
    ]


def test_documents_with_same_id_keep_shared_line_once(spark):
    deduped_df = drop_repeated_units(
        make_documents_from_rows(spark, [(7, "shared\na"), (7, "shared\nb")]),
        min_chars=1,
    )
    assert sorted(len(row.kept_text) for row in deduped_df.collect()) == [1, 8]


def test_joins_digests_in_batches_and_deletes_intermediate_files(spark, monkeypatch):
    batch_sizes, files = [], set()

    def spy_join_back(units_df, *args):
        batch_sizes.append(units_df.count())
        files.update(units_df.inputFiles())
        return join_back(units_df, *args)

    monkeypatch.setattr(unit_dedup, "join_back", spy_join_back)
    text = "".join(f"line {n}\n" for n in range(300))
    deduped_df = drop_repeated_units(
        make_documents_from_texts(spark, [text, f"{text}end"]), min_chars=1
    )
    assert sum(batch_sizes) == 601 and max(batch_sizes) < 601 / 3
    assert files and not any(exists(spark, file) for file in files)
    assert [row.kept_text for row in collect_sorted_by_id(deduped_df)] == [text, "end"]
