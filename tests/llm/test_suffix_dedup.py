import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadpanel.llm.difference_cover import rank_suffixes, build_suffix_array
from roadpanel.llm.queries import repeated_substrings
from roadpanel.llm.suffix_dedup import drop_repeated_substrings
from roadpanel.llm.window_routing import BLOCK_SIZE
from roadpanel.runtime import run_concurrently, create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents_from_texts,
    generate_text,
    read_texts,
)


def compute_removal_masks(texts: list[bytes], window: int) -> list[bytearray]:
    """Return one mask per text, with a 1 for each byte covered by a repeated window."""
    counts = Counter(
        t[i : i + window] for t in texts for i in range(len(t) - window + 1)
    )
    masks = [bytearray(len(text)) for text in texts]
    for text, mask in zip(texts, masks):
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                mask[i : i + window] = b"\1" * window
    return masks


def kept_of(text: bytes, gone: bytearray) -> bytes:
    return bytes(byte for byte, is_removed in zip(text, gone) if not is_removed)


def assert_dedup_matches_reference(
    spark, texts: list[str], window: int, **options
) -> None:
    encoded = [text.encode() for text in texts]
    rows = collect_sorted_by_id(
        drop_repeated_substrings(
            make_documents_from_texts(spark, texts), window, **options
        )
    )
    expected = list(map(kept_of, encoded, compute_removal_masks(encoded, window)))
    assert [row.kept_bytes for row in rows] == expected


def test_removed_bytes_match_brute_force(spark, corpus_dir):
    rows = [(doc_id, text.encode()) for doc_id, text in read_texts(corpus_dir)]
    expected = []
    for (doc_id, text), mask in zip(
        rows, compute_removal_masks([text for _, text in rows], 200)
    ):
        n_spans = sum(is_removed for is_removed, _ in groupby(mask))
        digest = hashlib.sha256(kept_of(text, mask)).hexdigest()
        expected.append((doc_id, len(text), sum(mask), n_spans, digest))
    assert_same_rows(repeated_substrings(spark, corpus_dir), expected)


def test_repeats_must_reach_min_length_without_crossing_document_boundaries(spark):
    letters = "".join(random.Random(0).choices("abcdefgh", k=3 * BLOCK_SIZE))
    long_enough = letters[:200]
    too_short = letters[200:399]
    split = letters[400:700]
    padding = letters[1_000 : 900 + BLOCK_SIZE]
    texts = [
        f"<{long_enough}>",
        f"{padding}[{long_enough}]",
        f"<{too_short}>",
        f"[{too_short}]",
    ]
    texts += [split, split[:150], split[150:]]
    rows = collect_sorted_by_id(
        drop_repeated_substrings(make_documents_from_texts(spark, texts))
    )
    cross_block_span = BLOCK_SIZE - 99, BLOCK_SIZE + 101
    assert [row.removed_spans for row in rows] == [
        [(1, 201)],
        [cross_block_span],
        *[[]] * 5,
    ]


@pytest.mark.parametrize("window", [1, 17])
def test_dense_overlapping_repeats(spark, uncoalesced, window):
    rng = random.Random(window)
    texts = ["".join(rng.choices("a\0", k=rng.randrange(300))) for _ in range(150)]
    assert_dedup_matches_reference(
        spark, [*texts, "xyz", "é" * 9, "q" * 17, "r" * 18], window
    )


def test_oversized_shard_falls_back_to_distributed_sort(spark):
    passage = generate_text(0, 12)
    texts = [
        f"{generate_text(seed, 4)} {passage} {generate_text(-seed, 3)}"
        for seed in range(1, 90)
    ]
    assert_dedup_matches_reference(
        spark, [*texts, "z" * 41, "y" * 40], 40, task_bytes=1_000
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 2), max_size=70)
    | st.lists(st.sampled_from([1, 7, 2**31 - 1]))
)
def test_suffix_array_matches_naive_sort(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int32)).tolist() == expected


def test_recursive_distributed_ranking_matches_naive_sort_for_each_length_remainder(
    spark,
):
    def assert_ranks_match(n: int) -> None:
        symbols = (random.Random(n).choices([1, 2], k=7) * n)[:n]
        df = create_local_dataframe(
            spark, enumerate(symbols), "position bigint, symbol bigint"
        )
        order = sorted(range(n), key=lambda start: symbols[start:])
        assert_same_rows(
            rank_suffixes(df, n, task_symbols=20), zip(order, range(1, n + 1))
        )

    run_concurrently(
        spark,
        lambda: assert_ranks_match(36),
        lambda: assert_ranks_match(37),
        lambda: assert_ranks_match(38),
    )
