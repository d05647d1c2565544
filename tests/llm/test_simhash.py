import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from roadpanel.llm.components import EDGE_SCHEMA, connected_components
from roadpanel.llm.hamming_trie import HammingTries
from roadpanel.llm.queries import simhash_components
from roadpanel.llm.simhash import link_similar_fingerprints, drop_near_duplicates
from roadpanel.runtime import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_documents_from_rows,
    make_edge_case_documents,
    read_texts,
)


def compute_simhash(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    bits = "".join(f"{xxh64_intdigest(shingle, 42):064b}" for shingle in shingles)
    return int(
        "".join("01"[2 * bits[i::64].count("1") > len(shingles)] for i in range(64)), 2
    )


def group_near_duplicates(fingerprints, max_distance=3) -> dict[int, frozenset]:
    groups = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for a, b in combinations(list(groups), 2):
        if ((a ^ b) % 2**64).bit_count() <= max_distance and b not in groups[a]:
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return groups


def generate_near_duplicate_fingerprints(seed: int, n: int) -> list[int]:
    """Generate clusters and chains by flipping up to five bits of earlier fingerprints."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    for _ in range(n):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return sorted(set(fingerprints))


def test_components_match_brute_force(spark, corpus_dir):
    rows = [(doc_id, compute_simhash(text)) for doc_id, text in read_texts(corpus_dir)]
    groups = group_near_duplicates(fingerprint for _, fingerprint in rows)
    expected = []
    for doc_id, fingerprint in rows:
        ids = [
            other_id
            for other_id, other_hash in rows
            if other_hash in groups[fingerprint]
        ]
        min_id = min(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        expected.append((doc_id, f"{fingerprint:016x}", min_id, len(ids)))
    assert_same_rows(simhash_components(spark, corpus_dir), expected)


@settings(deadline=None, max_examples=40)
@given(st.integers(), st.integers(0, 150), st.integers(0, 6))
def test_trie_join_finds_each_close_pair_once(seed, n, max_distance):
    values = generate_near_duplicate_fingerprints(seed, n)
    tries = HammingTries(np.array(values, np.uint64), np.array([0, len(values)]))
    actual = [
        sorted(pair)
        for batch in tries.close_pairs(max_distance)
        for pair in zip(*batch)
    ]
    pairs = combinations(range(len(values)), 2)
    expected = [
        [i, j] for i, j in pairs if (values[i] ^ values[j]).bit_count() <= max_distance
    ]
    assert sorted(actual) == expected


def test_splitting_oversized_buckets_preserves_components(spark, uncoalesced):
    values = (
        np.array(generate_near_duplicate_fingerprints(1, 600), np.uint64)
        .view(np.int64)
        .tolist()
    )
    df = create_local_dataframe(spark, zip(values), "fingerprint bigint")
    roots_df = connected_components(
        link_similar_fingerprints(df, max_distance=3, bucket_size=8)
    )
    expected = {
        node: min(group) for node, group in group_near_duplicates(values).items()
    }
    assert_same_rows(
        roots_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_long_chain_and_star_each_form_one_component(spark, uncoalesced):
    chain = random.Random(0).sample(range(500), 500)
    edges = [(max(pair), min(pair)) for pair in pairwise(chain)]
    edges += [(node, 1_000) for node in range(1_001, 1_500)]
    expected = [
        (node, node // 1_000 * 1_000) for node in [*range(1, 500), *range(1_001, 1_500)]
    ]
    assert_same_rows(
        connected_components(create_local_dataframe(spark, edges, EDGE_SCHEMA)),
        expected,
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    rows = drop_near_duplicates(
        make_documents_from_rows(spark, make_edge_case_documents())
    ).collect()
    groups = group_near_duplicates(
        compute_simhash(text or "") for _, text in make_edge_case_documents()
    )
    group_counts = Counter(groups[compute_simhash(row.text or "")] for row in rows)
    assert group_counts == dict.fromkeys(groups.values(), 1)
    ids = Counter(row.doc_id for row in rows)
    assert (ids[1], ids[2], ids[11], ids[12], ids[50], ids[51], ids[None]) == (
        1,
        0,
        1,
        0,
        1,
        2,
        1,
    )


def test_rejects_bucket_size_too_small_to_split(spark):
    with pytest.raises(ValueError, match="room"):
        link_similar_fingerprints(
            create_local_dataframe(spark, [], "fingerprint bigint"), 3, bucket_size=7
        )
