import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from roadpanel.llm import bpe
from roadpanel.llm.bpe_transducer import BpeTransducer
from roadpanel.llm.queries import default_vocabulary, token_round_trip
from roadpanel.llm.utf8_stream import Utf8StreamDecoder
from roadpanel.runtime import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents_from_texts,
    read_texts,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
UTF8_BOUNDARY_BYTES = b"a\x80\x8f\x9f\xa0\xbf\xc0\xc3\xe0\xe6\xed\xf0\xf4\xff"


def make_tiktoken_encoding(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(default_vocabulary())


@pytest.fixture(scope="module")
def encoders(ranks):
    return bpe.TextEncoder(ranks), make_tiktoken_encoding(ranks)


def test_document_encoding_matches_tiktoken_and_round_trips(spark, corpus_dir, ranks):
    encoding = make_tiktoken_encoding(ranks)
    expected = []
    for doc_id, text in read_texts(corpus_dir):
        ids = encoding.encode_ordinary(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(token_round_trip(spark, corpus_dir), expected)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text(" \n\t\x1c\x85 'sdtl=-_.0é漢a"), min_size=1))
def test_arbitrary_text_encoding_matches_tiktoken(encoders, texts):
    encoder, reference = encoders
    assert encoder.encode(texts).to_pylist() == [
        pack_token_ids(reference.encode_ordinary(t)) for t in texts
    ]


def test_character_classification_matches_tiktoken(encoders):
    encoder, reference = encoders
    characters = [chr(code) for code in range(0x34000) if not 0xD800 <= code < 0xE000]
    texts = [f"{character}'s" for character in characters]
    encoded = zip(texts, encoder.encode(texts).to_pylist())
    assert [
        text
        for text, ids in encoded
        if ids != pack_token_ids(reference.encode_ordinary(text))
    ] == []


@settings(deadline=None, max_examples=60)
@given(st.integers(), st.lists(st.text("abc", min_size=1, max_size=90), min_size=1))
def test_random_merges_match_tiktoken_with_transition_cache_eviction(seed, pieces):
    rng, ranks = random.Random(seed), dict(BYTE_RANKS)
    for _ in range(25):
        encoding = make_tiktoken_encoding(ranks)
        ids = encoding.encode_ordinary("".join(rng.choices("aabc", k=30)))
        merge_index = rng.randrange(len(ids) - 1)
        ranks.setdefault(
            encoding.decode_bytes(ids[merge_index : merge_index + 2]), len(ranks)
        )
    ranks.setdefault(pieces[0].encode(), len(ranks))
    transducer, encoding = BpeTransducer(
        ranks, max_transitions=10
    ), make_tiktoken_encoding(ranks)
    expected = [pack_token_ids(encoding.encode_ordinary(piece)) for piece in pieces]
    assert (
        transducer.encode_all(pa.array(pieces, pa.large_binary())).to_pylist()
        == expected
    )
    assert [transducer.encode(piece.encode()) for piece in pieces] == expected


@given(st.lists(st.lists(st.sampled_from(UTF8_BOUNDARY_BYTES))))
def test_streaming_decode_matches_batch_decode(chunks):
    decoder = Utf8StreamDecoder()
    text = "".join(decoder.feed(bytes(chunk)) for chunk in chunks) + decoder.close()
    assert text == b"".join(map(bytes, chunks)).decode(errors="replace")


def test_multibyte_character_is_emitted_on_final_token():
    chunks = [np.array([byte]) for byte in "é🙂".encode() + b"\xe6"]
    texts = list(bpe.TokenDecoder(BYTE_RANKS).stream(chunks))
    assert texts == ["", "é", "", "", "", "🙂", "", "\ufffd"]


def test_decode_handles_null_unknown_and_truncated_ids(spark):
    rows = [
        (0, None),
        (1, pack_token_ids([97, 4_000_000_000, 0xC3])),
        (2, pack_token_ids([98]) + b"\x01"),
    ]
    decoded_df = bpe.decode(
        create_local_dataframe(spark, rows, "doc_id int, token_ids binary"), BYTE_RANKS
    )
    assert [row.decoded for row in collect_sorted_by_id(decoded_df)] == [
        "",
        "a\ufffd\ufffd",
        "b",
    ]


def test_unpack_ids_returns_token_array(spark):
    encoded_df = bpe.encode(
        make_documents_from_texts(spark, ["abab a", None]), BYTE_RANKS | {b"ab": 256}
    )
    assert [row.tokens for row in collect_sorted_by_id(bpe.unpack_ids(encoded_df))] == [
        [256, 256, 32, 97],
        [],
    ]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        BpeTransducer({b"a": 0})
