"""Encode documents as byte-level BPE tokens and decode them back to text.

Token IDs are stored in the format training jobs read: packed little-endian unsigned 32-bit
integers. Encoding and decoding are map-only operations. Only the vocabulary is broadcast.
"""

import base64
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpanel.llm.batches import (
    Columns,
    add_columns_in_batches,
    concat_segments,
    sizes_to_offsets,
    run_bounds,
)
from roadpanel.llm.bpe_transducer import BpeTransducer
from roadpanel.llm.utf8_stream import Utf8StreamDecoder

# Pre-tokenization pattern for the 50k byte-level vocabularies. Each piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOKEN_TYPE = np.dtype("<u4")

_TOKENS_PER_STEP = 4096


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file containing one Base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    documents_df: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize documents, adding ``token_ids`` and ``n_tokens``. No special tokens are used.

    Null or empty text produces no tokens. Rows are encoded independently, regardless of IDs or
    duplicates. Runtime is linear in text length, even if the text is a single piece.

    With ``round_trip``, the same Python worker also adds ``decoded``, as in :func:`decode`. Each
    worker caches its transducer states until it is assigned different work.
    """
    codec = TextEncoder(ranks, pattern), TokenDecoder(ranks)
    broadcast_codec = documents_df.sparkSession.sparkContext.broadcast(codec)

    def encode_chunk(texts: list[bytes]) -> Columns:
        encoder, decoder = broadcast_codec.value
        packed = encoder.encode([text.decode() for text in texts])
        token_counts = pc.binary_length(packed).to_numpy() // TOKEN_TYPE.itemsize
        decoded = [*map(decoder.decode, packed.to_pylist())] if round_trip else None
        return {"token_ids": packed, "n_tokens": token_counts, "decoded": decoded}

    schema = "token_ids binary, n_tokens bigint" + (
        ", decoded string" if round_trip else ""
    )
    return add_columns_in_batches(documents_df, encode_chunk, schema)


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Null input produces an empty string.

    Out-of-vocabulary IDs and invalid UTF-8 become U+FFFD. Trailing bytes that do not form a
    complete ID are ignored.
    """
    broadcast_decoder = encoded_df.sparkSession.sparkContext.broadcast(
        TokenDecoder(ranks)
    )

    def decode_chunk(rows: list[bytes]) -> Columns:
        return {"decoded": [*map(broadcast_decoder.value.decode, rows)]}

    return add_columns_in_batches(
        encoded_df, decode_chunk, "decoded string", _packed_ids()
    )


def unpack_ids(encoded_df: DataFrame) -> DataFrame:
    """Unpack ``token_ids`` into a ``tokens`` array column for token-level queries."""

    def unpack_chunk(rows: list[bytes]) -> Columns:
        ids = [_unpack(row) for row in rows]
        return {
            "tokens": pa.ListArray.from_arrays(
                sizes_to_offsets([*map(len, ids)]), np.hstack(ids)
            )
        }

    return add_columns_in_batches(
        encoded_df, unpack_chunk, "tokens array<bigint>", _packed_ids()
    )


class TextEncoder:
    """Pre-tokenizes texts into pieces and runs each distinct piece through the transducer once.

    The ``regex`` module adopts new Unicode versions sooner than Arrow and tiktoken. To match them,
    letters and numbers recognised only by ``regex`` are excluded from both character classes.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._transducer = BpeTransducer(ranks)
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("The split pattern must not have capturing groups")
        self._too_new = _build_unsupported_char_class()
        narrowed = regex.sub(
            r"\\p\{[LN]\}", lambda match: f"[{match[0]}--{self._too_new}]", pattern
        )
        self._narrowed_pattern = regex.compile(narrowed, regex.VERSION1)

    def encode(self, texts: Sequence[str]) -> pa.LargeBinaryArray:
        """Return the packed token IDs for each text."""
        # The narrowed pattern is much slower and only matters for text with unsupported characters.
        unsupported_mask = pc.match_substring_regex(
            pa.array(texts, pa.large_string()), self._too_new
        )
        pieces, bounds = [], [0]
        for text, has_unsupported_chars in zip(texts, unsupported_mask.to_pylist()):
            pattern = self._narrowed_pattern if has_unsupported_chars else self._pattern
            pieces += pattern.findall(text, concurrent=False)
            bounds.append(len(pieces))
        dict_array = pa.array(pieces, pa.large_binary()).dictionary_encode()
        packed = self._transducer.encode_all(dict_array.dictionary).take(
            dict_array.indices
        )
        return concat_segments(packed, np.array(bounds))


class TokenDecoder:
    """Incrementally decodes token IDs into text."""

    def __init__(self, ranks: Mapping[bytes, int]):
        bytes_by_id = {token_id: token_bytes for token_bytes, token_id in ranks.items()}
        self._unknown = max(bytes_by_id) + 1
        vocab = [
            bytes_by_id.get(n, "\ufffd".encode()) for n in range(self._unknown + 1)
        ]
        self._spellings = np.array(vocab, object)

    def decode(self, packed: bytes) -> str:
        """Decode packed token IDs into text, streaming them in size-limited chunks."""
        ids = _unpack(packed)
        chunks = np.split(ids, range(_TOKENS_PER_STEP, len(ids), _TOKENS_PER_STEP))
        return "".join(self.stream(chunks))

    def stream(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield the decoded text for each chunk of IDs, then flush any incomplete sequence."""
        utf8_decoder = Utf8StreamDecoder()
        for ids in chunks:
            token_bytes = self._spellings[np.minimum(ids, self._unknown)]
            yield utf8_decoder.feed(b"".join(token_bytes.tolist()))
        yield utf8_decoder.close()


@cache
def _build_unsupported_char_class() -> str:
    """Build a character class of letters and numbers recognised by ``regex`` but not by Arrow."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alnum_chars = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    unsupported_chars = alnum_chars.filter(
        pc.invert(pc.utf8_is_alnum(alnum_chars))
    ).to_pylist()
    # Include the last code point, which is never assigned, so the class cannot be empty.
    code_points = [*map(ord, unsupported_chars), sys.maxunicode]
    runs = pairwise(run_bounds(code_points - np.arange(len(code_points))))
    return f"[{''.join(f'{chr(code_points[start])}-{chr(code_points[stop - 1])}' for start, stop in runs)}]"


def _packed_ids() -> Column:
    return F.coalesce("token_ids", F.lit(b""))


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, TOKEN_TYPE, len(packed) // TOKEN_TYPE.itemsize)
