"""Byte-pair encoding with a lazily determinised finite-state transducer.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair re-encodes to
itself (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A nondeterministic
transducer can therefore propose token boundaries and validate each pair. Subset construction makes
it deterministic: a state is the set of active hypotheses, and a token is emitted once it is in
their common prefix. The required lookahead depends on the merge rules, not on the text.
"""

import math
import struct
from collections.abc import Mapping
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadpanel.llm.batches import unpack_binary_array, chunk_by_size, concat_segments

Tokens = tuple[int, ...]

# Complete tokens not yet emitted, and the bytes read so far for the next token.
Hypothesis = tuple[Tokens, bytes]

_INITIAL_STATE: tuple[Hypothesis, ...] = (((), b""),)

# The input alphabet is the 256 byte values plus an end-of-piece symbol that flushes pending tokens.
_END_SYMBOL = 256
_SYMBOL_BITS = 9

_CACHE_BITS = 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_VECTORIZED_PIECE_BYTES = 64
_VECTORIZED_BATCH_BYTES = 2**17


class BpeTransducer:
    """Encodes bytes in one pass, with one table lookup per byte once its states are built.

    A token's ID is its rank, and the lowest-ranked merge is applied first. Output IDs are packed
    as little-endian unsigned 32-bit integers. The transition table is cleared and rebuilt when it
    reaches ``max_transitions`` entries, which bounds memory without affecting results.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_transitions: int = 500_000):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._max_transitions = max_transitions
        self._halves = _compile_merges(ranks)
        self._merges = {pair: token for token, pair in self._halves.items()}
        self._tokens = {
            s: t for s, t in ranks.items() if len(s) == 1 or t in self._halves
        }
        self._unmerged = {s: t for s, t in ranks.items() if s and s not in self._tokens}
        self._prefixes = {s[:n]: s[:n] for s in self._tokens for n in range(1, len(s))}
        self._forget()

    def encode(self, piece: bytes) -> bytes:
        """Encode one piece as packed IDs. An exact vocabulary match produces a single token."""
        if piece in self._unmerged:
            return _pack((self._unmerged[piece],))
        state, output = 0, bytearray()
        for symbol in chain(piece, [_END_SYMBOL]):
            if len(self._transitions) >= self._max_transitions:
                hypotheses = self._states[state]
                self._forget()
                state = self._number(hypotheses)
            state, emitted = self._transition(state << _SYMBOL_BITS | symbol)
            output += emitted
        return bytes(output)

    def encode_all(self, pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Encode each piece as packed IDs, processing short pieces in vectorised batches."""
        chunks = chunk_by_size(
            pc.binary_length(pieces).to_numpy(), _VECTORIZED_BATCH_BYTES
        )
        return pa.concat_arrays(
            [pieces[:0], *(self._run_in_step(pieces[chunk]) for chunk in chunks)]
        )

    def _run_in_step(self, pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        data, offsets = unpack_binary_array(pieces)
        symbols = np.insert(data.astype(np.uint16), offsets[1:], _END_SYMBOL)
        bounds = offsets + np.arange(len(offsets))
        emitted = np.full(len(symbols), b"", object)

        is_unmerged = pc.is_in(pieces, pa.array(self._unmerged, pieces.type))
        needs_fallback = (np.diff(offsets) > _MAX_VECTORIZED_PIECE_BYTES) | np.asarray(
            is_unmerged
        )
        for piece_index in np.flatnonzero(needs_fallback):
            emitted[bounds[piece_index]] = self.encode(pieces[piece_index].as_py())

        if len(self._transitions) >= self._max_transitions:
            self._forget()
        positions = bounds[:-1][~needs_fallback]
        states = np.zeros(len(positions), np.uint64)
        while len(positions):
            inputs = symbols[positions]
            states, emitted[positions] = self._look_up(states << _SYMBOL_BITS | inputs)
            positions = positions[inputs != _END_SYMBOL] + 1
            states = states[inputs != _END_SYMBOL]
        return concat_segments(pa.array(emitted, pa.large_binary()), bounds)

    def _look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up a batch of transitions through a direct-mapped array cache."""
        if self._cache is None:
            empty_entries = np.full((2**_CACHE_BITS, 2), 2**64 - 1, np.uint64)
            self._cache = (
                empty_entries[:, 0],
                empty_entries[:, 1],
                np.empty(2**_CACHE_BITS, object),
            )
        cached_keys, cached_targets, cached_outputs = self._cache
        slots = (keys * _HASH_MULTIPLIER >> 64 - _CACHE_BITS).view(np.int64)
        targets = cached_targets[slots]
        outputs = cached_outputs[slots]

        misses = np.flatnonzero(cached_keys[slots] != keys)
        if len(misses):
            transitions = np.array(
                [*map(self._transition, keys[misses].tolist())], object
            )
            targets[misses], outputs[misses] = transitions.T
            slots_to_update, first_indices = np.unique(slots[misses], return_index=True)
            for cached, values in zip(self._cache, (keys, targets, outputs)):
                cached[slots_to_update] = values[misses[first_indices]]
        return targets, outputs

    def _transition(self, key: int) -> tuple[int, bytes]:
        """Return the next state and output for a packed (state, symbol) key, computed lazily."""
        transition = self._transitions.get(key)
        if transition is None:
            state, symbol = divmod(key, 2**_SYMBOL_BITS)
            hypotheses, output = self._determinise(self._states[state], symbol)
            packed = _pack(output)
            transition = self._number(hypotheses), self._outputs.setdefault(
                packed, packed
            )
            self._transitions[key] = transition
        return transition

    def _determinise(
        self, state: tuple[Hypothesis, ...], symbol: int
    ) -> tuple[tuple[Hypothesis, ...], Tokens]:
        """Advance all hypotheses by one symbol. The last one always ends on a token boundary."""
        if symbol == _END_SYMBOL:
            return _INITIAL_STATE, state[-1][0]
        hypotheses = []
        completed = None
        byte = bytes([symbol])
        for tokens, partial in state:
            partial += byte
            if prefix := self._prefixes.get(partial):
                hypotheses.append((tokens, prefix))
            if completed is None and (token := self._tokens.get(partial)) is not None:
                if not tokens or self._may_follow(tokens[-1], token):
                    completed = (*tokens, token)
        hypotheses.append((completed, b""))
        n_common = _common_prefix_length(min(hypotheses)[0], max(hypotheses)[0])
        return (
            tuple([(tokens[n_common:], partial) for tokens, partial in hypotheses]),
            completed[:n_common],
        )

    def _may_follow(self, left: int, right: int) -> bool:
        """Check that no merge across two tokens' boundary precedes the merges that form them.

        Merges at the boundary are undone in reverse order. On equal ranks, BPE merges left first.
        """
        rank_limit = math.inf
        while self._merges.get((left, right), math.inf) >= rank_limit:
            if left in self._halves and (left > right or right not in self._halves):
                rank_limit, left = left, self._halves[left][1]
            elif right in self._halves:
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def _number(self, hypotheses: tuple[Hypothesis, ...]) -> int:
        state_id = self._numbers.setdefault(hypotheses, len(self._states))
        if state_id == len(self._states):
            self._states.append(hypotheses)
        return state_id

    def _forget(self) -> None:
        self._states: list[tuple[Hypothesis, ...]] = [_INITIAL_STATE]
        self._numbers = {_INITIAL_STATE: 0}
        self._transitions: dict[int, tuple[int, bytes]] = {}
        self._outputs: dict[bytes, bytes] = {}
        self._cache: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None


def _pack(tokens: Tokens) -> bytes:
    return struct.pack(f"<{len(tokens)}I", *tokens)


def _common_prefix_length(first: Tokens, second: Tokens) -> int:
    length = 0
    for a, b in zip(first, second):
        if a != b:
            break
        length += 1
    return length


def _compile_merges(ranks: Mapping[bytes, int]) -> dict[int, tuple[int, int]]:
    """Map each token to its merge pair, omitting tokens that no merge produces."""
    merge_pairs = {}
    for token_bytes, token in ranks.items():
        parts, max_rank = [bytes([byte]) for byte in token_bytes], -1
        while len(parts) > 2:
            pair_ranks = (
                ranks.get(left + right, math.inf) for left, right in pairwise(parts)
            )
            rank, i = min(zip(pair_ranks, count()))
            if rank == math.inf:
                break
            parts[i : i + 2], max_rank = [parts[i] + parts[i + 1]], max(max_rank, rank)
        if len(parts) == 2:
            if max_rank > token:
                raise ValueError(
                    f"The token {token_bytes!r} is ranked before one of its parts"
                )
            merge_pairs[token] = (ranks[parts[0]], ranks[parts[1]])
    return merge_pairs
