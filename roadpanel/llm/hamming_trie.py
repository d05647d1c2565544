"""Self-join of 64-bit fingerprints by Hamming distance, using binary tries."""

from collections.abc import Iterator

import numpy as np

# Maximum node pairs processed per batch. Pending pairs are kept on a stack to bound memory use.
_PAIRS_PER_BATCH = 2**16


class HammingTries:
    """One path-compressed binary trie per bucket of fingerprints, stored in flat arrays.

    A node represents the fingerprints that share a prefix. Its two children have adjacent indices.
    """

    def __init__(self, fingerprints: np.ndarray, bounds: np.ndarray):
        """Build tries from unsigned fingerprints, sorted within buckets delimited by ``bounds``."""
        start, stop = bounds[:-1], bounds[1:]
        levels, n_nodes = [], 0
        while len(start):
            n_nodes += len(start)
            suffix_mask = _smear_bits_right(
                fingerprints[start] ^ fingerprints[stop - 1]
            )
            is_branch = suffix_mask != 0
            child = np.where(is_branch, n_nodes + 2 * (np.cumsum(is_branch) - 1), -1)
            levels.append((start, ~suffix_mask, child))

            start = start[is_branch]
            stop = stop[is_branch]
            suffix_mask = suffix_mask[is_branch]
            split = _bisect_by_bit(
                fingerprints, start, stop, suffix_mask ^ (suffix_mask >> 1)
            )
            start = _interleave(start, split)
            stop = _interleave(split, stop)
        self._first, self._prefix_mask, self._child = map(np.concatenate, zip(*levels))
        self._prefix = fingerprints[self._first]

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of all pairs in a bucket that differ in 1 to ``max_distance`` bits.

        Two fingerprints diverge at exactly one node, so traversal starts from every sibling pair.
        Each step expands the node with the shorter prefix and prunes pairs beyond ``max_distance``.
        """
        left_children = self._child[self._child >= 0]
        stack = [(left_children, left_children + 1)]
        while stack:
            left, right = stack.pop()
            if len(left) > _PAIRS_PER_BATCH:
                stack += zip(np.array_split(left, 2), np.array_split(right, 2))
                continue
            left_mask = self._prefix_mask[left]
            right_mask = self._prefix_mask[right]
            diff_bits = (
                (self._prefix[left] ^ self._prefix[right]) & left_mask & right_mask
            )
            within_distance = np.bitwise_count(diff_bits) <= max_distance
            shorter = np.where(left_mask <= right_mask, left, right)[within_distance]
            longer = np.where(left_mask <= right_mask, right, left)[within_distance]

            child = self._child[shorter]
            is_leaf = child < 0
            if is_leaf.any():
                yield self._first[shorter[is_leaf]], self._first[longer[is_leaf]]
            if not is_leaf.all():
                child, longer = child[~is_leaf], longer[~is_leaf]
                stack.append((_interleave(child, child + 1), np.repeat(longer, 2)))


def _smear_bits_right(bits: np.ndarray) -> np.ndarray:
    """Set every bit below the most significant set bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits | (bits >> shift)
    return bits


def _bisect_by_bit(
    values: np.ndarray, start: np.ndarray, stop: np.ndarray, bit: np.ndarray
) -> np.ndarray:
    """Binary-search each range for the first value with ``bit`` set. Such values must come last."""
    low, high = start, stop - 1
    while (high - low > 1).any():
        middle = (low + high) // 2
        has_bit = values[middle] & bit != 0
        low = np.where(has_bit, low, middle)
        high = np.where(has_bit, middle, high)
    return high


def _interleave(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.column_stack([first, second]).ravel()
