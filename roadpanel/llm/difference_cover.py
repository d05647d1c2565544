"""DC3 suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen and Sanders, 2003).

1. Sort and dense-rank the triples at the sample positions, those not divisible by 3.
2. If ranks are not unique, recurse on the reduced string of ranks, which is two thirds as long.
3. Merge in the non-sample suffixes. Shifting a pair of suffixes by at most two symbols puts both
   in the sample, so they can be compared using a few symbols and a rank.

:func:`build_suffix_array` runs in memory within one task. :func:`rank_suffixes` handles strings of
any length using distributed sorts, recursing until the reduced string fits in a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpanel.llm.batches import Columns, map_groups
from roadpanel.operators.joins import join_lookup
from roadpanel.operators.ordering import with_global_row_number
from roadpanel.runtime import stage

_TRIPLE_COLUMNS = ("symbol0", "symbol1", "symbol2")


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions of a string of positive integers, sorted by suffix."""
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    text = np.concatenate([symbols, np.zeros(4, np.int32)], dtype=np.int32)
    # The sample's mod-1 half must end in padding, so it may include the empty suffix.
    mod1_positions = np.arange(1, n + 1, 3, np.int32)
    mod2_positions = np.arange(2, n, 3, np.int32)
    sample = np.concatenate([mod1_positions, mod2_positions])
    order, ranks = _sort_and_rank(_build_triple_keys(text)[sample])
    if ranks.max() < len(sample):
        del order
        order = build_suffix_array(ranks)
    sample = sample[order]
    return _merge_suffixes(text, sample[sample < n])


def rank_suffixes(symbols: DataFrame, n: int, task_symbols: int) -> DataFrame:
    """Compute 1-based suffix ranks for ``n`` rows of ``position`` and positive ``symbol``.

    No task holds more than ``task_symbols`` symbols of the string.
    """
    if n <= max(task_symbols, len(_TRIPLE_COLUMNS)):
        single_group = symbols.select(F.lit(0).alias("string"), "position", "symbol")
        return map_groups(
            single_group,
            "string",
            _rank_suffixes_locally,
            "position long, rank long",
            ["position"],
        )

    position, n_mod1 = F.col("position"), (n + 2) // 3
    triples = stage(_build_lead_columns(symbols, "symbol", n + 1 if n % 3 == 1 else n))
    sample = triples.filter(position % 3 != 0)
    triple_ranks = stage(
        with_global_row_number(
            sample.select(*_TRIPLE_COLUMNS).distinct(), _TRIPLE_COLUMNS
        )
    )
    ranked_sample = join_lookup(sample, triple_ranks, _TRIPLE_COLUMNS).withColumn(
        "rank", F.col("row_no") + 1
    )
    if triple_ranks.count() < (n_sample := n_mod1 + n // 3):
        reduced_position = F.expr("position div 3") + F.when(
            position % 3 == 1, 0
        ).otherwise(n_mod1)
        reduced = ranked_sample.select(
            reduced_position.alias("position"), F.col("rank").alias("symbol")
        )
        original_position = F.when(position < n_mod1, 3 * position + 1)
        original_position = original_position.otherwise(3 * (position - n_mod1) + 2)
        ranked_sample = rank_suffixes(reduced, n_sample, task_symbols).withColumn(
            "position", original_position
        )
    return _merge_suffixes_distributed(
        triples.join(_build_lead_columns(ranked_sample, "rank", n), "position"), n
    )


def _build_pair_keys(text: np.ndarray) -> np.ndarray:
    """Encode adjacent symbol pairs as sort keys, leaving room to append a symbol or a rank."""
    base = int(text.max()) + 1
    keys = text[:-1].astype(np.int64) * base + text[1:]
    if base**2 * max(base, len(text)) < 2**63:
        return keys
    return _sort_and_rank(keys)[1].astype(np.int64)


def _build_triple_keys(text: np.ndarray) -> np.ndarray:
    return _build_pair_keys(text)[:-1] * (int(text.max()) + 1) + text[2:]


def _sort_and_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys, and each key's 1-based dense rank."""
    order = _argsort(keys)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0, dtype=np.int32)
    return order, ranks


def _argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort the keys. Packing indices into the low bits, if they fit, is several times faster."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & (2**index_bits - 1)


def _merge_suffixes(text: np.ndarray, sample: np.ndarray) -> np.ndarray:
    """Merge the suffixes starting at multiples of 3 into the sorted sample."""
    n = len(text) - 4
    pair_keys = _build_pair_keys(text)
    rank = np.zeros(len(text), np.int32)
    rank[sample] = np.arange(1, len(sample) + 1)

    def one_symbol_key(starts: np.ndarray) -> np.ndarray:
        return text[starts].astype(np.int64) * n + rank[1:][starts]

    def two_symbol_key(starts: np.ndarray) -> np.ndarray:
        return pair_keys[starts] * n + rank[2:][starts]

    mod0_positions = 3 * _argsort(one_symbol_key(np.arange(0, n, 3)))
    output_indices = np.arange(len(mod0_positions))
    is_mod1 = sample % 3 == 1
    for key, mask in ((one_symbol_key, is_mod1), (two_symbol_key, ~is_mod1)):
        output_indices += np.searchsorted(
            key(np.compress(mask, sample)), key(mod0_positions)
        )

    merged = np.full(n, -1, np.int32)
    merged[output_indices] = mod0_positions
    merged[np.flatnonzero(merged < 0)] = sample
    return merged


def _rank_suffixes_locally(string: pa.Table, _bounds: np.ndarray) -> Iterator[Columns]:
    order = build_suffix_array(string["symbol"].to_numpy())
    yield {"position": order, "rank": np.arange(1, len(order) + 1)}


def _build_lead_columns(df: DataFrame, column: str, n: int) -> DataFrame:
    """Return the values at offsets 0, 1 and 2 from the first ``n`` positions, or 0 if missing."""
    # The shift of -1 contributes no value, but creates a row for the position after the last.
    shifts = F.explode(F.sequence(F.lit(-1), F.lit(2))).alias("shift")
    values = (
        F.max(F.when(F.col("shift") == k, F.col(column)).otherwise(0)) for k in range(3)
    )
    return (
        df.select("position", column, shifts)
        .groupBy((F.col("position") - F.col("shift")).alias("position"))
        .agg(*(value.alias(f"{column}{k}") for k, value in enumerate(values)))
        .filter(F.col("position").between(0, n - 1))
    )


def _merge_suffixes_distributed(suffixes: DataFrame, n: int) -> DataFrame:
    """Rank all suffixes, given each one's next three symbols and sample ranks.

    The mod-0 suffixes are sorted in three lists: alone, with the mod-1 suffixes and with the mod-2
    suffixes. Their ranks in those lists determine how many sample suffixes precede each one.
    """
    residue = F.col("position") % 3
    suffixes = stage(suffixes)
    exploded = suffixes.withColumn(
        "list",
        F.explode(F.when(residue == 0, F.lit([0, 1, 2])).otherwise(F.array(residue))),
    )
    is_mod2_list = F.col("list") == 2
    keyed = exploded.select(
        "list",
        "symbol0",
        F.when(is_mod2_list, F.col("symbol1")).otherwise(0).alias("symbol1"),
        F.when(is_mod2_list, F.col("rank2")).otherwise(F.col("rank1")).alias("then"),
        "position",
    )
    numbered = with_global_row_number(keyed, keyed.columns).filter(residue == 0)

    n_mod0, n_mod1 = (n + 2) // 3, (n + 1) // 3
    list_starts = [0, n_mod0, 2 * n_mod0 + n_mod1]
    mod0_rank, rank_with_mod1, rank_with_mod2 = map(
        _rank_in_list, range(3), list_starts
    )
    mod0_suffixes = numbered.groupBy("position").agg(
        (rank_with_mod1 + rank_with_mod2 - 2 * mod0_rank).alias("n_sampled"),
        mod0_rank.alias("place"),
    )
    # Adjust for the empty suffix, which takes the first rank if it was sampled.
    n_sampled = F.col("rank0") - int(n % 3 == 1)
    sample = suffixes.filter(residue != 0).select("position", n_sampled, F.lit(-1))
    merged = with_global_row_number(mod0_suffixes.union(sample), ["n_sampled", "place"])
    return merged.select("position", (F.col("row_no") + 1).alias("rank"))


def _rank_in_list(list_number: int, list_start: int) -> Column:
    return F.max(F.when(F.col("list") == list_number, F.col("row_no") - list_start))
