"""Exact substring deduplication across a corpus using suffix arrays.

:mod:`~roadpanel.llm.window_routing` partitions the text into independently searchable shards.
:mod:`~roadpanel.llm.difference_cover` sorts each shard's suffixes, in one task if the shard fits
and across the cluster otherwise. A window is a duplicate if an adjacent sorted suffix also starts
with it.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpanel.llm.batches import (
    Columns,
    unpack_binary_array,
    chunk_by_size,
    map_groups,
    build_list_array,
    text_bytes,
)
from roadpanel.llm.difference_cover import rank_suffixes, build_suffix_array
from roadpanel.llm.documents import (
    DOCUMENT_KEY,
    join_on_document_key,
    join_back,
    materialize_and_cleanup,
)
from roadpanel.llm.spans import SPANS_TYPE, remove_spans, merge_spans
from roadpanel.llm.window_routing import route_passages
from roadpanel.operators.joins import join_lookup
from roadpanel.operators.ordering import with_global_row_number
from roadpanel.runtime import stage

# Small shards are sorted together in batches of up to this size, chosen to fit the CPU cache.
_BYTES_PER_BATCH = 2**17
_WINDOWS_PER_BATCH = 2**12


def drop_repeated_substrings(
    documents: DataFrame, min_bytes: int = 200, task_bytes: int = 2**22
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Occurrences may be in the same text and may overlap, but never span two texts. All occurrences
    are removed, including the full text of sufficiently long duplicate rows. Duplicates are
    detected in the input only; the remaining text is not rescanned.

    Adds ``removed_spans`` (merged byte ranges) and ``kept_bytes``. The latter is binary because a
    span boundary may split a character, and is empty for null text. ``task_bytes`` limits how much
    data one task sorts and does not affect the result.
    """
    if not 1 <= min_bytes <= 2**20:
        raise ValueError(f"min_bytes must lie between 1 and 2 ** 20, not {min_bytes}")
    passages = route_passages(documents, min_bytes)
    passages = materialize_and_cleanup(passages.withColumn("digest", _hash_passage()))
    passage_counts = passages.groupBy("shard", "passage").agg(
        F.count("*").alias("copies")
    )
    repeated_spans = _find_repeated_spans(
        materialize_and_cleanup(passage_counts), min_bytes, task_bytes
    )

    def to_document_offsets(span: Column) -> Column:
        return F.struct(
            *(
                (F.col("start") + span[field]).alias(field)
                for field in ("start", "stop")
            )
        )

    matches = join_back(passages.drop("passage"), repeated_spans, ["digest"], "inner")
    spans = merge_spans(
        F.flatten(F.collect_set(F.transform("spans", to_document_offsets)))
    )
    with_spans = join_on_document_key(
        documents, matches.groupBy(*DOCUMENT_KEY).agg(spans.alias("removed_spans"))
    )
    removed_spans = F.coalesce("removed_spans", F.array())
    kept_bytes = remove_spans(text_bytes(), removed_spans)
    return with_spans.withColumns(
        {"removed_spans": removed_spans, "kept_bytes": kept_bytes}
    )


def _hash_passage() -> Column:
    return F.unhex(F.sha2("passage", 256))


def _find_repeated_spans(
    passages: DataFrame, window: int, task_bytes: int
) -> DataFrame:
    """Return the ``digest`` of each passage with repeated windows and the ``spans`` they cover."""
    shard_sizes = passages.groupBy("shard").agg(
        F.sum(F.length("passage")).alias("shard_bytes")
    )
    oversized = stage(shard_sizes.filter(F.col("shard_bytes") > task_bytes))
    flagged = join_lookup(
        passages.withColumn("digest", _hash_passage()), oversized, ["shard"], "left"
    )
    small_shard_spans = map_groups(
        flagged.filter(F.isnull("shard_bytes")).drop("shard_bytes"),
        "shard",
        partial(_search_shards, window),
        f"digest binary, spans {SPANS_TYPE}",
    )
    if oversized.isEmpty():
        return small_shard_spans
    return small_shard_spans.union(
        _search_distributed(flagged.filter(F.isnotnull("shard_bytes")), window)
    )


def _search_shards(
    window: int, shards: pa.Table, bounds: np.ndarray
) -> Iterator[Columns]:
    passages = shards["passage"].cast(pa.large_binary()).combine_chunks()
    copies = shards["copies"].to_numpy()
    for batch in chunk_by_size(
        np.diff(unpack_binary_array(passages)[1][bounds]), _BYTES_PER_BATCH
    ):
        rows = slice(bounds[batch.start], bounds[batch.stop])
        data, offsets = unpack_binary_array(passages[rows])
        passage_indices = np.repeat(
            np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
        )
        starts = _find_repeated_window_starts(
            data,
            offsets[1:][passage_indices],
            (copies[rows] > 1)[passage_indices],
            window,
        )

        passage_indices = passage_indices[starts]
        is_span_start = (np.diff(starts, prepend=-2) != 1) | (
            np.diff(passage_indices, prepend=-1) != 0
        )
        starts -= offsets[passage_indices]
        first_starts = starts[is_span_start]
        last_starts = starts[np.roll(is_span_start, -1)]
        matched_rows, passage_indices = np.unique(
            passage_indices[is_span_start], return_inverse=True
        )
        spans = build_list_array(
            passage_indices,
            len(matched_rows),
            start=first_starts,
            stop=last_starts + window,
        )
        yield {
            "digest": shards["digest"][rows].take(matched_rows).combine_chunks(),
            "spans": spans,
        }


def _find_repeated_window_starts(
    data: np.ndarray, passage_ends: np.ndarray, has_copies: np.ndarray, window: int
) -> np.ndarray:
    """Return offsets of windows that match an adjacent sorted suffix or are in a duplicate passage."""
    has_window = np.arange(window, len(data) + window) <= passage_ends
    suffix_array = build_suffix_array(data.astype(np.int16) + 1)
    suffix_array = np.compress(has_window[suffix_array], suffix_array)

    windows = np.ndarray(len(data) - window + 1, f"S{window}", data, strides=1)
    is_repeated = has_window & has_copies
    for batch_start in range(0, len(suffix_array), _WINDOWS_PER_BATCH):
        positions = suffix_array[batch_start : batch_start + _WINDOWS_PER_BATCH + 1]
        prefixes = windows[positions]
        matches = np.flatnonzero(prefixes[1:] == prefixes[:-1])
        is_repeated[positions[matches]] = is_repeated[positions[matches + 1]] = True
    return np.flatnonzero(is_repeated)


def _search_distributed(passages: DataFrame, window: int) -> DataFrame:
    """Run the same search as :func:`_search_shards`, distributing every step across the cluster."""
    chunks = _split_passages(passages, window)
    offset = F.col("offset")
    positions = chunks.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.lit(2 * window - 1)))
    )
    positions = positions.withColumn("position", F.col("row_no") * 2 * window + offset)

    # Each chunk has a unique padding symbol, which ends comparisons and keeps recursion shallow.
    byte = F.conv(F.hex(F.substring("piece", offset + 1, 1)), 16, 10).cast("long")
    symbol = (
        F.when(offset < F.length("piece"), byte).otherwise(256 + F.col("row_no")) + 1
    )
    symbols = positions.select("position", symbol.alias("symbol"))
    ranks = rank_suffixes(symbols, chunks.count() * 2 * window, _BYTES_PER_BATCH)

    suffixes = positions.filter(offset + window <= F.length("piece")).select(
        "position",
        "digest",
        "copies",
        (F.col("origin") + offset).alias("start"),
        F.substring("piece", offset + 1, window).alias("prefix"),
    )
    # A suffix with padding in its first window never sorts between two equal windows.
    ranked = stage(suffixes.join(ranks, "position"))
    neighbours = ranked.select(
        F.explode(F.array(F.col("rank") - 1, F.col("rank") + 1)), "prefix"
    )
    neighbour_matches = ranked.join(
        neighbours.toDF("rank", "prefix"), ["rank", "prefix"], "left_semi"
    )
    span = F.struct("start", (F.col("start") + window).alias("stop"))
    duplicates = neighbour_matches.unionByName(ranked.filter(F.col("copies") > 1))
    return duplicates.groupBy("digest").agg(F.collect_set(span).alias("spans"))


def _split_passages(passages: DataFrame, window: int) -> DataFrame:
    """Split passages into numbered, overlapping chunks to be padded to ``2 * window`` symbols."""
    chunk_starts = F.sequence(F.lit(0), F.length("passage") - window, F.lit(window))
    chunk = F.substring("passage", F.col("origin") + 1, 2 * window - 1)
    chunks = passages.withColumn("origin", F.explode(chunk_starts))
    chunks = chunks.select("digest", "origin", "copies", chunk.alias("piece"))
    return with_global_row_number(chunks, ["digest", "origin"])
