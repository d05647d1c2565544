"""Shard a corpus so that identical byte windows are always assigned to the same shard.

A global suffix array would shuffle every byte dozens of times. Only suffixes that start with the
same window need to be compared, so the array can be built per shard instead.

A window's anchor (its minimizer) is the smallest hash among its half-length substrings. Identical
windows share an anchor, and adjacent windows usually do. If an anchor occurs once, its windows are
unique. Otherwise they are routed to the shard of a leader document containing the anchor, which
keeps long duplicates contiguous. Hashes are only used for routing, so collisions add work but never
affect correctness.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpanel.llm.batches import (
    Columns,
    add_columns_in_batches,
    build_list_array,
    run_bounds,
    text_bytes,
)
from roadpanel.llm.documents import DOCUMENT_KEY, join_back, select_keyed_texts, let
from roadpanel.runtime import stage

# Texts are routed in blocks of this many windows, which roughly caps the passage length.
BLOCK_SIZE = 2**13

# Anchors with more occurrences get their own shard, which spreads out large duplicate groups.
_MAX_FOLLOWERS = 64

# Skewed anchors, too frequent to count in one task, are detected by sampling. Anchors missed by
# the sample are still counted, so sampling only affects load balancing.
_SAMPLE_FRACTION = 0.02
_MIN_SAMPLE_OCCURRENCES = 3
_MAX_FREQUENT_ANCHORS = 200_000

_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(2**24 - 1)
_RUNS_TYPE = "array<struct<anchor: bigint, start: int, stop: int, n_places: int>>"


def route_passages(documents: DataFrame, window: int) -> DataFrame:
    """Return ``DOCUMENT_KEY``, ``start``, ``shard`` and ``passage`` bytes per candidate duplicate.

    Each occurrence of a duplicated window is in exactly one passage, and all share the same shard.
    """
    texts = select_keyed_texts(documents)
    routed_df = join_back(
        texts,
        _build_routes(_find_shared_anchor_runs(texts, window)),
        DOCUMENT_KEY,
        "inner",
    )

    def extract_passage(text: Column, route: Column) -> Column:
        passage = F.substring(
            text, route["start"] + 1, route["stop"] - route["start"] + window - 1
        )
        return F.struct(route["start"], route["shard"], passage.alias("passage"))

    passages = let(
        lambda text: F.transform("routes", lambda route: extract_passage(text, route)),
        text_bytes(),
    )
    return routed_df.select(
        *DOCUMENT_KEY, F.inline(passages).alias("start", "shard", "passage")
    )


def _find_shared_anchor_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return the runs whose anchor occurs more than once, each with its assigned ``shard``."""
    is_frequent = F.isnotnull("count")
    runs_df = _explode_anchor_runs(texts, window).join(
        F.broadcast(_find_frequent_anchors(texts, window)), "anchor", "left"
    )
    salt = F.hash(*DOCUMENT_KEY, "start", F.spark_partition_id())
    anchor_window_spec = Window.partitionBy("anchor", "salt")
    return (
        runs_df.withColumn("salt", F.when(is_frequent, salt))
        .drop("count")
        .withColumns(
            {
                "n_places": F.sum("n_places").over(anchor_window_spec),
                "leader": F.min(F.xxhash64("text_hash", _block(F.col("start")))).over(
                    anchor_window_spec
                ),
            }
        )
        .filter(F.isnotnull("salt") | (F.col("n_places") > 1))
        .withColumn(
            "shard",
            F.when(_follows_leader(), F.col("leader")).otherwise(F.col("anchor")),
        )
    )


def _find_frequent_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Find heavy-hitter anchors in a sample. A relative frequency threshold caps their number."""
    counts_df = (
        _explode_anchor_runs(texts.sample(_SAMPLE_FRACTION, seed=0), window)
        .groupBy("anchor")
        .count()
    )
    candidates_df = stage(counts_df.filter(F.col("count") >= _MIN_SAMPLE_OCCURRENCES))
    (total,) = candidates_df.agg(F.sum("count")).first()
    return candidates_df.filter(F.col("count") * _MAX_FREQUENT_ANCHORS >= (total or 0))


def _follows_leader() -> Column:
    return F.isnull("salt") & (F.col("n_places") <= _MAX_FOLLOWERS)


def _block(start: Column) -> Column:
    return F.floor(start / BLOCK_SIZE)


def _build_routes(runs_df: DataFrame) -> DataFrame:
    """Group runs by document, merging adjacent runs with the same block and shard."""
    sorted_runs = F.sort_array(F.collect_set(F.struct("start", "stop", "shard")))

    def can_merge(left: Column, right: Column) -> Column:
        is_adjacent = (left["stop"] == right["start"]) & (
            right["start"] % BLOCK_SIZE != 0
        )
        return F.coalesce(is_adjacent & (left["shard"] == right["shard"]), F.lit(False))

    first_runs = F.filter("runs", lambda run, i: ~can_merge(F.get("runs", i - 1), run))
    last_runs = F.filter("runs", lambda run, i: ~can_merge(run, F.get("runs", i + 1)))
    routes = F.zip_with(
        first_runs, last_runs, lambda first, last: first.withField("stop", last["stop"])
    )
    document_runs_df = runs_df.groupBy(*DOCUMENT_KEY).agg(sorted_runs.alias("runs"))
    return document_runs_df.select(*DOCUMENT_KEY, routes.alias("routes"))


def _explode_anchor_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return one row per run of windows sharing an anchor; ``n_places`` counts anchor positions."""
    runs_df = add_columns_in_batches(
        texts, partial(_find_anchor_runs, window), f"runs {_RUNS_TYPE}"
    )
    return runs_df.select(*DOCUMENT_KEY, F.inline("runs"))


def _find_anchor_runs(window: int, texts: list[bytes]) -> Columns:
    powers, inverse_powers = (
        np.cumprod(
            np.full(BLOCK_SIZE + window, pow(_HASH_BASE, exponent, 2**64), np.uint64)
        )
        for exponent in (1, -1)
    )
    anchor_length = (window + 1) // 2
    block_runs = [np.empty((5, 0), np.int64)]
    for text_index, text in enumerate(texts):
        for block_start in range(0, len(text) - window + 1, BLOCK_SIZE):
            block = np.frombuffer(text, np.uint8)[
                block_start : block_start + BLOCK_SIZE + window - 1
            ]
            prefix_sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(block * powers[: len(block)], out=prefix_sums[1:])
            hashes = prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]
            hashes *= inverse_powers[: len(hashes)]
            hashes *= powers[0]

            positions = _sliding_argmin(hashes, window - anchor_length + 1)
            position_bounds = run_bounds(positions)
            anchors = hashes[positions[position_bounds[:-1]]].view(np.int64)
            anchor_bounds = run_bounds(anchors)
            run_starts = anchor_bounds[:-1]
            run_stops = anchor_bounds[1:]
            offsets = position_bounds[anchor_bounds] + block_start
            text_indices = np.full(len(run_starts), text_index)
            block_runs.append(
                np.array(
                    [
                        text_indices,
                        anchors[run_starts],
                        offsets[:-1],
                        offsets[1:],
                        run_stops - run_starts,
                    ]
                )
            )
    text_indices, anchor, start, stop, n_positions = np.concatenate(block_runs, axis=1)
    runs = build_list_array(
        text_indices,
        len(texts),
        anchor=anchor,
        start=start,
        stop=stop,
        n_places=n_positions,
    )
    return {"runs": runs}


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, comparing high bits only."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & _POSITION_MASK).view(np.int64)
