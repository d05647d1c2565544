"""Near-duplicate document detection with SimHash.

Each text is hashed to a 64-bit fingerprint. Only distinct fingerprints are compared, so exact
duplicates add no search cost. Two fingerprints within Hamming distance d must match on at least one
of d + 1 disjoint bit blocks. Fingerprints are therefore bucketed by each block, and each bucket is
self-joined in a task using a binary trie. Tasks emit a spanning forest instead of all pairs.
"""

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadpanel.llm.batches import (
    Columns,
    add_columns_in_batches,
    map_groups,
    sizes_to_offsets,
)
from roadpanel.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    union_labels,
    build_root_edges,
)
from roadpanel.llm.documents import (
    DOCUMENT_KEY,
    join_on_document_key,
    join_back,
    select_keyed_texts,
    text_hash,
    make_temp_column_name,
)
from roadpanel.llm.hamming_trie import HammingTries
from roadpanel.llm.words import WHITE_SPACE, Words
from roadpanel.operators.joins import join_lookup
from roadpanel.operators.reshape import union_all
from roadpanel.runtime import stage

SHINGLE_SEED = 42

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def add_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, with each bit set if over half of the XXH64 shingle hashes set it.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than ``shingle_words``
    is treated as a single shingle. Null and empty texts get a fingerprint of zero.
    """
    return add_columns_in_batches(
        documents, partial(_compute_fingerprints, shingle_words), "fingerprint bigint"
    )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 20_000,
) -> DataFrame:
    """Transitively group documents whose fingerprints differ by at most ``max_distance`` bits.

    Returns one row per input row, including duplicates, with ``DOCUMENT_KEY``, ``fingerprint``,
    ``component_id`` (the group's smallest id, or null if all ids are null), ``group_size`` (its row
    count), and ``is_first`` (true for the group's smallest key).

    ``bucket_size`` limits the number of fingerprints per trie and does not affect the result.
    """
    fingerprinted = stage(
        add_fingerprints(select_keyed_texts(documents), shingle_words).drop("text")
    )
    edges = link_similar_fingerprints(fingerprinted, max_distance, bucket_size)
    roots = connected_components(edges).toDF("fingerprint", "root")
    with_roots = fingerprinted.join(roots.hint("shuffle_hash"), "fingerprint", "left")
    with_roots = stage(with_roots.withColumn("root", F.coalesce("root", "fingerprint")))

    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), *DOCUMENT_KEY)
    groups = with_roots.groupBy("root").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("size")
    )
    with_groups = join_back(with_roots, groups.filter(F.col("size") > 1), ["root"])
    first_key = F.coalesce("first", sort_key)
    return with_groups.select(
        *DOCUMENT_KEY,
        "fingerprint",
        first_key["doc_id"].alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (first_key == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group from :func:`group_near_duplicates`, preserving all columns.

    The row with the smallest id is kept, with nulls sorted last. If that row has exact duplicates,
    only one copy is kept.
    """
    groups = group_near_duplicates(documents, shingle_words, max_distance)
    temp_col = make_temp_column_name(documents)
    first_counts = groups.filter(F.col("group_size") > 1).groupBy(*DOCUMENT_KEY)
    first_counts = stage(
        first_counts.agg(F.count_if("is_first").alias(temp_col)).filter(
            F.col(temp_col) != 1
        )
    )
    joined = join_on_document_key(documents, first_counts)
    deduplicated = joined.filter(F.isnull(temp_col))
    if not first_counts.filter(F.col(temp_col) > 1).isEmpty():
        exact_duplicates = joined.filter(F.col(temp_col) > 1).withColumn(
            temp_col, text_hash()
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.dropDuplicates(["doc_id", temp_col])
        )
    return deduplicated.drop(temp_col)


def link_similar_fingerprints(
    rows: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return edges with the same connected components as all similar ``fingerprint`` pairs.

    Buckets larger than ``bucket_size`` are split again on blocks of their unmasked bits. Each split
    fixes more bits, so every bucket eventually fits within the limit.
    """
    if not 0 <= max_distance < bucket_size.bit_length():
        raise ValueError("A bucket must have room for 2 ** max_distance fingerprints")
    pending = stage(rows.select("fingerprint").distinct()).withColumn(
        "mask", F.lit(0).cast("long")
    )
    masks, completed = [0], []
    while masks:
        bucketed = _explode_into_buckets(pending, masks, max_distance + 1)
        sizes = bucketed.groupBy("mask", "bucket").count()
        oversized = stage(sizes.filter(F.col("count") > bucket_size))
        masks = oversized.agg(F.collect_set("mask")).first()[0]
        if masks:
            flagged = stage(
                join_lookup(bucketed, oversized, ["mask", "bucket"], "left")
            )
            bucketed = flagged.filter(F.isnull("count"))
            pending = flagged.filter(F.isnotnull("count"))
        completed.append(bucketed.select("bucket", "fingerprint"))
    buckets = union_all(completed)
    return map_groups(
        buckets, "bucket", partial(_link_buckets, max_distance), EDGE_SCHEMA
    )


def fingerprint_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def _explode_into_buckets(
    rows: DataFrame, masks: list[int], n_blocks: int
) -> DataFrame:
    """Explode each row into one bucket per block of the bits not yet covered by its ``mask``."""
    masks_json = json.dumps({mask: _extend_mask(mask, n_blocks) for mask in masks})
    extended_masks = F.from_json(F.lit(masks_json), "map<string, array<bigint>>")[
        F.col("mask").cast("string")
    ]
    bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    return rows.select(
        "fingerprint", F.explode(extended_masks).alias("mask")
    ).withColumn("bucket", bucket)


def _extend_mask(mask: int, n_blocks: int) -> list[int]:
    bits = np.int64(1) << np.arange(64)
    return [
        mask | int(block.sum())
        for block in np.array_split(bits[bits & mask == 0], n_blocks)
    ]


def _link_buckets(
    max_distance: int, rows: pa.Table, bounds: np.ndarray
) -> Iterator[Columns]:
    fingerprints = rows["fingerprint"].to_numpy().view(np.uint64)
    fingerprints = fingerprints[np.lexsort([fingerprints, rows["bucket"].to_numpy()])]
    nodes, node_indices = np.unique(fingerprints.view(np.int64), return_inverse=True)
    labels = np.arange(len(nodes))
    for left, right in HammingTries(fingerprints, bounds).close_pairs(max_distance):
        labels = union_labels(labels, node_indices[left], node_indices[right])
    yield build_root_edges(nodes, labels)


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> Columns:
    words = Words(texts, WHITE_SPACE, lower=True)
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices = np.repeat(np.arange(len(texts)), n_shingles)
    shingle_starts = (
        np.arange(len(text_indices))
        + (words.bounds - sizes_to_offsets(n_shingles))[text_indices]
    )
    shingle_stops = np.minimum(
        shingle_starts + shingle_words, words.bounds[1:][text_indices]
    )

    compacted, offsets = words.squeezed()
    buffer = compacted.tobytes()
    spans = zip(
        memoryview(offsets[shingle_starts]), memoryview(offsets[shingle_stops] - 1)
    )
    hashes = (
        xxh64_intdigest(buffer[start:stop], SHINGLE_SEED) for start, stop in spans
    )
    hash_bytes = (
        np.fromiter(hashes, "<u8", len(text_indices)).view(np.uint8).reshape(-1, 8)
    )

    # Deriving bit counts from a histogram of byte values is cheaper than unpacking every hash.
    fingerprints = np.empty((len(texts), 8), np.uint8)
    for byte_index in range(8):
        byte_counts = np.bincount(
            text_indices * 256 + hash_bytes[:, byte_index], minlength=256 * len(texts)
        )
        bit_counts = byte_counts.reshape(-1, 256) @ _BITS_OF_BYTE
        fingerprints[:, byte_index] = np.packbits(2 * bit_counts > n_shingles[:, None])
    return {"fingerprint": fingerprints.view("<i8").ravel()}
