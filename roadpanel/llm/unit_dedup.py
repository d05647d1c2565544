"""Corpus-wide deduplication of lines or paragraphs.

Only 128-bit digests and offsets are shuffled. The earliest occurrence is a min aggregate, so
map-side aggregation reduces even a line present in every document to one row per task.

Digests can be larger than the texts, so they are processed one hash bucket at a time, and each
bucket's shuffle files are freed before the next starts.
"""

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, pairwise
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from roadpanel.functions.names import ColumnOrName, column
from roadpanel.llm.batches import Columns, add_columns_in_batches, text_bytes
from roadpanel.llm.documents import (
    DOCUMENT_KEY,
    join_on_document_key,
    join_back,
    select_keyed_texts,
    materialize_and_cleanup,
)
from roadpanel.llm.spans import remove_spans, get_outermost_spans
from roadpanel.operators.reshape import union_all
from roadpanel.runtime import StagingScope, stage

_UNIT_ENDS = {"line": re.compile(rb"\n"), "paragraph": re.compile(rb"\n\s*\n")}
_SENTENCE_END = re.compile(rb"[.!?]\s+")

# Prose has roughly one bit of entropy per character or more, so a given n-character line is
# assumed to occur by chance in a fraction of at most _CHANCE_PER_CHAR ** n of the texts.
_CHANCE_PER_CHAR = 0.5

# Number of hash buckets. Equal digests go to the same bucket, so this does not affect the result.
_SHARES = 4

Span = tuple[int, int]
# A span with its normalised text.
Unit = tuple[int, int, str]
# A span, its digest, and its character count (set only for a short unit hashed on its own).
HashedUnit = tuple[int, int, bytes, int | None]


def drop_repeated_units(
    documents: DataFrame,
    unit: Literal["line", "paragraph"] = "line",
    min_chars: int = 30,
    rank: ColumnOrName = "doc_id",
    sentences: bool = False,
    min_texts: int = 3,
) -> DataFrame:
    """Deduplicate lines or paragraphs, keeping the earliest occurrence of each.

    Units are compared after :func:`normalise`, and blank ones are skipped. A unit shorter than
    ``min_chars``, such as a heading or closing bracket, may repeat by chance. It is removed only if

    * it is part of a previously seen run of consecutive units totalling at least ``min_chars``,
    * its entire document text has been seen before, regardless of length, or
    * it has been seen before and appears in at least ``min_texts`` more distinct texts than
      expected by chance (one text in 2 ** n for a unit of n characters).

    Occurrences are ordered by ``rank``, then id (both nulls last), then text hash, then offset.
    Rows with the same id and text are treated as one document and get the same result.

    If ``sentences`` is true, sentences within a unit are deduplicated too, though short ones are
    removed only as part of a run. This also catches passages pasted into the middle of a line.

    Adds ``kept_text`` (empty for null text) and ``removed_spans``. Each span holds the byte offsets
    of a unit and its line break in the original text, plus ``first_doc_id`` and ``first_start``,
    which locate its first occurrence, either standalone or within its run.
    """
    if unit not in _UNIT_ENDS:
        raise ValueError(f"The unit must be one of {sorted(_UNIT_ENDS)}, not {unit!r}")
    hashed = add_columns_in_batches(
        select_keyed_texts(documents, column(rank).alias("rank")),
        partial(_hash_units, _UNIT_ENDS[unit], min_chars, sentences),
        "units array<struct<start: int, stop: int, digest: binary, lone_chars: int>>",
    )
    units = hashed.select(*DOCUMENT_KEY, "rank", F.inline("units"))
    with_spans = join_on_document_key(
        documents, _find_spans_to_remove(units, min_texts)
    )
    spans = F.coalesce("removed_spans", F.array())
    kept_text = remove_spans(text_bytes(), spans).cast("string")
    return with_spans.withColumns({"removed_spans": spans, "kept_text": kept_text})


def normalise(unit: str) -> str:
    """Apply NFKC normalisation and case folding, then trim and collapse whitespace."""
    return " ".join(unicodedata.normalize("NFKC", unit).casefold().split())


def _find_spans_to_remove(units: DataFrame, min_texts: int) -> DataFrame:
    """Return ``removed_spans`` for each document with duplicate units to remove."""
    with StagingScope(units.sparkSession) as digest_scope:
        units = stage(units.withColumn("share", F.pmod(F.xxhash64("digest"), _SHARES)))
    n_texts = units.select("text_hash").distinct().count()
    buckets = (
        units.filter(F.col("share") == bucket_id) for bucket_id in range(_SHARES)
    )
    duplicates = [
        materialize_and_cleanup(_find_duplicate_occurrences(bucket, n_texts, min_texts))
        for bucket in buckets
    ]
    digest_scope.free()

    spans = get_outermost_spans(
        F.collect_set(F.struct("start", "stop", "first_doc_id", "first_start"))
    )
    return (
        union_all(duplicates).groupBy(*DOCUMENT_KEY).agg(spans.alias("removed_spans"))
    )


def _find_duplicate_occurrences(
    units: DataFrame, n_texts: int, min_texts: int
) -> DataFrame:
    """Return each duplicate unit with the location of its first occurrence."""
    location_cols = [*DOCUMENT_KEY, "start"]
    earliest = _find_repeated_digests(units, n_texts, min_texts).select(
        "digest",
        *(F.col("first")[name].alias(f"first_{name}") for name in location_cols),
    )
    is_earliest = F.struct(*location_cols) == F.struct(
        *(F.col(f"first_{n}").alias(n) for n in location_cols)
    )
    return (
        join_back(units, earliest, ["digest"], "inner")
        .filter(~is_earliest)
        .select(*location_cols, "stop", "first_doc_id", "first_start")
    )


def _find_repeated_digests(units: DataFrame, n_texts: int, min_texts: int) -> DataFrame:
    """Return each ``digest`` repeated more than expected by chance and its ``first`` occurrence."""
    sort_key = F.struct(
        *_nulls_last_sort_key("rank"),
        *_nulls_last_sort_key("doc_id"),
        "text_hash",
        "start",
    )
    first_occurrence = F.min(sort_key).alias("first")
    duplicates = (
        units.filter(F.isnull("lone_chars"))
        .groupBy("digest")
        .agg(first_occurrence, F.count("*").alias("n_occurrences"))
        .filter(F.col("n_occurrences") > 1)
    )
    expected_count = n_texts * F.pow(_CHANCE_PER_CHAR, "lone_chars")
    frequent_short_units = (
        units.filter(F.isnotnull("lone_chars"))
        .groupBy("digest", "lone_chars")
        .agg(first_occurrence, F.count_distinct("text_hash").alias("n_texts"))
        .filter(F.col("n_texts") >= F.floor(expected_count) + min_texts)
    )
    return duplicates.select("digest", "first").union(
        frequent_short_units.select("digest", "first")
    )


def _nulls_last_sort_key(name: str) -> tuple[Column, Column]:
    return F.isnull(name).alias(f"lacks_{name}"), F.col(name)


def _hash_units(
    unit_end: re.Pattern[bytes], min_chars: int, sentences: bool, texts: list[bytes]
) -> Columns:
    def hash_document_units(text: bytes) -> list[HashedUnit]:
        units = _extract_units(text, _split_into_spans(text, unit_end, 0, len(text)))
        hashed_units = [
            (
                start,
                stop,
                _hash_text(normalised),
                len(normalised) if len(normalised) < min_chars else None,
            )
            for start, stop, normalised in units
        ]
        hashed_units += _hash_runs(units, min_chars)
        if sentences:
            sentence_units = [
                sentence for unit in units for sentence in _split_sentences(text, unit)
            ]
            hashed_units += [
                (start, stop, _hash_text(normalised), None)
                for start, stop, normalised in sentence_units
                if len(normalised) >= min_chars
            ]
            hashed_units += _hash_runs(sentence_units, min_chars)
        return list(dict.fromkeys(hashed_units))

    return {"units": [hash_document_units(text) for text in texts]}


def _hash_runs(units: list[Unit], min_chars: int) -> Iterator[HashedUnit]:
    """Yield each short unit once per run containing it, hashed by run text and position in the run.

    Long units are skipped because their own digests already match wherever the run repeats.
    """
    normalised_texts = [normalised for _, _, normalised in units]
    for run_start, run_stop in _find_shortest_runs(
        list(map(len, normalised_texts)), min_chars
    ):
        run_text = "\n".join(normalised_texts[run_start:run_stop])
        for position, (start, stop, normalised) in enumerate(units[run_start:run_stop]):
            if len(normalised) < min_chars:
                yield start, stop, _hash_text(f"{position}\n{run_text}"), None


def _find_shortest_runs(sizes: list[int], min_chars: int) -> list[Span]:
    """Return the shortest index ranges reaching ``min_chars`` in both directions from short units.

    The ranges inside a longer run cover all its short units, so no other runs need hashing. Each
    separator counts as one character. A text shorter than ``min_chars`` forms a single run.
    """
    offsets = [0, *accumulate(size + 1 for size in sizes)]
    if offsets[-1] <= min_chars:
        return [(0, len(sizes))]
    runs = set()
    for i, size in enumerate(sizes):
        if size < min_chars:
            runs.add((i, bisect_right(offsets, offsets[i] + min_chars)))
            runs.add((bisect_left(offsets, offsets[i + 1] - min_chars) - 1, i + 1))
    return sorted(
        (start, stop) for start, stop in runs if start >= 0 and stop <= len(sizes)
    )


def _hash_text(plain: str) -> bytes:
    return xxh3_128_digest(plain.encode())


def _split_sentences(text: bytes, unit: Unit) -> list[Unit]:
    start, stop, _ = unit
    # Exclude the trailing line break from the last sentence; it belongs to the enclosing unit.
    sentence_spans = _split_into_spans(
        text, _SENTENCE_END, start, start + len(text[start:stop].rstrip())
    )
    return _extract_units(text, sentence_spans) if len(sentence_spans) > 1 else [unit]


def _extract_units(text: bytes, spans: Iterable[Span]) -> list[Unit]:
    return [
        (start, stop, normalised)
        for start, stop in spans
        if (normalised := normalise(text[start:stop].decode()))
    ]


def _split_into_spans(
    text: bytes, delimiter: re.Pattern[bytes], start: int, stop: int
) -> list[Span]:
    boundaries = (match.end() for match in delimiter.finditer(text, start, stop))
    return list(pairwise([start, *boundaries, stop]))
