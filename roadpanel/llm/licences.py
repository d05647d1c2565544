"""Detect licence notices in documents, including reworded or rewrapped ones.

Each text is split into overlapping blocks of words in a single pass. A block is represented as a
set of word bigrams and matched to the templates with a containment join. Bigrams that appear in no
template cannot affect containment, so they are filtered out during the scan.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpanel.llm.batches import (
    Columns,
    add_columns_in_batches,
    build_list_array,
    run_bounds,
)
from roadpanel.llm.containment_join import containment_join
from roadpanel.llm.documents import DOCUMENT_KEY, join_back, select_keyed_texts
from roadpanel.llm.licence_templates import PHRASES, TEMPLATES, Template
from roadpanel.llm.words import Words, plain_words, build_vocabulary
from roadpanel.runtime import create_local_dataframe, stage

_SCAN_SCHEMA = (
    "n_words bigint, phrases array<struct<word: bigint, label: string>>, "
    "blocks array<struct<first_word: bigint, tokens: array<int>>>"
)


def scan_licences(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Detect licences in every row, including duplicates, ignoring ASCII case and punctuation.

    * ``doc_id`` and ``n_words``. Null or empty text has zero words and no matches.
    * ``phrases``: the zero-based ``word`` offset and label of each exact phrase match.
    * ``matches``: blocks, identified by ``first_word``, that contain at least ``threshold`` of a
      template's bigrams. A notice up to twice as long as the longest template fits in one block.
    * ``labels``: the labels of all phrase matches, and of the best template matches per family
      within the same or an overlapping block. Notices further apart are labelled independently.
    * ``score``: the maximum containment, 1 if a phrase matches, or 0 if nothing matches.
    """
    scanner = _BlockScanner(templates, phrases)
    scanned = stage(
        add_columns_in_batches(
            select_keyed_texts(documents), scanner.read, _SCAN_SCHEMA
        ).drop("text")
    )
    blocks = scanned.select(*DOCUMENT_KEY, F.inline("blocks"))
    template_lookup = [
        (i, template.label, template.family) for i, template in enumerate(templates)
    ]
    template_lookup = create_local_dataframe(
        documents.sparkSession,
        template_lookup,
        "template int, label string, family string",
    )
    match_cols = ["first_word", "label", "family", "containment"]
    sorted_matches = F.sort_array(F.collect_set(F.struct(*match_cols)))
    matches = (
        containment_join(blocks, scanner.template_tokens, threshold)
        .join(F.broadcast(template_lookup), "template")
        .select(*DOCUMENT_KEY, *match_cols)
        .distinct()
        .withColumn("best_label", _get_best_match_label(scanner.stride))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            sorted_matches.alias("matches"),
            F.collect_set("best_label").alias("matched"),
        )
    )
    joined = join_back(scanned.drop("blocks"), matches, DOCUMENT_KEY)
    labels = F.array_union(F.col("phrases.label"), F.coalesce("matched", F.array()))
    max_containment = F.coalesce(F.array_max("matches.containment"), F.lit(0.0))
    return joined.withColumn("matches", F.coalesce("matches", F.array())).select(
        "doc_id",
        "n_words",
        "phrases",
        "matches",
        F.sort_array(labels).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(max_containment).alias("score"),
    )


def _get_best_match_label(stride: int) -> Column:
    """Return a match's label, or null if its family has a better match at most one block away."""
    family_window = Window.partitionBy(*DOCUMENT_KEY, "family").orderBy("first_word")
    max_containment = F.max("containment").over(
        family_window.rangeBetween(-stride, stride)
    )
    return F.when(F.col("containment") == max_containment, F.col("label"))


class _BlockScanner:
    """Extracts exact phrase matches and per-block template bigrams from texts."""

    def __init__(self, templates: Sequence[Template], phrases: Mapping[str, str]):
        word_to_id: dict[bytes, int] = {}

        def encode_words(text: str) -> list[int]:
            return [
                word_to_id.setdefault(word, len(word_to_id))
                for word in plain_words(text.encode())
            ]

        self._phrases = [
            (encode_words(phrase), label) for phrase, label in phrases.items()
        ]
        bigram_sets = [
            {a << 32 | b for a, b in pairwise(encode_words(template.text))}
            for template in templates
        ]
        if not all(bigram_sets) or not all(word_ids for word_ids, _ in self._phrases):
            raise ValueError("A template needs at least two words, and a phrase one")
        self._pairs = np.array(sorted(set().union(*bigram_sets)), np.int64)
        self._vocabulary = build_vocabulary(word_to_id)
        self.stride = 2 * max(
            (len(encode_words(template.text)) for template in templates), default=1
        )
        self.template_tokens = [
            np.searchsorted(self._pairs, list(bigrams)).tolist()
            for bigrams in bigram_sets
        ]

    def read(self, texts: list[bytes]) -> Columns:
        """Scan a batch of texts and return the columns defined in ``_SCAN_SCHEMA``."""
        words = Words.plain(texts)
        word_ids = words.find(self._vocabulary)
        return {
            "n_words": words.counts,
            "phrases": self._phrase_places(words, word_ids),
            "blocks": self._blocks(words, word_ids),
        }

    def _phrase_places(self, words: Words, word_ids: np.ndarray) -> pa.Array:
        matches = []
        for phrase, label in self._phrases:
            starts = np.flatnonzero(word_ids == phrase[0])
            starts = starts[
                starts + len(phrase) <= words.bounds[words.owners[starts] + 1]
            ]
            for offset, word_id in enumerate(phrase):
                starts = starts[word_ids[starts + offset] == word_id]
            matches += [(start, label) for start in starts.tolist()]
        matches.sort()
        starts = np.array([start for start, _ in matches], np.int64)
        labels = pa.array([label for _, label in matches], pa.string())
        doc_indices = words.owners[starts]
        return build_list_array(
            doc_indices,
            len(words.counts),
            word=starts - words.bounds[doc_indices],
            label=labels,
        )

    def _blocks(self, words: Words, word_ids: np.ndarray) -> pa.Array:
        """Build blocks two strides long and one stride apart, so each bigram is in at most two."""
        starts = np.flatnonzero(
            (word_ids[:-1] >= 0) & (word_ids[1:] >= 0) & (np.diff(words.owners) == 0)
        )
        bigrams = word_ids[starts].astype(np.int64) << 32 | word_ids[starts + 1]
        in_templates = np.isin(bigrams, self._pairs)
        starts = starts[in_templates]
        tokens = np.searchsorted(self._pairs, bigrams[in_templates])

        word_offsets = starts - words.bounds[words.owners[starts]]
        later_block_entries = (starts - word_offsets % self.stride) << 32 | tokens
        entries = np.union1d(
            later_block_entries,
            later_block_entries[word_offsets >= self.stride] - (self.stride << 32),
        )
        bounds = run_bounds(entries >> 32)
        block_starts = entries[bounds[:-1]] >> 32
        doc_indices = words.owners[block_starts]
        tokens = pa.ListArray.from_arrays(bounds, entries % 2**32)
        block_offsets = block_starts - words.bounds[doc_indices]
        return build_list_array(
            doc_indices, len(words.counts), first_word=block_offsets, tokens=tokens
        )
