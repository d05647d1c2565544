"""Toxicity classification with multiple-instance learning.

Labels are document-level only. The model scores sentences and combines them with a noisy-or, so a
document is toxic if any sentence is: P(document) = 1 - product of (1 - P(sentence)). Fitting this
to the labels trains the sentence model, which can then locate the toxic sentences.

A sentence's log-odds are an intercept plus the weights of its terms (lowercased words and their
stems). Weights are non-negative, so adding benign text cannot mask toxic content.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpanel.llm.batches import (
    Columns,
    add_columns_in_batches,
    build_list_array,
    run_bounds,
    sum_segments,
    text_bytes,
)
from roadpanel.llm.boosted_trees import sigmoid
from roadpanel.llm.documents import labelled_sample
from roadpanel.llm.words import NOT_ALPHANUMERIC, Words
from roadpanel.runtime import stage

STEM_LENGTHS = (4, 5, 7)

_SENTENCE_ENDS = bytes.maketrans(b".!?", b"\n\n\n")
_SENTENCES_TYPE = "array<struct<start: int, stop: int, score: double>>"

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.2
_SPARSITY_PENALTY = 0.5
_INITIAL_INTERCEPT = -8.0

# Priors: the log-odds that a term is offensive, and the fraction of incorrect labels.
_OFFENSIVE_LOG_ODDS = -9.5
_LABEL_NOISE = 0.02


@dataclass(frozen=True, eq=False)
class SentenceModel:
    """Terms that predict toxicity, with their weights. Whole-word terms have a trailing space."""

    terms: tuple[str, ...]
    weights: np.ndarray
    intercept: float


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_documents: int = 10_000,
    max_terms: int = 2_000,
) -> SentenceModel:
    """Fit the sentence model on at most ``max_documents`` labelled documents.

    Spark selects the ``max_terms`` terms most associated with toxic documents, and only their
    occurrences are collected to the driver. Without toxic examples, nothing is scored as toxic.
    Most near-duplicates are dropped first, as all their words would otherwise appear predictive.
    """
    sample = labelled_sample(documents, labels, label, max_documents)
    sample = stage(_deduplicate_by_minhash(sample))
    posteriors = _select_predictive_terms(sample, max_terms)
    terms = tuple(posteriors)
    schema = "n_sentences int, places array<struct<sentence: int, term: int>>"
    bags = (
        add_columns_in_batches(sample, partial(_find_term_occurrences, terms), schema)
        .drop("text")
        .toArrow()
    )
    weights, intercept = _fit_noisy_or(
        bags.sort_by("draw"), np.array([*posteriors.values()])
    )
    nonzero = np.flatnonzero(weights)
    return SentenceModel(
        tuple(terms[term_id] for term_id in nonzero), weights[nonzero], intercept
    )


def score_toxicity(
    documents: DataFrame, model: SentenceModel, min_score: float = 0.5
) -> DataFrame:
    """Add a document-level ``score`` and ``offending_sentences`` (byte spans with scores).

    Sentences scoring at least ``min_score`` are flagged. If only the document score reaches the
    threshold, the highest-scoring sentences are flagged instead. Null and empty texts have no
    sentences and score 0. Scores depend only on the text, so duplicate rows get the same score.
    """
    schema = f"score double, offending_sentences {_SENTENCES_TYPE}"
    return add_columns_in_batches(
        documents, partial(_score_batch, model, min_score), schema
    )


class _SentenceBatch:
    """Sentence boundaries and word forms (whole words and stems) for a batch of texts."""

    def __init__(self, texts: list[bytes]):
        self.words = words = Words(texts, NOT_ALPHANUMERIC, lower=True)
        translated = np.frombuffer(words.data.translate(_SENTENCE_ENDS), np.uint8)
        sentence_starts = np.searchsorted(
            words.starts, np.flatnonzero(translated == ord("\n"))
        )
        self.word_bounds = np.unique(np.concatenate([[0], sentence_starts]))
        self.bounds = np.searchsorted(self.word_bounds, words.bounds)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

        self.word_ids, vocabulary = words.intern()
        whole_words = pc.utf8_lower(vocabulary.cast(pa.string()))
        self.forms = [
            whole_words,
            *(_extract_stems(whole_words, length) for length in STEM_LENGTHS),
        ]

    def term_numbers(self, terms: tuple[str, ...]) -> np.ndarray:
        """Return the index in ``terms`` of each form of each distinct word, or -1 if absent."""
        term_ids = pc.index_in(
            pa.concat_arrays(self.forms), pa.array(terms, pa.string())
        )
        return term_ids.fill_null(-1).to_numpy().reshape(len(self.forms), -1)


def _extract_stems(words: pa.Array, length: int) -> pa.Array:
    """Return the first ``length`` characters of each word, or null for shorter words."""
    has_stem = pc.greater(pc.utf8_length(words), length)
    return pc.if_else(has_stem, pc.utf8_slice_codeunits(words, 0, length), None)


def _score_batch(model: SentenceModel, min_score: float, texts: list[bytes]) -> Columns:
    sentences = _SentenceBatch(texts)
    words = sentences.words
    text_indices = sentences.owners
    word_weights = np.append(model.weights, 0.0)[
        sentences.term_numbers(model.terms)
    ].sum(axis=0)
    logits = model.intercept + sum_segments(
        word_weights[sentences.word_ids], sentences.word_bounds
    )
    scores = sigmoid(logits)
    document_scores = -np.expm1(
        -sum_segments(np.logaddexp(0, logits), sentences.bounds)
    )

    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, text_indices, scores)
    thresholds = np.where(
        document_scores >= min_score, np.minimum(max_scores, min_score), np.inf
    )
    flagged = np.flatnonzero(scores >= thresholds[text_indices])
    text_offsets = words.text_starts[text_indices[flagged]]
    spans = build_list_array(
        text_indices[flagged],
        len(texts),
        start=words.starts[sentences.word_bounds[flagged]] - text_offsets,
        stop=words.stops[sentences.word_bounds[flagged + 1] - 1] - text_offsets,
        score=scores[flagged],
    )
    return {"score": document_scores, "offending_sentences": spans}


def _deduplicate_by_minhash(sample: DataFrame) -> DataFrame:
    """Keep one document per combination of label and MinHash of five-word shingles."""
    words = F.explode(F.array(F.split(text_bytes().cast("string"), r"\s+")))
    shingle_hashes = F.transform(
        "words", lambda _, i: F.xxhash64(F.slice("words", i + 1, 5))
    )
    grouped = sample.withColumn("words", words).groupBy(
        "label", F.array_min(shingle_hashes)
    )
    return grouped.agg(
        F.min("draw").alias("draw"), F.min_by("text", "draw").alias("text")
    )


def _select_predictive_terms(sample: DataFrame, max_terms: int) -> dict[str, float]:
    """Select the terms most overrepresented in toxic documents, ranked by z-score.

    Maps each term to the posterior probability that it is offensive, given only the labels of the
    documents containing it.
    """
    base_rate = sample.agg(F.avg("label")).first()[0] or 0.0
    excess = (F.sum("label") - base_rate * F.count("*")) / F.sqrt(F.count("*"))
    ranked = (
        add_columns_in_batches(
            sample, _extract_distinct_terms, "terms array<struct<term: string>>"
        )
        .select("label", F.inline("terms"))
        .groupBy("term")
        .agg(
            F.sum("label").alias("n_toxic"),
            F.count("*").alias("n"),
            excess.alias("excess"),
        )
        .filter((F.col("n_toxic") > 1) & (F.col("excess") > 0))
        .orderBy(F.desc("excess"), "term")
    )

    def compute_posterior(n_toxic: int, n_clean: int) -> float:
        log_likelihood_ratio = n_toxic * np.log((1 - _LABEL_NOISE) / base_rate)
        log_likelihood_ratio += n_clean * np.log(_LABEL_NOISE / (1 - base_rate))
        return sigmoid(_OFFENSIVE_LOG_ODDS + log_likelihood_ratio)

    top_terms = ranked.limit(max_terms).collect()
    return {
        row.term: compute_posterior(row.n_toxic, row.n - row.n_toxic)
        for row in top_terms
    }


def _extract_distinct_terms(texts: list[bytes]) -> Columns:
    sentences = _SentenceBatch(texts)
    terms = pa.concat_arrays(sentences.forms).dictionary_encode()
    term_ids = terms.indices.fill_null(-1).to_numpy().reshape(len(sentences.forms), -1)
    pairs = sentences.words.owners << 32 | term_ids[:, sentences.word_ids]
    pairs = np.sort(pairs[pairs >= 0])
    pairs = pairs[run_bounds(pairs)[:-1]]
    return {
        "terms": build_list_array(
            pairs >> 32, len(texts), term=terms.dictionary.take(pairs % 2**32)
        )
    }


def _find_term_occurrences(terms: tuple[str, ...], texts: list[bytes]) -> Columns:
    sentences = _SentenceBatch(texts)
    term_ids = sentences.term_numbers(terms).T[sentences.word_ids]
    word_indices, form_indices = np.nonzero(term_ids >= 0)
    sentence_indices = np.searchsorted(sentences.word_bounds, word_indices, "right") - 1
    text_indices = sentences.owners[sentence_indices]
    local_indices = sentence_indices - sentences.bounds[text_indices]
    occurrences = build_list_array(
        text_indices,
        len(texts),
        sentence=local_indices,
        term=term_ids[word_indices, form_indices],
    )
    return {"n_sentences": np.diff(sentences.bounds), "places": occurrences}


def _fit_noisy_or(bags: pa.Table, posteriors: np.ndarray) -> tuple[np.ndarray, float]:
    """Minimise document-level log loss with Adam and return the weights and intercept.

    A log(1 + weight) sparsity penalty removes terms that merely co-occur with offensive ones.
    Offensive terms also co-occur, though, so one could explain away the others. To prevent this,
    each term gets a toxic pseudo-example containing only that term, weighted by its posterior.
    """
    n_terms = len(posteriors)
    labels = bags["label"].to_numpy()
    occurrences = bags["places"].combine_chunks()
    sentence_indices, term_ids = (
        field.to_numpy() for field in occurrences.flatten().flatten()
    )
    keys = pc.list_parent_indices(occurrences).to_numpy() << 32 | sentence_indices
    keys, sentence_indices = np.unique(keys, return_inverse=True)
    bag_indices = keys >> 32
    # Sentences that match no term all have the same score, so only their count is needed.
    n_unmatched = bags["n_sentences"].to_numpy() - np.bincount(
        bag_indices, minlength=len(labels)
    )

    def compute_gradient(weights: np.ndarray, intercept: float) -> np.ndarray:
        logits = intercept + np.bincount(sentence_indices, weights[term_ids], len(keys))
        hazard = n_unmatched * np.logaddexp(0, intercept)
        hazard += np.bincount(bag_indices, np.logaddexp(0, logits), len(labels))
        grad_hazard = 1 - labels / np.maximum(-np.expm1(-hazard), 1e-12)
        grad_logits = grad_hazard[bag_indices] * sigmoid(logits)
        grad_weights = np.bincount(
            term_ids, grad_logits[sentence_indices], n_terms
        ) + _SPARSITY_PENALTY / (1 + weights)
        # Add one non-toxic pseudo-example so the intercept decreases even without training data.
        grad_intercept = grad_logits.sum() + (grad_hazard @ n_unmatched + 1) * sigmoid(
            intercept
        )
        grad_pseudo = -posteriors * sigmoid(-intercept - weights)
        return np.append(grad_weights + grad_pseudo, grad_intercept + grad_pseudo.sum())

    params = np.append(np.zeros(n_terms), _INITIAL_INTERCEPT)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1):
        grad = compute_gradient(params[:-1], params[-1])
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        grad_rms = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12
        params -= _LEARNING_RATE * first_moment / (1 - 0.9**step) / grad_rms
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])
