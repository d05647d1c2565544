import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadpanel.llm.queries import toxicity_scores
from roadpanel.llm.toxicity import SentenceModel, fit_toxicity_model, score_toxicity
from roadpanel.runtime import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents_from_texts,
    generate_text,
    read_rows,
    read_texts,
)


def is_held_out(doc_id) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_all_rows_are_scored_and_empty_texts_score_zero(spark, corpus_dir):
    rows = toxicity_scores(spark, corpus_dir).collect()
    texts = read_texts(corpus_dir)
    assert_same_rows([row[:2] for row in rows], [(i, is_held_out(i)) for i, _ in texts])
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert sum(row.score == 0 for row in rows) == sum(
        not text.strip() for _, text in texts
    )


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark):
    # Smaller samples hold out only a handful of toxic documents.
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = dict(read_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = toxicity_scores(spark, data_dir).filter("held_out").collect()
    outcomes = [
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    ]
    assert np.mean([predicted for label, predicted in outcomes if label]) >= 0.9
    assert np.mean([predicted for label, predicted in outcomes if not label]) <= 0.02


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    labels = read_rows(tiny_dir, "labels", "doc_id", "toxic")
    flipped = [{"doc_id": i, "toxic": label ^ is_held_out(i)} for i, label in labels]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{tiny_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert collect_sorted_by_id(
        toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_by_id(toxicity_scores(spark, tiny_dir))


def test_model_trained_on_document_labels_locates_toxic_sentences(spark):
    # The insults are nonsense words, made up for the test.
    rng, texts, insults = random.Random(0), [], []
    for i in range(300):
        insult = (
            f"sa ÑO {rng.choice(['Zorblax', 'quuxhead', 'ÜGLUK'])} mi"
            if i % 3 == 0
            else ""
        )
        texts.append(
            f"{generate_text(i, rng.randint(5, 200))} ! {insult}? {generate_text(1_000 + i, 40)}"
        )
        insults.append([insult] if insult else [])
    documents_df = make_documents_from_texts(spark, texts)
    labels_df = create_local_dataframe(
        spark, enumerate(map(len, insults[:200])), "doc_id long, toxic int"
    )
    scored = collect_sorted_by_id(
        score_toxicity(documents_df, fit_toxicity_model(documents_df, labels_df))
    )
    for row, expected in list(zip(scored, insults))[200:]:
        spans = row.offending_sentences
        assert [row.text.encode()[s.start : s.stop].decode() for s in spans] == expected
        assert (row.score > 0.9) if expected else (row.score < 0.1)


def test_sentence_scores_combine_by_noisy_or(spark):
    model = SentenceModel(("grr ",), np.array([math.log(6)]), intercept=math.log(1 / 9))
    single_sentence, multi_sentence = collect_sorted_by_id(
        score_toxicity(
            make_documents_from_texts(spark, ["Grr!", "Fine. grr\nso GRR"]), model
        )
    )
    assert (single_sentence.score, single_sentence.offending_sentences) == (
        pytest.approx(0.4),
        [],
    )
    assert multi_sentence.score == pytest.approx(1 - 0.9 * 0.6 * 0.6)
    assert [span[:2] for span in multi_sentence.offending_sentences] == [
        (6, 9),
        (10, 16),
    ]
