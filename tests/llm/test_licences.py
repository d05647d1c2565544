import random
import re

import pytest

from roadpanel.llm.containment_join import containment_join
from roadpanel.llm.licence_templates import TEMPLATES
from roadpanel.llm.licences import scan_licences
from roadpanel.llm.queries import licence_labels
from roadpanel.runtime import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents_from_texts,
    generate_text,
    read_texts,
)

PHRASES = {
    (b"under", b"the", b"mit", b"license"): "mit",
    (b"apache", b"license", b"version", b"2"): "apache-2",
    (b"cc", b"by", b"nc"): "cc-by-nc",
}


def test_phrase_detection_matches_brute_force_search(spark, corpus_dir):
    expected = []
    for doc_id, text in read_texts(corpus_dir):
        words = tuple(
            re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())
        )
        matches = [
            (start, label)
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        starts = sorted(start for start, _ in matches) or [None]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (doc_id, len(words), len(matches), starts[0], starts[-1], labels)
        )
    rows = licence_labels(spark, corpus_dir).collect()
    assert_same_rows([row[:6] for row in rows], expected)
    for row in rows:
        assert set(filter(None, row.base_labels.split(","))) <= set(
            row.labels.split(",")
        )
        assert 0.8 <= row.score <= 1 if row.labels else row.score == 0


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_containment_join_has_no_missing_or_duplicate_pairs(spark, threshold):
    rng = random.Random(0)
    templates = [set(rng.sample(range(24), rng.randint(3, 12))) for _ in range(30)]
    token_sets = [rng.sample(range(24), rng.randint(0, 22)) for _ in range(300)]
    expected = [
        (row_id, template_id, containment)
        for row_id, tokens in enumerate(token_sets)
        for template_id, template in enumerate(templates)
        if (containment := len(template.intersection(tokens)) / len(template))
        >= threshold
    ]
    tokens_df = create_local_dataframe(
        spark, enumerate(token_sets), "row int, tokens array<int>"
    )
    assert_same_rows(containment_join(tokens_df, templates, threshold), expected)


def test_detects_exact_licence_variant_at_any_offset(spark):
    cases = [(TEMPLATES[offset % len(TEMPLATES)], offset) for offset in range(200)]
    texts = [
        f"{generate_text(n, n)} {template.text.replace(' ', chr(10))} {generate_text(-n, 99)}"
        for template, n in cases
    ]
    rows = collect_sorted_by_id(
        scan_licences(make_documents_from_texts(spark, texts), phrases={})
    )
    assert [(row.labels, row.score) for row in rows] == [
        ([template.label], 1.0) for template, _ in cases
    ]


def test_matches_reworded_notice_but_not_scattered_words(spark):
    reworded = (
        "Redistribution and use in source or binary forms, with or without modification, are "
        "permitted provided that the following conditions are satisfied"
    )
    scattered = f"all rights {generate_text(0, 400)} rights reserved"
    reworded_row, scattered_row = collect_sorted_by_id(
        scan_licences(make_documents_from_texts(spark, [reworded, scattered]))
    )
    assert (reworded_row.labels, reworded_row.score) == (["bsd"], 17 / 20)
    assert (scattered_row.labels, scattered_row.score, scattered_row.matches) == (
        [],
        0.0,
        [],
    )


def test_labels_distant_notices_from_same_family_separately(spark, tmp_path):
    text = f"CC BY 4.0 {generate_text(0, 400)} Creative Commons Attribution-NonCommercial-ShareAlike 4.0"
    make_documents_from_texts(spark, [text]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    (row,) = licence_labels(spark, str(tmp_path)).collect()
    assert row.labels == "cc-by,cc-by-nc-sa"
    matches = {(match.label, match.containment) for match in row.matches}
    assert matches == {("cc-by", 1.0), ("cc-by-nc-sa", 6 / 7)}


def test_deduplicates_labels_in_document_with_many_notices(spark):
    notices = f"All rights reserved. {generate_text(0, 20)} under the GNU General Public License, version 3 "
    (row,) = scan_licences(
        make_documents_from_texts(spark, [notices * 20_000])
    ).collect()
    assert (row.labels, row.score) == (["all-rights-reserved", "gpl-3"], 1.0)
    assert len(row.matches) > 20_000
