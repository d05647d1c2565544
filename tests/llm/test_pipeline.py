import hashlib

from pyspark.sql import functions as F

import corpus_pipeline
from roadpanel.llm import bpe
from roadpanel.llm.queries import default_vocabulary
from roadpanel.llm.stages import run_stages
from roadpanel.runtime import stage
from roadpanel.sources.files import exists
from roadpanel.sources.inputs import read_table
from tests.llm.corpora import make_documents_from_rows, generate_text, read_rows


def test_each_stage_affects_only_targeted_documents(spark, sample_dir):
    benchmark_text = max(
        (text for (text,) in read_rows(sample_dir, "benchmark", "text")), key=len
    )
    # The spam text and the password are synthetic test data.
    injected_docs = {
        -1: generate_text(1, 900),
        -2: generate_text(1, 900).replace(" ", "  "),
        -3: "buy now " * 50,
        -4: f"{generate_text(2, 200)} <{benchmark_text}>",
        -5: benchmark_text,
        -6: f"{generate_text(3, 200)} password=4c1d9e0b77aa31f2c8",
        -7: None,
    }
    injected_df = make_documents_from_rows(
        spark, list(injected_docs.items())
    ).withColumn("n_chars", F.length("text"))
    documents_df = read_table(spark, sample_dir, "documents").unionByName(
        injected_df, True
    )
    documents_df = documents_df.withColumns(
        {"kept": F.lit("mine"), "original": F.lit(0)}
    )
    expected_dtypes = documents_df.dtypes
    snapshots = [dict(documents_df.select("doc_id", "text").collect())]
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        documents_df = stage(stage_fn(spark, documents_df, sample_dir))
        assert documents_df.dtypes == expected_dtypes
        assert documents_df.filter(
            "n_chars != length(text) OR kept != 'mine'"
        ).isEmpty()
        snapshots.append(dict(documents_df.select("doc_id", "text").collect()))

    snapshot_pairs = list(zip(snapshots, snapshots[1:]))
    dropped_ids = [
        {i for i in injected_docs if i in before and i not in after}
        for before, after in snapshot_pairs
    ]
    changed_ids = [
        {i for i in after if after[i] != before[i]} for before, after in snapshot_pairs
    ]
    assert dropped_ids == [{-3, -7}, {-1}, {-5}, set()]
    assert [ids & injected_docs.keys() for ids in changed_ids] == [
        set(),
        set(),
        {-4},
        {-6},
    ]
    assert max(map(len, changed_ids)) < 80 and len(snapshots[-1]) > 650
    assert len(snapshots[-1][-4]) < len(generate_text(2, 200)) + 6
    assert snapshots[-1][-6] == f"{generate_text(3, 200)} password=[SECRET]"

    tokens_df = corpus_pipeline.STAGES[-1][1](spark, documents_df, sample_dir)
    rows = bpe.decode(tokens_df, bpe.read_ranks(default_vocabulary())).collect()
    assert {row.doc_id: row.decoded for row in rows} == snapshots[-1]
    for row in rows:
        assert row.decoded_sha256 == hashlib.sha256(row.decoded.encode()).hexdigest()


def test_pipeline_handles_edge_case_rows(spark, odd_corpus):
    ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, odd_corpus).select("doc_id").collect()
    ]
    expected = {1: 0, 2: 0, 9: 0, 10: 1, 11: 1, 12: 0, 50: 1, 51: 2, None: 1}
    assert {i: ids.count(i) for i in expected} == expected


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_deletes_intermediate_files_and_keeps_input_and_output(spark, odd_corpus):
    input_files = []

    def record_input_file(spark, documents_df, data_dir):
        input_files.append(documents_df.inputFiles()[0])
        return documents_df

    result_df = run_stages(spark, [record_input_file] * 3, odd_corpus)
    assert [exists(spark, file) for file in input_files] == [True, False, False]
    assert result_df.count() == len(read_rows(odd_corpus, "documents", "doc_id"))
