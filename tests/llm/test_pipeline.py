"""Tests for the pipeline, using a small corpus with a test case for each stage."""

import numpy as np
import pytest

import corpus_pipeline
from lauter.errors import LauterError
from lauter.llm.tokenizing import Tokenizer
from lauter.workspace import ScratchDir
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_words,
    model_file,
    generate_text,
)
from tests.llm.test_token_files import reference_token_ids

CLEAN = {n: generate_text(n, 150) for n in range(200)}
PASSAGE = " ".join(CLEAN[5].split()[:60])
INJECTED_TEXTS = {
    1000: "too short",
    1001: None,
    **{1010 + n: generate_text(300 + n, 150).replace(" ", "$$$ ") for n in range(10)},
    # Common syllables pass the quality rules, but form out-of-vocabulary words for the classifier.
    1020: " ".join(
        a + b + c
        for a, b, c in zip(*(generate_text(n, 150).split() for n in (400, 401, 402)))
    ),
    1030: CLEAN[1],
    1031: replace_words(CLEAN[2], 0, 1),
    1040: f"{generate_text(500, 80)} {PASSAGE}\n{generate_text(501, 80)}",
}


def write_documents(spark, directory, texts):
    rows = [(doc_id, text, "aa") for doc_id, text in texts.items()]
    documents(spark, rows).write.parquet(f"{directory}/documents.parquet")
    labels = [
        *((n, 1, 0) for n in range(150)),
        (1010, 0, 0),
        (1011, None, None),
        (1020, 1, 1),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{directory}/labels.parquet")
    return str(directory)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    input_dir = write_documents(spark, tmp_path, CLEAN | INJECTED_TEXTS)
    scratch = ScratchDir(spark, "test")
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = scratch.keep(stage(spark, docs_df, input_dir))
        results.append(collect_by_id(docs_df))
        assert len(results) == 5 or docs_df.columns == corpus_pipeline.DOCUMENT_COLUMNS

    retained_ids = [
        {1020, 1030, 1031, 1040},
        {1030, 1031, 1040},
        {1040},
        {1040},
        {1040},
    ]
    assert [set(result) for result in results] == [
        CLEAN.keys() | ids for ids in retained_ids
    ]
    deduplicated = results[3]
    assert {n: deduplicated[n].text for n in CLEAN} == CLEAN
    assert (
        deduplicated[1040].text == f"{generate_text(500, 80)} {generate_text(501, 80)}"
    )
    assert deduplicated[1040].n_chars == len(deduplicated[1040].text)


@pytest.mark.parametrize(
    "stage, expected",
    [
        (corpus_pipeline.apply_quality_rules, [0, 0]),
        (corpus_pipeline.apply_quality_classifier, [0, 0, 1, 1, 2, 3, 4]),
        (corpus_pipeline.keep_one_of_each_group, [0, 1, 2, 3, 4]),
        (corpus_pipeline.cut_repeated_passages, [0, 0, 1, 1, 2, 3, 4]),
        (corpus_pipeline.pack_into_sequences, [0, 0, 1, 1, 2, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, stage, expected):
    rows = list(enumerate([generate_text(0, 30_000), *EDGE_CASE_TEXTS[:4]]))
    docs_df = documents(spark, [*rows, *rows[:2], (None, generate_text(1, 100))])
    result_df = stage(spark, docs_df, write_documents(spark, tmp_path, {}))
    per_doc_df = (
        result_df.filter("piece = 0") if "piece" in result_df.columns else result_df
    )
    assert sorted(row.doc_id for row in per_doc_df.collect()) == expected


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_documents(spark, tmp_path, {})).collect() == []
    )


def test_failed_build_resumes_and_writes_all_cleaned_tokens(
    spark, tmp_path, monkeypatch
):
    input_dir = write_documents(spark, tmp_path / "in", CLEAN | INJECTED_TEXTS)
    output_dir = str(tmp_path / "out")
    stages = corpus_pipeline.STAGES

    def fail_stage(spark, docs, sf_dir):
        return docs.selectExpr(
            "*", "string(raise_error('stopped for the test')) AS failure"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [stages[0], (stages[1][0], fail_stage), *stages[2:]]
    )
    with pytest.raises(Exception, match="stopped for the test"):
        corpus_pipeline.build(spark, input_dir, output_dir)
    # Make the completed first stage fail if it is rerun.
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(stages[0][0], fail_stage), *stages[1:]]
    )
    paths = corpus_pipeline.build(spark, input_dir, output_dir)

    cleaned = CLEAN | {1040: f"{generate_text(500, 80)} {generate_text(501, 80)}"}
    stored = []
    for row in spark.read.parquet(paths["sequences"]).collect():
        pieces = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        stored += zip(row.doc_ids, (piece.tolist() for piece in pieces))
    tokenizer = Tokenizer.from_file(model_file("byte_bpe_50k.json"), end_id=0)
    assert sorted(stored) == list(
        zip(cleaned, reference_token_ids(tokenizer, cleaned.values()))
    )
    with pytest.raises(LauterError, match="was begun from"):
        corpus_pipeline.build(
            spark, write_documents(spark, tmp_path / "other", {}), output_dir
        )
