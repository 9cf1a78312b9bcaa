"""Tests for queries on sample tables, compared with SQL, tokenizer libraries and held-out labels."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from lauter.llm import queries
from lauter.llm.tokenizing import Tokenizer
from tests.helpers import assert_matches_sql
from tests.llm.helpers import collect_by_id, model_file
from tests.llm.test_neighbours import brute_force_neighbours
from tests.llm.test_quality_rules import reference_metrics
from tests.llm.test_token_files import reference_token_ids

STATEMENTS = {
    queries.repeat_removal: queries.REMOVED_REPEATS_SQL,
    queries.duplicate_groups: queries.DUPLICATE_GROUPS_SQL,
}


def column(sample_dir, table_name, key_col, value_col):
    table = pq.read_table(f"{sample_dir}/{table_name}.parquet").sort_by(key_col)
    return dict(zip(table[key_col].to_pylist(), table[value_col].to_pylist()))


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def texts(sample_dir):
    return column(sample_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_sql(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), sample_dir, STATEMENTS[query])


def test_stored_tokens(spark, sample_dir, texts):
    actual = collect_by_id(queries.stored_tokens(spark, sample_dir))
    start = 0
    tokenizer = Tokenizer.from_file(model_file("word_bpe_49k.json"), end_id=2)
    for doc_id, ids in zip(texts, reference_token_ids(tokenizer, texts.values())):
        assert actual.pop(doc_id) == (doc_id, start, len(ids), checksum(ids))
        start += len(ids)
    assert not actual


def test_packed_pieces(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(model_file("byte_bpe_50k.json"), end_id=0)
    ids = dict(zip(texts, reference_token_ids(tokenizer, texts.values())))
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    n_tokens = sum(map(len, ids.values()))
    for row in pieces:
        assert row.ids_crc32 == checksum(ids[row.doc_id][row.start :][: row.length])
    assert sum(row.length for row in pieces) == n_tokens
    assert len({row.sequence_id for row in pieces}) <= 1.005 * n_tokens / 2048


def test_sentence_pieces(spark, sample_dir, texts):
    processor = SentencePieceProcessor(
        model_file=str(model_file("piece_bpe_32k.model"))
    )
    actual = collect_by_id(queries.sentence_pieces(spark, sample_dir))
    assert all(
        actual[n].lossless and actual[n].ids == processor.encode(texts[n])
        for n in texts
    )


def test_predicts_languages_of_held_out_documents(spark, sample_dir):
    languages = column(sample_dir, "documents", "doc_id", "lang")
    held_out = collect_by_id(
        queries.predicted_languages(spark, sample_dir).filter("held_out")
    )
    assert set(held_out) == {
        n for n in languages if zlib.crc32(str(n).encode()) % 4 == 2
    }
    assert (
        np.mean([row.lang_pred == languages[n] for n, row in held_out.items()]) >= 0.98
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample_dir, texts
):
    held_out = collect_by_id(
        queries.language_model_scores(spark, sample_dir).filter("held_out")
    )
    assert set(held_out) == {n for n in texts if zlib.crc32(str(n).encode()) % 5 == 1}
    assert np.mean([row.score > row.base_score for row in held_out.values()]) >= 0.9


def test_neighbour_recall_against_brute_force(spark, sample_dir):
    vectors = column(sample_dir, "embeddings", "vec_id", "embedding")
    query_ids = [n for n in vectors if n % 20 == 0]
    exact = {(q, n): s for q, _, n, s in brute_force_neighbours(vectors, query_ids, 20)}
    actual = {
        (q, n): s
        for q, _, n, s in queries.embedding_neighbours(spark, sample_dir).collect()
    }
    hits = exact.keys() & actual.keys()
    assert len(actual) == len(exact) and len(hits) >= 0.9 * len(exact)
    assert all(actual[pair] == pytest.approx(exact[pair], abs=1e-14) for pair in hits)


@pytest.mark.parametrize(
    "query, caught", [(queries.rule_verdicts, 0.95), (queries.perplexity_verdicts, 0.7)]
)
def test_filters_agree_with_quality_labels(spark, sample_dir, texts, query, caught):
    actual = collect_by_id(query(spark, sample_dir))
    labels = column(sample_dir, "labels", "doc_id", "quality")
    clean_ids = [
        n
        for n, quality in labels.items()
        if quality and not reference_metrics(texts[n])[-1]
    ]
    assert set(actual) == set(texts)
    assert np.mean([actual[n].kept for n in clean_ids]) >= 0.99
    assert (
        np.mean([not actual[n].kept for n, quality in labels.items() if not quality])
        >= caught
    )
