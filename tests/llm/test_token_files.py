"""Tests for tokenization and token file round trips."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from lauter.errors import LauterError
from lauter.llm import tokenizing
from lauter.llm.token_files import decode_file, read_token_files, write_token_files
from lauter.llm.tokenizing import Tokenizer
from tests.llm.helpers import EDGE_CASE_TEXTS, documents, model_file, generate_text


def reference_token_ids(tokenizer, texts):
    """Encode each full text with Hugging Face tokenizers and append the end token ID."""
    hf_tokenizer = tokenizers.Tokenizer.from_str(tokenizer.definition)
    hf_tokenizer.encode_special_tokens = True
    encodings = (
        hf_tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [[*encoding.ids, tokenizer.end_id] for encoding in encodings]


def actual_token_ids(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(model_file("word_bpe_49k.json"), end_id=2)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 20_000)
    tokenizer = Tokenizer.from_file(model_file(name), end_id=0)
    rng = random.Random(1)
    alphabet = [*"aAs'1.,_<×жé😀Σ́", *"    \n\n\t\r\x0b\x1c\x85  ᠎  　", "ll"]
    for _ in range(8):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(400)
        ]
        texts += EDGE_CASE_TEXTS[1:]
        assert actual_token_ids(tokenizer, texts) == reference_token_ids(
            tokenizer, texts
        )
    texts = [f"a{char}. {char} {char}\n" for char in map(chr, range(0x3100))]
    assert actual_token_ids(tokenizer, texts) == reference_token_ids(tokenizer, texts)


def test_tokenizer_with_cross_word_merges_encodes_full_texts():
    vocabulary = {"a": 0, " ": 1, "a ": 2}
    hf_tokenizer = tokenizers.Tokenizer(tokenizers.models.BPE(vocabulary, [("a", " ")]))
    assert actual_token_ids(Tokenizer(hf_tokenizer.to_str(), end_id=3), ["aaa a"]) == [
        [0, 0, 2, 0, 3]
    ]


def test_round_trip_orders_documents_by_id(spark, tmp_path, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 60_000),
        *(generate_text(seed, 90) for seed in range(150)),
    ]
    rows = list(zip(random.Random(2).sample(range(-(2**61), 2**61), len(texts)), texts))
    rows += rows[-2:]
    docs_df = documents(spark, [*rows, (None, "no id")])
    n_files = write_token_files(docs_df, str(tmp_path), tokenizer, file_tokens=4000)

    rows.sort(key=lambda row: row[0])
    expected = reference_token_ids(tokenizer, [text for _, text in rows])
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == np.cumsum(
        [*map(len, expected)]
    ).tolist()

    paths = sorted(Path(tmp_path).glob("tokens-*"))
    stored = pa.Table.from_batches(
        b for path in paths for b in decode_file(path.read_bytes())
    )
    assert len(paths) == n_files > 8
    assert stored["doc_id"].to_pylist() == [row.doc_id for row in actual]


def test_frequent_ids_are_encoded_in_one_byte(spark, tmp_path, tokenizer):
    write_token_files(
        documents(spark, [(1, "brewery " * 40_000)]), str(tmp_path), tokenizer
    )
    [path] = Path(tmp_path).glob("tokens-*")
    assert 50_000 < path.stat().st_size < 50_100
    with pytest.raises(LauterError, match="size"):
        list(decode_file(path.read_bytes()[:-1]))
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), tokenizer)


def test_distinguishes_empty_corpus_from_incomplete_write(spark, tmp_path, tokenizer):
    with pytest.raises(LauterError, match="finished"):
        read_token_files(spark, str(tmp_path))
    assert write_token_files(documents(spark, []), str(tmp_path), tokenizer) == 0
    assert read_token_files(spark, str(tmp_path)).collect() == []
