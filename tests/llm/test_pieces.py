"""Tests for SentencePiece encoding and decoding, compared with the library and brute force."""

import random
import struct
import tracemalloc
from itertools import combinations, pairwise, product

import pytest
from sentencepiece import SentencePieceProcessor

from lauter.llm.pieces import decode_pieces, encode_pieces
from lauter.llm.viterbi import Segmenter
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    model_file,
    generate_text,
)


@pytest.fixture(scope="module")
def model():
    return str(model_file("piece_bpe_32k.model"))


def all_segmentations(word):
    for n_splits in range(len(word)):
        for split_points in combinations(range(1, len(word)), n_splits):
            yield [
                word[start:end]
                for start, end in pairwise([0, *split_points, len(word)])
            ]


def unigram_model(scores):
    """Return a serialized model protobuf containing <unk> and the given synthetic pieces."""

    def encode_field(payload):
        return b"\x0a" + bytes([len(payload)]) + payload

    def encode_entry(piece, score, piece_type):
        return encode_field(
            encode_field(piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )

    return b"".join(
        [
            encode_entry("<unk>", 0, 2),
            *(encode_entry(*item, 1) for item in scores.items()),
        ]
    )


def test_unigram_model_returns_most_likely_segmentation():
    rng = random.Random(4)
    words = sorted(
        "".join(w) for size in range(1, 7) for w in product("abc", repeat=size)
    )
    pieces = [
        word for word in words if len(word) == 1 or len(word) < 5 and rng.random() < 0.3
    ]
    scores = {piece: -rng.uniform(1, 6) for piece in pieces}
    for word, actual in zip(
        words, Segmenter(scores, bpe=False).split(words), strict=True
    ):
        best_score = max(
            sum(scores.get(piece, -1e9) for piece in split)
            for split in all_segmentations(word)
        )
        assert "".join(actual) == word and sum(
            map(scores.get, actual)
        ) == pytest.approx(best_score)


def test_breaks_ties_by_longest_last_piece_and_isolates_unknown_characters():
    segmenter = Segmenter({"a": -1.5, "aa": -3.0}, bpe=False)
    assert list(segmenter.split(["", "a?a", "aaa"])) == [
        [],
        ["a", "?", "a"],
        ["a", "aa"],
    ]


@pytest.mark.parametrize("bpe", [False, True])
def test_long_word_uses_bounded_memory_per_character(bpe):
    segmenter = Segmenter({"a": -2.0, "b": -2.0, "ab": -1.0}, bpe)
    word = "ab" * 20_000
    tracemalloc.start()
    try:
        [pieces] = segmenter.split([word])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert pieces == ["ab"] * 20_000 and peak_bytes < 40 * len(word)


def test_shared_prefix_is_scored_once():
    class CountingSegmenter(Segmenter):
        steps = 0

        def _likeliest_step(self, path, endings):
            self.steps += 1
            return super()._likeliest_step(path, endings)

    segmenter = CountingSegmenter({"b": -1.5}, bpe=False)
    list(segmenter.split(["brew", "brewer", "brewery", "brews"]))
    assert segmenter.steps == len("brewery") + 1


def test_ids_match_sentencepiece_and_round_trip(spark, model):
    rng = random.Random(5)
    alphabet = [*"aeinrst1.;é漢😀▁\n\r\t", " ", " ", " ", "     ", "the"]
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(1500)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        " " * 100,
        generate_text(0, 50_000, "bb"),
        generate_text(1, 300, "cc"),
    ]
    docs_df = documents(spark, [*enumerate(texts), (3, texts[3]), (None, "no id")])
    encoded_df = encode_pieces(docs_df, model)
    encoded = collect_by_id(encoded_df)
    decoded = collect_by_id(decode_pieces(encoded_df, model))

    processor = SentencePieceProcessor(model_file=model)
    assert encoded_df.count() == len(texts) + 1
    for doc_id, text in enumerate(text or "" for text in texts):
        assert encoded[doc_id].ids == processor.encode(text)
        assert encoded[doc_id].n_pieces == len(encoded[doc_id].ids)
        assert encoded[doc_id].lossless == ("▁" not in text)
        assert decoded[doc_id].text == text.replace("▁", " ")


@pytest.mark.parametrize("steps", [1, 64])
def test_unigram_ids_match_sentencepiece_with_integer_and_fractional_scores(
    spark, tmp_path, steps
):
    rng = random.Random(6)
    path = tmp_path / "unigram.model"
    stems = [
        "".join(letters) for size in range(4) for letters in product("abc", repeat=size)
    ]
    pieces = [prefix + stem for stem in stems for prefix in ("", "▁") if prefix + stem]
    path.write_bytes(
        unigram_model({p: -rng.randint(steps, 9 * steps) / steps for p in pieces})
    )
    texts = ["".join(rng.choices("aabbcc ?", k=rng.randrange(30))) for _ in range(500)]
    actual = collect_by_id(encode_pieces(documents(spark, enumerate(texts)), path))
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert [actual[doc_id].ids for doc_id in range(len(texts))] == expected


def test_decoding_ids_truncated_mid_character_matches_sentencepiece(spark, model):
    processor = SentencePieceProcessor(model_file=model)
    ids = processor.encode("ale 𝔅𝔢𝔢𝔯 ᚠ")
    rows = [ids[start:end] for start, end in combinations(range(len(ids) + 1), 2)]
    encoded_df = spark.createDataFrame(
        list(enumerate(rows)), "doc_id long, ids array<int>"
    )
    actual = [
        row.text for row in decode_pieces(encoded_df, model).orderBy("doc_id").collect()
    ]
    assert actual == processor.decode(rows)


def test_decodes_null_special_and_invalid_ids(spark, model):
    processor = SentencePieceProcessor(model_file=model)
    ids = processor.encode("ale")
    lead_byte_id = processor.piece_to_id("<0xE2>")
    rows = [
        None,
        [],
        [1, *ids, 2],
        [*ids, lead_byte_id],
        [*ids, 0],
        [*ids, None],
        [*ids, 10**6],
    ]
    encoded_df = spark.createDataFrame(
        list(enumerate(rows)), "doc_id long, ids array<int>"
    )
    actual = [
        row.text for row in decode_pieces(encoded_df, model).orderBy("doc_id").collect()
    ]
    assert actual == ["", "", "ale", "ale�", *[processor.decode([*ids, 0])] * 3]


def test_empty_input_returns_no_pieces(spark, model):
    assert (
        decode_pieces(encode_pieces(documents(spark, []), model), model).collect() == []
    )
