"""Tests for the operators' shared array helpers, checked against pure Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lauter.llm import parcels, varbyte
from lauter.llm.arrays import slice_batches
from lauter.llm.hashing import hash_to_bucket, compute_rolling_hashes
from lauter.llm.words import Words
from tests.llm.helpers import split_words

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
longs = st.integers(-(2**63), 2**63 - 1)


@hypothesis_settings
@given(st.lists(st.text("abA \t\n\x0b\x00é ", max_size=40), min_size=1, max_size=6))
def test_splits_and_hashes_words(texts):
    words = Words(pa.array(["skipped", *texts])[1:])
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(actual))
        == len(set(words.hashes))
        == len(set(zip(actual, words.hashes)))
    )


def test_word_hash_depends_on_every_byte():
    variants = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    edge_cases = ["12345678abcdefgh", "abcdefgh12345678", "a", "a\x00", "a\x00\x00"]
    assert len(set(Words(pa.array(variants + edge_cases)).hashes)) == 46


@hypothesis_settings
@given(st.lists(st.sampled_from("ab"), min_size=4, max_size=60))
def test_rolling_hashes_match_iff_ngrams_match(letters):
    words = Words(pa.array([" ".join(letters)]))
    hashes = compute_rolling_hashes(words.hashes, words.window_starts(4), 4)
    ngrams = [tuple(letters[start : start + 4]) for start in range(len(letters) - 3)]
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_slice_batches_preserves_rows_and_limits_size():
    texts = ["x" * size for size in (10, 0, 5000, 700, 700, 700, 1)]
    batches = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], 2000)
    ]
    assert sum(batches, []) == texts
    assert all(len("".join(batch[1:])) < 2000 for batch in batches)


@hypothesis_settings
@given(st.lists(st.tuples(longs, longs)))
def test_parcels_group_records_by_shard_and_preserve_order(pairs):
    records = np.array(pairs, np.int64).reshape(-1, 2).T
    shards = hash_to_bucket(records[0], 5)
    packed = parcels.address(shards, records)
    assert packed["shard"].to_pylist() == sorted(set(shards)) and set(shards) <= set(
        range(5)
    )
    for shard, unpacked in zip(
        packed["shard"].to_pylist(), parcels.unpack_parcels(packed)
    ):
        assert np.array_equal(unpacked, records[:, shards == shard])


def test_varbyte_encoding_layout():
    control, data = varbyte.encode(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 11]), np.array([5])
    )
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [*range(1, 12), 0, 0, 0]


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65535, 65536]))
    )
)
def test_varbyte_round_trip(rows):
    values = np.array(sum(rows, []), np.uint32)
    counts = np.array(list(map(len, rows)), np.int64)
    assert np.array_equal(
        varbyte.decode(*varbyte.encode(values, counts), counts), values
    )
