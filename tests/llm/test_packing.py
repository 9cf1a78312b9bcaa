"""Tests for splitting documents into pieces and packing them into sequences."""

import random
from collections import Counter

import numpy as np
import pytest

from lauter.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    pack_sum_of_squares,
)
from lauter.llm.tokenizing import Tokenizer
from tests.helpers import collect_rows
from tests.llm.helpers import EDGE_CASE_TEXTS, documents, model_file, generate_text
from tests.llm.test_token_files import reference_token_ids


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(model_file("byte_bpe_50k.json"), end_id=0)


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("fill_first", [False, True])
def test_each_placement_minimizes_sum_of_squares(seed, fill_first):
    lengths = np.array(random.Random(seed).choices(range(1, 21), k=300))
    gaps = [20]
    for length, sequence, offset in zip(
        lengths, *pack_sum_of_squares(lengths, 20, fill_first)
    ):

        def placement_cost(candidate):
            gap_counts = Counter(
                gap - length * (i == candidate) for i, gap in enumerate(gaps)
            )
            sum_of_squares = sum(
                count**2 for gap, count in gap_counts.items() if 0 < gap < 20
            )
            return fill_first and gaps[candidate] == 20, sum_of_squares, gaps[candidate]

        candidates = [i for i, gap in enumerate(gaps) if gap >= length]
        assert placement_cost(sequence) == min(map(placement_cost, candidates))
        assert sequence in candidates and offset == 20 - gaps[sequence]
        gaps[sequence] -= length
        gaps += [20] * int(offset == 0)


@pytest.mark.parametrize("length", [0, 21, np.nan])
def test_invalid_piece_length_raises(length):
    with pytest.raises(ValueError):
        pack_sum_of_squares(np.array([length]), 20)


def test_sequences_contain_every_token_exactly_once(spark, tokenizer):
    boundary_texts = [" a" * size for size in (62, 63, 64, 127)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        generate_text(0, 20_000),
        *(generate_text(seed, seed) for seed in range(60)),
    ]
    docs_df = documents(spark, [*enumerate(texts), (3, texts[3]), (None, "no id")])
    packed_df = pack_pieces(
        split_into_pieces(docs_df, tokenizer, 64), 64, shard_pieces=400
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.orderBy("doc_id", "piece").collect()

    expected = reference_token_ids(tokenizer, texts)
    for row in pieces:
        ids = np.frombuffer(sequences[row.sequence_id].ids, "<u4")
        assert len(ids) <= 64 and (row.piece == 0 or row.length == 64)
        actual_ids = ids[row.offset :][: row.length].tolist()
        assert actual_ids == expected[row.doc_id][row.start :][: row.length]
    token_counts = collect_rows(packed_df.groupBy("doc_id").sum("length"))
    assert set(token_counts) == {
        (n, len(ids) * (1 + (n == 3))) for n, ids in enumerate(expected)
    }
    assert sum(len(row.ids) for row in sequences.values()) == 4 * sum(
        row.length for row in pieces
    )


def test_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rng = random.Random(3)
    lengths = [min(int(rng.lognormvariate(6, 1)) + 1, 2048) for _ in range(4000)]
    pieces_df = spark.createDataFrame(
        [(n, 0, length, "r", "o") for n, length in enumerate(lengths)],
        "doc_id long, piece int, length long, row string, offset string",
    )
    packed_df = pack_pieces(pieces_df, 2048, shard_pieces=2000)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        "row",
        "sequence_id",
        "offset",
    ]
    assert (
        packed_df.select("sequence_id").distinct().count()
        <= 1.002 * sum(lengths) / 2048 + 2
    )
    assert collect_rows(packed_df) == collect_rows(
        pack_pieces(pieces_df.repartition(5), 2048, shard_pieces=2000)
    )


def test_skewed_doc_id_is_distributed_evenly_across_shards(spark):
    rows = [(7, 0, 30)] * 400 + [(n, 0, 1 + n % 60) for n in range(100, 900)]
    pieces_df = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    packed = collect_rows(pack_pieces(pieces_df, 64, shard_pieces=200))
    shard_counts = Counter(
        (sequence >> 32, doc_id == 7) for doc_id, _, _, sequence, _ in packed
    )
    assert shard_counts == {
        (n, hot): pytest.approx(67 if hot else 133, abs=1) for n, hot in shard_counts
    }
    assert shard_counts.total() == len(rows)
    assert packed == collect_rows(
        pack_pieces(pieces_df.repartition(5), 64, shard_pieces=200)
    )


def test_empty_input_returns_no_sequences(spark, tokenizer):
    packed_df = pack_pieces(split_into_pieces(documents(spark, []), tokenizer, 64), 64)
    assert assemble_sequences(packed_df).collect() == []
