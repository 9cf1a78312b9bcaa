"""Tests for vantage-point tree search, compared with brute-force search."""

import math

import numpy as np
import pytest

from lauter.llm.neighbours import VectorIndex, find_nearest_neighbours, recall
from lauter.llm.vantage_tree import KnnSearch, VantageTree
from tests.helpers import collect_rows

SCHEMA = "vec_id long, embedding array<double>, tile string, score string, copy string"


def table(spark, rows):
    return spark.createDataFrame([(*row, "t", "s", "c") for row in rows], SCHEMA)


def brute_force_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        scores = {
            n: float(np.dot(vectors[query_id], v))
            for n, v in vectors.items()
            if n != query_id
        }
        top_k = sorted(scores, key=lambda n: (-scores[n], n))[:k]
        yield from ((query_id, rank, n, scores[n]) for rank, n in enumerate(top_k, 1))


@pytest.mark.parametrize("dimensions", [1, 3, 24])
def test_unrelaxed_search_is_exact_with_ties_duplicates_and_unequal_norms(
    spark, dimensions
):
    # Integer components produce many exact ties.
    matrix = (
        np.random.default_rng(dimensions)
        .integers(-9, 10, (700, dimensions))
        .astype(float)
    )
    matrix[::3] = 7
    vectors = {n: row.tolist() for n, row in enumerate(matrix) if row.any()}
    vectors_df = table(spark, vectors.items())
    result_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 5 = 0"),
        7,
        relaxation=1,
        shard_rows=70,
        leaf_size=4,
    )
    expected = brute_force_neighbours(vectors, [n for n in vectors if n % 5 == 0], 7)
    assert collect_rows(result_df) == dict.fromkeys(expected, 1)


def test_relaxation_reduces_comparisons_and_keeps_recall_high():
    vectors, ids = np.random.default_rng(1).normal(size=(6000, 6)), np.arange(6000)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = VantageTree.build(ids, vectors, leaf_size=16)
    exact, relaxed = (
        KnnSearch(ids[:200], vectors[:200], 10, factor).visit(tree) for factor in (1, 2)
    )
    assert np.array_equal(exact.ids, np.argsort(-vectors[:200] @ vectors.T)[:, 1:11])
    assert relaxed.compared < 0.6 * exact.compared < 0.2 * 200 * 6000
    assert np.mean([np.isin(a, b) for a, b in zip(exact.ids, relaxed.ids)]) >= 0.9


@pytest.mark.parametrize("dimensions", [3, 64])
@pytest.mark.parametrize("length", [2, 3, 100])
def test_relaxed_search_keeps_recall_high_with_large_norm_outliers(dimensions, length):
    vectors = np.random.default_rng(5).normal(size=(16_000, dimensions))
    ids = np.arange(16_000)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[-4:] *= length
    search = KnnSearch(ids[:60], vectors[:60], 20, 2)
    for n in range(4):
        search.visit(VantageTree.build(ids[n::4], vectors[n::4], leaf_size=256))
    scores = np.where(ids[:60, None] == ids, -np.inf, vectors[:60] @ vectors.T)
    assert (
        np.mean(
            [np.isin(a, b) for a, b in zip(np.argsort(-scores)[:, :20], search.ids)]
        )
        >= 0.99
    )


def test_candidates_from_earlier_trees_prune_later_trees():
    vectors, ids = np.random.default_rng(2).normal(size=(8000, 5)), np.arange(8000)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    trees = [VantageTree.build(ids[n::8], vectors[n::8], leaf_size=8) for n in range(8)]
    shared_search = KnnSearch(ids[:100], vectors[:100], 10, 1)
    independent_comparisons = 0
    for tree in trees:
        shared_search.visit(VantageTree.from_bytes(tree.to_bytes()))
        independent_comparisons += (
            KnnSearch(ids[:100], vectors[:100], 10, 1).visit(tree).compared
        )
    assert np.array_equal(
        shared_search.ids, np.argsort(-vectors[:100] @ vectors.T)[:, 1:11]
    )
    assert shared_search.compared < 0.8 * independent_comparisons


@pytest.mark.parametrize("leaf_size", [1, 3, 100])
@pytest.mark.parametrize(
    "scales", [(1, 2**40, 2**-40), (2**-40, 1, 1), (2**40, 1, 2**40)]
)
def test_search_is_exact_across_trees_of_very_different_scales(leaf_size, scales):
    unscaled = np.random.default_rng(3).choice([-3.0, -1.0, 1.0, 2.0], (39, 3))
    vectors = unscaled * np.tile(scales, 13)[:, None]
    ids = np.arange(39)
    search = KnnSearch(ids, vectors, 20, 1)
    for n in range(3):
        search.visit(
            VantageTree.build(ids[n::3], vectors[n::3].astype(np.float32), leaf_size)
        )
    expected = [
        row[2:] for row in brute_force_neighbours(dict(enumerate(vectors)), ids, 20)
    ]
    assert list(zip(search.ids.ravel(), search.scores.ravel())) == expected


def test_queries_on_radius_boundary_return_each_duplicate_once():
    vectors = np.random.default_rng(24).integers(-9, 10, (700, 24))
    ids = np.arange(700)
    vectors[::3] = 7
    for seed in range(100):
        tree_ids = np.sort(np.random.default_rng(seed).permutation(700)[: 50 + seed])
        tree = VantageTree.build(tree_ids, vectors[tree_ids], leaf_size=4)
        scores = np.where(
            ids[::5, None] == tree_ids, -np.inf, vectors[::5] @ vectors[tree_ids].T
        )
        expected = tree_ids[np.argsort(-scores, kind="stable")[:, :7]]
        assert np.array_equal(
            KnnSearch(ids[::5], vectors[::5], 7, 1).visit(tree).ids, expected
        )


def test_persisted_index_handles_multiple_query_blocks(spark, configure, tmp_path):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    matrix = np.random.default_rng(4).integers(1, 10, (440, 4)) * [1.0, -1.0, 1.0, 1.0]
    vectors = dict(enumerate(matrix.tolist()))
    path = str(tmp_path / "index")
    vectors_df = table(spark, vectors.items())
    VectorIndex.build(vectors_df, path, shard_rows=20, leaf_size=4)
    result_df = VectorIndex(spark, path).search(
        vectors_df.filter("vec_id < 50"), 5, 1, block_rows=17
    )
    assert collect_rows(result_df) == dict.fromkeys(
        brute_force_neighbours(vectors, range(50), 5), 1
    )
    assert VectorIndex(spark, path).search(vectors_df.limit(0), 5).collect() == []
    with pytest.raises(Exception, match="already exists"):
        VectorIndex.build(vectors_df, path)


def test_ignores_invalid_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        *([1.0, v] for v in (None, math.nan, math.inf, -math.inf)),
    ]
    valid = [
        (1, [1.0, 0.0]),
        *[(2, [2.0, 1.0])] * 2,
        (2, [1.0, 5.0]),
        (3, [1.0, 1.0, 1.0]),
    ]
    vectors_df = table(spark, [*valid, (None, [1.0, 1.0]), *enumerate(invalid, 10)])
    result_df = find_nearest_neighbours(vectors_df, vectors_df, 5)
    assert collect_rows(result_df) == {(1, 1, 2, 2.0): 1, (2, 1, 1, 2.0): 1}
    assert recall(result_df.filter("query_id = 1"), result_df) == 0.5


def test_empty_input_returns_no_neighbours(spark):
    result_df = find_nearest_neighbours(table(spark, []), table(spark, [(1, [1.0])]), 5)
    assert result_df.collect() == [] and recall(result_df, result_df) == 1
