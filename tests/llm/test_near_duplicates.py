"""Tests for near-duplicate grouping, checked against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lauter.llm.minhash import MinHash
from lauter.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from tests.helpers import collect_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    split_words,
)


def brute_force_duplicate_groups(rows):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(text, lower=True)
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {
        (n, len(shingles[n]), min(groups[n]), n == min(groups[n])): 1 for n in shingles
    }


def numbered_words(start, end):
    return " ".join(f"w{n}" for n in range(start, end))


@pytest.mark.parametrize("block_size", [256, 6])
def test_groups_match_brute_force(spark, block_size):
    original = generate_text(0, 120)
    passage = generate_text(1, 70)
    long_text = generate_text(2, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO words",
        "É a",
        "é a",
        long_text,
        replace_words(long_text, 0, 300),
    ]
    texts += [replace_words(original, seed, 1 + seed % 5) for seed in range(70)]
    texts += [
        f"{passage} {generate_text(seed, 6 + seed % 20)}" for seed in range(10, 50)
    ]
    texts += [numbered_words(10 * step, 10 * step + 100) for step in range(25)]
    texts += [generate_text(seed, 40) for seed in range(100, 130)] * 2
    rows = list(zip(random.Random(6).sample(range(-1000, 1000), len(texts)), texts))
    docs_df = documents(spark, [*rows, *rows[-3:], (None, original)])
    assert collect_rows(
        find_near_duplicate_groups(docs_df, block_size=block_size)
    ) == brute_force_duplicate_groups(rows)


def test_threshold_is_inclusive_and_one_row_is_kept_per_group(spark):
    # 30 of 40 shingles are shared in the first pair, and 29 of 40 in the second.
    texts = [
        numbered_words(0, 44),
        numbered_words(0, 34),
        numbered_words(100, 144),
        numbered_words(100, 133),
        None,
        "",
    ]
    docs_df = documents(
        spark, [*enumerate(texts), (0, texts[0]), (4, None), (5, "other")]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(0, texts[0]), (2, texts[2]), (3, texts[3]), (4, None), (5, "other")]
    assert collect_rows(deduped_df, "doc_id", "text") == dict.fromkeys(expected, 1)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_collision_mean_and_std_match_independent_hashes():
    minhash = MinHash()
    texts = [
        numbered_words(500 * pair, 500 * pair + size)
        for pair in range(600)
        for size in (204, 154)
    ]
    signatures = minhash.signatures(*minhash.shingle_sets(pa.array(texts)))
    collisions = (signatures[0::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.75, abs=0.7)
    assert collisions.std() == pytest.approx((128 * 0.75 * 0.25) ** 0.5, abs=0.5)
    assert collisions.min() >= minhash.min_collisions == 71


def test_linking_uses_one_comparison_per_duplicate():
    comparisons = []

    class CountingMinHash(MinHash):
        def are_near(self, shingle_set, candidates):
            comparisons.extend(candidates)
            return super().are_near(shingle_set, candidates)

    minhash = CountingMinHash()
    texts = [replace_words(generate_text(0, 200), seed, 1) for seed in range(300)]
    shingles, offsets = minhash.shingle_sets(pa.array(texts))
    signatures = minhash.signatures(shingles, offsets)
    shingle_sets = np.split(shingles, offsets[1:-1])
    all_pairs_mask = np.ones((300, 300), bool)
    groups = minhash.link(
        shingle_sets, signatures, signatures.tolist(), all_pairs_mask, np.arange(300)
    )
    assert not groups.any() and len(comparisons) == 299
