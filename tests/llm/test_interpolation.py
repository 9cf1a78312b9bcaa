"""Tests for deleted interpolation, checked against a reference implementation."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lauter.llm import parcels
from lauter.llm.interpolation import (
    fit_interpolation_weights,
    maximise_likelihood,
    score_documents,
)
from lauter.llm.ngram_counts import CountedCorpus
from tests.helpers import collect_rows
from tests.llm.helpers import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.llm.test_perplexity import ngrams


def phrased(seed):
    """Generate text from recurring phrases, so longer contexts are more predictive than shorter ones."""
    return " ".join(
        generate_text(int(200 ** (n * seed * 0.618 % 1)), 4) for n in range(1, 30)
    )


ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            generate_text(0, 3000),
            *map(phrased, range(1, 60)),
        ]
    )
]
ROWS.append(ROWS[-1])
TRAINING = [text for doc_id, text in ROWS if doc_id % 3]


def count(texts):
    grams = [
        gram[-n:]
        for text in texts
        for gram in ngrams(text, 3, lower=True)
        for n in (1, 2, 3)
    ]
    return Counter(grams) + Counter((*gram[:-1], None) for gram in grams)


def reference_estimates(gram, get_count, vocab_size):
    """Return a token's bucket and probability estimates, from uniform up to the longest seen context."""
    context_counts = [
        total for n in (1, 2, 3) if (total := get_count((*gram[-n:-1], None)))
    ]
    estimates = [
        get_count(gram[-n:]) / total for n, total in enumerate(context_counts, 1)
    ]
    bucket = 64 * len(estimates) + (
        context_counts[-1].bit_length() if len(estimates) > 1 else 0
    )
    return bucket, [1 / (vocab_size + 1), *estimates]


@pytest.fixture(scope="module")
def counts():
    return count(TRAINING)


@pytest.fixture(scope="module")
def vocabulary(counts):
    return sum(len(gram) == 1 for gram in counts) - 1


@pytest.fixture(scope="module")
def weights(spark):
    return fit_interpolation_weights(
        CountedCorpus(documents(spark, ROWS, 1), F.col("doc_id") % 3 > 0, 3), 3
    )


def test_maximise_likelihood_recovers_known_mixture_weights():
    components = np.array([[0.7, 0.2, 0.1], [0.1, 0.1, 0.8]])
    observed_counts = 1e7 * np.array([0.25, 0.75]) @ components
    assert maximise_likelihood(components, observed_counts) == pytest.approx(
        [0.25, 0.75], abs=1e-4
    )


def test_weights_match_leave_one_out_reference(weights, counts, vocabulary):
    held_out = defaultdict(list)
    for text in TRAINING:
        doc_counts = count([text])
        for gram in ngrams(text, 3, lower=True):
            bucket, estimates = reference_estimates(
                gram, lambda key: counts[key] - doc_counts[key], vocabulary
            )
            held_out[bucket].append(estimates)
    assert len(held_out) > 10 and weights.sum(axis=1) == pytest.approx(1)
    for bucket, estimates in held_out.items():
        expected = maximise_likelihood(np.array(estimates).T, np.ones(len(estimates)))
        assert weights[bucket, : len(expected)] == pytest.approx(expected, abs=0.1)


def test_scores_match_reference_and_exceed_unigram_baseline(
    spark, monkeypatch, weights, counts, vocabulary
):
    monkeypatch.setattr(parcels, "_FAN_OUT", 4)
    docs_df = documents(spark, [*ROWS, (None, "no id")])
    scored_df = score_documents(docs_df, F.col("doc_id") % 3 > 0, shard_bytes=6000)
    actual = collect_by_id(scored_df)
    total_tokens = counts[None,]
    assert scored_df.count() == len(ROWS)
    for doc_id, text in ROWS:
        grams = ngrams(text, 3, lower=True)
        unigram_counts = [counts[gram[-1:]] for gram in grams]
        base_score = sum(
            math.log10((n + 0.5) / (total_tokens + 0.5 * (vocabulary + 1)))
            for n in unigram_counts
        )
        estimates = (
            reference_estimates(gram, counts.__getitem__, vocabulary) for gram in grams
        )
        score = sum(
            math.log10(weights[bucket, : len(p)] @ p) for bucket, p in estimates
        )
        assert actual[doc_id][1:5] == (
            doc_id % 3 == 0,
            len(grams),
            np.count_nonzero(unigram_counts),
            total_tokens,
        )
        assert actual[doc_id][5:] == pytest.approx((base_score, score))
    assert all(row.score > row.base_score for row in actual.values() if row.doc_id > 20)


def test_scoring_handles_empty_or_minimal_training_data(spark):
    docs_df = documents(spark, [(1, "a b"), (2, None), (3, "a " * 200_000)])
    untrained_df = score_documents(docs_df, F.lit(None).cast("boolean"))
    assert collect_rows(untrained_df, "held_out", "n_known", "base_score", "score") == {
        (True, 0, 0, 0): 3
    }
    minimally_trained_df = score_documents(docs_df, F.col("doc_id") == 1)
    assert all(-math.inf < row.score < 0 for row in minimally_trained_df.collect())
    assert score_documents(documents(spark, []), F.lit(True)).collect() == []
