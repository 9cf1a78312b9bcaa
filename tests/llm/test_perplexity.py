"""Tests for the Kneser-Ney model (against a recursive reference) and the perplexity filter."""

import math
from collections import Counter, defaultdict

import pytest

from lauter.llm import kneser_ney
from lauter.llm.kneser_ney import KneserNeyModel
from lauter.llm.perplexity_filter import evaluate_perplexity
from tests.helpers import collect_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    split_words,
)


def ngrams(text, order, lower=False):
    tokens = [" start"] * (order - 1) + split_words(text, lower) + [" end"]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


class ReferenceNgramModel:
    def __init__(self, texts, order):
        counts = Counter(gram for text in texts for gram in ngrams(text, order))
        self.after, self.discounts = defaultdict(dict), {}
        for size in range(order, 0, -1):
            for gram, count in counts.items():
                self.after[gram[:-1]][gram[-1]] = count
            n, self.discounts[size] = Counter(counts.values()), [0, 0.5, 1, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                discounts = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[size] = (
                    [0, *discounts] if min(discounts) > 0 else self.discounts[size]
                )
            counts = Counter(gram[1:] for gram in counts)

    def probability(self, gram):
        if not gram:
            return 1 / (len(self.after[()]) + 1)
        backoff_prob = self.probability(gram[1:])
        next_counts = self.after.get(gram[:-1])
        if not next_counts:
            return backoff_prob
        discounts = self.discounts[len(gram)]
        count = next_counts.get(gram[-1], 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in next_counts.values())
        return (count - discounts[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            next_counts.values()
        )


@pytest.mark.parametrize("order, size", [(3, 150), (2, 3), (1, 150)])
def test_scores_match_reference_model(spark, monkeypatch, order, size):
    monkeypatch.setattr(kneser_ney, "_LANE_BYTES_PER_NGRAM", 1)
    train_texts = [*(generate_text(seed, size) for seed in range(40)), *EDGE_CASE_TEXTS]
    texts = [
        *train_texts[:3],
        *(generate_text(seed, 60) for seed in range(100, 110)),
        *EDGE_CASE_TEXTS,
        "new words",
    ]
    model = KneserNeyModel.fit(documents(spark, enumerate(train_texts)), order)
    actual = collect_by_id(
        model.score(documents(spark, [*enumerate(texts), (0, texts[0]), (None, "x")]))
    )

    reference = ReferenceNgramModel(train_texts, order)
    for gram in ngrams(train_texts[0], order)[:3]:
        vocabulary = [*reference.after[()], " unknown"]
        assert sum(
            reference.probability((*gram[:-1], w)) for w in vocabulary
        ) == pytest.approx(1)
    assert len(actual) == len(texts)
    for doc_id, text in enumerate(texts):
        log_probs = [
            math.log10(reference.probability(gram)) for gram in ngrams(text, order)
        ]
        log_probs *= 2 if doc_id == 0 else 1
        expected = (
            len(log_probs),
            sum(log_probs),
            10 ** (-sum(log_probs) / len(log_probs)),
        )
        assert actual[doc_id][1:] == pytest.approx(expected)


def test_rejects_junk_using_per_language_thresholds(spark):
    clean = [
        (n, generate_text(n, 120, lang), lang)
        for n, lang in enumerate(["aa", "aa", "bb"] * 120)
    ]
    junk = [
        (1000 + n, generate_text(n, 120).replace(" ", "### "), "aa") for n in range(40)
    ]
    edge_cases = [
        (2000, generate_text(9, 40_000), "aa"),
        (2001, generate_text(8, 99, "cc"), None),
        (2002, None, "zz"),
    ]
    trusted_df = spark.createDataFrame(
        [(n,) for n in [*range(270), 5, 5, None, -1]], "doc_id int"
    )
    actual = collect_by_id(
        evaluate_perplexity(
            documents(spark, clean + junk + edge_cases + clean[:2]), trusted_df
        )
    )

    assert len(actual) == 403
    assert all(actual[row[0]].kept for row in clean + edge_cases)
    assert not any(actual[row[0]].kept for row in junk)
    assert len({row.threshold for row in actual.values()}) == 4


@pytest.mark.parametrize("held_out, n_junk", [(20, 90), (19, 90), (3, 90), (0, 10)])
def test_rejects_junk_with_few_held_out_trusted_documents(spark, held_out, n_junk):
    folds = spark.range(400).selectExpr("id", "pmod(hash(id), 2) AS half").collect()
    train_ids, held_out_ids = (
        [row.id for row in folds if row.half == fold] for fold in (0, 1)
    )
    trusted = [
        (n, generate_text(n, 120), "aa")
        for n in train_ids[:100] + held_out_ids[:held_out]
    ]
    clean = [
        (n, generate_text(n, 120), lang)
        for n, lang in enumerate(["aa", None] * 30, 1000)
    ]
    # The corrupted texts are synthetic test data.
    langs = enumerate(["aa"] * n_junk + [None] * 10, 2000)
    junk = [
        (n, generate_text(n, n - 1900).replace(" ", "### "), lang) for n, lang in langs
    ]
    junk += [(n, junk[-1][1], None) for n in range(3000, 3100)]
    result_df = evaluate_perplexity(
        documents(spark, trusted + clean + junk), documents(spark, trusted)
    )
    assert set(collect_by_id(result_df.filter("NOT kept"))) == {row[0] for row in junk}


def test_rejects_only_junk_from_unlabelled_multilingual_text(spark):
    trusted = [(n, generate_text(n, 400), "aa") for n in range(300)]
    trusted += [(n, generate_text(n, 60, "bb"), "bb") for n in range(300, 360)]
    clean = [
        (n, generate_text(n, 120, lang))
        for n, lang in enumerate(["aa"] * 40 + ["bb"] * 5, 1000)
    ]
    # The corrupted texts are synthetic test data.
    junk = [(n, generate_text(n, 120).replace(" ", "### ")) for n in range(2000, 2010)]
    result_df = evaluate_perplexity(
        documents(spark, trusted + clean + junk), documents(spark, trusted)
    )
    assert set(collect_by_id(result_df.filter("NOT kept"))) == {row[0] for row in junk}


def test_keeps_all_documents_when_trusted_set_is_empty(spark):
    empty_df = documents(spark, [])
    result_df = evaluate_perplexity(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), empty_df
    )
    assert collect_rows(result_df, "perplexity", "kept") == {
        (1, True): len(EDGE_CASE_TEXTS)
    }
    assert evaluate_perplexity(empty_df, empty_df).collect() == []
