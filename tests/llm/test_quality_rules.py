"""Tests for quality metrics and the likelihood ratio, compared with reference implementations."""

import math
import random
import re
from collections import Counter

import pytest

from lauter.llm.quality_rules import QualityRules
from tests.helpers import collect_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    split_words,
)


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(grams)
    n_repeated = len(
        {i + n for i, gram in enumerate(grams) if counts[gram] > 1 for n in range(3)}
    )
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated,
        len(words) < 50 or 100 * n_repeated > 50 * len(words),
    )


def trigrams(text):
    padded = f"\n\n{text}\n".encode()
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def test_metrics_match_reference(spark):
    rng, alphabet = random.Random(7), [*"abé#<", " ", " ", "\n", "\n", "\r", " "]
    words = [f"w{n}" for n in range(50)]
    sizes = [(49, 0), (50, 0), (45, 15), (45, 16)]
    boundary_texts = [
        " ".join(words[:size] + words[:n_repeated]) for size, n_repeated in sizes
    ]
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(300))) for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *random_texts,
        generate_text(0, 300_000),
    ]
    docs_df = documents(spark, [*enumerate(texts), (3, texts[3]), (None, "no id")])
    result_df = QualityRules.fit(docs_df, documents(spark, [])).judge(docs_df)

    actual = collect_by_id(result_df)
    assert result_df.count() == len(texts) + 1
    assert [actual[len(EDGE_CASE_TEXTS) + n].kept for n in range(4)] == [
        False,
        True,
        True,
        False,
    ]
    for doc_id, text in enumerate(texts):
        metrics = reference_metrics(text)
        assert actual[doc_id][1:] == (*metrics, not metrics[-1], 0)


def test_likelihood_ratio_rejects_junk_and_keeps_unlabelled_duplicates(spark):
    clean = [
        *(generate_text(seed, 80) for seed in range(150)),
        *[generate_text(999, 80)] * 50,
    ]
    junk = [generate_text(seed, 80).replace(" ", "!! ").upper() for seed in range(30)]
    docs_df = documents(spark, enumerate(clean + junk))
    rules = QualityRules.fit(
        docs_df, spark.range(60).toDF("doc_id").union(docs_df.select("n_chars"))
    )
    actual = collect_by_id(rules.judge(docs_df))
    assert [actual[n].kept for n in range(230)] == [True] * 200 + [False] * 30
    assert collect_rows(rules.keep(docs_df)) == collect_rows(
        docs_df.filter("doc_id < 200")
    )

    raw, target = (
        Counter(sum(map(trigrams, texts), [])) for texts in (clean + junk, clean[:60])
    )
    scale = target.total() / raw.total()
    for doc_id in (0, 100, 229):
        grams = trigrams((clean + junk)[doc_id])
        ratio = sum(
            math.log((target[g] + 1) / (raw[g] * scale + 1)) for g in grams
        ) / len(grams)
        assert actual[doc_id].log_ratio == pytest.approx(ratio, abs=0.02)


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert QualityRules.fit(empty_df, empty_df).judge(empty_df).collect() == []
