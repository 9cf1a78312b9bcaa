"""Tests for rank-order language profiles, checked against a reference implementation."""

from collections import Counter

import pytest

from lauter.llm.language import LanguageProfiles
from tests.helpers import collect_rows
from tests.llm.helpers import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

LANGUAGES = ["aa", "bb", "cc"]


def profile(texts, size):
    counts = Counter()
    for text in texts:
        for word in "".join(
            c.lower()[0] if c.isalpha() else " " for c in text or ""
        ).split():
            padded = f" {word} "
            counts.update(
                padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
            )
    del counts[" "]
    return sorted(counts, key=lambda gram: (-counts[gram], gram))[:size]


def likeness(doc_profile, lang_profile, size):
    distances = (
        abs(rank - lang_profile.index(g)) if g in lang_profile else size
        for rank, g in enumerate(doc_profile)
    )
    return 1 - sum(distances) / (len(doc_profile) * size)


def test_predictions_match_reference_and_generalise_to_unseen_text(spark):
    training = [
        (n, generate_text(n, 100, LANGUAGES[n % 3]), LANGUAGES[n % 3])
        for n in range(30)
    ]
    training += [
        training[0],
        (30, generate_text(0, 9000, "bb"), None),
        (31, None, "aa"),
        (32, "12", "zz"),
    ]
    unseen_texts = [generate_text(100 + n, 12, LANGUAGES[n % 3]) for n in range(60)]
    long_text = generate_text(7, 5, "aa") + " " + generate_text(7, 60_000, "cc").upper()
    texts = [*unseen_texts, *EDGE_CASE_TEXTS, "12 + 3", long_text]
    profiles = LanguageProfiles.fit(documents(spark, training), size=80)
    predictions_df = profiles.predict(
        documents(spark, [*enumerate(texts), (0, texts[0]), (None, "x")])
    )
    actual = collect_by_id(predictions_df)

    assert predictions_df.count() == len(texts) + 1
    assert [actual[n].lang_pred for n in range(60)] == LANGUAGES * 20
    reference_profiles = {
        lang: profile([r[1] for r in training if r[2] == lang], 80)
        for lang in LANGUAGES
    }
    for doc_id, text in enumerate(texts):
        doc_profile = profile([text], 80)
        scores = (
            {
                lang: likeness(doc_profile, reference_profiles[lang], 80)
                for lang in reference_profiles
            }
            if doc_profile
            else {"und": 0}
        )
        best_lang = max(scores, key=scores.get)
        assert actual[doc_id][1:] == (best_lang, pytest.approx(scores[best_lang]))


def test_ties_are_broken_alphabetically_by_language(spark):
    docs_df = documents(spark, [(1, "same text", "zz"), (2, "same text", "yy")])
    predictions_df = LanguageProfiles.fit(docs_df).predict(docs_df)
    assert collect_rows(predictions_df, "lang_pred", "score") == {("yy", 1): 2}


def test_predicts_undetermined_without_training_data(spark):
    profiles = LanguageProfiles.fit(documents(spark, []))
    assert profiles.predict(documents(spark, [])).collect() == []
    assert collect_rows(profiles.predict(documents(spark, [(1, "text")]))) == {
        (1, "und", 0): 1
    }
