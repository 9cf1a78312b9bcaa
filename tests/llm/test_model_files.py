"""Tests that fitted models produce the same results after a save/load round trip."""

import pytest

from lauter.llm.language import LanguageProfiles
from lauter.llm.perplexity_filter import PerplexityFilter
from lauter.llm.quality_rules import QualityRules
from tests.helpers import collect_rows
from tests.llm.helpers import collect_by_id, documents, generate_text

GOOD = [
    (n, generate_text(n, 80, lang), lang) for n, lang in enumerate(["aa", "bb"] * 60)
]
JUNK = [
    (500 + n, generate_text(n, 80).replace(" ", "### ").upper(), "aa")
    for n in range(10)
]


@pytest.mark.parametrize("training", [GOOD, []])
def test_language_profiles_round_trip(spark, tmp_path, training):
    path = str(tmp_path / "languages.npz")
    docs_df = documents(spark, GOOD)
    profiles = LanguageProfiles.fit(documents(spark, training), size=90)
    profiles.save(spark, path)
    loaded = LanguageProfiles.load(spark, path)
    assert collect_rows(loaded.predict(docs_df)) == collect_rows(
        profiles.predict(docs_df)
    )
    with pytest.raises(FileExistsError):
        profiles.save(spark, path)


def test_quality_rules_round_trip_preserves_thresholds(spark, tmp_path):
    path = str(tmp_path / "rules.npz")
    docs_df = documents(spark, [*GOOD, *JUNK, (900, generate_text(0, 30))])
    rules = QualityRules.fit(docs_df, documents(spark, GOOD), min_words=20)
    rules.save(spark, path)
    actual = collect_by_id(QualityRules.load(spark, path).judge(docs_df))
    assert actual == collect_by_id(rules.judge(docs_df))
    assert actual[900].kept and not actual[500].kept


def test_loaded_perplexity_filter_classifies_new_documents(spark, tmp_path):
    path = str(tmp_path / "perplexity")
    trusted_df = documents(spark, GOOD)
    model, expected_df = PerplexityFilter.fit_and_judge(
        documents(spark, GOOD + JUNK), trusted_df
    )
    with pytest.raises(FileNotFoundError):
        PerplexityFilter.load(spark, path)
    model.save(spark, path)

    new_rows = [
        (900, generate_text(900, 80), "aa"),
        (901, JUNK[0][1], "aa"),
        (902, generate_text(0, 80, "cc"), "cc"),
    ]
    actual = collect_by_id(
        PerplexityFilter.load(spark, path).judge(
            documents(spark, GOOD + JUNK + new_rows)
        )
    )
    good, junk, unseen_lang = (actual.pop(row[0]) for row in new_rows)
    assert actual == collect_by_id(expected_df)
    assert (
        good.kept
        and not junk.kept
        and unseen_lang.kept
        and unseen_lang.threshold is None
    )
