"""Tests for repeated span removal, compared with a reference implementation."""

import random

import pytest

from lauter.llm import parcels
from lauter.llm.repeats import remove_repeated_spans, find_repeated_spans
from tests.helpers import collect_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    split_words,
)


def reference_remove_repeats(rows, window):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            removed.update(range(start, start + window) if ngram in seen else ())
            seen.add(ngram)
        yield doc_id, words, removed


@pytest.mark.parametrize(
    "window, shard_bytes", [(1, 1 << 20), (6, 20_000), (20, 60_000)]
)
def test_span_removal_matches_reference(spark, monkeypatch, window, shard_bytes):
    # At the smallest shard size, the shard count exceeds this fan-out, so records are relayed.
    monkeypatch.setattr(parcels, "_FAN_OUT", 8)
    rng = random.Random(window)
    passage = generate_text(0, 55)
    texts = [
        *EDGE_CASE_TEXTS,
        "again " * 300,
        generate_text(1, 30_000) + " " + generate_text(1, 700),
        passage.upper(),
    ]
    texts += [
        f"{generate_text(n, n % 30)}\n{passage}\t{generate_text(-n, n % 7)}"
        for n in range(2, 150)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(100)]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    actual = collect_by_id(
        remove_repeated_spans(documents(spark, rows, 5), window, shard_bytes)
    )

    assert len(actual) == len(rows)
    for doc_id, words, removed in reference_remove_repeats(rows, window):
        row = actual[doc_id]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert split_words(row.text) == [
            word for n, word in enumerate(words) if n not in removed
        ]
        assert [n for span in row.spans for n in range(*span)] == sorted(removed)
        assert all(span.end not in removed for span in row.spans)


def test_preserves_remaining_whitespace_and_other_columns(spark):
    rows = [(1, " a b\tc \n", "en"), (2, "x  a\nb c  é\n", None), (3, "a b c ", "fr")]
    docs_df = documents(
        spark, [*rows, *rows[:2], (4, None, "de"), (None, "a b c", "en")]
    )
    assert collect_rows(
        remove_repeated_spans(docs_df, 3), "doc_id", "text", "lang", "n_removed", "kept"
    ) == {
        (1, " a b\tc \n", "en", 0, "extra"): 2,
        (2, "x  é\n", None, 3, "extra"): 2,
        (3, "", "fr", 3, "extra"): 1,
        (4, None, "de", 0, "extra"): 1,
    }


def test_different_texts_with_same_doc_id_share_spans(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, "x a b c y"), (2, "p q"), (2, None)])
    assert {row.text for row in remove_repeated_spans(docs_df, 3).collect()} == {
        "a b c",
        "x y",
        "p ",
        None,
    }


def test_empty_input_returns_no_spans(spark):
    assert find_repeated_spans(documents(spark, [])).collect() == []
    assert remove_repeated_spans(documents(spark, [])).collect() == []
