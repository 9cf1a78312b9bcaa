"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
import re
from pathlib import Path

from tests.helpers import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "kept score shard tag payload spans n_words n_removed n_tokens ids piece start length offset "
    "sequence_id component_id component first leader prefix training trusted verdict held_out "
    "weight key block row given chosen perplexity code n"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  two   Words \n",
    "no break wide　\u0085 \x1c spaces    x",
    "İstanbul ΟΔΟΣ ß ǅ é ́a 😀 漢字 \x00 nul\x00",
    "It's 12345 don't <|endoftext|> ▁mark <s> #*$%&|<>",
    "same line\nsame line\n\n\nsame line \nsame line\r\n \n \nsame line",
    "x" * 5000,
]

_SYLLABLES = {
    "aa": "ta to ki ra mu ne so la pi du".split(),
    "bb": "sch ung ber ach ö ein lich ver ü tz".split(),
    "cc": "да не ко ры жи лю ва чу ст по".split(),
}


def generate_text(seed, num_words, lang="aa"):
    """Generate `num_words` words of a synthetic language with Zipf-like word frequencies."""
    rng = random.Random(seed)
    syllables = _SYLLABLES[lang]
    word_ids = (int(3000 ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(n)) for n in word_ids
    )


def replace_words(text, seed, num_edits):
    """Return `text` with `num_edits` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def split_words(text, lower=False):
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame from (doc_id, text[, lang]) tuples, with extra columns to test name conflicts."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, "extra")
    records = [
        dict(zip(("doc_id", "text", "lang"), row)) | extra_columns for row in rows
    ]
    schema = ", ".join(
        [DOCUMENT_SCHEMA, *(f"`{name}` string" for name in extra_columns)]
    )
    return make_df(spark, records, schema).repartition(num_partitions)


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}


def model_file(name):
    return Path(os.environ["TOKENIZER_DIR"], name)
