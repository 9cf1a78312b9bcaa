"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks a text's most frequent character n-grams. Each document is assigned the language
whose profile has the smallest out-of-place distance to its own. N-grams are one to three characters
long and are taken from the lowercased letters of each word, with a space marking word boundaries.
Frequency ties are broken alphabetically.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.errors import LauterError
from lauter.llm.arrays import (
    bounds_of,
    concat_ranges,
    row_sums,
    run_starts,
    slice_batches,
)
from lauter.llm.corpus import texts, text_or_empty
from lauter.llm.model_files import load_arrays, save_arrays
from lauter.operators.ordering import top_n_per_group
from lauter.workspace import ship_package

_MAX_LANGUAGES = 2000

# Caps a slice at 512 texts, so a text index and three letters of any alphabet fit in one long.
_SLICE_BYTES = 1 << 17
_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram profiles: `ranks[l, g]` is the rank of `grams[g]` in `languages[l]`, or -1 if absent.

    Each n-gram packs up to three 21-bit code points into a long, the first in the highest bits.
    """

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    @classmethod
    def fit(cls, documents: DataFrame, size: int = 400) -> LanguageProfiles:
        """Fit profiles of `size` n-grams on the full `text` of all rows with a non-null `lang`."""
        ship_package(documents.sparkSession)
        labelled = documents.where(F.col("lang").isNotNull()).select(
            F.col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
        )
        counts = labelled.mapInArrow(
            _count_by_language, "lang string, gram long, n long"
        )
        totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        top_ngrams = top_n_per_group(
            totals, ["lang"], [F.desc("n"), "gram"], size, "rank"
        )
        top_ngrams = top_ngrams.limit(_MAX_LANGUAGES * size + 1).toArrow()
        languages, lang_indices = np.unique(
            top_ngrams["lang"].to_numpy(), return_inverse=True
        )
        if len(languages) > _MAX_LANGUAGES:
            raise LauterError(f"lang has more than {_MAX_LANGUAGES} different values")
        grams, gram_indices = np.unique(
            top_ngrams["gram"].to_numpy(), return_inverse=True
        )
        ranks = np.full((len(languages), len(grams) + 1), -1, np.min_scalar_type(-size))
        ranks[lang_indices, gram_indices] = top_ngrams["rank"].to_numpy() - 1
        return cls(languages.tolist(), grams, ranks, size)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageProfiles:
        arrays = load_arrays(spark, path)
        return cls(arrays.pop("languages").tolist(), **arrays)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the profiles to a new file that can be read with `load`."""
        save_arrays(spark, path, **vars(self))

    def predict(self, documents: DataFrame) -> DataFrame:
        """Classify each row independently, returning `doc_id`, `lang_pred` and a `score` in [0, 1].

        The score is 1 - distance / maximum possible distance. Ties are broken by language name.
        The result is `und` with score 0 if the text is null or has no letters, or if the model has
        no languages. Texts are not truncated and rows are not deduplicated. Rows with a null id and
        extra columns are ignored. Empty input returns an empty result.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            profiles = broadcast_model.value
            vocabulary = pd.Index(broadcast_model.value.grams)
            labels = pa.array([*profiles.languages, "und"])
            for batch in slice_batches(batches, _SLICE_BYTES):
                best_langs, scores = profiles._nearest(batch["text"], vocabulary)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "lang_pred": labels.take(best_langs),
                        "score": scores,
                    }
                )

        return texts(documents).mapInArrow(
            classify, "doc_id long, lang_pred string, score double"
        )

    def _nearest(
        self, column: pa.Array, vocabulary: pd.Index
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language index (`len(languages)` if undetermined) and score."""
        row_indices, grams, counts = _count_ngrams(column, np.arange(len(column)))
        num_distinct = np.bincount(row_indices, minlength=len(column))
        sizes = np.minimum(num_distinct, self.size)
        order = np.argsort((row_indices << 32) - counts, kind="stable")
        gram_indices = vocabulary.get_indexer(
            grams[order[concat_ranges(bounds_of(num_distinct)[:-1], sizes)]]
        )
        doc_ranks = concat_ranges(0, sizes)
        bounds = bounds_of(sizes)

        best_langs = np.full(len(column), len(self.languages))
        best_scores = np.full(len(column), -1.0)
        for lang_index, profile in enumerate(self.ranks):
            ranks = profile[gram_indices]
            distances = row_sums(
                np.where(ranks < 0, self.size, abs(ranks - doc_ranks)), bounds
            )
            scores = 1 - distances / np.maximum(sizes * self.size, 1)
            is_better = (scores > best_scores) & (sizes > 0)
            best_langs[is_better], best_scores[is_better] = (
                lang_index,
                scores[is_better],
            )
        return best_langs, np.maximum(best_scores, 0)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded_langs = batch["lang"].dictionary_encode()
        chunks = slice_batches(
            [batch.append_column("code", encoded_langs.indices)], _SLICE_BYTES
        )
        counts = np.hstack(
            [_count_ngrams(chunk["text"], chunk["code"].to_numpy()) for chunk in chunks]
        )
        totals = pa.table(list(counts), ["code", "gram", "n"]).group_by(
            ["code", "gram"], False
        )
        totals = totals.aggregate([("n", "sum")])
        columns = [
            encoded_langs.dictionary.take(totals["code"]),
            totals["gram"],
            totals["n_sum"],
        ]
        yield from pa.table(columns, ["lang", "gram", "n"]).to_batches()


def _count_ngrams(column: pa.Array, groups: np.ndarray) -> np.ndarray:
    """Return stacked arrays of group, n-gram and count, sorted by group and n-gram."""
    char_codes, alphabet, char_groups = _encode_characters(column, groups)
    bits = len(alphabet).bit_length()
    first = char_codes[:-2]
    second = char_codes[1:-1]
    third = char_codes[2:]
    unigrams = (char_groups[1:-1] << 3 * bits) | (first << 2 * bits)
    bigrams = unigrams | (second << bits)
    in_word, is_space = second > 1, first == 1
    keys = np.concatenate(
        [unigrams[~is_space], bigrams[in_word | ~is_space], (bigrams | third)[in_word]]
    )
    keys.sort()
    starts = run_starts(keys)
    unique_keys = keys[starts]
    grams = sum(
        alphabet.take((unique_keys >> pos * bits) & (2**bits - 1))
        << pos * _CODE_POINT_BITS
        for pos in range(3)
    )
    return np.stack([unique_keys >> 3 * bits, grams, np.diff(starts, append=len(keys))])


def _encode_characters(
    column: pa.Array, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode characters, returning their codes, the alphabet and their group ids.

    The alphabet is a sorted array of code points. Code 0 is padding and code 1 is any non-letter.
    """
    strings = [
        f" {raw.decode(errors='replace')}  "
        for raw in column.cast(pa.binary()).to_pylist()
    ]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.int32)
    unique_points = np.flatnonzero(np.bincount(code_points))
    normalized = [
        ord(char.lower()[0] if char.isalpha() else " ")
        for char in map(chr, unique_points)
    ]
    alphabet = np.unique([0, *normalized])
    code_lookup = np.zeros(unique_points[-1] + 1, np.int64)
    code_lookup[unique_points] = np.searchsorted(alphabet, normalized)
    char_groups = np.repeat(
        groups.astype(np.int64), [len(string) for string in strings]
    )
    return code_lookup.take(code_points), alphabet, char_groups
