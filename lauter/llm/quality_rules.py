"""Filter documents using heuristic quality rules and a likelihood ratio against a trusted sample.

N-grams are hashed into a fixed number of buckets (Xie et al., 2023). One multinomial over the
buckets is fitted to trusted documents and one to the whole corpus. A document's score is its
log-likelihood ratio under the two, divided by its number of n-grams. Typical text scores about 0;
text made of n-grams that are underrepresented in trusted documents scores far lower.

Features are byte trigrams. Word n-grams are so sparse that a good text duplicated a hundred times
in the corpus would be scored as low quality.

Fitting and scoring take one scan each. Only bucket counts are shuffled, never text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.llm import parcels
from lauter.llm.arrays import is_duplicated, row_sums, slice_batches
from lauter.llm.corpus import drop_null_doc_ids, sample_ids, texts, text_or_empty
from lauter.llm.hashing import SECONDARY_BASE, compute_rolling_hashes, hash_spans
from lauter.llm.model_files import load_arrays, save_arrays
from lauter.llm.words import Words

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
_LINE_BREAK = ord("\n")

# 2**32 divided by the golden ratio, the usual multiplier for hashing small integers.
_HASH_MULTIPLIER = 0x9E3779B1

_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, log_ratio double"
)


@dataclass(frozen=True)
class QualityRules:
    """Fitted quality rules. `log_ratios` holds ln(trusted / corpus probability) for each bucket."""

    log_ratios: Broadcast
    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.4

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        trusted_ids: DataFrame,
        max_trusted: int = 200_000,
        buckets: int = 1 << 18,
        **thresholds: float,
    ) -> QualityRules:
        """Fit on n-gram counts from the whole corpus and at most `max_trusted` trusted documents.

        Both multinomials get the same proportion of additive smoothing, one trusted n-gram per
        bucket, so rare n-grams have little effect. Without trusted text, all log ratios are 0.
        """
        spark = documents.sparkSession
        corpus = texts(documents)
        sample = sample_ids(corpus, trusted_ids, max_trusted).withColumn(
            "trusted", F.lit(True)
        )
        num_shards = min(spark.sparkContext.defaultParallelism, math.isqrt(buckets))
        partial_counts = corpus.join(F.broadcast(sample), "doc_id", "left").mapInArrow(
            partial(_count_ngrams, buckets, num_shards), parcels.PARCEL_SCHEMA
        )
        totals = parcels.deliver(partial_counts, num_shards).mapInArrow(
            _add_counts, parcels.PARCEL_SCHEMA
        )
        shard_counts = list(parcels.unpack_parcels(totals.toArrow().sort_by("shard")))
        corpus_counts, trusted_counts = (
            np.hstack(shard_counts) if shard_counts else np.zeros((2, buckets))
        )
        expected = corpus_counts * (trusted_counts.sum() / max(corpus_counts.sum(), 1))
        return cls(
            spark.sparkContext.broadcast(np.log1p(trusted_counts) - np.log1p(expected)),
            **thresholds,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityRules:
        params = load_arrays(spark, path)
        return cls(spark.sparkContext.broadcast(params.pop("log_ratios")), **params)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the log ratios and thresholds to a new file, for later jobs to `load`."""
        save_arrays(spark, path, **{**vars(self), "log_ratios": self.log_ratios.value})

    def judge(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, quality metrics, `base_failed`, `kept` and `log_ratio` for each row.

        The metrics are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines that contain a
        word and duplicate an earlier line) and `n_repeat_words` (words in any repeated word
        trigram). A document fails the base rules if it is too short or too repetitive. Otherwise it
        is kept if its log ratio is at least `min_log_ratio`.

        A text that is null or has no words gets 0 for every metric and fails. Texts are not
        truncated, and duplicate rows are preserved. Rows with a null id and extra columns are
        ignored. Empty input returns an empty result.
        """
        results = texts(documents).select("doc_id", self._verdict().alias("verdict"))
        return results.select("doc_id", "verdict.*")

    def keep(self, documents: DataFrame) -> DataFrame:
        """Filter to the rows that pass `judge`, preserving all columns. No shuffle is required."""
        return drop_null_doc_ids(documents).filter(self._verdict()["kept"])

    def _verdict(self) -> Column:
        @F.arrow_udf(_RESULT_SCHEMA)
        def evaluate_quality(column: pa.Array) -> pa.Array:
            batches = slice_batches([pa.record_batch({"text": column})])
            return pa.concat_arrays(
                [self._judge(Words(batch["text"])) for batch in batches]
            )

        return evaluate_quality(text_or_empty())

    def _judge(self, words: Words) -> pa.StructArray:
        ratios = self.log_ratios.value
        total = row_sums(
            ratios.take(_hash_ngrams_to_buckets(words, len(ratios))), words.text_bounds
        )
        log_ratio = np.where(words.counts > 0, total / np.diff(words.text_bounds), 0)
        repeat_counts = _count_repeated_words(words)
        base_failed = words.counts < self.min_words
        base_failed |= 100 * repeat_counts > self.max_repeat_percent * words.counts
        word_bytes = row_sums(words.ends - words.starts, words.bounds)
        is_symbol = np.logical_or.reduce([words.data == symbol for symbol in _SYMBOLS])
        results = {
            "n_words": words.counts,
            "word_chars": word_bytes - _count_bytes(words, (words.data & 0xC0) == 0x80),
            "n_symbols": _count_bytes(words, is_symbol),
            "n_dup_lines": _count_repeated_lines(words),
            "n_repeat_words": repeat_counts,
            "base_failed": base_failed,
            "kept": ~base_failed & (log_ratio >= self.min_log_ratio),
            "log_ratio": log_ratio,
        }
        return pa.record_batch(results).to_struct_array()


def _hash_ngrams_to_buckets(words: Words, buckets: int) -> np.ndarray:
    """Return the bucket of the trigram ending at each byte. Texts are left-padded with newlines."""
    padded = np.concatenate([np.full(2, _LINE_BREAK, np.uint32), words.data])
    first = padded[:-2] << 16
    second = padded[1:-1] << 8
    third = padded[2:]
    first[words.text_bounds[:-1]] = _LINE_BREAK << 16
    return (
        ((first | second | third) * _HASH_MULTIPLIER).astype(np.int64) * buckets
    ) >> 32


def _count_ngrams(
    buckets: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    corpus_counts, trusted_counts = counts = np.zeros((2, buckets), np.int64)
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        bucket_ids = _hash_ngrams_to_buckets(words, buckets)
        is_trusted = np.repeat(
            np.asarray(batch["trusted"].is_valid()), np.diff(words.text_bounds)
        )
        corpus_counts += np.bincount(bucket_ids, minlength=buckets)
        trusted_counts += np.bincount(bucket_ids[is_trusted], minlength=buckets)
    if corpus_counts.any():
        yield parcels.address(np.arange(buckets) * shards // buckets, counts)


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard, total = None, 0
    for batch in batches:
        shard = batch["shard"][0].as_py()
        total = total + sum(parcels.unpack_parcels(batch))
    if shard is not None:
        yield parcels.address(np.full(total.shape[1], shard), total)


def _count_bytes(words: Words, mask: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), words.text_bounds))


def _count_repeated_lines(words: Words) -> np.ndarray:
    bounds = np.concatenate([[0], np.flatnonzero(words.data == _LINE_BREAK) + 1])
    nonblank_lines = np.flatnonzero(np.diff(np.searchsorted(words.starts, bounds)))
    doc_indices = (
        np.searchsorted(words.text_bounds, bounds[nonblank_lines], "right") - 1
    )
    keys = (
        hash_spans(words.data, bounds[nonblank_lines], bounds[nonblank_lines + 1])
        + doc_indices * SECONDARY_BASE
    )
    duplicate_line_docs = np.delete(doc_indices, np.unique(keys, return_index=True)[1])
    return np.bincount(duplicate_line_docs, minlength=len(words.counts))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.window_starts(_REPEAT_WINDOW)
    keys = (
        compute_rolling_hashes(words.hashes, starts, _REPEAT_WINDOW)
        + words.owners[starts] * SECONDARY_BASE
    )
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[starts[is_duplicated(keys), None] + np.arange(_REPEAT_WINDOW)] = True
    return row_sums(is_repeated, words.bounds, np.int64)
