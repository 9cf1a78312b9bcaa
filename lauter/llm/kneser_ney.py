"""Interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), stored as a DataFrame.

Training runs as Spark aggregations and joins. It produces one additive weight per n-gram: its log
probability gain over the lower-order estimate, plus its log backoff weight as the context of the
next token. The log probability of a text is the sum of its n-gram weights, so scoring is a join
and a sum, and no task has to load the whole model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.llm import parcels
from lauter.llm.arrays import get_row_indices, row_sums, run_starts, slice_batches
from lauter.llm.corpus import count_text_bytes, texts
from lauter.llm.hashing import hash_to_bucket
from lauter.llm.model_files import load_arrays, save_arrays
from lauter.llm.words import Words, ngram_keys
from lauter.operators.joins import join_lookup
from lauter.workspace import ScratchDir

# Weights are quantized to multiples of this value so that sums do not depend on summation order.
_WEIGHT_RESOLUTION = 2.0**-28

# Discounts for counts of 1, 2 and 3+, used when they cannot be estimated from counts of counts.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Broadcast the most frequent n-grams (at most 32 MB) and a Bloom filter of the rest (8 MB).
_MAX_COMMON = 1 << 21
_FILTER_WORD_BITS = 20

_SHARD_NGRAMS = 1 << 21
_TASK_TEXT_BYTES = 256 << 20
_LANE_BYTES_PER_NGRAM = 100

# Parcel tags: model entries (key, weight), lookups (key, doc_id) and sums (doc_id, tokens, weight).
_MODEL, _LOOKUPS, _SUMS = 0, 1, 2


@dataclass(frozen=True)
class KneserNeyModel:
    """N-gram model whose `weights` table has each n-gram's `key`, `weight` and training `frequency`.

    Tokens are unnormalized words plus an end token per text. All out-of-vocabulary words share one
    vocabulary entry, whose log10 unigram probability is `unknown`.
    """

    order: int
    weights: DataFrame
    unknown: float

    @classmethod
    def fit(cls, documents: DataFrame, order: int = 3) -> KneserNeyModel:
        """Train on all documents. With empty input, the model gives every text probability 1."""
        spark = documents.sparkSession
        with ScratchDir(spark, "kneser-ney-counts") as scratch:
            counts_by_order = _count_ngrams_by_order(texts(documents), order, scratch)
            uniform_prob = 1 / (counts_by_order[0].count() + 1)
            unknown_prob, factors, ngram_probs = uniform_prob, [], None
            for size, counts in enumerate(counts_by_order, 1):
                contexts, ngram_probs = _estimate_probabilities(
                    counts, size, ngram_probs, uniform_prob, scratch
                )
                factors.append(ngram_probs.select("key", "gain", "frequency"))
                if size > 1:
                    factors.append(contexts.select("context", "backoff", F.lit(0)))
                elif unigram_context := contexts.first():
                    unknown_prob *= unigram_context["backoff"]
            weight = F.round(F.log10("gain") / _WEIGHT_RESOLUTION).cast("long")
            weights = (
                reduce(DataFrame.union, factors)
                .groupBy("key")
                .agg(
                    F.sum(weight).alias("weight"), F.sum("frequency").alias("frequency")
                )
            )
            return cls(
                order,
                ScratchDir(spark, "kneser-ney").keep(weights),
                math.log10(unknown_prob),
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KneserNeyModel:
        settings = load_arrays(spark, f"{path}/settings.npz")
        return cls(weights=spark.read.parquet(f"{path}/weights"), **settings)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new directory. Settings are written last so a partial save cannot be loaded."""
        self.weights.write.parquet(f"{path}/weights")
        save_arrays(
            spark, f"{path}/settings.npz", order=self.order, unknown=self.unknown
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `n_tokens`, `log10_probability` and `perplexity` for each `doc_id`.

        Rows with the same id are scored together, so duplicating a document's row does not change
        its perplexity. A null or empty text is scored as just the end token.

        Frequent n-grams would skew a join, so they are looked up map-side, and n-grams rejected by
        the Bloom filter are skipped. The rest are joined to the model shards in a single shuffle.
        A large corpus is split into lanes, each with its own replica of the shards and a subset of
        the documents, so that no hot key can overload one task.
        """
        spark = documents.sparkSession
        corpus = texts(documents)
        num_ngrams, total_frequency = self.weights.agg(
            F.count("*"), F.sum("frequency")
        ).first()
        is_common = F.col("frequency") > max((total_frequency or 0) / _MAX_COMMON, 2)
        common = self.weights.where(is_common).select("key", "weight").toArrow()
        rare = self.weights.where(~is_common).select("key", "weight")
        broadcast_lookup = spark.sparkContext.broadcast(
            (
                common["key"].to_numpy(),
                common["weight"].to_numpy(),
                _build_bloom_filter(rare),
            )
        )

        corpus_bytes = count_text_bytes(corpus)
        num_tasks = parcels.compute_shard_count(spark, corpus_bytes, _TASK_TEXT_BYTES)
        lanes = min(
            corpus_bytes // (_LANE_BYTES_PER_NGRAM * (num_ngrams + 1)) + 1, num_tasks
        )
        shards = math.ceil(max(num_tasks / lanes, num_ngrams / _SHARD_NGRAMS))
        model = rare.mapInArrow(
            partial(_partition_model, shards), parcels.PARCEL_SCHEMA
        )
        replica_shard_ids = F.sequence(
            "shard", F.lit(shards * lanes - 1), F.lit(shards)
        )
        model = model.repartition(lanes).withColumn(
            "shard", F.explode(replica_shard_ids)
        )
        lookups = corpus.mapInArrow(
            partial(_partition_ngrams, self.order, broadcast_lookup, shards, lanes),
            parcels.PARCEL_SCHEMA,
        )
        shuffled = parcels.deliver(
            model.union(lookups), shards * lanes
        ).sortWithinPartitions("tag")
        partial_sums = shuffled.mapInArrow(
            _sum_weights, "doc_id long, n_tokens long, weight long"
        )
        log_prob = (
            F.sum("weight") * _WEIGHT_RESOLUTION + F.sum("n_tokens") * self.unknown
        )
        return partial_sums.groupBy("doc_id").agg(
            F.sum("n_tokens").alias("n_tokens"),
            log_prob.alias("log10_probability"),
            F.pow(10.0, -log_prob / F.sum("n_tokens")).alias("perplexity"),
        )


def _get_key_columns(size: int) -> list[str]:
    """Return the key and context column names for an n-gram and each of its suffixes."""
    return [f"{kind}_{n}" for n in range(1, size + 1) for kind in ("key", "context")]


def _count_ngrams_by_order(
    corpus: DataFrame, order: int, scratch: ScratchDir
) -> list[DataFrame]:
    """Return n-gram counts for each order. Below the highest, `n` is the continuation count."""

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens, bounds = Words(batch["text"]).framed()
            keys = ngram_keys(tokens, bounds, order)
            positions = np.delete(np.arange(len(tokens)), bounds[:-1])
            pairs = zip(keys, [np.zeros_like(tokens), *keys])
            columns = [
                col
                for key, context in pairs
                for col in (key[positions], context[positions - 1])
            ]
            yield pa.record_batch(columns, _get_key_columns(order))

    schema = ", ".join(f"{name} long" for name in _get_key_columns(order))
    counts_by_order = [
        corpus.mapInArrow(extract_ngrams, schema).withColumn("frequency", F.lit(1))
    ]
    for size in range(order, 0, -1):
        grouped = counts_by_order[0].groupBy(_get_key_columns(size))
        counts = grouped.agg(
            F.count("*").alias("n"), F.sum("frequency").alias("frequency")
        )
        counts_by_order.insert(0, scratch.keep(counts))
    return counts_by_order[:-1]


def _estimate_probabilities(
    counts: DataFrame,
    size: int,
    lower_order: DataFrame | None,
    uniform_prob: float,
    scratch: ScratchDir,
) -> tuple[DataFrame, DataFrame]:
    """Return contexts with `backoff` weights, and n-grams with `probability` and `gain` over backoff."""
    counts = counts.withColumns(
        {"context": F.col(f"context_{size}"), "cut": _compute_discount(counts)}
    )
    contexts = counts.groupBy("context").agg(
        F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias("backoff")
    )
    contexts = scratch.keep(contexts)
    if lower_order is None:
        counts = counts.withColumn("lower", F.lit(uniform_prob))
    else:
        suffix_key = f"key_{size - 1}"
        lower_probs = lower_order.select("key", "probability").toDF(suffix_key, "lower")
        counts = join_lookup(counts, lower_probs, [suffix_key])
    backoff_prob = F.col("backoff") * F.col("lower")
    probability = (F.col("n") - F.col("cut")) / F.col("total") + backoff_prob
    ngrams = join_lookup(counts, contexts, ["context"]).select(
        F.col(f"key_{size}").alias("key"),
        probability.alias("probability"),
        (probability / backoff_prob).alias("gain"),
        "frequency",
    )
    return contexts, scratch.keep(ngrams)


def _compute_discount(counts: DataFrame) -> Column:
    """Return the discount for each row's count `n`, estimated from the counts of counts 1 to 4."""
    count_freqs = dict(counts.where(F.col("n") <= 4).groupBy("n").count().collect())
    discounts = _FALLBACK_DISCOUNTS
    if len(count_freqs) == 4:
        scale = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
        estimates = [
            n - (n + 1) * scale * count_freqs[n + 1] / count_freqs[n] for n in (1, 2, 3)
        ]
        discounts = estimates if min(estimates) > 0 else discounts
    return F.element_at(F.lit(list(discounts)), F.least("n", F.lit(3)).cast("int"))


def _build_bloom_filter(ngrams: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the n-gram keys, as 64-bit words to query with `_might_contain`."""
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in (0, 6, 12)
    )
    word_index = (
        F.shiftright("key", 18).bitwiseAND(2**_FILTER_WORD_BITS - 1).alias("word")
    )
    word_masks = (
        ngrams.groupBy(word_index)
        .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    words = np.zeros(2**_FILTER_WORD_BITS, np.int64)
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return words


def _might_contain(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    masks = reduce(np.bitwise_or, (1 << ((keys >> shift) & 63) for shift in (0, 6, 12)))
    return (words.take((keys >> 18) & (len(words) - 1)) & masks) == masks


def _partition_model(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["key"].to_numpy()
        weights = batch["weight"].to_numpy()
        yield parcels.address(hash_to_bucket(keys, shards), [keys, weights], _MODEL)


def _partition_ngrams(
    order: int,
    local: Broadcast,
    shards: int,
    lanes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    common_keys, weights, bloom_filter = local.value
    common_keys = pd.Index(common_keys)
    weights = np.append(weights, 0)
    index_in_lane, lane = divmod(TaskContext.get().partitionId(), lanes)
    for batch in slice_batches(batches):
        doc_ids = batch["doc_id"].to_numpy()
        tokens, bounds = Words(batch["text"]).framed()
        keys = np.concatenate(ngram_keys(tokens, bounds, order))
        weight_indices = common_keys.get_indexer(keys)
        partial_sums = row_sums(
            weights[weight_indices].reshape(order, -1).sum(axis=0), bounds
        )
        sum_shards = np.full(len(doc_ids), lane * shards + index_in_lane % shards)
        yield parcels.address(
            sum_shards, [doc_ids, np.diff(bounds) - 1, partial_sums], _SUMS
        )

        lookup_indices = np.flatnonzero(weight_indices < 0)
        lookup_indices = lookup_indices[
            _might_contain(bloom_filter, keys[lookup_indices])
        ]
        row_indices = get_row_indices(np.diff(bounds))[lookup_indices % len(tokens)]
        lookup_shards = lane * shards + hash_to_bucket(keys[lookup_indices], shards)
        yield parcels.address(
            lookup_shards, [keys[lookup_indices], doc_ids[row_indices]], _LOOKUPS
        )


def _sum_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash join streamed lookups to the model shard, which must arrive first, and sum weights."""
    keys = pd.Index([], np.int64)
    weights = np.zeros(1, np.int64)
    for batch in batches:
        if model_chunks := list(parcels.unpack_parcels(batch, _MODEL)):
            new_keys, new_weights = np.hstack(model_chunks)
            keys = pd.Index(new_keys).append(keys)
            weights = np.append(new_weights, weights)
        partial_sums = list(parcels.unpack_parcels(batch, _SUMS))
        for lookup_keys, doc_ids in parcels.unpack_parcels(batch, _LOOKUPS):
            bounds = np.append(run_starts(doc_ids), len(doc_ids))
            doc_weights = row_sums(weights[keys.get_indexer(lookup_keys)], bounds)
            partial_sums.append(
                [doc_ids[bounds[:-1]], np.zeros_like(doc_weights), doc_weights]
            )
        if partial_sums:
            yield pa.record_batch(
                list(np.hstack(partial_sums)), ["doc_id", "n_tokens", "weight"]
            )
