"""Score texts with a deleted-interpolation n-gram model (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimate
of each order. An estimate's reliability depends on the frequency of its context, so weights are
bucketed by the longest observed context and its count on a log scale.

The weights are learned by expectation-maximisation on leave-one-out counts. Each training text is
removed from the counts in turn and predicted from the rest, so all training text is used both for
counting and for fitting the weights.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.llm.arrays import get_row_indices, row_sums, slice_bounds
from lauter.llm.ngram_counts import Block, CountedCorpus
from lauter.llm.parcels import SHARD_BYTES
from lauter.workspace import ScratchDir

# Held-out tokens are aggregated into a histogram of their estimates, each quantised to one byte on
# a log scale. The histogram's size is bounded, so EM iterations need no further corpus scans.
_STEPS_PER_HALVING = 2
_ZERO_PROBABILITY_CODE = 255
_MAX_ORDER = 6

_COUNT_CLASSES = 64
_TOKEN_BATCH_SIZE = 1 << 16
_TOLERANCE = 1e-6


def score_documents(
    documents: DataFrame,
    training: Column,
    order: int = 3,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Score every row with a model trained on rows where `training` is true (null means false).

    Tokens are words with A to Z lowercased, followed by one end token. A null or empty text has
    only the end token. All out-of-vocabulary words share one vocabulary entry. Returns `doc_id`,
    `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and two log10
    probabilities: `base_score` from a unigram model with add-0.5 smoothing, and `score` from the
    interpolated model. Both are 0 if there is no training text.

    Texts are never truncated, and duplicate rows are counted and scored once per occurrence. Rows
    with a null `doc_id` and extra columns are ignored. Empty input produces an empty result.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"order must lie from 1 to {_MAX_ORDER}")
    corpus = CountedCorpus(documents, training, order, shard_bytes)
    weights = fit_interpolation_weights(corpus, order)
    return corpus.map_blocks(
        partial(_score_block, weights, corpus.train_tokens, corpus.vocabulary),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double",
    )


def fit_interpolation_weights(corpus: CountedCorpus, order: int) -> np.ndarray:
    """Fit per-bucket weights for the uniform distribution and each order's estimate."""
    uniform = 1 / (corpus.vocabulary + 1)
    depths = np.arange((order + 1) * _COUNT_CLASSES) // _COUNT_CLASSES
    weights = (np.arange(order + 1) <= depths[:, None]) / (depths[:, None] + 1)

    def fit_bucket(histogram: pa.Table) -> pa.Table:
        histogram, bucket = histogram.sort_by("cell"), histogram["bucket"][0].as_py()
        codes = (
            histogram["cell"].to_numpy() >> 8 * np.arange(depths[bucket])[:, None]
        ) & 255
        estimates = np.where(
            codes == _ZERO_PROBABILITY_CODE, 0, 0.5 ** (codes / _STEPS_PER_HALVING)
        )
        estimates = np.vstack([np.full(len(histogram), uniform), estimates])
        mixture = maximise_likelihood(estimates, histogram["n"].to_numpy())
        return pa.table({"bucket": [bucket], "mixture": [mixture]})

    histogram = corpus.map_blocks(
        partial(_count_deleted_estimates, corpus.train_tokens), "cell long, n long"
    )
    histogram = histogram.groupBy("cell").agg(F.sum("n").alias("n"))
    buckets = histogram.withColumn("bucket", F.shiftright("cell", 8 * order)).groupBy(
        "bucket"
    )
    mixtures = buckets.applyInArrow(fit_bucket, "bucket long, mixture array<double>")
    # Materialising the result frees the shuffled blocks before scoring shuffles them again.
    with ScratchDir(mixtures.sparkSession, "mixtures") as scratch:
        for bucket, mixture in scratch.keep(mixtures).collect():
            weights[bucket, : len(mixture)] = mixture
    return weights


def maximise_likelihood(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights for the rows of `estimates` by EM, weighting columns by `counts`.

    Each component gets a pseudocount of one, so that no weight falls to 0.
    """
    weights = np.full(len(estimates), 1 / len(estimates))
    while True:
        expected_counts = weights * (estimates @ (counts / (weights @ estimates))) + 1
        previous_weights = weights
        weights = expected_counts / expected_counts.sum()
        if abs(weights - previous_weights).max() < _TOLERANCE:
            return weights


def _estimate_probabilities(
    counts: np.ndarray, total: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return probability estimates, shaped (order, token) like `counts`, and per-token buckets."""
    context_counts = np.roll(counts, (1, 1), axis=(0, 1))
    context_counts[0] = total
    depths = np.count_nonzero(context_counts, axis=0)
    deepest_counts = np.take_along_axis(
        context_counts, np.maximum(depths - 1, 0)[None], axis=0
    )[0]
    count_classes = np.where(depths > 1, np.frexp(deepest_counts)[1], 0)
    return (
        counts / np.maximum(context_counts, 1),
        depths * _COUNT_CLASSES + count_classes,
    )


def _count_deleted_estimates(train_tokens: int, block: Block) -> pa.Table:
    sizes, cells = np.diff(block.bounds), []
    for start, end in slice_bounds(sizes, _TOKEN_BATCH_SIZE):
        doc_indices = start + get_row_indices(sizes[start:end])
        positions = block.bounds[start] + np.flatnonzero(block.training[doc_indices])
        doc_indices = doc_indices[positions - block.bounds[start]]
        leave_one_out_counts = [
            counts[positions]
            - _count_occurrences(doc_indices << 32 | ngrams[positions])
            for ngrams, counts in zip(block.grams, block.counts)
        ]
        estimates, cell_keys = _estimate_probabilities(
            np.stack(leave_one_out_counts), train_tokens - (sizes - 1)[doc_indices]
        )
        for estimate in estimates[::-1]:
            codes = -_STEPS_PER_HALVING * np.log2(np.maximum(estimate, 1e-300))
            cell_keys = cell_keys << 8 | np.rint(codes).clip(
                0, _ZERO_PROBABILITY_CODE
            ).astype(np.int64)
        cells.append(cell_keys[positions != block.bounds[doc_indices]])
    return pa.table(
        list(np.unique(np.concatenate(cells), return_counts=True)), ["cell", "n"]
    )


def _count_occurrences(keys: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse]


def _score_block(
    weights: np.ndarray, train_tokens: int, vocabulary: int, block: Block
) -> pa.Table:
    sizes = np.diff(block.bounds)
    n_known, base_score, score = totals = np.zeros((3, len(sizes)))
    for start, end in slice_bounds(sizes, _TOKEN_BATCH_SIZE):
        offsets = block.bounds[start : end + 1]
        counts = np.stack([counts[offsets[0] : offsets[-1]] for counts in block.counts])
        estimates, buckets = _estimate_probabilities(counts, train_tokens)
        mixture = weights.T.take(buckets, axis=1)
        token_metrics = (
            (counts[0] > 0).astype(float),
            np.log10((counts[0] + 0.5) / (train_tokens + 0.5 * (vocabulary + 1))),
            np.log10(
                mixture[0] / (vocabulary + 1) + (mixture[1:] * estimates).sum(axis=0)
            ),
        )
        for total, metric in zip(totals, token_metrics):
            metric[offsets[:-1] - offsets[0]] = 0
            total[start:end] = row_sums(metric, offsets - offsets[0])
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": ~block.training,
            "n_tokens": sizes - 1,
            "n_known": n_known.astype(np.int64),
            "train_tokens": np.full(len(sizes), train_tokens),
            "base_score": base_score,
            "score": score,
        }
    )
