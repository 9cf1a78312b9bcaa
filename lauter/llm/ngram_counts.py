"""Look up, for every token in a corpus, the training counts of the n-grams ending at that token.

The corpus is stored as blocks of hashed tokens. For each n-gram size, every block hash-partitions
its distinct n-grams across shards, along with their counts in its training texts. Each shard sums
the counts and returns the totals to the requesting blocks. Aggregation and lookup therefore share
one shuffle, responses carry no n-gram keys, and even the most frequent word costs only one record
per block. N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.llm import parcels
from lauter.llm.arrays import bounds_of, get_row_indices, slice_batches
from lauter.llm.corpus import count_text_bytes, texts
from lauter.llm.hashing import hash_to_bucket
from lauter.llm.parcels import ShardRouter
from lauter.llm.words import Words, ngram_keys
from lauter.workspace import ScratchDir

_COUNT, _ANSWER = 0, 1


@dataclass(frozen=True)
class Block:
    """Tokenized texts delimited by `bounds`. Each begins with a start token that is never predicted.

    `grams[n - 1]` holds the index of the n-gram ending at each token, and `counts[n - 1]` its count.
    """

    doc_ids: np.ndarray
    training: np.ndarray
    bounds: np.ndarray
    grams: list[np.ndarray]
    counts: list[np.ndarray]


class CountedCorpus:
    """A corpus of lowercased words and end-of-text tokens, with n-gram counts from its training set.

    `train_tokens` is the total number of training tokens and `vocabulary` is the distinct count.
    """

    def __init__(
        self,
        documents: DataFrame,
        training: Column,
        order: int,
        shard_bytes: int = parcels.SHARD_BYTES,
    ) -> None:
        spark = documents.sparkSession
        corpus = texts(documents, F.coalesce(training, F.lit(False)).alias("training"))
        scratch = ScratchDir(spark, "ngram-counts", compression="none")
        blocks = scratch.keep(
            corpus.mapInArrow(
                partial(_make_blocks, shard_bytes // 2),
                "task long, turn long, texts binary, words binary, tokens binary, trained long",
            )
        )
        totals = blocks.agg(
            F.max("task") + 1, F.max("turn") + 1, F.sum("trained")
        ).first()
        num_tasks, blocks_per_task, self.train_tokens = (total or 0 for total in totals)
        # Assign each block its own shard so responses can be routed back to it.
        self._blocks = blocks.withColumn(
            "shard", F.expr(f"int(task * {blocks_per_task} + turn)")
        )
        self._order = order
        self._back = ShardRouter.to(num_tasks * blocks_per_task or 1)

        router = ShardRouter.to(
            parcels.compute_shard_count(spark, count_text_bytes(corpus), shard_bytes)
        )
        response_dfs = []
        for size in range(order, 0, -1):
            requests = self._blocks.mapInArrow(
                partial(_emit_count_requests, size, router), parcels.PARCEL_SCHEMA
            )
            # Each shard reads its parcels twice (aggregate, then respond) to avoid buffering them.
            tagged = router.deliver(requests).withColumn(
                "tag", F.explode(F.lit([_COUNT, _ANSWER]))
            )
            responses = tagged.sortWithinPartitions("tag").mapInArrow(
                partial(_emit_count_responses, size, self._back),
                f"{parcels.PARCEL_SCHEMA}, seen long",
            )
            response_dfs.append(scratch.keep(responses))
        self._answers = reduce(DataFrame.union, response_dfs).drop("seen")
        # The start token is counted as a context but is not part of the vocabulary.
        self.vocabulary = (response_dfs[-1].agg(F.sum("seen")).first()[0] or 1) - 1

    def map_blocks(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        order = self._order

        def process_block(block_table: pa.Table, responses: pa.Table) -> pa.Table:
            doc_ids, training, bounds, keys = _decode_block(
                block_table.to_pylist()[0], order
            )
            ngram_indices = [
                np.unique(key, return_inverse=True)[1].astype(np.int32) for key in keys
            ]
            counts = []
            for size, indices in enumerate(ngram_indices, 1):
                totals = np.zeros(indices.max() + 1, np.int64)
                for positions, shard_totals in parcels.unpack_parcels(responses, size):
                    totals[positions] = shard_totals
                counts.append(totals.take(indices))
            return func(Block(doc_ids, training, bounds, ngram_indices, counts))

        blocks = parcels.deliver(self._blocks, self._back.shards).groupBy("shard")
        responses = self._back.deliver(self._answers).groupBy("shard")
        return blocks.cogroup(responses).applyInArrow(process_block, schema)


def _make_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_index, batch in enumerate(slice_batches(batches, block_bytes)):
        tokens, bounds = Words(batch["text"], lower=True).framed()
        unique_tokens, token_indices = np.unique(tokens, return_inverse=True)
        training = np.asarray(batch["training"])
        sizes = np.diff(bounds)
        yield pa.record_batch(
            {
                "task": [TaskContext.get().partitionId()],
                "turn": [block_index],
                "texts": [
                    parcels.compress_records(
                        [batch["doc_id"].to_numpy(), training, sizes]
                    )
                ],
                "words": [parcels.compress_records([unique_tokens])],
                "tokens": [parcels.compress_records([token_indices])],
                "trained": [(sizes - 1)[training].sum()],
            }
        )


def _decode_block(
    block_row: dict, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    doc_ids, training, sizes = parcels.decompress_records(block_row["texts"])
    tokens = parcels.decompress_records(block_row["words"])[0].take(
        parcels.decompress_records(block_row["tokens"])[0]
    )
    bounds = bounds_of(sizes)
    return doc_ids, training.astype(bool), bounds, ngram_keys(tokens, bounds, order)


def _emit_count_requests(
    size: int, out: ShardRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit (n-gram key, training count in the block, packed block id and n-gram index) records."""
    for batch in batches:
        for row_index in range(len(batch)):
            block_row = batch.slice(row_index, 1).to_pylist()[0]
            _, training, bounds, keys = _decode_block(block_row, size)
            unique_keys, key_indices = np.unique(keys[-1], return_inverse=True)
            counts = np.bincount(
                key_indices[training[get_row_indices(np.diff(bounds))]],
                None,
                len(unique_keys),
            )
            reply_to = block_row["shard"] << 32 | np.arange(len(unique_keys))
            yield out.address(
                hash_to_bucket(unique_keys, out.shards), [unique_keys, counts, reply_to]
            )


def _emit_count_responses(
    size: int, back: ShardRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit (n-gram index, total count) records.

    The first parcel also reports the shard's number of distinct training n-grams in `seen`.
    """
    keys, totals = np.zeros((2, 0), np.int64)
    unreported_seen = 0
    for batch in batches:
        if partial_counts := [
            records[:2] for records in parcels.unpack_parcels(batch, _COUNT)
        ]:
            keys, totals = np.hstack([[keys, totals], *partial_counts])
            keys, key_indices = np.unique(keys, return_inverse=True)
            totals = np.bincount(key_indices, totals).astype(np.int64)
            unreported_seen = np.count_nonzero(totals)
        if requests := list(parcels.unpack_parcels(batch, _ANSWER)):
            requested_keys, _, reply_to = np.hstack(requests)
            matched_totals = totals.take(np.searchsorted(keys, requested_keys))
            responses = back.address(
                reply_to >> 32, [reply_to & 0xFFFFFFFF, matched_totals], size
            )
            seen = np.zeros(len(responses), np.int64)
            seen[0], unreported_seen = unreported_seen, 0
            yield responses.append_column("seen", seen)
