"""Pack documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with a gap (remaining capacity) of exactly g tokens. Each
piece is placed so as to minimize the sum of N(g)**2. This keeps many different gap sizes available,
so most later pieces find an exact fit.

Pieces are sorted by length and assigned to shards round-robin. All shards therefore have the same
bounded size and length distribution, regardless of skew in ids or lengths. Each shard is packed by
its own task, using only the lengths. The task runs the algorithm twice and keeps the result with
fewer sequences: once in document order, and once longest first, opening a new sequence only when
no open one has room.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.llm.arrays import (
    to_binary_array,
    bounds_of,
    get_row_indices,
    concat_ranges,
    slice_batches,
)
from lauter.llm.corpus import texts
from lauter.llm.parcels import deliver
from lauter.llm.tokenizing import TOKENIZE_BATCH_BYTES, Tokenizer
from lauter.operators.ordering import with_row_numbers
from lauter.workspace import ScratchDir, ship_package

_PROHIBITIVE_COST = 1e15


def split_into_pieces(
    documents: DataFrame, tokenizer: Tokenizer, capacity: int
) -> DataFrame:
    """Tokenize documents into pieces with columns `doc_id`, `piece`, `start`, `length` and `ids`.

    Only documents longer than `capacity` are split: the first piece holds the remainder and the
    rest are full. `ids` is a binary column of little-endian uint32 values. A null or empty text
    yields one piece containing the end-of-text id. Duplicate rows each produce their own pieces.
    Rows with a null id and extra columns are ignored. Empty input returns an empty result.
    """
    return texts(documents).mapInArrow(
        partial(_tokenize_and_split, tokenizer, capacity),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = 1 << 15
) -> DataFrame:
    """Assign each (`doc_id`, `piece`, `length`) row a `sequence_id` and an `offset` within it.

    Existing columns with those two names are replaced; all others are preserved. Duplicate rows are
    placed separately. Ties are broken by `doc_id` and `piece`, so the result is independent of row
    order and partitioning. A length that is null or outside 1 to `capacity` raises an error. Each
    task packs at most `shard_pieces` rows.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    input_rows = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("given")
    )
    materialized = ScratchDir(spark, "pieces").keep(
        input_rows.withColumn("row", F.monotonically_increasing_id())
    )
    num_shards = math.ceil(materialized.count() / shard_pieces) or 1
    lengths = materialized.select("row", "given.doc_id", "given.piece", "given.length")
    numbered = with_row_numbers(lengths, ["length", "doc_id", "piece", "row"], "turn")
    sharded = numbered.select(
        *lengths.columns, (F.col("turn") % num_shards).cast("int").alias("shard")
    )

    def pack_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [(name, "ascending") for name in ("doc_id", "piece", "length", "row")]
        )
        sequence_ids, offsets = _choose_best_packing(
            rows["length"].to_numpy(), capacity
        )
        sequence_ids += rows["shard"][0].as_py() << 32
        return pa.table(
            {"row": rows["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = (
        deliver(sharded, num_shards)
        .groupBy("shard")
        .applyInArrow(pack_shard, "row long, sequence_id long, offset long")
    )
    return materialized.join(assignments, "row").select(
        "given.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids`, `doc_ids` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int, fill_first: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Pack `lengths` in input order and return the sequence id and offset of each.

    Opening a new sequence is always an option, unless `fill_first` is set and an open sequence has
    room. Ties are broken in favor of the smallest gap.
    """
    if not np.all((lengths >= 1) & (lengths <= capacity)):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    sequences_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    # Change in the sum of squares when a sequence is removed from, or added to, each gap's count.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    add_cost[0] = 0
    remove_cost[capacity] = _PROHIBITIVE_COST if fill_first else 0
    sequence_ids, offsets, num_sequences = [], [], 0

    def update_costs(gap: int) -> None:
        count = len(sequences_by_gap[gap])
        remove_cost[gap], add_cost[gap] = (
            1 - 2 * count if count else np.inf
        ), 1 + 2 * count

    for length in lengths.tolist():
        gap = length + int((remove_cost[length:] + add_cost[:-length]).argmin())
        if gap == capacity:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence_id = sequences_by_gap[gap].pop()
            update_costs(gap)
        if gap > length:
            sequences_by_gap[gap - length].append(sequence_id)
            update_costs(gap - length)
        sequence_ids.append(sequence_id)
        offsets.append(capacity - gap)
    return np.array(sequence_ids, np.int64), np.array(offsets, np.int64)


def _choose_best_packing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-lengths, kind="stable")
    sequence_ids, offsets = pack_sum_of_squares(
        lengths[order], capacity, fill_first=True
    )
    longest_first = sequence_ids[np.argsort(order)], offsets[np.argsort(order)]
    return min(
        pack_sum_of_squares(lengths, capacity),
        longest_first,
        key=lambda packing: packing[0].max(),
    )


def _tokenize_and_split(
    tokenizer: Tokenizer, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, TOKENIZE_BATCH_BYTES):
        ids, bounds = tokenizer.encode(batch["text"])
        doc_lengths = np.diff(bounds)
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = get_row_indices(piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        ends = (
            doc_lengths[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": to_binary_array(ids, bounds_of(lengths)),
            }
        )
