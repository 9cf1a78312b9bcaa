"""Shuffle per-word records in batches of thousands to amortize Spark's per-row overhead.

A Spark row costs at least 30 bytes and about a microsecond per step, several times the cost of the
word it represents. Tasks therefore pack all records for one shard into a single compressed row,
called a parcel, and Spark shuffles the parcels. A record is a fixed number of longs; a batch of
records is a columnar array with one row per field.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from lauter.llm.arrays import run_starts

# `tag` identifies the type of records in the payload.
PARCEL_SCHEMA = "shard int, tag long, payload binary"

# Bytes of input text per shard. A task needs about 20 times this much memory.
SHARD_BYTES = 8 << 20

# Maximum direct fan-out. Spreading a few megabytes of text over more shards makes parcels too small.
_FAN_OUT = 8192


@dataclass(frozen=True)
class ShardRouter:
    """Routes records to shards, keeping parcels large regardless of the shard count.

    When `span` is greater than 1, each parcel holds the records for `span` adjacent shards. One of
    those shards acts as a relay: it merges parcels from multiple senders and forwards the records.
    """

    shards: int
    span: int

    @classmethod
    def to(cls, num_shards: int) -> ShardRouter:
        return cls(num_shards, 1 if num_shards <= _FAN_OUT else math.isqrt(num_shards))

    def address(
        self,
        shard_ids: np.ndarray,
        records: np.ndarray | Sequence[np.ndarray],
        tag: int = 0,
    ) -> pa.RecordBatch:
        if self.span == 1:
            return address(shard_ids, records, tag)
        # Relay selection must be deterministic across task retries.
        relay_ids = (
            shard_ids
            - shard_ids % self.span
            + TaskContext.get().partitionId() % self.span
        )
        return address(relay_ids, [*records, shard_ids], tag)

    def deliver(self, parcels: DataFrame) -> DataFrame:
        if self.span > 1:
            parcels = deliver(parcels, self.shards).mapInArrow(
                _forward_parcels, PARCEL_SCHEMA
            )
        return deliver(parcels, self.shards)


def compute_shard_count(spark: SparkSession, size: int, shard_size: int) -> int:
    """Return a shard count that keeps shards within `shard_size` and uses all shuffle partitions."""
    return max(
        math.ceil(size / shard_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def deliver(parcels: DataFrame, num_shards: int) -> DataFrame:
    """Repartition into one partition per shard."""
    return parcels.repartitionById(num_shards, "shard")


def compress_records(records: np.ndarray | Sequence[np.ndarray]) -> bytes:
    """Compress records grouped by byte plane, so unused high bytes take almost no space."""
    fields = np.ascontiguousarray(records, np.int64)
    planes = fields.view(np.uint8).reshape(*fields.shape, 8).transpose(0, 2, 1)
    return bytes([len(fields)]) + zstandard.compress(
        np.ascontiguousarray(planes).tobytes(), 1
    )


def decompress_records(payload: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8).reshape(
        payload[0], 8, -1
    )
    fields = np.empty((len(planes), planes.shape[2], 8), np.uint8)
    for byte_index in range(8):
        fields[:, :, byte_index] = planes[:, byte_index]
    return fields.view(np.int64)[:, :, 0]


def address(
    shard_ids: np.ndarray, records: np.ndarray | Sequence[np.ndarray], tag: int = 0
) -> pa.RecordBatch:
    """Group records into one parcel per non-empty shard, preserving order within each parcel."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    shard_ids, records = shard_ids[order], np.take(records, order, axis=1)
    starts = run_starts(shard_ids)
    payloads = [
        compress_records(records[:, start:end])
        for start, end in pairwise([*starts, len(shard_ids)])
    ]
    return pa.record_batch(
        {
            "shard": shard_ids[starts].astype(np.int32),
            "tag": np.full(len(starts), tag, np.int64),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def unpack_parcels(
    parcels: pa.RecordBatch | pa.Table, tag: int | None = None
) -> Iterator[np.ndarray]:
    """Yield the decompressed records of each parcel, optionally filtered by `tag`."""
    for parcel_tag, payload in zip(parcels["tag"].to_pylist(), parcels["payload"]):
        if tag in (None, parcel_tag):
            yield decompress_records(payload.as_py())


def _forward_parcels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tag in batch["tag"].unique().to_pylist():
            records = np.hstack(list(unpack_parcels(batch, tag)))
            yield address(records[-1], records[:-1], tag)
