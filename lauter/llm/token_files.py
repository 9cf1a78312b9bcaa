"""Read and write a corpus as binary files of token ids for training jobs.

Ids are replaced by their corpus-wide frequency rank, so the most frequent take one byte, and are
encoded with Stream VByte. Files sorted by name hold the documents in ascending `doc_id` order.
Each file is self-contained, and all numbers are little-endian:

    header    8 magic bytes; then as int64: tokens in earlier files, document count, table length
    index     for each document as int64: doc_id, token count, data size in bytes
    table     as uint32: the token id of each rank
    control   the control bytes of each document
    data      the data bytes of each document
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.errors import LauterError
from lauter.llm import varbyte
from lauter.llm.arrays import (
    to_binary_array,
    bounds_of,
    flat_bytes,
    row_sums,
    slice_bounds,
    slice_batches,
)
from lauter.llm.corpus import texts
from lauter.llm.parcels import deliver, compute_shard_count
from lauter.llm.tokenizing import TOKENIZE_BATCH_BYTES, Tokenizer
from lauter.sources import filesystem
from lauter.workspace import ScratchDir, ship_package

_MAGIC = b"LAUTOK01"
_DECODE_BATCH_TOKENS = 1 << 18


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: Tokenizer, file_tokens: int = 1 << 24
) -> int:
    """Tokenize all documents into a new `folder`, in files of up to roughly `file_tokens` tokens.

    Returns the number of files. A null or empty text is stored as just the end id. Rows that share
    a `doc_id` are all stored, consecutively. Empty input writes only the `_SUCCESS` marker. A text
    is never split across files. Rows with a null id and any extra columns are ignored.

    Files are written atomically, and task retries are idempotent.
    """
    spark = documents.sparkSession
    if filesystem.has_data(spark, folder):
        raise FileExistsError(folder)
    id_type = np.min_scalar_type(tokenizer.id_count - 1)
    with ScratchDir(spark, "tokens", compression="zstd") as scratch:
        tokenize = partial(_tokenize, tokenizer, id_type)
        tokenized = scratch.keep(
            texts(documents).mapInArrow(
                tokenize, "doc_id long, n_tokens long, ids binary"
            )
        )
        counts = _count_ids(tokenized, id_type, tokenizer.id_count)
        table = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype(
            "<u4"
        )
        shard_boundaries, shard_offsets = _plan_shards(
            tokenized, compute_shard_count(spark, counts.sum(), file_tokens)
        )
        compressed = tokenized.mapInArrow(
            partial(_compress, id_type, table, shard_boundaries),
            "shard int, doc_id long, n_tokens long, control binary, data binary",
        )
        sorted_shards = deliver(compressed, len(shard_offsets)).sortWithinPartitions(
            compressed.columns[1:]
        )
        write_shard = partial(
            _write_shard,
            filesystem.address(spark, folder),
            table,
            shard_offsets,
            file_tokens,
        )
        n_files = sorted_shards.mapInArrow(write_shard, "file string").count()
    filesystem.write_marker(spark, f"{folder}/_SUCCESS", "")
    return n_files


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian uint32 values as binary. Raises if the `_SUCCESS` marker is missing.
    """
    if not filesystem.exists(spark, f"{folder}/_SUCCESS"):
        raise LauterError(f"{folder} is not a finished folder of token files")
    ship_package(spark)
    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(
        _read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


def decode_file(content: bytes | pa.Buffer) -> Iterator[pa.RecordBatch]:
    """Decode one token file into record batches with the schema of `read_token_files`."""
    raw = np.frombuffer(content, np.uint8)
    if raw[:8].tobytes() != _MAGIC:
        raise LauterError("not a token file")
    base_offset, n_documents, n_ids = raw[8:32].view("<i8")
    index, table, streams = np.split(raw[32:], np.cumsum([24 * n_documents, 4 * n_ids]))
    doc_ids, counts, data_bytes = index.view("<i8").reshape(-1, 3).T
    token_bounds, control_bounds, data_bounds = map(
        bounds_of, (counts, varbyte.count_control_bytes(counts), data_bytes)
    )
    control, data = np.split(streams, [control_bounds[-1]])
    if len(data) != data_bounds[-1]:
        raise LauterError("a token file does not have the size that its index gives")
    for start, end in slice_bounds(counts, _DECODE_BATCH_TOKENS):
        ranks = varbyte.decode(
            control[control_bounds[start] : control_bounds[end]],
            data[data_bounds[start] : data_bounds[end]],
            counts[start:end],
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start:end],
                "start": base_offset + token_bounds[start:end],
                "n_tokens": counts[start:end],
                "ids": to_binary_array(
                    table.view("<u4").take(ranks), bounds_of(counts[start:end])
                ),
            }
        )


def _tokenize(
    tokenizer: Tokenizer, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, TOKENIZE_BATCH_BYTES):
        ids, bounds = tokenizer.encode(batch["text"])
        binary_ids = to_binary_array(ids.astype(id_type), bounds)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_tokens": np.diff(bounds), "ids": binary_ids}
        )


def _count_ids(tokenized: DataFrame, id_type: np.dtype, vocab_size: int) -> np.ndarray:
    """Count occurrences of each token id. The collected result is bounded by vocabulary size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, column="ids"):
            counts += np.bincount(
                flat_bytes(batch["ids"])[0].view(id_type), minlength=vocab_size
            )
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    return _collect_totals(
        tokenized.select("ids").mapInArrow(count_partition, "place long, n long"),
        vocab_size,
    )


def _plan_shards(tokenized: DataFrame, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the `doc_id` split points (inclusive upper bounds) and each shard's token offset."""
    probabilities = F.from_json(
        F.lit(str([(i + 1) / n_shards for i in range(n_shards)])), "array<double>"
    )
    quantiles = tokenized.agg(
        F.percentile_approx("doc_id", probabilities, 10 * n_shards)
    ).first()[0]
    shard_boundaries = np.unique(np.array(quantiles or [], np.int64)[:-1])

    @F.arrow_udf("long")
    def assign_shard(doc_ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(shard_boundaries, doc_ids.to_numpy()))

    token_counts = tokenized.select(
        assign_shard("doc_id").alias("place"), F.col("n_tokens").alias("n")
    )
    return (
        shard_boundaries,
        bounds_of(_collect_totals(token_counts, len(shard_boundaries) + 1))[:-1],
    )


def _collect_totals(counts: DataFrame, n_bins: int) -> np.ndarray:
    sums = counts.groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(n_bins, np.int64)
    totals[sums["place"].to_numpy()] = sums["n"].to_numpy()
    return totals


def _compress(
    id_type: np.dtype,
    table: np.ndarray,
    cuts: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    ranks = np.zeros(table.max(initial=0) + 1, np.uint32)
    ranks[table] = np.arange(len(table))
    for batch in slice_batches(batches, column="ids"):
        ids = flat_bytes(batch["ids"])[0].view(id_type)
        counts = batch["n_tokens"].to_numpy()
        control, data = varbyte.encode(ranks.take(ids), counts)
        control_bounds = bounds_of(varbyte.count_control_bytes(counts))
        data_bounds = bounds_of(
            row_sums(varbyte.DATA_BYTES.take(control), control_bounds)
        )
        yield pa.record_batch(
            {
                "shard": np.searchsorted(cuts, batch["doc_id"].to_numpy()).astype(
                    np.int32
                ),
                "doc_id": batch["doc_id"],
                "n_tokens": counts,
                "control": to_binary_array(control, control_bounds),
                "data": to_binary_array(data, data_bounds),
            }
        )


def _write_shard(
    folder: str,
    table: np.ndarray,
    starts: np.ndarray,
    file_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    fs.create_dir(path)
    tokens_written = 0
    for file_number, file_batches in groupby(
        _assign_file_numbers(batches, file_tokens), lambda item: item[0]
    ):
        rows = pa.concat_batches([batch for _, batch in file_batches])
        shard = rows["shard"][0].as_py()
        counts = rows["n_tokens"].to_numpy()
        (control, _), (data, data_bounds) = flat_bytes(rows["control"]), flat_bytes(
            rows["data"]
        )
        header = np.array(
            [starts[shard] + tokens_written, len(rows), len(table)], "<i8"
        )
        index = np.column_stack(
            [rows["doc_id"].to_numpy(), counts, np.diff(data_bounds)]
        )
        filename = f"tokens-{shard:08d}-{file_number:06d}.bin"
        temp_path = f"{path}/.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as file:
            for section in (_MAGIC, header, index.ravel(), table, control, data):
                file.write(section)
        fs.move(temp_path, f"{path}/{filename}")
        tokens_written += counts.sum()
        yield pa.record_batch({"file": [filename]})


def _assign_file_numbers(
    batches: Iterator[pa.RecordBatch], file_tokens: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (file number, batch slice) pairs. Numbering is independent of batch boundaries."""
    token_offset = 0
    for batch in batches:
        bounds = token_offset + bounds_of(batch["n_tokens"].to_numpy())
        file_groups = np.unique(
            bounds[:-1] // file_tokens, return_index=True, return_counts=True
        )
        for file_number, first_row, n_rows in zip(*file_groups):
            yield file_number, batch.slice(first_row, n_rows)
        token_offset = bounds[-1]


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            yield from decode_file(content.as_buffer())
