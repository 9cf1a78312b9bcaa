"""Exact substring deduplication of a corpus, keeping the first occurrence (Lee et al., 2022).

1. Compute two Rabin-Karp hashes for every sliding window of a fixed number of words.
2. Each task deduplicates the windows within a slice of its texts and emits one candidate per
   distinct window. Even a passage in a third of all documents thus costs one candidate per slice.
3. Spark shuffles the candidates by one hash, and each shard groups them by the other: all but the
   earliest occurrence of a window are duplicates.
4. A second shuffle groups the duplicates by document, and they are merged into maximal spans.

Windows are treated as equal if they have the same shard and 64-bit hash. Shards have a fixed size,
so the probability of any collision is about 1 in 100,000 per GB of text, regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.llm import parcels
from lauter.llm.arrays import (
    to_binary_array,
    bounds_of,
    is_new,
    is_duplicated,
    to_list_array,
    get_row_indices,
    concat_ranges,
    row_sums,
    run_starts,
    slice_batches,
)
from lauter.llm.corpus import drop_null_doc_ids, count_text_bytes, texts, text_or_empty
from lauter.llm.hashing import (
    SECONDARY_BASE,
    hash_to_bucket,
    compute_rolling_hashes,
    mix,
)
from lauter.llm.parcels import ShardRouter
from lauter.llm.words import Words
from lauter.workspace import ScratchDir

# Shuffle record types: (hash, doc_id, start) candidates to check, or (doc_id, start) to remove.
_UNDECIDED, _REPEATED = 0, 1

_SPANS_SCHEMA = "doc_id long, spans array<struct<start: long, end: long>>"


def find_repeated_spans(
    documents: DataFrame, window: int = 20, shard_bytes: int = parcels.SHARD_BYTES
) -> DataFrame:
    """Return `doc_id` and `spans`, as [start, end) word ranges, for each document with repeats.

    A span is a maximal run of words covered by windows that also occur earlier: in a document with
    a smaller id, or earlier in the same one. Rows that share a `doc_id` count as one document, so a
    duplicate row is not reported as a repeat of itself.
    """
    spark = documents.sparkSession
    corpus = texts(documents)
    route = ShardRouter.to(
        parcels.compute_shard_count(spark, count_text_bytes(corpus), shard_bytes)
    )
    # Sort so that a retried task deduplicates the same windows locally.
    windows = corpus.sortWithinPartitions("doc_id", "text").mapInArrow(
        partial(_hash_windows, window, route, shard_bytes // 2), parcels.PARCEL_SCHEMA
    )
    duplicates = route.deliver(windows).mapInArrow(
        partial(_find_duplicate_windows, route), parcels.PARCEL_SCHEMA
    )
    spans = route.deliver(duplicates).mapInArrow(
        partial(_merge_spans, window), _SPANS_SCHEMA
    )
    return ScratchDir(spark, "repeats").keep(spans)


def remove_repeated_spans(
    documents: DataFrame, window: int = 20, shard_bytes: int = parcels.SHARD_BYTES
) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from each document's `text`.

    Adds or replaces `spans`, `n_words` (before removal) and `n_removed`; other columns are kept.
    Each span is removed with its trailing whitespace, and all other bytes are preserved. Null texts
    stay null, and texts shorter than `window` words are unchanged. A document's spans are removed
    from every row with its `doc_id`, clipped to that row's word count. Texts are searched in full.
    Rows with a null id are dropped, and empty input gives an empty result.
    """
    spans = find_repeated_spans(documents, window, shard_bytes)
    with_spans = (
        drop_null_doc_ids(documents).drop("spans").join(spans, "doc_id", "left")
    )
    with_spans = with_spans.withColumn("spans", F.coalesce("spans", F.array()))
    deduplicated = F.arrow_udf(
        _remove_spans_from_texts, "text string, n_words long, n_removed long"
    )(text_or_empty(), "spans")
    return with_spans.withColumns(
        {
            "text": F.when(F.col("text").isNotNull(), deduplicated["text"]),
            "n_words": deduplicated["n_words"],
            "n_removed": deduplicated["n_removed"],
        }
    )


def _hash_windows(
    window: int, route: ShardRouter, slice_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, slice_bytes):
        records = [
            _build_window_records(sub_batch, window, route.shards)
            for sub_batch in slice_batches([batch])
        ]
        earliest, duplicates = _split_earliest(np.hstack(records))
        yield route.address(earliest[3], earliest[:3], _UNDECIDED)
        yield _route_duplicates(duplicates[1:3], route)


def _build_window_records(
    batch: pa.RecordBatch, window: int, n_shards: int
) -> np.ndarray:
    """Return the hash, doc_id, start and shard of every window."""
    words = Words(batch["text"])
    starts = words.window_starts(window)
    row_indices = words.owners[starts]
    return np.stack(
        [
            compute_rolling_hashes(words.hashes, starts, window),
            batch["doc_id"].to_numpy()[row_indices],
            starts - words.bounds[row_indices],
            hash_to_bucket(
                compute_rolling_hashes(words.hashes, starts, window, SECONDARY_BASE),
                n_shards,
            ),
        ]
    )


def _find_duplicate_windows(
    route: ShardRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's duplicates, retaining only one record per distinct window between batches."""
    earliest = np.zeros((3, 0), np.int64)
    for batch in batches:
        earliest, duplicates = _split_earliest(
            np.hstack([earliest, *parcels.unpack_parcels(batch, _UNDECIDED)])
        )
        yield _route_duplicates(
            np.hstack([duplicates[1:], *parcels.unpack_parcels(batch, _REPEATED)]),
            route,
        )


def _split_earliest(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split records into the earliest occurrence of each hash and the distinct later ones."""
    is_duplicate = is_duplicated(records[0])
    candidate_indices = np.flatnonzero(is_duplicate)
    candidate_indices = candidate_indices[np.lexsort(records[2::-1, candidate_indices])]
    hashes, doc_ids, starts = records[:3, candidate_indices]
    is_duplicate[candidate_indices[is_new(hashes)]] = False
    duplicate_indices = candidate_indices[~is_new(hashes) & is_new(doc_ids, starts)]
    return records.compress(~is_duplicate, axis=1), records.take(
        duplicate_indices, axis=1
    )


def _route_duplicates(records: np.ndarray, route: ShardRouter) -> pa.RecordBatch:
    return route.address(
        hash_to_bucket(mix(records[0]), route.shards), records, _REPEATED
    )


def _merge_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    record_arrays = [
        records for batch in batches for records in parcels.unpack_parcels(batch)
    ]
    if not record_arrays:
        return
    records = np.hstack(record_arrays)
    doc_ids, starts = records.take(np.lexsort(records[::-1]), axis=1)
    is_span_start = is_new(doc_ids) | (np.diff(starts, prepend=0) > window)
    spans = pa.record_batch(
        {
            "start": starts[is_span_start],
            "end": starts[np.roll(is_span_start, -1)] + window,
        }
    )
    doc_offsets = run_starts(doc_ids[is_span_start])
    span_lists = to_list_array(
        spans.to_struct_array(), np.append(doc_offsets, len(spans))
    )
    yield pa.record_batch(
        {"doc_id": doc_ids[is_span_start][doc_offsets], "spans": span_lists}
    )


def _remove_spans_from_texts(column: pa.Array, spans: pa.Array) -> pa.Array:
    batches = slice_batches([pa.record_batch({"text": column, "spans": spans})])
    return pa.concat_arrays(
        [_remove_spans(Words(batch["text"]), batch["spans"]) for batch in batches]
    )


def _remove_spans(words: Words, spans: pa.ListArray) -> pa.StructArray:
    span_counts = spans.value_lengths().to_numpy()
    row_indices = get_row_indices(span_counts)
    span_bounds = bounds_of(span_counts)
    text_ends = words.text_bounds[1:] - 1
    start_words, end_words = (
        words.bounds[row_indices]
        + np.minimum(boundary.to_numpy(), words.counts[row_indices])
        for boundary in spans.flatten().flatten()
    )
    byte_offsets = np.append(words.starts, len(words.data))
    start_bytes, end_bytes = np.minimum(
        byte_offsets[[start_words, end_words]], text_ends[row_indices]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[text_ends] = keep_mask[
        concat_ranges(start_bytes, end_bytes - start_bytes)
    ] = False
    text_sizes = (
        np.diff(words.text_bounds) - 1 - row_sums(end_bytes - start_bytes, span_bounds)
    )
    columns = {
        "text": to_binary_array(words.data[keep_mask], bounds_of(text_sizes)).view(
            pa.string()
        ),
        "n_words": words.counts,
        "n_removed": row_sums(end_words - start_words, span_bounds),
    }
    return pa.record_batch(columns).to_struct_array()
