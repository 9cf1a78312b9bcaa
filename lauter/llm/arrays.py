"""NumPy and Arrow helpers for ragged arrays, stored as a flat array plus row offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# Per-row overhead in addition to the text. It caps the number of rows in a slice.
ROW_BYTES = 256


def slice_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield (start, end) row ranges whose total size, excluding the first row, is below `limit`."""
    if len(sizes):
        slice_ids = np.cumsum(sizes, dtype=np.int64) // limit
        yield from pairwise([*run_starts(slice_ids).tolist(), len(sizes)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `limit` bytes of `column` to keep memory usage low."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy() + ROW_BYTES
        for start, end in slice_bounds(sizes, limit):
            yield batch.slice(start, end - start)
    # Otherwise Arrow retains freed memory on top of what NumPy needs in this worker's next task.
    pa.default_memory_pool().release_unused()


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the row offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow array with one binary value per row."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def bounds_of(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def get_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a ragged array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = bounds_of(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, dtype or values.dtype)
    sums[nonempty_rows] = np.add.reduceat(
        values, offsets[nonempty_rows], dtype=sums.dtype
    )
    return sums


def is_new(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the records that differ from the previous record in any column."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def run_starts(*columns: np.ndarray) -> np.ndarray:
    return np.flatnonzero(is_new(*columns))


def is_duplicated(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that occur more than once."""
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(~is_new(keys[order]))
    mask = np.zeros(len(keys), bool)
    mask[order[duplicate_indices]] = mask[order[duplicate_indices - 1]] = True
    return mask
