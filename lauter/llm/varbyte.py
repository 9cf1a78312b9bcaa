"""Stream VByte (Lemire, Kurz and Rupp, 2018): 1-4 bytes per integer, with lengths stored separately.

A control byte holds the lengths of four integers, two bits each, lowest bits first. A 256-entry
lookup table therefore gives the byte positions of all four without inspecting any data byte.
"""

from __future__ import annotations

import numpy as np

from lauter.llm.arrays import bounds_of, concat_ranges

_LENGTHS = ((np.arange(256)[:, None] >> np.arange(0, 8, 2)) & 3) + 1

# Per control byte: which of the 16 bytes of four little-endian integers are stored, and how many.
_STORED_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)
DATA_BYTES = _LENGTHS.sum(axis=1)


def count_control_bytes(counts: np.ndarray) -> np.ndarray:
    """Return the number of control bytes for each row, given its integer count."""
    return (counts + 3) // 4


def encode(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode rows of `counts` integers each, returning the control bytes and data bytes.

    Rows are zero-padded to a multiple of four integers, so each can be decoded independently.
    """
    padded = np.insert(
        values.astype("<u4"), np.repeat(np.cumsum(counts), -counts % 4), 0
    )
    length_codes = sum((padded >= 256**size).view(np.uint8) for size in (1, 2, 3))
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    return control, padded.view(np.uint8).take(
        np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))
    )


def decode(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Decode the output of `encode` into a flat array of integers, dropping the padding."""
    padded = np.zeros(16 * len(control), np.uint8)
    padded[np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))] = data
    padding_indices = concat_ranges(
        4 * bounds_of(count_control_bytes(counts))[:-1] + counts, -counts % 4
    )
    return np.delete(padded.view("<u4"), padding_indices)
