"""Vectorised 64-bit hashes of byte spans and word n-grams, stored as Spark's signed longs."""

from __future__ import annotations

import numpy as np

from lauter.llm.arrays import bounds_of, concat_ranges, row_sums

# Odd multipliers with well-distributed bits. Hash arithmetic wraps modulo 2**64.
BASE = 0x2545F4914F6CDD1D
SECONDARY_BASE = 0x5851F42D4C957F2D

_LOW_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64).view(
    np.int64
)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every bit depends on all input bits."""
    bits = values.view(np.uint64)
    bits = bits ^ (bits >> 30)
    bits *= 0xBF58476D1CE4E5B9
    bits ^= bits >> 27
    bits *= 0x94D049BB133111EB
    bits ^= bits >> 31
    return bits.view(np.int64)


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign each hash to one of `num_buckets` equal ranges, preserving sort order."""
    return (((hashes >> 32) + 2**31) * num_buckets) >> 32


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span in full, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<i8", padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix(
            (windows[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining * BASE
        )

    sizes = ends - starts
    hashes = hash_chunks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    num_tail_chunks = (sizes[long_spans] - 1) // 8
    offsets = np.repeat(starts[long_spans], num_tail_chunks) + 8 * concat_ranges(
        1, num_tail_chunks
    )
    tail_hashes = hash_chunks(
        offsets, np.repeat(ends[long_spans], num_tail_chunks) - offsets
    )
    hashes[long_spans] += row_sums(tail_hashes, bounds_of(num_tail_chunks))
    return hashes


def compute_rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int, base: int = BASE
) -> np.ndarray:
    """Compute Rabin-Karp hashes of word n-grams by summing word hash `i` times `base**i`.

    Each hash is a difference of two prefix sums, so its cost is independent of the n-gram length.
    """

    def powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(hashes), factor, np.uint64)).view(np.int64)

    prefixes = bounds_of(hashes * powers(base))
    return mix(
        (prefixes[starts + sizes] - prefixes[starts])
        * powers(pow(base, -1, 2**64))[starts]
    )
