"""Vectorised word tokenization and hashing for text batches, with no per-word Python objects."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lauter.llm.arrays import bounds_of, flat_bytes, get_row_indices, concat_ranges
from lauter.llm.hashing import BASE, hash_spans, mix

_START, _END = mix(np.array([-1, -2]))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, or tab (9) through carriage return (13)."""
    return (data == 32) | (data - np.uint8(9) < 5)


class Words:
    """The whitespace-delimited words of a batch of texts.

    `data` holds the newline-terminated texts at the offsets in `text_bounds`. Word `i` is
    `data[starts[i]:ends[i]]`, and text `t` contains the words from `bounds[t]` to `bounds[t + 1]`.
    """

    def __init__(self, texts: pa.Array, lower: bool = False) -> None:
        texts = (pc.ascii_lower(texts) if lower else texts).cast(pa.string())
        self.data, self.text_bounds = flat_bytes(
            pc.binary_join_element_wise(texts, "", "\n")
        )
        word_boundaries = np.flatnonzero(np.diff(is_space(self.data), prepend=True))
        self.starts, self.ends = word_boundaries.reshape(-1, 2).T.copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return get_row_indices(self.counts)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of each sliding window of `size` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def framed(self) -> tuple[np.ndarray, np.ndarray]:
        """Return word hashes with start and end tokens around each text, and the text offsets."""
        offsets = bounds_of(self.counts + 2)
        tokens = np.full(offsets[-1], _END)
        tokens[offsets[:-1]] = _START
        tokens[concat_ranges(offsets[:-1] + 1, self.counts)] = self.hashes
        return tokens, offsets


def ngram_keys(tokens: np.ndarray, offsets: np.ndarray, order: int) -> list[np.ndarray]:
    """Hash the n-gram ending at each token from `Words.framed`, for n from 1 to `order`.

    N-grams are implicitly left-padded with start tokens, so the context of an n-gram is always
    the (n-1)-gram that ends one token earlier.
    """
    keys = [tokens]
    for n in range(2, order + 1):
        contexts = np.roll(keys[-1], 1)
        contexts[offsets[:-1]] = n
        keys.append(mix(contexts * BASE + tokens))
    return keys
