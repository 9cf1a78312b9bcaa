"""Cached tokenization that encodes each distinct word only once per Python worker.

Subword tokenizers never merge tokens across word boundaries, and most words are repeats. Texts are
therefore split into chunks, each either a word with its leading whitespace or the punctuation after
a word, and only chunks missing from the worker's cache are passed to the tokenizer.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from lauter.llm.arrays import (
    to_binary_array,
    bounds_of,
    flat_bytes,
    concat_ranges,
    slice_bounds,
)

# Larger batches have a higher share of duplicate words.
TOKENIZE_BATCH_BYTES = 4 << 20

_REMEMBERED_BYTES = 48 << 20
_ENCODE_BATCH_BYTES = 64 << 10


def _build_suffix_mask(chars: Iterable[str]) -> np.ndarray:
    """Return a mask of the possible last two bytes of a text that ends with one of `chars`."""
    mask = np.zeros((256, 256), bool)
    for *leading_bytes, last_byte in map(str.encode, chars):
        mask[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return mask.ravel()


def _is_letter_after_normalization(char: str) -> bool:
    """Return whether `char` is a letter both before and after normalization.

    Some letters end in a non-letter once normalized: U+0130, for example, ends in a combining dot.
    """
    return char.isalpha() and unicodedata.normalize("NFKC", char).lower().isalpha()


# Split at the start of each whitespace run, and before punctuation that follows a letter.
_SPACE, _PUNCTUATION = 1, 2
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE
_BYTE_CLASSES[list(string.punctuation.encode())] = _PUNCTUATION
_SPACE_SUFFIX_MASK = _build_suffix_mask(
    [*filter(str.isspace, map(chr, range(0x3001))), chr(0x180E)]
)
_LETTER_SUFFIX_MASK = _build_suffix_mask(
    filter(_is_letter_after_normalization, map(chr, range(0x500)))
)

_PROBE_TEXT = "It's  a probe:\n\n12 3456 (café).\r\n\tThe end \u00a0 of it!\n"
_PROBE_TEXT += "a".join(string.punctuation)


class ChunkCache:
    """A memory-bounded cache of token ids, keyed by text chunk.

    `encode` takes distinct chunks in sorted order and returns their concatenated ids and the token
    count of each chunk.
    """

    def __init__(
        self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
    ) -> None:
        self._encode = encode
        self._known = (
            pa.array([], pa.binary()),
            np.zeros(0, np.int32),
            np.zeros(1, np.int64),
        )

    def ids(
        self, data: np.ndarray, text_bounds: np.ndarray, split_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text bounds, chunking before the bytes at `split_offsets`."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[split_offsets] = is_boundary[text_bounds] = True
        chunk_bounds = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_bounds).dictionary_encode()
        cache_indices = self._look_up(chunks.dictionary)
        chunk_indices = chunks.indices.to_numpy()
        _, ids, bounds = self._known
        starts = bounds[cache_indices][chunk_indices]
        counts = (bounds[cache_indices + 1] - bounds[cache_indices])[chunk_indices]
        return (
            ids[concat_ranges(starts, counts)],
            bounds_of(counts)[np.searchsorted(chunk_bounds, text_bounds)],
        )

    def _look_up(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `chunks`, encoding and caching misses."""
        cached_chunks, ids, bounds = self._known
        if sum(array.nbytes for array in self._known) > _REMEMBERED_BYTES:
            # Evict the newer half: the chunks seen first are the most likely to recur.
            half = len(cached_chunks) // 2
            cached_chunks = cached_chunks[:half]
            ids = ids[: bounds[half]]
            bounds = bounds[: half + 1]
        match_indices = pc.index_in(cached_chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )

        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(chunks.take(misses)).to_numpy()]
        cache_indices[misses] = len(cached_chunks) + np.arange(len(misses))
        new_chunks = chunks.take(misses)
        all_ids = [ids]
        all_counts = [np.diff(bounds)]
        for start, end in slice_bounds(
            pc.binary_length(new_chunks).to_numpy(), _ENCODE_BATCH_BYTES
        ):
            batch = new_chunks[start:end].to_numpy(zero_copy_only=False)
            batch_ids, batch_counts = self._encode(
                [chunk.decode(errors="replace") for chunk in batch]
            )
            all_ids.append(batch_ids)
            all_counts.append(batch_counts)
        self._known = (
            pa.concat_arrays([cached_chunks, new_chunks]),
            np.concatenate(all_ids),
            bounds_of(np.concatenate(all_counts)),
        )
        return cache_indices


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer from the `tokenizers` library, with its end-of-document token id.

    The definition is serialized with each task, so executors do not need access to the file.
    Special token strings in a text are encoded as plain text, so no document can inject a boundary.
    """

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str | Path, end_id: int) -> Tokenizer:
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    @property
    def id_count(self) -> int:
        return max(_get_cached_encoder(self.definition).id_count, self.end_id + 1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids, including end ids, and each text's bounds."""
        ids, bounds = _get_cached_encoder(self.definition).encode(texts)
        return np.insert(ids, bounds[1:], self.end_id).view("<u4"), bounds + np.arange(
            len(bounds)
        )


class _Encoder:
    def __init__(self, definition: str) -> None:
        self._library = tokenizers.Tokenizer.from_str(definition)
        self._library.encode_special_tokens = True
        self._library.no_truncation()
        self._library.no_padding()
        self.id_count = max(self._library.get_vocab().values()) + 1
        self._memo = ChunkCache(self._encode_chunks)
        # Fall back to encoding whole texts if the tokenizer uses context across word boundaries.
        probe = _PROBE_TEXT.encode()
        chunk_ranges = pairwise(
            [0, *_find_word_ends(np.frombuffer(probe, np.uint8)), len(probe)]
        )
        chunked_pre_tokens = [
            token
            for start, end in chunk_ranges
            for token in self._pre_tokens(probe[start:end].decode())
        ]
        self._by_word = chunked_pre_tokens == self._pre_tokens(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_bounds = flat_bytes(texts)
        return self._memo.ids(
            data, text_bounds, _find_word_ends(data) if self._by_word else text_bounds
        )

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [token for token, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._library.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(chunks)
        )
        return np.array(encoding.ids, np.int32), counts


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    byte_classes = _BYTE_CLASSES.take(data[2:])
    candidates = np.flatnonzero(byte_classes)
    preceding_bytes = data[candidates].astype(np.int64) << 8 | data[candidates + 1]
    return (
        2
        + candidates[
            np.where(
                byte_classes[candidates] == _SPACE,
                ~_SPACE_SUFFIX_MASK[preceding_bytes],
                _LETTER_SUFFIX_MASK[preceding_bytes],
            )
        ]
    )


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> _Encoder:
    """Return this Python worker's shared encoder, so its chunk cache is reused across tasks."""
    return _Encoder(definition)
