"""Shingling, MinHash signatures (Broder, 1997) and clustering of a bounded set of documents."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from lauter.llm.arrays import (
    bounds_of,
    is_new,
    get_row_indices,
    concat_ranges,
    row_sums,
    slice_bounds,
)
from lauter.llm.hashing import compute_rolling_hashes, mix
from lauter.llm.words import Words

# Sized so that a batch of shingles stays in the CPU cache while all coordinates are computed.
_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class MinHash:
    """Matches documents whose shingle sets have a Jaccard similarity of at least `percent` / 100.

    A shingle is `shingle_words` consecutive words with ASCII letters lowercased, or all the words
    of a shorter text. The false negative probability is below `miss_chance` for a pair exactly at
    the threshold, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    coordinates: int = 128
    miss_chance: float = 1e-6

    @cached_property
    def min_collisions(self) -> int:
        """Number of signature coordinates that must match before two sets are compared exactly."""
        k = self.coordinates
        threshold = self.percent / 100
        pmf = (
            math.comb(k, n) * threshold**n * (1 - threshold) ** (k - n)
            for n in range(k)
        )
        return max(sum(cdf <= self.miss_chance for cdf in accumulate(pmf)), 1)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text, and their bounds."""
        words = Words(texts, lower=True)
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = concat_ranges(words.bounds[:-1], counts)
        bounds = bounds_of(counts)
        shingles = compute_rolling_hashes(
            words.hashes, starts, np.repeat(widths, counts)
        )
        for doc_shingles in np.split(shingles, bounds[1:-1]):
            doc_shingles.sort()
        is_first = is_new(shingles, get_row_indices(counts))
        return shingles[is_first], bounds_of(row_sums(is_first, bounds, np.int64))

    def signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return one signature row per set. Each entry hashes a coordinate with its minimum value."""
        multipliers = mix(np.arange(1, self.coordinates + 1)) | 1
        min_hashes = np.zeros((self.coordinates, len(bounds) - 1), np.int64)
        non_empty = np.flatnonzero(np.diff(bounds))
        for start, end in slice_bounds(np.diff(bounds)[non_empty], _SHINGLE_BATCH_SIZE):
            set_ids = non_empty[start:end]
            batch = shingles[bounds[set_ids[0]] : bounds[set_ids[-1] + 1]]
            offsets = bounds[set_ids] - bounds[set_ids[0]]
            min_hashes[:, set_ids] = [
                np.minimum.reduceat(batch * m, offsets) for m in multipliers
            ]
        return np.ascontiguousarray(mix(min_hashes + multipliers[:, None]).T)

    def are_near(self, query: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
        """Check each candidate's exact similarity to the sorted `query` set against the threshold."""
        sizes = np.array([len(candidate) for candidate in candidates])
        shingles = np.concatenate(candidates)
        is_shared = (
            query.take(np.searchsorted(query, shingles), mode="clip") == shingles
        )
        intersection_sizes = row_sums(is_shared, bounds_of(sizes), np.int64)
        return 100 * intersection_sizes >= self.percent * (
            len(query) + sizes - intersection_sizes
        )

    def link(
        self,
        sets: list[np.ndarray],
        signatures: np.ndarray,
        prefixes: list[list[int]],
        pair_mask: np.ndarray,
        groups: np.ndarray,
    ) -> np.ndarray:
        """Merge `groups` linked by near-duplicates, returning each document's minimum group id.

        Documents are indexed by the entries of their `prefixes`. A document's candidates are the
        union of those posting lists; its other, longer lists are skipped, and their collisions are
        counted from the signatures. Candidates already in the same group are also skipped, so n
        duplicates cost n comparisons. `pair_mask[i, j]` controls whether a pair may be compared.
        """
        postings: dict[int, int] = {}
        groups = groups.copy()
        min_collisions = self.min_collisions
        for i, prefix in enumerate(prefixes):
            candidate_bits = 0
            for entry in prefix:
                posting_bits = postings.get(entry, 0)
                candidate_bits |= posting_bits
                postings[entry] = posting_bits | 1 << i
            candidates = _find_set_bits(candidate_bits)
            candidates = candidates[
                pair_mask[i, candidates] & (groups[candidates] != groups[i])
            ]
            collisions = np.count_nonzero(
                signatures[candidates] == signatures[i], axis=1
            )
            pending = candidates[
                np.argsort(-collisions)[
                    : np.count_nonzero(collisions >= min_collisions)
                ]
            ]
            # Verify the likeliest candidates first, in small batches: one merge may cover the rest.
            batch_size = 1
            while len(pending):
                batch, pending, batch_size = (
                    pending[:batch_size],
                    pending[batch_size:],
                    4 * batch_size,
                )
                matches = batch[self.are_near(sets[i], [sets[j] for j in batch])]
                if len(matches):
                    groups_to_merge = groups[np.append(matches, i)]
                    groups[np.isin(groups, groups_to_merge)] = groups_to_merge.min()
                    pending = pending[groups[pending] != groups[i]]
        return groups


def _find_set_bits(bits: int) -> np.ndarray:
    packed = np.frombuffer(
        bits.to_bytes((bits.bit_length() + 7) // 8, "little"), np.uint8
    )
    return np.flatnonzero(np.unpackbits(packed, bitorder="little"))
