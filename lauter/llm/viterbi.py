"""Subword tokenization with Viterbi decoding, reusing results across common prefixes.

Iterating over sorted words is a depth-first traversal of their trie. The Viterbi forward pass keeps
one entry per character on the current path, and each new word backtracks to its common prefix with
the previous word. Each trie node is therefore scored once for all words below it.

For a unigram model, a path's score is the sum of its pieces' log probabilities. BPE scores are
merge priorities and cannot be summed meaningfully. However, a segmentation matches BPE's if and
only if BPE leaves every pair of adjacent pieces unmerged (Berglund and van der Merwe, 2023). A BPE
step scores 0 if that holds and -inf otherwise, so the same search reproduces BPE exactly.
"""

from __future__ import annotations

import math
import sys
from array import array
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

# Unigram penalty for an unknown character, subtracted from the lowest score in the vocabulary.
_UNKNOWN_PENALTY = 10

# Maximum cached prefix length. Characters beyond it are scored separately for each word.
_TRIE_DEPTH = 1024


class _Path(NamedTuple):
    """The score and last piece of the best segmentation, indexed by trie depth.

    Uses 16 bytes per character, which matters for megabytes of text without whitespace.
    """

    scores: array
    lasts: list[str]


class Segmenter:
    """Subword tokenizer for the vocabulary in `scores`. Each unknown character is its own piece."""

    def __init__(self, scores: Mapping[str, float], bpe: bool) -> None:
        self._scores = scores
        self._unknown = min(scores.values(), default=0) - _UNKNOWN_PENALTY
        self._prefixes = {
            piece[:size] for piece in scores for size in range(1, len(piece))
        }
        self._step = self._merged_step if bpe else self._likeliest_step
        self._stay_apart = lru_cache(maxsize=1 << 18)(self._merges_keep_apart)

    def split(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of each word. Any input order works, but sorted input is fastest."""
        scores, last_pieces = path = _Path(array("d", [0]), [""])
        # Candidate suffixes at each depth, cached so later words can resume from a common prefix.
        suffix_stack: list[list[str]] = [[]]
        prev_word = ""
        prefixes = self._prefixes
        step = self._step
        for word in words:
            common_len = 0
            for curr_char, prev_char in zip(word, prev_word):
                if curr_char != prev_char:
                    break
                common_len += 1
            del (
                scores[common_len + 1 :],
                last_pieces[common_len + 1 :],
                suffix_stack[common_len + 1 :],
            )
            suffixes = suffix_stack[-1]
            for char in word[common_len:]:
                suffixes = [suffix + char for suffix in suffixes if suffix in prefixes]
                suffixes.append(char)
                score, last_piece = step(path, suffixes)
                if len(suffix_stack) <= _TRIE_DEPTH:
                    suffix_stack.append(suffixes)
                else:
                    last_piece = sys.intern(last_piece)
                scores.append(score)
                last_pieces.append(last_piece)
            pieces = []
            depth = len(word)
            prev_word = word[:_TRIE_DEPTH]
            while depth:
                pieces.append(last_pieces[depth])
                depth -= len(pieces[-1])
            yield pieces[::-1]

    def _likeliest_step(self, path: _Path, suffixes: list[str]) -> tuple[float, str]:
        """Return the best unigram score and last piece, preferring the longest piece on ties."""
        candidates = (
            (path.scores[-len(piece)] + self._scores.get(piece, self._unknown), piece)
            for piece in suffixes
            if piece in self._scores or len(piece) == 1
        )
        return max(candidates, key=lambda candidate: candidate[0])

    def _merged_step(self, path: _Path, suffixes: list[str]) -> tuple[float, str]:
        """Select the last BPE piece. Exactly one suffix is valid, so the last needs no check."""
        for piece in suffixes[:-1]:
            if piece in self._scores and self._stay_apart(
                path.lasts[-len(piece)], piece
            ):
                return 0.0, piece
        return 0.0, suffixes[-1]

    def _merges_keep_apart(self, left: str, right: str) -> bool:
        """Return whether applying BPE merges to `left + right` yields exactly those two pieces."""
        parts = list(left + right)
        while priorities := [
            self._scores.get(a + b, -math.inf) for a, b in pairwise(parts)
        ]:
            merge_idx = priorities.index(max(priorities))
            if priorities[merge_idx] == -math.inf:
                break
            parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
        return parts == ([left, right] if left else [right])
