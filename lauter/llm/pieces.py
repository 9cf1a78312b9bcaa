"""Encode and decode documents with a SentencePiece model (BPE or unigram).

The `sentencepiece` library is used only to load the model and normalize text, which replaces each
space with a marker. Each task then splits its texts into words and segments the distinct, uncached
words in a single shared-prefix Viterbi search (see `viterbi`). No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lauter.llm.arrays import (
    to_binary_array,
    bounds_of,
    flat_bytes,
    to_list_array,
    slice_bounds,
    slice_batches,
)
from lauter.llm.corpus import drop_null_doc_ids, texts
from lauter.llm.tokenizing import TOKENIZE_BATCH_BYTES, ChunkCache
from lauter.llm.viterbi import Segmenter
from lauter.workspace import ship_package

_SPACE_MARKER = "▁"
_DECODE_BATCH_PIECES = 1 << 20


def encode_pieces(documents: DataFrame, model_path: str | Path) -> DataFrame:
    """Encode each row, returning `doc_id`, piece `ids`, `n_pieces` and a `lossless` round-trip flag.

    A null or empty text has no pieces. Unknown characters use byte fallback if the model has byte
    pieces, and map to the unknown id otherwise. A text containing a literal space marker (U+2581) is
    not lossless, because the marker decodes as a space. The model file is read only on the driver.

    Texts are not truncated, tie-breaking matches `sentencepiece`, and duplicate rows are preserved.
    Rows with a null id and extra columns are ignored. Empty input returns an empty result.
    """
    model = Path(model_path).read_bytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _get_cached_codec(model)
        for batch in slice_batches(batches, TOKENIZE_BATCH_BYTES):
            ids, bounds = codec.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": to_list_array(ids, bounds),
                    "n_pieces": np.diff(bounds),
                    "lossless": pc.equal(codec.decode(ids, bounds), batch["text"]),
                }
            )

    schema = "doc_id long, ids array<int>, n_pieces long, lossless boolean"
    return texts(documents).mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `text`.

    A null `ids` array decodes to an empty string. Control ids produce no output, null and
    out-of-vocabulary ids decode as the unknown id, and each invalid UTF-8 byte becomes U+FFFD.
    Duplicate rows are preserved. Rows with a null `doc_id` and extra columns are ignored.
    """
    model = Path(model_path).read_bytes()
    ship_package(encoded.sparkSession)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        codec = _get_cached_codec(model)
        sizes = rows.value_lengths().fill_null(0).to_numpy()
        chunks = [
            codec.decode(
                rows[start:end].flatten().fill_null(-1).to_numpy(),
                bounds_of(sizes[start:end]),
            )
            for start, end in slice_bounds(sizes, _DECODE_BATCH_PIECES)
        ]
        return pa.concat_arrays(chunks)

    return drop_null_doc_ids(encoded).select("doc_id", decode("ids").alias("text"))


class _Codec:
    """SentencePiece codec. Represents the space marker as a plain space so it takes only one byte."""

    def __init__(self, model: bytes) -> None:
        self._model = processor = SentencePieceProcessor(model_proto=model)
        self._ids = {}
        self._byte_ids = {}
        scores = {}
        surfaces = []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
            if processor.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                if not processor.is_unused(piece_id):
                    self._ids[piece], scores[piece] = piece_id, processor.get_score(
                        piece_id
                    )
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._opens_word = np.zeros(len(processor), bool)
        if processor.normalize("a").startswith(_SPACE_MARKER):
            self._opens_word[
                [i for piece, i in self._ids.items() if piece[0] == " "]
            ] = True
        # Spaces and newlines are safe split points only if no piece spans them.
        spanned_delimiters = {
            char for piece in scores for char in re.findall(r"(?<=[^ ])[ \n]", piece)
        }
        self._cut_at = [ord(char) for char in " \n" if char not in spanned_delimiters]
        self._segmenter = Segmenter(scores, bpe=not _is_unigram(processor))
        self._memo = ChunkCache(self._encode_words)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        raw_texts = column.cast(pa.binary()).to_pylist()
        normalized = [
            self._model.normalize(text.decode(errors="replace")) for text in raw_texts
        ]
        data, bounds = flat_bytes(
            pa.array([text.replace(_SPACE_MARKER, " ") for text in normalized])
        )
        split_points = (
            np.flatnonzero(
                np.isin(data[1:], self._cut_at, kind="sort") & (data[:-1] != 32)
            )
            + 1
        )
        ids, bounds = self._memo.ids(data, bounds, split_points)
        # Collapse consecutive unknown characters into a single unknown piece.
        unk_indices = np.flatnonzero(ids == self._model.unk_id())
        drop_indices = np.setdiff1d(unk_indices[1:][np.diff(unk_indices) == 1], bounds)
        return np.delete(ids, drop_indices), bounds - np.searchsorted(
            drop_indices, bounds
        )

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unk_id()
        )
        data, offsets = flat_bytes(self._surfaces.take(ids))
        # The space marker prepended during encoding is in each text's first non-empty piece.
        first_indices = np.searchsorted(offsets, offsets[bounds[:-1]], "right") - 1
        prefix_lengths = self._opens_word[
            np.append(ids, self._model.unk_id())[first_indices]
        ].tolist()
        raw_texts = to_binary_array(data, offsets[bounds]).to_pylist()
        return pa.array(
            [
                _decode_utf8(text[start:])
                for text, start in zip(raw_texts, prefix_lengths)
            ]
        )

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, ends = [], []
        for pieces in self._segmenter.split(words):
            for piece in pieces:
                if piece in self._ids:
                    ids.append(self._ids[piece])
                else:
                    ids += [
                        self._byte_ids.get(b, self._model.unk_id())
                        for b in piece.encode()
                    ]
            ends.append(len(ids))
        return np.array(ids, np.int32), np.diff(ends, prepend=0)


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best support, as `sentencepiece` does not expose the type."""
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True


def _decode_utf8(raw: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD.

    Python's `errors="replace"` would emit a single U+FFFD for a truncated multi-byte character.
    """
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return re.sub(r"[\udc80-\udcff]", "�", raw.decode(errors="surrogateescape"))


@lru_cache(maxsize=1)
def _get_cached_codec(model: bytes) -> _Codec:
    """Return one codec per Python worker, so its cache is reused across tasks."""
    return _Codec(model)
