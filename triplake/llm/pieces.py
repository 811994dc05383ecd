"""SentencePiece encoding and decoding using streaming Viterbi search.

The ``sentencepiece`` package loads the model and normalizes text. Token ids are computed by ``triplake.llm.viterbi``
and match that package's output. Every segmentation has a boundary between two bytes that are never adjacent in a
piece, so texts are first split at those points and each worker encodes a repeated word only once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from triplake.llm.batches import (
    apply_arrow_udf,
    offsets_from_counts,
    lists_from_offsets,
    cache_per_worker,
    to_python_strings,
    apply_text_udf,
    utf8_bytes,
)
from triplake.llm.segments import SegmentEncoder
from triplake.llm.viterbi import MergeViterbi, UnigramViterbi

SPACE_MARK = "▁"

_CHUNK_CHARACTERS = 64
_LISTS_PER_SLICE = 256


class PieceTokenizer:
    """Column functions for a unigram or BPE model. Each returns a value for every row and reads only its input column.

    User-defined symbols are treated as ordinary pieces. In a model without byte fallback, consecutive unknown
    characters collapse to a single unknown id.
    """

    def __init__(self, model_file: str):
        model = Path(model_file).read_bytes()
        self._codec = cache_per_worker(lambda: PieceCodec(model))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, without BOS or EOS tokens. Null or empty text gives an empty array."""
        get_codec = self._codec
        return apply_text_udf(
            text, lambda texts: get_codec().encode(texts), "array<int>"
        )

    def encode_checked(self, text: Column | str) -> Column:
        """Return a struct of the ``ids`` from ``encode`` and a ``lossless`` flag, true if they decode to the input.

        The round trip is lossy if normalization changes the text or it contains ``SPACE_MARK``, decoded as a space.
        """
        get_codec = self._codec

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            ids = get_codec().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, pc.equal(get_codec().decode(ids), texts)], ["ids", "lossless"]
            )

        return apply_text_udf(
            text, encode_and_verify, "struct<ids: array<int>, lossless: boolean>"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. A null or empty array gives an empty string.

        Control ids produce no text, null and out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8
        bytes become U+FFFD.
        """
        get_codec = self._codec

        def decode_in_slices(id_lists: pa.Array) -> Iterator[pa.Array]:
            for start in range(0, len(id_lists), _LISTS_PER_SLICE):
                yield get_codec().decode(id_lists.slice(start, _LISTS_PER_SLICE))

        return apply_arrow_udf(F.coalesce(ids, F.array()), decode_in_slices, "string")


class PieceCodec:
    """A SentencePiece encoder and decoder for Arrow arrays."""

    def __init__(self, model: bytes):
        self._model = model = SentencePieceProcessor(model_proto=model)
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        scores, decoded_pieces = {}, []
        for token_id in range(len(model)):
            piece = model.id_to_piece(token_id)
            if model.is_byte(token_id):
                self._byte_ids[int(piece[1:-1], 16)] = token_id
                decoded_pieces.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(token_id) or model.is_unknown(token_id):
                decoded_pieces.append(model.decode([token_id]).encode())
            else:
                decoded_pieces.append(piece.replace(SPACE_MARK, " ").encode())
                if not model.is_unused(token_id):
                    scores[piece], self._ids[piece] = (
                        model.get_score(token_id),
                        token_id,
                    )
        self._spellings = pa.array(decoded_pieces, pa.large_binary())
        # Most models prepend a space (the dummy prefix), which decoding must strip from the first piece.
        is_word_start = np.array(
            [
                model.id_to_piece(token_id).startswith(SPACE_MARK)
                for token_id in range(len(model))
            ]
        )
        self._has_added_space = is_word_start & model.normalize("a").startswith(
            SPACE_MARK
        )
        self._search = (UnigramViterbi if _is_unigram(model) else MergeViterbi)(scores)
        self._by_segment = SegmentEncoder(
            _find_splittable_byte_pairs(scores), self._encode_segments
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        normalized = [self._model.normalize(text) for text in to_python_strings(texts)]
        ids = self._by_segment.encode(pa.array(normalized, pa.large_string()))
        return (
            ids if self._byte_ids else _collapse_repeated_id(self._model.unk_id(), ids)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        list_offsets = id_lists.offsets.to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._spellings)), ids, self._model.unk_id()
        )
        data, byte_offsets = utf8_bytes(self._spellings.take(ids))
        starts = byte_offsets[list_offsets[:-1] - list_offsets[0]]
        ends = byte_offsets[list_offsets[1:] - list_offsets[0]]
        first_nonempty_ids = ids[
            np.searchsorted(byte_offsets, starts[starts < ends], "right") - 1
        ]
        starts[starts < ends] += self._has_added_space[first_nonempty_ids]
        return pa.array(
            [
                data[start:end].tobytes().decode(errors="replace")
                for start, end in zip(starts, ends)
            ]
        )

    def _encode_segments(self, segments: list[str]) -> Iterator[list[int]]:
        for segment in segments:
            chunks = [
                segment[start : start + _CHUNK_CHARACTERS]
                for start in range(0, len(segment), _CHUNK_CHARACTERS)
            ]
            yield [
                token_id
                for piece in self._search.pieces(chunks)
                for token_id in self._ids_of(piece)
            ]

    def _ids_of(self, piece: str) -> list[int]:
        """Return a piece's ids. Out-of-vocabulary characters use byte fallback if available, else the unknown id."""
        if piece in self._ids:
            return [self._ids[piece]]
        return (
            [self._byte_ids[byte] for byte in piece.encode()]
            if self._byte_ids
            else [self._model.unk_id()]
        )


def _collapse_repeated_id(token_id: int, id_lists: pa.ListArray) -> pa.ListArray:
    """Collapse consecutive occurrences of ``token_id`` to one within each list."""
    ids = id_lists.values.to_numpy()
    list_offsets = id_lists.offsets.to_numpy()
    keep_mask = np.ones(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != token_id) | (ids[:-1] != token_id)
    keep_mask[list_offsets] = True
    return lists_from_offsets(
        ids[keep_mask[:-1]], offsets_from_counts(keep_mask)[list_offsets]
    )


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model. The package doesn't expose the model type, but only unigram supports n-best encoding."""
    try:
        return bool(model.nbest_encode("a", nbest_size=1))
    except RuntimeError:
        return False


def _find_splittable_byte_pairs(pieces: Iterable[str]) -> np.ndarray:
    """Return a mask of the byte pairs that span a character boundary and are never adjacent in a piece."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for left, right in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        can_split[left, right] = False
    return can_split
