"""Batch tokenization that splits texts at safe token boundaries and encodes each distinct segment once."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from triplake.llm.batches import (
    offsets_from_counts,
    lists_from_offsets,
    to_python_strings,
    strings_from_offsets,
    utf8_bytes,
)
from triplake.llm.words import hash_byte_spans

_MAX_REMEMBERED_BYTES = 6 * 1024 * 1024


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class SegmentEncoder:
    """Produces the same token ids as ``encode``, using a size-bounded cache of encoded segments.

    ``can_cut[a, b]`` guarantees that splitting a text between bytes ``a`` and ``b`` doesn't change its ids. The cache
    is stored in growable arrays with a sorted hash index, which takes a third of the memory of a dict.
    """

    def __init__(
        self, can_cut: np.ndarray, encode: Callable[[list[str]], Iterable[list[int]]]
    ):
        self._can_cut = can_cut.ravel()
        self._encode = encode
        self._segments = _RaggedArray(np.uint8, np.int64)
        self._ids = _RaggedArray(np.int32, np.int32)
        self._hashes = np.zeros(1, np.uint64)
        self._rows = np.zeros(1, np.int32)

    def encode(self, texts: pa.Array, uncut: Iterable[int] = ()) -> pa.ListArray:
        """Return the token ids of each text. Texts whose indices are in ``uncut`` are encoded without splitting."""
        data, offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._can_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        for text_idx in uncut:
            is_boundary[offsets[text_idx] : offsets[text_idx + 1]] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pc.dictionary_encode(strings_from_offsets(data, boundaries))
        cache_rows = self._rows_of(segments.dictionary)
        ids = lists_from_offsets(*self._ids.view()).take(
            cache_rows[segments.indices.to_numpy()]
        )
        self._forget_latest()
        return lists_from_offsets(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        )

    def _rows_of(self, segments: pa.Array) -> np.ndarray:
        """Return the cache row of each distinct segment, encoding and inserting any cache misses."""
        data, offsets = utf8_bytes(segments)
        hashes = hash_byte_spans(data, offsets[:-1], offsets[1:])
        hash_order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._hashes, hashes[hash_order], "right")
        cache_rows = np.empty(len(segments), np.int64)
        cache_rows[hash_order] = self._rows[insert_positions - 1]
        cached_segments = strings_from_offsets(*self._segments.view()).take(cache_rows)
        is_miss = pc.not_equal(cached_segments, segments).to_numpy(
            zero_copy_only=False
        )[hash_order]
        miss_indices = hash_order[is_miss]
        cache_rows[miss_indices] = self._segments.count + np.arange(len(miss_indices))
        self._append(segments.take(miss_indices))
        self._hashes = np.insert(
            self._hashes, insert_positions[is_miss], hashes[miss_indices]
        )
        self._rows = np.insert(
            self._rows, insert_positions[is_miss], cache_rows[miss_indices]
        )
        return cache_rows

    def _append(self, segments: pa.Array) -> None:
        ids = pa.array(self._encode(to_python_strings(segments)), pa.list_(pa.int32()))
        self._segments.extend(*utf8_bytes(segments))
        self._ids.extend(ids.values.to_numpy(), ids.offsets.to_numpy())

    def _forget_latest(self) -> None:
        """If the cache is over its limit, evict the most recently added segments, which tend to be the rarest."""
        _, offsets = self._segments.view()
        if offsets[-1] > _MAX_REMEMBERED_BYTES:
            n_retained = (
                np.searchsorted(offsets, 0.9 * _MAX_REMEMBERED_BYTES, "right") - 1
            )
            self._segments.count = self._ids.count = n_retained
            self._hashes, self._rows = (
                self._hashes[self._rows < n_retained],
                self._rows[self._rows < n_retained],
            )


class _RaggedArray:
    """Stores ``count`` variable-length rows contiguously, with spare capacity for appends. Row 0 is empty."""

    def __init__(self, value_dtype: type, offset_dtype: type):
        self._values = np.empty(0, value_dtype)
        self._bounds = np.zeros(2, offset_dtype)
        self.count = 1

    def view(self) -> tuple[np.ndarray, np.ndarray]:
        """Return zero-copy views of the values and row offsets."""
        return self._values[: self._bounds[self.count]], self._bounds[: self.count + 1]

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> None:
        """Append the rows delimited by ``offsets``, which must start at 0."""
        end = self._bounds[self.count]
        self._values = _write_to_buffer(self._values, int(end), values)
        self._bounds = _write_to_buffer(self._bounds, self.count, end + offsets)
        self.count += len(offsets) - 1


def _write_to_buffer(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Write ``values`` at ``start`` and return the buffer, reallocated at twice the required size if they don't fit."""
    end = start + len(values)
    if end > len(buffer):
        existing = buffer[:start]
        buffer = np.empty(2 * end, buffer.dtype)
        buffer[:start] = existing
    buffer[start:end] = values
    return buffer
