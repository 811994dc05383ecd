"""Vectorized splitting of texts into word byte spans, and 64-bit fingerprints of word n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from triplake.llm.batches import to_python_strings, strings_from_offsets, utf8_bytes

_MAX_PACKED_BYTES = 32
_LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_BASE = 0x9E3779B97F4A7C15


def word_byte_mask(ascii_chars: str) -> np.ndarray:
    """Return a mask of the bytes that belong to words: the given ASCII characters and all non-ASCII bytes."""
    return np.array([code > 127 or chr(code) in ascii_chars for code in range(256)])


NOT_SPACE = np.array([chr(code) not in " \t\n\v\f\r" for code in range(256)])


class WordSpans:
    """Byte spans of the words in a batch of texts, where a word is a maximal run of word bytes.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` is ``data[offsets[t]:offsets[t + 1]]`` and contains
    ``counts[t]`` words, starting at word index ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array, byte_mask: np.ndarray = NOT_SPACE):
        self.data, self.offsets = utf8_bytes(texts)
        is_word_byte = np.frombuffer(
            self.data.tobytes().translate(byte_mask.tobytes()), bool
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.Array:
        """Return all words, in order."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        return strings_from_offsets(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def vocabulary(self) -> tuple[list[str], np.ndarray]:
        """Return the distinct words and each occurrence's index into that list."""
        encoded = pc.dictionary_encode(self.strings())
        return to_python_strings(encoded.dictionary), encoded.indices.to_numpy()

    def fingerprints(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return a non-negative hash of each n-gram of ``lengths`` words beginning at ``start_indices``."""
        return rolling_hashes(
            hash_byte_spans(self.data, self.starts, self.ends), start_indices, lengths
        )


def hash_byte_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each byte span to a uint64, vectorized at eight bytes per step. Rare long spans are hashed individually."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = _mix(
        _mix(lengths.astype(np.uint64))
        ^ (uint64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)])
    )
    for offset in range(8, _MAX_PACKED_BYTES, 8):
        active_spans = np.flatnonzero(lengths > offset)
        blocks = (
            uint64_view[starts[active_spans] + offset]
            & _LOW_BYTES[np.minimum(lengths[active_spans] - offset, 8)]
        )
        hashes[active_spans] = _mix(hashes[active_spans] ^ blocks)
    for span in np.flatnonzero(lengths > _MAX_PACKED_BYTES):
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def rolling_hashes(
    values: np.ndarray, start_indices: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Return a non-negative polynomial hash of each non-empty window of unsigned values, in O(1) per window."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.cumprod(np.full(len(values), _BASE, np.uint64)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(
        np.full(len(values), pow(_BASE, -1, 1 << 64), np.uint64)
    )
    return (
        _mix(
            (prefix_sums[start_indices + lengths] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )
        >> np.uint64(1)
    ).view(np.int64)


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixing function."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
