"""A byte-level quality classifier: a small convolutional network in NumPy.

Each document is split into overlapping chunks. Each chunk passes through a byte embedding, a 1D convolution, max
pooling and a hidden layer, and the mean over all chunks produces one probability. Every byte therefore contributes to
the score, and memory use doesn't depend on document length.

The filters are too narrow to detect repetitive text, so a byte that ends a recently repeated sequence is replaced
with a dedicated repeat symbol.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.batches import (
    offsets_from_counts,
    concat_ranges,
    apply_text_udf,
    utf8_bytes,
)
from triplake.llm.documents import broadcast_or_salted_join, document_texts
from triplake.workspace import materialize, scratch_folder

CHUNK_BYTES = 128
CHUNK_STRIDE = 112
FILTER_WIDTH = 5

_PADDING, _ECHO, _SYMBOLS = 256, 257, 258
# Every repetition period of up to 24 bytes has a multiple in this range.
_REPEAT_DISTANCES = range(13, 25)
_EMBEDDING_DIM = 8
_FILTER_INPUTS = FILTER_WIDTH * _EMBEDDING_DIM
_NUM_FILTERS = 32
_HIDDEN_DIM = 32
_CHUNKS_PER_BLOCK = 128
_EXCERPT_BYTES = (16, 32, 64, 128, 256)


@dataclass(frozen=True)
class ByteConvNet:
    """A byte-level CNN. ``weights`` maps parameter names to arrays and can be saved with ``np.savez``."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteConvNet:
        """Create a randomly initialized network that scores every text as 0.5."""
        weights = {
            "embedding": rng.normal(0, 1, (_SYMBOLS, _EMBEDDING_DIM)),
            "filters": rng.normal(
                0, 0.5 / np.sqrt(_FILTER_INPUTS), (_NUM_FILTERS, _FILTER_INPUTS)
            ),
            "hidden": rng.normal(
                0, 1 / np.sqrt(_NUM_FILTERS), (_NUM_FILTERS, _HIDDEN_DIM)
            ),
            "hidden_bias": np.full(_HIDDEN_DIM, 0.1),
            "output": np.zeros(_HIDDEN_DIM),
            "output_bias": np.zeros(1),
        }
        weights["hidden"] -= weights["hidden"].mean(0)
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null text is treated as empty."""
        return apply_text_udf(
            text, lambda texts: pa.array(self.probabilities(texts)), "double"
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Compute ``score`` for an Arrow array of texts."""
        chunks = _Chunks(texts)
        logits = [
            self._describe(self._convolve(block).max(0)) @ self.weights["output"]
            for block in chunks.blocks()
        ]
        return self._combine(np.concatenate(logits), chunks.counts)

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the mean cross-entropy gradients, backpropagating only through each filter's argmax window."""
        weights, chunks = self.weights, _Chunks(texts)
        blocks = list(chunks.blocks())
        max_positions = np.concatenate(
            [_argmax_axis0(self._convolve(block)) for block in blocks]
        )
        chunk_indices = np.arange(len(max_positions))[:, None]
        symbols = sliding_window_view(np.concatenate(blocks), FILTER_WIDTH, axis=1)[
            chunk_indices, max_positions
        ]
        windows = (
            weights["embedding"].take(symbols, axis=0).reshape(*max_positions.shape, -1)
        )
        pooled = np.einsum("cfw,fw->cf", windows, weights["filters"])
        hidden = self._describe(pooled)
        errors = (
            self._combine(hidden @ weights["output"], chunks.counts) - labels
        ) / len(labels)

        grad_logits = np.repeat(errors / chunks.counts, chunks.counts).astype(
            hidden.dtype
        )
        grad_hidden = np.outer(grad_logits, weights["output"]) * (hidden > 0)
        grad_pooled = grad_hidden @ weights["hidden"].T
        num_taps = _NUM_FILTERS * FILTER_WIDTH
        flat_indices = (
            symbols.reshape(-1, num_taps) * num_taps + np.arange(num_taps)
        ).ravel()
        grad_by_symbol = np.bincount(
            flat_indices, np.repeat(grad_pooled, FILTER_WIDTH), _SYMBOLS * num_taps
        ).reshape(-1, num_taps)
        return {
            "embedding": grad_by_symbol
            @ weights["filters"].reshape(num_taps, _EMBEDDING_DIM),
            "filters": (grad_by_symbol.T @ weights["embedding"]).reshape(
                _NUM_FILTERS, -1
            ),
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(0),
            "output": grad_logits @ hidden,
            "output_bias": errors.sum(keepdims=True),
        }

    def _convolve(self, symbols: np.ndarray) -> np.ndarray:
        """Return activations of shape (position, chunk, filter). Each position's windows form a zero-copy matrix."""
        embedded = (
            self.weights["embedding"].take(symbols, axis=0).reshape(len(symbols), -1)
        )
        windows = sliding_window_view(embedded, _FILTER_INPUTS, axis=1)[
            :, ::_EMBEDDING_DIM
        ]
        return windows.transpose(1, 0, 2) @ np.ascontiguousarray(
            self.weights["filters"].T
        )

    def _describe(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(
            pooled @ self.weights["hidden"] + self.weights["hidden_bias"], 0
        )

    def _combine(self, logits: np.ndarray, chunk_counts: np.ndarray) -> np.ndarray:
        mean_logits = (
            np.add.reduceat(
                logits.astype(np.float64), offsets_from_counts(chunk_counts)[:-1]
            )
            / chunk_counts
        )
        return 0.5 + 0.5 * np.tanh((mean_logits + self.weights["output_bias"]) / 2)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 64 * 1024 * 1024,
    steps: int = 600,
    seed: int = 0,
) -> ByteConvNet:
    """Train the network on the ``quality`` column (0 or 1) of ``labels``, joined to ``docs`` on ``doc_id``.

    Training uses a deterministic random sample of full labelled texts, capped at ``max_rows`` and ``max_bytes``.
    Rows with a null label or id are dropped, duplicate ids count once with their mean label, and other columns are
    ignored. Returns an ``untrained`` network if no document is labelled.
    """
    texts = document_texts(docs)
    targets = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    candidates = targets.join(texts.select("doc_id"), "doc_id", "semi").withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id")
    )
    with scratch_folder(docs.sparkSession) as folder:
        candidates = materialize(candidates.orderBy("draw").limit(max_rows), folder)
        sample = materialize(
            broadcast_or_salted_join(texts, candidates, "doc_id"), folder
        )
        sizes = sample.select("draw", F.octet_length("text")).collect()
        sample = (
            sample.filter(
                ~F.col("draw").isin(_keys_over_budget(sorted(sizes), max_bytes))
            )
            .toArrow()
            .sort_by("draw")
        )
    return fit(sample["text"].combine_chunks(), sample["label"].to_numpy(), steps, seed)


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    steps: int = 600,
    seed: int = 0,
    batch_size: int = 16,
    learning_rate: float = 0.02,
) -> ByteConvNet:
    """Train a new network with Adam, decaying ``learning_rate`` linearly to zero.

    Each batch is augmented with a random excerpt of every text. Otherwise the network would rely on a single
    low-quality signal where a text has several, and would not generalize to short texts.
    """
    rng = np.random.default_rng(seed)
    network = ByteConvNet.untrained(rng)
    if not len(texts):
        return network
    first_moments = dict.fromkeys(network.weights, 0.0)
    second_moments = dict.fromkeys(network.weights, 0.0)
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(texts), size=batch_size)
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        augmented_texts = _augment_with_excerpts(texts.take(batch_indices), rng)
        for name, gradient in network.gradients(
            augmented_texts, np.tile(labels[batch_indices], 2)
        ).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
            network.weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-6)
            )
    return network


def _augment_with_excerpts(texts: pa.Array, rng: np.random.Generator) -> pa.Array:
    """Return all texts as bytes, followed by a random excerpt of each."""
    data, offsets = utf8_bytes(texts)
    sizes = np.minimum(rng.choice(_EXCERPT_BYTES, len(texts)), np.diff(offsets))
    starts = rng.integers(offsets[:-1], offsets[1:] - sizes, endpoint=True)
    spans = (*zip(offsets, offsets[1:]), *zip(starts, starts + sizes))
    return pa.array([data[start:end].tobytes() for start, end in spans])


def _argmax_axis0(activations: np.ndarray) -> np.ndarray:
    """Compute ``argmax(0)`` over at most 255 positions, avoiding the transposed copy that NumPy would make."""
    reverse_positions = np.arange(len(activations), 0, -1, dtype=np.uint8)[
        :, None, None
    ]
    return len(activations) - (
        (activations == activations.max(0)).view(np.uint8) * reverse_positions
    ).max(0)


def _keys_over_budget(sizes: list[tuple[int, int]], budget: int) -> list[int]:
    """Fill the budget greedily in input order and return the keys that don't fit."""
    excluded_keys = []
    for key, size in sizes:
        if size > budget:
            excluded_keys.append(key)
        else:
            budget -= size
    return excluded_keys


class _Chunks:
    """Overlapping chunks of a batch of texts. Each text's last chunk is aligned to its end; short texts are padded."""

    def __init__(self, texts: pa.Array):
        data, offsets = utf8_bytes(texts)
        max_starts = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
        self.counts = 1 + -(-max_starts // CHUNK_STRIDE)
        relative_starts = np.minimum(
            concat_ranges(0, self.counts) * CHUNK_STRIDE,
            np.repeat(max_starts, self.counts),
        )
        self._starts = np.repeat(offsets[:-1], self.counts) + relative_starts
        self._sizes = np.repeat(offsets[1:], self.counts) - self._starts
        self._from = sliding_window_view(
            np.concatenate([data, np.zeros(CHUNK_BYTES, np.uint8)]), CHUNK_BYTES
        )

    def blocks(self) -> Iterator[np.ndarray]:
        """Yield the chunks' symbols in blocks of rows, sized so that each block's activations take about 2 MB."""
        for start in range(0, len(self._starts), _CHUNKS_PER_BLOCK):
            block_slice = slice(start, start + _CHUNKS_PER_BLOCK)
            symbols = _mark_repeats(self._from[self._starts[block_slice]])
            symbols[np.arange(CHUNK_BYTES) >= self._sizes[block_slice, None]] = _PADDING
            yield symbols


def _mark_repeats(chunks: np.ndarray) -> np.ndarray:
    """Convert bytes to symbols, replacing the last byte of any 8-gram seen recently in its row with ``_ECHO``."""
    ngrams = sliding_window_view(chunks, 8, axis=1).view(np.uint64)[..., 0].T.copy()
    is_repeat = np.zeros(ngrams.shape, bool)
    for distance in _REPEAT_DISTANCES:
        is_repeat[distance:] |= ngrams[distance:] == ngrams[:-distance]
    symbols = chunks.astype(np.intp)
    symbols[:, 7:][is_repeat.T] = _ECHO
    return symbols
