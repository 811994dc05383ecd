"""Helpers for running NumPy and Arrow code on text inside Spark tasks, in batches of a few megabytes."""

from __future__ import annotations

import gc
import pickle
import typing
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triplake.llm.documents import text_or_empty
from triplake.session import handed_to, get_session_with_settings
from triplake.sources.tasks import get_arrow_schema

Tool = typing.TypeVar("Tool")

SLICE_BYTES = 1024 * 1024
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_size(df: DataFrame) -> DataFrame:
    """Cap the Arrow batches of ``df``, and of DataFrames derived from it, at half of ``SLICE_BYTES`` plus one row.

    By default Spark sends up to 64 MB per batch. Each batch is copied off-heap and into the Python worker, and the
    executor retains that memory. The limit can only be set per session. Unless the session of ``df`` already sets it,
    the DataFrame is rebound to a sibling session that does, leaving the caller's session unchanged.
    """
    settings = df.sparkSession.conf.getAll
    if BATCH_BYTES_CONF in settings:
        return df
    limited_session = get_session_with_settings(
        df.sparkSession, {**settings, BATCH_BYTES_CONF: str(SLICE_BYTES // 2)}
    )
    with handed_to(limited_session, df) as limited_df:
        return limited_df


def cache_per_worker(factory: Callable[[], Tool]) -> Callable[[], Tool]:
    """Return a getter for use in tasks that calls ``factory`` once per Python worker and caches the result.

    ``factory`` is broadcast with its closure, so the caller must ensure that its size is bounded.
    """
    broadcast = SparkSession.active().sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> Tool:
        cache = broadcast.value
        if "tool" not in cache:
            cache["tool"] = pickle.loads(cache["recipe"])()
        return cache["tool"]

    return get_or_create


def apply_arrow_udf(
    values: Column, func: Callable[[pa.Array], Iterable[pa.Array]], return_type: str
) -> Column:
    """Apply ``func`` to each batch of values as an Arrow UDF. It may yield a batch's results in several chunks."""

    def run(batches: typing.Iterator[pa.Array]) -> typing.Iterator[pa.Array]:
        yield from chain.from_iterable(map(func, batches))
        _release_memory()

    return F.arrow_udf(run, return_type)(values)


def apply_text_udf(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to slices of a text column. Texts are never split, and nulls are passed as empty strings."""
    return apply_arrow_udf(
        text_or_empty(text),
        lambda texts: (func(texts.slice(*span)) for span in _iter_slice_ranges(texts)),
        return_type,
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    output_schema: str,
) -> DataFrame:
    """Pass each partition's batches to ``func``, which yields lists of columns in ``output_schema`` order."""
    spark_schema = StructType.fromDDL(output_schema)
    arrow_schema = get_arrow_schema(df, spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            if len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_memory()

    return df.mapInArrow(run, spark_schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], output_schema: str
) -> DataFrame:
    """Map each slice of rows to output columns with ``func``. The ``text`` column must not contain nulls."""
    return map_batches(
        df, lambda batches: map(func, iter_text_slices(batches)), output_schema
    )


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``SLICE_BYTES`` of ``text``. An oversized text gets its own slice."""
    for batch in batches:
        for start, count in _iter_slice_ranges(batch["text"]):
            yield batch.slice(start, count)


def iter_row_blocks(
    batches: Iterable[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch the input into blocks of ``block_rows`` rows. The last block may be smaller."""
    pending, remaining = [], block_rows
    for batch in batches:
        while len(batch) >= remaining:
            yield pa.concat_batches([*pending, batch.slice(0, remaining)])
            batch = batch.slice(remaining)
            pending = []
            remaining = block_rows
        pending.append(batch)
        remaining -= len(batch)
    if remaining < block_rows:
        yield pa.concat_batches(pending)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes and the ``len(texts) + 1`` offsets delimiting them."""
    _, offsets, data = texts.buffers()
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )[texts.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def strings_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets, without copying the bytes."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_python_strings(strings: pa.Array) -> list[str]:
    """Convert Arrow strings to a Python list. Going through NumPy is several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def lists_from_offsets(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def offsets_from_counts(counts: np.ndarray) -> np.ndarray:
    """Convert lengths to offsets: their cumulative sum with a leading zero."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = offsets_from_counts(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def _release_memory() -> None:
    """Release unused task memory and objects cached by earlier jobs, since workers persist alongside the JVM."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _iter_slice_ranges(texts: pa.Array) -> Iterator[tuple[int, int]]:
    offsets = offsets_from_counts(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1,
        )
        yield start, end - start
        start = end
