"""Run Python once per file inside Spark tasks, for operations with no built-in support: HTTP, ZIP and raw file I/O."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from triplake.workspace import get_parallelism

_BATCH_ROWS = 4096
_BATCH_BYTES = 16 * 1024 * 1024


def map_files(
    files_df: DataFrame,
    func: Callable[[dict], Iterable[dict]],
    result_ddl: str,
    drop_columns: Iterable[str] = (),
    num_threads: int = 1,
) -> DataFrame:
    """Apply ``func`` to each row and emit one output row per result, combining the input columns with the result.

    ``result_ddl`` is the schema of the results, whose columns replace input columns of the same name. ``drop_columns``
    lists other columns to exclude, such as a payload. Increase ``num_threads`` (per task) for I/O-bound work. Output is
    emitted in batches of bounded size.
    """
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_fields = files_df.drop(
        *drop_columns, *result_schema.names
    ).schema.fields
    output_schema = StructType([*passthrough_fields, *result_schema]).toNullable()
    arrow_schema = get_arrow_schema(files_df, output_schema)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row, results in _map_rows_concurrently(
            iter_rows(batches), func, num_threads
        ):
            for result in results:
                buffer.append(
                    {
                        **{field.name: row[field.name] for field in passthrough_fields},
                        **result,
                    }
                )
                buffer_size += sum(
                    len(value)
                    for value in buffer[-1].values()
                    if isinstance(value, (bytes, str))
                )
                if len(buffer) >= _BATCH_ROWS or buffer_size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return files_df.mapInArrow(process_batches, output_schema)


def get_arrow_schema(df: DataFrame, schema: StructType) -> pa.Schema:
    """Convert ``schema`` to the Arrow schema expected by the session of ``df``."""
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes").lower()
        == "true"
    )
    return to_arrow_schema(schema, prefers_large_types=use_large_types)


def repartition_files(files_df: DataFrame, *columns: str) -> DataFrame:
    """Repartition a file listing across the whole cluster.

    The listing is tiny relative to the work per file, so Spark would otherwise process it in one task. The partition
    key is a hash of the columns: after a grouping or join on the columns themselves, Spark would eliminate a second
    shuffle on them as redundant, and then coalesce the first shuffle's small partitions.
    """
    return files_df.repartition(
        get_parallelism(files_df.sparkSession), F.xxhash64(*columns)
    )


def _map_rows_concurrently(
    rows: Iterator[dict], func: Callable, num_threads: int
) -> Iterator[tuple[dict, Iterable[dict]]]:
    """Yield ``(row, results)`` pairs in input order, processing at most ``num_threads`` rows at a time."""
    if num_threads == 1:
        yield from ((row, func(row)) for row in rows)
        return
    with ThreadPoolExecutor(num_threads) as pool:
        futures = []
        for row in rows:
            futures.append(pool.submit(lambda row: (row, list(func(row))), row))
            if len(futures) == num_threads:
                yield futures.pop(0).result()
        yield from (future.result() for future in futures)
