"""Partitioned writes that skip Spark's pre-write sort."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from triplake.session import handed_to, get_session_with_settings

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
DEFAULT_OPEN_FILES = 32


@contextmanager
def without_sort(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Yield ``rows`` in a session with concurrent output writers, so each task keeps one open file per partition.

    By default Spark first sorts each task's rows by partition, which takes over ten times their Parquet size in
    memory. The sort can only be disabled through session config. If the DataFrame's session lacks that config, the
    DataFrame is transferred to a sibling session of ``spark`` that has it, leaving the caller's session unchanged.
    A task that reaches the open file limit falls back to sorting its remaining rows.
    """
    settings = rows.sparkSession.conf.getAll
    if int(settings.get(OPEN_FILES_SETTING, 0)) > 0:
        yield rows
        return
    with handed_to(
        get_session_with_settings(
            spark, {**settings, OPEN_FILES_SETTING: str(DEFAULT_OPEN_FILES)}
        ),
        rows,
    ) as output_df:
        yield output_df
