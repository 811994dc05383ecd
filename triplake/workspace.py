"""Utilities for materializing intermediate results in a shared work directory and running Spark jobs."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any, TypeVar

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from triplake.sources import storage

log = logging.getLogger("triplake")

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8
# SparkContext local property, scoped to the current thread and inherited by its child threads.
_TEMPORARY_ROOT_SETTING = "triplake.temporaryRoot"


def get_work_root(spark: SparkSession) -> str:
    """This application's part of the folder that ``spark.checkpoint.dir`` names, or that of ``temporary_results``.

    Only a single-machine session may go without the setting. It then uses a folder that Spark removes when it stops.
    """
    sc = spark.sparkContext
    if temp_root := sc.getLocalProperty(_TEMPORARY_ROOT_SETTING):
        return temp_root
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = SparkFiles.getRootDirectory()
    return f"{storage.qualify_path(spark, root)}/triplake/{sc.applicationId}"


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared work directory."""
    return f"{get_work_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager that yields a new directory for intermediate results and deletes it on success."""
    return storage.staging_folder(spark, get_work_root(spark))


@contextmanager
def temporary_results(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Use a temporary work directory for the block and the jobs it starts, and delete it on success.

    Yields a ``materialize`` function that writes to the parent work directory, for results needed after the block.
    """
    sc = spark.sparkContext
    parent_root = get_work_root(spark)
    previous_temp_root = sc.getLocalProperty(_TEMPORARY_ROOT_SETTING)
    with scratch_folder(spark) as folder:
        sc.setLocalProperty(_TEMPORARY_ROOT_SETTING, folder)
        try:
            yield lambda rows: materialize(rows, parent_root)
        finally:
            sc.setLocalProperty(_TEMPORARY_ROOT_SETTING, previous_temp_root)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet under ``folder`` (default: the shared work directory) and read them back.

    This truncates lineage, avoids re-running side effects, and gives the optimizer accurate size statistics.
    Results in the shared work directory survive executor loss.
    """
    spark = rows.sparkSession
    path = f"{folder or get_work_root(spark)}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metric(
    rows: DataFrame, metric: Column, folder: str | None = None
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and return the resulting DataFrame with the value of the ``metric`` aggregate.

    An ``Observation`` would avoid the second job, but in Spark 4.1 using one breaks MLlib for the rest of the session.
    """
    materialized_df = materialize(rows, folder)
    return materialized_df, materialized_df.agg(metric).collect()[0][0]


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count: the larger of the default parallelism and the shuffle partition count."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
