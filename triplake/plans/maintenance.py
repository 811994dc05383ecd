"""Trip table maintenance: quarantine, deduplication with compaction, repartitioning, and merging corrections."""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions.values import fingerprint
from triplake.operators.changes import is_reassigned, reassign_to_pickup_month
from triplake.operators.joins import lookup
from triplake.operators.quality import FAILED_RULES, RuleSet, mark_failures
from triplake.schemas import SOURCE_MONTH, TRIP_KEY_COLUMNS
from triplake.sources.tables import Table
from triplake.workspace import run_concurrently

_ROWS_PER_SLICE = 250_000
_SMALL_MONTHS_PER_JOB = 8


def quarantine(
    trusted: DataFrame,
    ruleset: RuleSet,
    valid_table: Table,
    rejected_table: Table,
    months: Iterable[str] = (),
) -> None:
    """Write each trip to either ``valid_table`` or, with its ``failed_rules``, to ``rejected_table``.

    The trips' month partitions are overwritten. On a rerun, list them in ``months`` so that a partition is cleared
    from a table that no longer receives any trips for it.
    """
    flagged_df = mark_failures(trusted, ruleset)
    is_valid = F.col(FAILED_RULES) == ""
    outputs = {
        valid_table: flagged_df.filter(is_valid).drop(FAILED_RULES),
        rejected_table: flagged_df.filter(~is_valid),
    }
    months = list(months)
    run_concurrently(
        trusted.sparkSession,
        lambda table: table.replace(outputs[table], months),
        outputs,
    )


def deduplicate(
    table: Table, months: Iterable[str] | None = None, rows_per_file: int = 5_000_000
) -> DataFrame:
    """Remove exact duplicates and compact small files in the given months, or in all months.

    Returns ``n_before``, ``n_after`` and the ``max_copies`` of any row per month. An interrupted run loses no data.
    Counts come from file footers, so the data is scanned once. A single shuffle co-locates duplicates in partitions of
    bounded size, which are then streamed into large files, so no task holds a whole file's rows in memory. Each large
    month runs as its own job, while months that each fit in one shuffle partition are batched.
    """
    table.finish_rewrites()
    months = None if months is None else list(months)
    month_col = F.col(table.partition_by)
    stored_df = table.read(months)
    row_counts = dict(table.row_counts(months).collect())
    small_month_limit = min(_ROWS_PER_SLICE, rows_per_file)
    small_months = sorted(
        month
        for month, count in row_counts.items()
        if month is not None and count <= small_month_limit
    )
    with table.rewriting() as stage:

        def compact(
            batch_months: list[str | None],
        ) -> list[tuple[str | None, int, int]]:
            n_files = sum(
                math.ceil(row_counts[month] / rows_per_file) for month in batch_months
            )
            if len(batch_months) > 1:
                partitioned_df = _repartition_by_month(
                    stored_df, month_col, batch_months
                )
            else:
                n_partitions = max(
                    n_files, math.ceil(row_counts[batch_months[0]] / _ROWS_PER_SLICE)
                )
                partitioned_df = _repartition_by_hash(
                    stored_df.filter(month_col.eqNullSafe(batch_months[0])),
                    n_partitions,
                )
            distinct_df = _count_duplicates(partitioned_df).persist()
            try:
                # Collect first to fill the cache with one task per partition, rather than in the few write tasks.
                max_copies = (
                    distinct_df.groupBy(month_col).agg(F.max("_copies")).collect()
                )
                stage(distinct_df.drop("_copies").coalesce(n_files))
                return [
                    (month, row_counts[month], n_copies)
                    for month, n_copies in max_copies
                ]
            finally:
                distinct_df.unpersist()

        single_month_batches = [
            [month] for month in row_counts if month not in small_months
        ]
        stats = list(
            chain.from_iterable(
                run_concurrently(table.spark, compact, single_month_batches)
            )
        )
        # Run small-month batches sequentially so that only a few months are cached at once.
        for start in range(0, len(small_months), _SMALL_MONTHS_PER_JOB):
            stats += compact(small_months[start : start + _SMALL_MONTHS_PER_JOB])
    before_df = table.spark.createDataFrame(
        stats, f"{table.partition_by} string, n_before bigint, max_copies bigint"
    )
    after_df = table.row_counts(months).withColumnRenamed("count", "n_after")
    return before_df.join(after_df, table.partition_by).select(
        month_col, "n_before", "n_after", "max_copies"
    )


def repartition_by_pickup_month(trusted: DataFrame, target: Table) -> None:
    """Rebuild ``target`` from all trusted trips, partitioned by pickup month.

    Every input split has a few trips belonging to many other months, so those are rebalanced by month to avoid
    writing many small files. Nearly all trips stay in their current partition and aren't shuffled.
    """
    trips = reassign_to_pickup_month(trusted)
    reassigned_df = trips.filter(is_reassigned()).hint("rebalance", target.partition_by)
    target.replace(
        trips.filter(~is_reassigned()).unionByName(reassigned_df), target.partitions()
    )


def merge_corrections(reissues: DataFrame, table: Table) -> None:
    """Upsert reissued raw trips into ``table`` in ``revision`` order.

    A revision's rows replace all stored rows with the same trip key, and other trips are unchanged. Rows from a higher
    revision are never overwritten, so replays and late-arriving revisions are safe.
    """
    revision_months = (
        reissues.groupBy("revision").agg(F.collect_set(SOURCE_MONTH)).collect()
    )
    for revision, months in sorted(revision_months):
        table.finish_rewrites()
        updates_df = reissues.filter(F.col("revision") == revision)
        newer_keys_df = (
            table.read(months)
            .filter(F.col("revision") > revision)
            .select(*TRIP_KEY_COLUMNS)
        )
        if not newer_keys_df.isEmpty():
            updates_df = lookup(
                updates_df,
                newer_keys_df.distinct(),
                TRIP_KEY_COLUMNS,
                "left_anti",
                match_nulls=True,
            )
        table.upsert(updates_df, TRIP_KEY_COLUMNS)


def _repartition_by_month(
    df: DataFrame, month_col: Column, months: list[str]
) -> DataFrame:
    """Filter to ``months`` and give each its own partition. Hash partitioning could put several months in one."""
    indexed_df = df.filter(month_col.isin(months)).withColumn(
        "_slice", F.array_position(F.lit(months), month_col).cast("int")
    )
    return indexed_df.repartitionById(len(months), "_slice")


def _repartition_by_hash(df: DataFrame, n_partitions: int) -> DataFrame:
    return df.withColumn("_slice", fingerprint(*map(F.col, df.columns))).repartition(
        n_partitions, "_slice"
    )


def _count_duplicates(partitioned_df: DataFrame) -> DataFrame:
    """Return distinct rows with their occurrence count in ``_copies``, preserving the partitioning by ``_slice``.

    Rows are repartitioned before grouping: nearly all are distinct, so map-side aggregation would hold a whole input
    split in memory without reducing the shuffle.
    """
    return (
        partitioned_df.groupBy(*partitioned_df.columns)
        .agg(F.count("*").alias("_copies"))
        .drop("_slice")
    )
