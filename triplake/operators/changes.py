"""Change data capture for reissued months, and partition reassignment for late- or early-arriving trips."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions import clock, money
from triplake.schemas import (
    PARTITION_MONTH,
    SOURCE_MONTH,
    TRIP_KEY_COLUMNS,
    YELLOW_RAW_TYPES,
)

# Arrival status for a trip delivered -1, 0, 1, 2 and 3 months after its pickup month.
_ARRIVAL_STATUSES = ["early", "on_time", "late", "late", "late"]


def latest_revisions(reissues: DataFrame) -> dict[str, int]:
    """Return the latest revision number for each reissued month."""
    return dict(reissues.groupBy(SOURCE_MONTH).agg(F.max("revision")).collect())


def select_revisions(reissues: DataFrame, revisions: Mapping[str, int]) -> DataFrame:
    """Filter to the given revision of each month, using a predicate that can be pushed down to the scan."""
    predicate = F.lit(False)
    for revision in sorted(set(revisions.values())):
        months = [month for month in revisions if revisions[month] == revision]
        predicate |= (F.col("revision") == revision) & F.col(SOURCE_MONTH).isin(months)
    return reissues.filter(predicate)


def current_trips(originals: DataFrame, reissues: DataFrame) -> DataFrame:
    """Return the raw trips from the latest published version of each month."""
    revisions = latest_revisions(reissues)
    unrevised = originals.filter(~F.col(SOURCE_MONTH).isin(list(revisions)))
    return unrevised.unionByName(select_revisions(reissues, revisions).drop("revision"))


def change_feed(originals: DataFrame, reissues: DataFrame) -> DataFrame:
    """Return the trips inserted, deleted or updated by each month's latest reissue.

    Trips have no primary key and may be duplicated, so the two versions are compared as multisets. Counting each
    distinct row's occurrences on both sides avoids a join, regardless of the number of duplicates.
    """
    revisions = latest_revisions(reissues)
    columns = [SOURCE_MONTH, *YELLOW_RAW_TYPES]
    old = originals.filter(F.col(SOURCE_MONTH).isin(list(revisions))).select(
        *columns, F.lit(False).alias("is_new")
    )
    new = select_revisions(reissues, revisions).select(
        *columns, F.lit(True).alias("is_new")
    )
    n_old, n_new = F.col("n_old"), F.col("n_new")
    change_type = (
        F.when(F.sum(n_old) == 0, "insert")
        .when(F.sum(n_new) == 0, "delete")
        .otherwise("update")
    )
    return (
        old.unionByName(new)
        .groupBy(*columns)
        .agg(
            F.count_if(~F.col("is_new")).alias("n_old"),
            F.count_if("is_new").alias("n_new"),
        )
        .withColumn("n_added", n_new - n_old)
        .groupBy(*TRIP_KEY_COLUMNS)
        .agg(
            F.bool_or(n_old != n_new).alias("changed"),
            change_type.alias("change_type"),
            F.sum(n_old).alias("n_old"),
            F.sum(n_new).alias("n_new"),
            F.coalesce(money.total("total_amount", times="n_added"), F.lit(0.0)).alias(
                "total_delta"
            ),
        )
        .filter("changed")
        .drop("changed")
        .withColumnsRenamed(
            {
                "tpep_pickup_datetime": "pickup_datetime",
                "tpep_dropoff_datetime": "dropoff_datetime",
            }
        )
    )


def reassign_to_pickup_month(trips: DataFrame) -> DataFrame:
    """Assign each trip to its pickup month's partition, keeping the delivery month as ``source_month``.

    ``verdict`` is ``on_time``, ``late`` (by up to three months) or ``early`` (by one). A null or out-of-range date more
    likely indicates a clock error, so the trip is marked ``suspect`` and stays in its original partition.
    """
    pickup_month = clock.month_index_from_time("pickup_datetime")
    lag = clock.month_index(PARTITION_MONTH) - pickup_month
    arrival_status = F.coalesce(
        F.get(F.lit(_ARRIVAL_STATUSES), lag + 1), F.lit("suspect")
    )
    target_month = F.when(is_reassigned(), clock.month_label(pickup_month)).otherwise(
        F.col(PARTITION_MONTH)
    )
    return trips.withColumns(
        {SOURCE_MONTH: F.col(PARTITION_MONTH), "verdict": arrival_status}
    ).withColumn(PARTITION_MONTH, target_month)


def is_reassigned() -> Column:
    """Return whether a trip's ``verdict`` reassigns it to another month's partition."""
    return F.col("verdict").isin("late", "early")


def multiset_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return rows whose occurrence counts differ, with ``balance`` as the ``left`` count minus the ``right`` count."""
    signed = left.withColumn("balance", F.lit(1)).unionByName(
        right.withColumn("balance", F.lit(-1))
    )
    return (
        signed.groupBy(*left.columns)
        .agg(F.sum("balance").alias("balance"))
        .filter(F.col("balance") != 0)
    )
