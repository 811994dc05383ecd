"""Event-time demand metrics from a stream of trips: hourly counts and busy sessions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triplake.functions import clock
from triplake.operators.marts import has_positive_duration
from triplake.schemas import PARTITION_MONTH, SOURCE_MONTH
from triplake.sources.tables import Table
from triplake.streaming.feed import FileFeed

DAYS_BEFORE_MONTH = 3
DAYS_AFTER_MONTH = 1

_PICKUP_TIME_COLUMN = "tpep_pickup_datetime"


def is_pickup_in_range() -> Column:
    """Check whether the pickup date is between three days before its source month and one day after it."""
    first_day = F.concat(SOURCE_MONTH, F.lit("-01")).try_cast("date")
    earliest = F.date_sub(first_day, DAYS_BEFORE_MONTH)
    latest = F.date_add(F.last_day(first_day), DAYS_AFTER_MONTH)
    return (
        F.col(_PICKUP_TIME_COLUMN)
        .cast("date")
        .between(earliest, latest)
        .eqNullSafe(True)
    )


def count_hourly_pickups(
    feed: FileFeed, counts_table: Table, quarantine_table: Table
) -> list[StreamingQuery]:
    """Count positive-duration trips per pickup location and hour, and quarantine trips with out-of-range pickups.

    An hour is written as soon as it has a trip and is updated by later batches. Months may arrive in any order.
    """
    positive_duration_df = feed.read().filter(
        has_positive_duration(_PICKUP_TIME_COLUMN, "tpep_dropoff_datetime")
    )
    return [
        feed.accumulate_to(
            counts_table,
            _assign_time_slots(positive_duration_df, "1 hour", "hour_start"),
            {"n_trips": F.sum},
        ),
        feed.append_to(quarantine_table, feed.read().filter(~is_pickup_in_range())),
    ]


def track_busy_sessions(
    feed: FileFeed,
    slots_table: Table,
    sessions_table: Table,
    gap_minutes: int = 15,
    min_trips: int = 3,
) -> StreamingQuery:
    """Maintain per-location sessions of at least ``min_trips`` pickups with no gap longer than ``gap_minutes``.

    Spark's session windows would send all of a location's trips to one task and emit a session only after it closes.
    Instead, pickups are pre-aggregated in ``slots_table`` and the slots are merged into sessions. A slot is one gap
    long, so it can't span two sessions. With the default gap, a location has at most 96 slots a day regardless of
    volume. Months may arrive in any order.
    """
    gap = timedelta(minutes=gap_minutes)
    trips_df = feed.read().filter(F.col("pulocationid").isNotNull())
    pickup_bounds = (
        F.col(_PICKUP_TIME_COLUMN).alias(name)
        for name in ("first_pickup", "last_pickup")
    )
    pickups_df = _assign_time_slots(
        trips_df, f"{gap_minutes} minutes", "slot_start", *pickup_bounds
    )
    sessions_table.ensure(pickups_df.drop("slot_start").schema)

    def rebuild_sessions(updates_df: DataFrame) -> None:
        sessions_table.finish_rewrites()
        # A session with too few trips to be stored started less than min_trips gaps before the earliest update.
        lookback_start = (
            updates_df.agg(F.min("slot_start")).first()[0] - min_trips * gap
        )
        open_session_start = (
            sessions_table.read()
            .filter(F.col("last_pickup") >= _to_timestamp_literal(lookback_start))
            .agg(F.min("first_pickup"))
            .first()[0]
        )
        start = min(lookback_start, open_session_start or lookback_start).replace(
            day=1, hour=0, minute=0, second=0, microsecond=0
        )
        recent_slots_df = slots_table.read().filter(
            F.col(PARTITION_MONTH) >= _format_month(start - 2 * gap)
        )
        sessions_df = merge_slots_into_sessions(
            recent_slots_df.filter(
                F.col("last_pickup") >= _to_timestamp_literal(start - gap)
            ),
            gap,
        )
        sessions_df = sessions_df.filter(
            (F.col("n_trips") >= min_trips)
            & (F.col("first_pickup") >= _to_timestamp_literal(start))
        )
        stale_months = [
            month
            for month in sessions_table.partitions()
            if month >= _format_month(start)
        ]
        sessions_table.rewrite(
            sessions_df.withColumn(
                PARTITION_MONTH,
                clock.month_label(clock.month_index_from_time("first_pickup")),
            ),
            stale_months,
        )

    return feed.accumulate_to(
        slots_table,
        pickups_df,
        {"first_pickup": F.min, "last_pickup": F.max, "n_trips": F.sum},
        rebuild_sessions,
    )


def merge_slots_into_sessions(slots_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each location's consecutive slots into sessions when their pickups are at most ``gap`` apart."""
    location_window = Window.partitionBy("pulocationid").orderBy("first_pickup")
    is_new_session = F.col("first_pickup") - F.lag("last_pickup").over(
        location_window
    ) > F.lit(gap)
    return (
        slots_df.withColumn("follows_pause", is_new_session)
        .withColumn("spell", F.count_if("follows_pause").over(location_window))
        .groupBy("pulocationid", "spell")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("n_trips").alias("n_trips"),
        )
        .drop("spell")
    )


def _assign_time_slots(
    trips_df: DataFrame, duration: str, slot_column: str, *extra_columns: Column
) -> DataFrame:
    """Return each in-range trip with its location, slot start, the month of that start and ``n_trips`` set to 1."""
    slot_start = clock.slot_start(_PICKUP_TIME_COLUMN, duration).alias(slot_column)
    trip_count = F.lit(1).cast("bigint").alias("n_trips")
    slotted_df = trips_df.filter(is_pickup_in_range()).select(
        "pulocationid", slot_start, *extra_columns, trip_count
    )
    return slotted_df.withColumn(
        PARTITION_MONTH, clock.month_label(clock.month_index_from_time(slot_column))
    )


def _to_timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def _format_month(timestamp: datetime) -> str:
    return f"{timestamp.year:04}-{timestamp.month:02}"
