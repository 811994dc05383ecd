"""Trip demand reports by time and location.

Each report first counts trips by location and time, so partial aggregation reduces even skewed locations before the
shuffle. Window functions then run only on the aggregated counts.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions import clock
from triplake.operators.joins import lookup
from triplake.operators.marts import filter_positive_duration, trip_peak_zones
from triplake.operators.trips import (
    has_plausible_distance,
    has_plausible_duration,
    trip_seconds,
)
from triplake.schemas import PARTITION_MONTH, PICKUP_ZONE_COLUMNS
from triplake.workspace import materialize, temporary_results

HOURS_PER_WEEK = 168
BASELINE_WEEKS = 4


def top_pickup_zones(trusted_trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` pickup zones with their share of its trips. Ties share a rank and are all kept."""
    month_window = Window.partitionBy(PARTITION_MONTH)
    return (
        trip_peak_zones(trusted_trips)
        .select(
            PARTITION_MONTH,
            *PICKUP_ZONE_COLUMNS,
            "trips_per_zone",
            F.rank()
            .over(month_window.orderBy(F.desc("trips_per_zone")))
            .alias("zone_rank"),
            (
                F.col("trips_per_zone") / F.sum("trips_per_zone").over(month_window)
            ).alias("trip_share"),
        )
        .filter(F.col("zone_rank") <= top_n)
    )


def zone_peak_hour(trusted_trips: DataFrame) -> DataFrame:
    """Return each pickup zone's peak hour on weekdays and at weekends, breaking ties by the earliest hour."""
    day_type = (
        F.when(clock.is_weekend("pickup_datetime"), "weekend")
        .otherwise("weekday")
        .alias("day_type")
    )
    return (
        filter_positive_duration(trusted_trips)
        .groupBy(
            *PICKUP_ZONE_COLUMNS, day_type, F.hour("pickup_datetime").alias("hour")
        )
        .count()
        .groupBy(*PICKUP_ZONE_COLUMNS, "day_type")
        .agg(
            F.sum("count").alias("n_trips"),
            clock.hour_label(F.min_by("hour", F.struct(-F.col("count"), "hour"))).alias(
                "trip_hour"
            ),
            F.max("count").alias("peak_trips"),
            (F.max("count") / F.sum("count")).alias("peak_share"),
        )
    )


def weekday_hour_demand(trusted_trips: DataFrame) -> DataFrame:
    """Return trip counts and average speed per pickup borough for all 168 hours of the week, including empty hours."""
    hour_of_week = F.weekday("pickup_datetime") * 24 + F.hour("pickup_datetime")
    is_plausible = has_plausible_distance() & has_plausible_duration()
    miles = F.sum(F.when(is_plausible, F.col("trip_distance")))
    seconds = F.sum(F.when(is_plausible, trip_seconds()))
    hour_stats = F.try_element_at("cells", "hour_of_week")
    return (
        filter_positive_duration(trusted_trips)
        .groupBy("pickup_neighborhood", hour_of_week.alias("hour_of_week"))
        .agg(
            F.struct(
                F.count("*").alias("n_trips"),
                (miles / (seconds / 3600)).alias("speed_mph"),
            ).alias("cell")
        )
        .groupBy("pickup_neighborhood")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour_of_week", "cell"))).alias(
                "cells"
            )
        )
        .withColumn(
            "hour_of_week", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)))
        )
        .select(
            "pickup_neighborhood",
            (F.col("hour_of_week") / 24 + 1).cast("int").alias("day_of_week"),
            F.pmod("hour_of_week", F.lit(24)).alias("hour_of_day"),
            F.coalesce(hour_stats["n_trips"], F.lit(0)).alias("n_trips"),
            hour_stats["speed_mph"].alias("speed_mph"),
        )
    )


def daily_pickups(trips: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count trips per ``pulocationid`` and ``trip_date`` in an inclusive date range, omitting days without trips."""
    start_ts, end_ts = (
        F.lit(day).cast("timestamp_ntz")
        for day in (start_date, end_date + timedelta(days=1))
    )
    pickup = F.col("pickup_datetime")
    return (
        filter_positive_duration(trips)
        .filter(
            F.col("pulocationid").isNotNull() & (pickup >= start_ts) & (pickup < end_ts)
        )
        .groupBy("pulocationid", pickup.cast("date").alias("trip_date"))
        .agg(F.count("*").alias("n_trips"))
    )


def daily_spikes(trips: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Find days when a location's pickups were at least twice or at most half its trailing average for that weekday.

    Each daily count is also exploded onto the four later dates whose baseline includes it. Days without trips
    therefore get a row and can be flagged as slumps without joining a calendar table.
    """
    weeks_ahead = F.col("weeks_ahead")
    n_trips = F.col("n_trips")
    baseline = F.col("baseline")
    return (
        daily_pickups(trips, start_date - timedelta(weeks=BASELINE_WEEKS), end_date)
        .withColumn(
            "weeks_ahead", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_WEEKS)))
        )
        .groupBy(
            "pulocationid", F.date_add("trip_date", weeks_ahead * 7).alias("trip_date")
        )
        .agg(
            F.sum(F.when(weeks_ahead == 0, n_trips).otherwise(0)).alias("n_trips"),
            (F.sum(F.when(weeks_ahead > 0, n_trips)) / BASELINE_WEEKS).alias(
                "baseline"
            ),
        )
        .withColumn(
            "kind",
            F.when(n_trips >= 2 * baseline, "spike").when(
                n_trips <= baseline / 2, "slump"
            ),
        )
        .filter(
            F.col("trip_date").between(start_date, end_date)
            & (baseline >= 1)
            & F.col("kind").isNotNull()
        )
    )


def hourly_balance(trips: DataFrame) -> DataFrame:
    """Count pickups and dropoffs per location and hour, with a daily running total of net arrivals."""
    is_dropoff = F.col("arrives")
    running_day_window = Window.partitionBy(
        "locationid", F.col("hour_start").cast("date")
    ).orderBy("hour_start")
    return (
        filter_positive_duration(trips)
        .withColumn("arrives", F.explode(F.lit([False, True])))
        .withColumn(
            "locationid",
            F.when(is_dropoff, F.col("dolocationid")).otherwise(F.col("pulocationid")),
        )
        .withColumn(
            "time",
            F.when(is_dropoff, F.col("dropoff_datetime")).otherwise(
                F.col("pickup_datetime")
            ),
        )
        .filter(F.col("locationid").isNotNull())
        .withColumn("hour_start", clock.slot_start("time", "1 hour"))
        .groupBy("locationid", "hour_start")
        .agg(
            F.count_if(~is_dropoff).alias("n_pickups"),
            F.count_if(is_dropoff).alias("n_dropoffs"),
        )
        .withColumn("net_arrivals", F.col("n_dropoffs") - F.col("n_pickups"))
        .withColumn("day_balance", F.sum("net_arrivals").over(running_day_window))
    )


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trips and when it was first reached, for each day with pickups.

    Each trip emits a +1 event at pickup and a -1 event at dropoff. Per-minute sums give the concurrency at the start
    of each minute and an upper bound within it. An event-level sweep then runs only on the few minutes that could
    contain the daily peak, which avoids sorting or shuffling the trips.
    """
    events = (
        filter_positive_duration(trips)
        .select(
            F.posexplode(F.array("pickup_datetime", "dropoff_datetime")).alias(
                "end", "instant"
            )
        )
        .select("instant", (1 - 2 * F.col("end")).alias("change"))
        .withColumn("minute", clock.slot_start("instant", "1 minute"))
    )
    with temporary_results(trips.sparkSession) as keep_result:
        candidate_minutes = keep_result(_candidate_peak_minutes(events))
    # The concurrency at the start of a minute may itself be the peak, so add a zero-change event to evaluate it.
    minute_start_events = candidate_minutes.withColumns(
        {"instant": F.col("minute"), "change": F.lit(0)}
    )
    concurrency = F.col("carried_in") + F.sum("change").over(
        Window.partitionBy("minute").orderBy("instant")
    )
    return (
        lookup(events, candidate_minutes, ["minute"])
        .unionByName(minute_start_events)
        .groupBy(*candidate_minutes.columns, "instant")
        .agg(F.sum("change").alias("change"))
        .withColumn("under_way", concurrency)
        .groupBy(F.col("minute").cast("date").alias("trip_date"), "n_started")
        .agg(
            F.max("under_way").alias("peak_trips"),
            F.min_by("instant", F.struct(-F.col("under_way"), "instant")).alias(
                "peak_at"
            ),
        )
    )


def _candidate_peak_minutes(events: DataFrame) -> DataFrame:
    """Return each day's first minute and the minutes that may contain its peak.

    ``carried_in`` is the concurrency at the start of the minute, and ``n_started`` is the day's pickup count.
    """
    minute_totals = materialize(
        events.groupBy("minute").agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("starts"),
        )
    ).withColumn("day", F.col("minute").cast("date"))
    day_window = Window.partitionBy("day")
    change_since_midnight = F.sum("change").over(day_window.orderBy("minute")) - F.col(
        "change"
    )
    candidates = (
        minute_totals.withColumn("rise", change_since_midnight)
        .withColumn("reached", F.max(F.col("rise") + F.col("change")).over(day_window))
        .filter(F.col("rise") + F.col("starts") >= F.col("reached"))
        .select("day", "minute", "rise")
    )
    # This is the only unpartitioned window, and it processes just one row per calendar day.
    midnight_concurrency = F.sum("change").over(Window.orderBy("day")) - F.col("change")
    daily_totals = minute_totals.groupBy("day").agg(
        F.sum("change").alias("change"), F.sum("starts").alias("n_started")
    )
    first_minutes = daily_totals.select(
        "day", F.col("day").cast("timestamp_ntz"), F.lit(0)
    )
    return (
        candidates.union(first_minutes)
        .distinct()
        .join(
            daily_totals.withColumn("at_midnight", midnight_concurrency).filter(
                F.col("n_started") > 0
            ),
            "day",
        )
        .select(
            "minute",
            (F.col("at_midnight") + F.col("rise")).alias("carried_in"),
            "n_started",
        )
    )
