"""Trip route, duration and plausibility definitions shared by reports and models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions.clock import seconds_between
from triplake.functions.values import all_not_null
from triplake.operators.marts import has_positive_duration

ROUTE_KEYS = ("pulocationid", "dolocationid")

MAX_HOURS = 3
MAX_MILES = 100


def trip_seconds() -> Column:
    """Return the wall-clock trip duration in seconds."""
    return seconds_between("pickup_datetime", "dropoff_datetime")


def has_route() -> Column:
    """Return whether both location IDs are non-null. They need not exist in the zone table."""
    return all_not_null(*ROUTE_KEYS)


def has_plausible_duration() -> Column:
    """Return whether the duration is positive and at most three hours. Longer trips indicate a meter left running."""
    return has_positive_duration() & (
        F.col("dropoff_datetime") - F.col("pickup_datetime")
        <= F.expr(f"INTERVAL {MAX_HOURS} HOURS")
    )


def has_plausible_distance() -> Column:
    """Return whether the distance is positive and at most 100 miles."""
    return (F.col("trip_distance") > 0) & (F.col("trip_distance") <= MAX_MILES)


def route_durations(trips: DataFrame) -> DataFrame:
    """Keep trips with a route and a plausible duration, and add ``duration_seconds``."""
    return trips.filter(has_route() & has_plausible_duration()).withColumn(
        "duration_seconds", trip_seconds()
    )
