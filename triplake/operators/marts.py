"""The three monthly marts over trusted trips: cost, peak time and peak zones."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions import money
from triplake.functions.clock import validate_month, hour_label
from triplake.functions.values import is_positive
from triplake.schemas import ALL_MONTHS, PARTITION_MONTH, PICKUP_ZONE_COLUMNS
from triplake.workspace import materialize

COST_MART = "summarized_trip_cost"
PEAK_TIME_MART = "trip_peak_time"
PEAK_ZONES_MART = "trip_peak_zones"
MARTS = (COST_MART, PEAK_TIME_MART, PEAK_ZONES_MART)

# Charges summed in the cost mart. The airport fee is excluded, so the components may not add up to the total.
SUMMED_CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "total_amount",
)


def is_paid() -> Column:
    """Return whether a trip's total amount is finite and positive."""
    return is_positive("total_amount")


def has_positive_duration(
    pickup_col: str = "pickup_datetime", dropoff_col: str = "dropoff_datetime"
) -> Column:
    """Return whether a trip ends strictly after it starts."""
    return F.col(dropoff_col) > F.col(pickup_col)


def filter_paid_trips(trips: DataFrame) -> DataFrame:
    """Keep paid trips for revenue metrics, regardless of duration."""
    return trips.filter(is_paid())


def filter_positive_duration(trips: DataFrame) -> DataFrame:
    """Keep trips with a positive duration for demand metrics, regardless of amount."""
    return trips.filter(has_positive_duration())


def select_month(trusted: DataFrame, month: str = ALL_MONTHS) -> DataFrame:
    """Select one month's partition, or all partitions for ``'full'``."""
    return (
        trusted
        if month == ALL_MONTHS
        else trusted.filter(F.col(PARTITION_MONTH) == validate_month(month))
    )


def summarized_trip_cost(trusted: DataFrame, month: str = ALL_MONTHS) -> DataFrame:
    """Sum each charge and average the total amount of paid trips per month. Also supports streaming input."""
    return (
        filter_paid_trips(select_month(trusted, month))
        .groupBy(PARTITION_MONTH)
        .agg(
            *(money.exact_sum(charge).alias(charge) for charge in SUMMED_CHARGES),
            F.count("*").alias("n_trips"),
        )
        .select(
            *(
                money.to_rounded_double(F.col(charge)).alias(f"sum_{charge}")
                for charge in SUMMED_CHARGES
            ),
            money.mean(F.col("total_amount"), F.col("n_trips")).alias(
                "avg_total_amount"
            ),
            PARTITION_MONTH,
        )
    )


def trip_peak_time(trusted: DataFrame, month: str = ALL_MONTHS) -> DataFrame:
    """Count positive-duration trips per month and pickup hour of the day. Hours without trips are omitted."""
    return _count_by_hour(_select_pickups(trusted, month))


def trip_peak_zones(trusted: DataFrame, month: str = ALL_MONTHS) -> DataFrame:
    """Count positive-duration trips per month and pickup zone. Zone IDs with identical labels are grouped together."""
    return _count_by_zone(_select_pickups(trusted, month))


def parse_mart_names(marts: str | Iterable[str]) -> list[str]:
    """Parse mart names from a list or comma-separated string. Unknown names raise an error instead of being ignored."""
    names = {
        name.strip() for name in (marts.split(",") if isinstance(marts, str) else marts)
    }
    if not names or names - set(MARTS):
        raise ValueError(f"choose marts from {', '.join(MARTS)}; got {sorted(names)}")
    return [name for name in MARTS if name in names]


def build_marts(
    trusted: DataFrame, marts: str | Iterable[str] = MARTS, month: str = ALL_MONTHS
) -> dict[
    str,
    DataFrame,
]:
    """Build the selected marts, keyed by name, scanning each trusted column only once.

    Both peak marts need the two timestamps, by far the largest columns, so they share one materialized aggregate.
    """
    names = parse_mart_names(marts)
    pickups = _select_pickups(trusted, month)
    if PEAK_TIME_MART in names and PEAK_ZONES_MART in names:
        pickups = materialize(
            pickups.groupBy(PARTITION_MONTH, "hour", *PICKUP_ZONE_COLUMNS).agg(
                F.sum("trips").alias("trips")
            )
        )
    builders = {
        COST_MART: lambda: summarized_trip_cost(trusted, month),
        PEAK_TIME_MART: lambda: _count_by_hour(pickups),
        PEAK_ZONES_MART: lambda: _count_by_zone(pickups),
    }
    return {name: builders[name]() for name in names}


def _select_pickups(trusted: DataFrame, month: str) -> DataFrame:
    trips = filter_positive_duration(select_month(trusted, month))
    return trips.withColumns({"hour": F.hour("pickup_datetime"), "trips": F.lit(1)})


def _count_by_hour(pickups: DataFrame) -> DataFrame:
    counts = pickups.groupBy(PARTITION_MONTH, "hour").agg(
        F.sum("trips").alias("trips_per_hour")
    )
    return counts.select(
        hour_label("hour").alias("trip_hour"), "trips_per_hour", PARTITION_MONTH
    )


def _count_by_zone(pickups: DataFrame) -> DataFrame:
    counts = pickups.groupBy(PARTITION_MONTH, *PICKUP_ZONE_COLUMNS).agg(
        F.sum("trips").alias("trips_per_zone")
    )
    return counts.select(*PICKUP_ZONE_COLUMNS, "trips_per_zone", PARTITION_MONTH)
