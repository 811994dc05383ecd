"""Propagate zone lookup corrections to the trusted table and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.lake import Layer
from triplake.operators.changes import multiset_diff
from triplake.operators.conform import conform, trusted_trips
from triplake.operators.joins import is_broadcastable, lookup
from triplake.operators.trips import ROUTE_KEYS
from triplake.operators.zones import join_zones, cast_zones
from triplake.plans.delivery import publish_marts
from triplake.schemas import (
    DROPOFF_ZONE_COLUMNS,
    PARTITION_MONTH,
    PICKUP_ZONE_COLUMNS,
    SOURCE_MONTH,
    YELLOW_COLUMN_MAPPINGS,
)
from triplake.sources.tables import REPLACE, Table
from triplake.workspace import materialize, temporary_results


def restate_zones(
    raw_trips: DataFrame,
    new_zones: DataFrame,
    zone_table: Table,
    trusted_table: Table,
    analytics: Layer,
) -> list[str]:
    """Overwrite ``zone_table`` with ``new_zones``, rebuild the affected months and return them.

    Trusted rows have zone labels but no location IDs, so months are rebuilt from the raw trips. The new lookup may
    relabel, add or remove IDs. It is written last, so retrying an interrupted run detects the same months.
    """
    with temporary_results(zone_table.spark):
        new_zones = materialize(cast_zones(new_zones))
        months = _find_changed_months(
            raw_trips, cast_zones(zone_table.read()), new_zones
        )
        if months:
            trusted_table.replace(
                trusted_trips(
                    raw_trips.filter(F.col(SOURCE_MONTH).isin(months)), new_zones
                ),
                months,
            )
            publish_marts(
                trusted_table.read(months), analytics, mode=REPLACE, months=months
            )
        zone_table.replace(new_zones.to(zone_table.read().schema))
    return months


def _find_changed_months(
    raw_trips: DataFrame, old_zones: DataFrame, new_zones: DataFrame
) -> list[str]:
    """Return the months whose trusted rows differ in count or value, comparing only trips at changed locations.

    Row counts per label detect almost all changes. Full rows are read only for months whose counts match, which can
    happen when two IDs swap labels.
    """
    changed_ids = materialize(
        multiset_diff(old_zones, new_zones).select("locationid", F.lit(True)).distinct()
    )
    can_broadcast = is_broadcastable(changed_ids)
    for key in ROUTE_KEYS:
        raw_trips = lookup(
            raw_trips,
            changed_ids.toDF(key, f"{key}_changed"),
            [key],
            "left",
            small=can_broadcast,
        )
    affected_trips = raw_trips.filter(
        F.coalesce(*(f"{key}_changed" for key in ROUTE_KEYS))
    )
    counts_differ = _label_counts_differ(affected_trips, old_zones, new_zones)
    changed_months = [month for month, differ in counts_differ.items() if differ]
    if same_count_months := [
        month for month, differ in counts_differ.items() if not differ
    ]:
        affected_trips = affected_trips.filter(
            F.col(SOURCE_MONTH).isin(same_count_months)
        )
        differences = multiset_diff(
            trusted_trips(affected_trips, old_zones),
            trusted_trips(affected_trips, new_zones),
        )
        changed_months += [
            row[0] for row in differences.select(PARTITION_MONTH).distinct().collect()
        ]
    return sorted(changed_months)


def _label_counts_differ(
    raw_trips: DataFrame, old_zones: DataFrame, new_zones: DataFrame
) -> dict[str, bool]:
    """Return, per month, whether the row count of any pickup/dropoff label pair differs between the lookups.

    Covers months that have trusted rows under either lookup. Both lookups are joined to the same per-route counts,
    which need only one scan of three columns.
    """
    trips = conform(raw_trips, YELLOW_COLUMN_MAPPINGS, keep=[SOURCE_MONTH])
    routes = trips.groupBy(SOURCE_MONTH, *ROUTE_KEYS).agg(F.count("*").alias("n_trips"))
    signed_counts = join_zones(routes, old_zones).unionByName(
        join_zones(routes, new_zones).withColumn("n_trips", -F.col("n_trips"))
    )
    deltas = signed_counts.groupBy(
        SOURCE_MONTH, *PICKUP_ZONE_COLUMNS, *DROPOFF_ZONE_COLUMNS
    ).agg(F.sum("n_trips").alias("balance"))
    return dict(
        deltas.groupBy(SOURCE_MONTH).agg(F.bool_or(F.col("balance") != 0)).collect()
    )
