"""Prepare the zone lookup table and join it to trips by pickup and dropoff location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions.values import quoted
from triplake.operators.joins import is_broadcastable, lookup
from triplake.schemas import ZONE_TYPES

_LABEL_COLUMNS = ("borough", "zone", "service_zone")


def cast_zones(zones: DataFrame) -> DataFrame:
    """Select the four zone columns and cast them to their declared types."""
    return zones.selectExpr(
        *(
            f"try_cast({name} AS {dtype}) AS {name}"
            for name, dtype in ZONE_TYPES.items()
        )
    )


def join_zone(
    trips: DataFrame,
    zones: DataFrame,
    location_col: str,
    role: str,
    small: bool | None = None,
) -> DataFrame:
    """Add ``<role>_neighborhood``, ``<role>_zone`` and ``<role>_service_zone`` by joining on ``location_col``.

    This is an inner ``lookup``: a null or unmatched ID drops the trip, and a duplicate zone ID duplicates it.
    """
    label_columns = (f"{role}_neighborhood", f"{role}_zone", f"{role}_service_zone")
    joined_df = lookup(
        trips,
        zones.selectExpr(*ZONE_TYPES).toDF(location_col, *label_columns),
        [location_col],
        small=small,
    )
    return joined_df.selectExpr(*map(quoted, (*trips.columns, *label_columns)))


def join_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add pickup and dropoff labels. A small zone table is broadcast once for both joins, so trips aren't shuffled."""
    zones = cast_zones(zones)
    broadcastable = is_broadcastable(zones)
    with_pickup_df = join_zone(trips, zones, "pulocationid", "pickup", broadcastable)
    return join_zone(with_pickup_df, zones, "dolocationid", "dropoff", broadcastable)


def deduplicate_zones(zones: DataFrame) -> DataFrame:
    """Trim labels and keep the first row per ID in label order, nulls last, to prevent join fan-out."""
    trimmed_df = cast_zones(zones).withColumns(
        {label: F.trim(label) for label in _LABEL_COLUMNS}
    )
    sort_key = F.struct(
        *(
            expr
            for label in _LABEL_COLUMNS
            for expr in (F.col(label).isNull(), F.col(label))
        )
    )
    deduplicated_df = trimmed_df.groupBy("locationid").agg(
        F.min_by(F.struct(*_LABEL_COLUMNS), sort_key).alias("labels")
    )
    return deduplicated_df.select("locationid", "labels.*")


def zone_summary(zones: DataFrame) -> DataFrame:
    """Return the row count (``n_matches``) and minimum ``borough`` for each non-null ``locationid``."""
    non_null_df = zones.filter(F.col("locationid").isNotNull())
    return non_null_df.groupBy("locationid").agg(
        F.count("*").alias("n_matches"), F.min("borough").alias("borough")
    )
