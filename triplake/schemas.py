"""Schemas for the raw and trusted layers, and the column mappings between them."""

from __future__ import annotations

from typing import NamedTuple


class ColumnMapping(NamedTuple):
    """The name, data type and raw source column of a conformed column."""

    name: str
    type: str
    source: str


PARTITION_MONTH = "partition_dt"
SOURCE_MONTH = "source_month"
ALL_MONTHS = "full"

DATASETS = ("yellow", "green", "fhv", "fhvhv")

YELLOW = "yellow_tripdata"
GREEN = "green_tripdata"
ZONE_LOOKUP = "taxi_zone_lookup"

MONEY_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)

# Columns of a monthly yellow taxi file and their usual data types.
YELLOW_RAW_TYPES = {
    "vendorid": "int",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "ratecodeid": "double",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    **dict.fromkeys(MONEY_COLUMNS, "double"),
}

# Trips have no primary key. These raw columns approximate one and are used to match corrections to trips.
TRIP_KEY_COLUMNS = (
    SOURCE_MONTH,
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pulocationid",
    "dolocationid",
)

ZONE_TYPES = {
    "locationid": "bigint",
    "borough": "string",
    "zone": "string",
    "service_zone": "string",
}

PICKUP_ZONE_COLUMNS = ("pickup_neighborhood", "pickup_zone", "pickup_service_zone")
DROPOFF_ZONE_COLUMNS = ("dropoff_neighborhood", "dropoff_zone", "dropoff_service_zone")

TRUSTED_COLUMNS = (
    "vendorid",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "rate_code_id",
    "store_and_fwd_flag",
    *PICKUP_ZONE_COLUMNS,
    *DROPOFF_ZONE_COLUMNS,
    "payment_type",
    *MONEY_COLUMNS,
    PARTITION_MONTH,
)


def build_metered_trip_mappings(timestamp_prefix: str) -> tuple[ColumnMapping, ...]:
    """Build the column mappings for a metered dataset. The datasets differ only in their timestamp column prefix."""
    return (
        ColumnMapping("vendorid", "int", "vendorid"),
        ColumnMapping(
            "pickup_datetime", "timestamp_ntz", f"{timestamp_prefix}_pickup_datetime"
        ),
        ColumnMapping(
            "dropoff_datetime", "timestamp_ntz", f"{timestamp_prefix}_dropoff_datetime"
        ),
        ColumnMapping("passenger_count", "int", "passenger_count"),
        ColumnMapping("trip_distance", "double", "trip_distance"),
        ColumnMapping("rate_code_id", "int", "ratecodeid"),
        ColumnMapping("store_and_fwd_flag", "string", "store_and_fwd_flag"),
        ColumnMapping("pulocationid", "bigint", "pulocationid"),
        ColumnMapping("dolocationid", "bigint", "dolocationid"),
        ColumnMapping("payment_type", "int", "payment_type"),
        *(ColumnMapping(name, "double", name) for name in MONEY_COLUMNS),
    )


YELLOW_COLUMN_MAPPINGS = build_metered_trip_mappings("tpep")
GREEN_COLUMN_MAPPINGS = build_metered_trip_mappings("lpep")


def to_ddl(column_types: dict[str, str]) -> str:
    """Convert a ``{name: type}`` mapping to a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
