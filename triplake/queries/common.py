"""Input readers and reference SQL fragments shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake.lake import Lake
from triplake.operators.conform import conform, trusted_trips
from triplake.plans.trusted import load_trips
from triplake.schemas import (
    MONEY_COLUMNS,
    SOURCE_MONTH,
    YELLOW,
    YELLOW_COLUMN_MAPPINGS,
    ZONE_LOOKUP,
    ZONE_TYPES,
    to_ddl,
)
from triplake.sources import catalog
from triplake.sources.inputs import get_input_path, read_input
from triplake.sources.tables import Table
from triplake.sources.web import RecordedSite


def yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw yellow trips for all months."""
    return read_input(spark, data_dir, "yellow_trips")


def read_conformed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all yellow trips with the trusted column names, keeping the location IDs and ``source_month``."""
    return conform(yellow(spark, data_dir), YELLOW_COLUMN_MAPPINGS, keep=[SOURCE_MONTH])


def with_raw_names(df: DataFrame) -> DataFrame:
    """Restore the raw yellow names of the two timestamp columns, for results that reference raw rows."""
    return df.withColumnsRenamed(
        {
            field.name: field.source
            for field in YELLOW_COLUMN_MAPPINGS
            if field.name != field.source
        }
    )


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup table."""
    return read_input(spark, data_dir, "zone_lookup")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshots of the publishers' download pages."""
    return read_input(spark, data_dir, "index_pages")


def site(spark: SparkSession, data_dir: str) -> RecordedSite:
    """Return a site that replays recorded HTTP responses from the publishers' servers."""
    return RecordedSite(read_input(spark, data_dir, "remote_files"))


def trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trusted yellow trips, computed on the fly so that a query reads only the raw columns it needs."""
    return trusted_trips(yellow(spark, data_dir), zones(spark, data_dir))


def load_trusted_table(lake: Lake, data_dir: str) -> Table:
    """Load all months of yellow trips into the lake's trusted table and return the table."""
    table = lake.trusted.table(YELLOW)
    load_trips(yellow(table.spark, data_dir), zones(table.spark, data_dir), table)
    return table


def register_zones(lake: Lake, data_dir: str) -> str:
    """Register the zone lookup table in the lake's raw database and return its catalog name."""
    raw = lake.raw
    path = get_input_path(data_dir, "zone_lookup")
    raw.create()
    catalog.register_external_table(
        raw.spark, raw.database, ZONE_LOOKUP, to_ddl(ZONE_TYPES), path
    )
    return catalog.table_name(raw.database, ZONE_LOOKUP)


def finite_sql(value: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def integer_sql(value: str) -> str:
    """Build SQL that truncates a value toward zero, yielding null if it doesn't fit a 32-bit integer."""
    return f"TRY_CAST(trunc({value}) AS INTEGER)"


def decimal_sql(amount: str) -> str:
    """Build SQL that casts a finite amount to a decimal with scale 6."""
    return f"CAST(CAST({finite_sql(amount)} AS VARCHAR) AS DECIMAL(30, 6))"


def total_sql(amount: str) -> str:
    """Build SQL for the exact sum of the amounts, rounded to cents."""
    return f"CAST(round(sum({decimal_sql(amount)}), 2) AS DOUBLE)"


def mean_sql(amount: str) -> str:
    """Build SQL for the exact mean of positive amounts, rounded to cents."""
    sum_micros = f"CAST(sum({decimal_sql(amount)}) * 1000000 AS HUGEINT)"
    return f"(({sum_micros} + 5000 * count(*)) // (10000 * count(*)) / 100e0)"


def trusted_sql(
    trips: str = "yellow_trips", time_prefix: str = "tpep", zones: str = "zone_lookup"
) -> str:
    """Build SQL that transforms a relation of raw trips into trusted rows."""
    return f"""
    SELECT vendorid, {time_prefix}_pickup_datetime AS pickup_datetime,
           {time_prefix}_dropoff_datetime AS dropoff_datetime, {integer_sql("passenger_count")} AS passenger_count,
           trip_distance, {integer_sql("ratecodeid")} AS rate_code_id, store_and_fwd_flag,
           origin.borough AS pickup_neighborhood, origin.zone AS pickup_zone,
           origin.service_zone AS pickup_service_zone, destination.borough AS dropoff_neighborhood,
           destination.zone AS dropoff_zone, destination.service_zone AS dropoff_service_zone,
           TRY_CAST(trunc(CAST(payment_type AS DOUBLE)) AS INTEGER) AS payment_type,
           {", ".join(MONEY_COLUMNS)}, source_month AS partition_dt
    FROM {trips}
    JOIN {zones} origin ON origin.locationid = pulocationid
    JOIN {zones} destination ON destination.locationid = dolocationid
    """


TRUSTED_TRIPS_SQL = trusted_sql()

IS_PAID_SQL = "isfinite(total_amount) AND total_amount > 0"
POSITIVE_DURATION_SQL = "dropoff_datetime > pickup_datetime"
RAW_POSITIVE_DURATION_SQL = "tpep_dropoff_datetime > tpep_pickup_datetime"
DURATION_SECONDS_SQL = (
    "((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6)"
)
RAW_DURATION_SECONDS_SQL = (
    "((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6)"
)

ALL_TRIPS_SQL = """
SELECT 'yellow' AS dataset, source_month, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, pulocationid, dolocationid, trip_distance, fare_amount, tip_amount,
       vendorid, CAST(NULL AS VARCHAR) AS dispatching_base_num
FROM yellow_trips
UNION ALL
SELECT 'green', source_month, lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid, trip_distance,
       fare_amount, tip_amount, vendorid, NULL
FROM green_trips
UNION ALL
SELECT 'fhv', source_month, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, NULL, NULL, NULL, NULL,
       dispatching_base_num
FROM fhv_trips
UNION ALL
SELECT 'fhvhv', source_month, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, trip_miles,
       base_passenger_fare, tips, NULL, dispatching_base_num
FROM fhvhv_trips
"""

LATEST_REISSUES_SQL = "SELECT * FROM yellow_reissues QUALIFY revision = max(revision) OVER (PARTITION BY source_month)"

CURRENT_TRIPS_SQL = f"""
    {LATEST_REISSUES_SQL}
    UNION ALL BY NAME
    SELECT *, 0 AS revision FROM yellow_trips WHERE source_month NOT IN (SELECT source_month FROM yellow_reissues)
"""
