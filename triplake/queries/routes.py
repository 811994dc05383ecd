"""Route and origin-destination queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake.analytics import routes
from triplake.lake import Lake
from triplake.queries.common import (
    IS_PAID_SQL,
    RAW_DURATION_SECONDS_SQL,
    RAW_POSITIVE_DURATION_SQL,
    DURATION_SECONDS_SQL,
    POSITIVE_DURATION_SQL,
    TRUSTED_TRIPS_SQL,
    read_conformed_trips,
    total_sql,
    trusted,
    with_raw_names,
    zones,
)
from triplake.queries.discovery import all_trips_union
from triplake.schemas import PARTITION_MONTH

_HAS_ROUTE = "pulocationid IS NOT NULL AND dolocationid IS NOT NULL"


def zone_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly origin-destination matrix of trips, minutes and revenue, and return the stored table."""
    table = Lake.scratch(spark).analytics.table("zone_flow_matrix")
    matrix_df = routes.flow_matrix(trusted(spark, data_dir))
    table.replace(matrix_df.hint("rebalance", PARTITION_MONTH))
    return table.read().select(*matrix_df.columns)


ZONE_FLOW_MATRIX_SQL = f"""
SELECT *, n_trips / sum(n_trips) OVER (PARTITION BY partition_dt, pickup_neighborhood, pickup_zone) AS origin_share
FROM (
    SELECT partition_dt, pickup_neighborhood, pickup_zone, dropoff_neighborhood, dropoff_zone, count(*) AS n_trips,
           avg({DURATION_SECONDS_SQL}) / 60 AS avg_minutes, {total_sql(f"if({IS_PAID_SQL}, total_amount, 0)")} AS revenue
    FROM ({TRUSTED_TRIPS_SQL}) WHERE {POSITIVE_DURATION_SQL} GROUP BY ALL
)
"""


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return p50, p90 and p99 trip durations per route, for rush-hour and off-peak trips."""
    return routes.duration_percentiles(read_conformed_trips(spark, data_dir))


ROUTE_DURATION_PERCENTILES_SQL = f"""
SELECT pulocationid, dolocationid,
       isodow(tpep_pickup_datetime) <= 5
           AND (hour(tpep_pickup_datetime) BETWEEN 7 AND 9 OR hour(tpep_pickup_datetime) BETWEEN 16 AND 19) AS rush,
       count(*) AS n_trips, quantile_cont({RAW_DURATION_SECONDS_SQL}, 0.5) AS p50_seconds,
       quantile_cont({RAW_DURATION_SECONDS_SQL}, 0.9) AS p90_seconds, quantile_cont({RAW_DURATION_SECONDS_SQL}, 0.99) AS p99_seconds
FROM yellow_trips WHERE {RAW_POSITIVE_DURATION_SQL} AND {RAW_DURATION_SECONDS_SQL} <= 10800 AND {_HAS_ROUTE} GROUP BY ALL HAVING n_trips >= 5
"""


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fare outliers relative to the route median, which the static quality rules do not catch."""
    return with_raw_names(routes.fare_outliers(read_conformed_trips(spark, data_dir)))


ROUTE_FARE_OUTLIERS_SQL = f"""
WITH priced AS (
    SELECT * FROM yellow_trips WHERE {_HAS_ROUTE} AND isfinite(fare_amount) AND fare_amount > 0
), usual AS (
    SELECT pulocationid, dolocationid, list_sort(list(fare_amount))[(count(*) + 1) // 2] AS median_fare,
           count(*) AS route_trips
    FROM priced GROUP BY ALL HAVING route_trips >= 10
)
SELECT source_month, tpep_pickup_datetime, pulocationid, dolocationid, fare_amount, median_fare, route_trips,
       CASE WHEN fare_amount > 4 * median_fare THEN 'high' WHEN fare_amount < median_fare / 4 THEN 'low' END AS side
FROM priced JOIN usual USING (pulocationid, dolocationid) WHERE side IS NOT NULL
"""


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.2% of trips across all services."""
    return routes.frequent_routes(all_trips_union(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by PageRank on the origin-destination graph."""
    return routes.location_page_rank(read_conformed_trips(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-pairs shortest travel times between locations, including pairs with no direct trips."""
    return routes.travel_times(read_conformed_trips(spark, data_dir))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into service areas: communities that are densely connected by trips."""
    return routes.service_areas(
        read_conformed_trips(spark, data_dir), zones(spark, data_dir)
    )
