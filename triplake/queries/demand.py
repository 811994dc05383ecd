"""Analyze trip demand by time, location and service."""

from __future__ import annotations

from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from triplake.analytics import demand, services
from triplake.queries.common import (
    ALL_TRIPS_SQL,
    RAW_POSITIVE_DURATION_SQL,
    DURATION_SECONDS_SQL,
    POSITIVE_DURATION_SQL,
    TRUSTED_TRIPS_SQL,
    read_conformed_trips,
    trusted,
    zones,
)
from triplake.queries.discovery import all_trips_union
from triplake.queries.marts import TRIP_PEAK_ZONES_SQL
from triplake.schemas import DATASETS, PICKUP_ZONE_COLUMNS
from triplake.sources.inputs import read_input

_LABEL_COLUMNS = ", ".join(PICKUP_ZONE_COLUMNS)


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten busiest pickup zones and their share of that month's trips."""
    return demand.top_pickup_zones(trusted(spark, data_dir))


TOP_PICKUP_ZONES_SQL = f"""
SELECT partition_dt, {_LABEL_COLUMNS}, trips_per_zone,
       CAST(rank() OVER (PARTITION BY partition_dt ORDER BY trips_per_zone DESC) AS INTEGER) AS zone_rank,
       trips_per_zone / sum(trips_per_zone) OVER (PARTITION BY partition_dt) AS trip_share
FROM ({TRIP_PEAK_ZONES_SQL}) QUALIFY zone_rank <= 10
"""


def zone_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak hour of each pickup zone, separately for weekdays and weekends."""
    return demand.zone_peak_hour(trusted(spark, data_dir))


ZONE_PEAK_HOUR_SQL = f"""
WITH hours AS (
    SELECT {_LABEL_COLUMNS}, if(isodow(pickup_datetime) > 5, 'weekend', 'weekday') AS day_type,
           strftime(pickup_datetime, '%H:00:00') AS trip_hour, count(*) AS peak_trips
    FROM ({TRUSTED_TRIPS_SQL}) WHERE {POSITIVE_DURATION_SQL} GROUP BY ALL
)
SELECT {_LABEL_COLUMNS}, day_type, CAST(sum(peak_trips) OVER place AS BIGINT) AS n_trips, trip_hour, peak_trips,
       peak_trips / n_trips AS peak_share
FROM hours WINDOW place AS (PARTITION BY {_LABEL_COLUMNS}, day_type)
QUALIFY row_number() OVER (place ORDER BY peak_trips DESC, trip_hour) = 1
"""


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup count and average speed by borough, day of week and hour."""
    return demand.weekday_hour_demand(trusted(spark, data_dir))


WEEKDAY_HOUR_DEMAND_SQL = f"""
WITH trips AS (
    SELECT pickup_neighborhood, (isodow(pickup_datetime) - 1) * 24 + hour(pickup_datetime) AS hour_of_week,
           trip_distance, {DURATION_SECONDS_SQL} AS seconds, trip_distance > 0 AND trip_distance <= 100 AND seconds <= 10800 AS sane
    FROM ({TRUSTED_TRIPS_SQL}) WHERE {POSITIVE_DURATION_SQL}
), padded AS (
    SELECT * FROM trips
    UNION ALL BY NAME
    SELECT pickup_neighborhood, unnest(range(168)) AS hour_of_week FROM (SELECT DISTINCT pickup_neighborhood FROM trips)
)
SELECT pickup_neighborhood, CAST(hour_of_week // 24 + 1 AS INTEGER) AS day_of_week,
       CAST(hour_of_week % 24 AS INTEGER) AS hour_of_day, count(seconds) AS n_trips,
       sum(trip_distance) FILTER (sane) / (sum(seconds) FILTER (sane) / 3600) AS speed_mph
FROM padded GROUP BY ALL
"""


def daily_demand_spikes(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2023, 1, 29),
    end_date: date = date(2024, 12, 31),
) -> DataFrame:
    """Find days when a location's pickups at least doubled or halved versus its trailing 4-week same-weekday mean."""
    return demand.daily_spikes(
        read_conformed_trips(spark, data_dir), start_date, end_date
    )


DAILY_DEMAND_SPIKES_SQL = f"""
WITH days AS (
    SELECT pulocationid, CAST(tpep_pickup_datetime AS DATE) AS trip_date, count(*) AS n
    FROM yellow_trips WHERE {RAW_POSITIVE_DURATION_SQL} AND pulocationid IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT pulocationid, CAST(unnest(range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY)) AS DATE) AS trip_date
    FROM (SELECT DISTINCT pulocationid FROM days)
)
SELECT pulocationid, trip_date, coalesce(n, 0) AS n_trips,
       sum(n) OVER (PARTITION BY pulocationid, isodow(trip_date) ORDER BY trip_date
                    ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) / 4 AS baseline,
       CASE WHEN n_trips >= 2 * baseline THEN 'spike' WHEN 2 * n_trips <= baseline THEN 'slump' END AS kind
FROM calendar LEFT JOIN days USING (pulocationid, trip_date)
QUALIFY trip_date >= DATE '2023-01-29' AND baseline >= 1 AND kind IS NOT NULL
"""


def zone_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dropoffs with pickups per location and hour to show taxi surpluses and shortages."""
    return demand.hourly_balance(read_conformed_trips(spark, data_dir))


ZONE_HOURLY_BALANCE_SQL = f"""
WITH ends AS (
    SELECT unnest([pulocationid, dolocationid]) AS locationid, unnest([false, true]) AS arrives,
           date_trunc('hour', unnest([tpep_pickup_datetime, tpep_dropoff_datetime])) AS hour_start
    FROM yellow_trips WHERE {RAW_POSITIVE_DURATION_SQL}
), hours AS (
    SELECT locationid, hour_start, count(*) FILTER (NOT arrives) AS n_pickups, count(*) FILTER (arrives) AS n_dropoffs
    FROM ends WHERE locationid IS NOT NULL GROUP BY ALL
)
SELECT *, n_dropoffs - n_pickups AS net_arrivals,
       CAST(sum(net_arrivals) OVER (PARTITION BY locationid, CAST(hour_start AS DATE) ORDER BY hour_start) AS BIGINT)
           AS day_balance
FROM hours
"""


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per day, which is that day's minimum fleet size."""
    return demand.peak_concurrent_trips(read_conformed_trips(spark, data_dir))


PEAK_TRIPS_IN_PROGRESS_SQL = f"""
WITH changes AS (
    SELECT unnest([tpep_pickup_datetime, tpep_dropoff_datetime, date_trunc('day', tpep_pickup_datetime)]) AS instant,
           unnest([1, -1, 0]) AS change
    FROM yellow_trips WHERE {RAW_POSITIVE_DURATION_SQL}
), levels AS (
    SELECT *, CAST(sum(change) OVER (ORDER BY instant) AS BIGINT) AS under_way FROM changes
)
SELECT CAST(instant AS DATE) AS trip_date, count(*) FILTER (change = 1) AS n_started, max(under_way) AS peak_trips,
       first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels GROUP BY trip_date HAVING n_started > 0
"""


def service_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip counts of the four services and the taxi market share by borough and month."""
    return services.service_share(
        all_trips_union(spark, data_dir), zones(spark, data_dir)
    )


SERVICE_SHARE_SQL = f"""
SELECT source_month, borough, {", ".join(f"count(*) FILTER (dataset = '{name}') AS n_{name}" for name in DATASETS)},
       (n_yellow + n_green) / count(*) AS taxi_share
FROM ({ALL_TRIPS_SQL})
LEFT JOIN (SELECT locationid, min(borough) AS borough FROM zone_lookup GROUP BY ALL) ON locationid = pulocationid
WHERE {POSITIVE_DURATION_SQL} GROUP BY source_month, borough
"""


def dispatch_base_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly trip count and active days of each dispatching base across both for-hire datasets."""
    return services.base_activity(all_trips_union(spark, data_dir, ("fhv", "fhvhv")))


DISPATCH_BASE_ACTIVITY_SQL = f"""
SELECT source_month,
       nullif(translate(trim(dispatching_base_num, ' '), '{ascii_lowercase}', '{ascii_uppercase}'), '') AS base_num,
       count(*) AS n_trips, count(*) FILTER (dataset = 'fhvhv') AS n_high_volume,
       count(DISTINCT day(pickup_datetime)) FILTER (strftime(pickup_datetime, '%Y-%m') = source_month) AS n_active_days,
       count(pulocationid) / count(*) AS located_share
FROM ({ALL_TRIPS_SQL}) WHERE dataset IN ('fhv', 'fhvhv') GROUP BY ALL
"""


def hail_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ride-hailing wait time statistics by operator, pickup location and hour of day."""
    return services.wait_times(read_input(spark, data_dir, "fhvhv_trips"))


HAIL_WAIT_TIMES_SQL = """
SELECT hvfhs_license_num, pulocationid, CAST(hour(request_datetime) AS INTEGER) AS hour_of_day, count(*) AS n_trips,
       count(*) FILTER (wait < 0) AS n_early, count(*) FILTER (wait > 600) AS n_long,
       avg(wait) FILTER (wait >= 0) AS avg_wait_seconds, quantile_cont(wait, 0.9) FILTER (wait >= 0) AS p90_wait_seconds
FROM (SELECT *, (epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 1e6 AS wait FROM fhvhv_trips)
WHERE wait IS NOT NULL GROUP BY ALL
"""
