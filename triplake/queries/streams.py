"""Streaming queries. Each replays the full history in three batches, stopping and restarting between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake.lake import Lake
from triplake.operators.marts import COST_MART
from triplake.queries.common import RAW_POSITIVE_DURATION_SQL, pages, yellow, zones
from triplake.queries.quality import FLAGGED_TRIPS_SQL
from triplake.schemas import PARTITION_MONTH, SOURCE_MONTH, YELLOW, YELLOW_RAW_TYPES
from triplake.streaming import demand, loads
from triplake.streaming.feed import LAST_BATCH
from triplake.streaming.replay import replay_pages, replay_trips

ACCEPTED_TRIPS_SQL = """
SELECT * FROM yellow_trips
WHERE tpep_pickup_datetime >= strptime(source_month, '%Y-%m') - INTERVAL 3 DAY
  AND tpep_pickup_datetime < strptime(source_month, '%Y-%m') + INTERVAL 1 MONTH + INTERVAL 1 DAY
"""


def stream_trusted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trusted table as raw files arrive, exactly once across restarts, and return it."""
    table = Lake.scratch(spark).trusted.table(YELLOW)
    zones_df = zones(spark, data_dir)
    replay_trips(
        yellow(spark, data_dir), lambda feed: loads.load_trusted(feed, zones_df, table)
    )
    return table.read()


def stream_cost_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the cost mart as trips arrive, and return it."""
    mart = Lake.scratch(spark).analytics.table(COST_MART)
    zones_df = zones(spark, data_dir)
    replay_trips(
        yellow(spark, data_dir),
        lambda feed: loads.maintain_cost_mart(feed, zones_df, mart),
    )
    return mart.read()


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the anomaly rules as trips arrive, and flag days on which more than 10% of trips fail a rule."""
    alerts_table = Lake.scratch(spark).analytics.table("quality_alerts", "trip_year")
    zones_df = zones(spark, data_dir)
    replay_trips(
        yellow(spark, data_dir),
        lambda feed: loads.monitor_quality(feed, zones_df, alerts_table),
    )
    return alerts_table.read().drop(alerts_table.partition_by)


STREAM_QUALITY_ALERTS_SQL = f"""
SELECT CAST(pickup_datetime AS DATE) AS trip_date, count(*) AS n_trips, count(*) FILTER (bad) AS n_bad,
       10 * n_bad > n_trips AS alert
FROM ({FLAGGED_TRIPS_SQL}) GROUP BY trip_date
"""


def stream_trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming trips, regardless of how late duplicates arrive, and return the stored table."""
    table = Lake.scratch(spark).trusted.table(f"{YELLOW}_distinct", "pickup_month")
    replay_trips(
        yellow(spark, data_dir), lambda feed: loads.deduplicate_trips(feed, table)
    )
    return table.read().drop(table.partition_by)


STREAM_TRIP_DEDUP_SQL = f"""
SELECT min(source_month) AS source_month, {", ".join(YELLOW_RAW_TYPES)} FROM yellow_trips GROUP BY ALL
"""


def stream_link_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the trip files listed in incoming page snapshots, and return the registry."""
    registry_table = Lake.scratch(spark).raw.table("published_files", "part")
    replay_pages(
        pages(spark, data_dir),
        lambda feed: loads.maintain_link_registry(feed, registry_table),
    )
    return loads.read_link_registry(registry_table)


def stream_hourly_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming pickups per location and clock hour, quarantining misdated trips, and return the counts."""
    lake = Lake.scratch(spark)
    counts_table = lake.analytics.table("hourly_pickups")
    quarantine_table = lake.trusted.table("misdated_trips", SOURCE_MONTH)
    replay_trips(
        yellow(spark, data_dir),
        lambda feed: demand.count_hourly_pickups(feed, counts_table, quarantine_table),
    )
    return counts_table.read().drop(PARTITION_MONTH, LAST_BATCH)


STREAM_HOURLY_ZONE_COUNTS_SQL = f"""
SELECT pulocationid, date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS n_trips
FROM ({ACCEPTED_TRIPS_SQL}) WHERE {RAW_POSITIVE_DURATION_SQL} GROUP BY ALL
"""


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize pickups by location as trips arrive, and return the busy sessions, including open ones."""
    analytics = Lake.scratch(spark).analytics
    slots_table = analytics.table("pickup_slots")
    sessions_table = analytics.table("busy_spells")
    replay_trips(
        yellow(spark, data_dir),
        lambda feed: demand.track_busy_sessions(feed, slots_table, sessions_table),
    )
    return sessions_table.read().drop(PARTITION_MONTH)


STREAM_ZONE_BUSY_SPELLS_SQL = f"""
WITH pickups AS (
    SELECT pulocationid, tpep_pickup_datetime AS pickup,
           pickup > lag(pickup) OVER (PARTITION BY pulocationid ORDER BY pickup) + INTERVAL 15 MINUTE AS after_pause
    FROM ({ACCEPTED_TRIPS_SQL}) WHERE pulocationid IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY pulocationid ORDER BY pickup) AS spell FROM pickups
)
SELECT pulocationid, min(pickup) AS first_pickup, max(pickup) AS last_pickup, count(*) AS n_trips
FROM numbered GROUP BY pulocationid, spell HAVING n_trips >= 3
"""
