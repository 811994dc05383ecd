"""Queries for the monthly marts and the delivery job that publishes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions import money
from triplake.lake import Lake, Layer
from triplake.operators.changes import current_trips
from triplake.operators.conform import trusted_trips
from triplake.operators.marts import (
    COST_MART,
    MARTS,
    PEAK_TIME_MART,
    PEAK_ZONES_MART,
    SUMMED_CHARGES,
    select_month,
)
from triplake.operators.zones import deduplicate_zones
from triplake.plans.delivery import (
    deliver,
    publish_marts,
    refresh_reissued,
    find_stale_months,
)
from triplake.plans.restate import restate_zones
from triplake.queries.common import (
    CURRENT_TRIPS_SQL,
    IS_PAID_SQL,
    POSITIVE_DURATION_SQL,
    TRUSTED_TRIPS_SQL,
    mean_sql,
    load_trusted_table,
    total_sql,
    trusted,
    trusted_sql,
    yellow,
    zones,
)
from triplake.schemas import (
    ALL_MONTHS,
    PARTITION_MONTH,
    PICKUP_ZONE_COLUMNS,
    ZONE_LOOKUP,
)
from triplake.sources.inputs import read_input
from triplake.workspace import materialize

_CURRENT_TRUSTED_SQL = trusted_sql(f"({CURRENT_TRIPS_SQL})")


def summarized_trip_cost(
    spark: SparkSession, data_dir: str, month: str = ALL_MONTHS
) -> DataFrame:
    """Publish and return the cost mart: monthly totals for each charge and the average total amount."""
    return _publish_and_read_mart(spark, data_dir, COST_MART, month)


SUMMARIZED_TRIP_COST_SQL = f"""
SELECT {", ".join(f"{total_sql(charge)} AS sum_{charge}" for charge in SUMMED_CHARGES)},
       {mean_sql("total_amount")} AS avg_total_amount, partition_dt
FROM ({TRUSTED_TRIPS_SQL}) WHERE {IS_PAID_SQL} GROUP BY partition_dt
"""


def trip_peak_time(
    spark: SparkSession, data_dir: str, month: str = ALL_MONTHS
) -> DataFrame:
    """Publish and return the peak time mart: monthly trip counts by pickup hour."""
    return _publish_and_read_mart(spark, data_dir, PEAK_TIME_MART, month)


TRIP_PEAK_TIME_SQL = f"""
SELECT strftime(pickup_datetime, '%H:00:00') AS trip_hour, count(*) AS trips_per_hour, partition_dt
FROM ({TRUSTED_TRIPS_SQL}) WHERE {POSITIVE_DURATION_SQL} GROUP BY ALL
"""


def trip_peak_zones(
    spark: SparkSession, data_dir: str, month: str = ALL_MONTHS
) -> DataFrame:
    """Publish and return the peak zone mart: monthly trip counts by pickup zone."""
    return _publish_and_read_mart(spark, data_dir, PEAK_ZONES_MART, month)


TRIP_PEAK_ZONES_SQL = f"""
SELECT {", ".join(PICKUP_ZONE_COLUMNS)}, count(*) AS trips_per_zone, partition_dt
FROM ({TRUSTED_TRIPS_SQL}) WHERE {POSITIVE_DURATION_SQL} GROUP BY ALL
"""


def delivery_all_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the delivery job with its defaults on a stored trusted table, and return the union of the three marts."""
    lake = Lake.scratch(spark)
    deliver(load_trusted_table(lake, data_dir), lake.analytics)
    return _union_marts(lake.analytics)


DELIVERY_ALL_MARTS_SQL = f"""
SELECT mart, partition_dt, trip_hour, {", ".join(PICKUP_ZONE_COLUMNS)}, n_trips, sum_total_amount, avg_total_amount
FROM (
    SELECT '{COST_MART}' AS mart, * FROM ({SUMMARIZED_TRIP_COST_SQL})
    UNION ALL BY NAME SELECT '{PEAK_TIME_MART}' AS mart, trips_per_hour AS n_trips, * FROM ({TRIP_PEAK_TIME_SQL})
    UNION ALL BY NAME SELECT '{PEAK_ZONES_MART}' AS mart, trips_per_zone AS n_trips, * FROM ({TRIP_PEAK_ZONES_SQL})
)
"""


def delivery_selected_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver two marts for February 2024 and a different pair for March, then summarise each mart by month."""
    lake = Lake.scratch(spark)
    trusted_table = load_trusted_table(lake, data_dir)
    deliver(
        trusted_table,
        lake.analytics,
        month="2024-02",
        marts="trip_peak_zones,trip_peak_time",
    )
    deliver(
        trusted_table,
        lake.analytics,
        month="2024-03",
        marts="summarized_trip_cost,trip_peak_time",
    )
    return (
        _union_marts(lake.analytics)
        .groupBy("mart", PARTITION_MONTH)
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("n_trips").alias("n_trips"),
            money.total("sum_total_amount").alias("sum_total_amount"),
        )
    )


DELIVERY_SELECTED_MONTH_SQL = f"""
SELECT mart, partition_dt, count(*) AS n_rows, CAST(sum(n_trips) AS BIGINT) AS n_trips,
       sum(sum_total_amount) AS sum_total_amount
FROM ({DELIVERY_ALL_MARTS_SQL})
WHERE partition_dt = '2024-02' AND mart <> '{COST_MART}' OR partition_dt = '2024-03' AND mart <> '{PEAK_ZONES_MART}'
GROUP BY ALL
"""


def marts_upsert_reissued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts, refresh only the reissued months, and return the peak zone mart."""
    analytics = Lake.scratch(spark).analytics
    publish_marts(trusted(spark, data_dir), analytics)
    refresh_reissued(
        read_input(spark, data_dir, "yellow_reissues"),
        zones(spark, data_dir),
        analytics,
    )
    return analytics.table(PEAK_ZONES_MART).read()


MARTS_UPSERT_REISSUED_SQL = f"""
SELECT {", ".join(PICKUP_ZONE_COLUMNS)}, count(*) AS trips_per_zone, partition_dt
FROM ({_CURRENT_TRUSTED_SQL}) WHERE {POSITIVE_DURATION_SQL} GROUP BY ALL
"""


def stale_mart_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts from the original files, and find the months that are stale after the reissues."""
    analytics = Lake.scratch(spark).analytics
    publish_marts(trusted(spark, data_dir), analytics)
    current_df = current_trips(
        yellow(spark, data_dir), read_input(spark, data_dir, "yellow_reissues")
    )
    return find_stale_months(
        trusted_trips(current_df, zones(spark, data_dir)), analytics
    )


STALE_MART_MONTHS_SQL = " UNION ALL ".join(
    f"""(
    WITH stored AS ({sql}), rebuilt AS ({sql.replace(TRUSTED_TRIPS_SQL, _CURRENT_TRUSTED_SQL)})
    SELECT '{mart}' AS mart, partition_dt, count(*) FILTER (missing) AS n_missing,
           count(*) FILTER (NOT missing) AS n_surplus
    FROM (SELECT partition_dt, true AS missing FROM (FROM rebuilt EXCEPT FROM stored)
          UNION ALL SELECT partition_dt, false FROM (FROM stored EXCEPT FROM rebuilt))
    GROUP BY partition_dt
    )"""
    for mart, sql in zip(
        MARTS, (SUMMARIZED_TRIP_COST_SQL, TRIP_PEAK_TIME_SQL, TRIP_PEAK_ZONES_SQL)
    )
)


def _union_marts(analytics: Layer) -> DataFrame:
    """Union the main metrics of the three stored marts, with a ``mart`` column identifying the source."""
    cost_df, peak_time_df, peak_zones_df = (
        analytics.table(name).read().withColumn("mart", F.lit(name))
        for name in (COST_MART, PEAK_TIME_MART, PEAK_ZONES_MART)
    )
    union_df = cost_df.unionByName(peak_time_df, allowMissingColumns=True).unionByName(
        peak_zones_df, allowMissingColumns=True
    )
    n_trips = F.coalesce("trips_per_hour", "trips_per_zone").alias("n_trips")
    return union_df.select(
        "mart",
        PARTITION_MONTH,
        "trip_hour",
        *PICKUP_ZONE_COLUMNS,
        n_trips,
        "sum_total_amount",
        "avg_total_amount",
    )


def _publish_and_read_mart(
    spark: SparkSession, data_dir: str, mart: str, month: str
) -> DataFrame:
    analytics = Lake.scratch(spark).analytics
    publish_marts(select_month(trusted(spark, data_dir), month), analytics, [mart])
    return analytics.table(mart).read()


def zone_correction_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake, deduplicate its zone lookup, restate affected months, and compare each month before and after."""
    lake = Lake.scratch(spark)
    zone_table = lake.trusted.table(ZONE_LOOKUP, partition_by=None)
    trusted_table = load_trusted_table(lake, data_dir)
    zone_table.replace(zones(spark, data_dir))
    deliver(trusted_table, lake.analytics)
    counts_before_df = materialize(
        trusted_table.row_counts().withColumnRenamed("count", "n_before")
    )
    restated_months = restate_zones(
        yellow(spark, data_dir),
        deduplicate_zones(zone_table.read()),
        zone_table,
        trusted_table,
        lake.analytics,
    )
    zone_counts_df = (
        lake.analytics.table(PEAK_ZONES_MART)
        .read()
        .groupBy(PARTITION_MONTH)
        .agg(F.count("*").alias("n_zone_rows"))
    )
    return (
        counts_before_df.join(
            trusted_table.row_counts().withColumnRenamed("count", "n_after"),
            PARTITION_MONTH,
            "full",
        )
        .join(lake.analytics.table(COST_MART).read(), PARTITION_MONTH, "left")
        .join(zone_counts_df, PARTITION_MONTH, "left")
        .withColumn("restated", F.col(PARTITION_MONTH).isin(restated_months))
        .select(
            PARTITION_MONTH,
            "restated",
            "n_before",
            "n_after",
            "sum_total_amount",
            "n_zone_rows",
        )
        .fillna(0, ["n_before", "n_after", "n_zone_rows"])
    )


ZONE_CORRECTION_RESTATE_SQL = f"""
WITH tidy AS (
    FROM (SELECT locationid, trim(COLUMNS('borough|zone'), ' ') FROM zone_lookup)
    QUALIFY 1 = row_number() OVER (PARTITION BY locationid ORDER BY borough, zone, service_zone)
), earlier AS ({TRUSTED_TRIPS_SQL}), later AS ({trusted_sql(zones="tidy")}),
changed AS ((FROM earlier EXCEPT ALL FROM later) UNION ALL (FROM later EXCEPT ALL FROM earlier))
SELECT partition_dt, partition_dt IN (SELECT partition_dt FROM changed) AS restated, n_before, count(*) AS n_after,
       {total_sql(f"if({IS_PAID_SQL}, total_amount, NULL)")} AS sum_total_amount,
       count(DISTINCT [{", ".join(PICKUP_ZONE_COLUMNS)}]) FILTER ({POSITIVE_DURATION_SQL}) AS n_zone_rows
FROM later JOIN (SELECT partition_dt, count(*) AS n_before FROM earlier GROUP BY ALL) USING (partition_dt)
GROUP BY partition_dt, n_before
"""
