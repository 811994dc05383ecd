"""Register raw files, and load and maintain the trusted table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions import money
from triplake.lake import Lake
from triplake.operators.changes import change_feed
from triplake.plans.maintenance import (
    deduplicate,
    merge_corrections,
    repartition_by_pickup_month,
)
from triplake.plans.setup import RAW_TABLE_TYPES, set_up_lake
from triplake.plans.trusted import (
    ORIGINAL_REVISION,
    LoadLog,
    apply_reissues,
    backfill,
    load_month,
    load_trips,
)
from triplake.queries.common import (
    CURRENT_TRIPS_SQL,
    LATEST_REISSUES_SQL,
    TRUSTED_TRIPS_SQL,
    register_zones,
    load_trusted_table,
    total_sql,
    trusted,
    trusted_sql,
    yellow,
    zones,
)
from triplake.schemas import (
    GREEN,
    GREEN_COLUMN_MAPPINGS,
    PARTITION_MONTH,
    SOURCE_MONTH,
    TRIP_KEY_COLUMNS,
    YELLOW,
    YELLOW_RAW_TYPES,
)
from triplake.sources import catalog, monthly
from triplake.sources.inputs import read_input

_MERGE_KEY_COLUMNS = ", ".join(TRIP_KEY_COLUMNS)
_TRIP_COLUMNS = ", ".join(YELLOW_RAW_TYPES)


def raw_catalog_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the yellow trips as monthly files, register them in the catalog and read the raw table by name."""
    lake = Lake.scratch(spark)
    monthly.write_months(yellow(spark, data_dir), lake.raw.folder(YELLOW))
    set_up_lake(lake, lake.raw.folder(YELLOW))
    return catalog.read_table(spark, lake.raw.database, YELLOW)


RAW_CATALOG_REGISTER_SQL = f"SELECT {', '.join(RAW_TABLE_TYPES)} FROM yellow_trips"


def trusted_month_load(
    spark: SparkSession, data_dir: str, month: str = "2024-01"
) -> DataFrame:
    """Load one month's raw file into the trusted table and return the table's rows."""
    lake = Lake.scratch(spark)
    table = lake.trusted.table(YELLOW)
    monthly.write_months(yellow(spark, data_dir), lake.raw.folder(YELLOW), [month])
    load_month(lake.raw.folder(YELLOW), register_zones(lake, data_dir), table, month)
    return table.read()


TRUSTED_MONTH_LOAD_SQL = f"{TRUSTED_TRIPS_SQL} WHERE source_month = '2024-01'"


def trusted_green_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load green trips, which have different timestamp column names and no airport fee, into a trusted table."""
    table = Lake.scratch(spark).trusted.table(GREEN)
    green_trips = read_input(spark, data_dir, "green_trips")
    load_trips(
        green_trips,
        zones(spark, data_dir),
        table,
        fields=GREEN_COLUMN_MAPPINGS,
        missing="null",
    )
    return table.read()


TRUSTED_GREEN_LOAD_SQL = trusted_sql(
    "(SELECT *, CAST(NULL AS DOUBLE) AS airport_fee FROM green_trips)", "lpep"
)


def trusted_backfill_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all raw months in two runs: the first stops halfway and the second resumes with the remaining months."""
    lake = Lake.scratch(spark)
    folder = lake.raw.folder(YELLOW)
    table = lake.trusted.table(YELLOW)
    zone_lookup = zones(spark, data_dir)
    monthly.write_months(yellow(spark, data_dir), folder)
    months = monthly.list_months(spark, folder)
    if not months:
        return load_trusted_table(lake, data_dir).read()
    backfill(folder, zone_lookup, table, through=months[(len(months) - 1) // 2])
    backfill(folder, zone_lookup, table)
    return table.read()


def trusted_replace_reissued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the original files, apply the reissues and return each month's current revision and totals."""
    table = load_trusted_table(Lake.scratch(spark), data_dir)
    load_log = LoadLog(table)
    load_log.record(dict.fromkeys(table.partitions(), ORIGINAL_REVISION))
    apply_reissues(
        read_input(spark, data_dir, "yellow_reissues"), zones(spark, data_dir), table
    )
    monthly_totals = (
        table.read()
        .groupBy(PARTITION_MONTH)
        .agg(
            F.count("*").alias("n_trips"),
            money.total("tip_amount").alias("sum_tip_amount"),
            money.total("total_amount").alias("sum_total_amount"),
        )
    )
    return load_log.in_force().join(monthly_totals, PARTITION_MONTH)


TRUSTED_REPLACE_REISSUED_SQL = f"""
WITH current_trips AS ({CURRENT_TRIPS_SQL})
SELECT partition_dt, revision, count(*) AS n_trips, {total_sql("tip_amount")} AS sum_tip_amount,
       {total_sql("total_amount")} AS sum_total_amount
FROM ({trusted_sql("current_trips")})
JOIN (SELECT DISTINCT source_month AS partition_dt, revision FROM current_trips) USING (partition_dt)
GROUP BY ALL
"""


def trusted_dedup_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and compact the trusted table, and report each month's row counts before and after."""
    return deduplicate(load_trusted_table(Lake.scratch(spark), data_dir))


TRUSTED_DEDUP_COMPACT_SQL = f"""
SELECT partition_dt, CAST(sum(copies) AS BIGINT) AS n_before, count(*) AS n_after, max(copies) AS max_copies
FROM (SELECT *, count(*) AS copies FROM ({TRUSTED_TRIPS_SQL}) GROUP BY ALL) GROUP BY ALL
"""


def refile_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition trusted trips by pickup month, and count them by source month, target partition and ``verdict``."""
    table = Lake.scratch(spark).trusted.table(f"{YELLOW}_by_pickup")
    repartition_by_pickup_month(trusted(spark, data_dir), table)
    return (
        table.read()
        .groupBy(SOURCE_MONTH, PARTITION_MONTH, "verdict")
        .agg(F.count("*").alias("n_trips"))
    )


REFILE_LATE_TRIPS_SQL = f"""
WITH judged AS (
    SELECT partition_dt AS source_month, strftime(pickup_datetime, '%Y-%m') AS pickup_month,
           date_diff('month', date_trunc('month', pickup_datetime), strptime(partition_dt, '%Y-%m')) AS months_late,
           CASE WHEN months_late = 0 THEN 'on_time' WHEN months_late BETWEEN 1 AND 3 THEN 'late'
                WHEN months_late = -1 THEN 'early' ELSE 'suspect' END AS verdict
    FROM ({TRUSTED_TRIPS_SQL})
)
SELECT source_month, if(verdict = 'suspect', source_month, pickup_month) AS partition_dt, verdict, count(*) AS n_trips
FROM judged GROUP BY ALL
"""


def trips_merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the original trips, upsert the reissues by trip key and return the table's rows."""
    table = Lake.scratch(spark).trusted.table(
        f"{YELLOW}_corrected", partition_by=SOURCE_MONTH
    )
    columns = ["revision", SOURCE_MONTH, *YELLOW_RAW_TYPES]
    table.append(
        yellow(spark, data_dir)
        .withColumn("revision", F.lit(ORIGINAL_REVISION))
        .select(*columns)
    )
    merge_corrections(
        read_input(spark, data_dir, "yellow_reissues").select(*columns), table
    )
    return table.read().select(*columns)


TRIPS_MERGE_CORRECTIONS_SQL = f"""
SELECT revision, source_month, {_TRIP_COLUMNS}
FROM (SELECT 0 AS revision, * FROM yellow_trips UNION ALL BY NAME SELECT * FROM yellow_reissues)
QUALIFY revision = max(revision) OVER (PARTITION BY {_MERGE_KEY_COLUMNS})
"""


def reissue_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips that differ between each original monthly file and its latest reissue."""
    return change_feed(
        yellow(spark, data_dir), read_input(spark, data_dir, "yellow_reissues")
    )


REISSUE_CHANGE_FEED_SQL = f"""
WITH sides AS (
    SELECT 1 AS side, source_month, {_TRIP_COLUMNS} FROM ({LATEST_REISSUES_SQL})
    UNION ALL
    SELECT -1, source_month, {_TRIP_COLUMNS} FROM yellow_trips SEMI JOIN yellow_reissues USING (source_month)
), balanced AS (
    SELECT *, sum(side) OVER (PARTITION BY source_month, {_TRIP_COLUMNS}) AS surplus FROM sides
)
SELECT source_month, vendorid, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       pulocationid, dolocationid,
       CASE WHEN min(side) = 1 THEN 'insert' WHEN max(side) = -1 THEN 'delete' ELSE 'update' END AS change_type,
       count(*) FILTER (side = -1) AS n_old, count(*) FILTER (side = 1) AS n_new,
       coalesce({total_sql("side * total_amount")}, 0) AS total_delta
FROM balanced GROUP BY {_MERGE_KEY_COLUMNS} HAVING bool_or(surplus <> 0)
"""
