"""Market share of taxi and for-hire services, and performance metrics for for-hire bases and operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions import clock
from triplake.functions.values import all_not_null
from triplake.operators.marts import filter_positive_duration
from triplake.operators.ranks import percentiles
from triplake.operators.zones import zone_summary
from triplake.schemas import DATASETS, SOURCE_MONTH

LONG_WAIT_SECONDS = 600


def service_share(all_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count each service's positive-duration trips by month and pickup borough, and compute the taxi share.

    Every such trip is counted exactly once.
    """
    count_cols = [f"n_{dataset}" for dataset in DATASETS]
    return (
        filter_positive_duration(all_trips)
        .groupBy(SOURCE_MONTH, F.col("pulocationid").alias("locationid"))
        .agg(
            *(
                F.count_if(F.col("dataset") == dataset).alias(name)
                for dataset, name in zip(DATASETS, count_cols)
            )
        )
        .join(zone_summary(zones), "locationid", "left")
        .groupBy(SOURCE_MONTH, "borough")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .withColumn(
            "taxi_share",
            (F.col("n_yellow") + F.col("n_green")) / sum(map(F.col, count_cols)),
        )
    )


def base_activity(for_hire_trips: DataFrame) -> DataFrame:
    """Count monthly trips and active days per dispatching base, after trimming and uppercasing the base number.

    Active days are aggregated into a bitmask, which avoids the extra shuffle of a distinct count.
    """
    normalized_base = F.nullif(
        F.translate(F.trim("dispatching_base_num"), ascii_lowercase, ascii_uppercase),
        F.lit(""),
    )
    in_source_month = clock.month_index_from_time(
        "pickup_datetime"
    ) == clock.month_index(SOURCE_MONTH)
    day_bit = F.when(
        in_source_month,
        F.call_function("shiftleft", F.lit(1), F.dayofmonth("pickup_datetime") - 1),
    ).otherwise(0)
    raw_base_stats = for_hire_trips.groupBy(SOURCE_MONTH, "dispatching_base_num").agg(
        F.count("*").alias("n_trips"),
        F.count_if(F.col("dataset") == "fhvhv").alias("n_high_volume"),
        F.bit_or(day_bit).alias("days"),
        F.count("pulocationid").alias("n_located"),
    )
    return raw_base_stats.groupBy(SOURCE_MONTH, normalized_base.alias("base_num")).agg(
        F.sum("n_trips").alias("n_trips"),
        F.sum("n_high_volume").alias("n_high_volume"),
        F.bit_count(F.bit_or("days")).cast("bigint").alias("n_active_days"),
        (F.sum("n_located") / F.sum("n_trips")).alias("located_share"),
    )


def wait_times(high_volume_trips: DataFrame) -> DataFrame:
    """Aggregate rider wait times by operator, pickup location and request hour.

    A pickup before its request is counted as early, and excluded from the mean and the exact 90th percentile.
    """
    group_keys = ("hvfhs_license_num", "pulocationid", "hour_of_day")
    wait = F.col("wait")
    waits = (
        high_volume_trips.filter(all_not_null("request_datetime", "pickup_datetime"))
        .withColumn("hour_of_day", F.hour("request_datetime"))
        .withColumn(
            "wait", clock.seconds_between("request_datetime", "pickup_datetime")
        )
    )
    summary = waits.groupBy(*group_keys).agg(
        F.count("*").alias("n_trips"),
        F.count_if(wait < 0).alias("n_early"),
        F.count_if(wait > LONG_WAIT_SECONDS).alias("n_long"),
        F.avg(F.when(wait >= 0, wait)).alias("avg_wait_seconds"),
    )
    p90_waits = percentiles(
        waits.filter(wait >= 0), group_keys, "wait", {"p90_wait_seconds": 0.9}
    )
    join_key = F.struct(*group_keys).alias("group")
    return (
        summary.select(join_key, "*")
        .join(p90_waits.select(join_key, "p90_wait_seconds"), "group", "left")
        .drop("group")
    )
