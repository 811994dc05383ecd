"""Revenue reports that extend the cost mart: subtotals, trends and quantiles over paid trusted trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions import money
from triplake.functions.clock import month_index
from triplake.operators.marts import filter_paid_trips
from triplake.schemas import ALL_MONTHS, PARTITION_MONTH

ROLLUP_CHARGES = ("fare_amount", "tip_amount", "airport_fee", "total_amount")
QUANTILES = {"p50_total": 0.5, "p90_total": 0.9, "p99_total": 0.99}

# A KLL sketch of this size takes about 100 kB, and its rank error is about 0.07%.
_SKETCH_SIZE = 4096


def cost_rollup(trips: DataFrame) -> DataFrame:
    """Roll up costs by month, pickup borough and payment type. ``depth`` is the number of keys a row is grouped by.

    Subtotals are computed from exact sums at the finest grain, so each trip is aggregated once instead of four times.
    """
    group_keys = (PARTITION_MONTH, "pickup_neighborhood", "payment_type")
    exact_sums = (money.exact_sum(charge).alias(charge) for charge in ROLLUP_CHARGES)
    rounded_sums = [
        money.to_rounded_double(money.merge_exact_sums(charge)).alias(f"sum_{charge}")
        for charge in ROLLUP_CHARGES
    ]
    rolled_up = (
        filter_paid_trips(trips)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("n_trips"), *exact_sums)
        .rollup(*group_keys)
        .agg(
            F.sum("n_trips").alias("n_trips"),
            *rounded_sums,
            money.mean(money.merge_exact_sums("total_amount"), F.sum("n_trips")).alias(
                "avg_total_amount"
            ),
            (len(group_keys) - F.bit_count(F.grouping_id())).alias("depth"),
        )
    )
    return rolled_up.select("depth", *rolled_up.columns[:-1])


def monthly_trend(trusted_trips: DataFrame) -> DataFrame:
    """Return monthly revenue per pickup borough, with MoM and YoY ratios, year-to-date total and monthly share.

    The windows run over one row per borough and month, and use range frames to look back by calendar month, not by row.
    """
    monthly_revenue = (
        filter_paid_trips(trusted_trips)
        .groupBy(PARTITION_MONTH, "pickup_neighborhood")
        .agg(money.round_exact_sum(money.exact_sum("total_amount")).alias("exact"))
        .withColumn("month", month_index(PARTITION_MONTH))
    )
    revenue = money.to_rounded_double(F.col("exact"))
    borough_window = Window.partitionBy("pickup_neighborhood").orderBy("month")
    ytd_window = Window.partitionBy(
        "pickup_neighborhood", F.substring(PARTITION_MONTH, 1, 4)
    ).orderBy("month")

    def sum_revenue_over(window) -> Column:
        return money.to_rounded_double(money.merge_exact_sums("exact", window))

    return monthly_revenue.select(
        PARTITION_MONTH,
        "pickup_neighborhood",
        revenue.alias("revenue"),
        F.try_divide(
            revenue, sum_revenue_over(borough_window.rangeBetween(-1, -1))
        ).alias("month_ratio"),
        F.try_divide(
            revenue, sum_revenue_over(borough_window.rangeBetween(-12, -12))
        ).alias("year_ratio"),
        sum_revenue_over(ytd_window).alias("year_to_date"),
        F.try_divide(
            revenue, sum_revenue_over(Window.partitionBy(PARTITION_MONTH))
        ).alias("month_share"),
    )


def cost_quantiles(trusted_trips: DataFrame) -> DataFrame:
    """Estimate ``total_amount`` quantiles per month, and overall (``'full'``) by merging the monthly sketches."""
    sketch = F.kll_sketch_agg_double("total_amount", _SKETCH_SIZE).alias("sketch")
    quantiles = (
        F.kll_sketch_get_quantile_double("sketch", F.lit(probability)).alias(name)
        for name, probability in QUANTILES.items()
    )
    return (
        filter_paid_trips(trusted_trips)
        .groupBy(PARTITION_MONTH)
        .agg(F.count("*").alias("n_trips"), sketch)
        .withColumn(
            PARTITION_MONTH, F.explode(F.array(PARTITION_MONTH, F.lit(ALL_MONTHS)))
        )
        .groupBy(PARTITION_MONTH)
        .agg(
            F.sum("n_trips").alias("n_trips"),
            F.kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"),
        )
        .select(PARTITION_MONTH, "n_trips", *quantiles)
    )
