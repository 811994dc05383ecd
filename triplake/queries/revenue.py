"""Revenue queries: cost rollups, monthly trends and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake.analytics import revenue
from triplake.operators.zones import join_zones
from triplake.queries.common import (
    IS_PAID_SQL,
    TRUSTED_TRIPS_SQL,
    mean_sql,
    total_sql,
    trusted,
    yellow,
    zones,
)
from triplake.schemas import PARTITION_MONTH, SOURCE_MONTH


def cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the cost mart metrics and airport fee by month, pickup borough and raw payment code, with subtotals."""
    trips_df = join_zones(yellow(spark, data_dir), zones(spark, data_dir))
    return revenue.cost_rollup(
        trips_df.withColumnRenamed(SOURCE_MONTH, PARTITION_MONTH)
    )


COST_ROLLUP_SQL = f"""
SELECT CAST(3 - bit_count(grouping(source_month, origin.borough, payment_type)) AS INTEGER) AS depth,
       source_month AS partition_dt, origin.borough AS pickup_neighborhood, payment_type, count(*) AS n_trips,
       {", ".join(f"{total_sql(charge)} AS sum_{charge}" for charge in revenue.ROLLUP_CHARGES)},
       {mean_sql("total_amount")} AS avg_total_amount
FROM yellow_trips
JOIN zone_lookup origin ON origin.locationid = pulocationid
JOIN zone_lookup destination ON destination.locationid = dolocationid
WHERE {IS_PAID_SQL} GROUP BY ROLLUP (source_month, origin.borough, payment_type) HAVING count(*) > 0
"""


def monthly_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per pickup borough, with month-over-month, year-over-year and year-to-date metrics."""
    return revenue.monthly_trend(trusted(spark, data_dir))


MONTHLY_COST_TREND_SQL = f"""
WITH months AS (
    SELECT partition_dt, pickup_neighborhood, strptime(partition_dt, '%Y-%m') AS first_day,
           {total_sql("total_amount")} AS revenue
    FROM ({TRUSTED_TRIPS_SQL}) WHERE {IS_PAID_SQL} GROUP BY ALL
)
SELECT this.partition_dt, this.pickup_neighborhood, this.revenue,
       this.revenue / nullif(last_month.revenue, 0) AS month_ratio,
       this.revenue / nullif(last_year.revenue, 0) AS year_ratio,
       round(sum(this.revenue) OVER (
           PARTITION BY this.pickup_neighborhood, year(this.first_day) ORDER BY this.first_day), 2) AS year_to_date,
       this.revenue / nullif(round(sum(this.revenue) OVER (PARTITION BY this.partition_dt), 2), 0) AS month_share
FROM months this
LEFT JOIN months last_month ON last_month.first_day + INTERVAL 1 MONTH = this.first_day
     AND last_month.pickup_neighborhood IS NOT DISTINCT FROM this.pickup_neighborhood
LEFT JOIN months last_year ON last_year.first_day + INTERVAL 1 YEAR = this.first_day
     AND last_year.pickup_neighborhood IS NOT DISTINCT FROM this.pickup_neighborhood
"""


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper quantiles of trip cost, per month and overall."""
    return revenue.cost_quantiles(trusted(spark, data_dir))
