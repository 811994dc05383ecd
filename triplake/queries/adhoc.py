"""Ad hoc SQL with parameterized table names and values."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from triplake.queries.common import total_sql, yellow, zones
from triplake.sources.catalog import run_sql

TIPS_BY_DESTINATION = """
SELECT :month AS month_arg, zones.service_zone, trips.payment_type, count(*) AS n_trips,
       CAST(round(sum(try_cast(trips.tip_amount AS DECIMAL(28, 6))), 2) AS DOUBLE) AS sum_tip_amount
FROM IDENTIFIER(:trips) AS trips
JOIN IDENTIFIER(:zones) AS zones ON zones.locationid = trips.dolocationid
WHERE trips.source_month = :month
GROUP BY zones.service_zone, trips.payment_type
"""

# The last value is a SQL injection attempt: it would match every month if interpolated, but matches none when bound.
EXAMPLE_MONTHS = ("2023-12", "2024-01", "x' OR '1'='1")


def adhoc_month_query(
    spark: SparkSession, data_dir: str, months: Iterable[str] = EXAMPLE_MONTHS
) -> DataFrame:
    """Query tips by destination and payment type once for each given month, and union the results."""
    inputs = {"trips": yellow(spark, data_dir), "zones": zones(spark, data_dir)}
    return reduce(
        DataFrame.union,
        (
            run_sql(spark, TIPS_BY_DESTINATION, inputs, {"month": month})
            for month in months
        ),
    )


ADHOC_MONTH_QUERY_SQL = f"""
SELECT source_month AS month_arg, service_zone, payment_type, count(*) AS n_trips,
       {total_sql("tip_amount")} AS sum_tip_amount
FROM yellow_trips JOIN zone_lookup ON locationid = dolocationid
WHERE source_month IN ('2023-12', '2024-01') GROUP BY ALL
"""
