"""Extract and analyze the links on publishers' download pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.text import file_name
from triplake.operators import links
from triplake.queries.common import pages
from triplake.schemas import YELLOW


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all links from each stored page, in document order."""
    return links.extract_links(pages(spark, data_dir))


def period_links(
    spark: SparkSession,
    data_dir: str,
    trip_type: str = YELLOW,
    year: str = "2023",
    month: str | None = None,
    prefix: str = "raw",
) -> DataFrame:
    """Return each page's links for one dataset and period, with each file's target object key in the raw layer."""
    matching_links = links.period_links(pages(spark, data_dir), trip_type, year, month)
    return matching_links.withColumn(
        "object_key", links.trip_key(F.lit(prefix), F.lit(trip_type))
    )


def parquet_file_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct Parquet links across all pages, with their occurrence counts."""
    counts = links.link_counts(
        links.file_links(links.extract_links(pages(spark, data_dir)))
    )
    is_yellow = F.col("href").contains(YELLOW).alias("is_yellow")
    return counts.select(
        "href", is_yellow, file_name("href").alias("file_name"), "n_links", "n_pages"
    )


def published_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months missing from each publisher's listing, which must be backfilled from another source."""
    return links.find_month_gaps(pages(spark, data_dir))
