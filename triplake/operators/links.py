"""Extract links to published files from stored pages, and build their object keys in the raw layer."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions import clock, text
from triplake.functions.html import anchor_hrefs
from triplake.schemas import ZONE_LOOKUP

PARQUET_SUFFIX = ".parquet"
# Some published links have one trailing whitespace character. Two or more, or a query string, don't match.
PARQUET_LINK_PATTERN = r"\.parquet\p{IsWhite_Space}?\z"


def extract_links(
    pages: DataFrame, keep: Sequence[str] = ("page_id",), html_col: str = "html"
) -> DataFrame:
    """Return one row per anchor, with the page's ``keep`` columns, its ``pos`` in document order and its ``href``."""
    return pages.select(
        *keep, F.posexplode(anchor_hrefs(html_col)).alias("pos", "href")
    )


def page_urls(pages: DataFrame, keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """Return one row per page and distinct ``url``, with surrounding whitespace stripped."""
    urls = F.array_distinct(
        F.transform(anchor_hrefs("html"), lambda href: text.strip(href))
    )
    return pages.select(*keep, F.explode(urls).alias("url"))


def data_urls(pages: DataFrame, keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """Return the ``page_urls`` that point to Parquet files."""
    return page_urls(pages, keep).filter(F.col("url").endswith(PARQUET_SUFFIX))


def period_links(
    pages: DataFrame, trip_type: str, year: str, month: str | None = None
) -> DataFrame:
    """Return ``page_id``, ``pos`` and the stripped ``url`` of each link to a dataset's files for a month or year.

    The arguments are matched literally, and ``pos`` is the position among the page's matching links.
    """
    name_pattern = re.escape(f"{trip_type}_{year}-") + (
        "[0-9]{2}" if month is None else re.escape(month)
    )
    matches = F.filter(
        anchor_hrefs("html"),
        lambda href: href.rlike(f"(?s).{name_pattern}{PARQUET_LINK_PATTERN}"),
    )
    return pages.select(
        "page_id", F.posexplode(matches).alias("pos", "url")
    ).withColumn("url", text.strip("url"))


def file_links(
    links: DataFrame, suffix: str = PARQUET_SUFFIX, contains: str | None = None
) -> DataFrame:
    """Return links whose raw ``href`` ends with ``suffix`` and includes the substring ``contains``, if given."""
    matching_df = links.filter(F.col("href").endswith(suffix))
    return (
        matching_df
        if contains is None
        else matching_df.filter(F.col("href").contains(contains))
    )


def first_link(links: DataFrame, group_col: str = "page_id") -> DataFrame:
    """Return the first ``href`` of each page."""
    return links.groupBy(group_col).agg(F.min_by("href", "pos").alias("href"))


def link_counts(links: DataFrame) -> DataFrame:
    """Count the occurrences (``n_links``) and distinct pages (``n_pages``) of each ``href``."""
    return links.groupBy("href").agg(
        F.count("*").alias("n_links"), F.count_distinct("page_id").alias("n_pages")
    )


def published_month(url: Column | str) -> Column:
    """Extract ``YYYY-MM`` from the name of a monthly file."""
    return F.substring_index(text.period_name(url), ".", 1)


def trip_key(prefix: Column, trip_type: Column, url: Column | str = "url") -> Column:
    """Build the object key for a monthly file: ``<prefix>/<trip_type>/<YYYY-MM>.parquet``."""
    return text.join_path(prefix, trip_type, text.period_name(url))


def lookup_key(prefix: Column, url: Column | str = "url") -> Column:
    """Build the object key for a zone lookup file."""
    return text.join_path(prefix, F.lit(ZONE_LOOKUP), text.file_name(url))


def member_key(prefix: Column, member_path: Column) -> Column:
    """Build the object key for an archive member."""
    return text.join_path(prefix, member_path)


def url_key(prefix: str, url: Column | str = "url") -> Column:
    """Build a path-safe object key from the URL's hash, so files from different publishers don't collide."""
    return F.concat(F.lit(f"{prefix}/"), F.sha2(url, 256), F.lit(PARQUET_SUFFIX))


def find_key_conflicts(files: DataFrame) -> DataFrame:
    """Find raw object keys shared by multiple files (``url``, ``content``), and flag those whose payloads differ.

    Payloads are compared by SHA-256 to avoid shuffling them.
    """
    pattern = r"(?s)^https://([^/]+)/(?:.*/)?([^/]+)_([^/_]+\.parquet)\z"
    return (
        files.filter(F.col("url").rlike(pattern))
        .groupBy(
            F.regexp_replace("url", pattern, "$1/$2/$3").alias("object_key"),
            F.sha2("content", 256),
        )
        .agg(F.count("*").alias("n_urls"), F.min("url").alias("first_url"))
        .groupBy("object_key")
        .agg(
            F.sum("n_urls").alias("n_urls"),
            F.count("*").alias("n_payloads"),
            (F.count("*") > 1).alias("conflict"),
            F.min("first_url").alias("first_url"),
        )
        .filter(F.col("n_urls") > 1)
    )


def find_month_gaps(pages: DataFrame) -> DataFrame:
    """Find each range of missing months between two listed months, per ``page_url`` and dataset."""
    pattern = r"(?s)^(.+)_([0-9]{4}-(?:0[1-9]|1[0-2]))\.parquet\z"
    file_name = text.file_name("url")
    months_df = (
        data_urls(pages, ["page_url"])
        .filter(file_name.rlike(pattern))
        .select(
            "page_url",
            F.regexp_extract(file_name, pattern, 1).alias("trip_type"),
            clock.month_index(F.regexp_extract(file_name, pattern, 2)).alias("month"),
        )
        .distinct()
    )
    month = F.col("month")
    prev_month = F.col("previous")
    return (
        months_df.withColumn(
            "previous",
            F.lag(month).over(
                Window.partitionBy("page_url", "trip_type").orderBy(month)
            ),
        )
        .filter(month - prev_month > 1)
        .select(
            "page_url",
            "trip_type",
            clock.month_label(prev_month + 1).alias("first_missing"),
            clock.month_label(month - 1).alias("last_missing"),
            (month - prev_month - 1).alias("n_months"),
        )
    )
