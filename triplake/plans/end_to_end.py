"""End-to-end pipeline from download pages through raw files and the trusted table to the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.lake import Lake
from triplake.operators.conform import to_trusted
from triplake.operators.links import period_links, published_month
from triplake.plans.delivery import publish_marts
from triplake.plans.problems import ProblemLog
from triplake.plans.sync import manifest_table, sync_urls
from triplake.schemas import PARTITION_MONTH, YELLOW, YELLOW_COLUMN_MAPPINGS
from triplake.sources.parquet_files import inspect_files, missing_columns, scan_landed
from triplake.sources.tables import REPLACE
from triplake.sources.web import Site
from triplake.workspace import materialize, temporary_results


def build_year(
    lake: Lake, pages: DataFrame, site: Site, zones: DataFrame, year: str
) -> DataFrame:
    """Ingest all yellow taxi files the pages list for a year, and rebuild their months in the trusted table and marts.

    Reruns are idempotent and download only new files. Returns each skipped ``url`` with its ``problem``: a failed
    download, an unreadable file or a missing column. The same failures are recorded in the raw layer's problem
    log.
    """
    lake.create()
    problem_log = ProblemLog(lake.raw)
    with temporary_results(pages.sparkSession):
        urls = materialize(period_links(pages, YELLOW, year).select("url").distinct())
        sync_urls(urls, site, lake.raw, problem_log)

        landed_df = (
            manifest_table(lake.raw)
            .read()
            .join(urls, "url", "left_semi")
            .select("url", "object_key")
        )
        missing = missing_columns(YELLOW_COLUMN_MAPPINGS)
        schema_error = F.when(
            F.size(missing) > 0, F.concat(F.lit("lacks "), F.array_join(missing, ", "))
        )
        inspected_df = inspect_files(landed_df, lake.raw.root).withColumn(
            "problem", F.coalesce("problem", schema_error)
        )
        files = materialize(
            inspected_df.withColumn(PARTITION_MONTH, published_month("url"))
        )
        problem_log.record(
            "load",
            files.filter(F.col("problem").isNotNull()).withColumnRenamed(
                "url", "subject"
            ),
        )

        trusted = lake.trusted.table(YELLOW)
        trips = scan_landed(
            files.filter(F.col("problem").isNull()),
            lake.raw.root,
            YELLOW_COLUMN_MAPPINGS,
            keep=[PARTITION_MONTH],
        )
        trusted.replace(to_trusted(trips, zones))
    months = [month for month in trusted.partitions() if month.startswith(f"{year}-")]
    publish_marts(trusted.read(months), lake.analytics, mode=REPLACE, months=months)
    return problem_log.read().select(F.col("subject").alias("url"), "problem")
