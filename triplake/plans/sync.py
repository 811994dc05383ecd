"""Sync the raw layer with the files that publishers list, and validate their links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions import text
from triplake.lake import Layer
from triplake.operators.joins import lookup
from triplake.operators.links import (
    data_urls,
    extract_links,
    file_links,
    first_link,
    page_urls,
    url_key,
)
from triplake.plans.problems import ProblemLog
from triplake.sources.parquet_files import inspect_files
from triplake.sources.tables import Table
from triplake.sources.web import Site, is_served
from triplake.workspace import materialize, new_work_path, temporary_results

MANIFEST = "landed_urls"
BY_URL = "by_url"


def manifest_table(raw: Layer) -> Table:
    """Return the persistent manifest of downloaded files: ``url``, ``object_key``, ``n_bytes`` and ``md5``."""
    return raw.table(MANIFEST, partition_by=None)


def sync_urls(
    links: DataFrame, site: Site, raw: Layer, problem_log: ProblemLog | None = None
) -> DataFrame:
    """Download each ``url`` not yet in the manifest to a unique object key, and return the URLs that failed.

    Files in the manifest are never refetched, overwritten or deleted. A URL is added only once its file is complete,
    so failed or interrupted downloads are retried by the next run. Failures are recorded in the raw layer's problem
    log, as a separate run unless a ``problem_log`` is given.
    """
    manifest = manifest_table(raw)
    pending = links.select("url").distinct()
    if manifest.exists():
        pending = pending.join(manifest.read(), "url", "left_anti")
    with temporary_results(raw.spark) as retain:
        pending = materialize(pending.withColumn("object_key", url_key(BY_URL)))
        downloads = site.download(pending, raw.root)
        manifest.append(
            downloads.filter(F.col("error").isNull()).select(
                "url", "object_key", "n_bytes", "md5"
            )
        )
        unavailable = site.probe(
            pending.select("url").join(downloads, "url", "left_anti")
        )
        failed = retain(
            unavailable.union(
                downloads.dropna(subset="error").select("url", "http_status", "error")
            )
        )
    (problem_log or ProblemLog(raw)).record(
        "sync", failed.toDF("subject", "http_status", "problem")
    )
    return failed.select("url")


def get_listing_states(pages: DataFrame) -> DataFrame:
    """Return the ``state`` of each page's data URLs as of its latest snapshot: ``new``, ``kept`` or ``delisted``."""
    snapshot_order = F.struct("fetched_at", "page_id")
    latest_snapshots = pages.groupBy("page_url").agg(
        F.max(snapshot_order)["page_id"].alias("page_id")
    )
    latest_snapshots = latest_snapshots.select(
        "page_id", F.lit(True).alias("is_newest")
    )
    flagged_urls = lookup(
        data_urls(pages, ["page_url", "page_id"]), latest_snapshots, ["page_id"], "left"
    )
    in_latest = F.bool_or(F.col("is_newest").isNotNull())
    in_older = F.bool_or(F.col("is_newest").isNull())
    state = F.when(~in_older, "new").when(~in_latest, "delisted").otherwise("kept")
    return flagged_urls.groupBy("page_url", "url").agg(state.alias("state"))


def fetch_report(pages: DataFrame, site: Site) -> DataFrame:
    """Fetch each distinct absolute link once, and report it as ``ok``, ``http_error`` or ``unreachable``."""
    links = page_urls(pages, keep=()).filter(F.col("url").rlike("^https?://"))
    responses = site.probe(
        materialize(links.groupBy("url").agg(F.count("*").alias("n_pages"))),
        ["n_bytes", "md5"],
    )
    outcome = (
        F.when(is_served(), "ok")
        .when(F.col("http_status").isNull(), "unreachable")
        .otherwise("http_error")
    )
    return responses.select(
        "url", "n_pages", outcome.alias("outcome"), "http_status", "n_bytes", "md5"
    )


def smoke_test_downloads(
    pages: DataFrame, site: Site, raw_root: str, trip_type: str
) -> DataFrame:
    """Download the first ``trip_type`` file linked from each page and read it back to count its rows."""
    first_links = materialize(
        first_link(file_links(extract_links(pages), contains=trip_type))
    )
    urls = first_links.select(F.col("href").alias("url")).distinct()
    with temporary_results(pages.sparkSession) as retain:
        site = site.snapshot(urls, new_work_path(pages.sparkSession, "answers"))
        responses = materialize(site.probe(urls))
        manifest = responses.filter(F.col("http_status") == 200).select(
            "url", url_key(BY_URL).alias("object_key")
        )
        downloaded = (
            site.download(manifest, raw_root)
            .filter(F.col("error").isNull())
            .select("url", "object_key")
        )
        results = retain(
            responses.join(
                inspect_files(downloaded, raw_root).drop("columns"), "url", "left"
            )
        )
    return lookup(
        first_links, results.withColumnRenamed("url", "href"), ["href"]
    ).select(
        "page_id",
        "href",
        text.file_name("href").alias("file_name"),
        "http_status",
        F.col("object_key").isNotNull().alias("downloaded"),
        "n_rows",
    )
