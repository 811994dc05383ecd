"""Streaming versions of the lake's batch jobs. Their results don't depend on batch boundaries or restarts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triplake.functions import clock
from triplake.operators.conform import trusted_trips
from triplake.operators.joins import apply_bloom_filter
from triplake.operators.links import data_urls
from triplake.operators.marts import summarized_trip_cost
from triplake.operators.quality import RuleSet, count_failures_by
from triplake.rulesets import ANOMALY_RULESET
from triplake.schemas import SOURCE_MONTH, YELLOW_RAW_TYPES
from triplake.sources.tables import Table
from triplake.streaming.feed import FileFeed

UNDATED = "undated"
RECENT = "recent"
COMPACTED = "compacted"

# Sentinel month index, lower than any real one, that marks rows written by an earlier batch.
_ALREADY_STORED_MARKER = -1


def load_trusted(feed: FileFeed, zones_df: DataFrame, target: Table) -> StreamingQuery:
    """Transform incoming trips into trusted rows and append them exactly once, including late data."""
    return feed.append_to(target, trusted_trips(feed.read(), zones_df))


def maintain_cost_mart(
    feed: FileFeed, zones_df: DataFrame, mart: Table
) -> StreamingQuery:
    """Update the cost mart incrementally, writing only changed months. The state is one row of exact sums per month."""
    monthly_costs_df = summarized_trip_cost(trusted_trips(feed.read(), zones_df))
    mart.ensure(monthly_costs_df.schema)
    return feed.apply_to(mart, monthly_costs_df, mart.replace)


def monitor_quality(
    feed: FileFeed,
    zones_df: DataFrame,
    report: Table,
    ruleset: RuleSet = ANOMALY_RULESET,
    alert_denominator: int = 10,
) -> StreamingQuery:
    """Maintain a report by pickup date, with an ``alert`` when over ``1 / alert_denominator`` of trips fail a rule.

    The report is partitioned by year. The state is one row per date, so late trips are always counted.
    """
    trip_date = F.col("pickup_datetime").cast("date").alias("trip_date")
    daily_quality_df = count_failures_by(
        trusted_trips(feed.read(), zones_df), ruleset, [trip_date]
    ).select(
        "trip_date",
        "n_trips",
        "n_bad",
        (F.col("n_bad") * alert_denominator > F.col("n_trips")).alias("alert"),
        F.coalesce(F.year("trip_date").cast("string"), F.lit(UNDATED)).alias(
            report.partition_by
        ),
    )
    return feed.upsert_to(report, daily_quality_df, ["trip_date"])


def maintain_link_registry(
    feed: FileFeed, registry: Table, compact_from: int = 1_000_000
) -> StreamingQuery:
    """Maintain a registry of data files linked from incoming page snapshots, with first-seen and last-seen times.

    Upserts are merge-on-read: each batch appends new running totals and ``read_link_registry`` selects the latest.
    Compaction removes superseded rows once the recent row count exceeds both ``compact_from`` and the compacted row
    count. The amortized cost therefore scales with the number of changes, not the size of the registry.
    """
    link_stats_df = (
        data_urls(feed.read(), ["page_url", "page_id", "fetched_at"])
        .groupBy("page_url", "url")
        .agg(
            F.count("*").alias("n_snapshots"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.min(F.struct("fetched_at", "page_id"))["page_id"].alias("first_page_id"),
        )
        .withColumn(registry.partition_by, F.lit(RECENT))
    )
    registry.ensure(link_stats_df.schema)

    def append_and_compact(updates_df: DataFrame) -> None:
        registry.append(updates_df)
        n_recent = registry.read([RECENT]).count()
        if n_recent > compact_from and n_recent > registry.read([COMPACTED]).count():
            registry.rewrite(
                read_link_registry(registry).withColumn(
                    registry.partition_by, F.lit(COMPACTED)
                ),
                [RECENT],
            )

    return feed.apply_to(registry, link_stats_df, append_and_compact)


def read_link_registry(registry: Table) -> DataFrame:
    """Return the latest row per ``page_url`` and ``url`` from a registry written by ``maintain_link_registry``."""
    latest = F.max(
        F.struct("n_snapshots", "first_seen", "last_seen", "first_page_id")
    ).alias("latest")
    return (
        registry.read()
        .groupBy("page_url", "url")
        .agg(latest)
        .select("page_url", "url", "latest.*")
    )


def deduplicate_trips(feed: FileFeed, target: Table) -> StreamingQuery:
    """Append each distinct trip once, with the ``source_month`` in which it first appeared.

    Duplicates can arrive arbitrarily late, so no watermark could bound a state store. Batches are deduplicated against
    the target table instead. It is partitioned by pickup month, which all duplicates of a trip share, so only the
    affected partitions are read. If those are larger than the batch, a Bloom filter limits the shuffle to possible
    matches. Replays are idempotent.
    """
    pickup_month = F.coalesce(
        clock.month_label(clock.month_index_from_time("tpep_pickup_datetime")),
        F.lit(UNDATED),
    )
    trips_df = feed.read().withColumn(target.partition_by, pickup_month)
    target.ensure(trips_df.schema)

    def append_new_trips(batch_df: DataFrame, _: int) -> None:
        partition_counts = dict(batch_df.groupBy(target.partition_by).count().collect())
        table = replace(target, spark=batch_df.sparkSession)
        existing_df = table.read(partition_counts)
        if existing_df.count() > sum(partition_counts.values()):
            existing_df = apply_bloom_filter(
                existing_df, batch_df, [F.col(name) for name in YELLOW_RAW_TYPES]
            )
        new_trips_df = (
            batch_df.select(
                *YELLOW_RAW_TYPES, clock.month_index(SOURCE_MONTH).alias("month")
            )
            .union(existing_df.select(*YELLOW_RAW_TYPES, F.lit(_ALREADY_STORED_MARKER)))
            .groupBy(*YELLOW_RAW_TYPES)
            .agg(F.min("month").alias("month"))
            .filter(F.col("month") != _ALREADY_STORED_MARKER)
            .withColumns(
                {
                    SOURCE_MONTH: clock.month_label(F.col("month")),
                    target.partition_by: pickup_month,
                }
            )
        )
        table.append(new_trips_df.drop("month"))

    return feed.writer(target, trips_df).foreachBatch(append_new_trips).start()
