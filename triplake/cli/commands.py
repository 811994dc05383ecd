"""Subcommand handlers. Each handler's docstring is its help text, and it returns True if the job was incomplete."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from triplake import queries
from triplake.lake import Lake, Layer
from triplake.operators import explore
from triplake.operators.marts import select_month
from triplake.plans import delivery, end_to_end, maintenance, trusted
from triplake.plans.ingest_trips import ingest_period
from triplake.plans.ingest_zones import ingest_zone_files, load_zone_table
from triplake.plans.problems import ProblemLog
from triplake.plans.quality_reports import QualityChecks
from triplake.plans.setup import set_up_lake
from triplake.rulesets import ANOMALY_RULESET, RULESETS
from triplake.schemas import (
    ALL_MONTHS,
    GREEN,
    GREEN_COLUMN_MAPPINGS,
    SOURCE_MONTH,
    YELLOW,
    YELLOW_COLUMN_MAPPINGS,
    ZONE_LOOKUP,
)
from triplake.sources import catalog, monthly, storage
from triplake.sources.landing import key_path
from triplake.sources.tables import Table
from triplake.sources.web import LiveSite
from triplake.sources.zone_csv import read_csv_files
from triplake.streaming import demand, loads
from triplake.streaming.feed import PAGE_SCHEMA, TRIP_SCHEMA, FileFeed, await_queries

LAYERS = ("raw", "trusted", "analytics")
STREAMS = ("trusted", "distinct", "cost", "alerts", "hourly", "spells", "links")
# Column mappings and missing-column policy for each trip type supported by the trusted layer.
FIELD_MAPPINGS = {
    YELLOW: (YELLOW_COLUMN_MAPPINGS, "error"),
    GREEN: (GREEN_COLUMN_MAPPINGS, "null"),
}


def setup(spark: SparkSession, args: Namespace) -> None:
    """Create the three databases and the external raw table of yellow trips."""
    set_up_lake(_build_lake(spark, args), _resolve_source_folder(spark, args, YELLOW))


def ingest_trips(spark: SparkSession, args: Namespace) -> bool:
    """Ingest the monthly files listed on a publisher's page for a month or a year."""
    raw_layer = _build_lake(spark, args).raw
    ingest_args = (
        args.page_url,
        _resolve_prefix(args),
        args.trip_type,
        args.year,
        args.month,
    )
    result = ingest_period(
        spark, _build_site(args), raw_layer.root, *ingest_args, ProblemLog(raw_layer)
    )
    _write_or_show(result.outcomes, args)
    return _show_problems(result.problems, args)


def ingest_zones(spark: SparkSession, args: Namespace) -> bool:
    """Ingest the zone lookup file and extract the zone shapefile archive."""
    raw_layer = _build_lake(spark, args).raw
    ingest_args = (
        args.lookup_url,
        args.archive_url,
        _resolve_prefix(args),
        args.shape_prefix,
    )
    result = ingest_zone_files(
        spark, _build_site(args), raw_layer.root, *ingest_args, ProblemLog(raw_layer)
    )
    _write_or_show(result.landed, args)
    return _show_problems(result.problems, args)


def problems(spark: SparkSession, args: Namespace) -> None:
    """List the failures and rejected files from all ingestion runs, most recent first."""
    _write_or_show(
        ProblemLog(_build_lake(spark, args).raw)
        .table.read()
        .orderBy("logged_at", ascending=False),
        args,
    )


def load_zones(spark: SparkSession, args: Namespace) -> None:
    """Load the raw zone lookup CSV into the zone table."""
    load_zone_table(
        read_csv_files(spark, _resolve_source_folder(spark, args, ZONE_LOOKUP)),
        _build_lake(spark, args).trusted,
    )


def load_month(spark: SparkSession, args: Namespace) -> None:
    """Conform one month of raw trips, enrich it with zones and write it to the trusted table."""
    source = _resolve_source_folder(spark, args, args.trip_type)
    zone_table = _build_lake(spark, args).resolve(args.zone_table)
    mappings, on_missing = FIELD_MAPPINGS[args.trip_type]
    trusted.load_month(
        source,
        zone_table,
        _get_trusted_table(spark, args),
        args.month,
        args.mode,
        mappings,
        on_missing,
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill every raw month that is not yet fully loaded. Safe to interrupt and rerun."""
    source = _resolve_source_folder(spark, args, args.trip_type)
    target = _get_trusted_table(spark, args)
    mappings, on_missing = FIELD_MAPPINGS[args.trip_type]
    trusted.backfill(
        source,
        _read_zones(spark, args),
        target,
        args.through,
        args.months_per_commit,
        mappings,
        on_missing,
    )


def deliver(spark: SparkSession, args: Namespace) -> None:
    """Publish the monthly marts from the trusted table."""
    delivery.deliver(
        _get_trusted_table(spark, args),
        _build_lake(spark, args).analytics,
        args.month,
        args.marts,
        args.mode,
    )


def build_year(spark: SparkSession, args: Namespace) -> bool:
    """Run the end-to-end pipeline for a year of yellow trips, from one or more publisher pages to the marts."""
    site = _build_site(args)
    pages = site.pages(
        spark.createDataFrame([(url,) for url in args.page_urls], "url string")
    )
    skipped_df = end_to_end.build_year(
        _build_lake(spark, args), pages, site, _read_zones(spark, args), args.year
    )
    _write_or_show(skipped_df, args)
    return not skipped_df.isEmpty()


def quality(spark: SparkSession, args: Namespace) -> None:
    """Evaluate rule sets on a table and save the report to quality_reports. Rule failures are non-blocking."""
    checks = QualityChecks(
        _build_lake(spark, args),
        args.table or args.trip_type,
        [RULESETS[name] for name in args.rulesets],
    )
    _write_or_show(checks.run(args.month), args)


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split the trusted table by the anomaly rules into <table>_clean and <table>_quarantine."""
    table = _get_trusted_table(spark, args)
    clean_table, quarantine_table = (
        _build_lake(spark, args).trusted.table(f"{table.name}_{suffix}")
        for suffix in ("clean", "quarantine")
    )
    months = (
        {*clean_table.partitions(), *quarantine_table.partitions()}
        if args.month == ALL_MONTHS
        else [args.month]
    )
    maintenance.quarantine(
        select_month(table.read(), args.month),
        ANOMALY_RULESET,
        clean_table,
        quarantine_table,
        months,
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the trusted table and compact its small files."""
    _write_or_show(
        maintenance.deduplicate(
            _get_trusted_table(spark, args),
            None if args.month == ALL_MONTHS else [args.month],
        ),
        args,
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on files arriving in a folder. Each job writes to its own live_* tables."""
    lake = _build_lake(spark, args)
    schema = PAGE_SCHEMA if args.job == "links" else TRIP_SCHEMA
    feed = FileFeed(
        spark,
        args.feed,
        schema,
        args.checkpoints,
        args.interval,
        args.max_bytes_per_batch,
    )
    trusted_table = lake.trusted.table
    analytics_table = lake.analytics.table
    job_launchers = {
        "trusted": lambda: loads.load_trusted(
            feed, _read_zones(spark, args), trusted_table("live_trips")
        ),
        "distinct": lambda: loads.deduplicate_trips(
            feed, trusted_table("live_distinct_trips", "pickup_month")
        ),
        "cost": lambda: loads.maintain_cost_mart(
            feed, _read_zones(spark, args), analytics_table("live_trip_cost")
        ),
        "alerts": lambda: loads.monitor_quality(
            feed, _read_zones(spark, args), analytics_table("live_alerts", "trip_year")
        ),
        "hourly": lambda: demand.count_hourly_pickups(
            feed,
            analytics_table("live_hourly_pickups"),
            trusted_table("live_misdated_trips", SOURCE_MONTH),
        ),
        "spells": lambda: demand.track_busy_sessions(
            feed,
            analytics_table("live_pickup_slots"),
            analytics_table("live_busy_spells"),
        ),
        "links": lambda: loads.maintain_link_registry(
            feed, analytics_table("live_published_files", "part")
        ),
    }
    await_queries(job_launchers[args.job]())


def profile(spark: SparkSession, args: Namespace) -> None:
    """Profile the columns of any ingested dataset."""
    trips = monthly.read_dataset(
        spark, _resolve_source_folder(spark, args, args.trip_type), args.months
    )
    _write_or_show(explore.profile(trips), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a parameterized SQL query, using IDENTIFIER(:name) for each input table and :name for each argument."""
    lake = _build_lake(spark, args)
    if any(table == f"{lake.raw.database}.{YELLOW}" for _, table in args.input):
        setup(spark, args)
    inputs = {name: lake.resolve(table) for name, table in args.input}
    _write_or_show(catalog.run_sql(spark, args.text, inputs, dict(args.argument)), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a folder of input tables."""
    _write_or_show(queries.discover_queries()[args.query](spark, args.data_dir), args)


def _build_lake(spark: SparkSession, args: Namespace) -> Lake:
    default_lake, overrides = Lake.under(spark, args.lake, args.name), vars(args)

    def build_layer(name: str) -> Layer:
        folder = overrides[f"{name}_folder"] or getattr(default_lake, name).root
        database = overrides[f"{name}_database"] or getattr(default_lake, name).database
        return Layer(spark, storage.qualify_path(spark, folder), database)

    return Lake(*map(build_layer, LAYERS))


def _resolve_prefix(args: Namespace) -> str:
    return (args.prefix or args.name).rstrip("/")


def _resolve_source_folder(spark: SparkSession, args: Namespace, dataset: str) -> str:
    return args.source_folder or _build_lake(spark, args).raw.folder(
        key_path(f"{_resolve_prefix(args)}/{dataset}")
    )


def _get_trusted_table(spark: SparkSession, args: Namespace) -> Table:
    return _build_lake(spark, args).trusted.table(args.table or args.trip_type)


def _read_zones(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.table(_build_lake(spark, args).resolve(args.zone_table))


def _build_site(args: Namespace) -> LiveSite:
    return LiveSite(
        dict(args.header), attempts=args.attempts, schemes=tuple(args.schemes)
    )


def _show_problems(problems_df: DataFrame, args: Namespace) -> bool:
    if problems_df.isEmpty():
        return False
    problems_df.show(args.show, truncate=False)
    return True


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)
