"""Test streaming jobs with replayed micro-batches, out-of-range timestamps and out-of-order files."""

import os
import time
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    TRIP_TYPES,
    make_arrow_table,
    assert_same_rows,
    list_data_files,
    make_trip,
    tuples,
    make_zones_df,
)
from triplake.streaming import demand, loads
from triplake.streaming.feed import PAGE_SCHEMA, TRIP_SCHEMA, FileFeed, await_queries

SECONDS_PER_YEAR = 365 * 24 * 3600


@pytest.fixture
def feed(spark, tmp_path):
    (tmp_path / "arrived").mkdir()
    return FileFeed(
        spark, str(tmp_path / "arrived"), TRIP_SCHEMA, str(tmp_path / "checkpoints")
    )


@pytest.fixture
def deliver(feed):
    """Provide a function that writes trips to a new file in the feed's input directory and returns its path."""
    file_ids = count()

    def write_trips(*trips):
        path = f"{feed.folder}/{next(file_ids)}.parquet"
        pq.write_table(make_arrow_table(trips, TRIP_TYPES), path)
        return path

    return write_trips


def delete_last_commit(tmp_path):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in tmp_path.glob("checkpoints/*/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
        last_commit.unlink()


def make_trip_at(timestamp, month):
    pickup_time = datetime.fromisoformat(timestamp)
    return make_trip(pickup_time, pickup_time + timedelta(minutes=5), month)


def count_hourly(feed, _, table):
    return demand.count_hourly_pickups(
        feed, table, replace(table, name="set_aside", partition_by="source_month")
    )


def track_spells(feed, _, table):
    return [
        demand.track_busy_sessions(
            feed, replace(table, name="slots"), table, min_trips=2
        )
    ]


@pytest.mark.parametrize(
    ("job", "figure", "expected"),
    [
        (lambda *args: [loads.load_trusted(*args)], "count(*)", 4),
        (
            lambda *args: [loads.maintain_cost_mart(*args)],
            "sum(sum_total_amount)",
            50.0,
        ),
        (lambda *args: [loads.monitor_quality(*args)], "sum(n_trips)", 4),
        (
            lambda feed, zones_df, table: [loads.deduplicate_trips(feed, table)],
            "count(*)",
            3,
        ),
        (count_hourly, "sum(n_trips)", 4),
        (track_spells, "sum(n_trips)", 4),
    ],
    ids=["trusted", "cost", "quality", "first copies", "hourly", "spells"],
)
def test_late_file_with_old_mtime_is_counted_exactly_once_after_batch_replay(
    spark, lake, feed, deliver, tmp_path, job, figure, expected
):
    table = lake.trusted.table("result")
    june_trip = make_trip_at("2024-06-05 10:00", "2024-06")
    for trips, age_seconds in (
        ([june_trip, june_trip], 0),
        ([make_trip(), make_trip(vendorid=2)], SECONDS_PER_YEAR),
    ):
        os.utime(deliver(*trips), (0, time.time() - age_seconds))
        await_queries(job(feed, make_zones_df(spark), table))
        assert not table.read().isEmpty()
    delete_last_commit(tmp_path)
    queries = job(feed, make_zones_df(spark), table)
    await_queries(queries)
    assert queries[0].recentProgress[0].batchId == 1
    assert tuples(table.read().selectExpr(figure)) == [(expected,)]


def test_cost_mart_rewrites_only_partitions_in_batch(spark, lake, feed, deliver):
    cost_table = lake.analytics.table("cost")
    january_files_by_batch = []
    for month in ("2024-01", "2024-02"):
        deliver(make_trip(month=month))
        await_queries(loads.maintain_cost_mart(feed, make_zones_df(spark), cost_table))
        january_files_by_batch.append(list_data_files(cost_table, "2024-01"))
    assert january_files_by_batch[0] == january_files_by_batch[
        1
    ] and cost_table.partitions() == ["2024-01", "2024-02"]


def test_far_future_pickup_is_quarantined_without_dropping_other_trips(
    lake, feed, deliver
):
    counts_table = lake.analytics.table("counts")
    quarantine_table = lake.trusted.table("set_aside", "source_month")
    for timestamps in (
        ["2087-05-06 10:00", "2024-02-01 23:59:59"],
        ["2024-02-02 00:00"],
        ["2023-12-29 00:00"],
    ):
        deliver(*(make_trip_at(timestamp, "2024-01") for timestamp in timestamps))
        await_queries(demand.count_hourly_pickups(feed, counts_table, quarantine_table))
    assert_same_rows(
        counts_table.read().select("hour_start"),
        [(datetime(2023, 12, 29),), (datetime(2024, 2, 1, 23),)],
    )
    assert_same_rows(
        quarantine_table.read().select("tpep_pickup_datetime"),
        [(datetime(2087, 5, 6, 10),), (datetime(2024, 2, 2),)],
    )


def test_batches_from_another_feed_are_not_treated_as_replays(
    lake, feed, deliver, tmp_path
):
    counts_table = lake.analytics.table("counts")
    deliver(make_trip())
    for source in (feed, replace(feed, checkpoints=str(tmp_path / "other"))):
        stream_df = source.read().selectExpr(
            "source_month AS partition_dt", "1L AS n_trips"
        )
        await_queries(source.accumulate_to(counts_table, stream_df, {"n_trips": F.sum}))
    assert tuples(counts_table.read().select("n_trips")) == [(2,)]


def test_link_registry_appends_changes_and_compacts_periodically(lake, feed):
    registry_table = lake.raw.table("register", "part")
    page_feed = replace(feed, schema=PAGE_SCHEMA)
    partition_counts = []
    column_types = {
        "page_id": "bigint",
        "page_url": "string",
        "fetched_at": "timestamp_ntz",
        "html": "string",
    }
    for page_id, link_names in enumerate(("abc", "a", "ad", "b")):
        html = "".join(f"<a href={name}.parquet>" for name in link_names)
        path = f"{feed.folder}/{page_id}.parquet"
        pq.write_table(
            make_arrow_table(
                [(page_id, "u", datetime(2024, 1, 9 - page_id), html)], column_types
            ),
            path,
        )
        os.utime(path, (0, time.time() - page_id * SECONDS_PER_YEAR))
        await_queries(
            loads.maintain_link_registry(page_feed, registry_table, compact_from=0)
        )
        partition_counts.append(
            dict(tuples(registry_table.read().groupBy("part").count()))
        )
    assert partition_counts == [
        {"compacted": 3},
        {"compacted": 3, "recent": 1},
        {"compacted": 3, "recent": 3},
        {"compacted": 4},
    ]
    links_df = loads.read_link_registry(registry_table).select(
        "url", "n_snapshots", "first_page_id"
    )
    assert_same_rows(
        links_df,
        [
            ("a.parquet", 3, 2),
            ("b.parquet", 2, 3),
            ("c.parquet", 1, 0),
            ("d.parquet", 1, 2),
        ],
    )


def test_deduplicating_small_batch_does_not_shuffle_existing_rows(
    lake, feed, deliver, work_of
):
    table = lake.trusted.table("distinct", "pickup_month")
    deliver(*(make_trip(vendorid=vendor_id) for vendor_id in range(2000)))
    await_queries(loads.deduplicate_trips(feed, table))
    deliver(make_trip(vendorid=7), make_trip(vendorid=-1))
    metrics = work_of(lambda: await_queries(loads.deduplicate_trips(feed, table)))
    assert metrics.shuffled_rows < 20 and metrics.written_rows == 1


def test_late_pickup_merges_sessions_across_month_boundary(lake, feed, deliver):
    slots_table = lake.analytics.table("slots")
    sessions_table = lake.analytics.table("spells")

    def process_batch(month, *timestamps):
        deliver(*(make_trip_at(timestamp, month) for timestamp in timestamps))
        await_queries(demand.track_busy_sessions(feed, slots_table, sessions_table))
        return sorted(
            (f"{first_pickup:%m-%d %H:%M}", n_trips)
            for first_pickup, n_trips in tuples(
                sessions_table.read().select("first_pickup", "n_trips")
            )
        )

    initial_sessions = process_batch(
        "2024-01", "2024-01-31 23:20", "2024-01-31 23:35", *["2024-02-01 00:05"] * 3
    )
    assert initial_sessions == [("02-01 00:05", 3)]
    assert process_batch("2024-02", "2024-01-31 23:50") == [("01-31 23:20", 6)]
    assert process_batch("2024-02", "2024-02-01 00:20", "2024-02-01 00:35:01") == [
        ("01-31 23:20", 7)
    ]
    january_files = list_data_files(sessions_table, "2024-01")
    assert process_batch("2024-02", *["2024-02-20 12:00"] * 3) == [
        ("01-31 23:20", 7),
        ("02-20 12:00", 3),
    ]
    assert list_data_files(sessions_table, "2024-01") == january_files
