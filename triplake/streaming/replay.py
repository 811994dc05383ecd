"""Run a streaming job over historical data by replaying a stored table into a feed."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triplake.functions import clock
from triplake.schemas import SOURCE_MONTH
from triplake.sources import storage
from triplake.streaming.feed import PAGE_SCHEMA, TRIP_SCHEMA, FileFeed, await_queries
from triplake.workspace import new_work_path

StreamingJob = Callable[[FileFeed], StreamingQuery | Iterable[StreamingQuery]]


def replay_trips(trips_df: DataFrame, job: StreamingJob, num_batches: int = 3) -> None:
    """Replay raw trips in ``source_month`` order. Batches are split mid-month, since a month may arrive in parts."""
    months = sorted(
        row[0] for row in trips_df.select(SOURCE_MONTH).distinct().collect()
    )
    boundaries = (
        {months[len(months) * i // num_batches] for i in range(1, num_batches)}
        if months
        else set()
    )
    month = F.col(SOURCE_MONTH)
    is_second_half = (F.dayofmonth("tpep_pickup_datetime") > 15).eqNullSafe(True)
    past_boundary_flags = (
        ((month > boundary) | ((month == boundary) & is_second_half)).cast("int")
        for boundary in sorted(boundaries)
    )
    replay(trips_df, TRIP_SCHEMA, sum(past_boundary_flags, F.lit(0)), job)


def replay_pages(pages_df: DataFrame, job: StreamingJob, num_batches: int = 3) -> None:
    """Replay page snapshots in ``fetched_at`` order, in batches of roughly equal size."""
    fetched_micros = clock.epoch_micros(F.col("fetched_at"))
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    boundaries = (
        pages_df.agg(F.percentile_approx(fetched_micros, percentiles)).first()[0] or []
    )
    replay(
        pages_df,
        PAGE_SCHEMA,
        sum(
            ((fetched_micros > boundary).cast("int") for boundary in boundaries),
            F.lit(0),
        ),
        job,
    )


def replay(
    df: DataFrame, schema: str, batch_id_expr: Column, job: StreamingJob
) -> None:
    """Replay ``df`` into a new feed, one batch at a time in ``batch_id_expr`` order.

    After each batch arrives, the job resumes from its checkpoint, processes the available data and stops, as it would
    under a scheduler. The data is staged once, and each batch is moved into the feed so it appears all at once.
    """
    spark = df.sparkSession
    work_dir = new_work_path(spark, "feed")
    feed = FileFeed(spark, f"{work_dir}/arrived", schema, f"{work_dir}/checkpoints")
    storage.make_folder(spark, feed.folder)
    df.withColumn("delivery", batch_id_expr).write.partitionBy("delivery").parquet(
        f"{work_dir}/waiting"
    )
    staged_names = storage.children(spark, f"{work_dir}/waiting")
    batch_ids = sorted(
        int(name.removeprefix("delivery="))
        for name in staged_names
        if name.startswith("delivery=")
    )
    if not batch_ids:
        await_queries(job(feed))
    for batch_id in batch_ids:
        storage.publish(
            spark,
            f"{work_dir}/waiting/delivery={batch_id}",
            f"{feed.folder}/{batch_id}",
        )
        await_queries(job(feed))
