"""The file source, sinks and query helpers shared by all streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from triplake.schemas import SOURCE_MONTH, YELLOW_RAW_TYPES, to_ddl
from triplake.sources.tables import Table
from triplake.workspace import scratch_folder

TRIP_SCHEMA = to_ddl({SOURCE_MONTH: "string", **YELLOW_RAW_TYPES})
PAGE_SCHEMA = "page_id bigint, page_url string, fetched_at timestamp_ntz, html string"
LAST_BATCH = "last_batch"

# By default Spark skips files a week older than the newest one seen, but moved files keep their modification time.
_UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class FileFeed:
    """A streaming source of Parquet files with a declared ``schema``, read recursively from ``folder``.

    Jobs save their progress under ``checkpoints`` and resume from there on restart. With a trigger ``interval`` such
    as ``'1 minute'`` they keep running. Otherwise they process all available files and stop.
    """

    spark: SparkSession
    folder: str
    schema: str
    checkpoints: str
    interval: str | None = None
    max_bytes_per_batch: int | None = None

    def read(self) -> DataFrame:
        """Read incoming files as a streaming DataFrame, regardless of their modification time."""
        reader = self.spark.readStream.schema(self.schema).options(
            recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE
        )
        if self.max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        return reader.parquet(self.folder)

    def append_to(self, table: Table, stream_df: DataFrame) -> StreamingQuery:
        """Append a stream with exactly-once semantics: readers only see files committed to the sink's metadata log.

        For the same reason, this stream must be the table's only writer, and batch jobs must not write to it.
        """
        table.ensure(stream_df.schema)
        writer = (
            self.writer(table, stream_df)
            .format("parquet")
            .option("compression", "snappy")
        )
        return writer.partitionBy(table.partition_by).start(table.path)

    def apply_to(
        self,
        table: Table,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame], None],
    ) -> StreamingQuery:
        """Pass each micro-batch's new or updated rows to ``write_batch``, which must be idempotent."""

        def process_batch(batch_df: DataFrame, _: int) -> None:
            with self._saved(batch_df) as updates_df:
                if not updates_df.isEmpty():
                    write_batch(updates_df)

        return (
            self.writer(table, stream_df)
            .outputMode("update")
            .foreachBatch(process_batch)
            .start()
        )

    def upsert_to(
        self, table: Table, stream_df: DataFrame, keys: Sequence[str]
    ) -> StreamingQuery:
        """Upsert a streaming aggregate into a table. Rows are running totals, so replays are idempotent."""
        table.ensure(stream_df.schema)
        return self.apply_to(
            table, stream_df, lambda updates_df: table.upsert(updates_df, keys)
        )

    def accumulate_to(
        self,
        table: Table,
        stream_df: DataFrame,
        aggregations: Mapping[str, Callable[[str], Column]],
        after_merge: Callable[[DataFrame], None] | None = None,
    ) -> StreamingQuery:
        """Incrementally aggregate a stream into a table, using the table itself as the only state.

        ``aggregations`` maps columns to functions that can merge their own partial results, such as sum or min. The
        other columns are the grouping keys. Each batch's aggregate is merged into the affected partitions and passed to
        ``after_merge``. No watermark is needed to bound the state, so late data is always counted. Stored rows record
        their ``LAST_BATCH``, which prevents double counting when a batch is replayed.
        """
        keys = [name for name in stream_df.columns if name not in aggregations]

        def aggregate(df: DataFrame) -> DataFrame:
            return df.groupBy(*keys).agg(
                *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_key = f"{self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}/{batch_id}"
            with self._saved(aggregate(batch_df)) as batch_agg_df:
                affected_partitions = [
                    row[0]
                    for row in batch_agg_df.select(table.partition_by)
                    .distinct()
                    .collect()
                ]
                if not affected_partitions:
                    return
                table.finish_rewrites()
                existing_df = table.read(affected_partitions)
                if existing_df.filter(F.col(LAST_BATCH) == batch_key).isEmpty():
                    totals_df = aggregate(
                        batch_agg_df.unionByName(existing_df.drop(LAST_BATCH))
                    )
                    table.rewrite(totals_df.withColumn(LAST_BATCH, F.lit(batch_key)))
                if after_merge is not None:
                    after_merge(batch_agg_df)

        table.ensure(aggregate(stream_df).withColumn(LAST_BATCH, F.lit("")).schema)
        return self.writer(table, stream_df).foreachBatch(process_batch).start()

    def writer(self, table: Table, stream_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer with this feed's trigger and the checkpoint location for ``table``."""
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.checkpoints}/{table.database}/{table.name}"
        )
        return (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )

    @contextmanager
    def _saved(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Materialize a batch once and read it back outside the stream's session, where AQE may be disabled."""
        with scratch_folder(self.spark) as temp_dir:
            batch_df.write.parquet(f"{temp_dir}/batch")
            yield self.spark.read.schema(batch_df.schema).parquet(f"{temp_dir}/batch")


def await_queries(queries: StreamingQuery | Iterable[StreamingQuery]) -> None:
    """Wait for a job's queries to terminate. If one fails, stop the others and raise."""
    queries = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    try:
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(10)
            ]
    finally:
        for query in queries:
            query.stop()
