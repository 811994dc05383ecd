"""Catalog tables stored as Snappy Parquet, with append, replace, rewrite and upsert operations."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triplake.operators.joins import lookup
from triplake.schemas import PARTITION_MONTH
from triplake.session import handed_to, get_session_with_settings
from triplake.sources import catalog, storage
from triplake.sources.partitioned import without_sort

APPEND = "append"
REPLACE = "replace"
LOAD_MODES = (APPEND, REPLACE)

_READY = "_READY"
_CLEARED_MARKER_PREFIX = "_CLEARED_"
_PUBLISHED = "_PUBLISHED"
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def validate_load_mode(mode: str) -> str:
    """Return ``mode`` if it is a supported load mode, otherwise raise ``ValueError``."""
    if mode not in LOAD_MODES:
        raise ValueError(f"the mode is {' or '.join(LOAD_MODES)}, got {mode!r}")
    return mode


@dataclass(frozen=True)
class Table:
    """The table ``database.name``, stored at ``<root>/<database>/<name>`` and partitioned by one string column.

    The table is created on first use. Writes only modify files in the affected partitions. Concurrent writers are not
    supported. Without ``partition_by``, only appends and full overwrites are supported.
    """

    spark: SparkSession
    root: str
    database: str
    name: str
    partition_by: str | None = PARTITION_MONTH

    def __post_init__(self) -> None:
        catalog.table_name(self.database, self.name)

    @property
    def catalog_name(self) -> str:
        return catalog.table_name(self.database, self.name)

    @property
    def path(self) -> str:
        return f"{self.root}/{self.database}/{self.name}"

    def exists(self) -> bool:
        """Return whether the table exists, re-registering its files if the catalog (e.g. an in-memory one) lost it."""
        if self.spark.catalog.tableExists(self.catalog_name):
            return True
        if all(
            name.startswith(("_", "."))
            for name in storage.children(self.spark, self.path)
        ):
            return False
        self._create(self.spark.read.parquet(self.path).schema)
        if self.partition_by:
            self.spark.catalog.recoverPartitions(self.catalog_name)
        return True

    def ensure(self, schema: StructType) -> None:
        """Create an empty table if it doesn't exist. Raise if a table with this name has a different location."""
        if not self.exists():
            self._create(schema)
            return
        location = self._detail("Location").rstrip("/")
        expected_path = storage.qualify_path(self.spark, self.path)
        if expected_path not in (location, unquote(location)):
            raise ValueError(
                f"{self.database}.{self.name} is stored at {location}, not at {expected_path}"
            )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table through the catalog, optionally filtered to the given partitions."""
        if not self.exists():
            raise LookupError(f"there is no table {self.database}.{self.name}")
        # The session's cached file listing may be stale if a stream or another job has written to the table.
        self.spark.catalog.refreshTable(self.catalog_name)
        df = self.spark.table(self.catalog_name)
        return (
            df
            if partitions is None
            else df.filter(F.col(self.partition_by).isin(list(partitions)))
        )

    def row_counts(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Return the row ``count`` of each non-empty partition, optionally filtered to the given partitions.

        Aggregate pushdown gets the counts from Parquet footers, but requires reading by path with settings applied in
        a sibling session. Falls back to a scan if another tool has placed a partition outside the table directory.
        """
        partitions = None if partitions is None else list(partitions)
        df, base_path = self.read(partitions), storage.qualify_path(
            self.spark, self.path
        )
        parent_dirs = {unquote(file.rpartition("/")[0]) for file in df.inputFiles()}
        partition_dirs = [
            storage.qualify_path(self.spark, parent_dir) for parent_dir in parent_dirs
        ]
        if partition_dirs and all(
            path.startswith(f"{base_path}/{self.partition_by}=")
            for path in partition_dirs
        ):
            reader = get_session_with_settings(
                self.spark, {**self.spark.conf.getAll, **_AGGREGATE_PUSHDOWN_SETTINGS}
            ).read
            df = (
                reader.schema(df.schema)
                .option("basePath", base_path)
                .parquet(*partition_dirs)
            )
            df = (
                df
                if partitions is None
                else df.filter(F.col(self.partition_by).isin(partitions))
            )
        with handed_to(self.spark, df.groupBy(self.partition_by).count()) as counts_df:
            return counts_df.filter(F.col("count") > 0)

    def partitions(self) -> list[str]:
        """Return the sorted partition values registered in the catalog."""
        if not self.exists():
            return []
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.catalog_name}"
        ).collect()
        return sorted(unquote(row[0].partition("=")[2]) for row in partition_rows)

    def save(
        self, df: DataFrame, mode: str = APPEND, partitions: Iterable[str] = ()
    ) -> None:
        """Write ``df`` using ``append`` or ``replace``, depending on ``mode``."""
        if validate_load_mode(mode) == APPEND:
            self.append(df)
        else:
            self.replace(df, partitions)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self.finish_rewrites()
        self._insert(df, overwrite=False)

    def replace(self, df: DataFrame, partitions: Iterable[str] = ()) -> None:
        """Overwrite the partitions present in ``df``, and clear any of ``partitions`` that receive no rows.

        A partition's old files are deleted only after all new files are written. ``df`` must not be derived from this
        table; use ``rewrite`` in that case.
        """
        self.finish_rewrites()
        self._replace(df, partitions)

    def rewrite(self, df: DataFrame, partitions: Iterable[str] = ()) -> None:
        """Like ``replace``, but safe for data derived from this table. Output is rebalanced into evenly sized files."""
        with self.rewriting(partitions) as stage:
            stage(df.hint("rebalance", self.partition_by))

    @contextmanager
    def rewriting(
        self, partitions: Iterable[str] = ()
    ) -> Iterator[Callable[[DataFrame], None]]:
        """Yield a function that stages a DataFrame without repartitioning. On exit, ``replace`` with all staged data.

        Parquet has no transactions, and data derived from this table can't be recomputed once the old files are
        deleted. It is therefore written once to a staging directory and moved into the table one partition at a time.
        If the move is interrupted, the next write to the table completes it.
        """

        def stage(df: DataFrame) -> None:
            df, target_dtypes = (
                self._arranged(df),
                self.spark.table(self.catalog_name).dtypes,
            )
            typed_df = (
                df
                if df.dtypes == target_dtypes
                else df.select(*(df[name].cast(dtype) for name, dtype in target_dtypes))
            )
            with without_sort(self.spark, typed_df) as output_df:
                writer = output_df.write.partitionBy(self.partition_by)
                writer.parquet(
                    f"{staging_dir}/rows/{uuid4().hex}", compression="snappy"
                )

        self.finish_rewrites()
        with storage.staging_folder(self.spark, self._rewrites) as staging_dir:
            yield stage
            for partition in partitions:
                storage.make_folder(
                    self.spark,
                    f"{staging_dir}/rows/none/{self.partition_by}={quote(partition, safe='')}",
                )
            storage.touch(self.spark, f"{staging_dir}/{_READY}")
            self._publish(staging_dir)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``df``, replacing all existing rows with the same partition and keys. Key matching is null-safe."""
        self.finish_rewrites()
        existing_partitions = set(self.partitions())
        if existing_partitions:
            existing_partitions &= {
                row[0] for row in df.select(self.partition_by).distinct().collect()
            }
        if not existing_partitions:
            self._overwrite(df.hint("rebalance", self.partition_by))
            return
        keys = list(dict.fromkeys([self.partition_by, *keys]))
        unmatched_df = lookup(
            self.read(existing_partitions),
            df.select(*keys).distinct(),
            keys,
            "left_anti",
            match_nulls=True,
        )
        self.rewrite(unmatched_df.unionByName(df))

    def finish_rewrites(self) -> None:
        """Complete any rewrite that was fully staged but interrupted before it finished publishing."""
        for name in storage.children(self.spark, self._rewrites):
            staging_dir = f"{self._rewrites}/{name}"
            if storage.exists(self.spark, f"{staging_dir}/{_READY}"):
                self._publish(staging_dir)

    @property
    def _rewrites(self) -> str:
        return f"{self.root}/{self.database}/_rewrites/{self.name}"

    def _publish(self, staging_dir: str) -> None:
        staged_by_partition = defaultdict(list)
        for write_id in storage.children(self.spark, f"{staging_dir}/rows"):
            for name in storage.children(self.spark, f"{staging_dir}/rows/{write_id}"):
                if name.startswith(f"{self.partition_by}="):
                    staged_by_partition[unquote(name.partition("=")[2])].append(
                        (f"{staging_dir}/rows/{write_id}", name)
                    )
        for index, partition in enumerate(sorted(staged_by_partition)):
            # The marker prevents a resumed run from deleting files it has already published.
            if not storage.exists(
                self.spark, f"{staging_dir}/{_CLEARED_MARKER_PREFIX}{index}"
            ):
                self._empty(partition)
                storage.touch(
                    self.spark, f"{staging_dir}/{_CLEARED_MARKER_PREFIX}{index}"
                )
            for source_dir, name in staged_by_partition[partition]:
                self._move_in(f"{source_dir}/{name}", f"{self.path}/{name}", partition)
        storage.publish(
            self.spark, f"{staging_dir}/{_READY}", f"{staging_dir}/{_PUBLISHED}"
        )

    def _move_in(self, source_dir: str, target_dir: str, partition: str) -> None:
        for name in storage.children(self.spark, source_dir):
            storage.publish(self.spark, f"{source_dir}/{name}", f"{target_dir}/{name}")
        if storage.children(self.spark, target_dir):
            self._on_partition(
                "ALTER TABLE {table} ADD IF NOT EXISTS {partition}", partition
            )

    def _create(self, schema: StructType) -> None:
        columns_ddl = (
            StructType([field for field in schema if field.name != self.partition_by])
            .toNullable()
            .toDDL()
        )
        partition_clause = ""
        if self.partition_by:
            columns_ddl += f", {catalog.quote_identifier(self.partition_by)} string"
            partition_clause = (
                f"PARTITIONED BY ({catalog.quote_identifier(self.partition_by)})"
            )
        catalog.create_database(
            self.spark, self.database, f"{self.root}/{self.database}"
        )
        storage.make_folder(self.spark, self.path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.catalog_name} ({columns_ddl}) USING parquet "
            f"OPTIONS (compression 'snappy', partitionOverwriteMode 'dynamic') {partition_clause} LOCATION :path",
            {"path": storage.qualify_path(self.spark, self.path)},
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Reorder the columns to match the table, since ``insertInto`` resolves columns by position."""
        self.ensure(df.schema)
        columns = self.spark.table(self.catalog_name).columns
        if sorted(columns) != sorted(df.columns):
            raise ValueError(
                f"{self.database}.{self.name} has the columns {columns}, got {df.columns}"
            )
        return df if columns == df.columns else df.select(*columns)

    def _replace(self, df: DataFrame, partitions: Iterable[str]) -> None:
        """Run a dynamic overwrite, then clear the ``partitions`` it skipped, detected by their remaining old files."""
        partitions = list(partitions)
        old_files = (
            set(self.read(partitions).inputFiles())
            if partitions and self.exists()
            else set()
        )
        self._overwrite(df)
        if old_files:
            skipped_dirs = {
                file.split("/")[-2]
                for file in old_files.intersection(self.read(partitions).inputFiles())
            }
            for partition in partitions:
                if f"{self.partition_by}={partition}" in skipped_dirs:
                    self._empty(partition)

    def _overwrite(self, df: DataFrame) -> None:
        if self.exists() and not self._overwrites_by_partition(df.sparkSession):
            raise RuntimeError(
                f"overwriting {self.database}.{self.name} would empty all of its partitions: "
                "set spark.sql.sources.partitionOverwriteMode to dynamic"
            )
        self._insert(df, overwrite=True)

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        df = self._arranged(df)
        if not self.partition_by:
            df.write.insertInto(self.catalog_name, overwrite)
            return
        with without_sort(self.spark, df) as output_df:
            # Each session caches its own table metadata, so both need a refresh.
            output_df.sparkSession.catalog.refreshTable(self.catalog_name)
            output_df.write.insertInto(self.catalog_name, overwrite)
        df.sparkSession.catalog.refreshTable(self.catalog_name)

    def _overwrites_by_partition(self, write_session: SparkSession) -> bool:
        """Check for dynamic overwrite in the table options (always set by this class), then in the session config."""
        options = self._detail("Storage Properties").lower()
        if "partitionoverwritemode=" in options:
            return "partitionoverwritemode=dynamic" in options
        return (
            write_session.conf.get("spark.sql.sources.partitionOverwriteMode").lower()
            == "dynamic"
        )

    def _detail(self, key: str) -> str:
        details = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.catalog_name}"
        ).collect()
        return {row.col_name: row.data_type for row in details}.get(key, "")

    def _empty(self, partition: str) -> None:
        null_columns = ", ".join(
            ["NULL"] * (len(self.spark.table(self.catalog_name).columns) - 1)
        )
        self._on_partition(
            f"INSERT OVERWRITE {{table}} {{partition}} SELECT {null_columns} WHERE false",
            partition,
        )
        self._on_partition("ALTER TABLE {table} DROP IF EXISTS {partition}", partition)

    def _on_partition(self, statement: str, value: str) -> None:
        partition_spec = (
            f"PARTITION ({catalog.quote_identifier(self.partition_by)} = :value)"
        )
        self.spark.sql(
            statement.format(table=self.catalog_name, partition=partition_spec),
            {"value": value},
        )
