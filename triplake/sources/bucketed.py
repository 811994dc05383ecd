"""Parquet directories bucketed by a key, so that joins and aggregations that include the key avoid a shuffle.

Spark only reads and writes bucketed data through its catalog, so each directory is temporarily registered as an
external table. Dropping that table does not delete the files.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from triplake.session import handed_to, get_session_with_settings
from triplake.sources import catalog, storage
from triplake.sources.partitioned import without_sort

_ALL_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"


def write_buckets(df: DataFrame, path: str, bucket_key: str, n_buckets: int) -> None:
    """Write buckets to the new directory ``path``. Row order is kept after ``repartition(n_buckets, bucket_key)``."""
    with without_sort(df.sparkSession, df) as output_df, _temporary_table_name(
        output_df.sparkSession
    ) as name:
        writer = output_df.write.bucketBy(n_buckets, bucket_key)
        writer.saveAsTable(
            name, "parquet", path=storage.qualify_path(df.sparkSession, path)
        )


def read_buckets(
    spark: SparkSession, path: str, schema_ddl: str, bucket_key: str, n_buckets: int
) -> DataFrame:
    """Read data written by ``write_buckets`` with the same bucket key and number of buckets."""
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema_ddl}) USING parquet "
            f"CLUSTERED BY ({catalog.quote_identifier(bucket_key)}) INTO {n_buckets} BUCKETS LOCATION :path",
            {"path": storage.qualify_path(spark, path)},
        )
        return spark.table(name)


def materialize_by_bucket(
    df: DataFrame, base_dir: str, bucket_key: str, n_buckets: int
) -> DataFrame:
    """Materialize ``df`` as buckets in ``base_dir`` and read it back. Data derived from such buckets is not shuffled.

    By default, Spark shuffles both sides of a join that has join keys in addition to the bucket key. This can only be
    disabled with a session setting, so the DataFrame is computed in a separate session on the same SparkContext.
    """
    spark = df.sparkSession
    path = f"{base_dir}/rows-{uuid4().hex}"
    with handed_to(
        get_session_with_settings(
            spark, {**spark.conf.getAll, _ALL_KEYS_SETTING: "false"}
        ),
        df,
    ) as rebound_df:
        write_buckets(
            rebound_df.repartition(n_buckets, bucket_key), path, bucket_key, n_buckets
        )
    return read_buckets(
        spark, path, df.schema.toNullable().toDDL(), bucket_key, n_buckets
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"buckets_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
