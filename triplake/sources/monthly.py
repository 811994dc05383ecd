"""Read and write raw monthly data, stored as one Parquet file or directory per month named ``<YYYY-MM>.parquet``."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triplake.functions.clock import validate_month, is_month
from triplake.operators.conform import conform, merge_schemas
from triplake.schemas import SOURCE_MONTH, ColumnMapping, to_ddl
from triplake.sources import storage
from triplake.sources.partitioned import without_sort
from triplake.workspace import run_concurrently

_SUFFIX = ".parquet"
_MONTH_PATH_PATTERN = r"^.*/([0-9]{4}-[0-9]{2})\.parquet(/|$)"


def get_month_path(base_dir: str, month: str) -> str:
    """Return the path of a month's Parquet data."""
    return f"{base_dir.rstrip('/')}/{validate_month(month)}{_SUFFIX}"


def list_months(spark: SparkSession, base_dir: str) -> list[str]:
    """List the available months in order. Raise if the directory is missing, so a typo isn't treated as empty input."""
    if not storage.exists(spark, base_dir):
        raise FileNotFoundError(base_dir)
    stems = (
        name.removesuffix(_SUFFIX)
        for name in storage.children(spark, base_dir)
        if name.endswith(_SUFFIX)
    )
    return [stem for stem in stems if is_month(stem)]


def read_month(spark: SparkSession, base_dir: str, month: str) -> DataFrame:
    """Read one month of data using the file's own schema."""
    return spark.read.parquet(get_month_path(base_dir, month))


def read_dataset(
    spark: SparkSession,
    base_dir: str,
    months: Iterable[str] | None = None,
    fields: Iterable[ColumnMapping] | None = None,
    on_missing: str = "null",
) -> DataFrame:
    """Read the given months of a dataset (all by default) into one DataFrame with a ``source_month`` column.

    Column names and types drift between months, and Spark can't merge such schemas. Months are therefore grouped into
    one scan per schema, and each scan is conformed to ``fields`` (by default, every column found, in its widest type).
    """
    months = list_months(spark, base_dir) if months is None else sorted(set(months))
    paths_by_schema: dict[StructType, list[str]] = defaultdict(list)
    schemas = run_concurrently(
        spark, lambda month: read_month(spark, base_dir, month).schema, months
    )
    for month, schema in zip(months, schemas):
        paths_by_schema[schema].append(get_month_path(base_dir, month))

    fields = [
        field
        for field in fields or merge_schemas(paths_by_schema)
        if field.name != SOURCE_MONTH
    ]
    if not months:
        column_types = {
            SOURCE_MONTH: "string",
            **{field.name: field.type for field in fields},
        }
        return spark.createDataFrame([], to_ddl(column_types))
    source_month = F.regexp_extract(
        "_metadata.file_path", _MONTH_PATH_PATTERN, 1
    ).alias(SOURCE_MONTH)
    dfs = (
        spark.read.schema(schema).parquet(*paths)
        for schema, paths in paths_by_schema.items()
    )
    return reduce(
        DataFrame.unionByName,
        (conform(df, fields, on_missing, keep=[source_month]) for df in dfs),
    )


def write_months(
    trips_df: DataFrame, base_dir: str, months: Iterable[str] | None = None
) -> None:
    """Write one Parquet directory per ``source_month``, in a single pass with no shuffle or sort.

    If ``months`` is given, write exactly those months, including any with no trips. Existing data is never overwritten.
    """
    spark = trips_df.sparkSession
    requested_months = (
        None if months is None else {validate_month(month) for month in months}
    )
    filtered_df = (
        trips_df
        if requested_months is None
        else trips_df.filter(F.col(SOURCE_MONTH).isin(sorted(requested_months)))
    )
    with storage.staging_folder(spark, f"{base_dir}/_incoming") as staging_dir:
        with without_sort(spark, filtered_df) as output_df:
            output_df.write.partitionBy(SOURCE_MONTH).parquet(f"{staging_dir}/months")
        names = storage.children(spark, f"{staging_dir}/months")
        written_months = {
            name.partition("=")[2]
            for name in names
            if name.startswith(f"{SOURCE_MONTH}=")
        }
        for month in sorted(
            written_months if requested_months is None else requested_months
        ):
            staged_path = f"{staging_dir}/months/{SOURCE_MONTH}={month}"
            if month not in written_months:
                spark.createDataFrame(
                    [], trips_df.drop(SOURCE_MONTH).schema
                ).write.parquet(staged_path)
            storage.publish(spark, staged_path, get_month_path(base_dir, month))
