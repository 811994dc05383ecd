"""Input tables for the built-in queries, each stored as ``<name>.parquet`` in a single directory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from triplake.functions import clock
from triplake.schemas import DATASETS


def get_input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, converting timestamps stored as UTC instants to wall-clock ``timestamp_ntz`` values."""
    df = spark.read.parquet(get_input_path(data_dir, name))
    ntz_columns = {
        column: clock.to_utc_ntz(df[column])
        for column, dtype in df.dtypes
        if dtype == "timestamp"
    }
    return df.withColumns(ntz_columns) if ntz_columns else df


def read_datasets(
    spark: SparkSession, data_dir: str, datasets: Iterable[str] = DATASETS
) -> dict[str, DataFrame]:
    """Read the trip tables, keyed by dataset name."""
    return {
        dataset: read_input(spark, data_dir, f"{dataset}_trips") for dataset in datasets
    }
