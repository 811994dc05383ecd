"""Explore and profile the four trip datasets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.lake import Lake
from triplake.operators import explore
from triplake.operators.sampling import stratified_sample
from triplake.queries.common import ALL_TRIPS_SQL, yellow
from triplake.schemas import DATASETS, SOURCE_MONTH
from triplake.sources import monthly
from triplake.sources.inputs import read_datasets
from triplake.workspace import run_concurrently

_PREVIEW_ORDER = (
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
    SOURCE_MONTH,
)


def all_trips_union(
    spark: SparkSession,
    data_dir: str,
    datasets: Iterable[str] = DATASETS,
    months: Iterable[str] | None = None,
) -> DataFrame:
    """Union the trips of all services under a common schema, optionally filtered by dataset and month."""
    return explore.union_trips(read_datasets(spark, data_dir, datasets), months)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and completeness of every column in each dataset."""
    return explore.describe_datasets(
        read_datasets(spark, data_dir),
        lambda trips: explore.profile(trips.drop(SOURCE_MONTH)),
    )


DATASET_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{dataset}' AS dataset, CAST(row_number() OVER (ORDER BY cid) - 1 AS INTEGER) AS position,
           name AS column_name,
           CASE type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(type) END AS data_type,
           n_non_null, (SELECT count(*) FROM {dataset}_trips) AS n_rows
    FROM pragma_table_info('{dataset}_trips')
    JOIN (
        SELECT count(CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE' OR NOT isnan(TRY_CAST(COLUMNS(*) AS DOUBLE))
                          THEN COLUMNS(*) END)
        FROM {dataset}_trips
    ) UNPIVOT (n_non_null FOR name IN (COLUMNS(*))) USING (name)
    WHERE name <> 'source_month'
    """ for dataset in DATASETS)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of every column in each dataset."""
    datasets = read_datasets(spark, data_dir)
    return explore.describe_datasets(
        datasets, lambda trips: explore.distinct_profile(trips.drop(SOURCE_MONTH))
    )


def dataset_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest and five latest trips of each dataset to help spot invalid timestamps."""

    def preview_trips(trips: DataFrame) -> DataFrame:
        timestamped_trips = trips.filter(F.col("pickup_datetime").isNotNull())
        return explore.preview_head_and_tail(
            timestamped_trips.select(*_PREVIEW_ORDER), _PREVIEW_ORDER
        )

    return explore.describe_datasets(
        explore.select_common_columns(read_datasets(spark, data_dir)), preview_trips
    )


DATASET_PREVIEW_SQL = " UNION ALL ".join(
    f"""
    SELECT dataset, '{side}' AS side,
           CAST(row_number() OVER (
               PARTITION BY dataset ORDER BY {", ".join(f"{name} {direction}" for name in _PREVIEW_ORDER)}
           ) AS INTEGER) AS pos,
           {", ".join(_PREVIEW_ORDER)}
    FROM ({ALL_TRIPS_SQL}) WHERE pickup_datetime IS NOT NULL QUALIFY pos <= 5
    """
    for side, direction in (("head", "ASC NULLS LAST"), ("tail", "DESC NULLS FIRST"))
)


def raw_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all four datasets to a raw layer as monthly files, read them back and report each file's date coverage."""
    raw = Lake.scratch(spark).raw
    datasets = read_datasets(spark, data_dir)

    def write_and_read(dataset: str) -> DataFrame:
        folder = raw.folder(f"{dataset}_tripdata")
        monthly.write_months(datasets[dataset], folder)
        return monthly.read_dataset(
            spark, folder, fields=explore.common_fields(dataset)
        )

    return explore.describe_datasets(
        dict(zip(datasets, run_concurrently(spark, write_and_read, datasets))),
        explore.month_coverage,
    )


RAW_MONTH_COVERAGE_SQL = f"""
SELECT dataset, source_month, count(*) AS n_trips,
       count(*) FILTER (strftime(pickup_datetime, '%Y-%m') IS DISTINCT FROM source_month) AS n_misdated,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM ({ALL_TRIPS_SQL}) GROUP BY ALL
"""


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible, weighted 1% sample of raw yellow trips, stratified to cover every month and vendor."""
    return stratified_sample(
        yellow(spark, data_dir), [SOURCE_MONTH, "vendorid"], one_in=100, seed=seed
    )
