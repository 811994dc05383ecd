"""Dataset exploration: column profiling and head/tail previews."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions.clock import validate_month, month_index, month_index_from_time
from triplake.functions.values import column, quoted
from triplake.operators.conform import conform
from triplake.schemas import SOURCE_MONTH, ColumnMapping

COMMON_TYPES = {
    SOURCE_MONTH: "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "trip_distance": "double",
    "fare_amount": "double",
    "tip_amount": "double",
    "vendorid": "int",
    "dispatching_base_num": "string",
}

# Source column names for each dataset, where they differ from the common schema.
SOURCE_COLUMN_NAMES = {
    "yellow": {
        "pickup_datetime": "tpep_pickup_datetime",
        "dropoff_datetime": "tpep_dropoff_datetime",
    },
    "green": {
        "pickup_datetime": "lpep_pickup_datetime",
        "dropoff_datetime": "lpep_dropoff_datetime",
    },
    "fhv": {},
    "fhvhv": {
        "trip_distance": "trip_miles",
        "fare_amount": "base_passenger_fare",
        "tip_amount": "tips",
    },
}

# 2^14 HyperLogLog registers per column give a standard error of 0.8%.
_SKETCH_BITS = 14


def describe_datasets(
    datasets: Mapping[str, DataFrame], describe: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``describe`` to each dataset and union the results, adding a ``dataset`` column."""
    results = (
        describe(df).select(F.lit(name).alias("dataset"), "*")
        for name, df in datasets.items()
    )
    return reduce(DataFrame.unionByName, results)


def common_fields(dataset: str) -> list[ColumnMapping]:
    """Return the mappings from a dataset's source columns to the common schema."""
    if dataset not in SOURCE_COLUMN_NAMES:
        raise ValueError(
            f"choose datasets from {', '.join(SOURCE_COLUMN_NAMES)}; got {dataset!r}"
        )
    return [
        ColumnMapping(name, dtype, SOURCE_COLUMN_NAMES[dataset].get(name, name))
        for name, dtype in COMMON_TYPES.items()
    ]


def select_common_columns(datasets: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Conform each dataset to the common schema, filling missing columns with nulls."""
    return {
        dataset: conform(df, common_fields(dataset), missing="null")
        for dataset, df in datasets.items()
    }


def union_trips(
    datasets: Mapping[str, DataFrame], months: Iterable[str] | None = None
) -> DataFrame:
    """Union the datasets under the common schema, optionally filtering to ``months``."""
    predicate = (
        F.lit(True)
        if months is None
        else F.col(SOURCE_MONTH).isin([validate_month(month) for month in months])
    )
    return describe_datasets(
        select_common_columns(datasets), lambda df: df.filter(predicate)
    )


def profile(df: DataFrame) -> DataFrame:
    """Profile each column in one scan: position, name, type, count of non-null, non-NaN values, and row count."""
    counts = F.array(*(F.count(value) for value in _values(df)))
    position = F.col("position")
    return (
        df.agg(counts.alias("counts"), F.count("*").alias("n_rows"))
        .select(F.posexplode("counts").alias("position", "n_non_null"), "n_rows")
        .select(
            position,
            F.lit(df.columns)[position].alias("column_name"),
            F.lit([dtype.removesuffix("_ntz") for _, dtype in df.dtypes])[
                position
            ].alias("data_type"),
            "n_non_null",
            "n_rows",
        )
    )


def distinct_profile(df: DataFrame) -> DataFrame:
    """Compute exact value counts and approximate distinct counts in one scan, using a few kilobytes per column."""

    def summarize_column(name: str, value: Column) -> Column:
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS
        )
        return F.struct(F.lit(name), F.count(value), F.hll_sketch_estimate(sketch))

    summaries = df.agg(
        F.array(*map(summarize_column, df.columns, _values(df))).alias("columns")
    )
    return summaries.select(
        F.inline("columns").alias("column_name", "n_values", "approx_distinct")
    )


def month_coverage(trips: DataFrame) -> DataFrame:
    """Return each source month's trip count, pickup time range and number of pickups not dated in that month."""
    in_month = month_index_from_time("pickup_datetime").eqNullSafe(
        month_index(SOURCE_MONTH)
    )
    return trips.groupBy(SOURCE_MONTH).agg(
        F.count("*").alias("n_trips"),
        F.count_if(~in_month).alias("n_misdated"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    )


def preview(
    df: DataFrame, order_by: Sequence[str], n: int = 5, tail: bool = False
) -> DataFrame:
    """Return the first or last ``n`` rows of an ascending, nulls-last ordering, numbered by ``pos`` from that end.

    Each task keeps only its top ``n`` rows, which avoids a global sort.
    """
    order = [
        column(name).desc_nulls_first() if tail else column(name).asc_nulls_last()
        for name in order_by
    ]
    sort_key = [
        part for name in order_by for part in (column(name).isNull(), column(name))
    ]
    top_rows = (
        df.orderBy(*order)
        .limit(n)
        .select(F.struct(*sort_key, F.struct("*").alias("row")).alias("end"))
    )
    sorted_rows = top_rows.agg(
        F.sort_array(F.collect_list("end"), asc=not tail).alias("ends")
    )
    return sorted_rows.select(F.posexplode("ends.row")).select(
        (F.col("pos") + 1).alias("pos"), "col.*"
    )


def preview_head_and_tail(
    df: DataFrame, order_by: Sequence[str], n: int = 5
) -> DataFrame:
    """Union the head and tail previews, labelled by a ``side`` column."""
    head = preview(df, order_by, n).select(F.lit("head").alias("side"), "*")
    return head.unionByName(
        preview(df, order_by, n, tail=True).withColumn("side", F.lit("tail"))
    )


def _values(df: DataFrame) -> list[Column]:
    """Return all columns with NaN replaced by null."""
    return [
        F.expr(
            f"nanvl({quoted(name)}, NULL)"
            if dtype in ("float", "double")
            else quoted(name)
        )
        for name, dtype in df.dtypes
    ]
