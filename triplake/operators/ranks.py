"""Compute exact running totals, ranks and percentiles without processing a whole group in one task.

A window sorts each group in a single task, and Spark's exact ``percentile`` holds a group's values in memory. This
module instead splits each group into buckets by value range (the ``band`` column). One window runs within each
bucket, and a second over the bucket totals computes each bucket's starting offset.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.operators.joins import lookup
from triplake.workspace import materialize

# Each bucket spans about a 6% increase in magnitude.
_BUCKETS_PER_LOG_UNIT = 16


def magnitude_bucket(value_col: str) -> Column:
    """Return a log-scale bucket index, non-decreasing in the value. Supports finite numbers of any scale and sign."""
    return F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT
    )


def running_totals(
    counts: DataFrame, group_by: Sequence[str], value_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add an inclusive running total ``<name>_through`` and a group total ``<name>_total`` for each of ``columns``.

    ``counts`` must have one row per group and finite value of ``value_col``, which orders the running total.
    """
    bucketed_df = counts.withColumn("band", magnitude_bucket(value_col))
    bucket_key = F.struct(*group_by, "band").alias("slot")
    totals_df = (
        _bucket_totals(bucketed_df, group_by, columns)
        .select(bucket_key, "*")
        .drop(*group_by, "band")
    )
    cumulative_sums = {
        f"{name}_through": _through(name, ["slot"], value_col) for name in columns
    }
    return (
        bucketed_df.select(bucket_key, "*")
        .join(totals_df, "slot")
        .withColumns(cumulative_sums)
    )


def values_at_ranks(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Callable[[Column], Column]],
    min_rows: int = 1,
) -> DataFrame:
    """Return the row count ``n`` and the value at each named rank, for groups with at least ``min_rows`` rows.

    Each rank is a 1-based function of ``n``. Values must be finite and non-null. The first scan counts the rows in
    each bucket, and the second fetches values only from buckets that contain a target rank.
    """
    bucketed_df = df.select(
        *group_by,
        value_col,
        magnitude_bucket(value_col).alias("band"),
        F.lit(1).alias("n"),
    )
    target_ranks = {name: rank_fn(F.col("n_total")) for name, rank_fn in ranks.items()}
    in_bucket = (
        rank.between(F.col("n_before") + 1, F.col("n_before") + F.col("n_within"))
        for rank in target_ranks.values()
    )
    target_buckets_df = (
        _bucket_totals(bucketed_df, group_by, ["n"])
        .filter(reduce(or_, in_bucket) & (F.col("n_total") >= min_rows))
        .drop("n_within")
    )
    rank_values = (
        F.min(F.when(F.col("n_through") >= rank, F.col(value_col))).alias(name)
        for name, rank in target_ranks.items()
    )
    return (
        lookup(
            bucketed_df,
            materialize(target_buckets_df),
            [*group_by, "band"],
            match_nulls=True,
        )
        .groupBy(*target_buckets_df.columns, value_col)
        .agg(F.count("*").alias("n"))
        .withColumn("n_through", _through("n", [*group_by, "band"], value_col))
        .groupBy(*group_by)
        .agg(F.max("n_total").alias("n"), *rank_values)
    )


def lower_median(
    df: DataFrame, group_by: Sequence[str], value_col: str, min_rows: int = 1
) -> DataFrame:
    """Return each group's row count ``n`` and lower ``median``, the value at rank ceil(n / 2)."""
    return values_at_ranks(
        df, group_by, value_col, {"median": lambda n: F.ceil(n / 2)}, min_rows
    )


def percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    min_rows: int = 1,
) -> DataFrame:
    """Return each group's ``n`` and named percentiles, linearly interpolated at 0-based position quantile * (n - 1)."""
    ranks = {}
    for name, quantile in quantiles.items():
        ranks[f"{name}_below"] = (
            lambda n, quantile=quantile: F.floor((n - 1) * quantile) + 1
        )
        ranks[f"{name}_above"] = (
            lambda n, quantile=quantile: F.ceil((n - 1) * quantile) + 1
        )

    def interpolate(name: str, quantile: float) -> Column:
        position = (F.col("n") - 1) * quantile
        lower = F.col(f"{name}_below")
        upper = F.col(f"{name}_above")
        return (lower + (upper - lower) * (position - F.floor(position))).alias(name)

    bounds_df = values_at_ranks(df, group_by, value_col, ranks, min_rows)
    return bounds_df.select(
        *group_by,
        "n",
        *(interpolate(name, quantile) for name, quantile in quantiles.items()),
    )


def _bucket_totals(
    bucketed_df: DataFrame, group_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Sum each column over the bucket (``_within``), its preceding buckets (``_before``) and its group (``_total``)."""
    window = Window.partitionBy(*group_by).orderBy("band")
    running_window, full_window = (
        window.rowsBetween(Window.unboundedPreceding, end)
        for end in (0, Window.unboundedFollowing)
    )
    subtotals = {name: F.col(f"{name}_within") for name in columns}
    return (
        bucketed_df.groupBy(*group_by, "band")
        .agg(*(F.sum(name).alias(f"{name}_within") for name in columns))
        .withColumns(
            {
                f"{name}_before": F.sum(subtotal).over(running_window) - subtotal
                for name, subtotal in subtotals.items()
            }
        )
        .withColumns(
            {
                f"{name}_total": F.sum(subtotal).over(full_window)
                for name, subtotal in subtotals.items()
            }
        )
    )


def _through(name: str, bucket_keys: Sequence[str], value_col: str) -> Column:
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.col(f"{name}_before") + F.sum(name).over(running_window)
