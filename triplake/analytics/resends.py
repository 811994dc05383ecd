"""Detect near-duplicate trips that a meter resent with slightly different timestamps.

Two rows are linked if they match on ``MATCH_KEYS`` and both their pickup and dropoff times are within the tolerance.
To avoid pairwise comparisons, pickup times ``x`` and dropoff times ``y`` are binned into a grid of square cells as wide
as the tolerance. All rows in a cell are linked, and any other links are limited to the eight neighbouring cells. One
sweep per cell boundary determines whether two cells are linked, and clusters are the connected components of the cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions import clock
from triplake.functions.values import finite_or_null, floor_div
from triplake.operators.graph import connected_components
from triplake.operators.joins import apply_bloom_filter
from triplake.workspace import materialize, temporary_results

MATCH_KEYS = (
    "vendorid",
    "pulocationid",
    "dolocationid",
    "trip_distance",
    "total_amount",
)

_TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")
# (pickup, dropoff) offsets to half of a cell's neighbours. The other half are covered by symmetry.
_NEIGHBOUR_OFFSETS = ((1, 0), (0, 1), (1, 1), (1, -1))
# Trips with the same match keys are sorted within pickup-time buckets (the "stretch" column) of this many cells,
# which avoids sorting an entire key group.
_CELLS_PER_BUCKET = 720
# The hash is redundant with the keys after it, but lets the sort resolve most comparisons on a single number.
_BUCKET_KEYS = ("stretch_hash", *MATCH_KEYS, "stretch")


def find_near_duplicate_clusters(
    trips: DataFrame, tolerance_seconds: int = 30
) -> DataFrame:
    """Return the size and time span of each cluster of two or more transitively linked rows."""
    if tolerance_seconds < 1:
        raise ValueError("the tolerance must be at least a second")
    tolerance_us = tolerance_seconds * clock.MICROS_PER_SECOND
    with temporary_results(trips.sparkSession) as keep_result:
        points = materialize(
            _assign_cell_groups(
                _find_candidate_points(
                    _drop_singleton_buckets(trips, tolerance_us), tolerance_us
                ),
                tolerance_us,
            )
        )
        return keep_result(
            points.withColumn("node", _node_id(F.col("run")))
            .join(
                connected_components(_find_linked_groups(points, tolerance_us)),
                "node",
                "left",
            )
            .groupBy(*MATCH_KEYS, F.coalesce("component.run", "run").alias("cluster"))
            .agg(
                F.sum("copies").alias("n_rows"),
                F.min("pickup_datetime").alias("first_pickup"),
                F.max("pickup_datetime").alias("last_pickup"),
                F.min("dropoff_datetime").alias("first_dropoff"),
            )
            .filter(F.col("n_rows") > 1)
            .drop("cluster")
        )


def _is_near_bucket_boundary(tolerance_us: int) -> Column:
    """Check whether a row could be linked to a row in the previous or next bucket."""
    bucket_width = tolerance_us * _CELLS_PER_BUCKET
    return ~F.pmod("x", F.lit(bucket_width)).between(
        tolerance_us, bucket_width - tolerance_us - 1
    )


def _drop_singleton_buckets(trips: DataFrame, tolerance_us: int) -> DataFrame:
    """Drop incomplete rows and most rows that are alone in their bucket.

    Nearly every trip is alone in its bucket, and detecting this shuffles only one hash per row.
    """
    bucketed_trips = (
        trips.withColumns(
            {name: finite_or_null(name) for name in ("trip_distance", "total_amount")}
        )
        .dropna(subset=[*MATCH_KEYS, *_TIME_COLUMNS])
        .withColumns(
            {
                axis: clock.epoch_micros(F.col(time_col))
                for axis, time_col in zip("xy", _TIME_COLUMNS)
            }
        )
        .withColumn("stretch", floor_div(F.col("x"), tolerance_us * _CELLS_PER_BUCKET))
        .withColumn("stretch_hash", F.xxhash64(*MATCH_KEYS, "stretch"))
    )
    is_candidate = (
        (F.count("*") > 1) | F.bool_or(_is_near_bucket_boundary(tolerance_us))
    ).alias("may_link")
    return apply_bloom_filter(
        bucketed_trips,
        bucketed_trips.groupBy("stretch_hash").agg(is_candidate).filter("may_link"),
        [F.col("stretch_hash")],
    )


def _find_candidate_points(bucketed_trips: DataFrame, tolerance_us: int) -> DataFrame:
    """Deduplicate rows, counting them in ``copies``, and drop those with no possible match near their pickup time."""
    x = F.col("x")
    pickup_window = Window.partitionBy(*_BUCKET_KEYS).orderBy(x)
    has_neighbour = (x - F.lag(x).over(pickup_window) <= tolerance_us) | (
        F.lead(x).over(pickup_window) - x <= tolerance_us
    )
    return (
        bucketed_trips.groupBy(*_BUCKET_KEYS, *_TIME_COLUMNS, "x", "y")
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "crowded",
            (F.col("copies") > 1)
            | has_neighbour
            | _is_near_bucket_boundary(tolerance_us),
        )
        .filter("crowded")
    )


def _assign_cell_groups(points: DataFrame, tolerance_us: int) -> DataFrame:
    """Add each point's grid cell (``column``, ``row``) and a group ID (``run``) shared by cells known to be connected.

    A resent trip is usually linked to the preceding row. Labelling each such sequence with its first cell resolves
    most clusters without another shuffle, and reduces a long chain to one node per bucket.
    """
    x, y = F.col("x"), F.col("y")
    pickup_window = Window.partitionBy(*_BUCKET_KEYS).orderBy(x, y)
    is_linked_to_previous = (x - F.lag(x).over(pickup_window) <= tolerance_us) & (
        F.abs(y - F.lag(y).over(pickup_window)) <= tolerance_us
    )
    return (
        points.withColumns(
            {"column": floor_div(x, tolerance_us), "row": floor_div(y, tolerance_us)}
        )
        .withColumn(
            "run",
            F.when(~is_linked_to_previous.eqNullSafe(True), F.struct("column", "row")),
        )
        .withColumn("run", F.last("run", ignorenulls=True).over(pickup_window))
        .withColumn(
            "run", F.min("run").over(Window.partitionBy(*_BUCKET_KEYS, "column", "row"))
        )
        .drop("stretch", "stretch_hash", "crowded")
    )


def _find_linked_groups(points: DataFrame, tolerance_us: int) -> DataFrame:
    """Return edges between different groups that have points in neighbouring cells within tolerance on both axes.

    At each boundary, points in the base cell are sorted by ``x + tolerance_us`` and those in the neighbouring
    (``far``) cell by ``x``. A base point's window frame therefore contains the neighbouring points within tolerance
    in x, and only the closest of them in y needs checking.
    """
    boundary_sides = (
        F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(far).alias("far"))
        for dx, dy in _NEIGHBOUR_OFFSETS
        for far in (0, 1)
    )
    x, y, dx, dy, far = map(F.col, ("x", "y", "dx", "dy", "far"))
    base_cell = (F.col("column") - far * dx, F.col("row") - far * dy)
    boundary_window = Window.partitionBy(*base_cell, dx, dy, *MATCH_KEYS).orderBy(
        F.when(far == 1, x).otherwise(x + tolerance_us)
    )
    oriented_y = F.when(dy < 0, -y).otherwise(y)
    closest = F.min(F.when(far == 1, F.struct(oriented_y.alias("height"), "run"))).over(
        boundary_window
    )
    return (
        points.select("*", F.inline(F.array(*boundary_sides)))
        .withColumn("closest", closest)
        .filter(
            (far == 0)
            & (F.col("closest.height") <= oriented_y + tolerance_us)
            & (F.col("closest.run") != F.col("run"))
        )
        .select(
            _node_id(F.col("run")).alias("src"),
            _node_id(F.col("closest.run")).alias("dst"),
        )
        .distinct()
    )


def _node_id(group_id: Column) -> Column:
    return F.struct(*MATCH_KEYS, group_id.alias("run"))
