"""Trip anomaly scoring based on conditional histograms of all trips.

Each feature, such as the fare, is bucketed and compared with trips in the same context, such as those with a similar
distance and the same rate code. Its score (``surprise``) is the log2 ratio of the context's largest bucket count to the
trip's bucket count: 0 for the mode, about 10 for a bucket 1,000 times rarer. Nulls form their own bucket.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions import clock
from triplake.functions.values import fingerprint
from triplake.operators.joins import is_broadcastable, lookup
from triplake.operators.trips import trip_seconds
from triplake.schemas import MONEY_COLUMNS, PARTITION_MONTH
from triplake.workspace import materialize_with_metric


@dataclass(frozen=True)
class AnomalyModel:
    """A ``surprise`` score per histogram ``cell`` (feature, context, bucket), with a default for unseen cells."""

    cells: DataFrame
    unseen: float

    @classmethod
    def fit(cls, trips: DataFrame) -> AnomalyModel:
        """Build all feature histograms in one scan. Model size depends on the bucket count, not the trip count."""
        keys = (
            F.struct(context.alias("context"), cell.alias("cell"))
            for context, cell in _feature_keys().values()
        )
        counts = (
            trips.select(F.inline(F.array(*keys))).groupBy("context", "cell").count()
        )
        mode_count = F.max("count").over(Window.partitionBy("context"))
        cell_score = F.log2((mode_count + 1) / (F.col("count") + 1))
        cells, max_count = materialize_with_metric(
            counts.withColumn("surprise", cell_score), F.max("count")
        )
        return cls(cells.select("cell", "surprise"), math.log2((max_count or 0) + 1))

    def score(self, trips: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` (sum of feature scores) and ``oddest_aspect`` (top feature, or null if all score 0)."""
        can_broadcast = is_broadcastable(self.cells)
        scored = trips
        feature_keys = _feature_keys()
        for name, (_, cell) in feature_keys.items():
            cell_scores = self.cells.toDF(f"{name}_cell", f"{name}_surprise")
            scored = lookup(
                scored.withColumn(f"{name}_cell", cell),
                cell_scores,
                [f"{name}_cell"],
                "left",
                small=can_broadcast,
            )
        scores = {
            name: F.coalesce(f"{name}_surprise", F.lit(self.unseen))
            for name in feature_keys
        }
        max_score = F.greatest(*scores.values())
        top_feature = F.coalesce(
            *(
                F.when((value == max_score) & (value > 0), name)
                for name, value in scores.items()
            )
        )
        total = sum(scores.values())
        return scored.select(
            *trips.columns,
            total.alias("anomaly_score"),
            top_feature.alias("oddest_aspect"),
        )


def _feature_keys() -> dict[str, tuple[Column, Column]]:
    """Return the context key and cell key expressions for each feature."""
    distance_bucket = _log_bucket(F.col("trip_distance"), 3)
    charges = sum(
        F.coalesce(name, F.lit(0.0)) for name in MONEY_COLUMNS if name != "total_amount"
    )
    feature_specs = {
        "fare": (
            _log_bucket(F.col("fare_amount"), 3),
            [distance_bucket, F.col("rate_code_id")],
        ),
        "duration": (_log_bucket(trip_seconds() / 60, 2), [distance_bucket]),
        "distance": (
            _log_bucket(F.col("trip_distance"), 1),
            [F.col("pickup_neighborhood"), F.col("dropoff_neighborhood")],
        ),
        "tip": (
            _log_bucket(10 * F.try_divide("tip_amount", "fare_amount"), 1),
            [F.col("payment_type")],
        ),
        "total": (_log_bucket(F.col("total_amount") - charges, 1), [F.col("vendorid")]),
        "riders": (_log_bucket(F.col("passenger_count"), 2), []),
        "date": (
            _log_bucket(
                clock.month_index(PARTITION_MONTH)
                - clock.month_index_from_time("pickup_datetime"),
                1,
            ),
            [],
        ),
    }
    keys = {}
    for index, (name, (bucket, context_columns)) in enumerate(feature_specs.items()):
        context = fingerprint(F.lit(index), *context_columns)
        keys[name] = (context, F.xxhash64(context, bucket))
    return keys


def _log_bucket(value: Column, buckets_per_log_unit: int) -> Column:
    """Bucket a value on an asinh scale: linear near 0 and logarithmic for large values of either sign."""
    return F.rint(F.asinh(value) * buckets_per_log_unit)
