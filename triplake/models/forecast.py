"""Multi-week forecasts of daily pickups per location."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Exponential decay half-lives, in days, for a location's share of trips and for the overall total.
_SHARE_HALF_LIFE = 365
_TOTAL_HALF_LIFE = 56
# Pseudo-count: the expected number of trips at which a location's observed weekday effect gets 50% weight.
_WEEKDAY_SHRINKAGE = 20.0


def forecast_pickups(
    daily_counts: DataFrame, train_start: date, train_end: date, days_ahead: int = 28
) -> DataFrame:
    """Return ``forecast_trips`` per ``pulocationid`` and ``trip_date`` after ``train_end``, from counts up to then.

    The forecast is top-down. The total across locations is stable enough to estimate per weekday with a short
    half-life. Individual locations are noisier, so their shares of the total use a much longer half-life.
    """
    age_days = F.datediff(F.lit(train_end), "trip_date")
    weekday_counts = (
        daily_counts.filter(F.col("trip_date").between(train_start, train_end))
        .groupBy("pulocationid", F.weekday("trip_date").alias("weekday"))
        .agg(
            F.sum(F.col("n_trips") * 0.5 ** (age_days / _SHARE_HALF_LIFE)).alias(
                "long_run"
            ),
            F.sum(F.col("n_trips") * 0.5 ** (age_days / _TOTAL_HALF_LIFE)).alias(
                "recent"
            ),
        )
    )
    long_run, recent, recent_weights = np.zeros((3, 7))
    for weekday, *sums in (
        weekday_counts.groupBy("weekday").sum("long_run", "recent").collect()
    ):
        long_run[weekday], recent[weekday] = sums
    for days_ago in range((train_end - train_start).days + 1):
        recent_weights[(train_end - timedelta(days_ago)).weekday()] += 0.5 ** (
            days_ago / _TOTAL_HALF_LIFE
        )
    totals = np.divide(
        recent, recent_weights, out=np.zeros(7), where=recent_weights > 0
    )

    weekday = F.weekday("trip_date")
    share = F.col("long_run") / (float(long_run.sum()) or 1.0)
    observed = F.coalesce(F.try_element_at("by_weekday", weekday), F.lit(0.0))
    weekday_lift = (observed + _WEEKDAY_SHRINKAGE) / (
        share * F.lit(long_run.tolist())[weekday] + _WEEKDAY_SHRINKAGE
    )
    day_offsets = F.explode(F.sequence(F.lit(1), F.lit(days_ahead)))
    by_weekday = F.map_from_entries(
        F.collect_list(F.struct("weekday", "long_run"))
    ).alias("by_weekday")
    return (
        weekday_counts.groupBy("pulocationid")
        .agg(F.sum("long_run").alias("long_run"), by_weekday)
        .withColumn("day", day_offsets)
        .withColumn("trip_date", F.date_add(F.lit(train_end), "day"))
        .withColumn(
            "forecast_trips", F.lit(totals.tolist())[weekday] * share * weekday_lift
        )
        .select("pulocationid", "trip_date", "forecast_trips")
    )
