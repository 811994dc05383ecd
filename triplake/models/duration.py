"""Trip duration prediction from features available at pickup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions import clock
from triplake.models.additive import LINEAR, AdditiveModel, Factor

_FACTORS = (
    Factor(("time_slot", "stays_local"), doubt=5.0),
    Factor(("origin",), doubt=10.0),
    Factor(("destination",), doubt=10.0),
    Factor(("lower_id", "higher_id"), doubt=0.2),
)


def fit_durations(trips: DataFrame) -> AdditiveModel | None:
    """Fit a log-linear model on trips with a route and ``duration_seconds``, or return None if there are none.

    Duration is a baseline multiplied by factors for the time of week, origin, destination and route. Both directions
    of a route share a factor because their durations are similar. Unseen routes fall back to the origin and
    destination factors.
    """
    origin = F.col("pulocationid")
    destination = F.col("dolocationid")
    features = {
        "origin": origin,
        "destination": destination,
        "lower_id": F.least(origin, destination),
        "higher_id": F.greatest(origin, destination),
        "stays_local": origin == destination,
        "time_slot": F.hour("pickup_datetime")
        + 24 * clock.is_weekend("pickup_datetime").cast("int"),
    }
    return AdditiveModel.fit(
        trips, F.log("duration_seconds"), features, _FACTORS, LINEAR
    )


def predict_durations(model: AdditiveModel, trips: DataFrame) -> DataFrame:
    """Add ``predicted_seconds``, which depends only on a trip's two location ids and its pickup time."""
    return model.predict(trips, "predicted_seconds").withColumn(
        "predicted_seconds", F.exp("predicted_seconds")
    )
