"""Tip probability prediction for trips paid by card."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions.values import finite_or_null
from triplake.models.additive import LOGISTIC, AdditiveModel, Factor
from triplake.operators.marts import is_paid

CARD_PAYMENT_TYPE = 1

_FACTORS = tuple(
    Factor((feature,), doubt=3.0) for feature in ("origin", "length", "hour", "vendor")
)


def label_card_trips(trips: DataFrame) -> DataFrame:
    """Return paid card trips with a ``tipped`` label. Other trips are excluded because cash tips aren't recorded."""
    card_trips = trips.filter(
        (F.col("payment_type") == CARD_PAYMENT_TYPE)
        & is_paid()
        & finite_or_null("tip_amount").isNotNull()
    )
    return card_trips.withColumn("tipped", F.col("tip_amount") > 0)


def fit_tips(trips: DataFrame) -> AdditiveModel | None:
    """Fit a logistic model on labelled trips, or return None if there are none.

    The features are pickup location, pickup hour, distance and vendor; monetary amounts are excluded. Features are
    hashed, so null is treated as its own category.
    """
    categories = {
        "origin": F.col("pulocationid"),
        "length": F.floor(2 * F.log1p(F.abs(finite_or_null("trip_distance")))),
        "hour": F.hour("pickup_datetime"),
        "vendor": F.col("vendorid"),
    }
    features = {name: F.xxhash64(value) for name, value in categories.items()}
    return AdditiveModel.fit(
        trips, F.col("tipped").cast("double"), features, _FACTORS, LOGISTIC
    )


def predict_tips(model: AdditiveModel, trips: DataFrame) -> DataFrame:
    """Add ``tip_probability``."""
    return model.predict(trips, "tip_probability")
