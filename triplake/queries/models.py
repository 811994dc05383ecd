"""Model queries. Predictive models are trained on earlier trips and compared with actuals from later ones."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.analytics.demand import daily_pickups
from triplake.models import duration, fare, tips
from triplake.models.anomalies import AnomalyModel
from triplake.models.forecast import forecast_pickups
from triplake.models.profiles import cluster_profiles, hourly_profiles
from triplake.operators.trips import ROUTE_KEYS, route_durations
from triplake.queries.common import read_conformed_trips, trusted, with_raw_names
from triplake.schemas import SOURCE_MONTH
from triplake.workspace import materialize

FIRST_TEST_MONTH = "2024-07"


def fare_model(
    spark: SparkSession, data_dir: str, first_test_month: str = FIRST_TEST_MONTH
) -> DataFrame:
    """Fit tariffs on the training months, and return the actual and predicted fare for each test trip."""
    train_df, test_df = _train_test_split(
        fare.filter_valid_trips(read_conformed_trips(spark, data_dir)), first_test_month
    )
    model = fare.FareModel.fit(train_df)
    scored_df = (
        test_df.withColumn("predicted_fare", model.predict())
        if model
        else _with_null_predictions(test_df, "predicted_fare")
    )
    output_columns = (
        SOURCE_MONTH,
        "pickup_datetime",
        "dropoff_datetime",
        *ROUTE_KEYS,
        "trip_distance",
        "fare_amount",
    )
    return with_raw_names(scored_df.select(*output_columns, "predicted_fare"))


def duration_model(
    spark: SparkSession, data_dir: str, first_test_month: str = FIRST_TEST_MONTH
) -> DataFrame:
    """Return each test trip's actual duration and the prediction from its origin, destination and pickup time."""
    train_df, test_df = _train_test_split(
        route_durations(read_conformed_trips(spark, data_dir)), first_test_month
    )
    model = duration.fit_durations(train_df)
    scored_df = (
        duration.predict_durations(model, test_df)
        if model
        else _with_null_predictions(test_df, "predicted_seconds")
    )
    output_columns = (SOURCE_MONTH, "pickup_datetime", *ROUTE_KEYS, "duration_seconds")
    return with_raw_names(scored_df.select(*output_columns, "predicted_seconds"))


def tip_model(
    spark: SparkSession, data_dir: str, first_test_month: str = FIRST_TEST_MONTH
) -> DataFrame:
    """Return the ``tipped`` label and predicted tip probability for each test trip paid by card."""
    train_df, test_df = _train_test_split(
        tips.label_card_trips(read_conformed_trips(spark, data_dir)), first_test_month
    )
    model = tips.fit_tips(train_df)
    scored_df = (
        tips.predict_tips(model, test_df)
        if model
        else _with_null_predictions(test_df, "tip_probability")
    )
    output_columns = (
        SOURCE_MONTH,
        "vendorid",
        "pickup_datetime",
        *ROUTE_KEYS,
        "tipped",
    )
    return with_raw_names(scored_df.select(*output_columns, "tip_probability"))


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    train_start: date = date(2023, 1, 1),
    train_end: date = date(2024, 11, 30),
    days_ahead: int = 28,
) -> DataFrame:
    """Return actual and forecast daily pickups per location for the ``days_ahead`` days after the training period."""
    daily_df = materialize(
        daily_pickups(
            read_conformed_trips(spark, data_dir),
            train_start,
            train_end + timedelta(days_ahead),
        )
    )
    joined_df = forecast_pickups(daily_df, train_start, train_end, days_ahead).join(
        daily_df, ["pulocationid", "trip_date"], "left"
    )
    actual_trips = F.coalesce("n_trips", F.lit(0)).alias("actual_trips")
    return joined_df.select("pulocationid", "trip_date", actual_trips, "forecast_trips")


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into four clusters by hourly pickup profile, e.g. office, residential, nightlife and airport."""
    return cluster_profiles(hourly_profiles(read_conformed_trips(spark, data_dir)))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trusted trip with its anomaly score and its most anomalous feature."""
    trips_df = trusted(spark, data_dir)
    return AnomalyModel.fit(trips_df).score(trips_df)


def _train_test_split(
    trips_df: DataFrame, first_test_month: str
) -> tuple[DataFrame, DataFrame]:
    return trips_df.filter(F.col(SOURCE_MONTH) < first_test_month), trips_df.filter(
        F.col(SOURCE_MONTH) >= first_test_month
    )


def _with_null_predictions(test_df: DataFrame, prediction_column: str) -> DataFrame:
    """Return an empty DataFrame with the prediction column added, for when there is no training data."""
    return test_df.filter(F.lit(False)).withColumn(
        prediction_column, F.lit(None).cast("double")
    )
