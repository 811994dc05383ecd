"""Test that the models beat naive baselines on held-out months, avoid target leakage and handle edge cases."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df, run_duckdb, tuples
from triplake.models.anomalies import AnomalyModel
from triplake.models.profiles import cluster_profiles
from triplake.queries import models
from triplake.queries.common import (
    IS_PAID_SQL,
    RAW_DURATION_SECONDS_SQL,
    RAW_POSITIVE_DURATION_SQL,
    TRUSTED_TRIPS_SQL,
    trusted,
)

LOCATION_COLUMNS = "pulocationid, dolocationid"
LATER_MONTHS_FILTER = "source_month >= '2024-07'"
SHORT_TRIP_FILTER = (
    f"{RAW_POSITIVE_DURATION_SQL} AND {RAW_DURATION_SECONDS_SQL} <= 10800"
)
DAILY_PICKUPS_SQL = f"""
SELECT pulocationid, CAST(tpep_pickup_datetime AS DATE) AS day, count(*) FROM yellow_trips
WHERE {RAW_POSITIVE_DURATION_SQL} AND pulocationid IS NOT NULL GROUP BY ALL
"""

# Maps each model to the SQL selecting the trips it must score and its valid prediction range.
SCORING_CASES = {
    models.fare_model: (
        f"""SELECT source_month, tpep_pickup_datetime, tpep_dropoff_datetime, {LOCATION_COLUMNS}, trip_distance, fare_amount
            FROM yellow_trips WHERE {LATER_MONTHS_FILTER} AND {SHORT_TRIP_FILTER} AND trip_distance > 0 AND trip_distance <= 100
            AND fare_amount > 0 AND fare_amount <= 500""",
        (-np.inf, np.inf),
    ),
    models.duration_model: (
        f"""SELECT source_month, tpep_pickup_datetime, {LOCATION_COLUMNS}, {RAW_DURATION_SECONDS_SQL}
            FROM yellow_trips WHERE {LATER_MONTHS_FILTER} AND {SHORT_TRIP_FILTER} AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL""",
        (0, np.inf),
    ),
    models.tip_model: (
        f"""SELECT source_month, vendorid, tpep_pickup_datetime, {LOCATION_COLUMNS}, tip_amount > 0
            FROM yellow_trips WHERE {LATER_MONTHS_FILTER} AND payment_type = 1 AND {IS_PAID_SQL} AND isfinite(tip_amount)""",
        (0, 1),
    ),
}


@pytest.fixture(params=["sf0.01", "sf0.1"])
def real_dir(request, folders):
    return folders[request.param]


def write_modified_trips(data_dir, output_dir, sql):
    """Write the query result as the yellow trips table in ``output_dir`` and return that directory."""
    pq.write_table(run_duckdb(data_dir, sql), output_dir / "yellow_trips.parquet")
    return str(output_dir)


def relative_mae(query, spark, data_dir):
    """Return the test-set MAE divided by the MAE of a baseline that always predicts the training mean."""
    train_labels = (
        run_duckdb(
            data_dir,
            SCORING_CASES[query][0].replace(
                LATER_MONTHS_FILTER, f"NOT {LATER_MONTHS_FILTER}"
            ),
        )
        .columns[-1]
        .to_numpy()
    )
    actual, predicted = (
        column.to_numpy() for column in query(spark, data_dir).toArrow().columns[-2:]
    )
    return (
        np.abs(actual - predicted).mean() / np.abs(actual - train_labels.mean()).mean()
    )


@pytest.mark.parametrize("query", SCORING_CASES, ids=lambda query: query.__name__)
def test_every_test_trip_gets_a_prediction_in_range(spark, data_dir, query):
    sql, (lower_bound, upper_bound) = SCORING_CASES[query]
    rows = tuples(query(spark, data_dir))
    assert_same_rows([row[:-1] for row in rows], run_duckdb(data_dir, sql))
    assert all(lower_bound < row[-1] < upper_bound for row in rows)


@pytest.mark.parametrize("query", SCORING_CASES, ids=lambda query: query.__name__)
def test_no_predictions_without_training_data(spark, folders, tmp_path, query):
    assert (
        query(
            spark,
            write_modified_trips(
                folders["sf0.001"],
                tmp_path,
                f"FROM yellow_trips WHERE {LATER_MONTHS_FILTER}",
            ),
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    ("query", "column", "changed"),
    [
        (
            models.fare_model,
            "fare_amount",
            "if(fare_amount BETWEEN 1 AND 500, 7, fare_amount)",
        ),
        (
            models.duration_model,
            "tpep_dropoff_datetime",
            f"if({SHORT_TRIP_FILTER}, tpep_pickup_datetime + INTERVAL 1 HOUR, NULL)",
        ),
        (models.tip_model, "tip_amount", "0 * tip_amount"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, folders, tmp_path, query, column, changed
):
    sql = f"SELECT * REPLACE (if({LATER_MONTHS_FILTER}, {changed}, {column}) AS {column}) FROM yellow_trips"
    before, after = (
        query(spark, input_dir)
        for input_dir in (
            folders["sf0.001"],
            write_modified_trips(folders["sf0.001"], tmp_path, sql),
        )
    )
    assert_same_rows(before.select(before.columns[-1]), after.select(after.columns[-1]))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_fare_model_beats_mean_baseline(spark, folders, scale):
    assert relative_mae(models.fare_model, spark, folders[scale]) <= 0.35


def test_duration_model_beats_mean_baseline(spark, real_dir):
    assert relative_mae(models.duration_model, spark, real_dir) <= 0.70


def test_tip_model_meets_auc_threshold_and_is_calibrated(spark, real_dir):
    scored = models.tip_model(spark, real_dir).toArrow().to_pandas()
    n_tipped = scored.tipped.sum()
    ranks = scored.tip_probability.rank()
    roc_auc = (ranks[scored.tipped].mean() - (n_tipped + 1) / 2) / (
        len(scored) - n_tipped
    )
    assert roc_auc >= 0.68
    assert scored.tip_probability.mean() == pytest.approx(
        scored.tipped.mean(), abs=0.05
    )


def test_forecast_covers_every_training_location_and_horizon_day(spark, data_dir):
    counts = Counter(
        {
            (zone, day): n
            for zone, day, n in tuples(run_duckdb(data_dir, DAILY_PICKUPS_SQL))
        }
    )
    train_zones = {
        zone for zone, day in counts if date(2023, 1, 1) <= day <= date(2024, 11, 30)
    }
    forecast_keys = [
        (zone, date(2024, 12, day)) for zone in train_zones for day in range(1, 29)
    ]
    rows = tuples(models.demand_forecast(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows], [(*key, counts[key]) for key in forecast_keys]
    )
    assert all(0 <= row[3] < np.inf for row in rows)


def test_forecast_beats_seasonal_naive_baseline(spark, real_dir):
    counts = Counter(
        {
            (zone, day): n
            for zone, day, n in tuples(run_duckdb(real_dir, DAILY_PICKUPS_SQL))
        }
    )
    rows = tuples(models.demand_forecast(spark, real_dir))
    baseline = np.array(
        [
            counts[zone, day - timedelta(weeks=(day.day + 6) // 7)]
            for zone, day, _, _ in rows
        ]
    )
    actual, forecast = np.array([row[2:] for row in rows]).T
    assert np.abs(actual - forecast).sum() < np.abs(actual - baseline).sum()
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.2)


def test_forecast_ignores_trips_outside_training_window(spark, folders, tmp_path):
    sql = "FROM yellow_trips WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN '2023-01-01' AND '2024-11-30'"
    full_dir = folders["sf0.001"]
    train_dir = write_modified_trips(folders["sf0.001"], tmp_path, sql)
    assert_same_rows(
        *(
            models.demand_forecast(spark, input_dir).drop("actual_trips")
            for input_dir in (full_dir, train_dir)
        )
    )


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "sf0.1", "awkward", "empty"])
def test_profile_clusters_are_a_converged_k_means_solution(spark, folders, name):
    sql = f"""SELECT pulocationid, list(hour(tpep_pickup_datetime)) FROM yellow_trips
              WHERE {RAW_POSITIVE_DURATION_SQL} AND pulocationid IS NOT NULL GROUP BY ALL HAVING count(*) >= 50 ORDER BY ALL"""
    zone_hours = tuples(run_duckdb(folders[name], sql))
    rows = sorted(tuples(models.zone_profile_clusters(spark, folders[name])))
    assert [row[:2] for row in rows] == [
        (zone, len(hours)) for zone, hours in zone_hours
    ]
    if not rows:
        return
    profiles = np.array(
        [np.bincount(hours, minlength=24) / len(hours) for _, hours in zone_hours]
    )
    ids, _, clusters, distances = (np.array(column) for column in zip(*rows))
    centroid_distances = {
        cluster: np.linalg.norm(
            profiles - profiles[clusters == cluster].mean(axis=0), axis=1
        )
        for cluster in set(clusters)
    }

    assert len(centroid_distances) == min(4, len(np.unique(profiles, axis=0)))
    assert all(
        cluster == ids[clusters == cluster].min() for cluster in centroid_distances
    )
    assert distances == pytest.approx(
        [centroid_distances[cluster][row] for row, cluster in enumerate(clusters)]
    )
    assert distances == pytest.approx(
        np.min(list(centroid_distances.values()), axis=0), abs=0.005
    )
    if len(rows) >= 50:
        assert (distances**2).sum() <= 0.6 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()


@pytest.mark.parametrize("kinds", [1, 3])
def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark, kinds):
    zones_df = make_df(
        spark,
        [(zone, 50) for zone in range(9)],
        pulocationid="bigint",
        n_trips="bigint",
    )
    profile = F.array(
        *((F.col("pulocationid") % kinds == hour).cast("double") for hour in range(24))
    )
    assert_same_rows(
        cluster_profiles(zones_df.withColumn("profile", profile)),
        [(zone, 50, zone % kinds, 0.0) for zone in range(9)],
    )


def test_every_trusted_trip_gets_an_anomaly_score(spark, data_dir):
    rows = tuples(models.trip_anomaly_scores(spark, data_dir))
    assert_same_rows(
        [row[:-2] for row in rows], run_duckdb(data_dir, TRUSTED_TRIPS_SQL)
    )
    assert all(
        0 <= score < np.inf and (aspect is None) == (score == 0)
        for *_, score, aspect in rows
    )


def test_detects_anomalies_injected_into_held_out_trips(spark, folders):
    trips_df = trusted(spark, folders["sf0.01"])
    model = AnomalyModel.fit(trips_df.where("partition_dt < '2024-07'"))
    test_df = trips_df.where("partition_dt >= '2024-07'")
    threshold = model.score(test_df).agg(F.percentile("anomaly_score", 0.8)).first()[0]
    # Synthetic anomalies, none of which violates a static data quality rule.
    anomalies = {
        "fare": {
            "fare_amount": F.expr("8 * fare_amount"),
            "total_amount": F.expr("total_amount + 7 * fare_amount"),
        },
        "duration": {
            "dropoff_datetime": F.expr(
                "pickup_datetime + 30 * (dropoff_datetime - pickup_datetime)"
            )
        },
        "total": {"total_amount": F.expr("total_amount + 300")},
    }
    for aspect, overrides in anomalies.items():
        detected = (F.col("anomaly_score") > threshold) & (
            F.col("oddest_aspect") == aspect
        )
        assert (
            model.score(test_df.withColumns(overrides))
            .agg(F.avg(detected.cast("int")))
            .first()[0]
            > 0.8
        ), aspect
