"""Test the error bounds of sketches and samples, and the correctness of exact percentiles and medians."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df, read_table, run_duckdb, tuples
from triplake.operators import ranks, sampling
from triplake.queries import discovery, revenue, routes
from triplake.queries.common import ALL_TRIPS_SQL, IS_PAID_SQL, TRUSTED_TRIPS_SQL
from triplake.schemas import DATASETS


@pytest.fixture(params=["sf0.1", "awkward", "empty"])
def large_dir(request, folders):
    """Return a data directory for sketch tests. Sketches are exact on small inputs, so include the largest scale."""
    return folders[request.param]


def test_approx_cost_quantiles(spark, large_dir):
    totals = defaultdict(list)
    sql = f"SELECT partition_dt, total_amount FROM ({TRUSTED_TRIPS_SQL}) WHERE {IS_PAID_SQL} ORDER BY total_amount"
    for month, total in tuples(run_duckdb(large_dir, sql)):
        totals[month].append(total)
        totals["full"].append(total)
    rows = tuples(revenue.approx_cost_quantiles(spark, large_dir))
    assert_same_rows(
        [row[:2] for row in rows],
        [(month, len(values)) for month, values in totals.items()],
    )
    for month, n, *estimates in rows:
        assert (
            totals[month][0]
            <= estimates[0]
            <= estimates[1]
            <= estimates[2]
            <= totals[month][-1]
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert bisect_left(totals[month], estimate) <= (quantile + 0.005) * n + 1
            assert bisect_right(totals[month], estimate) >= (quantile - 0.005) * n - 1


def test_approx_distinct_profile(spark, large_dir):
    exact = {}
    for dataset in DATASETS:
        trips = run_duckdb(
            large_dir, f"SELECT * EXCLUDE source_month FROM {dataset}_trips"
        )
        for name, values in trips.to_pydict().items():
            non_missing = [
                value for value in values if value is not None and value == value
            ]
            exact[dataset, name] = (len(non_missing), len(set(non_missing)))
    rows = tuples(discovery.approx_distinct_profile(spark, large_dir))
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, n_values) for key, (n_values, _) in exact.items()],
    )
    for dataset, name, n_values, estimate in rows:
        assert estimate == pytest.approx(exact[dataset, name][1], rel=0.05, abs=2)
        assert (estimate == 0) == (n_values == 0)


def test_approx_heavy_routes(spark, data_dir):
    endpoints = run_duckdb(
        data_dir, f"SELECT pulocationid, dolocationid FROM ({ALL_TRIPS_SQL})"
    )
    pairs = [pair for pair in tuples(endpoints) if None not in pair]
    expected = [
        (*pair, n, len(pairs))
        for pair, n in Counter(pairs).items()
        if 500 * n >= len(pairs)
    ]
    assert_same_rows(routes.approx_heavy_routes(spark, data_dir), expected)


def test_stratified_trip_sample(spark, data_dir):
    population = read_table(data_dir, "yellow_trips")
    sample = discovery.stratified_trip_sample(spark, data_dir).toArrow().to_pylist()
    weights = [row.pop("weight") for row in sample]
    stratum_sizes, sample_sizes = (
        Counter((row["source_month"], row["vendorid"]) for row in rows)
        for rows in (population, sample)
    )

    assert sample_sizes == {
        stratum: math.ceil(n / 100) for stratum, n in stratum_sizes.items()
    }
    assert Counter(map(repr, sample)) <= Counter(map(repr, population))
    assert weights == [
        stratum_sizes[key] / sample_sizes[key]
        for key in ((row["source_month"], row["vendorid"]) for row in sample)
    ]
    if not sample:
        return
    all_times, sample_times = (
        [row["tpep_pickup_datetime"] for row in rows] for rows in (population, sample)
    )
    for predicate in (
        lambda time: bool(time and time.day <= 15),
        lambda time: bool(time and time.hour < 12),
    ):
        estimate = np.average([*map(predicate, sample_times)], weights=weights)
        assert estimate == pytest.approx(
            np.mean([*map(predicate, all_times)]), abs=3 / math.sqrt(len(sample))
        )


def test_sample_depends_only_on_seed(spark, monkeypatch):
    df = spark.range(3000).select(
        (F.col("id") % 3).alias("stratum"), F.greatest("id", F.lit(1000)).alias("value")
    )
    sample = tuples(sampling.stratified_sample(df, ["stratum"], one_in=10))
    assert sorted(sample) != sorted(
        tuples(sampling.stratified_sample(df, ["stratum"], one_in=10, seed=1))
    )

    monkeypatch.setattr(sampling, "_FIRST_MARGIN", 0.0)
    monkeypatch.setattr(sampling, "_COPIES_PER_TASK", 50)
    monkeypatch.setattr(sampling, "_ROWS_PER_BAND", 7)
    assert_same_rows(
        sampling.stratified_sample(
            df.orderBy(F.desc("value")).repartition(5), ["stratum"], one_in=10
        ),
        sample,
    )


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(450_000).select(
        F.lit("all").alias("stratum"), F.greatest("id", F.lit(150_000)).alias("value")
    )
    sample = [
        value for _, value, _ in tuples(sampling.stratified_sample(df, ["stratum"]))
    ]
    assert len(sample) == 4500
    assert sample.count(150_000) == pytest.approx(1500, abs=130)


def test_percentiles_and_medians_are_exact_for_any_magnitude_and_sign(spark):
    rng = random.Random(5)
    groups = {
        None: [rng.gauss(0, 1) * 10 ** rng.randint(-6, 12) for _ in range(1001)],
        "ties": [float(rng.randint(0, 3)) for _ in range(500)],
        "two": [1.0, 1e9],
        "one": [-7.5],
    }
    df = make_df(
        spark,
        [(name, value) for name, values in groups.items() for value in values],
        name="string",
        value="double",
    )
    quantiles = {"least": 0.0, "middle": 0.5, "high": 0.99, "most": 1.0}
    expected = [
        (name, len(values), *np.quantile(values, list(quantiles.values())).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(ranks.percentiles(df, ["name"], "value", quantiles), expected)
    medians = [
        (name, len(values), sorted(values)[(len(values) - 1) // 2])
        for name, values in groups.items()
        if len(values) > 1
    ]
    assert_same_rows(ranks.lower_median(df, ["name"], "value", min_rows=2), medians)
