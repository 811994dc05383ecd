"""Test the trusted load, marts and data quality rules on datasets small enough to verify by hand."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    TWO_ZONES,
    make_arrow_table,
    assert_same_rows,
    list_data_files,
    make_df,
    to_local_path,
    read_files,
    make_trip,
    make_trips_df,
    tuples,
    make_zones_df,
)
from triplake.operators import explore, marts, quality
from triplake.operators.conform import MissingColumnError, trusted_trips
from triplake.plans.delivery import deliver
from triplake.plans.setup import set_up_lake
from triplake.plans.trusted import load_month, load_trips
from triplake.queries.discovery import all_trips_union
from triplake.rulesets import ANOMALY_RULESET, COMPLETENESS_RULESET
from triplake.schemas import TRUSTED_COLUMNS, YELLOW, YELLOW_RAW_TYPES
from triplake.sources import catalog, monthly

JANUARY_TRIPS = [
    make_trip("2024-01-05 07:10", "2024-01-05 07:30"),
    make_trip(
        "2024-01-09 07:59",
        "2024-01-09 08:20",
        dolocationid=1,
        fare_amount=20.0,
        total_amount=25.0,
    ),
    make_trip(
        "2024-01-09 09:00",
        "2024-01-09 09:00",
        pulocationid=2,
        fare_amount=5.0,
        total_amount=6.0,
    ),
    make_trip(
        "2024-01-10 23:05",
        "2024-01-10 23:15",
        pulocationid=2,
        fare_amount=-8.0,
        total_amount=-9.0,
    ),
    make_trip(
        "2023-12-31 23:50",
        "2023-12-31 23:59",
        pulocationid=2,
        fare_amount=7.0,
        total_amount=8.5,
    ),
    make_trip(
        "2024-01-11 10:00",
        "2024-01-11 10:10",
        dolocationid=9,
        fare_amount=30.0,
        total_amount=33.0,
    ),
]


@pytest.fixture
def zone_table(spark, lake):
    table = lake.trusted.table("zones", partition_by=None)
    table.append(make_zones_df(spark))
    return table.catalog_name


def month_counts(table):
    return dict(table.read().groupBy("partition_dt").count().collect())


def test_marts_apply_different_trip_filters(spark):
    trusted_df = trusted_trips(
        make_trips_df(spark, JANUARY_TRIPS), make_zones_df(spark)
    )
    assert (trusted_df.count(), tuple(trusted_df.columns)) == (5, TRUSTED_COLUMNS)
    assert tuples(marts.summarized_trip_cost(trusted_df)) == [
        (42.0, *[None] * 6, 52.0, 13.0, "2024-01")
    ]
    assert_same_rows(
        marts.trip_peak_time(trusted_df),
        [("07:00:00", 2, "2024-01"), ("23:00:00", 2, "2024-01")],
    )
    assert_same_rows(
        marts.trip_peak_zones(trusted_df),
        [(*zone[1:], 2, "2024-01") for zone in TWO_ZONES],
    )


def test_duplicate_zone_id_fans_out_pickup_and_dropoff_joins(spark):
    zones_df = make_zones_df(spark, TWO_ZONES + TWO_ZONES[:1])
    assert (
        trusted_trips(
            make_trips_df(spark, [make_trip(dolocationid=1)]), zones_df
        ).count()
        == 4
    )


def test_load_month_reads_only_requested_month_with_its_own_schema(
    lake, zone_table, tmp_path
):
    drifted_table = make_arrow_table(JANUARY_TRIPS[:1], YELLOW_RAW_TYPES).drop_columns(
        ["vendorid", "tpep_pickup_datetime"]
    )
    drifted_table = drifted_table.append_column("VendorID", pa.array(["2"]))
    drifted_table = drifted_table.append_column(
        "tpep_pickup_datetime",
        pa.array([datetime(2024, 3, 10, 2, 30)], pa.timestamp("us", "UTC")),
    )
    pq.write_table(drifted_table, tmp_path / "2024-01.parquet")
    (tmp_path / "2024-02.parquet").write_bytes(b"made up to be unreadable")

    table = lake.trusted.table(YELLOW)
    load_month(str(tmp_path), zone_table, table, "2024-01")
    assert tuples(
        table.read().select("vendorid", "pickup_datetime", "partition_dt")
    ) == [(2, datetime(2024, 3, 10, 2, 30), "2024-01")]
    (data_file,) = (
        to_local_path(lake.trusted.root)
        / lake.trusted.database
        / YELLOW
        / "partition_dt=2024-01"
    ).glob("*.parquet")
    assert (
        pq.ParquetFile(data_file).metadata.row_group(0).column(0).compression
        == "SNAPPY"
    )


def test_missing_column_fails_load_unless_null_fill_is_enabled(
    lake, zone_table, tmp_path
):
    pq.write_table(
        make_arrow_table(JANUARY_TRIPS, YELLOW_RAW_TYPES).drop_columns(["airport_fee"]),
        tmp_path / "2024-01.parquet",
    )
    table = lake.trusted.table(YELLOW)
    with pytest.raises(MissingColumnError, match="airport_fee"):
        load_month(str(tmp_path), zone_table, table, "2024-01")
    assert not table.exists()
    load_month(str(tmp_path), zone_table, table, "2024-01", missing="null")
    assert month_counts(table) == {"2024-01": 5}


def test_reruns_append_or_replace_without_modifying_other_partitions(
    spark, lake, zone_table, tmp_path
):
    months = ["2024-01", "2024-02", "2024-03", "2024-04"]
    table = lake.trusted.table(YELLOW)
    trips = [make_trip(month=month) for month in months]
    load_trips(make_trips_df(spark, trips), make_zones_df(spark), table)
    april_files = list_data_files(table, "2024-04")
    monthly.write_months(make_trips_df(spark, trips[:2]), str(tmp_path), months[:3])

    load_month(str(tmp_path), zone_table, table, "2024-01")
    load_month(str(tmp_path), zone_table, table, "2024-02", mode="replace")
    load_month(str(tmp_path), zone_table, table, "2024-03", mode="replace")
    assert month_counts(table) == {"2024-01": 2, "2024-02": 1, "2024-04": 1}
    assert list_data_files(table, "2024-04") == april_files and not list_data_files(
        table, "2024-03"
    )


@pytest.mark.parametrize(
    "month", ["", "full", "2024-1", "../2024-01", "2024-01' OR '1'='1"]
)
def test_load_month_rejects_malformed_month(lake, month):
    with pytest.raises(ValueError, match="YYYY-MM"):
        load_month("anywhere", "zones", lake.trusted.table(YELLOW), month)


def test_delivery_writes_only_selected_marts_and_months(spark, lake):
    source_table = lake.trusted.table(YELLOW)
    peak_time_table = lake.analytics.table(marts.PEAK_TIME_MART)
    load_trips(
        make_trips_df(spark, [*JANUARY_TRIPS, make_trip(month="2024-02")]),
        make_zones_df(spark),
        source_table,
    )

    deliver(
        source_table, lake.analytics, "2024-01", " trip_peak_zones , trip_peak_time"
    )
    january_files = list_data_files(peak_time_table, "2024-01")
    deliver(source_table, lake.analytics, "2024-02", [marts.PEAK_TIME_MART])
    assert not lake.analytics.table(marts.COST_MART).exists()
    assert lake.analytics.table(marts.PEAK_ZONES_MART).partitions() == ["2024-01"]
    assert list_data_files(peak_time_table, "2024-01") == january_files
    assert_same_rows(peak_time_table.read(), marts.trip_peak_time(source_table.read()))

    deliver(source_table, lake.analytics)
    assert month_counts(peak_time_table) == {"2024-01": 4, "2024-02": 2}
    source_table.replace(
        trusted_trips(make_trips_df(spark, []), make_zones_df(spark)), ["2024-02"]
    )
    deliver(source_table, lake.analytics, mode="replace")
    assert month_counts(peak_time_table) == {"2024-01": 2}
    with pytest.raises(ValueError, match="choose marts"):
        deliver(source_table, lake.analytics, marts="trip_peak_time,trip_peak_days")


def test_lake_setup_is_idempotent_and_discovers_new_months(spark, lake):
    raw_dir = lake.raw.folder(YELLOW)
    monthly.write_months(make_trips_df(spark, JANUARY_TRIPS), raw_dir)
    original_files = read_files(raw_dir)
    assert [set_up_lake(lake, raw_dir).count() for _ in range(2)] == [6, 6]
    assert read_files(raw_dir) == original_files
    assert all(
        spark.catalog.databaseExists(layer.database)
        for layer in (lake.raw, lake.trusted, lake.analytics)
    )

    pq.write_table(
        make_arrow_table(JANUARY_TRIPS, YELLOW_RAW_TYPES),
        to_local_path(raw_dir) / "2024-02.parquet",
    )
    assert set_up_lake(lake, raw_dir).count() == 12
    with pytest.raises(FileExistsError):
        monthly.write_months(make_trips_df(spark, JANUARY_TRIPS), raw_dir)


def test_read_dataset_handles_schema_drift_across_months(spark, tmp_path):
    pq.write_table(
        pa.table({"ID": pa.array([1], pa.int32()), "fee": [1], "note": [5]}),
        tmp_path / "2023-12.parquet",
    )
    pq.write_table(
        pa.table({"note": ["x"], "id": [2**40], "fee": [0.5], "new": [True]}),
        tmp_path / "2024-01.parquet",
    )
    (tmp_path / "notes.txt").write_text("not a month")
    df = monthly.read_dataset(spark, str(tmp_path))
    assert df.columns == ["source_month", "id", "fee", "note", "new"]
    assert_same_rows(
        df, [("2023-12", 1, 1.0, "5", None), ("2024-01", 2**40, 0.5, "x", True)]
    )
    assert monthly.read_dataset(spark, str(tmp_path), ["2024-01"]).count() == 1


def test_all_trips_union_filters_by_dataset_and_month(spark, folders):
    union_df = all_trips_union(spark, folders["sf0.001"], ["green", "fhv"], ["2024-01"])
    assert_same_rows(
        union_df.select("dataset", "source_month").distinct(),
        [("green", "2024-01"), ("fhv", "2024-01")],
    )


def test_preview_sorts_nulls_last_and_gives_duplicates_distinct_row_numbers(spark):
    df = make_df(spark, [(2,), (None,), (1,), (2,)], x="int")
    assert sorted(tuples(explore.preview(df, ["x"], n=3))) == [(1, 1), (2, 2), (3, 2)]
    assert sorted(tuples(explore.preview(df, ["x"], n=2, tail=True))) == [
        (1, None),
        (2, 2),
    ]


def test_standard_rulesets_have_expected_rule_counts():
    assert (len(COMPLETENESS_RULESET.rules), len(ANOMALY_RULESET.rules)) == (20, 5)


def test_rules_skip_rows_with_null_predicate_but_fail_null_values(spark):
    df = make_df(
        spark,
        [
            (1.0, 1.0),
            (None, 1.0),
            (float("nan"), 1.0),
            (-1.0, None),
            (-1.0, float("inf")),
        ],
        pay="double",
        fare="double",
    )
    ruleset = quality.RuleSet(
        "pay",
        [quality.greater_than("pay", 0, where="fare > 0"), quality.is_complete("fare")],
    )
    assert_same_rows(
        quality.evaluate(df, ruleset),
        [
            ("pay", "greater_than", "pay", 3, 2, 1 / 3, False),
            ("pay", "is_complete", "fare", 5, 2, 0.6, False),
        ],
    )
    flagged_df = quality.mark_failures(df, ruleset)
    assert [row[-1] for row in tuples(flagged_df)] == ["", "pay", "pay", "fare", "fare"]
    assert_same_rows(flagged_df.drop("failed_rules"), df)


def test_run_sql_binds_parameters_and_does_not_leak_temp_views(spark, zone_table):
    sql = "SELECT count(*) FROM IDENTIFIER(:one) JOIN IDENTIFIER(:other) USING (zone) WHERE zone = :zone"
    inputs = {"one": make_zones_df(spark), "other": zone_table}
    initial_tables = spark.catalog.listTables()
    counts = [
        catalog.run_sql(spark, sql, inputs, {"zone": zone}).first()[0]
        for zone in ("Park", "x' OR '1'='1")
    ]
    assert counts == [1, 0]
    assert spark.catalog.listTables() == initial_tables
