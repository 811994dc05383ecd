"""Test that jobs modifying stored tables recover from failure at any step and rewrite only the affected data."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    TWO_ZONES,
    assert_same_rows,
    list_data_files,
    make_df,
    stopped_at,
    make_trip,
    make_trips_df,
    tuples,
    make_zones_df,
)
from triplake.lake import Lake
from triplake.operators.conform import trusted_trips
from triplake.operators.marts import MARTS, build_marts
from triplake.plans import delivery, maintenance, trusted
from triplake.plans.quality_reports import QualityChecks
from triplake.plans.restate import restate_zones
from triplake.rulesets import ANOMALY_RULESET
from triplake.schemas import YELLOW
from triplake.sources import monthly, storage
from triplake.sources.tables import Table

MONTHS = ["2024-01", "2024-02", "2024-03"]
TRIPS = [
    make_trip(month=month, vendorid=vendor) for month in MONTHS for vendor in (1, 1, 2)
]


def make_trusted_df(spark, trips):
    return trusted_trips(make_trips_df(spark, trips), make_zones_df(spark))


def make_reissues_df(spark, revision, trips):
    return make_trips_df(spark, trips).withColumn("revision", F.lit(revision))


@pytest.fixture
def table(spark, lake):
    """Return a trusted table with three monthly partitions."""
    trusted_table = lake.trusted.table(YELLOW)
    trusted_table.append(make_trusted_df(spark, TRIPS))
    return trusted_table


@pytest.mark.parametrize(
    ("owner", "step"), [(Table, "replace"), (trusted.LoadLog, "record")]
)
def test_backfill_resumes_after_failure_before_or_after_partition_write(
    spark, lake, owner, step
):
    raw_dir = lake.raw.folder(YELLOW)
    target_table = lake.trusted.table(YELLOW)
    monthly.write_months(make_trips_df(spark, TRIPS), raw_dir)
    with stopped_at(owner, step, call=2):
        trusted.backfill(
            raw_dir, make_zones_df(spark), target_table, months_per_commit=1
        )
    january_files = list_data_files(target_table, "2024-01")
    # Simulate a partial write to the last month's partition.
    target_table.append(make_trusted_df(spark, TRIPS[-1:]))

    assert trusted.backfill(raw_dir, make_zones_df(spark), target_table) == MONTHS[1:]
    assert trusted.backfill(raw_dir, make_zones_df(spark), target_table) == []
    assert_same_rows(target_table.read(), make_trusted_df(spark, TRIPS))
    assert list_data_files(target_table, "2024-01") == january_files


def test_failed_replace_preserves_existing_rows(spark, table):
    failing_df = (
        make_trusted_df(spark, TRIPS)
        .repartition(2)
        .withColumn("extra", F.raise_error("made up").cast("double"))
    )
    with pytest.raises(Exception, match="made up"):
        table.replace(failing_df, MONTHS)
    assert_same_rows(table.read(), make_trusted_df(spark, TRIPS))


def test_deduplicate_compacts_files_and_is_idempotent(spark, table):
    table.append(make_trusted_df(spark, TRIPS))
    assert_same_rows(
        maintenance.deduplicate(table), [(month, 6, 2, 4) for month in MONTHS]
    )
    assert [len(list_data_files(table, month)) for month in MONTHS] == [1, 1, 1]
    assert_same_rows(maintenance.deduplicate(table, MONTHS[:1]), [("2024-01", 2, 2, 1)])


def test_deduplicate_treats_null_and_nan_as_values_and_keeps_null_partition(
    spark, lake
):
    target_table = lake.trusted.table("odd")
    nan = float("nan")
    distinct_rows = [(None, "2024-01"), (nan, "2024-01"), (nan, "2024-02"), (1.0, None)]
    target_table.append(
        make_df(spark, distinct_rows * 2, amount="double", partition_dt="string")
    )
    assert_same_rows(
        maintenance.deduplicate(target_table),
        [("2024-01", 4, 2, 2), ("2024-02", 2, 1, 2)],
    )
    assert_same_rows(target_table.read(), distinct_rows)


def test_row_counts_use_catalog_partitions_and_skip_empty_ones(spark, lake, tmp_path):
    target_table = lake.trusted.table("counted")
    target_table.append(
        make_df(spark, [(1, "listed")], id="bigint", partition_dt="string")
    )
    spark.range(2).write.parquet(f"{target_table.path}/partition_dt=unlisted")
    spark.range(0).write.parquet(f"{target_table.path}/partition_dt=empty")
    spark.sql(
        f"ALTER TABLE {target_table.catalog_name} ADD PARTITION (partition_dt = 'empty')"
    )
    assert_same_rows(target_table.row_counts(), [("listed", 1)])

    spark.range(3).write.parquet(f"{tmp_path}/away")
    spark.sql(
        f"ALTER TABLE {target_table.catalog_name} ADD PARTITION (partition_dt = 'away') LOCATION '{tmp_path}/away'"
    )
    assert_same_rows(target_table.row_counts(), [("listed", 1), ("away", 3)])


@pytest.mark.parametrize(
    ("owner", "step"), [(Table, "_empty"), (Table, "_move_in"), (storage, "publish")]
)
def test_rewrite_interrupted_during_file_swap_completes_on_next_run(
    spark, table, owner, step
):
    with stopped_at(owner, step, call=2):
        maintenance.deduplicate(table)
    maintenance.deduplicate(table)
    assert_same_rows(table.read(), make_trusted_df(spark, TRIPS).distinct())

    table.append(make_trusted_df(spark, TRIPS[:1]))
    table.finish_rewrites()
    assert table.read().count() == 7


def test_apply_reissues_is_idempotent_and_ignores_older_revisions(spark, table):
    march_files = list_data_files(table, "2024-03")
    corrected_trips = [make_trip(vendorid=6), make_trip(month="2025-01")]
    reissues_df = make_reissues_df(
        spark, 2, [*corrected_trips, make_trip(month="2024-02", pulocationid=None)]
    )

    assert trusted.apply_reissues(reissues_df, make_zones_df(spark), table) == [
        "2024-01",
        "2024-02",
        "2025-01",
    ]
    assert trusted.apply_reissues(reissues_df, make_zones_df(spark), table) == []
    assert (
        trusted.apply_reissues(
            make_reissues_df(spark, 1, [make_trip(vendorid=7)]),
            make_zones_df(spark),
            table,
        )
        == []
    )
    assert_same_rows(table.read(), make_trusted_df(spark, corrected_trips + TRIPS[-3:]))
    assert trusted.LoadLog(table).revisions() == {
        "2024-01": 2,
        "2024-02": 2,
        "2025-01": 2,
    }
    assert list_data_files(table, "2024-03") == march_files


def test_incremental_mart_refresh_matches_full_rebuild(spark, lake, table):
    delivery.deliver(table, lake.analytics)
    march_files = [
        list_data_files(lake.analytics.table(name), "2024-03") for name in MARTS
    ]
    corrected_trips = [
        make_trip(pulocationid=2, total_amount=0.0),
        make_trip(month="2024-02", dropoff=None),
    ]
    for _ in range(2):
        delivery.refresh_reissued(
            make_reissues_df(spark, 1, corrected_trips),
            make_zones_df(spark),
            lake.analytics,
        )
    for name, rebuilt_df in build_marts(
        make_trusted_df(spark, corrected_trips + TRIPS[-3:])
    ).items():
        assert_same_rows(lake.analytics.table(name).read(), rebuilt_df)
    assert [
        list_data_files(lake.analytics.table(name), "2024-03") for name in MARTS
    ] == march_files


def test_zone_correction_restates_only_affected_months_after_restart(spark, lake):
    raw_df = make_trips_df(
        spark,
        [
            make_trip(),
            make_trip(month="2024-02", dolocationid=3),
            make_trip(month="2024-03", pulocationid=4),
        ],
    )
    old_zones_df, new_zones_df = (
        make_zones_df(spark, [*TWO_ZONES, (zone_id, "East", "Pier", "Outer")])
        for zone_id in (3, 4)
    )
    zones_table = lake.trusted.table("zones", partition_by=None)
    trusted_table = lake.trusted.table(YELLOW)
    zones_table.replace(old_zones_df.withColumn("url", F.nullif(F.lit("u"), F.lit(""))))
    trusted_table.append(trusted_trips(raw_df, old_zones_df))
    delivery.deliver(trusted_table, lake.analytics)
    january_files = list_data_files(trusted_table, "2024-01")

    with stopped_at(Table, "save"):
        restate_zones(raw_df, new_zones_df, zones_table, trusted_table, lake.analytics)
    assert restate_zones(
        raw_df, new_zones_df, zones_table, trusted_table, lake.analytics
    ) == ["2024-02", "2024-03"]
    assert (
        restate_zones(raw_df, new_zones_df, zones_table, trusted_table, lake.analytics)
        == []
    )
    assert (
        trusted_table.partitions() == ["2024-01", "2024-03"]
        and list_data_files(trusted_table, "2024-01") == january_files
    )
    assert delivery.find_stale_months(
        trusted_trips(raw_df, new_zones_df), lake.analytics
    ).isEmpty()


def test_swapped_zone_labels_restate_only_months_with_changed_rows(spark, lake):
    unchanged_zones = [(3, None, None, None), (None, "West", "Gate", "Outer")]
    old_zones_df = make_zones_df(
        spark, [*TWO_ZONES, *unchanged_zones, *[(4, "East", None, "Outer")] * 2]
    )
    new_zones_df = make_zones_df(
        spark,
        [
            (2, *TWO_ZONES[0][1:]),
            (1, *TWO_ZONES[1][1:]),
            *unchanged_zones,
            (4, "East", None, "Outer"),
        ],
    )
    routes_and_tips = {
        "2024-01": [(1, 3, float("nan")), (2, 3, float("nan"))],
        "2024-02": [(1, 3, 1.0), (2, 3, None)],
        "2024-03": [(1, 3, 1.0), (1, 3, 1.0), (2, 3, 1.0)],
        "2024-04": [(1, None, 1.0), (99, 2, 1.0), (3, 3, 1.0)],
        "2024-05": [(4, 4, 1.0)],
    }
    trips = [
        make_trip(
            month=month, pulocationid=origin, dolocationid=destination, tip_amount=tip
        )
        for month, rows in routes_and_tips.items()
        for origin, destination, tip in rows
    ]
    raw_df = make_trips_df(spark, trips)
    trusted_table = lake.trusted.table(YELLOW)
    zones_table = lake.trusted.table("zones", partition_by=None)
    zones_table.replace(old_zones_df)
    trusted.load_trips(raw_df, old_zones_df, trusted_table)
    assert restate_zones(
        raw_df, new_zones_df, zones_table, trusted_table, lake.analytics
    ) == ["2024-02", "2024-03", "2024-05"]
    assert_same_rows(trusted_table.read(), trusted_trips(raw_df, new_zones_df))


def test_quality_reports_are_numbered_per_table_and_retain_history(spark, lake, table):
    lake.trusted.table("other").append(table.read())
    checks = QualityChecks(lake, YELLOW, [ANOMALY_RULESET])
    other_checks = QualityChecks(lake, "other", [ANOMALY_RULESET])
    first_report = tuples(checks.run())
    assert tuples(other_checks.run().select("run_no", "table_name").distinct()) == [
        (1, f"{table.database}.other")
    ]
    assert tuples(checks.run("2024-02").select("run_no", "n_checked").distinct()) == [
        (2, 3)
    ]
    assert_same_rows(checks.reports().filter("run_no = 1"), first_report)


def test_find_stale_months_detects_duplicate_and_missing_deliveries(lake, table):
    delivery.deliver(table, lake.analytics, marts="summarized_trip_cost,trip_peak_time")
    delivery.deliver(table, lake.analytics, "2024-02", "summarized_trip_cost")
    expected = [
        ("summarized_trip_cost", "2024-02", 0, 1),
        *(("trip_peak_zones", month, 1, 0) for month in MONTHS),
    ]
    assert_same_rows(delivery.find_stale_months(table.read(), lake.analytics), expected)


def test_merge_corrections_handles_replayed_and_out_of_order_revisions(spark, lake):
    target_table = lake.trusted.table("corrected", partition_by="source_month")
    target_table.append(make_reissues_df(spark, 0, TRIPS))
    march_files = list_data_files(target_table, "2024-03")
    revision_2_df = make_reissues_df(spark, 2, [make_trip(tip_amount=2.0)])
    revision_1_df = make_reissues_df(
        spark, 1, [make_trip(tip_amount=1.0), make_trip(vendorid=None, tip_amount=1.0)]
    )
    for reissues_df in (
        revision_2_df,
        revision_1_df,
        revision_1_df.union(revision_2_df),
    ):
        maintenance.merge_corrections(reissues_df, target_table)
    january_df = target_table.read(["2024-01"]).select(
        "vendorid", "revision", "tip_amount"
    )
    assert_same_rows(january_df, [(1, 2, 2.0), (2, 0, None), (None, 1, 1.0)])
    assert list_data_files(target_table, "2024-03") == march_files


def test_quarantine_routes_each_trip_unchanged_to_exactly_one_table(spark, lake):
    clean_table = lake.trusted.table("clean")
    rejected_table = lake.trusted.table("rejected")
    trips_df = make_trusted_df(
        spark,
        [
            make_trip(),
            make_trip(total_amount=float("nan")),
            make_trip(vendorid=None, total_amount=-1.0),
        ],
    )
    maintenance.quarantine(trips_df, ANOMALY_RULESET, clean_table, rejected_table)
    assert tuples(rejected_table.read().select("failed_rules")) == [
        ("total_amount,vendorid",)
    ]
    assert_same_rows(
        clean_table.read().unionByName(rejected_table.read().drop("failed_rules")),
        trips_df,
    )

    maintenance.quarantine(
        make_trusted_df(spark, [make_trip()]),
        ANOMALY_RULESET,
        clean_table,
        rejected_table,
        ["2024-01"],
    )
    assert (clean_table.read().count(), rejected_table.read().count()) == (1, 0)


def test_append_recovers_table_dropped_from_catalog(spark, table):
    spark.sql(f"DROP TABLE {table.catalog_name}")
    table.append(make_trusted_df(spark, TRIPS[:1]))
    assert_same_rows(table.read(), make_trusted_df(spark, TRIPS + TRIPS[:1]))


def test_replace_on_externally_created_table_requires_dynamic_partition_overwrite(
    spark, lake, settings
):
    df = make_df(
        spark, [(1, "2024-01"), (2, "2024-02")], x="int", partition_dt="string"
    )
    external_table = lake.create().trusted.table("foreign")
    df.write.partitionBy("partition_dt").saveAsTable(
        external_table.catalog_name, path=external_table.path
    )
    with pytest.raises(RuntimeError, match="partitionOverwriteMode"):
        external_table.replace(df.filter("x = 1"))
    settings("spark.sql.sources.partitionOverwriteMode", "dynamic")
    external_table.replace(df.filter("x = 1"))
    assert_same_rows(external_table.read(), df)


def test_replace_rejects_table_registered_at_different_location(spark, table, tmp_path):
    conflicting_table = Table(spark, str(tmp_path), table.database, table.name)
    with pytest.raises(ValueError, match="is stored at"):
        conflicting_table.replace(make_trusted_df(spark, []), MONTHS)
    assert table.read().count() == len(TRIPS)


def test_lake_path_supports_special_characters(spark, tmp_path):
    trusted_table = Lake.under(
        spark, str(tmp_path / "it's a lake, 100%"), "awkward_folder"
    ).trusted.table(YELLOW)
    trusted_table.append(make_trusted_df(spark, TRIPS))
    trusted_table.replace(make_trusted_df(spark, TRIPS[:1]), MONTHS[:2])
    assert trusted_table.partitions() == ["2024-01", "2024-03"] and list_data_files(
        trusted_table, "2024-01"
    )


def test_table_rejects_invalid_names_modes_and_columns(spark, lake, table):
    with pytest.raises(ValueError, match="not a valid"):
        lake.trusted.table("../elsewhere")
    with pytest.raises(ValueError, match="append or replace"):
        table.save(make_trusted_df(spark, TRIPS), "overwrite")
    with pytest.raises(ValueError, match="has the columns"):
        table.append(make_trusted_df(spark, TRIPS).drop("extra"))
    with pytest.raises(LookupError):
        lake.trusted.table("absent").read()
