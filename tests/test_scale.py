"""Test job scalability: scan pruning, shuffle counts, broadcast size checks and skew handling."""

import re
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_same_rows
from triplake.operators import marts
from triplake.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    is_broadcastable,
    lookup,
    apply_bloom_filter,
)
from triplake.plans import maintenance
from triplake.queries import common, discovery, links, loading, quality, revenue, routes
from triplake.queries.marts import ZONE_CORRECTION_RESTATE_SQL, zone_correction_restate
from triplake.sources import storage
from triplake.sources.tables import Table
from triplake.workspace import (
    run_concurrently,
    materialize,
    temporary_results,
    get_work_root,
)

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


@pytest.fixture
def small_dir(folders, settings):
    settings("spark.sql.maxMetadataStringLength", "2000")
    return folders["sf0.001"]


@pytest.fixture
def no_broadcasts(settings):
    settings(BROADCAST_LIMIT_SETTING, "0")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def mixed_months(spark, settings):
    """Return rows with 24 interleaved months and enable Spark's default sort-based partitioned writes."""
    settings(MAX_WRITERS_CONF, "0")
    month_expr = "date_format(add_months(DATE '2023-01-01', int(id % 24)), 'yyyy-MM') AS partition_dt"
    return spark.range(480, numPartitions=2).selectExpr("id", month_expr)


def test_trusted_trips_use_one_broadcast_and_no_shuffle(spark, small_dir, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_executed_plan(common.trusted(spark, small_dir))
    assert (
        plan.count("BroadcastHashJoin"),
        plan.count("ReusedExchange"),
        count_shuffles(plan),
    ) == (2, 1, 0)


def test_marts_prune_partitions_and_columns(lake, small_dir):
    trusted_df = common.load_trusted_table(lake, small_dir).read()
    peak_time_plan, cost_plan = (
        get_executed_plan(mart(trusted_df, "2024-02"))
        for mart in (marts.trip_peak_time, marts.summarized_trip_cost)
    )
    assert re.search(r"PartitionFilters: \[[^\]]*= 2024-02", peak_time_plan)
    assert (
        "ReadSchema: struct<pickup_datetime:timestamp_ntz,dropoff_datetime:timestamp_ntz>"
        in peak_time_plan
    )
    assert "GreaterThan(total_amount,0.0)" in cost_plan
    assert count_shuffles(peak_time_plan) == count_shuffles(cost_plan) == 1


@pytest.mark.parametrize(
    ("query", "most_shuffles"),
    [
        (quality.quality_completeness, 1),
        (quality.quality_anomalies, 1),
        (discovery.dataset_profile, 4),
        (revenue.cost_rollup, 2),
        (revenue.approx_cost_quantiles, 2),
    ],
)
def test_report_scans_trips_once_without_python_udfs(
    spark, small_dir, query, most_shuffles
):
    plan = get_executed_plan(query(spark, small_dir))
    assert plan.count("yellow_trips.parquet") == 1
    assert count_shuffles(plan) <= most_shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("query", [links.page_links, links.period_links])
def test_pages_are_parsed_once_without_shuffle(spark, small_dir, query):
    plan = get_executed_plan(query(spark, small_dir))
    assert (plan.count("ArrowEvalPython"), count_shuffles(plan)) == (1, 0)


def test_exact_percentiles_sort_within_bands_without_buffering_entire_routes(
    spark, small_dir
):
    plan = get_executed_plan(routes.route_duration_percentiles(spark, small_dir))
    (window_spec,) = re.findall(r"windowspecdefinition\([^(]*", plan)
    assert "band" in window_spec and "percentile(" not in plan
    assert plan.count("yellow_trips.parquet") == 1 and count_shuffles(plan) <= 3


@pytest.mark.parametrize("query", [discovery.stratified_trip_sample])
def test_sampling_shuffles_unselected_trips_once_as_hashes(
    spark, folders, work_of, query
):
    n_trips = common.yellow(spark, folders["sf0.1"]).count()
    metrics = work_of(lambda: query(spark, folders["sf0.1"]).collect())
    assert (
        metrics.shuffled_rows < 1.5 * n_trips and metrics.shuffled_bytes < 40 * n_trips
    )


def test_compaction_shuffles_and_writes_each_row_once(lake, folders, work_of):
    table = common.load_trusted_table(lake, folders["sf0.01"])
    n_trips = table.read().count()
    metrics = work_of(lambda: maintenance.deduplicate(table))
    assert (
        metrics.shuffled_rows < 1.01 * n_trips
        and metrics.written_rows == table.read().count()
    )


def test_compaction_splits_large_partition_across_tasks_and_writes_one_file(
    spark, lake, work_of
):
    table = lake.trusted.table("large")
    amount_expr = "CASE id % 3 WHEN 0 THEN if(id < 600000, 0D, -0D) WHEN 1 THEN double('NaN') END AS amount"
    table.append(
        spark.range(600_300).selectExpr(
            "id % 600000 AS trip", amount_expr, "'2024-01' AS partition_dt"
        )
    )
    metrics = work_of(
        lambda: assert_same_rows(
            maintenance.deduplicate(table), [("2024-01", 600_300, 600_000, 2)]
        )
    )
    assert metrics.most_rows_shuffled_to_a_task < 260_000
    assert metrics.most_memory_of_a_writing_task == 0
    assert (
        metrics.shuffled_rows < 1.01 * 600_300 and len(table.read().inputFiles()) == 1
    )


def test_compaction_scans_once_and_batches_small_partitions_with_one_task_each(
    spark, lake, work_of
):
    table = lake.trusted.table("small_months")
    df = spark.range(12_012, numPartitions=2).selectExpr(
        "id % 12000 AS trip", "string(id % 12) AS partition_dt"
    )
    table.append(df)
    expected = [(str(month), 1001, 1000, 2) for month in range(12)]
    metrics = work_of(
        lambda: assert_same_rows(maintenance.deduplicate(table), expected)
    )
    assert metrics.read_rows < 1.01 * 12_012 and metrics.shuffled_rows < 1.01 * 12_012
    assert (
        metrics.most_rows_shuffled_to_a_task,
        metrics.most_rows_written_by_a_task,
    ) == (1001, 1000)
    staging_dirs = {
        path
        for plan in metrics.plans
        for path in re.findall(r"/rows/[0-9a-f]{32}", plan)
    }
    assert len(staging_dirs) == 2 and len(table.read().inputFiles()) == 12


def test_row_counts_use_parquet_footers_for_any_partition_value(
    spark, lake, settings, work_of
):
    settings("spark.sql.files.maxPartitionBytes", "1k")
    table = lake.trusted.table("counted")
    partition_values = ["01", "1", "a b/c%20[*]", "", None]
    table.append(
        spark.range(1000, numPartitions=1).select(
            "id", F.explode(F.lit(partition_values)).alias("partition_dt")
        )
    )
    expected = [("01", 1000), ("1", 1000), ("a b/c%20[*]", 1000), (None, 2000)]
    assert (
        work_of(lambda: assert_same_rows(table.row_counts(), expected)).read_rows <= 4
    )
    assert_same_rows(table.row_counts(["01", "absent"]), expected[:1])
    assert table.row_counts([]).isEmpty() and table.row_counts().sparkSession is spark


def test_zone_correction_finds_affected_months_in_one_scan_and_counts_without_scanning(
    spark, folders, work_of
):
    data_dir = folders["sf0.1"]
    sql = ZONE_CORRECTION_RESTATE_SQL
    metrics = work_of(
        lambda: assert_matches_sql(
            zone_correction_restate(spark, data_dir), data_dir, sql
        )
    )
    # Each of the two builds scans the trips three times: for the load, the cost mart and the peak marts.
    assert metrics.read_rows // common.yellow(spark, data_dir).count() == 2 * 3 + 1


def test_append_does_not_sort_or_shuffle(lake, mixed_months, work_of):
    table = lake.trusted.table("mixed")
    metrics = work_of(lambda: table.append(mixed_months))
    assert (metrics.most_memory_of_a_writing_task, metrics.shuffled_rows) == (0, 0)
    assert_same_rows(table.read(), mixed_months)


def test_repartition_by_pickup_month_skips_sort_and_shuffles_only_misplaced_rows(
    lake, mixed_months, work_of
):
    table = lake.trusted.table("by_pickup")
    pickup_expr = F.expr(
        "CAST(add_months(to_date(partition_dt), if(id < 24, -1, 0)) AS TIMESTAMP_NTZ)"
    )
    metrics = work_of(
        lambda: maintenance.repartition_by_pickup_month(
            mixed_months.withColumn("pickup_datetime", pickup_expr), table
        )
    )
    assert (metrics.most_memory_of_a_writing_task, metrics.shuffled_rows) == (0, 24)
    expected_df = mixed_months.select(
        "id", F.date_format(pickup_expr, "yyyy-MM").alias("partition_dt")
    )
    assert_same_rows(table.read().select("id", "partition_dt"), expected_df)


def test_backfill_writes_raw_and_trusted_layers_without_sorting(
    spark, small_dir, settings, work_of
):
    settings(MAX_WRITERS_CONF, "0")
    metrics = work_of(lambda: loading.trusted_backfill_restart(spark, small_dir))
    write_plans = [
        plan for plan in metrics.plans if "WriteFiles" in plan and "fare_amount" in plan
    ]
    assert {"trusted" if "pickup_zone" in plan else "raw" for plan in write_plans} == {
        "raw",
        "trusted",
    }
    assert not any("Sort" in plan for plan in write_plans)


def test_write_respects_session_conf_and_preserves_conf_and_cache(
    spark, lake, mixed_months, settings
):
    settings("spark.sql.files.maxRecordsPerFile", "5")
    table = lake.trusted.table("mixed")
    cached_df = mixed_months.persist()
    original_conf = spark.conf.getAll
    for n_appends in (1, 2):
        table.append(cached_df)
        assert spark.table(table.catalog_name).count() == 480 * n_appends
    assert len(table.read().inputFiles()) == 960 / 5
    assert spark.conf.getAll == original_conf and cached_df.storageLevel.useMemory
    cached_df.unpersist()


def test_write_uses_new_location_of_recreated_table(spark, lake, mixed_months):
    old_table = lake.trusted.table("mixed")
    old_table.append(mixed_months)
    spark.sql(f"DROP TABLE {old_table.catalog_name}")
    new_table = Table(spark, lake.analytics.root, old_table.database, old_table.name)
    new_table.append(mixed_months)
    assert (
        spark.read.parquet(old_table.path).count()
        == spark.read.parquet(new_table.path).count()
        == 480
    )


@pytest.mark.parametrize(
    ("limit", "most_rows"), [("1000000", 210), ("640", 20_000), ("0", 20_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, settings, limit, most_rows
):
    settings(BROADCAST_LIMIT_SETTING, limit)
    df = spark.range(20_000).select(
        F.nullif("id", F.lit(0)).alias("key"), F.col("id").alias("sieve_hash")
    )
    filtered_df = apply_bloom_filter(
        df, df.filter("sieve_hash % 100 = 0"), [F.col("key")]
    )
    assert filtered_df.columns == df.columns
    assert (
        filtered_df.filter("sieve_hash % 100 = 0").count() == 200
        and filtered_df.count() <= most_rows
    )


def test_broadcast_check_uses_uncompressed_size(spark, settings):
    settings(BROADCAST_LIMIT_SETTING, "100000")
    long_string = F.repeat(F.lit("x"), 2000)
    assert is_broadcastable(spark.range(100))
    assert "Broadcast" not in get_executed_plan(
        lookup(spark.range(9), spark.range(100).withColumn("x", long_string), ["id"])
    )
    assert not any(
        is_broadcastable(spark.range(100).select(value.alias("x")))
        for value in (long_string, F.struct(long_string), F.array(long_string))
    )


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_join_spreads_hot_key_across_tasks_and_matches_plain_join(
    spark, settings, no_broadcasts, how, match_nulls
):
    settings("spark.sql.adaptive.enabled", "false")
    join_key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 3 == 1, F.col("id") % 500
    )
    skewed_df = spark.range(6000, numPartitions=16).select(join_key.alias("key"), "id")
    lookup_df = spark.range(100).select(
        F.nullif(F.col("id") % 50, F.lit(0)).cast("int").alias("key"),
        F.col("id").alias("x"),
    )

    joined_df = lookup(skewed_df, lookup_df, ["key"], how, match_nulls)
    join_condition = F.expr("key <=> other" if match_nulls else "key = other")
    assert_same_rows(
        joined_df,
        skewed_df.join(
            lookup_df.withColumnRenamed("key", "other"), join_condition, how
        ).drop("other"),
    )
    if how != "left_anti":
        assert (
            joined_df.withColumn("task", F.spark_partition_id())
            .filter("key = 7")
            .select("task")
            .distinct()
            .count()
            > 3
        )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (loading.trusted_month_load, loading.TRUSTED_MONTH_LOAD_SQL),
        (loading.trips_merge_corrections, loading.TRIPS_MERGE_CORRECTIONS_SQL),
        (routes.route_fare_outliers, routes.ROUTE_FARE_OUTLIERS_SQL),
    ],
    ids=["zones", "corrections", "medians"],
)
def test_results_are_unchanged_with_broadcasts_disabled(
    spark, folders, no_broadcasts, query, sql
):
    assert "Broadcast" not in get_executed_plan(
        common.trusted(spark, folders["awkward"])
    )
    assert_matches_sql(query(spark, folders["awkward"]), folders["awkward"], sql)


def test_cluster_requires_shared_work_dir():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, getLocalProperty=lambda name: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_work_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_local_mode_uses_default_work_dir_without_modifying_session(spark):
    patches = {"getCheckpointDir": lambda: None, "setCheckpointDir": mock.DEFAULT}
    with mock.patch.multiple(spark.sparkContext, **patches) as mocks, mock.patch.object(
        spark.conf, "get", {}.get
    ):
        assert get_work_root(spark) == get_work_root(spark)
    mocks["setCheckpointDir"].assert_not_called()


def test_temporary_results_are_cleaned_up_unless_retained(spark):
    initial_entries = storage.children(spark, get_work_root(spark))
    with temporary_results(spark) as retain:
        first_df, second_df = run_concurrently(
            spark, materialize, [spark.range(2), spark.range(3)]
        )
        retained_df = retain(first_df.union(second_df))
    assert retained_df.count() == 5
    assert (
        len(storage.children(spark, get_work_root(spark))) == len(initial_entries) + 1
    )
