"""Shared fixtures for the Spark session and input data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import awkward
from tests.support import read_job_metrics
from triplake.lake import Lake
from triplake.session import create_session_builder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone that observes DST. Results must not depend on the session time zone."""
    session = (
        create_session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # Compilation dominates the suite's thousands of tiny jobs, so use the fast JIT tier and larger code caches.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Map dataset names to input directories: the provided datasets, a small edge-case one, and an empty one."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    provided_dirs = {
        name: Path(os.environ["TEST_DATA_DIR"]) / name
        for name in ("sf0.001", "sf0.01", "sf0.1")
    }
    generated_dirs = {
        name: tmp_path_factory.mktemp(name) for name in ("awkward", "empty")
    }
    awkward.write_tables(generated_dirs["awkward"])
    awkward.write_tables(generated_dirs["empty"], with_rows=False)
    return {
        name: str(path) for name, path in {**provided_dirs, **generated_dirs}.items()
    }


@pytest.fixture(params=["sf0.01", "awkward", "empty"])
def data_dir(request, folders):
    """Parametrize a test over the input directories that every query is checked against."""
    return folders[request.param]


@pytest.fixture(scope="module")
def result_of(request, spark, folders):
    """Yield a function that returns the Arrow result for a ``query`` and ``data_dir`` used by the module's tests.

    Queries on small tables spend most of their time waiting, so all are submitted up front to a thread pool.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    futures = {
        (query, path): pool.submit(
            lambda query, path: query(spark, path).toArrow(), query, path
        )
        for query, path in (
            (case["query"], folders[case["data_dir"]]) for case in cases
        )
    }
    yield lambda query, path: futures[query, path].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def lake(spark):
    """Create an empty scratch lake."""
    return Lake.scratch(spark)


@pytest.fixture
def work_of(spark, tmp_path_factory):
    """Return a function that runs an action and reads its ``JobMetrics`` from the Spark event log."""

    def collect_metrics(action):
        log_dir = tmp_path_factory.mktemp("events")
        context = spark.sparkContext._jsc.sc()
        jvm = spark._jvm
        conf = (
            context.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            conf,
            context.hadoopConfiguration(),
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            action()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        return read_job_metrics(log_dir / "events")

    return collect_metrics


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a session config value for the duration of the test."""
    original_values = {}

    def override_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
