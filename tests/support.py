"""Helpers for building small inputs and comparing results."""

import io
import json
import math
import warnings
import zipfile
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from typing import NamedTuple
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from triplake.schemas import SOURCE_MONTH, YELLOW_RAW_TYPES, ZONE_TYPES, to_ddl

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
TRIP_TYPES = {SOURCE_MONTH: "string", **YELLOW_RAW_TYPES}
TWO_ZONES = [(1, "North", "Park", "Core"), (2, "South", "Dock", "Outer")]


def make_arrow_table(rows, types):
    """Build an Arrow table from tuples or dicts, with the schema given as ``{name: Spark type}``."""
    records = [row if isinstance(row, dict) else dict(zip(types, row)) for row in rows]
    return pa.Table.from_pylist(
        records, pa.schema({name: ARROW_TYPES[dtype] for name, dtype in types.items()})
    )


def make_df(spark, rows, **types):
    """Build a DataFrame from tuples or dicts."""
    return spark.createDataFrame(make_arrow_table(rows, types), to_ddl(types))


def make_trip(
    pickup="2024-01-05 07:10", dropoff="2024-01-05 07:30", month="2024-01", **overrides
):
    """Build a typical raw yellow trip from zone 1 to zone 2, with optional column overrides."""
    pickup, dropoff = (
        datetime.fromisoformat(time) if isinstance(time, str) else time
        for time in (pickup, dropoff)
    )
    defaults = {
        "vendorid": 1,
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "ratecodeid": 1.0,
        "payment_type": 1,
    }
    defaults |= {
        "pulocationid": 1,
        "dolocationid": 2,
        "fare_amount": 10.0,
        "total_amount": 12.5,
    }
    return {
        SOURCE_MONTH: month,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": dropoff,
        **defaults,
        **overrides,
    }


def make_trips_df(spark, trips):
    """Build a DataFrame of raw yellow trips."""
    return make_df(spark, trips, **TRIP_TYPES)


def make_zones_df(spark, zones=TWO_ZONES):
    """Build a zone lookup DataFrame."""
    return make_df(spark, zones, **ZONE_TYPES)


def parquet_bytes(table, **options):
    """Serialize an Arrow table to Parquet bytes."""
    sink = io.BytesIO()
    pq.write_table(table, sink, **options)
    return sink.getvalue()


def zip_bytes(members, compression=zipfile.ZIP_DEFLATED):
    """Build a ZIP archive from ``(name, bytes)`` members, allowing duplicate names."""
    sink = io.BytesIO()
    with zipfile.ZipFile(sink, "w") as archive, warnings.catch_warnings():
        warnings.simplefilter("ignore")
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return sink.getvalue()


def read_table(data_dir, name):
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb(data_dir, sql):
    """Run a DuckDB query over the input tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def tuples(result):
    """Return the rows of a DataFrame, Arrow table or list as tuples."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected, tolerance=1e-10):
    """Assert the rows match in any order, including duplicates. Floats use ``tolerance``, and NaN equals NaN."""
    actual, expected = (
        sorted(tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_equal(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result, data_dir, sql):
    """The DataFrame or Arrow table has the columns, types and rows of the DuckDB statement."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_duckdb(data_dir, sql)
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} != {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert_same_rows(actual, expected)


@contextmanager
def stopped_at(owner, method, call=1):
    """Inject an ``InterruptedError`` on the given call (1-based) to a method and assert the block raises it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def interrupt(*args, **kwargs):
        if next(call_counter) == call:
            raise InterruptedError(method)
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, interrupt), pytest.raises(InterruptedError):
        yield


def to_local_path(path):
    """Convert a ``file:`` URI or a plain path to a ``Path``."""
    return Path(str(path).removeprefix("file:"))


def read_files(directory):
    """Return the bytes of every file under a directory, keyed by relative path."""
    root = to_local_path(directory)
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def list_data_files(table, partition):
    """Return the names and modification times of a partition's Parquet files."""
    partition_dir = to_local_path(table.path) / f"{table.partition_by}={partition}"
    return {
        (path.name, path.stat().st_mtime_ns) for path in partition_dir.glob("*.parquet")
    }


class JobMetrics(NamedTuple):
    """Read, shuffle and write metrics for a set of Spark jobs, with their physical plans."""

    read_rows: int
    shuffled_rows: int
    shuffled_bytes: int
    written_rows: int
    plans: list[str]
    most_rows_shuffled_to_a_task: int
    most_rows_written_by_a_task: int
    most_memory_of_a_writing_task: int


def read_job_metrics(event_log):
    """Parse a Spark event log into ``JobMetrics``."""
    events = [json.loads(line) for line in event_log.read_bytes().splitlines()]
    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    return JobMetrics(
        sum(task["Input Metrics"]["Records Read"] for task in tasks),
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks),
        sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks),
        sum(task["Output Metrics"]["Records Written"] for task in tasks),
        [
            event["physicalPlanDescription"]
            for event in events
            if "physicalPlanDescription" in event
        ],
        max(
            (task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks),
            default=0,
        ),
        max((task["Output Metrics"]["Records Written"] for task in tasks), default=0),
        max(
            (
                task["Peak Execution Memory"]
                for task in tasks
                if task["Output Metrics"]["Records Written"]
            ),
            default=0,
        ),
    )


def _sort_key(row):
    def value_key(value):
        if value is None or value != value:
            return (0, value is None)
        return (1, float(f"{value:.9g}") if isinstance(value, float) else value)

    return [value_key(value) for value in row]


def _values_equal(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance) or (
            left != left and right != right
        )
    return left == right
