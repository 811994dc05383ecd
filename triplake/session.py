"""Spark session helpers and recommended, optional settings. The library never reconfigures a running session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import lru_cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    # Capturing the Python call site of every column expression takes longer than running many of the small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session_builder(app_name: str = "triplake") -> SparkSession.Builder:
    """Create a session builder with the recommended settings."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def get_session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Return a session with these settings and the same catalog, cached because executors compile code per session."""
    return _get_cached_session(spark.sparkContext, frozenset(settings.items()))


@contextmanager
def handed_to(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Yield ``rows`` bound to ``spark``, another session on the same SparkContext, without triggering a job."""
    view_name = f"rows_{uuid4().hex}"
    # Dropping a view uncaches its plan. The no-op filter keeps that plan distinct from one the caller has persisted.
    rows.filter("true").createGlobalTempView(view_name)
    try:
        yield spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@lru_cache(maxsize=8)
def _get_cached_session(
    context: SparkContext, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    session = SparkSession(context).newSession()
    for name, value in settings.difference(session.conf.getAll.items()):
        try:
            session.conf.set(name, value)
        except AnalysisException as exc:
            # Static settings are fixed when the SparkContext starts, and apply to all of its sessions.
            if not (exc.getCondition() or "").startswith("CANNOT_MODIFY"):
                raise
    return session
