"""Databases, external tables and parameterised SQL in the session's catalog."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from triplake.sources import storage


def table_name(database: str, table: str) -> str:
    """Return the quoted, database-qualified table name."""
    return f"{quote_identifier(database)}.{quote_identifier(table)}"


def quote_identifier(name: str) -> str:
    """Quote a SQL identifier. Only letters, digits and underscores are allowed, as it is also a directory name."""
    if not re.fullmatch(r"[A-Za-z0-9_]+", name):
        raise ValueError(f"not a valid database, table or column name: {name!r}")
    return f"`{name}`"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist."""
    location = storage.qualify_path(spark, location)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION :location",
        {"location": location},
    )


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a table from the catalog."""
    return spark.table(table_name(database, table))


def register_external_table(
    spark: SparkSession, database: str, table: str, schema: str, location: str
) -> DataFrame:
    """Register all Parquet files under ``location`` as an unpartitioned external table, if it does not exist.

    Files are discovered recursively and are neither copied nor modified. ``schema`` must match their column names
    and types, because Spark reads a column that is missing from a file as null.
    """
    qualified_name = table_name(database, table)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({schema}) USING parquet "
        "OPTIONS (recursiveFileLookup 'true') LOCATION :folder",
        {"folder": storage.qualify_path(spark, location)},
    )
    spark.catalog.refreshTable(qualified_name)
    return spark.table(qualified_name)


def run_sql(
    spark: SparkSession,
    query: str,
    inputs: Mapping[str, DataFrame | str] | None = None,
    arguments: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a parameterised query that references inputs as ``IDENTIFIER(:name)`` and arguments as ``:name``.

    An input is a DataFrame or a catalog table name. Arguments are bound as values, which prevents SQL injection.
    """
    inputs, arguments = dict(inputs or {}), dict(arguments or {})
    if conflicting_names := sorted(inputs.keys() & arguments.keys()):
        raise ValueError(
            f"used both as input and as argument: {', '.join(conflicting_names)}"
        )
    temp_views = {
        name: f"input_{uuid.uuid4().hex}"
        for name, source in inputs.items()
        if not isinstance(source, str)
    }
    try:
        for name, view_name in temp_views.items():
            inputs[name].createTempView(view_name)
        return spark.sql(query, {**inputs, **temp_views, **arguments})
    finally:
        for view_name in temp_views.values():
            spark.catalog.dropTempView(view_name)
