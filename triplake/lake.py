"""The data lake's three layers: raw files, trusted trips and analytics marts."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from triplake.schemas import PARTITION_MONTH
from triplake.sources import catalog, storage
from triplake.sources.tables import Table
from triplake.workspace import new_work_path


@dataclass(frozen=True)
class Layer:
    """A storage root and its catalog database. The root must be accessible from every executor."""

    spark: SparkSession
    root: str
    database: str

    def create(self) -> None:
        """Create the database if it does not exist."""
        catalog.create_database(self.spark, self.database, self.folder(self.database))

    def folder(self, name: str) -> str:
        """Return the path of a directory in this layer."""
        return f"{self.root}/{name}"

    def table(self, name: str, partition_by: str | None = PARTITION_MONTH) -> Table:
        """Return a handle to a table in this layer. The table need not exist yet."""
        return Table(self.spark, self.root, self.database, name, partition_by)

    def stored_table(self, name: str) -> Table:
        """Return a handle to a table, inferring its partition column from the directory layout."""
        entries = storage.children(self.spark, self.table(name).path)
        return self.table(
            name,
            next((entry.partition("=")[0] for entry in entries if "=" in entry), None),
        )


@dataclass(frozen=True)
class Lake:
    """The raw, trusted and analytics layers. Use the constructor directly to put each in a separate bucket."""

    raw: Layer
    trusted: Layer
    analytics: Layer

    @classmethod
    def under(cls, spark: SparkSession, root: str, name: str = "trips") -> Lake:
        """Return a lake under ``root``, with the databases ``<name>``, ``trusted_<name>`` and ``analytics_<name>``."""
        root = storage.qualify_path(spark, root)
        return cls(
            raw=Layer(spark, f"{root}/raw", name),
            trusted=Layer(spark, f"{root}/trusted", f"trusted_{name}"),
            analytics=Layer(spark, f"{root}/analytics", f"analytics_{name}"),
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Return a new, empty lake in the shared work directory, with unique database names."""
        return cls.under(
            spark, new_work_path(spark, "lake"), f"trips_{uuid.uuid4().hex[:12]}"
        )

    def resolve(self, name: str) -> str:
        """Resolve ``table`` or ``database.table`` to its catalog name, defaulting to the trusted database.

        A trusted or analytics table that exists in storage but is missing from the catalog is re-registered.
        """
        database, _, table = name.rpartition(".")
        database = database or self.trusted.database
        for layer in (self.trusted, self.analytics):
            if layer.database == database:
                layer.stored_table(table).exists()
        return catalog.table_name(database, table)

    def create(self) -> Lake:
        """Create the three databases if they do not exist."""
        for layer in (self.raw, self.trusted, self.analytics):
            layer.create()
        return self
