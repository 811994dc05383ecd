"""Load the trusted table: single-month loads, full loads, resumable backfills and reissued months."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.operators.changes import latest_revisions, select_revisions
from triplake.operators.conform import (
    conform,
    add_partition_month,
    to_trusted,
    trusted_trips,
)
from triplake.schemas import (
    PARTITION_MONTH,
    SOURCE_MONTH,
    YELLOW_COLUMN_MAPPINGS,
    ColumnMapping,
)
from triplake.sources import monthly
from triplake.sources.tables import APPEND, Table
from triplake.workspace import log

ORIGINAL_REVISION = 0


class LoadLog:
    """Persistent log of the months completed by a backfill or reissue, stored in ``<table>_load_log``."""

    def __init__(self, table: Table) -> None:
        self._entries = replace(table, name=f"{table.name}_load_log", partition_by=None)

    def in_force(self) -> DataFrame:
        """Return the current ``revision`` of each completed month, where 0 is the original file."""
        if not self._entries.exists():
            return self._entries.spark.createDataFrame(
                [], f"{PARTITION_MONTH} string, revision int"
            )
        return (
            self._entries.read()
            .groupBy(PARTITION_MONTH)
            .agg(F.max("revision").alias("revision"))
        )

    def revisions(self) -> dict[str, int]:
        """Collect ``in_force`` into a mapping from month to current revision."""
        return dict(self.in_force().collect()) if self._entries.exists() else {}

    def record(self, revisions: Mapping[str, int]) -> None:
        """Mark the months as fully loaded at the given revisions."""
        if revisions:
            entries = F.explode(
                F.map_from_arrays(
                    F.lit(list(revisions)), F.lit(list(revisions.values()))
                )
            )
            one_row = self._entries.spark.range(1, numPartitions=1)
            self._entries.append(
                one_row.select(
                    entries.alias(PARTITION_MONTH, "revision"),
                    F.now().alias("finished_at"),
                )
            )


def load_month(
    source_folder: str,
    zone_table: str,
    target: Table,
    month: str,
    mode: str = APPEND,
    fields: Sequence[ColumnMapping] = YELLOW_COLUMN_MAPPINGS,
    missing: str = "error",
) -> None:
    """Conform one month of raw trips, join zones from the catalog table ``zone_table`` and write to ``target``.

    Reloading a month in ``append`` mode duplicates its rows. ``replace`` mode overwrites the partition, so an empty
    file clears it. The job runs as a single stage with no shuffle, and its parallelism scales with the file size.
    """
    trips = conform(
        monthly.read_month(target.spark, source_folder, month), fields, missing
    )
    target.save(
        to_trusted(add_partition_month(trips, month), target.spark.table(zone_table)),
        mode,
        [month],
    )


def load_trips(
    trips: DataFrame,
    zones: DataFrame,
    target: Table,
    mode: str = APPEND,
    fields: Sequence[ColumnMapping] = YELLOW_COLUMN_MAPPINGS,
    missing: str = "error",
) -> None:
    """Load all months of raw trips into ``target``. The input must have a ``source_month`` column."""
    target.save(trusted_trips(trips, zones, fields, missing), mode)


def backfill(
    source_folder: str,
    zones: DataFrame,
    target: Table,
    through: str | None = None,
    months_per_commit: int = 12,
    fields: Sequence[ColumnMapping] = YELLOW_COLUMN_MAPPINGS,
    missing: str = "error",
) -> list[str]:
    """Load the raw months not yet in the load log, optionally up to and including ``through``, and return them.

    Each write overwrites the month's partition, and a month is logged only after it is written. An interrupted run
    can therefore be restarted at any point without losing or duplicating rows.
    """
    if months_per_commit < 1:
        raise ValueError("months_per_commit must be at least 1")
    load_log = LoadLog(target)
    completed = load_log.revisions()
    available = monthly.list_months(target.spark, source_folder)
    pending = [
        month
        for month in available
        if month not in completed and (through is None or month <= through)
    ]
    for start in range(0, len(pending), months_per_commit):
        batch_months = pending[start : start + months_per_commit]
        trips = monthly.read_dataset(
            target.spark, source_folder, batch_months, fields, missing
        )
        target.replace(
            to_trusted(trips.withColumnRenamed(SOURCE_MONTH, PARTITION_MONTH), zones),
            batch_months,
        )
        load_log.record(dict.fromkeys(batch_months, ORIGINAL_REVISION))
        log.info(
            "loaded %s to %s into %s",
            batch_months[0],
            batch_months[-1],
            target.catalog_name,
        )
    return pending


def apply_reissues(reissues: DataFrame, zones: DataFrame, target: Table) -> list[str]:
    """Overwrite or add each month whose latest reissue is newer than its current revision, and return those months."""
    load_log = LoadLog(target)
    current_revisions = load_log.revisions()
    pending = {
        month: revision
        for month, revision in latest_revisions(reissues).items()
        if revision > current_revisions.get(month, ORIGINAL_REVISION)
    }
    if pending:
        target.replace(
            trusted_trips(select_revisions(reissues, pending), zones), pending
        )
        load_log.record(pending)
    return sorted(pending)
