"""Publish the marts to the analytics layer."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.lake import Layer
from triplake.operators.changes import multiset_diff, latest_revisions, select_revisions
from triplake.operators.conform import trusted_trips
from triplake.operators.marts import MARTS, build_marts, select_month
from triplake.schemas import ALL_MONTHS, PARTITION_MONTH
from triplake.sources.tables import APPEND, REPLACE, Table, validate_load_mode
from triplake.workspace import run_concurrently, temporary_results


def deliver(
    source: Table,
    target: Layer,
    month: str = ALL_MONTHS,
    marts: str | Iterable[str] = MARTS,
    mode: str = APPEND,
) -> None:
    """Build the selected marts from one or all months of the trusted table, writing each to a table of the same name.

    Only the requested partitions are read, and other marts and months are unaffected. Reruns are idempotent in
    ``replace`` mode.
    """
    months = None if month == ALL_MONTHS else [month]
    publish_marts(select_month(source.read(), month), target, marts, mode, months)


def publish_marts(
    trusted: DataFrame,
    target: Layer,
    marts: str | Iterable[str] = MARTS,
    mode: str = APPEND,
    months: Sequence[str] | None = None,
) -> None:
    """Build and write the marts. ``trusted`` must contain every row for ``months``, or for all months if None.

    In ``replace`` mode, any of those months that no longer produces rows has its existing rows deleted.
    """
    validate_load_mode(mode)

    def publish(name: str) -> None:
        table = target.table(name)
        table.save(
            mart_dfs[name], mode, table.partitions() if months is None else months
        )

    with temporary_results(target.spark):
        mart_dfs = build_marts(trusted, marts)
        run_concurrently(target.spark, publish, mart_dfs)


def refresh_reissued(reissues: DataFrame, zones: DataFrame, target: Layer) -> list[str]:
    """Recompute only the reissued months in all three marts, and return those months.

    A reissue is a full snapshot of a month, so overwriting its partitions updates, inserts and deletes in one step.
    """
    revisions = latest_revisions(reissues)
    if revisions:
        trusted = trusted_trips(select_revisions(reissues, revisions), zones)
        publish_marts(trusted, target, mode=REPLACE, months=sorted(revisions))
    return sorted(revisions)


def find_stale_months(trusted: DataFrame, target: Layer) -> DataFrame:
    """Find months where a stored mart differs from a rebuild on the current trusted data and needs republishing.

    This happens when a month is reissued, published twice in ``append`` mode, or never published. Per ``mart`` and
    month, ``n_missing`` counts expected rows that aren't stored and ``n_surplus`` counts unexpected stored rows.
    """

    def count_differences(name: str, expected_df: DataFrame) -> DataFrame:
        table = target.table(name)
        balance = F.col("balance")
        stored_df = table.read() if table.exists() else expected_df.filter(F.lit(False))
        return (
            multiset_diff(stored_df, expected_df)
            .groupBy(F.lit(name).alias("mart"), PARTITION_MONTH)
            .agg(
                F.sum(F.greatest(-balance, F.lit(0))).alias("n_missing"),
                F.sum(F.greatest(balance, F.lit(0))).alias("n_surplus"),
            )
        )

    return reduce(
        DataFrame.union, starmap(count_differences, build_marts(trusted).items())
    )
