"""Run data quality rule sets against a stored table and persist the report of each run."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.lake import Lake
from triplake.operators.marts import select_month
from triplake.operators.quality import RuleSet, evaluate
from triplake.rulesets import ANOMALY_RULESET, COMPLETENESS_RULESET
from triplake.schemas import ALL_MONTHS
from triplake.sources.tables import Table

REPORT_TABLE = "quality_reports"


@dataclass(frozen=True)
class QualityChecks:
    """Rule sets bound to a catalog table, given as ``database.table`` or as just ``table`` for the trusted layer."""

    lake: Lake
    table: str
    rulesets: Sequence[RuleSet] = (COMPLETENESS_RULESET, ANOMALY_RULESET)

    def run(self, month: str = ALL_MONTHS) -> DataFrame:
        """Evaluate the rules on the table's current data, append the report to the history and return it.

        Failed rules do not drop rows or block the pipeline. Run numbers start at 1 for each table.
        """
        df = select_month(
            self._reports.spark.table(self.lake.resolve(self.table)), month
        )
        last_run_no = (
            self.reports().agg(F.max("run_no")).first()[0]
            if self._reports.exists()
            else None
        )
        run_no = (last_run_no or 0) + 1
        report = reduce(
            DataFrame.union, (evaluate(df, ruleset) for ruleset in self.rulesets)
        )
        metadata = {
            "checked_month": F.lit(month),
            "checked_at": F.now(),
            "table_name": F.lit(self._full_name),
        }
        self._reports.append(
            report.select(F.lit(run_no).alias("run_no"), "*")
            .withColumns(metadata)
            .coalesce(1)
        )
        return self.reports().filter(F.col("run_no") == run_no)

    def reports(self) -> DataFrame:
        """Read the reports of all runs on this table from ``REPORT_TABLE`` in the trusted layer."""
        return self._reports.read([self._full_name])

    @property
    def _reports(self) -> Table:
        return self.lake.trusted.table(REPORT_TABLE, partition_by="table_name")

    @property
    def _full_name(self) -> str:
        return (
            self.table
            if "." in self.table
            else f"{self.lake.trusted.database}.{self.table}"
        )
