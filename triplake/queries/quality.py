"""Data quality queries: rule reports, failure counts by source, and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake.lake import Lake
from triplake.operators.quality import FAILED_RULES, evaluate, count_failures_by
from triplake.plans.maintenance import quarantine
from triplake.plans.quality_reports import QualityChecks
from triplake.plans.trusted import apply_reissues
from triplake.queries.common import (
    CURRENT_TRIPS_SQL,
    TRUSTED_TRIPS_SQL,
    finite_sql,
    load_trusted_table,
    trusted,
    trusted_sql,
    zones,
)
from triplake.rulesets import ANOMALY_RULESET, COMPLETENESS_RULESET, HIGH_VOLUME_RULESET
from triplake.schemas import PARTITION_MONTH, YELLOW
from triplake.sources.inputs import read_input

_REPORT_COLUMNS = (
    "ruleset",
    "column_name",
    "n_checked",
    "n_failed",
    "pass_ratio",
    "passed",
)


def _anomaly_flags_sql(trusted_rows: str) -> str:
    """Build SQL that adds a failure flag for each anomaly rule to the trusted rows."""
    return f"""
    SELECT *,
           coalesce(passenger_count <= 0, false) AS bad_passenger_count,
           coalesce(total_amount <= 0, false) AS bad_total_amount,
           coalesce(vendorid NOT IN (1, 2, 6, 7), true) AS bad_vendorid,
           coalesce(rate_code_id NOT BETWEEN 1 AND 6 AND rate_code_id <> 99, true) AS bad_rate_code_id,
           coalesce(payment_type NOT BETWEEN 0 AND 6, true) AS bad_payment_type,
           bad_passenger_count OR bad_total_amount OR bad_vendorid OR bad_rate_code_id OR bad_payment_type AS bad
    FROM (SELECT * REPLACE ({finite_sql("total_amount")} AS total_amount) FROM ({trusted_rows}))
    """


FLAGGED_TRIPS_SQL = _anomaly_flags_sql(TRUSTED_TRIPS_SQL)


def _report_sql(
    ruleset: str, source_sql: str, rules: list[tuple[str, str, str, str]]
) -> str:
    """Build the quality report SQL for rules given as (rule, column, filter condition, failure condition)."""
    counts_sql = " UNION ALL ".join(
        f"""SELECT '{rule}' AS rule, '{column}' AS column_name, count(*) AS n_checked,
                   count(*) FILTER ({failure_condition}) AS n_failed FROM checked WHERE {filter_condition}"""
        for rule, column, filter_condition, failure_condition in rules
    )
    return f"""
    WITH checked AS ({source_sql})
    SELECT '{ruleset}' AS ruleset, *, (n_checked - n_failed) / nullif(n_checked, 0) AS pass_ratio,
           n_failed = 0 AS passed
    FROM ({counts_sql})
    """


def _completeness_sql(trusted_rows: str) -> str:
    rules = [
        ("is_complete", rule.column, "true", f"{rule.column} IS NULL")
        for rule in COMPLETENESS_RULESET.rules
    ]
    return _report_sql("completeness", trusted_rows, rules)


def _anomalies_sql(trusted_rows: str) -> str:
    rules = [
        *(
            ("greater_than", name, f"{name} IS NOT NULL", f"bad_{name}")
            for name in ("passenger_count", "total_amount")
        ),
        *(
            ("is_in", name, "true", f"bad_{name}")
            for name in ("vendorid", "rate_code_id", "payment_type")
        ),
    ]
    return _report_sql("anomalies", _anomaly_flags_sql(trusted_rows), rules)


def quality_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness for the twenty trusted columns that must not contain nulls."""
    return evaluate(trusted(spark, data_dir), COMPLETENESS_RULESET)


QUALITY_COMPLETENESS_SQL = _completeness_sql(TRUSTED_TRIPS_SQL)


def quality_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on trusted trips with a non-positive passenger count or total amount, or with invalid codes."""
    return evaluate(trusted(spark, data_dir), ANOMALY_RULESET)


QUALITY_ANOMALIES_SQL = _anomalies_sql(TRUSTED_TRIPS_SQL)


def trusted_quality_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored trusted table after the initial load and after applying reissues, and return both reports."""
    lake = Lake.scratch(spark)
    table = load_trusted_table(lake, data_dir)
    checks = QualityChecks(lake, YELLOW)
    checks.run()
    apply_reissues(
        read_input(spark, data_dir, "yellow_reissues"), zones(spark, data_dir), table
    )
    checks.run()
    return checks.reports().select("run_no", *_REPORT_COLUMNS)


TRUSTED_QUALITY_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT {run_no} AS run_no, {', '.join(_REPORT_COLUMNS)} FROM ({build_report_sql(source_sql)})"
    for run_no, source_sql in enumerate(
        (TRUSTED_TRIPS_SQL, trusted_sql(f"({CURRENT_TRIPS_SQL})")), 1
    )
    for build_report_sql in (_completeness_sql, _anomalies_sql)
)


def quality_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a custom rule set against the high-volume ride-hailing trips."""
    return evaluate(read_input(spark, data_dir, "fhvhv_trips"), HIGH_VOLUME_RULESET)


QUALITY_CUSTOM_RULES_SQL = _report_sql(
    "high_volume",
    "SELECT * FROM fhvhv_trips",
    [
        ("is_complete", "request_datetime", "true", "request_datetime IS NULL"),
        ("is_complete", "on_scene_datetime", "true", "on_scene_datetime IS NULL"),
        ("greater_than", "trip_miles", "isfinite(trip_miles)", "trip_miles <= 0"),
        (
            "greater_than",
            "driver_pay",
            f"{finite_sql('base_passenger_fare')} > 0",
            f"coalesce({finite_sql('driver_pay')}, 0) <= 0",
        ),
        (
            "is_in",
            "shared_match_flag",
            "true",
            "coalesce(shared_match_flag, '') NOT IN ('Y', 'N')",
        ),
        (
            "is_in",
            "shared_request_flag",
            "shared_match_flag = 'Y'",
            "shared_request_flag IS DISTINCT FROM 'Y'",
        ),
    ],
)


def quality_by_month_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomaly rule failures by source month and meter vendor."""
    return count_failures_by(
        trusted(spark, data_dir), ANOMALY_RULESET, [PARTITION_MONTH, "vendorid"]
    )


QUALITY_BY_MONTH_VENDOR_SQL = f"""
SELECT partition_dt, vendorid, count(*) AS n_trips,
       {", ".join(f"count(*) FILTER (bad_{rule.column}) AS bad_{rule.column}" for rule in ANOMALY_RULESET.rules)},
       count(*) FILTER (bad) AS n_bad, n_bad / n_trips AS bad_share
FROM ({FLAGGED_TRIPS_SQL}) GROUP BY partition_dt, vendorid
"""


def trusted_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split trusted trips into clean and quarantine tables, and return the quarantined values as they were checked."""
    layer = Lake.scratch(spark).trusted
    clean_table = layer.table(f"{YELLOW}_clean")
    quarantine_table = layer.table(f"{YELLOW}_quarantine")
    quarantine(trusted(spark, data_dir), ANOMALY_RULESET, clean_table, quarantine_table)
    checked_columns = (
        "vendorid",
        "passenger_count",
        "rate_code_id",
        "payment_type",
        "total_amount",
    )
    return ANOMALY_RULESET.as_checked(
        quarantine_table.read().select(
            PARTITION_MONTH, "pickup_datetime", *checked_columns, FAILED_RULES
        )
    )


TRUSTED_QUARANTINE_SQL = f"""
SELECT partition_dt, pickup_datetime, vendorid, passenger_count, rate_code_id, payment_type, total_amount,
       concat_ws(',', if(bad_passenger_count, 'passenger_count', NULL), if(bad_payment_type, 'payment_type', NULL),
                 if(bad_rate_code_id, 'rate_code_id', NULL), if(bad_total_amount, 'total_amount', NULL),
                 if(bad_vendorid, 'vendorid', NULL)) AS failed_rules
FROM ({FLAGGED_TRIPS_SQL}) WHERE bad
"""
