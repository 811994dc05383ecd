"""Define data quality rules, evaluate a rule set in a single scan, and flag failing rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions.values import column, finite_or_null

FAILED_RULES = "failed_rules"


@dataclass(frozen=True)
class Rule:
    """A predicate on one column, checked for rows that match the SQL condition ``where``.

    Rows for which ``where`` evaluates to null are skipped. A null value in a checked row fails the rule.
    """

    name: str
    column: str
    holds: Callable[[Column], Column]
    where: str | None = None

    def in_scope(self) -> Column:
        return (
            F.lit(True) if self.where is None else F.expr(self.where).eqNullSafe(True)
        )

    def is_broken(self) -> Column:
        return self.in_scope() & ~self.holds(column(self.column)).eqNullSafe(True)


@dataclass(frozen=True)
class RuleSet:
    """Named rules for one table. With ``finite_only``, rules and their filters treat NaN and infinities as null."""

    name: str
    rules: Sequence[Rule]
    finite_only: bool = True

    def __post_init__(self) -> None:
        if not self.rules:
            raise ValueError(f"the rule set {self.name!r} has no rules")

    def as_checked(self, df: DataFrame) -> DataFrame:
        """Prepare rows for validation by replacing non-finite values with null if ``finite_only`` is set."""
        float_columns = [
            name for name, dtype in df.dtypes if dtype in ("float", "double")
        ]
        if not (self.finite_only and float_columns):
            return df
        return df.withColumns(
            {name: finite_or_null(column(name)) for name in float_columns}
        )

    def is_broken(self) -> Column:
        """Return whether a row prepared by ``as_checked`` fails any rule."""
        return reduce(or_, (rule.is_broken() for rule in self.rules))


def is_complete(column_name: str, where: str | None = None) -> Rule:
    """Require the column to be non-null."""
    return Rule("is_complete", column_name, lambda value: value.isNotNull(), where)


def greater_than(column_name: str, threshold: float, where: str | None = None) -> Rule:
    """Require the column to be greater than ``threshold``."""
    return Rule("greater_than", column_name, lambda value: value > threshold, where)


def is_in(column_name: str, values: Iterable[object], where: str | None = None) -> Rule:
    """Require the column to equal one of ``values``."""
    allowed = list(values)
    return Rule("is_in", column_name, lambda value: value.isin(allowed), where)


def evaluate(df: DataFrame, ruleset: RuleSet) -> DataFrame:
    """Return one row per rule with its checked and failed counts and pass status. No input rows are removed."""
    counts = (
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(rule.column).alias("column_name"),
            F.count_if(rule.in_scope()).alias("n_checked"),
            F.count_if(rule.is_broken()).alias("n_failed"),
        )
        for rule in ruleset.rules
    )
    n_checked = F.col("n_checked")
    n_failed = F.col("n_failed")
    return (
        ruleset.as_checked(df)
        .agg(F.array(*counts).alias("rules"))
        .select(F.lit(ruleset.name).alias("ruleset"), F.inline("rules"))
        .withColumns(
            {
                "pass_ratio": F.try_divide(n_checked - n_failed, n_checked),
                "passed": n_failed == 0,
            }
        )
    )


def mark_failures(df: DataFrame, ruleset: RuleSet) -> DataFrame:
    """Add ``failed_rules``: the sorted, comma-separated failing columns, or ``''``. Input values are unchanged."""
    failed_columns = (
        F.when(failed, name)
        for name, failed in sorted(_failure_conditions_by_column(ruleset).items())
    )
    checked_df = ruleset.as_checked(df.withColumn("unchecked_row", F.struct("*")))
    return checked_df.select(
        "unchecked_row.*", F.concat_ws(",", *failed_columns).alias(FAILED_RULES)
    )


def count_failures_by(
    df: DataFrame, ruleset: RuleSet, group_by: Sequence[Column | str]
) -> DataFrame:
    """Count each group's rows (``n_trips``), failures per checked column (``bad_<column>``) and rows failing any rule."""
    failure_counts = (
        F.count_if(failed).alias(f"bad_{name}")
        for name, failed in _failure_conditions_by_column(ruleset).items()
    )
    return (
        ruleset.as_checked(df)
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("n_trips"),
            *failure_counts,
            F.count_if(ruleset.is_broken()).alias("n_bad"),
        )
        .withColumn("bad_share", F.col("n_bad") / F.col("n_trips"))
    )


def _failure_conditions_by_column(ruleset: RuleSet) -> dict[str, Column]:
    columns = dict.fromkeys(rule.column for rule in ruleset.rules)
    return {
        name: reduce(
            or_, (rule.is_broken() for rule in ruleset.rules if rule.column == name)
        )
        for name in columns
    }
