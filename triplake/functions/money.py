"""Exact monetary sums that are independent of row order.

Summing doubles is nondeterministic in the last digits, and casting every amount to a decimal is about nine times
slower. Instead, each amount is split into integer components that sum exactly with primitive arithmetic: millionths,
units, and two high-order components that are nonzero only for extreme amounts. Only group totals are cast to decimal.

An exact sum is a struct of that ``decimal`` and an ``excess``, a double that holds the highest component from about
1e27 upward. Sums therefore never overflow to null, and are exact while the running total stays below 8e31. NaN and
infinities are treated as null.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from triplake.functions.values import as_column, finite_or_null, quoted

# As a double, 1.005 is slightly below its decimal value. The epsilon makes such half cents round away from zero, and
# only affects amounts that match a half cent in all 15 significant digits of a double.
_CENTS_SCALE_WITH_EPSILON = 100 + 2 * math.ulp(100.0)
# Place values of the two high-order components. Dividing a double by a power of two is exact.
_LARGE_AMOUNT_THRESHOLD = 2**24
_MAX_EXACT_INTEGER = 2**53


def exact_sum(col_name: str, times: str | None = None) -> Column:
    """Aggregate amounts, taken to six decimal places, into an exact sum, optionally weighted by column ``times``.

    The expression is built as a SQL string because building it through the Column API takes longer than a small job.
    """
    amount = f"if(abs({quoted(col_name)}) < double('inf'), {quoted(col_name)}, NULL)"
    units = f"rint({amount})"
    mid = f"rint({amount} * {1 / _LARGE_AMOUNT_THRESHOLD}D)"
    high = f"rint({amount} * {1 / _MAX_EXACT_INTEGER}D)"
    components = (
        f"bigint(rint(({amount} - {units}) * 1e6))",
        f"bigint({units} - {mid} * {_LARGE_AMOUNT_THRESHOLD}D)",
        f"({mid} - {high} * {_MAX_EXACT_INTEGER // _LARGE_AMOUNT_THRESHOLD}D)",
        high,
    )
    factor = "" if times is None else f" * {quoted(times)}"
    millionths, units, mid, high = (
        f"sum({component}{factor})" for component in components
    )
    high_decimal = f"try_cast({high} AS decimal(11, 0))"
    integer_part = f"coalesce({high_decimal}, 0BD) * {_MAX_EXACT_INTEGER}BD + cast({mid} AS decimal(20, 0)) * {_LARGE_AMOUNT_THRESHOLD}BD + {units}"
    excess = f"if({high_decimal} IS NULL, {high}, 0D)"
    return F.expr(
        f"named_struct('decimal', {integer_part} + {millionths} * 0.000001BD, 'excess', {excess})"
    )


def merge_exact_sums(sum_col: Column | str, window: WindowSpec | None = None) -> Column:
    """Aggregate partial exact sums into one, within a group or over a window."""
    sums = (F.sum(as_column(sum_col)[part]) for part in ("decimal", "excess"))
    return _exact_sum_struct(
        *(part if window is None else part.over(window) for part in sums)
    )


def round_exact_sum(sum_col: Column) -> Column:
    """Round an exact sum to cents (half away from zero), keeping its struct representation."""
    return _exact_sum_struct(F.round(sum_col["decimal"], 2), sum_col["excess"])


def to_rounded_double(sum_col: Column) -> Column:
    """Round an exact sum to cents (half away from zero) and convert it to a double."""
    return (
        F.round(sum_col["decimal"], 2).cast("double")
        + sum_col["excess"] * _MAX_EXACT_INTEGER
    )


def total(col_name: str, times: str | None = None) -> Column:
    """Aggregate amounts into a sum rounded to cents, or null if there are none."""
    return to_rounded_double(exact_sum(col_name, times))


def mean(sum_col: Column, count: Column) -> Column:
    """Divide an exact sum by a count and round to cents.

    The quotient is first truncated to three decimal places, since double rounding could push it across a half cent.
    """
    count = F.nullif(count, F.lit(0))
    truncated_sum = sum_col["decimal"] - sum_col["decimal"] % (
        count * F.expr("0.001BD")
    )
    return (
        F.round(truncated_sum / count, 2).cast("double")
        + sum_col["excess"] / count * _MAX_EXACT_INTEGER
    )


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to whole cents as a double, rounding half away from zero.

    Spark's ``round`` converts each double to a string to get its decimal digits, which is too slow for every trip.
    """
    return F.rint(finite_or_null(amount) * _CENTS_SCALE_WITH_EPSILON)


def _exact_sum_struct(decimal: Column, excess: Column) -> Column:
    return F.named_struct(F.lit("decimal"), decimal, F.lit("excess"), excess)
