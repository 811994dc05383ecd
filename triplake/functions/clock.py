"""Time-zone-independent arithmetic on ``timestamp_ntz`` values and ``YYYY-MM`` months.

Spark's ``date_format``, ``date_trunc`` and ``timestampdiff`` convert these values through the session time zone, which
shifts timestamps that fall in a daylight saving gap. These functions don't depend on the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def validate_month(month: str) -> str:
    """Return ``month`` unchanged, or raise ``ValueError`` if it is not in ``YYYY-MM`` format."""
    if not is_month(month):
        raise ValueError(f"a month is written YYYY-MM, got {month!r}")
    return month


def is_month(value: object) -> bool:
    """Return whether the value is a string in ``YYYY-MM`` format."""
    return (
        isinstance(value, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}", value) is not None
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the seconds between two timestamp columns, including fractional seconds."""
    return (F.col(end_col) - F.col(start_col)).cast("decimal(20,6)").cast("double")


def epoch_micros(ts: Column) -> Column:
    """Return the wall-clock microseconds since 1970-01-01 00:00:00."""
    minute_start = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast(
        "bigint"
    ) * MICROS_PER_SECOND
    micros = F.rint(
        F.extract(F.lit("SECOND"), ts).cast("double") * MICROS_PER_SECOND
    ).cast("bigint")
    return (
        F.unix_date(ts.cast("date")).cast("bigint") * (86_400 * MICROS_PER_SECOND)
        + minute_start
        + micros
    )


def to_utc_ntz(ts: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(ts)


def slot_start(ts: Column | str, duration: str) -> Column:
    """Truncate a timestamp to a tumbling window such as ``'1 hour'``. Spark drops rows with a null timestamp."""
    return F.window(ts, duration)["start"]


def hour_label(hour: Column | str) -> Column:
    """Format an hour of the day as a label such as ``07:00:00``."""
    return F.format_string("%02d:00:00", hour)


def day_of_week(ts: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(ts) + 1


def is_weekend(ts: Column | str) -> Column:
    """Return whether the timestamp falls on a Saturday or Sunday."""
    return F.weekday(ts) >= 5


def month_index(month: Column | str) -> Column:
    """Convert a ``YYYY-MM`` month to an integer index, so that consecutive months differ by 1."""
    return (
        F.substring(month, 1, 4).try_cast("int") * 12
        + F.substring(month, 6, 2).try_cast("int")
        - 1
    )


def month_index_from_time(ts: Column | str) -> Column:
    """Return the ``month_index`` of a timestamp or date."""
    return F.year(ts) * 12 + F.month(ts) - 1


def month_label(index: Column) -> Column:
    """Format a ``month_index`` as ``YYYY-MM``, preserving nulls."""
    year = F.floor(index / 12)
    month = F.pmod(index, 12) + 1
    return F.concat(
        F.lpad(year.cast("string"), 4, "0"),
        F.lit("-"),
        F.lpad(month.cast("string"), 2, "0"),
    )
