"""Lenient casts and comparisons that behave the same with ANSI mode on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from triplake.functions import clock

# Spark's built-in casts also accept '12f' as a number and '2024' as a timestamp, which are malformed in trip data.
_CAST_PATTERNS = {
    "double": r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*\z",
    "timestamp_ntz": r"^\s*\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?\s*\z",
}


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return F.col(quoted(name))


def as_column(value: Column | str) -> Column:
    """Coerce a column or column name to a ``Column``."""
    return F.col(value) if isinstance(value, str) else value


def all_not_null(*names: str) -> Column:
    """Return whether all the given columns are non-null."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return F.when(F.abs(value) < float("inf"), value)


def is_positive(value: Column | str) -> Column:
    """Return whether the value is finite and positive, as a range predicate that can be pushed down to Parquet."""
    value = as_column(value)
    return (value > 0) & (value < float("inf"))


def fingerprint(*values: Column) -> Column:
    """Compute a 64-bit hash of the values. Null flags are included because ``xxhash64`` skips nulls."""
    return F.xxhash64(*values, *(value.isNull() for value in values))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without converting to double."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def safe_cast(value: Column, source_type: str, target_type: str) -> Column:
    """Cast between types, returning null for invalid input instead of failing or producing a spurious value.

    Fractions are truncated toward zero. ``timestamp`` to ``timestamp_ntz`` uses UTC, not the session time zone.
    """
    if source_type == target_type:
        return value
    if (source_type, target_type) == ("timestamp", "timestamp_ntz"):
        return clock.to_utc_ntz(value)
    if source_type == "string" and target_type in _CAST_PATTERNS:
        return F.when(
            value.rlike(_CAST_PATTERNS[target_type]), value.try_cast(target_type)
        )
    if "string" in (source_type, target_type) or _type_family(
        source_type
    ) == _type_family(target_type):
        return value.try_cast(target_type)
    return F.lit(None).cast(target_type)


def _type_family(type_name: str) -> str:
    if type_name in ("date", "timestamp", "timestamp_ntz"):
        return "time"
    numeric_types = (
        "boolean",
        "tinyint",
        "smallint",
        "int",
        "bigint",
        "float",
        "double",
        "decimal",
    )
    return "number" if type_name.partition("(")[0] in numeric_types else type_name
