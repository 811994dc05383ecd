"""Transformations that conform raw trips to the trusted schema."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triplake.functions.clock import validate_month
from triplake.functions.values import column, safe_cast, quoted
from triplake.operators.zones import join_zones
from triplake.schemas import (
    PARTITION_MONTH,
    SOURCE_MONTH,
    TRUSTED_COLUMNS,
    YELLOW_COLUMN_MAPPINGS,
    ColumnMapping,
)

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
_TIME_TYPES = {"date", "timestamp", "timestamp_ntz"}


class MissingColumnError(ValueError):
    """Raised when a raw file is missing a required column."""


def validate_missing_policy(missing: str) -> str:
    """Validate and return the missing-column policy."""
    if missing not in ("error", "null"):
        raise ValueError(f"missing is 'error' or 'null', got {missing!r}")
    return missing


def conform(
    df: DataFrame,
    mappings: Sequence[ColumnMapping],
    missing: str = "error",
    keep: Iterable[Column | str] = (),
) -> DataFrame:
    """Select the ``keep`` columns, followed by the columns cast and renamed per ``mappings``. No rows are dropped.

    Source names match case-insensitively, and values that fail to cast become null. A missing column raises an error,
    or is filled with nulls if ``missing='null'``.
    """
    source_columns: dict[str, tuple[str, str]] = {}
    for name, dtype in df.dtypes:
        source_columns.setdefault(name.lower(), (name, dtype))
    missing_columns = [
        mapping.source
        for mapping in mappings
        if mapping.source.lower() not in source_columns
    ]
    if validate_missing_policy(missing) == "error" and missing_columns:
        raise MissingColumnError(f"missing columns: {', '.join(missing_columns)}")

    def conform_column(mapping: ColumnMapping) -> Column | str:
        if mapping.source in missing_columns:
            return F.lit(None).cast(mapping.type).alias(mapping.name)
        name, dtype = source_columns[mapping.source.lower()]
        if (name, dtype) == (mapping.name, mapping.type):
            return quoted(name)
        return safe_cast(column(name), dtype, mapping.type).alias(mapping.name)

    return df.select(*keep, *map(conform_column, mappings))


def merge_schemas(schemas: Iterable[StructType]) -> list[ColumnMapping]:
    """Return mappings for all columns in the schemas, lowercasing names and widening conflicting types."""
    types: dict[str, set[str]] = defaultdict(set)
    for schema in schemas:
        for field in schema:
            types[field.name.lower()].add(field.dataType.simpleString())
    return [
        ColumnMapping(name, _widest_type(dtypes - {"void"}), name)
        for name, dtypes in types.items()
    ]


def add_partition_month(df: DataFrame, month: str) -> DataFrame:
    """Set the partition column to the delivery month, regardless of pickup date."""
    return df.withColumn(PARTITION_MONTH, F.lit(validate_month(month)))


def to_trusted(conformed: DataFrame, zones: DataFrame) -> DataFrame:
    """Join zones to conformed trips and select the 24 trusted columns. The input must have ``partition_dt``."""
    return join_zones(conformed, zones).select(*TRUSTED_COLUMNS)


def trusted_trips(
    trips: DataFrame,
    zones: DataFrame,
    mappings: Sequence[ColumnMapping] = YELLOW_COLUMN_MAPPINGS,
    missing: str = "error",
) -> DataFrame:
    """Convert batch or streaming raw trips to the trusted schema, using ``source_month`` as the partition month.

    No cleaning is applied: duplicates, refunds and invalid codes are kept for the data quality rules to report.
    """
    return to_trusted(
        conform(
            trips, mappings, missing, keep=[F.col(SOURCE_MONTH).alias(PARTITION_MONTH)]
        ),
        zones,
    )


def _widest_type(dtypes: set[str]) -> str:
    if len(dtypes) <= 1:
        return next(iter(dtypes), "string")
    if dtypes <= _INTEGER_TYPES:
        return "bigint"
    if dtypes <= _INTEGER_TYPES | {"float", "double"}:
        return "double"
    return "timestamp_ntz" if dtypes <= _TIME_TYPES else "string"
