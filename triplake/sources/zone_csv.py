"""Zone lookup CSV files, parsed in the JVM against the declared zone schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.text import from_utf8
from triplake.schemas import ZONE_TYPES

# A record ends at the next unquoted line break. A quote opens a quoted field only at the start of the field.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD_PATTERN = rf"\G(?:\r?\n)*+(?!\r?\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
_ZONE_FIELDS_PATTERN = "^" + ",".join(f"({_FIELD_PATTERN})" for _ in ZONE_TYPES) + r"\z"
_QUOTED_FIELD_PATTERN = r'(?s)^(?:"((?:[^"]++|"")*+)"?+)?+(.*)'
_BOM_PATTERN = r"^\x{FEFF}"


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed CSV file, or a directory of them, into ``url`` and binary ``content`` columns."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(F.col("path").alias("url"), "content")
    )


def parse_zone_records(files_df: DataFrame) -> DataFrame:
    """Parse each non-header record into a row with ``url``, the four zone columns, the raw text and a ``valid`` flag.

    A valid record has exactly four fields, the first of which is an integer. Empty fields become null and other text
    is preserved. Empty lines are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    text = F.regexp_replace(from_utf8("content"), _BOM_PATTERN, "")
    is_integer = F.col("locationid").rlike(r"^[+-]?[0-9]+\z")
    return (
        files_df.select(
            "url",
            F.posexplode(F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 1)).alias(
                "pos", "record"
            ),
        )
        .filter(F.col("pos") > 0)
        .withColumns(
            {
                name: F.regexp_extract("record", _ZONE_FIELDS_PATTERN, group)
                for group, name in enumerate(ZONE_TYPES, 1)
            }
        )
        .withColumns({name: _unquote_field(F.col(name)) for name in ZONE_TYPES})
        .withColumn(
            "locationid",
            F.when(is_integer, F.col("locationid").try_cast(ZONE_TYPES["locationid"])),
        )
        .withColumn("valid", F.col("locationid").isNotNull())
    )


def _unquote_field(field: Column) -> Column:
    """Unquote and unescape a CSV field, keeping any text after the closing quote. Empty values become null."""
    quoted, remainder = (
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, group) for group in (1, 2)
    )
    return F.nullif(
        F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), remainder), F.lit("")
    )
