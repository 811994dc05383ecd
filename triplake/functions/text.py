"""Column expressions for URLs and storage keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace: ``str.isspace`` minus four control characters. Source URLs are padded with many kinds of it.
WHITE_SPACE = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and char not in "\x1c\x1d\x1e\x1f"
)


def from_utf8(col_name: str) -> Column:
    """Decode a binary column as UTF-8, replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.col(col_name).cast("string"))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def file_name(url: Column | str) -> Column:
    """Return the substring after the last slash, or the whole string if there is no slash."""
    return F.substring_index(url, "/", -1)


def period_name(url: Column | str) -> Column:
    """The text after the last underscore: ``2024-01.parquet`` for a monthly file."""
    return F.substring_index(url, "_", -1)


def join_path(*segments: Column) -> Column:
    """Join path segments with slashes."""
    return F.concat_ws("/", *segments)


def is_safe_path(path: Column) -> Column:
    """Return whether a path is safe from directory traversal: no leading slash and no ``..`` segment."""
    return ~path.rlike(r"^/|(^|/)\.\.(/|\z)")
