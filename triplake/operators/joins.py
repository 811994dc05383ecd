"""Large-to-small table joins: broadcast when the measured size allows, otherwise salt skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from triplake.functions.values import fingerprint, quoted
from triplake.workspace import get_parallelism

BROADCAST_LIMIT_SETTING = "spark.triplake.broadcastMaxBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_ROW_OVERHEAD = 24
_FIELD_BYTES = 8
_SALT = "join_salt"
_SALTS_PER_TASK = 4
_BUCKETS_PER_SALT = 16
_STREAM_SALT_COUNT = 8
_BLOOM_WORD_BYTES = 64


def is_broadcastable(df: DataFrame, max_bytes: float = math.inf) -> bool:
    """Return whether the measured, uncompressed size is within both ``BROADCAST_LIMIT_SETTING`` and ``max_bytes``.

    Measuring executes the query plan once, so pass a stored table or a DataFrame that is cheap to compute.
    """
    limit = min(max_bytes, _broadcast_limit(df))
    fixed_size = f"{_ROW_OVERHEAD + _FIELD_BYTES * len(df.columns)}L"
    variable_sizes = [
        size
        for field in df.schema
        for size in _variable_size_sql(quoted(field.name), field.dataType)
    ]
    return (
        df.selectExpr(f"sum({' + '.join([fixed_size, *variable_sizes])})").collect()[0][
            0
        ]
        or 0
    ) <= limit


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the DataFrame is small, otherwise a sort-merge join, where Spark handles any skew.

    Without a hint, a large table that compresses well would pass Spark's auto-broadcast check, which uses file size.
    """
    return F.broadcast(df) if is_broadcastable(df) else df.hint("merge")


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
    small: bool | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that tolerates skewed join keys in ``df``.

    A small ``lookup_df`` is broadcast, so ``df`` isn't shuffled. Otherwise, skewed keys are salted. To join the same
    lookup table several times, call ``is_broadcastable`` once and pass the result as ``small``.
    """
    keys, temp_columns = list(keys), []
    if is_broadcastable(lookup_df) if small is None else small:
        lookup_df = F.broadcast(lookup_df)
    else:
        salt_col = _unused_name(_SALT, [*df.columns, *lookup_df.columns])
        df, lookup_df = _salt_skewed_keys(df, lookup_df, keys, salt_col)
        lookup_df, keys, temp_columns = (
            lookup_df.hint("merge"),
            [*keys, salt_col],
            [salt_col],
        )
    if not match_nulls:
        return df.join(lookup_df, keys, how).drop(*temp_columns)
    aliases = {key: f"side_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *temp_columns, *aliases.values()
    )


def apply_bloom_filter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[Column]
) -> DataFrame:
    """Keep rows whose keys appear in ``build_df``, plus false positives, without shuffling ``df``. Null keys match.

    The keys of ``build_df`` populate a blocked Bloom filter, a table of 64-bit words capped at the broadcast limit.
    Any number of keys is safe, but the false positive rate climbs beyond about ten million.
    """
    n_words = _broadcast_limit(df) // _BLOOM_WORD_BYTES
    if not n_words:
        return df
    hash_col, word_col, bits_col = (
        _unused_name(f"sieve_{suffix}", df.columns)
        for suffix in ("hash", "word", "bits")
    )
    word_index = F.pmod(hash_col, F.lit(n_words))
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))"
            for shift in (40, 48, 56)
        )
    )
    bloom_df = (
        build_df.select(fingerprint(*keys).alias(hash_col))
        .groupBy(word_index)
        .agg(F.bit_or(mask))
        .toDF(word_col, bits_col)
    )
    may_match = (word_index == F.col(word_col)) & (
        mask.bitwiseAND(F.col(bits_col)) == mask
    )
    return (
        df.withColumn(hash_col, fingerprint(*keys))
        .join(F.broadcast(bloom_df), may_match, "left_semi")
        .drop(hash_col)
    )


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def _unused_name(name: str, columns: Sequence[str]) -> str:
    while name in map(str.lower, columns):
        name += "_"
    return name


def _salt_skewed_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the keys in skewed hash buckets, and replicate only those buckets' lookup rows once per salt value.

    Skew is detected by row count because adaptive query execution uses compressed size and so misses heavily duplicated
    rows. The salt derives from the input partition ID, so it is stable across task retries. A stream can't be counted
    in advance, so all its keys get a small, fixed number of salts.
    """
    salt_count = (
        F.lit(_STREAM_SALT_COUNT) if df.isStreaming else _compute_salt_counts(df, keys)
    )
    if salt_count is None:
        return df.withColumn(salt_col, F.lit(0)), lookup_df.withColumn(
            salt_col, F.lit(0)
        )
    return (
        df.withColumn(salt_col, F.pmod(F.spark_partition_id(), salt_count)),
        lookup_df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), salt_count - 1))),
    )


def _compute_salt_counts(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for the number of salts a key's hash bucket needs, or None if no bucket is skewed."""
    n_tasks = _SALTS_PER_TASK * get_parallelism(df.sparkSession)
    typed_keys = (F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    bucket = F.pmod(F.xxhash64(*typed_keys), _BUCKETS_PER_SALT * n_tasks)
    sizes = dict(df.groupBy(bucket).count().collect())
    target_size = sum(sizes.values()) / n_tasks
    salt_counts = {
        bucket_id: math.ceil(size / target_size)
        for bucket_id, size in sizes.items()
        if size > target_size
    }
    if not salt_counts:
        return None
    salt_count_map = F.map_from_arrays(
        F.lit(list(salt_counts)).cast("array<bigint>"),
        F.lit(list(salt_counts.values())),
    )
    return F.coalesce(F.try_element_at(salt_count_map, bucket), F.lit(1))


def _variable_size_sql(expr: str, data_type: DataType) -> list[str]:
    """Return SQL expressions for the bytes a value occupies beyond its fixed-width slot in a row."""
    if isinstance(data_type, (StringType, BinaryType)):
        return [f"coalesce(octet_length({expr}), 0)"]
    if isinstance(data_type, StructType):
        field_sizes = (
            _variable_size_sql(f"{expr}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
        return [str(_FIELD_BYTES * len(data_type)), *chain.from_iterable(field_sizes)]
    if isinstance(data_type, (ArrayType, MapType)):
        return [
            f"coalesce(octet_length(to_json({expr})) + {_FIELD_BYTES} * size({expr}), 0)"
        ]
    return []
