"""Deterministic stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions.values import fingerprint
from triplake.operators.joins import lookup, apply_bloom_filter
from triplake.workspace import materialize, get_parallelism, temporary_results

_ROW_ID_COLUMNS = ("high_hash", "low_hash")
_COPIES_PER_TASK = 100_000
_ROWS_PER_BAND = 100_000
# Initial oversampling margin, in standard deviations above a stratum's quota.
_FIRST_MARGIN = 6.0


def stratified_sample(
    df: DataFrame, strata: Sequence[str], one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Sample exactly ceil(n / one_in) of each stratum's n rows, with ``weight`` as the number of rows each represents.

    Each row gets a pseudorandom key by hashing its values, its index among duplicates and the seed, and the lowest
    keys are selected. The sample is therefore independent of row order and partitioning, and stable across task
    retries. Only keys below a threshold are ranked; if a stratum has too few, the threshold is raised without changing
    the result. Rows are represented by a 128-bit hash during selection, so only sampled rows are shuffled in full.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    # Use positional aliases to avoid name collisions with temporary columns.
    columns = df.columns
    aliases = [f"value_{position}" for position in range(len(df.columns))]
    strata = [aliases[columns.index(name)] for name in strata]
    df = df.toDF(*aliases).withColumns(
        {
            id_col: fingerprint(F.lit(id_col), *map(F.col, aliases))
            for id_col in _ROW_ID_COLUMNS
        }
    )
    with temporary_results(df.sparkSession) as retain:
        sampled_ids_df = materialize(
            _sample_row_ids(df.select(*strata, *_ROW_ID_COLUMNS), strata, one_in, seed)
        )
        candidates_df = materialize(
            apply_bloom_filter(
                df, sampled_ids_df, [F.col(id_col) for id_col in _ROW_ID_COLUMNS]
            ).distinct()
        )
        return retain(
            lookup(sampled_ids_df, candidates_df, _ROW_ID_COLUMNS).select(
                *aliases, "weight"
            )
        ).toDF(*columns, "weight")


def _sample_row_ids(
    df: DataFrame, strata: Sequence[str], one_in: int, seed: int
) -> DataFrame:
    """Return the row ID and ``weight`` of each sampled row."""
    quota = F.ceil(F.count("*") / one_in).alias("quota")
    sizes_df = materialize(
        df.groupBy(*strata).agg(F.count("*").alias("stratum_rows"), quota)
    )
    keyed_df = lookup(_with_random_keys(df, seed), sizes_df, strata, match_nulls=True)
    margin = _FIRST_MARGIN
    while True:
        threshold = (F.col("quota") + margin * F.sqrt("quota") + margin**2) / F.col(
            "stratum_rows"
        )
        candidates_df = materialize(keyed_df.filter(F.col("ticket") <= threshold))
        quota_met_df = (
            candidates_df.groupBy(*strata, "quota")
            .count()
            .filter(F.col("count") >= F.col("quota"))
        )
        if quota_met_df.count() == sizes_df.count():
            break
        margin = 2 * margin + 1
    return _select_lowest_keys(candidates_df, strata).select(
        *_ROW_ID_COLUMNS, (F.col("stratum_rows") / F.col("quota")).alias("weight")
    )


def _with_random_keys(df: DataFrame, seed: int) -> DataFrame:
    """Add a pseudorandom key, ``ticket``, that is uniform from 0 to 1 and independent even across duplicate rows."""
    columns = [F.col(name) for name in df.columns]
    distinct_df = df.groupBy(*columns).agg(F.count("*").alias("copies"))
    is_skewed = F.col("copies") > _COPIES_PER_TASK
    block_starts = F.explode(
        F.sequence(F.lit(0), F.col("copies") - 1, F.lit(_COPIES_PER_TASK))
    )
    n_tasks = get_parallelism(df.sparkSession)
    skewed_df = (
        distinct_df.filter(is_skewed)
        .withColumn("first_copy", block_starts)
        .repartition(n_tasks, *columns, "first_copy")
    )
    blocks_df = (
        distinct_df.filter(~is_skewed)
        .withColumn("first_copy", F.lit(0).cast("bigint"))
        .unionByName(skewed_df)
    )
    last_copy = F.least(F.col("first_copy") + _COPIES_PER_TASK, F.col("copies")) - 1
    indexed_df = blocks_df.withColumn(
        "copy", F.explode(F.sequence("first_copy", last_copy))
    )
    random_key = fingerprint(F.lit(seed), F.col("copy"), *columns) / 2.0**64 + 0.5
    return indexed_df.select(*columns, random_key.alias("ticket"))


def _select_lowest_keys(keyed_df: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Select the ``quota`` rows with the lowest random keys per stratum, ranking within buckets of bounded size."""
    bucket = F.floor(F.col("ticket") * F.col("stratum_rows") / _ROWS_PER_BAND)
    bucketed_df = keyed_df.withColumns({"stratum": F.struct(*strata), "band": bucket})
    offset = F.sum("count").over(Window.partitionBy("stratum").orderBy("band")) - F.col(
        "count"
    )
    offsets_df = (
        bucketed_df.groupBy("stratum", "band")
        .count()
        .select("stratum", "band", offset.alias("before"))
    )
    rank = F.col("before") + F.row_number().over(
        Window.partitionBy("stratum", "band").orderBy("ticket")
    )
    return (
        bucketed_df.join(offsets_df, ["stratum", "band"])
        .withColumn("drawn", rank <= F.col("quota"))
        .filter("drawn")
    )
