"""Document deduplication by id, and helpers shared by all corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.operators.joins import is_broadcastable, lookup
from triplake.workspace import materialize

# Executors running these jobs also hold batches of full texts, which leaves little memory for broadcasts.
BROADCAST_THRESHOLD_BYTES = 16 * 1024 * 1024


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join on ``keys``, broadcasting ``lookup_df`` if within ``BROADCAST_THRESHOLD_BYTES``, else salting hot keys."""
    return lookup(
        df,
        lookup_df,
        keys,
        how,
        small=is_broadcastable(lookup_df, BROADCAST_THRESHOLD_BYTES),
    )


def materialize_and_free_shuffle(
    df: DataFrame, tmp_dir: str | None = None
) -> DataFrame:
    """Materialize the result of a large shuffle and free its shuffle files before the next step.

    Spark deletes shuffle files only after their plan is garbage collected, which it triggers every 30 minutes by default.
    """
    materialized = materialize(df, tmp_dir)
    df.sparkSession._jvm.System.gc()
    return materialized


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null id are dropped. For duplicate ids, the row with the lexicographically greatest text is kept. Only
    the ids are shuffled to detect duplicates.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = (
        docs.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct("row.text", F.to_json("row"))).alias("row")
    deduplicated = (
        broadcast_or_salted_join(rows, duplicate_ids, "doc_id", how="semi")
        .groupBy("doc_id")
        .agg(max_row)
    )
    return (
        broadcast_or_salted_join(rows, duplicate_ids, "doc_id", how="anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def document_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` after applying ``deduplicate_documents``. Neither column contains nulls."""
    texts = deduplicate_documents(docs.select(F.col("doc_id").cast("bigint"), "text"))
    return texts.select("doc_id", text_or_empty("text").alias("text"))


def assign_fold(doc_id: Column | str, n_folds: int) -> Column:
    """Assign an id to a fold using the CRC-32 of its decimal string, modulo ``n_folds``."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(doc_id.cast("string").cast("binary")) % n_folds
