"""Queries that run the corpus operators with production settings on a directory of input tables.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.batches import map_batches
from triplake.llm.decontamination import PositionalIndex, contamination
from triplake.llm.documents import assign_fold
from triplake.llm.exact_dedup import find_exact_duplicates
from triplake.llm.html_text import extract_visible_text
from triplake.llm.jaccard import similarity_classes
from triplake.llm.language import train_language_model
from triplake.llm.passages import remove_repeated_passages
from triplake.llm.pieces import PieceTokenizer
from triplake.llm.quality import ByteConvNet, train_quality_model
from triplake.llm.segments import tokenizer_path
from triplake.llm.token_files import read_token_files, write_token_files
from triplake.llm.toxicity import train_toxicity_model
from triplake.sources.inputs import read_input
from triplake.workspace import new_work_path, scratch_folder

BYTE_LEVEL_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2

_LOWER_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_SPACED_WORD = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _word_ngrams_sql(n: int) -> str:
    """Build SQL for the list of n-grams of ``words``. Fewer than ``n`` words give one n-gram; no words give none."""
    starts_sql = f"range(1, greatest(len(words) - {n - 1}, least(len(words), 1)) + 1)"
    return f"[array_to_string(words[i:i + {n - 1}], ' ') FOR i IN {starts_sql}]"


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_input(spark, data_dir, "documents")
    is_holdout = assign_fold("doc_id", 5) == 0
    predictions = docs.select(
        "doc_id",
        train_language_model(docs.filter(~is_holdout)).identify("text").alias("found"),
    )
    return predictions.select(
        "doc_id",
        is_holdout.alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return similarity_classes(
        read_input(spark, data_dir, "documents"), n=3, threshold=0.9
    )


JACCARD_JOIN_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct({_word_ngrams_sql(3)}) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '{_SPACED_WORD}') AS words FROM documents)
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS found FROM sets UNION SELECT doc_id, other FROM reached JOIN links ON one = found
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(found) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""


def quality_model(spark: SparkSession, data_dir: str) -> ByteConvNet:
    """Train the quality classifier with a third of the labels held out."""
    labels = read_input(spark, data_dir, "labels").filter(~_is_quality_holdout())
    return train_quality_model(read_input(spark, data_dir, "documents"), labels)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    docs = read_input(spark, data_dir, "documents")
    score = quality_model(spark, data_dir).score("text")
    scored = docs.select(
        "doc_id", _is_quality_holdout().alias("held_out"), score.alias("score")
    )
    return scored.select("*", _predicted_label("score"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to ORC, then read them back to return each document's offset, token count and checksum."""

    def compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            ids, offsets = (
                batch["ids"].values.to_numpy(),
                batch["ids"].offsets.to_numpy().tolist(),
            )
            checksums = [
                zlib.crc32(ids[start:end].astype("<u4"))
                for start, end in pairwise(offsets)
            ]
            yield batch["doc_id"], batch["start"], batch["n_tokens"], checksums

    output_path = new_work_path(spark, "tokens")
    docs = read_input(spark, data_dir, "documents")
    write_token_files(
        docs, output_path, tokenizer_path(BYTE_LEVEL_VOCABULARY), END_OF_DOCUMENT
    )
    output_schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return map_batches(
        read_token_files(spark, output_path), compute_checksums, output_schema
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group and flag the one to keep."""
    return find_exact_duplicates(read_input(spark, data_dir, "documents"))


EXACT_DEDUP_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
       sha256(compared) AS text_sha256
FROM (SELECT doc_id, {_LOWER_TEXT} AS compared FROM documents) WINDOW same AS (PARTITION BY compared)
"""


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page."""
    return read_input(spark, data_dir, "pages").select(
        "page_id", "url", extract_visible_text("html").alias("text")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word runs found in earlier documents, and return word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_input(spark, data_dir, "documents"), window=50
    )
    single_spaced = F.trim(F.regexp_replace("text", r"\s(?:\s+|(?<! ))", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{_SPACED_WORD}') AS words FROM documents
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS run
    FROM (SELECT doc_id, len(words) AS size, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 49 FOLLOWING)
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM (SELECT *, place + 50 <= size AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeats FROM windows)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and hash the matching item ids."""
    with scratch_folder(spark) as folder:
        index = PositionalIndex.build(read_input(spark, data_dir, "documents"), folder)
        report = contamination(
            index, read_input(spark, data_dir, "benchmark"), window=10
        )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_DECONTAMINATION_SQL = f"""
WITH windows AS (
    SELECT item_id, least(len(words), 10) AS size, unnest({_word_ngrams_sql(10)}) AS run
    FROM (SELECT item_id, regexp_extract_all({_LOWER_TEXT}, '{_ALPHANUMERIC_WORD}') AS words FROM benchmark)
), split AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '{_ALPHANUMERIC_WORD}') AS words FROM documents
), places AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
), runs AS (
    SELECT doc_id, place, size, array_to_string(ahead[:size], ' ') AS run
    FROM places, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT CAST(item_id AS VARCHAR))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit FROM runs JOIN windows USING (size, run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
"""


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and matched words, with a fifth of the labels held out."""
    docs = read_input(spark, data_dir, "documents")
    is_holdout = assign_fold("doc_id", 5) == 0
    model = train_toxicity_model(
        docs, read_input(spark, data_dir, "labels").filter(~is_holdout)
    )
    predictions = docs.select("doc_id", model.assess("text").alias("found"))
    return predictions.select(
        "doc_id",
        is_holdout.alias("held_out"),
        "found.score",
        _predicted_label("found.score"),
        "found.hits",
    )


def sentencepiece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return encoded_documents(read_input(spark, data_dir, "documents"))


def encoded_documents(docs: DataFrame) -> DataFrame:
    """Tokenize each row with SentencePiece and return its ``doc_id``, ``ids``, ``n_tokens`` and ``lossless`` flag."""
    tokenizer = PieceTokenizer(tokenizer_path(PIECE_VOCABULARY))
    encoded = docs.select("doc_id", tokenizer.encode_checked("text").alias("out"))
    return encoded.select(
        "doc_id",
        "out.ids",
        F.size("out.ids").cast("bigint").alias("n_tokens"),
        "out.lossless",
    )


def _is_quality_holdout() -> Column:
    return assign_fold("doc_id", 3) == 1


def _predicted_label(score_col: str) -> Column:
    return (F.col(score_col) >= 0.5).cast("int").alias("predicted")
