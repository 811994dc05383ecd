"""Benchmark decontamination with a positional inverted index, using only DataFrame operations.

The index is partitioned by document, as in search engines: each task sorts the postings of its own documents by term
and writes them as a segment. Segments are bucketed by ``doc_id`` and searched independently, so postings are never
shuffled and the posting list of a very common word is spread across all segments. The index is built once and can be
reused for any number of benchmarks.

A phrase query starts from its rarest term. Subtracting that term's offset in the phrase from its positions gives the
candidate start positions. These are intersected with those of the second rarest term, and the long posting lists of
the remaining terms are joined only for the candidate documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A term is a word's 64-bit
hash. Positions are zero-based word indices, and ``end`` is exclusive.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplake.llm.documents import (
    broadcast_or_salted_join,
    document_texts,
    text_or_empty,
)
from triplake.sources import storage
from triplake.sources.bucketed import materialize_by_bucket, read_buckets, write_buckets
from triplake.workspace import materialize, scratch_folder, get_parallelism

_SEPARATORS = r"[\p{ASCII}&&\P{Alnum}]+"
_SEGMENTS_PER_PARTITION = 2
_POSTINGS_SCHEMA = "term bigint, doc_id bigint, position int"


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index of a corpus: ``postings`` (term, doc_id, position) and document ``lengths`` (doc_id, n_words).

    ``segments`` is the bucket count of the postings. If it is unknown, searches have to shuffle the postings.
    """

    postings: DataFrame
    lengths: DataFrame
    segments: int | None = None

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segments: int | None = None
    ) -> PositionalIndex:
        """Index every word of every document and write the index to the new directory ``path``.

        Sorting postings takes ten times the memory of the source text and would spill for a full input split. The texts
        are therefore first repartitioned into ``segments`` partitions, by default two per shuffle partition.

        Null or empty texts have no words, and long texts are not truncated. Rows with a null id are dropped, ids are
        deduplicated, other columns are ignored, and empty input produces an empty index.
        """
        spark = docs.sparkSession
        texts = document_texts(docs)
        segments = segments or _SEGMENTS_PER_PARTITION * get_parallelism(spark)
        repartitioned = texts.repartition(segments, "doc_id")
        words = repartitioned.select(
            "doc_id", F.posexplode(_split_words("text")).alias("position", "word")
        )
        postings = words.select(
            _hash_term(F.col("word")).alias("term"), "doc_id", "position"
        )
        write_buckets(
            postings.sortWithinPartitions("term"),
            f"{path}/postings",
            "doc_id",
            segments,
        )
        spark.range(1, numPartitions=1).select(
            F.lit(segments).alias("segments")
        ).write.parquet(f"{path}/layout")
        counts = (
            _read_postings(spark, path, segments)
            .groupBy("doc_id")
            .agg(F.count("*").alias("n_words"))
        )
        texts.select("doc_id").join(counts, "doc_id", "left").fillna(
            0, "n_words"
        ).write.parquet(f"{path}/lengths")
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Load the index that ``build`` wrote to ``path``."""
        lengths = spark.read.schema("doc_id bigint, n_words bigint").parquet(
            f"{path}/lengths"
        )
        segments = None
        if storage.exists(spark, f"{path}/layout"):
            segments = (
                spark.read.schema("segments int").parquet(f"{path}/layout").first()[0]
            )
        return cls(_read_postings(spark, path, segments), lengths, segments)


def find_matches(
    index: PositionalIndex, items: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Find all matches of benchmark n-grams, returning ``doc_id``, ``item_id``, ``start``, ``end`` and ``n_gaps``.

    Items have an ``item_id`` and a ``text``, which is split into sliding windows of ``window`` words. A shorter item
    yields one window, and an item without words yields none. A window matches where its words appear in order with at
    most ``slop`` intervening words in total. For each start position the shortest match is returned, and ``n_gaps``
    counts its intervening words (0 for an exact phrase). Duplicate items do not produce duplicate rows.
    """
    with scratch_folder(items.sparkSession) as tmp_dir:
        return materialize(_match_items(index, items, window, slop, tmp_dir))


def contamination(
    index: PositionalIndex, items: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Aggregate the results of ``find_matches`` for every indexed document.

    Returns ``doc_id``, ``n_words``, the merged ``spans`` of all matches, their total length ``n_hit``, the sorted
    matching ``item_ids``, and a ``contaminated`` flag. Items with a null id count toward the spans but are omitted from
    ``item_ids``. If there are no items, no document is flagged.
    """
    with scratch_folder(items.sparkSession) as tmp_dir:
        by_position = Window.partitionBy("doc_id").orderBy("start", "end")
        prev_max_end = F.max("end").over(
            by_position.rowsBetween(Window.unboundedPreceding, -1)
        )
        hits = (
            _match_items(index, items, window, slop, tmp_dir)
            .withColumn("opens", F.col("start") > prev_max_end)
            .withColumn("span", F.count_if("opens").over(by_position))
            .groupBy("doc_id", "span")
            .agg(
                F.min("start").alias("start"),
                F.max("end").alias("end"),
                F.collect_set("item_id").alias("item_ids"),
            )
            .groupBy("doc_id")
            .agg(
                F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
                F.sum(F.col("end") - F.col("start")).alias("n_hit"),
                F.sort_array(
                    F.array_distinct(F.flatten(F.collect_list("item_ids")))
                ).alias("item_ids"),
            )
        )
        return materialize(
            index.lengths.join(hits, "doc_id", "left").select(
                "doc_id",
                "n_words",
                F.coalesce("spans", F.array()).alias("spans"),
                F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                F.coalesce("item_ids", F.array()).alias("item_ids"),
                F.col("n_hit").isNotNull().alias("contaminated"),
            )
        )


def _read_postings(spark: SparkSession, path: str, segments: int | None) -> DataFrame:
    if segments is None:
        return spark.read.schema(_POSTINGS_SCHEMA).parquet(f"{path}/postings")
    return read_buckets(spark, f"{path}/postings", _POSTINGS_SCHEMA, "doc_id", segments)


def _split_words(text: Column | str) -> Column:
    return F.array_remove(F.split(text, _SEPARATORS), "")


def _hash_term(word: Column) -> Column:
    """Lowercase A to Z and hash the word.

    ``lower`` is much faster than ``translate`` but also changes non-ASCII letters, so it is used only for ASCII words.
    """
    translated = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.xxhash64(
        F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(
            translated
        )
    )


def _match_items(
    index: PositionalIndex, items: DataFrame, window: int, slop: int, tmp_dir: str
) -> DataFrame:
    if window < 1 or slop < 0:
        raise ValueError("window must be positive and slop must not be negative")
    windows = materialize(_build_phrase_windows(items, window), tmp_dir)
    terms = materialize(_rank_terms_by_rarity(index.postings, windows), tmp_dir)
    starts = _by_segment(
        index, _find_candidate_starts(index.postings, terms, slop), tmp_dir
    )
    occurrences = _by_segment(
        index, _verify_occurrences(index.postings, terms, starts, slop), tmp_dir
    )
    item_matches = broadcast_or_salted_join(
        occurrences, windows.select("phrase", "item_id"), "phrase"
    )
    return item_matches.select("doc_id", "item_id", "start", "end", "n_gaps").distinct()


def _by_segment(index: PositionalIndex, df: DataFrame, tmp_dir: str) -> DataFrame:
    """Materialize ``df`` with the index's bucketing, if known, to avoid a shuffle in the next step."""
    if index.segments is None:
        return materialize(df, tmp_dir)
    return materialize_by_bucket(df, tmp_dir, "doc_id", index.segments)


def _build_phrase_windows(items: DataFrame, window: int) -> DataFrame:
    """Split items into sliding windows of ``terms``. Identical windows share a ``phrase`` key and are queried once."""
    tokenized = items.select(
        "item_id",
        F.transform(_split_words(text_or_empty("text")), _hash_term).alias("terms"),
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("terms") - window + 1, F.lit(1)))
    ngrams = F.array_distinct(
        F.transform(starts, lambda start: F.slice("terms", start, window))
    )
    windows = tokenized.select("item_id", F.explode(ngrams).alias("terms")).filter(
        F.size("terms") > 0
    )
    return windows.withColumn("phrase", F.xxhash64("terms"))


def _rank_terms_by_rarity(postings: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each ``term`` of each phrase with its ``offset`` and its ``rank`` by ascending corpus frequency.

    Phrases containing a term that is missing from the corpus cannot match and are dropped.
    """
    phrases = windows.select("phrase", "terms").distinct()
    terms = phrases.select(
        "phrase",
        F.size("terms").alias("length"),
        F.posexplode("terms").alias("offset", "term"),
    )
    frequencies = (
        broadcast_or_salted_join(
            postings, terms.select("term").distinct(), "term", how="semi"
        )
        .groupBy("term")
        .count()
    )
    by_rarity = Window.partitionBy("phrase").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    return (
        terms.join(frequencies, "term", "left")
        .withColumns(
            {
                "rank": F.row_number().over(by_rarity),
                "fewest": F.first("count").over(by_rarity),
            }
        )
        .filter(F.col("fewest").isNotNull())
        .select("phrase", "length", "offset", "term", "rank")
    )


def _explode_gap_counts(offset_col: str, slop: int) -> Column:
    """Generate one row per allowed number of intervening words between the phrase start and the word at this offset."""
    if slop == 0:
        return F.lit(0)
    return F.explode(
        F.sequence(F.lit(0), F.when(F.col(offset_col) > 0, slop).otherwise(0))
    )


def _find_candidate_starts(
    postings: DataFrame, terms: DataFrame, slop: int
) -> DataFrame:
    """Find candidate starts by intersecting the offset-adjusted postings of each phrase's two rarest terms."""
    rarest = terms.filter(F.col("rank") == 1).select("phrase", "offset", "term")
    second_rarest = terms.filter(F.col("rank") == F.least("length", F.lit(2))).select(
        "phrase", "offset", "term"
    )
    term_pairs = rarest.join(
        second_rarest.toDF("phrase", "next_offset", "next_term"), "phrase"
    )
    expected_postings = (
        broadcast_or_salted_join(postings, term_pairs, "term")
        .withColumn("shift", _explode_gap_counts("offset", slop))
        .withColumn("start", F.col("position") - F.col("offset") - F.col("shift"))
        .filter(F.col("start") >= 0)
        .withColumn("shift", _explode_gap_counts("next_offset", slop))
        .select(
            "phrase",
            "doc_id",
            "start",
            "next_term",
            F.col("start") + F.col("next_offset") + F.col("shift"),
        )
        .toDF("phrase", "doc_id", "start", "term", "position")
    )
    actual_postings = broadcast_or_salted_join(
        postings, second_rarest.select("term").distinct(), "term", how="semi"
    )
    candidates = expected_postings.join(
        actual_postings, ["doc_id", "position", "term"], "semi"
    )
    return candidates.select("phrase", "doc_id", "start").distinct()


def _verify_occurrences(
    postings: DataFrame, terms: DataFrame, starts: DataFrame, slop: int
) -> DataFrame:
    """Keep the starts where all of a phrase's terms appear in order, greedily taking each term's earliest position."""
    # The candidate ids grow with the corpus, so they aren't broadcast. Each task holds only the ids of its own segment.
    candidate_postings = postings.join(
        starts.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "semi"
    )
    candidate_hits = (
        broadcast_or_salted_join(starts, terms, "phrase")
        .withColumn("shift", _explode_gap_counts("offset", slop))
        .withColumn("position", F.col("start") + F.col("offset") + F.col("shift"))
        .join(candidate_postings, ["doc_id", "position", "term"], "semi")
        .groupBy("phrase", "doc_id", "start", "length")
        .agg(F.sort_array(F.collect_list(F.struct("offset", "shift"))).alias("hits"))
    )

    def extend_match(acc: Column, hit: Column) -> Column:
        return F.when(
            (hit["offset"] == acc["offset"] + 1) & (hit["shift"] >= acc["shift"]), hit
        ).otherwise(acc)

    initial_state = F.struct(F.lit(-1).alias("offset"), F.lit(0).alias("shift"))
    return (
        candidate_hits.withColumn(
            "last", F.aggregate("hits", initial_state, extend_match)
        )
        .filter(F.col("last.offset") == F.col("length") - 1)
        .withColumns(
            {
                "n_gaps": F.col("last.shift"),
                "end": F.col("start") + F.col("length") + F.col("last.shift"),
            }
        )
        .select("phrase", "doc_id", "start", "end", "n_gaps")
    )
