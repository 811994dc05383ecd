"""Substring deduplication: repeated passages are compiled into sharded Aho-Corasick automata for exact matching.

A window is a fixed-length word n-gram. A document's windows are indexed by their first word and grouped into blocks.

1. **Filter candidates.** Compute each window's anchor (minimizer): the shorter n-gram in it with the smallest hash.
   Equal windows have equal anchors, so only excerpts around an anchor shared by two documents can contain a duplicate.
2. **Fingerprint.** Hash the excerpts' windows and map each to its source, the first document that contains it. Merge
   a source's repeated windows into passages, split wherever a duplicate run in another document starts or ends.
3. **Match.** Shard the passages by source and compile each shard into an automaton. Route each excerpt only to the
   shards that hold its sources, since sending it to every shard would be quadratic in corpus size.

Words are removed only where an automaton finds an exact match with the text of an earlier document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import groupby, islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from triplake.llm.batches import map_batches, map_texts, concat_ranges, iter_text_slices
from triplake.llm.documents import (
    broadcast_or_salted_join,
    document_texts,
    materialize_and_free_shuffle,
)
from triplake.llm.words import WordSpans
from triplake.workspace import (
    materialize,
    materialize_with_metric,
    scratch_folder,
    get_parallelism,
)

_BLOCK_WINDOWS = 256
# Skew threshold: a shard is replicated when its excerpt count exceeds this multiple of the mean.
_MAX_LOAD = 1.5
_MAX_WORD_BYTES = 32
_ROWS_PER_BATCH = 8192
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shard_chars: int = 200_000
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the original
    input, and repeats within a single document are kept. Returns one row per document with ``doc_id``, ``n_words``,
    ``n_removed``, the removed ``spans`` of word indices (zero-based, ``end`` exclusive) and the remaining ``text``.
    Each span is removed with its trailing whitespace; all other whitespace is preserved. Each automaton holds about
    ``shard_chars`` characters, at 80 bytes per character.

    Null text is treated as empty, and long text is not truncated. Rows with a null id are dropped, duplicate ids count
    once, other columns are ignored, and empty input produces an empty result.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = document_texts(docs)
    with scratch_folder(docs.sparkSession) as folder:
        excerpts = _build_candidate_excerpts(texts, window, folder)
        runs = _find_repeated_runs(excerpts, window, folder)
        matches = _find_passage_spans(
            _extract_passages(excerpts, runs, window),
            excerpts,
            runs,
            shard_chars,
            folder,
        )
        spans = materialize_and_free_shuffle(
            matches.groupBy("doc_id").agg(
                F.collect_list(F.struct("start", "end")).alias("spans")
            )
        )
    output_schema = f"doc_id bigint, n_words bigint, n_removed bigint, spans {_SPANS_TYPE}, text string"
    return map_texts(
        broadcast_or_salted_join(texts, spans, "doc_id", how="left"),
        _remove_spans,
        output_schema,
    )


def _block_index(position_col: str) -> Column:
    return F.floor(F.col(position_col) / _BLOCK_WINDOWS)


def _build_candidate_excerpts(texts: DataFrame, window: int, folder: str) -> DataFrame:
    """Return, per ``block``, the window range ``[start, end)`` covering all anchors shared with another document.

    Each excerpt includes its single-spaced ``text`` and the ``hash`` of that text.
    """

    def extract_excerpts(rows: pa.RecordBatch) -> Sequence:
        excerpts = []
        for row in rows.to_pylist():
            words = _split_and_hash_long_words(row["text"])
            for start, end in map(dict.values, row["spans"]):
                excerpts.append(
                    (
                        row["doc_id"],
                        start,
                        end,
                        b" ".join(words[start : end + window - 1]),
                    )
                )
        return [list(column) for column in zip(*excerpts)]

    anchor_schema = "doc_id bigint, anchor bigint, start int, end int"
    anchor_runs = materialize(
        map_texts(texts, lambda rows: _find_anchor_runs(rows, window), anchor_schema),
        folder,
    )
    anchor_flags = anchor_runs.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("recurs")
    )
    shared_anchors = materialize(anchor_flags.filter("recurs").select("anchor"), folder)
    candidate_spans = (
        broadcast_or_salted_join(anchor_runs, shared_anchors, "anchor", how="semi")
        .groupBy("doc_id", _block_index("start"))
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc_id")
        .agg(F.collect_list("span").alias("spans"))
    )
    candidate_docs = broadcast_or_salted_join(
        texts, materialize_and_free_shuffle(candidate_spans, folder), "doc_id"
    )
    excerpts = map_texts(
        candidate_docs,
        extract_excerpts,
        "doc_id bigint, start int, end int, text string",
    )
    return materialize_and_free_shuffle(
        excerpts.withColumns(
            {"block": _block_index("start"), "hash": F.xxhash64("text")}
        ),
        folder,
    )


def _split_and_hash_long_words(text: str) -> list[bytes]:
    """Split text into words, replacing very long ones with a 128-bit digest so that every passage fits in a shard."""
    words = text.encode().split()
    if max(map(len, words)) <= _MAX_WORD_BYTES:
        return words
    return [
        (
            word
            if len(word) <= _MAX_WORD_BYTES
            else b"#" + xxh3_128_hexdigest(word).encode()
        )
        for word in words
    ]


def _find_anchor_runs(rows: pa.RecordBatch, window: int) -> Sequence:
    """Return the ranges ``[start, end)`` of consecutive windows that share an ``anchor`` within one block."""
    words = WordSpans(rows["text"])
    anchor_length = math.ceil(0.4 * window)
    counts = np.maximum(words.counts - window + 1, 0)
    hashes = words.fingerprints(
        np.arange(len(words.starts) - anchor_length + 1), anchor_length
    )
    anchors = _sliding_minimum(hashes, window - anchor_length + 1)[
        concat_ranges(words.bounds[:-1], counts)
    ]
    positions = concat_ranges(0, counts)
    run_starts = np.flatnonzero(
        (np.diff(anchors, prepend=-1) != 0) | (positions % _BLOCK_WINDOWS == 0)
    )
    doc_ids = np.repeat(rows["doc_id"].to_numpy(), counts)[run_starts]
    return (
        doc_ids,
        anchors[run_starts],
        positions[run_starts],
        positions[run_starts] + np.diff(run_starts, append=len(anchors)),
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _join_first_occurrence(rows: DataFrame, how: str, folder: str) -> DataFrame:
    """Join rows to the first ``source`` document and ``origin`` position of each ``hash`` shared across documents."""
    sources = rows.groupBy("hash").agg(
        F.min("doc_id").alias("source"),
        F.min_by("start", "doc_id").alias("origin"),
        F.max("doc_id").alias("last"),
    )
    return broadcast_or_salted_join(
        rows,
        materialize_and_free_shuffle(
            sources.filter(F.col("source") < F.col("last")).drop("last"), folder
        ),
        "hash",
        how=how,
    )


def _find_repeated_runs(excerpts: DataFrame, window: int, folder: str) -> DataFrame:
    """Map each block to the ``source`` blocks it duplicates, with the start and end of each run in the source.

    An excerpt that exactly duplicates an earlier one, as in a copied document, is a single run. Only the remaining
    excerpts are compared window by window.
    """

    def fingerprint_windows(rows: pa.RecordBatch) -> Sequence:
        words = WordSpans(rows["text"])
        counts = words.counts - window + 1
        hashes = words.fingerprints(concat_ranges(words.bounds[:-1], counts), window)
        return (
            hashes,
            np.repeat(rows["doc_id"].to_numpy(), counts),
            concat_ranges(rows["start"].to_numpy(), counts),
        )

    is_duplicate = (F.col("doc_id") > F.col("source")).eqNullSafe(True)
    source_block = _block_index("origin").alias("source_block")
    excerpts = _join_first_occurrence(excerpts, "left", folder)
    full_matches = excerpts.filter(is_duplicate).select(
        "doc_id",
        "block",
        "source",
        source_block,
        F.array("origin"),
        F.array(F.expr("origin + `end` - start")),
    )
    windows = map_texts(
        excerpts.filter(~is_duplicate),
        fingerprint_windows,
        "hash bigint, doc_id bigint, start int",
    )
    next_origins = F.transform("origins", lambda origin: origin + 1)
    partial_matches = (
        _join_first_occurrence(windows, "inner", folder)
        .filter(is_duplicate)
        .select(
            "doc_id",
            _block_index("start").alias("block"),
            "source",
            F.expr("start - origin AS shift"),
            "origin",
        )
        .repartition("doc_id", "block")
        .groupBy("doc_id", "block", "source", source_block, "shift")
        .agg(F.collect_list("origin").alias("origins"))
        .withColumns(
            {
                "opens": F.array_except("origins", next_origins),
                "closes": F.array_except(next_origins, "origins"),
            }
        )
    )
    return materialize_and_free_shuffle(
        partial_matches.drop("shift", "origins").union(full_matches), folder
    )


def _extract_passages(excerpts: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """Extract each source block's repeated passages: at most one per window, regardless of the number of duplicates."""

    def split_passages(rows: pa.RecordBatch) -> Sequence:
        sources, blocks, passages = [], [], []
        for row in rows.to_pylist():
            words, active_runs = row["text"].split(" "), 0
            for boundary, next_boundary in zip(row["cuts"], row["cuts"][1:]):
                active_runs += boundary["change"]
                if active_runs:
                    sources.append(row["doc_id"])
                    blocks.append(row["block"])
                    start = boundary["at"] - row["start"]
                    end = next_boundary["at"] - row["start"]
                    passages.append(" ".join(words[start : end + window - 1]))
        return sources, blocks, passages

    def explode_boundaries(boundary_col: str, delta: int) -> DataFrame:
        return runs.select(
            "source", "source_block", F.explode(boundary_col), F.lit(delta)
        )

    boundaries = (
        explode_boundaries("opens", 1)
        .union(explode_boundaries("closes", -1))
        .toDF("doc_id", "block", "at", "change")
        .groupBy("doc_id", "block", "at")
        .agg(F.sum("change").alias("change"))
        .groupBy("doc_id", "block")
        .agg(F.sort_array(F.collect_list(F.struct("at", "change"))).alias("cuts"))
    )
    return map_texts(
        excerpts.join(boundaries, ["doc_id", "block"]),
        split_passages,
        "source bigint, source_block bigint, text string",
    )


def _find_passage_spans(
    passages: DataFrame,
    excerpts: DataFrame,
    runs: DataFrame,
    shard_chars: int,
    folder: str,
) -> DataFrame:
    """Stream the excerpts through the automata and return the ``start`` and ``end`` word indices of each match."""
    num_partitions = get_parallelism(passages.sparkSession)
    passages, n_chars = materialize_with_metric(
        passages, F.sum(F.octet_length("text")), folder
    )
    shard = F.pmod(
        F.xxhash64("source", "source_block"),
        F.lit(max(num_partitions, math.ceil((n_chars or 0) / shard_chars))),
    )
    block_shards = runs.select("doc_id", "block", shard.alias("shard")).distinct()
    shard_loads, mean_load = materialize_with_metric(
        block_shards.groupBy("shard").count(), F.avg("count"), folder
    )
    replica_counts = shard_loads.select(
        "shard", F.ceil(F.col("count") / (_MAX_LOAD * (mean_load or 1))).alias("copies")
    )
    sharded_passages = broadcast_or_salted_join(
        passages.withColumn("shard", shard), replica_counts, "shard"
    ).select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"),
        "source",
        "text",
    )
    sharded_excerpts = excerpts.join(
        broadcast_or_salted_join(block_shards, replica_counts, "shard"),
        ["doc_id", "block"],
    ).select(
        "shard",
        F.pmod(F.xxhash64("doc_id", "block"), F.col("copies")).alias("copy"),
        "doc_id",
        "start",
        "text",
    )
    shard_rows = sharded_passages.unionByName(
        sharded_excerpts, allowMissingColumns=True
    ).repartition(num_partitions, "shard", "copy")
    passages_first = shard_rows.sortWithinPartitions(
        "shard", "copy", F.asc_nulls_last("source")
    )
    return map_batches(
        passages_first, _search_shards, "doc_id bigint, start bigint, end bigint"
    )


def _search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    rows = (row for batch in iter_text_slices(batches) for row in batch.to_pylist())
    shards = groupby(rows, lambda row: (row["shard"], row["copy"]))
    spans = (span for _, shard in shards for span in _search_shard(shard))
    while span_batch := list(islice(spans, _ROWS_PER_BATCH)):
        yield [list(column) for column in zip(*span_batch)]


def _search_shard(rows: Iterator[dict]) -> Iterator[tuple[int, int, int]]:
    """Compile a shard's passages, then search its excerpts. Padding with spaces restricts matches to whole words."""
    automaton = ahocorasick.Automaton()
    for row in rows:
        padded = f" {row['text']} "
        if row["source"] is not None:
            if padded not in automaton:
                automaton.add_word(padded, (row["source"], len(padded) - 1))
            continue
        if automaton.kind == ahocorasick.TRIE:
            automaton.make_automaton()
        matches = [
            (end - size, end)
            for end, (source, size) in automaton.iter(padded)
            if source < row["doc_id"]
        ]
        for char_start, char_end in _merged(matches):
            start = row["start"] + padded.count(" ", 0, char_start)
            yield row["doc_id"], start, start + padded.count(" ", char_start, char_end)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(rows: pa.RecordBatch) -> Sequence:
    words = WordSpans(rows["text"])
    spans = [
        _merged([(span["start"], span["end"]) for span in doc_spans or ()])
        for doc_spans in rows["spans"].to_pylist()
    ]
    texts = []
    for row_index, removed_spans in enumerate(spans):
        text_start, text_end = words.offsets[row_index : row_index + 2]
        word_starts = np.append(
            words.starts[words.bounds[row_index] : words.bounds[row_index + 1]],
            text_end,
        )
        boundaries = [
            text_start,
            *(word_starts[word_index] for span in removed_spans for word_index in span),
            text_end,
        ]
        texts.append(
            b"".join(
                words.data[start:end]
                for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        )
    return (
        rows["doc_id"],
        words.counts,
        [sum(end - start for start, end in doc_spans) for doc_spans in spans],
        spans,
        texts,
    )
