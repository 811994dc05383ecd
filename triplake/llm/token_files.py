"""ORC storage for token ids, supporting parallel reads for training and point lookups by document id.

A store has two directories. ``ids`` holds one file per shard (a range of document ids), with both file names and rows
sorted by id. ORC run-length encodes the integers and splits each file into stripes that separate tasks can read. Its
row index keeps min/max ``doc_id`` statistics and a Bloom filter per row group, so filters on ids skip non-matching
row groups. ``shards`` holds each shard's start offset in the global token stream, and is written last.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from triplake.llm.batches import (
    offsets_from_counts,
    lists_from_offsets,
    map_batches,
    cache_per_worker,
    to_python_strings,
    strings_from_offsets,
    iter_text_slices,
    utf8_bytes,
)
from triplake.llm.documents import broadcast_or_salted_join, document_texts
from triplake.llm.segments import SegmentEncoder
from triplake.workspace import get_parallelism

_IDS_SCHEMA = "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
_SHARDS_SCHEMA = "shard int, shard_tokens bigint, shard_start bigint"
# Latin, Greek and Cyrillic letters of at most two UTF-8 bytes. The tokenizer's split pattern handles all others.
_LETTER = re.compile("[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]")
_IS_LETTER = np.array([bool(_LETTER.match(chr(code))) for code in range(0x800)])
_PLAIN_WORD = rf"\A\n? ?{_LETTER.pattern}+\z"
# A byte-level vocabulary maps printable bytes to their Latin-1 characters, and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_SYMBOLS = np.array(
    [
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
        for byte in range(256)
    ],
    "<u2",
)
# This byte never occurs in valid UTF-8.
_SEPARATOR = 0xFF
# Large enough to amortize the call overhead. BPE merging gets slower on longer inputs.
_WORDS_PER_CALL = 32


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    special_as_text: bool = False,
    stripe_bytes: int = 16 * 1024 * 1024,
    index_stride: int = 1000,
) -> None:
    """Encode each document with a ``tokenizers`` vocabulary, append ``end_id``, and write the ids to a new ``path``.

    No special tokens are added. A special token that appears literally in a text gets its special id, unless
    ``special_as_text`` is set. The row index has one entry per ``index_stride`` documents (minimum 1,000).

    A null or empty text is stored as just ``end_id``, and long texts are not truncated. Rows with a null id are
    dropped, rows are deduplicated by id, other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(lambda: TextEncoder(tokenizer_json, special_as_text))

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in iter_text_slices(batches):
            ids = get_encoder().encode(batch["text"])
            ids_with_eos = np.insert(
                ids.values.to_numpy(), ids.offsets.to_numpy()[1:], end_id
            )
            offsets = ids.offsets.to_numpy() + np.arange(len(batch) + 1)
            yield batch["doc_id"], [shard] * len(batch), tokens_written + offsets[
                :-1
            ], np.diff(offsets), lists_from_offsets(ids_with_eos, offsets)
            tokens_written += len(ids_with_eos)

    sorted_df = _partition_by_id_range(
        document_texts(docs), get_parallelism(spark)
    ).sortWithinPartitions("doc_id")
    orc_options = {
        "compression": "zstd",
        "orc.compression.zstd.level": 1,
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": index_stride,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    map_batches(sorted_df, encode_shard, _IDS_SCHEMA).write.options(**orc_options).orc(
        f"{path}/ids"
    )
    _build_shard_index(spark.read.schema(_IDS_SCHEMA).orc(f"{path}/ids")).coalesce(
        1
    ).write.orc(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the global token stream, ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC statistics and Bloom filters, and ``ids`` is read only if selected.
    """
    shard_starts_df = (
        spark.read.schema(_SHARDS_SCHEMA)
        .orc(f"{path}/shards")
        .select("shard", "shard_start")
    )
    joined_df = broadcast_or_salted_join(
        spark.read.schema(_IDS_SCHEMA).orc(f"{path}/ids"), shard_starts_df, "shard"
    )
    return joined_df.select(
        "doc_id",
        (F.col("shard_start") + F.col("offset")).alias("start"),
        "n_tokens",
        "ids",
    )


def _partition_by_id_range(texts_df: DataFrame, n_shards: int) -> DataFrame:
    """Range-partition by id into about ``n_shards`` partitions, sampling only ids to avoid reading the texts twice."""
    ranges_df = (
        texts_df.select("doc_id")
        .repartitionByRange(n_shards, "doc_id")
        .withColumn("shard", F.spark_partition_id())
    )
    min_ids = ranges_df.groupBy("shard").agg(F.min("doc_id").cast("double")).collect()
    bounds = sorted({min_id for _, min_id in min_ids})[1:] or [0.0]
    sharded_df = Bucketizer(
        splits=[-np.inf, *bounds, np.inf], inputCol="doc_id", outputCol="shard"
    ).transform(texts_df)
    return sharded_df.repartitionById(len(bounds) + 1, F.col("shard").cast("int")).drop(
        "shard"
    )


def _build_shard_index(tokens_df: DataFrame) -> DataFrame:
    """Build the shard index. It has only one row per write task, so the cumulative sum is computed on the driver."""
    totals = (
        tokens_df.groupBy("shard")
        .agg(F.sum("n_tokens").alias("shard_tokens"))
        .toArrow()
        .sort_by("shard")
    )
    totals = totals.append_column(
        "shard_start",
        pa.array(offsets_from_counts(totals["shard_tokens"].to_numpy())[:-1]),
    )
    return tokens_df.sparkSession.createDataFrame(totals, _SHARDS_SCHEMA)


class TextEncoder:
    """Encodes Arrow strings with ``tokenizers``. Plain byte-level tokenizers encode each distinct word only once."""

    def __init__(self, tokenizer_json: str, special_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        is_plain = _is_plain_byte_level(self._tokenizer)
        self._by_segment = (
            SegmentEncoder(_byte_level_boundaries(), self._encode_segments)
            if is_plain
            else None
        )
        self._separator_id = _separator_id(self._tokenizer)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._by_segment is None:
            encodings = self._tokenizer.encode_batch(
                to_python_strings(texts), add_special_tokens=False
            )
            return pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )
        has_added_token = np.zeros(len(texts), bool)
        for token in self._added:
            has_added_token |= pc.match_substring_regex(
                texts, rf"\Q{token}\E"
            ).to_numpy(zero_copy_only=False)
        data, offsets = utf8_bytes(texts)
        word_ends = _ends_after_two_byte_letters(data)
        boundaries = _merged(
            offsets,
            word_ends[
                ~has_added_token[np.searchsorted(offsets, word_ends, "right") - 1]
            ],
        )
        first_segments = np.searchsorted(boundaries, offsets)
        ids = self._by_segment.encode(
            strings_from_offsets(data, boundaries),
            uncut=first_segments[:-1][has_added_token],
        )
        return lists_from_offsets(ids.values, ids.offsets.to_numpy()[first_segments])

    def _encode_segments(self, segments: list[str]) -> pa.ListArray:
        """Return the token ids of each segment. Plain words skip pre-tokenization and go directly to the model."""
        if self._separator_id is None:
            return self._encode_each(segments)
        strings = pa.array(segments, pa.large_string())
        is_plain = pc.match_substring_regex(strings, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        fallback_ids = self._encode_each(to_python_strings(strings.filter(~is_plain)))
        ids = pa.concat_arrays(
            [fallback_ids, self._encode_words(strings.filter(is_plain))]
        )
        return ids.take(
            np.where(
                is_plain, len(fallback_ids) + np.cumsum(is_plain), np.cumsum(~is_plain)
            )
            - 1
        )

    def _encode_each(self, segments: list[str]) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode(segment, add_special_tokens=False)
            for segment in segments
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words in batched model calls, with a separator around each word and line break."""
        data, offsets = utf8_bytes(words)
        boundaries = _merged(offsets, np.flatnonzero(data == ord("\n")) + 1)
        symbols = (
            _BYTE_SYMBOLS[np.insert(data, boundaries, _SEPARATOR)]
            .tobytes()
            .decode("utf-16-le")
        )
        separators_before = np.arange(len(boundaries))
        tokenize = self._tokenizer.model.tokenize
        batch_spans = pairwise(
            [
                *(boundaries + separators_before)[::_WORDS_PER_CALL].tolist(),
                len(symbols),
            ]
        )
        ids = np.array(
            [
                token.id
                for start, end in batch_spans
                for token in tokenize(symbols[start:end])
            ],
            np.int32,
        )
        is_separator = ids == self._separator_id
        token_offsets = np.flatnonzero(is_separator) - separators_before
        return lists_from_offsets(
            ids[~is_separator], token_offsets[np.searchsorted(boundaries, offsets)]
        )


def _separator_id(tokenizer: Tokenizer) -> int | None:
    """Return the separator's token id if the model encodes the words on either side independently, otherwise None."""
    model = tokenizer.model
    symbol = chr(_BYTE_SYMBOLS[_SEPARATOR])
    if (
        not isinstance(model, BPE)
        or model.ignore_merges
        or model.continuing_subword_prefix
        or model.end_of_word_suffix
    ):
        return None
    if any(
        symbol in token and token != symbol
        for token in tokenizer.get_vocab(with_added_tokens=False)
    ):
        return None
    return model.token_to_id(symbol)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer applies the standard byte-level split pattern to unmodified input."""
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    config = json.loads(tokenizer.pre_tokenizer.__getstate__())
    return (
        config["type"] == "ByteLevel"
        and config["use_regex"]
        and not config["add_prefix_space"]
    )


def _byte_level_boundaries() -> np.ndarray:
    """Return a mask of the byte pairs that the byte-level split pattern always separates, regardless of context.

    A run of letters ends at any other ASCII character, and non-whitespace is never joined to the whitespace after it.
    """
    codes = np.arange(256)
    is_letter = np.isin(codes, list(string.ascii_letters.encode()))
    is_space = np.isin(codes, list(string.whitespace.encode()))
    space_last_bytes = [
        chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
    ]
    return np.outer(is_letter, ~is_letter & (codes < 128)) | np.outer(
        ~np.isin(codes, space_last_bytes), is_space
    )


def _ends_after_two_byte_letters(data: np.ndarray) -> np.ndarray:
    """Return the end offsets of words that end in a two-byte letter, as in "café," or "café au".

    A single byte pair can't distinguish such a letter from multi-byte whitespace.
    """
    lead_offsets = np.flatnonzero((data[:-2] >= 0xC0) & (data[2:] < 0x80))
    code_points = (data[lead_offsets].astype(np.uint16) & 0x1F) << 6 | data[
        lead_offsets + 1
    ] & 0x3F
    return (
        lead_offsets[_IS_LETTER[code_points] & ~_IS_LETTER[data[lead_offsets + 2]]] + 2
    )


def _merged(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge and deduplicate two sorted offset arrays. This is faster than ``union1d``."""
    combined = np.sort(np.concatenate([left, right]), kind="stable")
    return combined[np.diff(combined, prepend=-1) > 0]
