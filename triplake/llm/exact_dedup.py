"""Exact deduplication by exchanging Golomb-coded fingerprints.

Most documents are unique, and this can be proven without shuffling their texts or their full hashes (Sanders,
Schlag and Müller, "Communication efficient algorithms for fundamental big data problems", 2013):

1. Each block of documents sends its short fingerprints, sorted and Golomb-coded, to the owners of their hash ranges.
2. Each owner replies to every message with a bitmap marking the fingerprints that another block also sent.
3. Only the candidates, documents with a duplicate fingerprint, are shuffled and compared byte for byte.

A block sends each distinct fingerprint only once, so a large duplicate group causes no skew at its owner.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm import golomb
from triplake.llm.batches import (
    offsets_from_counts,
    map_batches,
    map_texts,
    iter_row_blocks,
    utf8_bytes,
)
from triplake.llm.documents import broadcast_or_salted_join, document_texts
from triplake.workspace import (
    materialize,
    materialize_with_metric,
    scratch_folder,
    get_parallelism,
)


def find_exact_duplicates(
    docs: DataFrame,
    ignore_case: bool = True,
    extra_bits: int = 10,
    block_rows: int = 1 << 20,
) -> DataFrame:
    """Group documents with identical text, after lowercasing A to Z if ``ignore_case`` is set.

    Returns one row per document with its ``doc_id``, its group's ``keep_id`` (the largest id), the ``group_size``, a
    ``kept`` flag, and the hexadecimal ``text_sha256`` of the normalized text.

    About one in ``2 ** extra_bits`` unique documents is a false-positive candidate, which costs time but never changes
    the result. Each sender holds at most ``block_rows`` fingerprints, and each owner about as many.

    Null texts are treated as empty, and long texts are compared in full. Rows with a null id are dropped, ids are
    deduplicated, other columns are ignored, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    texts = document_texts(docs)
    with scratch_folder(spark) as tmp_dir:
        digests, n_docs = materialize_with_metric(
            _compute_digests(texts, ignore_case), F.count("*"), tmp_dir
        )
        n_owners = max(get_parallelism(spark), math.ceil(n_docs / block_rows))
        range_size = math.ceil((n_docs + 1) / n_owners) << extra_bits
        messages = materialize(
            _build_fingerprint_messages(digests, n_owners, range_size, block_rows),
            tmp_dir,
        )
        bitmaps = materialize(_build_duplicate_bitmaps(messages), tmp_dir)
        candidates = materialize(
            _suspects(
                broadcast_or_salted_join(
                    messages.drop("message"), bitmaps, "sender", "owner"
                )
            ),
            tmp_dir,
        )
        groups = _verify_candidates(
            broadcast_or_salted_join(texts, candidates, "doc_id", how="semi"),
            ignore_case,
            tmp_dir,
        )
        keep_id = F.coalesce("keep_id", "doc_id")
        return materialize(
            broadcast_or_salted_join(digests, groups, "doc_id", how="left").select(
                "doc_id",
                keep_id.alias("keep_id"),
                F.coalesce("group_size", F.lit(1)).alias("group_size"),
                (keep_id == F.col("doc_id")).alias("kept"),
                F.lower(F.hex("digest")).alias("text_sha256"),
            )
        )


def _normalize_texts(batch: pa.RecordBatch, ignore_case: bool) -> pa.Array:
    return pc.ascii_lower(batch["text"]) if ignore_case else batch["text"]


def _compute_digests(texts: DataFrame, ignore_case: bool) -> DataFrame:
    """Compute each document's SHA-256 ``digest``, with its first 63 bits as ``hash``."""

    def hash_batch(batch: pa.RecordBatch) -> Sequence:
        data, offsets = utf8_bytes(_normalize_texts(batch, ignore_case))
        digests = [
            hashlib.sha256(text).digest() for text in np.split(data, offsets[1:-1])
        ]
        return (
            batch["doc_id"],
            digests,
            [int.from_bytes(digest[:8], "big") >> 1 for digest in digests],
        )

    return map_texts(texts, hash_batch, "doc_id bigint, digest binary, hash bigint")


def _build_fingerprint_messages(
    digests: DataFrame, n_owners: int, range_size: int, block_rows: int
) -> DataFrame:
    """Build one ``message`` per block and owner, with its ``doc_ids`` and their fingerprint indices (``slots``).

    A block is identified by its first document id. The caller materializes the result so that replies still match their
    messages after a task retry.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for block in iter_row_blocks(batches, block_rows):
            doc_ids = block["doc_id"].to_numpy()
            owner_ids, fingerprints = np.divmod(
                block["hash"].to_numpy() % (n_owners * range_size), range_size
            )
            order = np.argsort(owner_ids)
            messages = []
            for indices in np.split(
                order, np.flatnonzero(np.diff(owner_ids[order])) + 1
            ):
                distinct, slots = np.unique(fingerprints[indices], return_inverse=True)
                messages.append(
                    (
                        doc_ids[0],
                        owner_ids[indices[0]],
                        golomb.encode(distinct),
                        doc_ids[indices],
                        slots,
                    )
                )
            yield [list(column) for column in zip(*messages)]

    output_schema = "sender bigint, owner bigint, message binary, doc_ids array<bigint>, slots array<bigint>"
    return map_batches(digests.select("doc_id", "hash"), encode_blocks, output_schema)


def _build_duplicate_bitmaps(messages: DataFrame) -> DataFrame:
    """Build a ``bitmap`` for each message, marking the fingerprints that also appear in another message."""

    def flag_duplicates(group: pa.Table) -> pa.Table:
        decoded = [golomb.decode(message) for message in group["message"].to_pylist()]
        _, inverse, counts = np.unique(
            np.concatenate(decoded), return_inverse=True, return_counts=True
        )
        duplicate_masks = np.split(
            counts[inverse] > 1,
            offsets_from_counts([len(values) for values in decoded])[1:-1],
        )
        bitmaps = pa.array(
            [np.packbits(mask).tobytes() for mask in duplicate_masks],
            group["message"].type,
        )
        return group.select(["sender", "owner"]).append_column("bitmap", bitmaps)

    messages_by_owner = messages.select("sender", "owner", "message").groupBy("owner")
    return messages_by_owner.applyInArrow(
        flag_duplicates, "sender bigint, owner bigint, bitmap binary"
    )


def _suspects(replies: DataFrame) -> DataFrame:
    """Return the ids of documents whose fingerprint repeats within their block or is flagged in the owner's bitmap."""

    def select_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            candidate_ids = [np.empty(0, np.int64)]
            for doc_ids, slots, bitmap in zip(
                batch["doc_ids"], batch["slots"], batch["bitmap"].to_pylist()
            ):
                slots = slots.values.to_numpy()
                in_other_block = np.unpackbits(np.frombuffer(bitmap, np.uint8))[slots]
                candidate_ids.append(
                    doc_ids.values.to_numpy()[
                        np.bincount(slots)[slots] + in_other_block > 1
                    ]
                )
            yield [np.concatenate(candidate_ids)]

    return map_batches(replies, select_candidates, "doc_id bigint")


def _verify_candidates(
    candidates: DataFrame, ignore_case: bool, tmp_dir: str
) -> DataFrame:
    """Compute each candidate's ``keep_id`` and ``group_size`` by grouping on the full normalized text."""
    schema = "doc_id bigint, text string"
    normalized = map_texts(
        candidates,
        lambda batch: (batch["doc_id"], _normalize_texts(batch, ignore_case)),
        schema,
    )
    normalized = materialize(normalized, tmp_dir)
    groups = normalized.groupBy("text").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return materialize(
        broadcast_or_salted_join(normalized, materialize(groups, tmp_dir), "text").drop(
            "text"
        ),
        tmp_dir,
    )
