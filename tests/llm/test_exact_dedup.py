"""Test exact deduplication and the Golomb coding used to compress its messages."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_long_text,
    make_dirty_docs_df,
    assign_doc_ids,
    words,
)
from tests.support import assert_same_rows, make_df, tuples
from triplake.llm import golomb
from triplake.llm.documents import document_texts, deduplicate_documents
from triplake.llm.exact_dedup import find_exact_duplicates
from triplake.operators.joins import BROADCAST_LIMIT_SETTING

TEXTS = assign_doc_ids(
    [
        *EDGE_CASE_TEXTS,
        make_long_text(),
        make_long_text() + "!",
        *words(random.Random(1), 300, 200),
        *["Hot", "hOT"] * 80,
    ]
)


def reference_exact_duplicates(texts, fold_case):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        data = (text or "").encode()
        groups[data.lower() if fold_case else data].append(doc_id)
    return [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(data).hexdigest(),
        )
        for data, ids in groups.items()
        for doc_id in ids
    ]


@examples(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 20) | st.integers(0, 2**62)))
def test_golomb_codes_round_trip(values):
    assert golomb.decode(
        golomb.encode(np.array(sorted(values), np.int64))
    ).tolist() == sorted(values)


def test_golomb_uses_under_12_bits_per_fingerprint_with_10_spare_bits():
    values = np.unique(np.random.default_rng(0).integers(10_000 << 10, size=10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 12


@pytest.mark.parametrize(
    ("fold_case", "spare_bits", "block_rows", "broadcast"),
    [(True, 10, 1 << 20, True), (False, 30, 7, True), (True, 0, 50, False)],
    ids=["defaults", "many senders", "colliding fingerprints without broadcasts"],
)
def test_duplicate_groups_match_bytewise_reference(
    spark, settings, fold_case, spare_bits, block_rows, broadcast
):
    if not broadcast:
        settings(BROADCAST_LIMIT_SETTING, "0")
    result = find_exact_duplicates(
        make_dirty_docs_df(spark, TEXTS), fold_case, spare_bits, block_rows
    )
    assert_same_rows(result, reference_exact_duplicates(TEXTS, fold_case))


def test_deduplicates_by_doc_id_and_preserves_columns(spark):
    result = deduplicate_documents(make_dirty_docs_df(spark, {1: "a", 2: None, 3: "b"}))
    assert_same_rows(
        result,
        [
            (*row, *CONFLICTING_COLUMNS[:-1], None)
            for row in [(1, "a"), (2, None), (3, "b")]
        ],
    )


def test_replaces_invalid_utf8_bytes(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = make_df(spark, [(1, b"a\xffb")], doc_id="int", raw="binary").selectExpr(
        "doc_id", "string(raw) AS text"
    )
    assert tuples(document_texts(docs)) == [(1, "a\ufffdb")]
