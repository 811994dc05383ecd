"""Test streaming Viterbi search against exhaustive search, and the codec against the SentencePiece library."""

import random
import struct
import tracemalloc
from functools import cache
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import EDGE_CASE_TEXTS, make_dirty_docs_df, assign_doc_ids
from tests.support import tuples
from triplake.llm import segments, viterbi
from triplake.llm.pieces import PieceCodec, PieceTokenizer
from triplake.llm.queries import PIECE_VOCABULARY
from triplake.llm.viterbi import MergeViterbi, UnigramViterbi

FRAGMENTS = [
    *"aeltsé1.=-\n\t▁語🙂\U000e0041",
    " ",
    "   ",
    " the",
    "tion",
    "<s>",
    "<0x41>",
]
# Enum values for piece types and model types in a SentencePiece model file.
NORMAL, UNKNOWN = 1, 2
MODEL_TYPES = {"unigram": 1, "byte pairs": 2}
VOCABULARIES = st.dictionaries(
    st.text("ab", min_size=2, max_size=5), st.integers(-9, -1)
).map(lambda multi_char_scores: {"a": -4, "b": -5, **multi_char_scores})


@cache
def codecs():
    model = Path(segments.tokenizer_path(PIECE_VOCABULARY)).read_bytes()
    return PieceCodec(model), SentencePieceProcessor(model_proto=model)


def build_model_proto(scores, model_type):
    """Serialize a synthetic SentencePiece model protobuf with <unk> and the given pieces, without byte fallback."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, UNKNOWN),
        *(encode_piece(text, score, NORMAL) for text, score in scores.items()),
    ]
    return (
        b"".join(pieces)
        + encode_field(2, bytes([3 << 3, model_type]))
        + encode_field(3, encode_field(1, b"identity"))
    )


def best_unigram_score(text, scores):
    best_scores = [0]
    for end in range(1, len(text) + 1):
        best_scores.append(
            max(
                best_scores[start] + scores[text[start:end]]
                for start in range(end)
                if text[start:end] in scores
            )
        )
    return best_scores[-1]


def reference_bpe_encode(text, scores):
    symbols = list(text)
    while merge_positions := [
        pos
        for pos in range(len(symbols) - 1)
        if symbols[pos] + symbols[pos + 1] in scores
    ]:
        pos = max(
            merge_positions, key=lambda pos: scores[symbols[pos] + symbols[pos + 1]]
        )
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return symbols


@examples(max_examples=300, deadline=None, database=None, derandomize=True)
@given(VOCABULARIES, st.text("ab", max_size=60))
def test_streaming_viterbi_finds_best_path(scores, text):
    pieces = list(UnigramViterbi(scores).pieces(text))
    assert "".join(pieces) == text and sum(
        map(scores.get, pieces)
    ) == best_unigram_score(text, scores)
    assert list(MergeViterbi(scores).pieces(text)) == reference_bpe_encode(text, scores)


def test_emits_pieces_with_bounded_lookahead():
    char_stream = iter("abc?" * 1000)
    emitted_chars = 0
    for piece in UnigramViterbi({"a": -3, "b": -3, "c": -3, "ab": -2, "bc": -1}).pieces(
        char_stream
    ):
        emitted_chars += len(piece)
        assert (
            piece in ("a", "bc", "?")
            and 4000 - char_stream.__length_hint__() - emitted_chars <= 4
        )


@examples(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=80).map("".join) | st.text(),
        min_size=1,
    )
)
def test_encode_and_decode_match_sentencepiece(texts):
    codec, reference = codecs()
    with mock.patch.object(segments, "_MAX_REMEMBERED_BYTES", 500):
        ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(reference.encode, texts))
    assert codec.decode(ids).to_pylist() == list(map(reference.decode, ids.to_pylist()))


@pytest.mark.parametrize("kind", MODEL_TYPES)
@examples(max_examples=150, deadline=None, database=None, derandomize=True)
@given(VOCABULARIES, st.lists(st.text("ab ?語", max_size=90), min_size=1))
def test_models_without_byte_fallback_match_sentencepiece(kind, scores, texts):
    model = build_model_proto({"▁": -3, "▁a": -6, **scores}, MODEL_TYPES[kind])
    codec = PieceCodec(model)
    reference = SentencePieceProcessor(model_proto=model)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(reference.encode, texts))
    assert codec.decode(ids).to_pylist() == list(map(reference.decode, ids.to_pylist()))


@examples(max_examples=100, deadline=None, database=None, derandomize=True)
@given(VOCABULARIES, st.text("ab", max_size=60))
def test_pair_cache_collisions_do_not_affect_result(scores, text):
    with mock.patch.object(viterbi, "_PAIR_SLOTS", 2):
        assert list(MergeViterbi(scores).pieces(text)) == reference_bpe_encode(
            text, scores
        )


def test_search_memory_is_bounded_with_many_distinct_pairs():
    alphabet = [chr(0x4E00 + i) for i in range(300)]
    search = MergeViterbi(dict.fromkeys(alphabet, 0))
    text = random.Random(0).choices(alphabet, k=30_000)
    tracemalloc.start()
    try:
        assert sum(1 for _ in search.pieces(text)) == len(text)
        assert tracemalloc.get_traced_memory()[1] < 200_000
    finally:
        tracemalloc.stop()


def test_caches_new_segments_without_copying_existing_entries():
    split_before_space = np.tile(np.arange(256) == ord(" "), (256, 1))
    encoder = segments.SegmentEncoder(
        split_before_space, lambda words: ([int(word)] for word in words)
    )
    encoder.encode(pa.array([f" {number:099}" for number in range(10_000)]))
    baseline_bytes = pa.default_memory_pool().total_bytes_allocated()
    for number in range(10_000, 10_020):
        assert encoder.encode(pa.array([f" {number} {7:099}"])).to_pylist() == [
            [number, 7]
        ]
    assert pa.default_memory_pool().total_bytes_allocated() - baseline_bytes < 1_000_000


def test_encode_decode_round_trips_every_row(spark):
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, " " * 100, "A made-up line of text.\n" * 100_000]
    )
    docs_df = make_dirty_docs_df(spark, texts)
    tokenizer = PieceTokenizer(segments.tokenizer_path(PIECE_VOCABULARY))
    encoded_df = docs_df.select("text", tokenizer.encode("text").alias("ids"))
    rows = tuples(encoded_df.select("*", tokenizer.decode("ids")))
    assert len(rows) == docs_df.count()
    assert all(
        ids == codecs()[1].encode(text or "") and decoded == (text or "")
        for text, ids, decoded in rows
    )


def test_decodes_edge_case_ids_and_flags_lossy_encoding(spark):
    tokenizer = PieceTokenizer(segments.tokenizer_path(PIECE_VOCABULARY))
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([1, 2],), ([None, -1, 32_000],), ([258],)], "ids array<int>"
    )
    assert tuples(ids_df.select(tokenizer.decode("ids"))) == [
        ("",),
        ("",),
        ("",),
        (" ⁇ " * 3,),
        ("\ufffd",),
    ]
    texts_df = spark.createDataFrame([("a b",), ("a▁b",)], "text string")
    assert tuples(texts_df.select(tokenizer.encode_checked("text")["lossless"])) == [
        (True,),
        (False,),
    ]
