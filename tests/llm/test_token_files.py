"""Test that token stores hold exactly the tokenizer's IDs, in order, in ORC files that can be split and pruned."""

import json
import sys
from functools import cache
from itertools import accumulate, product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import Model

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_long_text,
    make_dirty_docs_df,
    assign_doc_ids,
)
from tests.support import tuples
from triplake.llm.queries import BYTE_LEVEL_VOCABULARY
from triplake.llm.segments import tokenizer_path
from triplake.llm.token_files import TextEncoder, read_token_files, write_token_files
from triplake.workspace import get_parallelism

FRAGMENTS = [
    *"aZé1.'\n\t\r\x1c\x85\xa0\u2003\u3000à…語",
    " ",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@cache
def encoders(name, special_as_text=False):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = special_as_text
    return (
        TextEncoder(
            Path(tokenizer_path(name)).read_text(encoding="utf-8"), special_as_text
        ),
        tokenizer,
    )


@pytest.mark.parametrize(
    ("name", "special_as_text"),
    [
        (BYTE_LEVEL_VOCABULARY, False),
        (BYTE_LEVEL_VOCABULARY, True),
        ("word_bpe_49k.json", False),
    ],
)
@examples(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
    )
)
def test_segment_encoding_matches_tokenizer(name, special_as_text, texts):
    encoder, tokenizer = encoders(name, special_as_text)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def count_tokenizer_calls(texts):
    """Encode the texts with a new encoder, verify the IDs and return the number of tokenizer and model calls."""
    tokenizer = encoders(BYTE_LEVEL_VOCABULARY)[1]
    call_targets = []
    encoder = TextEncoder(tokenizer.to_str())
    original_profiler = sys.getprofile()
    sys.setprofile(
        lambda frame, event, func: event == "c_call"
        and call_targets.append(func.__self__)
    )
    try:
        ids = encoder.encode(pa.array(texts))
    finally:
        sys.setprofile(original_profiler)
    assert ids.to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    return sum(isinstance(target, (Tokenizer, Model)) for target in call_targets)


@pytest.mark.parametrize("letters", ["thens", "éàñßq", "стрλό"])
def test_uncached_words_are_tokenized_in_batches(letters):
    words = list(map("".join, product(letters, repeat=5)))
    assert (
        0 < count_tokenizer_calls([" ".join(words), "\n".join(words)]) < len(words) / 10
    )


def test_words_with_trailing_accent_are_not_reencoded_per_context():
    words = [
        f"{stem}{accent}" for stem in ("caf", "voil", "pass", "l") for accent in "éèà"
    ]
    phrases = list(map("".join, product(words, [" ", ", ", ".\n"], words)))
    assert 0 < count_tokenizer_calls(phrases) < len(words)


def test_low_code_points_match_tokenizer_within_and_after_words():
    encoder, tokenizer = encoders(BYTE_LEVEL_VOCABULARY)
    texts = [
        "{0} a{0}'s {0}{0}.\n{0}b\n {0}1 {0}  {0}".format(chr(code_point))
        for code_point in range(0x900)
    ]
    texts += ["", "é<|endoftext|> é,", "", "é"]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize(
    ("tokens", "model"),
    [
        (["ÿ", "ab", "Ċa"], {"merges": [["Ċ", "a"], ["a", "b"]]}),
        (["ÿ", "?"], {"unk_token": "?", "fuse_unk": True}),
        (["ab"], {"merges": [["a", "b"]]}),
        (["ÿ", "ÿa"], {"merges": [["ÿ", "a"]]}),
        (["ÿ", "ab"], {"ignore_merges": True}),
        (["ÿ", "##a", "##b"], {"continuing_subword_prefix": "##"}),
        (["ÿ", "a</w>", "b</w>"], {"end_of_word_suffix": "</w>"}),
        (["ÿ", "ab", "?"], {"type": "WordLevel", "unk_token": "?"}),
    ],
)
def test_batched_encoding_never_merges_across_word_boundaries(tokens, model):
    vocabulary = {token: token_id for token_id, token in enumerate([*"abĠĊ", *tokens])}
    pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    }
    model = {"type": "BPE", "vocab": vocabulary, "merges": [], **model}
    tokenizer_json = json.dumps({"pre_tokenizer": pre_tokenizer, "model": model})
    texts = ["ab ba\nab abab", "a", "zz", "zabz"]
    expected = [
        Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert TextEncoder(tokenizer_json).encode(pa.array(texts)).to_pylist() == expected


def test_token_store_round_trips_all_documents_in_order(spark, tmp_path):
    texts, (_, tokenizer) = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *FRAGMENTS, make_long_text()]
    ), encoders(BYTE_LEVEL_VOCABULARY)
    write_token_files(
        make_dirty_docs_df(spark, texts),
        str(tmp_path),
        tokenizer_path(BYTE_LEVEL_VOCABULARY),
        end_id=2,
    )
    ids = [
        [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2]
        for doc_id in sorted(texts)
    ]
    expected = zip(
        sorted(texts), accumulate(map(len, ids), initial=0), map(len, ids), ids
    )
    assert sorted(tuples(read_token_files(spark, str(tmp_path)))) == list(expected)
    files = sorted(tmp_path.glob("ids/*.orc"))
    assert [
        doc_id
        for file in files
        for doc_id in orc.read_table(file)["doc_id"].to_pylist()
    ] == sorted(texts)


def test_reads_each_text_once_and_writes_balanced_shards(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)

    def read_text(doc_id):
        read_count.add(1)
        return f"page {doc_id}"

    docs_df = spark.range(800).select(
        (F.col("id") * F.col("id")).alias("doc_id"),
        F.udf(read_text)("id").alias("text"),
    )
    write_token_files(
        docs_df, str(tmp_path), tokenizer_path(BYTE_LEVEL_VOCABULARY), end_id=2
    )
    assert read_count.value == 800
    shard_sizes = [orc.ORCFile(file).nrows for file in tmp_path.glob("ids/*.orc")]
    assert len(shard_sizes) == get_parallelism(spark) and max(shard_sizes) < 2 * min(
        shard_sizes
    )


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [7],
        [*range(-(2**63), -(2**63) + 4000, 100), *range(2**63 - 4001, 2**63, 100)],
    ],
)
def test_stream_is_ordered_for_small_inputs_and_ids_beyond_double_precision(
    spark, tmp_path, ids
):
    docs_df = make_dirty_docs_df(spark, dict.fromkeys(reversed(ids), "page"))
    write_token_files(
        docs_df, str(tmp_path), tokenizer_path(BYTE_LEVEL_VOCABULARY), end_id=2
    )
    offsets_df = read_token_files(spark, str(tmp_path)).select("doc_id", "start")
    assert sorted(tuples(offsets_df)) == [
        (doc_id, 2 * i) for i, doc_id in enumerate(ids)
    ]


def test_stripes_are_read_in_parallel_and_lookups_prune_row_groups(
    spark, settings, tmp_path
):
    docs_df = spark.range(0, 160_000, 2).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("page "), "id").alias("text")
    )
    write_token_files(
        docs_df,
        str(tmp_path),
        tokenizer_path(BYTE_LEVEL_VOCABULARY),
        end_id=2,
        stripe_bytes=4096,
    )
    files = sorted(tmp_path.glob("ids/*.orc"))
    assert (
        orc.ORCFile(files[0]).nstripes > 1
        and orc.ORCFile(files[0]).row_index_stride == 1000
    )

    def count_scanned_rows(doc_id):
        lookup_df = spark.read.orc(f"{tmp_path}/ids").filter(F.col("doc_id") == doc_id)
        assert len(lookup_df.collect()) == (doc_id % 2 == 0)
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(70_000) <= 1000
    # Odd IDs are absent but fall within a row group's min/max range, so only a Bloom filter can rule them out.
    assert [count_scanned_rows(doc_id) for doc_id in (501, 70_001, 90_501)].count(
        0
    ) >= 2
    settings("spark.sql.files.maxPartitionBytes", "8192")
    partition_ids_df = (
        read_token_files(spark, str(tmp_path)).select(F.spark_partition_id()).distinct()
    )
    assert partition_ids_df.count() > len(files)
