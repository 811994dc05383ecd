"""Test phrase and proximity search on the positional index against a brute-force scan."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_long_text,
    make_dirty_docs_df,
    assign_doc_ids,
    words,
)
from tests.support import assert_same_rows, make_df, to_local_path, tuples
from triplake.llm.decontamination import PositionalIndex, contamination, find_matches
from triplake.operators.joins import BROADCAST_LIMIT_SETTING

RNG = random.Random(8)
QUESTION = words(RNG, 14)
ITEMS = [
    (1, " ".join(QUESTION)),
    (1, " ".join(QUESTION)),
    (10, " ".join(QUESTION[2:9]).upper()),
    (2, "É, é\xa0ß"),
    (3, "la " * 5),
    (None, "x"),
    (4, None),
    (5, "?!"),
    (6, " ".join(make_long_text().split()[-6:])),
    *((20 + size, " ".join(words(RNG, size, vocabulary=4))) for size in range(3, 9)),
]
TEXTS = assign_doc_ids(
    [
        *EDGE_CASE_TEXTS,
        make_long_text(),
        "-".join(QUESTION).title(),
        " ".join([*QUESTION[:5], "aside", *QUESTION[5:7], "aside", *QUESTION[7:]]),
        " ".join(reversed(QUESTION)),
        *(" ".join(words(RNG, 40, vocabulary=5)) for _ in range(30)),
    ]
)


def split(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_matches(window, slop):
    phrases = {
        (item_id, tuple(split(text)[offset : offset + window]))
        for item_id, text in ITEMS
        for offset in range(max(len(split(text)) - window + 1, bool(split(text))))
    }
    matches = set()
    for doc_id, text in TEXTS.items():
        tokens = split(text)
        for item_id, phrase in phrases:
            for start in (
                pos for pos, token in enumerate(tokens) if token == phrase[0]
            ):
                try:
                    end = start
                    for word in phrase:
                        end = tokens.index(word, end, start + len(phrase) + slop) + 1
                    matches.add(
                        (doc_id, item_id, start, end, end - start - len(phrase))
                    )
                except ValueError:
                    continue
    return matches


def make_items_df(spark, items):
    return make_df(
        spark, items, item_id="bigint", text="string", phrase="string", terms="string"
    )


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index"))
    PositionalIndex.build(make_dirty_docs_df(spark, TEXTS), path)
    return PositionalIndex.open(spark, path)


def test_index_stores_all_tokens_in_segments_sorted_by_term(index):
    segments = [
        pq.read_table(to_local_path(file))["term"].to_pylist()
        for file in index.postings.inputFiles()
    ]
    assert len(segments) > 1 and all(terms == sorted(terms) for terms in segments)
    assert sum(map(len, segments)) == sum(len(split(text)) for text in TEXTS.values())


@pytest.mark.parametrize(
    ("window", "slop", "broadcast"), [(10, 0, True), (4, 2, False)]
)
def test_search_matches_brute_force(spark, settings, index, window, slop, broadcast):
    if not broadcast:
        settings(BROADCAST_LIMIT_SETTING, "0")
    assert_same_rows(
        find_matches(index, make_items_df(spark, ITEMS), window, slop),
        brute_force_matches(window, slop),
    )


def test_report_counts_each_matched_token_once(spark, index):
    matches = brute_force_matches(5, 0)
    report = tuples(contamination(index, make_items_df(spark, ITEMS), window=5))
    assert sorted(row[0] for row in report) == sorted(TEXTS)
    for doc_id, n_words, spans, n_hit, item_ids, contaminated in report:
        doc_matches = [match for match in matches if match[0] == doc_id]
        hit_positions = sorted(
            {pos for _, _, start, end, _ in doc_matches for pos in range(start, end)}
        )
        assert [
            pos for span in spans for pos in range(span["start"], span["end"])
        ] == hit_positions
        assert (n_words, n_hit, contaminated) == (
            len(split(TEXTS[doc_id])),
            len(hit_positions),
            bool(hit_positions),
        )
        assert item_ids == sorted({match[1] for match in doc_matches} - {None})


def test_empty_benchmark_reports_no_contamination(spark, index):
    report = contamination(index, make_items_df(spark, []))
    assert tuples(report.select("contaminated", "n_hit", "item_ids")) == [
        (False, 0, [])
    ] * len(TEXTS)


@pytest.mark.parametrize("slop", [0, 1])
def test_search_does_not_shuffle_postings_or_candidate_positions(
    spark, settings, tmp_path, work_of, slop
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = assign_doc_ids(
        [
            "green green green red red red " * 200
            + "stop red green blue "
            + "blue " * 900
        ]
        * 20
    )
    index = PositionalIndex.build(
        make_dirty_docs_df(spark, texts), str(tmp_path), segments=3
    )
    items = make_items_df(spark, [(1, "blue green red"), (2, "stop red green")])
    expected = [(doc_id, 2, 1200, 1203, 0) for doc_id in texts]
    metrics = work_of(
        lambda: assert_same_rows(find_matches(index, items, slop=slop), expected)
    )
    assert metrics.shuffled_rows < 0.01 * index.postings.count()


def test_matches_do_not_depend_on_index_storage_layout(spark, tmp_path, index):
    index.postings.repartition(3).write.parquet(f"{tmp_path}/postings")
    index.lengths.write.parquet(f"{tmp_path}/lengths")
    repartitioned_index = PositionalIndex.open(spark, str(tmp_path))
    assert_same_rows(
        find_matches(repartitioned_index, make_items_df(spark, ITEMS)),
        brute_force_matches(10, 0),
    )


@pytest.mark.parametrize(
    "texts", [{}, {1: None, 2: "", 3: "?!"}], ids=["no documents", "no words"]
)
def test_empty_index_returns_no_matches_and_preserves_session_state(
    spark, tmp_path, texts
):
    initial_state = (spark.conf.getAll, spark.catalog.listTables())
    index = PositionalIndex.build(
        make_dirty_docs_df(spark, texts), f"{tmp_path}/100% odd name"
    )
    matches, report = (
        search(index, make_items_df(spark, ITEMS))
        for search in (find_matches, contamination)
    )
    assert matches.isEmpty() and matches.sparkSession is report.sparkSession is spark
    assert_same_rows(
        report.select("doc_id", "n_words", "contaminated"),
        [(doc_id, 0, False) for doc_id in texts],
    )
    assert (spark.conf.getAll, spark.catalog.listTables()) == initial_state


def test_build_does_not_overwrite_existing_index(spark, tmp_path):
    PositionalIndex.build(make_dirty_docs_df(spark, {1: "one two"}), str(tmp_path))
    with pytest.raises(AnalysisException):
        PositionalIndex.build(make_dirty_docs_df(spark, {2: "three"}), str(tmp_path))
    postings = PositionalIndex.open(spark, str(tmp_path)).postings
    assert_same_rows(postings.select("doc_id", "position"), [(1, 0), (1, 1)])
