"""Test substring deduplication against a reference implementation that indexes every window."""

import random
import re
from itertools import groupby
from unittest import mock

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    mutate_words,
    make_long_text,
    make_dirty_docs_df,
    assign_doc_ids,
    words,
)
from tests.support import tuples
from triplake.llm import passages
from triplake.operators.joins import BROADCAST_LIMIT_SETTING


def reference_passage_dedup(texts, window):
    seen = set()
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        tokens = data.split()
        ngrams = [
            b" ".join(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
        removed_runs = [
            list(positions)
            for is_removed, positions in groupby(
                range(len(tokens)), removed.__contains__
            )
            if is_removed
        ]
        spans = [
            {"start": positions[0], "end": positions[-1] + 1}
            for positions in removed_runs
        ]
        retained_words = (
            word
            for pos, word in enumerate(re.findall(rb"\S+\s*", data))
            if pos not in removed
        )
        yield doc_id, len(tokens), len(removed), spans, (
            re.match(rb"\s*", data)[0] + b"".join(retained_words)
        ).decode()


def make_overlapping_texts(window):
    """Generate texts with overlapping passages.

    Covers exact and near duplicates, excerpts around the window size, a shared passage, repetition within a
    document and a very small vocabulary.
    """
    rng = random.Random(window)
    source = words(rng, 1500)
    shared_passage = words(rng, window + 9)
    repeated_passage = words(rng, 2 * window)
    texts = [
        source,
        source,
        repeated_passage + repeated_passage,
        [word.upper() for word in source],
        *(mutate_words(rng, source, 12) for _ in range(6)),
    ]
    for _ in range(60):
        start = rng.randrange(len(source))
        excerpt = source[
            start : start + rng.choice([window - 1, window, window + 1, 400])
        ]
        texts.append(
            words(rng, rng.randrange(3))
            + excerpt
            + words(rng, rng.choice([0, 1, 300]))
            + shared_passage
        )
    for size in (window - 1, window):
        texts += [words(rng, size)] * 2
    texts += [words(rng, 80, vocabulary=2) for _ in range(20)]
    return [
        "".join(word + rng.choice("      \n\t") for word in text) for text in texts
    ] + EDGE_CASE_TEXTS


@pytest.mark.parametrize("window", [50, 1])
def test_removes_only_words_in_previously_seen_windows(spark, window):
    long_words_text = " ".join(f"{i}{'語' * 20_000}" for i in range(60))
    texts = assign_doc_ids(
        [
            *make_overlapping_texts(window),
            make_long_text(),
            make_long_text()[-9000:],
            long_words_text,
            f"{long_words_text}!",
        ]
    )
    result_df = passages.remove_repeated_passages(
        make_dirty_docs_df(spark, texts), window
    )
    assert sorted(tuples(result_df)) == list(reference_passage_dedup(texts, window))


def test_matches_reference_with_replicated_shards_and_broadcast_disabled(
    spark, settings
):
    settings(BROADCAST_LIMIT_SETTING, "0")
    texts = assign_doc_ids(make_overlapping_texts(7), seed=1)
    with mock.patch.object(passages, "_MAX_LOAD", 0.3):
        result_df = passages.remove_repeated_passages(
            make_dirty_docs_df(spark, texts), window=7, shard_chars=500
        )
    assert sorted(tuples(result_df)) == list(reference_passage_dedup(texts, 7))
