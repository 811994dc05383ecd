"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    mutate_words,
    make_long_text,
    make_dirty_docs_df,
    assign_doc_ids,
    words,
)
from tests.support import assert_same_rows, tuples
from triplake.llm import jaccard
from triplake.operators.joins import BROADCAST_LIMIT_SETTING


def shingles(text, n):
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[start : start + n])
        for start in range(max(len(tokens) - n + 1, bool(tokens)))
    )


def brute_force_similar_pairs(shingle_sets, threshold):
    for (left_id, left), (right_id, right) in combinations(
        sorted(shingle_sets.items()), 2
    ):
        overlap = len(left & right)
        union_size = len(left) + len(right) - overlap
        if overlap and Fraction(overlap, union_size) >= Fraction(str(threshold)):
            yield left_id, right_id, overlap, overlap / union_size


def reference_similarity_classes(texts, n, threshold):
    shingle_sets = {doc_id: shingles(text, n) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id, _, _ in brute_force_similar_pairs(shingle_sets, threshold):
        if components[left_id] is not components[right_id]:
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    ]


def make_borderline_texts(seed):
    """Generate near-threshold clusters, chained edits, prefixes, shared boilerplate and small-vocabulary texts."""
    rng, texts = random.Random(seed), []
    for size in (12, 40, 100, 300):
        original = words(rng, size)
        texts += [
            mutate_words(rng, original, rng.randrange(2 + size // 40))
            for _ in range(25)
        ]
    texts.append(words(rng, 150))
    for _ in range(40):
        texts.append(mutate_words(rng, texts[-1], 2))
    prefix_source = words(rng, 30)
    boilerplate = words(rng, 60)
    texts += [prefix_source[:size] for size in range(1, 31)]
    texts += [boilerplate + words(rng, rng.randrange(14)) for _ in range(40)]
    texts += [words(rng, rng.randrange(1, 60), vocabulary=3) for _ in range(60)]
    return [" ".join(text) for text in texts] + EDGE_CASE_TEXTS


@examples(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("aAé \n\0") | st.text("ab", min_size=7, max_size=40), min_size=1),
    st.integers(1, 4),
)
def test_hashing_preserves_shingle_set_sizes_and_overlaps(texts, n):
    hashes, offsets = jaccard.hash_ngram_sets(pa.array(["skipped", *texts]).slice(1), n)
    hashed = [set(hashes[start:end]) for start, end in zip(offsets, offsets[1:])]
    unhashed = [shingles(text, n) for text in texts]
    assert (offsets[1:] - offsets[:-1]).tolist() == list(map(len, unhashed))
    assert [len(a & b) for a, b in combinations(hashed, 2)] == [
        len(a & b) for a, b in combinations(unhashed, 2)
    ]


@pytest.mark.parametrize(("n", "threshold", "fragments"), [(3, 0.9, 8), (1, 0.5, 1)])
def test_similarity_classes_match_connected_components(spark, n, threshold, fragments):
    texts = assign_doc_ids(
        [*make_borderline_texts(n), make_long_text(), make_long_text() + " and more"]
    )
    result = jaccard.similarity_classes(
        make_dirty_docs_df(spark, texts), n, threshold, fragments
    )
    assert_same_rows(result, reference_similarity_classes(texts, n, threshold))


def test_similarity_classes_unchanged_with_small_tiles_and_broadcast_disabled(
    spark, settings
):
    settings(BROADCAST_LIMIT_SETTING, "0")
    texts = assign_doc_ids(make_borderline_texts(5))
    with mock.patch.object(jaccard, "_TILE_SIDE", 4):
        assert_same_rows(
            jaccard.similarity_classes(make_dirty_docs_df(spark, texts)),
            reference_similarity_classes(texts, 5, 0.8),
        )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = assign_doc_ids(make_borderline_texts(2))
    min_id_by_set = {
        shingles(texts[doc_id], 2): doc_id for doc_id in sorted(texts, reverse=True)
    }
    pairs, members = jaccard.find_similar_pairs(
        make_dirty_docs_df(spark, texts), n=2, threshold=0.75, fragments=3
    )
    assert_same_rows(
        pairs,
        brute_force_similar_pairs(
            {doc_id: grams for grams, doc_id in min_id_by_set.items()}, 0.75
        ),
    )
    shingle_sets = ((doc_id, shingles(text, 2)) for doc_id, text in texts.items())
    assert_same_rows(
        members,
        [
            (doc_id, len(grams), min_id_by_set[grams] if grams else doc_id)
            for doc_id, grams in shingle_sets
        ],
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark):
    rng = random.Random(3)
    pair_counts = []
    original_links = jaccard._FragmentJoin.links
    original = words(rng, 200)
    texts = assign_doc_ids(
        [" ".join(mutate_words(rng, original, 1) + words(rng, 1)) for _ in range(1000)]
    )

    def links_spy(join, pairs):
        pair_counts.append(pairs.distinct().count())
        return original_links(join, pairs)

    with mock.patch.object(jaccard._FragmentJoin, "links", links_spy):
        result = jaccard.similarity_classes(make_dirty_docs_df(spark, texts))
    assert {component for _, _, component in tuples(result)} == {min(texts)}
    assert sum(pair_counts) < 20 * len(texts)
