"""Test toxicity scoring, and check fuzzy matching against a reference edit distance. All posts are synthetic."""

import random
from functools import cache

from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_long_text,
    make_dirty_docs_df,
    assign_doc_ids,
    words,
)
from tests.support import make_df, tuples
from triplake.llm.levenshtein import FuzzyTrie
from triplake.llm.toxicity import Lexicon, ToxicityModel, train_toxicity_model

ABUSIVE = [
    "You are a numbskull.",
    "what a NUMSKUL you are",
    "Shut up, you d0lt!",
    "you nu*bskull",
    "you dlot",
    'He wrote "hello" and then you, dolt, wrote "bye".',
]
HARMLESS = [
    'She said "you numbskull" and left.',
    "The note read “what a dolt” in red.",
    "> you are a numbskull\nPlease be civil.",
    "The word dolt is an old one.",
    "Tighten the bolt, and mind the dolphins.",
    "You are not a dolt.",
]


@cache
def distance(left, right):
    if not left or not right:
        return len(left + right)
    costs = [distance(left[1:], right) + 1, distance(left, right[1:]) + 1]
    costs.append(distance(left[1:], right[1:]) + (left[0] != right[0]))
    if len(left) > 1 and left[:2] == right[1::-1]:
        costs.append(distance(left[2:], right[2:]) + 1)
    return min(costs)


def assess_texts(spark, model, texts):
    docs_df = make_dirty_docs_df(spark, assign_doc_ids(texts))
    rows = tuples(docs_df.select("text", model.assess("text")))
    assert len(rows) == docs_df.count()
    return dict(rows)


@examples(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.text("abc", min_size=1, max_size=6), st.integers(0, 2)),
    st.lists(st.text("abcd", min_size=1, max_size=7)),
)
def test_fuzzy_trie_matches_terms_within_max_edit_distance(max_edits, queries):
    trie = FuzzyTrie(max_edits)
    for word in queries:
        distances = {
            term: distance(term[1:], word[1:])
            for term in max_edits
            if term[0] == word[0]
        }
        assert trie.matches(word) == {
            term: edits for term, edits in distances.items() if edits <= max_edits[term]
        }


def test_flags_misspelled_abuse_but_not_quotations(spark):
    text_ending_in_abuse = make_long_text() + " you dolt, you numbskull"
    model = ToxicityModel(Lexicon.of(["Numbskull", "dolt"]))
    results = assess_texts(
        spark, model, [*ABUSIVE, *HARMLESS, *EDGE_CASE_TEXTS, text_ending_in_abuse]
    )
    assert {text for text, result in results.items() if result["score"] >= 0.5} == {
        *ABUSIVE,
        text_ending_in_abuse,
    }
    assert [(hit["word"], hit["term"]) for hit in results[ABUSIVE[1]]["hits"]] == [
        ("numskul", "numbskull")
    ]
    assert results[None] == results[""] == results["x"] and results[None]["hits"] == []


def test_learns_toxic_terms_but_not_benign_near_matches_or_words_from_duplicate_posts(
    spark,
):
    rng = random.Random(4)

    def make_post(*extra_words):
        return " ".join(
            rng.sample(
                [*words(rng, 60, vocabulary=3000), *extra_words], 60 + len(extra_words)
            )
        )

    texts = [
        (
            make_post("grelb", "snorvak", "grelb")
            if doc_id % 8 == 0
            else make_post("greld")
        )
        for doc_id in range(300)
    ]
    label_rows = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(299)] + [
        (0, 0),
        (None, 1),
        (299, None),
        (9999, 1),
    ]
    duplicated_post = make_post("snorvak", "teapot", "lantern")
    texts += [f"{duplicated_post} reply{i}" for i in range(30)]
    label_rows += [(doc_id, 1) for doc_id in range(300, 330)]
    labels_df = make_df(spark, label_rows, doc_id="bigint", toxic="int", fold="string")
    model = train_toxicity_model(
        make_dirty_docs_df(spark, dict(enumerate(texts))),
        labels_df,
        known_terms=["dolt"],
    )

    toxic_posts = [
        make_post("snorvak", "grelb"),
        make_post("snrovac", "grelbb", "gre1b"),
        make_post("dolt", "dolt"),
    ]
    results = assess_texts(
        spark,
        model,
        [
            *toxic_posts,
            make_post("teapot", "lantern"),
            make_post("greld", "greld", "greld"),
        ],
    )
    assert {text for text, result in results.items() if result["score"] >= 0.5} == set(
        toxic_posts
    )
