"""Test language identification against a pure-Python n-gram backoff model. All languages are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest
import regex

from tests.llm.corpora import EDGE_CASE_TEXTS, make_dirty_docs_df, assign_doc_ids
from tests.support import make_df, tuples
from triplake.llm.language import train_language_model

SYLLABLES = {"aa": "ka lo mi ta ne", "bb": "sch ung ei ta ör", "cc": "ше ло ka ei é"}


def random_sentence(rng, lang, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 5)))
        for _ in range(num_words)
    ).title()


def features(word, n):
    padded = f" {word} "
    return (
        [padded[start : start + n] for start in range(len(padded) - n + 1)]
        if n
        else [word]
    )


def build_reference_identifier(examples, max_gram, min_share):
    counts = defaultdict(Counter)
    for lang, text in examples:
        for word in regex.findall(r"[\pL\pM]+", (lang and text or "").lower()):
            for n in range(max_gram + 1):
                counts[n, lang].update(features(word, n))
    probs = defaultdict(lambda: defaultdict(dict))
    for (n, lang), feature_counts in counts.items():
        for feature, count in feature_counts.items():
            if count / feature_counts.total() >= min_share:
                probs[n][feature][lang] = count / feature_counts.total()
    oov_probs = {
        n: min(min(by_lang.values()) for by_lang in vocab.values()) / 2
        for n, vocab in probs.items()
    }

    def identify(text):
        if not regex.search(r"\pL", text or ""):
            return "und", 0.0
        scores = dict.fromkeys(SYLLABLES, 0.0)
        for word, freq in Counter(
            regex.findall(r"[\pL\pM]+", "".join(char.lower()[0] for char in text))
        ).items():
            for n in (0, *range(max_gram, 0, -1)):
                if matches := [
                    probs[n][feature]
                    for feature in features(word, n)
                    if feature in probs[n]
                ]:
                    for lang in scores:
                        scores[lang] += (
                            freq
                            * sum(
                                math.log(by_lang.get(lang, oov_probs[n]))
                                for by_lang in matches
                            )
                            / len(matches)
                        )
                    break
        best_lang = max(scores, key=scores.get)
        return best_lang, 1 / sum(
            math.exp(score - scores[best_lang]) for score in scores.values()
        )

    return identify


def make_training_df(spark, examples):
    return make_df(
        spark, examples, lang="string", text="string", word="string", count="string"
    )


def test_predictions_match_reference_backoff_model(spark):
    rng = random.Random(1)
    examples = [
        (lang, random_sentence(rng, lang, 60)) for lang in SYLLABLES for _ in range(4)
    ]
    examples += [examples[0], (None, "unlabelled words"), ("aa", None), ("dd", "1234")]
    model = train_language_model(
        make_training_df(spark, examples), max_gram=4, min_share=0.005
    )
    identify = build_reference_identifier(examples, max_gram=4, min_share=0.005)

    long_mixed_text = "Kalo mita. " * 200_000 + "Schung örei! " * 300_000
    texts = [
        random_sentence(rng, lang, rng.randint(1, 3))
        for lang in SYLLABLES
        for _ in range(30)
    ]
    docs = make_dirty_docs_df(
        spark,
        assign_doc_ids(
            [*texts, *EDGE_CASE_TEXTS, "«xkx»—xöx", "\u0301", long_mixed_text]
        ),
    )
    rows = tuples(docs.select("text", model.identify("text")))
    assert len(rows) == docs.count() and dict(rows)[long_mixed_text]["lang"] == "bb"
    for text, prediction in rows:
        lang, score = identify(text)
        assert prediction == {"lang": lang, "score": pytest.approx(score)}


def test_model_without_languages_predicts_undetermined(spark):
    model = train_language_model(make_training_df(spark, [(None, "words")]))
    assert tuples(
        make_training_df(spark, [("aa", "words")]).select(
            model.identify("text")["lang"]
        )
    ) == [("und",)]


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="min_share"):
        train_language_model(
            make_training_df(spark, [("aa", "some words")]), max_entries=3
        )
