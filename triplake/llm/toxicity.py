"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

* **Lexicon.** A word's weight is the probability that it is abusive, given its toxic and clean document frequencies.
  A Levenshtein automaton over a trie of high-confidence terms raises the prior of similar words, so an unseen
  misspelling is flagged while a similar benign word that occurs in clean documents is not.
* **Context.** A hit is down-weighted if it is quoted, reported or negated, and up-weighted if it addresses the reader.
* **Score.** Logistic regression maps a document's highest-scoring window and its hit density to a probability.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.batches import (
    lists_from_offsets,
    map_batches,
    map_texts,
    cache_per_worker,
    to_python_strings,
    concat_ranges,
    apply_text_udf,
    iter_text_slices,
)
from triplake.llm.documents import broadcast_or_salted_join, document_texts
from triplake.llm.jaccard import hash_ngram_sets
from triplake.llm.levenshtein import FuzzyTrie
from triplake.llm.words import WordSpans, word_byte_mask
from triplake.workspace import materialize, scratch_folder

# English, German, French and Spanish cue words for reported speech, negation and second-person address.
REPORTING_WORDS = frozenset(
    "said says wrote writes called calling quoted quote word term slur insult "
    "sagte schrieb nannte wort dit écrit traité mot dijo escribió llamó palabra".split()
)
NEGATION_WORDS = frozenset(
    "not never no nobody isn aren wasn nicht nie kein keine pas jamais nunca ningún".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dein tu toi vous tú eres usted".split()
)

QUOTED_FACTOR = 0.15
REPORTED_FACTOR = 0.4
NEGATED_FACTOR = 0.5
SECOND_PERSON_FACTOR = 1.5
CONTEXT_WORDS = 4
WINDOW_WORDS = 200

_QUOTE_BYTES = 200
_OPENS_QUOTE = re.compile(r'(?:(?<!\w)"(?!\s)|[“„«])[^"“”»\n]*\Z')
_CLOSES_QUOTE = re.compile(r'[^"“”«»\n]*["“”»]')
_QUOTED_LINE = re.compile(r"\n *>[^\n]*\Z")
_WORD_BYTES = word_byte_mask(string.ascii_letters + string.digits)
_TOXIC_IF_TERM = 0.95
_EDIT_DISCOUNT = 0.8
_CONFIDENCE_THRESHOLD = 0.8
_MIN_WEIGHT = 0.1
_FOLDS = 4
_SKETCH_GRAMS = 12
_DEFAULT_COEFFICIENTS = (-3.0, 3.0, 1.5)


@dataclass(frozen=True)
class Lexicon:
    """Per-word log-likelihood ratios of being abusive (``evidence``) and the ``prior`` probability for any word."""

    evidence: Mapping[str, float]
    prior: float = 0.001

    @classmethod
    def of(cls, terms: Iterable[str]) -> Lexicon:
        """Build a lexicon from single words that are known to be abusive."""
        return cls({term.lower(): math.inf for term in terms})


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and logistic regression coefficients (``curve``): intercept, maximum window weight and hit density."""

    lexicon: Lexicon
    curve: tuple[float, float, float] = _DEFAULT_COEFFICIENTS

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the full text's toxicity probability (``score``) and the contributing ``hits``.

        Each hit has the ``word`` found, the lexicon ``term`` it matched and its context-adjusted ``weight``. A null or
        empty text gets the same score as any other text without hits.
        """
        get_matcher = cache_per_worker(lambda: _LexiconMatcher(self.lexicon))
        coefficients = np.array(self.curve)

        def assess_texts(texts: pa.Array) -> pa.Array:
            features, hits = get_matcher().scan(texts)
            return pa.StructArray.from_arrays(
                [_sigmoid(features @ coefficients), hits], ["score", "hits"]
            )

        return_type = "struct<score: double, hits: array<struct<word: string, term: string, weight: double>>>"
        return apply_text_udf(text, assess_texts, return_type)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Iterable[str] = (),
    expected_terms: int = 200,
    max_words: int = 20_000,
) -> ToxicityModel:
    """Train a lexicon and logistic regression on all documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    ``known_terms`` are abusive regardless of the labels, and about ``expected_terms`` more words are assumed to be. The
    lexicon keeps at most ``max_words`` terms and as many fuzzy matches. The regression is fitted on out-of-fold
    features: each document is scanned with a lexicon trained without it. Duplicates and near-duplicates count once.

    Null labels and ids are skipped, a duplicate id counts once and is toxic if any of its rows is, and other columns
    are ignored. With no labelled documents, the model has only the known terms and the default coefficients.
    """
    known_evidence = Lexicon.of(known_terms).evidence
    targets_df = (
        labels.filter(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    with scratch_folder(docs.sparkSession) as scratch_dir:
        texts_df = document_texts(docs)
        examples_df = broadcast_or_salted_join(
            texts_df,
            _drop_near_duplicates(
                broadcast_or_salted_join(
                    texts_df, materialize(targets_df, scratch_dir), "doc_id"
                ),
                scratch_dir,
            ),
            "doc_id",
        )
        examples_df = examples_df.select(
            F.pmod(F.xxhash64("doc_id"), F.lit(_FOLDS)).alias("fold"), "toxic", "text"
        )
        *fold_lexicons, lexicon = _train_lexicons(
            materialize(_word_counts(examples_df), scratch_dir),
            known_evidence,
            expected_terms,
            max_words,
        )
        return ToxicityModel(
            lexicon, _fit_logistic_regression(examples_df, fold_lexicons)
        )


def _sigmoid(logits):
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _tokenize(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase alphanumeric words. A masking symbol inside a word counts as a substituted letter."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), r"\b[!$*@]\b", "0")
    return WordSpans(
        pc.replace_substring_regex(normalized, r"[^\x00-\x7F\pL\pM\pN]", r" \0 "),
        _WORD_BYTES,
    )


def _drop_near_duplicates(examples_df: DataFrame, scratch_dir: str) -> DataFrame:
    """Drop near-duplicates of earlier examples with the same label, and return ``doc_id`` and ``toxic`` for the rest.

    Otherwise every rare word in a heavily duplicated toxic text would be learned as a term. Each text is sketched by
    its smallest word 5-gram hashes, and is kept if it has the lowest ``doc_id`` for more than two thirds of them.
    """

    def build_sketches(batch: pa.RecordBatch) -> Sequence:
        ngram_hashes, offsets = hash_ngram_sets(batch["text"], 5)
        sketch_sizes = np.minimum(np.diff(offsets), _SKETCH_GRAMS)
        repeated_docs = batch.select(["doc_id", "toxic"]).take(
            np.repeat(np.arange(len(batch)), sketch_sizes)
        )
        return (
            *repeated_docs.columns,
            np.repeat(sketch_sizes, sketch_sizes),
            ngram_hashes[concat_ranges(offsets[:-1], sketch_sizes)],
        )

    sketches_df = map_texts(
        examples_df,
        build_sketches,
        "doc_id bigint, toxic boolean, size int, gram bigint",
    )
    first_doc_aggs = F.min("doc_id").alias("doc_id"), F.min_by("size", "doc_id").alias(
        "size"
    )
    first_docs_df = sketches_df.groupBy("toxic", "gram").agg(*first_doc_aggs)
    deduplicated_df = (
        first_docs_df.groupBy("doc_id", "toxic", "size")
        .count()
        .filter(3 * F.col("count") > 2 * F.col("size"))
    )
    return materialize(deduplicated_df.select("doc_id", "toxic"), scratch_dir)


def _word_counts(examples_df: DataFrame) -> DataFrame:
    """Return the per-fold ``toxic`` and ``clean`` document frequencies of each ``word``."""

    def count_words(batch: pa.RecordBatch) -> Sequence:
        words = _tokenize(batch["text"])
        encoded = pc.dictionary_encode(words.strings())
        vocab_size = max(len(encoded.dictionary), 1)
        pair_keys = np.sort(
            words.text_numbers() * vocab_size + encoded.indices.to_numpy()
        )
        text_indices, word_ids = np.divmod(
            pair_keys[np.diff(pair_keys, prepend=-1) != 0], vocab_size
        )
        group_ids = batch["fold"].to_numpy() + _FOLDS * batch["toxic"].to_numpy(
            zero_copy_only=False
        )
        counts = np.bincount(
            group_ids[text_indices] * vocab_size + word_ids,
            minlength=2 * _FOLDS * vocab_size,
        )
        return encoded.dictionary, *counts.reshape(2 * _FOLDS, vocab_size)

    count_cols = {
        label: [f"{label}_{fold}" for fold in range(_FOLDS)]
        for label in ("clean", "toxic")
    }
    schema = ", ".join(
        [
            "word string",
            *(f"{name} bigint" for name in count_cols["clean"] + count_cols["toxic"]),
        ]
    )
    sum_aggs = (
        F.array(*map(F.sum, columns)).alias(label)
        for label, columns in count_cols.items()
    )
    return map_texts(examples_df, count_words, schema).groupBy("word").agg(*sum_aggs)


def _train_lexicons(
    counts_df: DataFrame,
    known_evidence: Mapping[str, float],
    expected_terms: int,
    max_words: int,
) -> list[Lexicon]:
    """Return one lexicon per fold, trained on the other folds, followed by one trained on all folds."""

    def sum_folds(label: str, excluded_fold: int = _FOLDS) -> Column:
        return sum(
            F.col(label)[fold] for fold in range(_FOLDS) if fold != excluded_fold
        )

    n_words, n_toxic, n_clean = counts_df.agg(
        F.count("*"), F.sum(sum_folds("toxic")), F.sum(sum_folds("clean"))
    ).first()
    if not n_toxic or not n_clean:
        return [Lexicon(known_evidence)] * (_FOLDS + 1)
    prior = min(expected_terms / n_words, 0.01)
    base_rate = n_toxic / (n_toxic + n_clean)
    term_rate = base_rate + _TOXIC_IF_TERM * (1 - base_rate)
    toxic_llr = math.log(term_rate / base_rate)
    clean_llr = math.log((1 - term_rate) / (1 - base_rate))
    evidence = F.array(
        *(
            sum_folds("toxic", fold) * toxic_llr + sum_folds("clean", fold) * clean_llr
            for fold in range(_FOLDS + 1)
        )
    )
    evidence_df = counts_df.select("word", evidence.alias("evidence"))

    def collect_top_words(condition: Column) -> dict[str, list[float]]:
        return dict(
            evidence_df.filter(condition)
            .orderBy(F.abs(F.col("evidence")[_FOLDS]).desc(), "word")
            .take(max_words)
        )

    terms = collect_top_words(
        F.array_max("evidence") >= _logit(_MIN_WEIGHT) - _logit(prior)
    )
    get_matcher = cache_per_worker(
        lambda: _LexiconMatcher(
            Lexicon(
                {term: max(llrs) for term, llrs in terms.items()} | known_evidence,
                prior,
            )
        )
    )
    is_fuzzy_match = apply_text_udf(
        "word",
        lambda words: pa.array(map(get_matcher().resembles, to_python_strings(words))),
        "boolean",
    )
    learned_evidence = terms | collect_top_words(is_fuzzy_match)
    evidence_by_fold = (
        {word: llrs[fold] for word, llrs in learned_evidence.items()}
        for fold in range(_FOLDS + 1)
    )
    return [Lexicon(evidence | known_evidence, prior) for evidence in evidence_by_fold]


def _fit_logistic_regression(
    examples_df: DataFrame, lexicons: list[Lexicon]
) -> tuple[float, float, float]:
    """Fit logistic regression on features binned in steps of 0.05, L2-regularized towards the default coefficients."""
    get_matchers = cache_per_worker(
        lambda: [_LexiconMatcher(lexicon) for lexicon in lexicons]
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for fold, matcher in enumerate(get_matchers()):
                for fold_batch in iter_text_slices(
                    [batch.filter(pc.equal(batch["fold"], fold))]
                ):
                    yield *(
                        np.round(20 * matcher.scan(fold_batch["text"])[0]) / 20
                    ).T, fold_batch["toxic"]

    features_df = map_batches(
        examples_df,
        extract_features,
        "one double, stretch double, density double, toxic boolean",
    )
    histogram = np.array(
        sorted(features_df.groupBy(features_df.columns).count().collect()), float
    ).reshape(-1, 5)
    inputs = histogram[:, :3]
    labels = histogram[:, 3]
    counts = histogram[:, 4]

    def compute_loss(coefficients: np.ndarray) -> float:
        return (
            counts @ np.logaddexp(0, (1 - 2 * labels) * (inputs @ coefficients))
            + np.sum((coefficients - _DEFAULT_COEFFICIENTS) ** 2) / 2
        )

    coefficients = np.array(_DEFAULT_COEFFICIENTS)
    for _ in range(30):
        predicted = _sigmoid(inputs @ coefficients)
        gradient = (
            inputs.T @ (counts * (predicted - labels))
            + coefficients
            - _DEFAULT_COEFFICIENTS
        )
        newton_step = np.linalg.solve(
            inputs.T * (counts * predicted * (1 - predicted)) @ inputs + np.eye(3),
            gradient,
        )
        coefficients = min(
            (coefficients - newton_step / 2**halvings for halvings in range(20)),
            key=compute_loss,
        )
    return tuple(coefficients.tolist())


class _LexiconMatcher:
    """Finds exact and fuzzy lexicon matches in texts."""

    def __init__(self, lexicon: Lexicon):
        self._evidence = lexicon.evidence
        self._prior = lexicon.prior
        self._weights = {
            word: _sigmoid(_logit(self._prior) + llr)
            for word, llr in self._evidence.items()
        }
        confident_terms = (
            term
            for term, weight in self._weights.items()
            if weight >= _CONFIDENCE_THRESHOLD
        )
        self._trie = FuzzyTrie(
            {term: min(len(term) // 4, 2) for term in confident_terms}
        )

    def resembles(self, word: str) -> bool:
        """Return whether the word is within the allowed edit distance of a high-confidence term."""
        return bool(self._trie.matches(word))

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the logistic regression features and the lexicon hits of each text."""
        words = _tokenize(texts)
        vocabulary, word_ids = words.vocabulary()
        matches = list(map(self._judge, vocabulary))
        hit_positions = np.flatnonzero(
            np.array([match is not None for match in matches], bool)[word_ids]
        )
        hit_offsets = np.searchsorted(hit_positions, words.bounds)
        features = np.zeros((len(texts), 3)) + [1, 0, 0]
        hits = []
        for text_idx in np.flatnonzero(np.diff(hit_offsets)):
            positions = hit_positions[hit_offsets[text_idx] : hit_offsets[text_idx + 1]]
            for position in positions:
                term, weight = matches[word_ids[position]]
                weight *= _context_factor(
                    words,
                    text_idx,
                    position,
                    lambda span: [vocabulary[word_id] for word_id in word_ids[span]],
                )
                hits.append((vocabulary[word_ids[position]], term, weight))
            prefix_sums = np.cumsum(
                [0, *(weight for _, _, weight in hits[hit_offsets[text_idx] :])]
            )
            max_window_weight = np.max(
                prefix_sums[np.searchsorted(positions, positions + WINDOW_WORDS)]
                - prefix_sums[:-1]
            )
            features[text_idx, 1:] = np.log1p(
                [
                    max_window_weight,
                    100 * prefix_sums[-1] / max(words.counts[text_idx], 50),
                ]
            )
        hit_type = pa.struct(
            {"word": pa.string(), "term": pa.string(), "weight": pa.float64()}
        )
        return features, lists_from_offsets(pa.array(hits, hit_type), hit_offsets)

    def _judge(self, word: str) -> tuple[str, float] | None:
        """Return the word's matching term and weight, or None if the word is benign."""
        fuzzy_matches = self._trie.matches(word)
        if not fuzzy_matches and word not in self._evidence:
            return None
        priors = [
            (self._weights[term] * _EDIT_DISCOUNT**edits, term)
            for term, edits in fuzzy_matches.items()
            if edits
        ]
        prior, term = max([(self._prior, word), *priors])
        weight = _sigmoid(_logit(prior) + self._evidence.get(word, 0.0))
        return (
            (word if word in fuzzy_matches else term, weight)
            if weight >= _MIN_WEIGHT
            else None
        )


def _context_factor(
    words: WordSpans,
    text_idx: int,
    position: int,
    get_words: Callable[[slice], list[str]],
) -> float:
    """Return the context-based weight multiplier for the word at ``position``."""
    before = get_words(
        slice(max(words.bounds[text_idx], position - CONTEXT_WORDS), position)
    )
    after = get_words(
        slice(
            position + 1, min(words.bounds[text_idx + 1], position + 1 + CONTEXT_WORDS)
        )
    )
    factor = QUOTED_FACTOR if _is_quoted(words, text_idx, position) else 1.0
    if not REPORTING_WORDS.isdisjoint(before):
        factor *= REPORTED_FACTOR
    if not NEGATION_WORDS.isdisjoint(before):
        factor *= NEGATED_FACTOR
    return (
        SECOND_PERSON_FACTOR
        if factor == 1 and not SECOND_PERSON_WORDS.isdisjoint(before + after)
        else factor
    )


def _is_quoted(words: WordSpans, text_idx: int, position: int) -> bool:
    """Return whether the word is inside quotation marks or on a quoted reply line (starting with ``>``)."""
    (text_start, text_end), start, end = (
        words.offsets[text_idx : text_idx + 2],
        words.starts[position],
        words.ends[position],
    )
    left = (
        words.data[max(text_start, start - _QUOTE_BYTES) : start]
        .tobytes()
        .decode(errors="ignore")
    )
    right = (
        words.data[end : min(text_end, end + _QUOTE_BYTES)]
        .tobytes()
        .decode(errors="ignore")
    )
    if start - text_start <= _QUOTE_BYTES:
        left = f"\n{left}"
    return bool(
        _QUOTED_LINE.search(left)
        or (_CLOSES_QUOTE.match(right) and _OPENS_QUOTE.search(left))
    )
