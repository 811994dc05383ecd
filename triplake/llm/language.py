"""Word-based language identification with backoff to progressively shorter character n-grams.

In-vocabulary words are scored by their log frequency in each language. Out-of-vocabulary words are padded with spaces
and get the mean score of their longest known n-grams (Jauhiainen, Lindén and Jauhiainen, "HeLI, a
word-based backoff method for language identification", 2016). Words are lowercased runs of letters and marks.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.batches import (
    offsets_from_counts,
    map_batches,
    map_texts,
    cache_per_worker,
    concat_ranges,
    iter_row_blocks,
    apply_text_udf,
)
from triplake.llm.documents import broadcast_or_salted_join, text_or_empty
from triplake.llm.words import WordSpans, rolling_hashes, word_byte_mask
from triplake.workspace import materialize, scratch_folder

UNDETERMINED = "und"

_WHOLE_WORD = 0
_LETTERS = word_byte_mask(string.ascii_letters)
_WORDS_PER_BLOCK = 100_000
_UNSEEN_DISCOUNT = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """Relative frequency (``share``) of each hashed ``feature`` per ``lang`` and ``size``. Size 0 means whole words."""

    shares: pa.Table

    def identify(self, text: Column | str) -> Column:
        """Return a struct with the most likely ``lang`` of the whole text and its posterior probability, ``score``.

        Returns ``UNDETERMINED`` with a score of 0 if the text is null or has no letters, or if the model is empty.
        Ties are broken by language name in ascending order.
        """
        get_identifier = cache_per_worker(lambda: _LanguageIdentifier(self.shares))
        return apply_text_udf(
            text,
            lambda texts: get_identifier().identify(texts),
            "struct<lang: string, score: double>",
        )


def train_language_model(
    docs: DataFrame,
    max_gram: int = 5,
    min_share: float = 5e-6,
    max_entries: int = 5_000_000,
) -> LanguageModel:
    """Train a model by counting the words and n-grams of up to ``max_gram`` characters in ``text``, per ``lang``.

    Features whose relative frequency within their language and size is below ``min_share`` are pruned, so the model
    doesn't grow with the corpus. Raises ``ValueError`` if more than ``max_entries`` remain. Rows with a null language
    or text are ignored, duplicate rows are counted each time, and empty input gives an empty model.
    """
    labelled = docs.where(F.col("lang").isNotNull()).select(
        "lang", text_or_empty("text").alias("text")
    )
    total_count = F.sum("count").alias("count")
    word_counts = map_texts(
        labelled, _count_words, "lang string, word string, count bigint"
    )
    word_counts = word_counts.groupBy("lang", "word").agg(total_count)
    schema = "lang string, size int, feature bigint, count bigint"
    features = map_batches(
        word_counts, lambda batches: _count_features(batches, max_gram), schema
    )
    with scratch_folder(docs.sparkSession) as folder:
        counts = materialize(
            features.groupBy("lang", "size", "feature").agg(total_count), folder
        )
        totals = counts.groupBy("lang", "size").agg(F.sum("count").alias("total"))
        shares = broadcast_or_salted_join(counts, totals, "lang", "size").withColumn(
            "share", F.col("count") / F.col("total")
        )
        frequent_features = shares.where(F.col("share") >= min_share).select(
            "lang", "size", "feature", "share"
        )
        if frequent_features.count() > max_entries:
            raise ValueError(
                f"the model would have over {max_entries} entries; raise min_share or max_entries"
            )
        return LanguageModel(frequent_features.toArrow())


def _tokenize_words(texts: pa.Array) -> WordSpans:
    return WordSpans(
        pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM]", " ")),
        _LETTERS,
    )


def _features(words: Sequence[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all features of the given size, and the index of each feature's source word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    code_points = np.frombuffer(f" {'  '.join(words)} ".encode("utf-32-le"), np.uint32)
    starts = offsets_from_counts(lengths)[:-1]
    if size == _WHOLE_WORD:
        return rolling_hashes(code_points, starts, lengths), np.arange(len(words))
    counts = np.maximum(lengths - size + 1, 0)
    return rolling_hashes(code_points, concat_ranges(starts, counts), size), np.repeat(
        np.arange(len(words)), counts
    )


def _count_words(rows: pa.RecordBatch) -> Sequence:
    words = _tokenize_words(rows["text"])
    pairs = pa.table(
        {
            "lang": rows["lang"].take(words.text_numbers()),
            "word": words.strings().cast(pa.string()),
        }
    )
    word_counts = pairs.group_by(["lang", "word"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return [
        word_counts[name].combine_chunks() for name in ("lang", "word", "count_all")
    ]


def _count_features(
    batches: Iterator[pa.RecordBatch], max_gram: int
) -> Iterator[Sequence]:
    for block in iter_row_blocks(batches, _WORDS_PER_BLOCK):
        for lang, rows in block.to_pandas().groupby("lang"):
            words = rows["word"].tolist()
            counts = rows["count"].to_numpy()
            for size in range(max_gram + 1):
                hashes, word_ids = _features(words, size)
                codes, unique_hashes = pd.factorize(hashes)
                totals = np.bincount(codes, counts[word_ids]).astype(np.int64)
                yield pa.repeat(lang, len(unique_hashes)), np.full(
                    len(unique_hashes), size
                ), unique_hashes, totals


class _LogLikelihoodRatios:
    """Per-language log-likelihood ratios for features of one size, relative to an unseen feature."""

    def __init__(self, entries: pd.DataFrame, n_languages: int):
        entries = entries.sort_values(["feature", "lang"])
        features, self._firsts, self._counts = np.unique(
            entries["feature"], return_index=True, return_counts=True
        )
        self._features = pd.Index(features)
        self._n_languages = n_languages
        self._languages = entries["lang"].to_numpy()
        self._gains = np.log(
            entries["share"] / (_UNSEEN_DISCOUNT * entries["share"].min())
        ).to_numpy()

    def mean_by_word(
        self, hashes: np.ndarray, word_ids: np.ndarray, n_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's mean ratio per language over its known features, and a mask of words that have any."""
        feature_ids = self._features.get_indexer(hashes)
        feature_ids, word_ids = (
            feature_ids[feature_ids >= 0],
            word_ids[feature_ids >= 0],
        )
        entry_ids = concat_ranges(self._firsts[feature_ids], self._counts[feature_ids])
        flat_indices = (
            np.repeat(word_ids, self._counts[feature_ids]) * self._n_languages
            + self._languages[entry_ids]
        )
        sums = np.bincount(
            flat_indices, self._gains[entry_ids], n_words * self._n_languages
        )
        n_known = np.bincount(word_ids, minlength=n_words)
        return (
            sums.reshape(n_words, self._n_languages) / np.maximum(n_known, 1)[:, None],
            n_known > 0,
        )


class _LanguageIdentifier:
    """A language model indexed for feature lookups at inference time."""

    def __init__(self, shares: pa.Table):
        entries = shares.to_pandas()
        entries["lang"], languages = pd.factorize(entries["lang"], sort=True)
        self._names = list(languages)
        ratios_by_size = {
            size: _LogLikelihoodRatios(rows, len(languages))
            for size, rows in entries.groupby("size")
        }
        self._backoff = sorted(
            ratios_by_size.items(),
            key=lambda level: (level[0] != _WHOLE_WORD, -level[0]),
        )

    def identify(self, texts: pa.Array) -> pa.Array:
        best = np.full(len(texts), len(self._names))
        score = np.zeros(len(texts))
        if self._names:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            log_scores = self._text_scores(texts)[has_letter]
            best[has_letter] = log_scores.argmax(1)
            score[has_letter] = 1 / np.exp(
                log_scores - log_scores.max(1, keepdims=True)
            ).sum(1)
        return pa.StructArray.from_arrays(
            [pa.array([*self._names, UNDETERMINED]).take(best), score],
            ["lang", "score"],
        )

    def _text_scores(self, texts: pa.Array) -> np.ndarray:
        words = _tokenize_words(texts)
        (vocabulary, vocab_ids), text_ids = words.vocabulary(), words.text_numbers()
        scores, pending = np.zeros((len(vocabulary), len(self._names))), np.arange(
            len(vocabulary)
        )
        for size, ratios in self._backoff:
            hashes, word_ids = _features(
                [vocabulary[vocab_id] for vocab_id in pending.tolist()], size
            )
            scores[pending], is_known = ratios.mean_by_word(
                hashes, word_ids, len(pending)
            )
            pending = pending[~is_known]
        return np.column_stack(
            [
                np.bincount(text_ids, lang_scores[vocab_ids], len(texts))
                for lang_scores in scores.T
            ]
        )
