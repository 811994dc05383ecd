"""Test the byte-level CNN's forward pass, gradients and training on synthetic prose and low-quality text."""

import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, make_dirty_docs_df, assign_doc_ids
from tests.support import make_df, tuples
from triplake.llm import quality
from triplake.llm.quality import (
    CHUNK_BYTES,
    CHUNK_STRIDE,
    FILTER_WIDTH,
    ByteConvNet,
    train_quality_model,
)

SIZES = (0, 3, CHUNK_BYTES, CHUNK_BYTES + 1, 500, 5000)
TEXTS = [
    *("".join(random.Random(size).choices("abcdefgh .!", k=size)) for size in SIZES),
    "over and " * 20,
]


def prose(pick, size):
    return (
        " ".join(
            "".join(pick.choices("etaoinshr", k=pick.randint(1, 8)))
            for _ in range(size)
        )
        + "."
    )


def junk(pick, size):
    noise_template = pick.choice(["{0}$$$ ", "{0} | ", "{0}!! ", "{0} " * 20])
    return "".join(map(noise_template.format, prose(pick, size).split()))


def reference_symbols(chunk):
    def is_repeated_ngram(end):
        return any(
            chunk[end - 8 : end] == chunk[end - 8 - lag : end - lag]
            for lag in range(13, min(25, end - 7))
        )

    return [
        257 if is_repeated_ngram(end) else byte for end, byte in enumerate(chunk, 1)
    ] + [256] * (CHUNK_BYTES - len(chunk))


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    weights = ByteConvNet.untrained(rng).weights
    return ByteConvNet(
        {
            name: values + rng.normal(0, 0.05, values.shape)
            for name, values in weights.items()
        }
    )


def test_probabilities_match_reference_forward_pass(network):
    weights, expected = network.weights, []
    for data in map(str.encode, TEXTS):
        last_start = max(len(data) - CHUNK_BYTES, 0)
        logits = []
        for start in [*range(0, last_start, CHUNK_STRIDE), last_start]:
            embedded = weights["embedding"][
                reference_symbols(data[start : start + CHUNK_BYTES])
            ]
            windows = [
                embedded[pos : pos + FILTER_WIDTH].ravel()
                for pos in range(CHUNK_BYTES - FILTER_WIDTH + 1)
            ]
            pooled = np.max([weights["filters"] @ window for window in windows], axis=0)
            logits.append(
                np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
                @ weights["output"]
            )
        expected.append(1 / (1 + np.exp(-np.mean(logits) - weights["output_bias"][0])))
    assert network.probabilities(pa.array(TEXTS)) == pytest.approx(expected)


def test_gradients_match_finite_differences(network):
    texts = pa.array(TEXTS)
    labels = np.array([0, 1, 1, 0, 1, 0, 0])
    epsilon = 1e-7

    def compute_loss(name, delta):
        probabilities = ByteConvNet(
            {**network.weights, name: network.weights[name] + delta}
        ).probabilities(texts)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in network.gradients(texts, labels).items():
        direction = np.random.default_rng(1).normal(size=gradient.shape)
        derivative = (
            compute_loss(name, epsilon * direction)
            - compute_loss(name, -epsilon * direction)
        ) / (2 * epsilon)
        assert np.sum(gradient * direction) == pytest.approx(derivative, rel=1e-4), name


def test_classifies_quality_using_full_text(spark):
    rng = random.Random(2)
    texts = [
        generate(rng, rng.randint(10, 150))
        for _ in range(100)
        for generate in (junk, prose)
    ]
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(120)] + [
        (1, 1),
        (None, 0),
        (150, None),
        (9999, 1),
    ]
    labels_df = make_df(
        spark, label_rows, doc_id="bigint", quality="int", label="string"
    )
    model = train_quality_model(
        make_dirty_docs_df(spark, dict(enumerate(texts))), labels_df, steps=150
    )

    mostly_noisy_text = prose(rng, 2000) + (junk(rng, 4000) * 100)[:3_000_000]
    docs_df = make_dirty_docs_df(
        spark, assign_doc_ids([*texts[120:], *EDGE_CASE_TEXTS, mostly_noisy_text])
    )
    rows = tuples(docs_df.select("text", model.score("text")))
    scores = dict(rows)
    assert len(rows) == docs_df.count() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [round(scores[text]) for text in texts[120:]] == [0, 1] * 40
    assert scores[mostly_noisy_text] < 0.5 and scores[None] == pytest.approx(scores[""])


@pytest.mark.parametrize(
    ("bound", "n_texts"), [({"max_rows": 7}, 7), ({"max_bytes": 550}, 5)]
)
def test_training_sample_respects_size_limits(spark, bound, n_texts):
    docs_df = spark.range(50).selectExpr(
        "id AS doc_id", "repeat('x', 100) AS text", "1 AS quality"
    )
    with mock.patch.object(quality, "fit") as mock_fit:
        train_quality_model(docs_df, docs_df, **bound)
    assert mock_fit.call_args.args[0].to_pylist() == ["x" * 100] * n_texts


def test_scores_default_to_half_without_labels():
    assert set(
        quality.fit(pa.array([], pa.string()), np.array([])).probabilities(
            pa.array(TEXTS)
        )
    ) == {0.5}
