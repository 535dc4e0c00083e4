"""Tests for the quality classifier on held-out documents."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm import quality
from quayside.llm.quality import (
    PASSAGE_WORDS,
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id LONG, quality INT"


def make_document(rng, num_passages, spoilt=None):
    """Generate a synthetic document, corrupting the passage at index `spoilt` if given."""
    corrupted_passage = rng.choice(
        ["$$$ ".join(prose(rng, PASSAGE_WORDS).split()), f"{prose(rng, 2)} " * 32]
    )
    return " ".join(
        corrupted_passage if i == spoilt else prose(rng, PASSAGE_WORDS)
        for i in range(num_passages)
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents and a model trained on the first 400. Odd IDs have one corrupted passage out of up to 12."""
    rng = Random(1)
    passage_counts = [rng.randint(1, 12) for _ in range(600)]
    texts = [
        make_document(rng, count, rng.randrange(count) if doc_id % 2 else None)
        for doc_id, count in enumerate(passage_counts)
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(400)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (2, 7),
        (9999, 0),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "quality", "features")
    return docs, train_quality_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_held_out_accuracy(corpus):
    docs, model = corpus
    scored = score_quality(docs.filter("doc_id >= 400"), model).collect()
    assert (
        np.mean([(row.score >= 0.5) == (row.doc_id % 2 == 0) for row in scored]) >= 0.97
    )


def test_attention_finds_corrupted_passage_at_end_of_long_text(corpus):
    model = corpus[1]
    text = make_document(Random(2), 40, spoilt=39)
    assert model.attention(text).argmax() == 39
    assert (
        model.score(pa.array([text]))[0]
        < 0.5
        < model.score(pa.array([make_document(Random(2), 40)]))[0]
    )


def test_edge_case_scores_are_independent_of_batching(spark, corpus):
    model = corpus[1]
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS * 2), "score")
    scores = [
        row.score for row in score_quality(docs, model).orderBy("doc_id").collect()
    ]
    unbatched_scores = [
        model.score(pa.array([text or ""]))[0] for text in EDGE_CASE_TEXTS
    ]
    assert scores == pytest.approx(unbatched_scores * 2, abs=1e-8)
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)
    filtered = filter_by_quality(docs, model, threshold=scores[3])
    assert filtered.columns == docs.columns and filtered.count() == sum(
        score >= scores[3] for score in scores
    )


def test_score_defaults_to_one_half_without_labels(spark):
    model = train_quality_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert [
        row.score for row in score_quality(documents(spark, ["text"]), model).collect()
    ] == [0.5]
    assert score_quality(documents(spark, []), model).collect() == []


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    weights = {
        name: rng.normal(0, 0.2, value.shape)
        for name, value in quality._init_weights(rng).items()
    }
    features = rng.normal(size=(8, len(weights["encoder"])))
    counts = np.array([1, 3, 4])
    labels = np.array([1, 0, 1])

    def compute_loss(weight_overrides):
        logit = quality._forward(weights | weight_overrides, features, counts).logit
        return np.mean(np.logaddexp(0, logit) - labels * logit)

    for name, gradient in quality._backward(weights, features, counts, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)
