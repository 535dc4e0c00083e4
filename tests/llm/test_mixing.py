"""Tests that fitted sampling rates meet the domain targets, including for multi-domain documents."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm.domains import train_domain_model
from quayside.llm.mixing import fit_mixture, mixing_plan, resample
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import as_multiset

LABELS_SCHEMA = "doc_id LONG, domain STRING"
LANGUAGES = ["en"] * 7 + ["de"] * 2 + ["fr"]
DOMAINS = ("de", "en", "fr")


@pytest.fixture(scope="module")
def corpus(spark):
    """Return 1,500 monolingual (300 labelled) and 500 bilingual documents, with a trained domain model."""
    rng = Random(1)
    texts = [
        prose(rng, rng.randint(20, 120), LANGUAGES[doc_id % 10])
        for doc_id in range(1500)
    ]
    texts += [
        f"{prose(rng, 40, 'en')} {prose(rng, rng.randint(10, 60), 'de')}"
        for _ in range(500)
    ]
    labels = [(doc_id, LANGUAGES[doc_id % 10]) for doc_id in range(300)] + [
        (300, None),
        (None, "en"),
    ]
    docs = documents(spark, texts)
    return docs, train_domain_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))


def totals(plan, weight_col):
    return sum(
        row[weight_col] * row.tokens * np.array([*map(row.posteriors.get, DOMAINS)])
        for row in plan.collect()
    )


def test_posteriors_are_accurate_on_held_out_texts_and_soft_on_bilingual_texts(corpus):
    docs, model = corpus
    posteriors = model.posteriors(
        pa.array([row.text for row in sorted(docs.collect())])
    )
    assert [
        model.domains[domain_index]
        for domain_index in posteriors[300:1500].argmax(axis=1)
    ] == LANGUAGES * 120
    assert np.mean(posteriors[1500:].max(axis=1) < 0.9) > 0.3


@pytest.mark.parametrize(
    ("targets", "volume"), [((2, 1, 1), 1.0), ((6, 0.5, 3.5), 0.5)]
)
def test_expected_and_sampled_token_counts_match_targets(corpus, targets, volume):
    docs, model = corpus
    mixture = fit_mixture(
        docs, model, dict(zip((*DOMAINS, "unknown"), (*targets, 9))), volume=volume
    )
    plan = mixing_plan(docs, mixture)
    target_tokens = (
        np.array(targets)
        / sum(targets)
        * volume
        * sum(len(row.text.split()) for row in docs.collect())
    )
    assert totals(plan, "rate") == pytest.approx(mixture.expected)
    assert mixture.expected == pytest.approx(
        target_tokens, abs=1e-3 * target_tokens.sum()
    )
    assert totals(plan, "copies") == pytest.approx(
        target_tokens, abs=0.03 * target_tokens.sum()
    )
    assert all(
        0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in plan.collect()
    )


def test_infeasible_target_is_approximated_within_max_rate(corpus):
    docs, model = corpus
    mixture = fit_mixture(docs, model, {"fr": 1}, max_rate=2, max_steps=6)
    plan = mixing_plan(docs, mixture)
    assert {
        row.rate for row in plan.filter("doc_id < 1500 AND doc_id % 10 = 9").collect()
    } == {2}
    french_only_tokens = totals(
        plan.selectExpr("*", "if(doc_id < 1500 AND doc_id % 10 = 9, 2, 0) AS plain"),
        "plain",
    )
    available_tokens = totals(plan.selectExpr("*", "1 AS once"), "once")
    fitted_loss, baseline_loss = (
        sum(np.subtract(mixture.wanted, tokens) ** 2 / available_tokens)
        for tokens in (mixture.expected, french_only_tokens)
    )
    assert fitted_loss <= baseline_loss
    assert mixture.expected[2] < 0.3 * mixture.wanted[2]


def test_resampling_replicates_full_rows_according_to_plan(spark, corpus):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "ein sch ung"),
        (9, "eau aux"),
        (9, "eau aux"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id LONG, text STRING"),
        "rate",
        "copies",
        "tokens",
        "col",
    )
    mixture = fit_mixture(docs, corpus[1], {"en": 1, "fr": 1}, volume=2, max_steps=2)
    plan = mixing_plan(docs, mixture).collect()
    resampled = resample(docs.repartition(3), mixture)
    assert [row.tokens for row in plan] == [0, 0, 0, 1, 1, 3, 1, 200_000, 3, 2, 2]
    assert resampled.columns == docs.columns
    expected = [(row.doc_id, "clutter") for row in plan for _ in range(row.copies)]
    assert as_multiset(resampled.select("doc_id", "rate")) == as_multiset(expected)


def test_mixing_is_noop_without_labels_or_documents(spark, corpus):
    docs = documents(spark, ["a", None])
    empty_df = documents(spark, [])
    untrained_model = train_domain_model(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert as_multiset(
        resample(docs, fit_mixture(docs, untrained_model, {"en": 1}))
    ) == as_multiset(docs)
    assert (
        mixing_plan(empty_df, fit_mixture(empty_df, corpus[1], {"en": 1})).collect()
        == []
    )
