"""Resample a corpus to match target token shares per domain, given soft domain membership.

A document with ``t`` tokens and domain posteriors ``p``, sampled at rate ``r``, adds ``r * t * p`` to the domains'
expected totals. Projected gradient descent fits one rate per document, between 0 and an upper bound, to minimise the
squared difference between those totals and the targets. Each domain's error is scaled by its available tokens.

A document's gradient is its posteriors times one small vector, the weighted residual. Its rate after any number
of steps can therefore be recomputed from its posteriors and the residual history. Each step is one distributed sum
over all documents; rates are never collected, rewritten or joined back, and the texts are not shuffled.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import flatten_list_array, to_list_array
from quayside.llm.domains import DomainModel
from quayside.llm.frames import unwrap_row, wrap_row
from quayside.llm.texts import count_words, iter_text_chunks, sanitize_text
from quayside.session import checkpoint, releasing_checkpoints

_MEMBERSHIP_SCHEMA = "STRUCT<tokens: BIGINT, posteriors: ARRAY<DOUBLE>, rate: DOUBLE>"

# Keeps the residual weights finite when domains are indistinguishable.
_RIDGE_PENALTY = 0.01


class Mixture(NamedTuple):
    """Fitted sampling rates, with the target (``wanted``) and ``expected`` token counts per model domain."""

    model: DomainModel
    first_rate: float
    max_rate: float
    residuals: tuple[np.ndarray, ...] = ()
    wanted: tuple[float, ...] = ()
    expected: tuple[float, ...] = ()

    def rates(self, posteriors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replay gradient descent and return each document's sampling rate and its momentum lookahead value."""
        rates = lookahead = np.full(
            len(posteriors), min(self.first_rate, self.max_rate), float
        )
        for step, residual in enumerate(self.residuals):
            prev_rates = rates
            rates = np.clip(lookahead - posteriors @ residual, 0, self.max_rate)
            lookahead = rates + step / (step + 3) * (rates - prev_rates)
        return rates, lookahead


@releasing_checkpoints()
def fit_mixture(
    docs: DataFrame,
    model: DomainModel,
    targets: Mapping[str, float],
    text: str = "text",
    volume: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> Mixture:
    """Fit sampling rates that yield ``volume`` times the corpus tokens in expectation, in proportion to ``targets``.

    Tokens are whitespace-separated words. A domain missing from ``targets`` has a target of zero. Shares of domains
    unknown to the model are redistributed among the others; if all are unknown, rates are uniform. Iteration stops
    when every domain total is within ``tolerance`` (a fraction of the overall total) of its target, or the totals
    stop changing. Targets that are infeasible given ``max_rate`` or the corpus are approximated as closely as
    possible, and ``expected`` reports the resulting totals.
    """
    if min([volume, max_rate, *targets.values()]) < 0:
        raise ValueError("Targets, the volume and the highest rate cannot be negative")
    mixture = Mixture(model, volume, max_rate)
    shares = np.array([targets.get(domain, 0) for domain in model.domains], float)
    if not shares.any():
        return mixture
    memberships = checkpoint(
        docs.select(_predict_membership(mixture, text).alias("of")).select(
            "of.tokens", "of.posteriors"
        )
    )

    gram_matrix = _sum_tokens_by_domain(
        memberships, len(shares), len(shares), lambda posteriors: posteriors.T
    )
    if not gram_matrix.any():
        return mixture
    target_tokens = shares / shares.sum() * volume * gram_matrix.sum()
    # With these weights the loss has a curvature of at most 1, so a step size of 1 is stable and nearly exact.
    weights = np.linalg.pinv(
        gram_matrix + _RIDGE_PENALTY * np.diag(gram_matrix.sum(axis=1) + target_tokens)
    )

    prev_expected = np.inf
    abs_tolerance = tolerance * target_tokens.sum()
    for step in range(max_steps + 1):
        expected, lookahead = _sum_tokens_by_domain(
            memberships, 2, len(shares), mixture.rates
        )
        max_error = np.abs(expected - target_tokens).max()
        max_change = np.abs(expected - prev_expected).max()
        if (
            step == max_steps
            or max_error <= abs_tolerance
            or max_change <= abs_tolerance / 10
        ):
            break
        mixture = mixture._replace(
            residuals=(*mixture.residuals, weights @ (lookahead - target_tokens))
        )
        prev_expected = expected
    return mixture._replace(wanted=tuple(target_tokens), expected=tuple(expected))


def mixing_plan(
    docs: DataFrame,
    mixture: Mixture,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``tokens``, ``posteriors`` by domain, sampling ``rate``, and number of sampled ``copies``.

    The rate is rounded up or down using a hash of key, text and ``seed``, so retries and duplicate rows get the same
    count. A null or empty text has zero tokens, and is sampled at the rate given by its posteriors as usual. Null
    keys are allowed. Empty input gives an empty result, and existing columns with these four names are overwritten.
    """
    sampled = _sample_copy_counts(docs, mixture, key, text, seed)
    posteriors = F.map_from_arrays(
        F.lit(list(mixture.model.domains)).cast("array<string>"), "of.posteriors"
    )
    sampled = sampled.withColumns(
        {
            "tokens": F.col("of.tokens"),
            "posteriors": posteriors,
            "rate": F.col("of.rate"),
        }
    )
    return unwrap_row(sampled, "tokens", "posteriors", "rate", "copies")


def resample(
    docs: DataFrame,
    mixture: Mixture,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Return each row unchanged, repeated by the number of ``copies`` that :func:`mixing_plan` assigns it."""
    sampled = _sample_copy_counts(docs, mixture, key, text, seed)
    return unwrap_row(
        sampled.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    )


def _sample_copy_counts(
    docs: DataFrame, mixture: Mixture, key: str, text: str, seed: int
) -> DataFrame:
    uniform_draw = F.shiftrightunsigned(F.xxhash64(key, text, F.lit(seed)), 11) / float(
        1 << 53
    )
    with_rates = wrap_row(
        docs, of=_predict_membership(mixture, text), chance=uniform_draw
    )
    return with_rates.withColumn(
        "copies", F.floor(F.col("of.rate") + F.col("chance")).cast("int")
    )


def _predict_membership(mixture: Mixture, text: str) -> Column:
    @F.arrow_udf(_MEMBERSHIP_SCHEMA)
    def predict_batch(texts: pa.Array) -> pa.Array:
        chunk_results = [
            (count_words(chunk), mixture.model.posteriors(chunk))
            for chunk in iter_text_chunks(texts)
        ]
        tokens, posteriors = map(np.concatenate, zip(*chunk_results))
        posterior_lists = to_list_array(
            posteriors.ravel(), np.arange(len(texts) + 1) * posteriors.shape[1]
        )
        columns = {
            "tokens": tokens,
            "posteriors": posterior_lists,
            "rate": mixture.rates(posteriors)[0],
        }
        return pa.record_batch(columns).to_struct_array()

    # Mark the UDF nondeterministic so that Spark does not duplicate the call into each downstream filter.
    return predict_batch.asNondeterministic()(sanitize_text(text))


def _sum_tokens_by_domain(
    memberships: DataFrame, num_weightings: int, num_domains: int, weight_fn: Callable
) -> np.ndarray:
    """Sum tokens per domain over all documents, with one result row per weighting returned by ``weight_fn``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_weightings, num_domains))
        for batch in batches:
            posteriors = flatten_list_array(batch["posteriors"])[0].reshape(
                -1, num_domains
            )
            sums += (
                np.array(weight_fn(posteriors)) * batch["tokens"].to_numpy()
            ) @ posteriors
        yield pa.record_batch({"cell": np.arange(sums.size), "tokens": sums.ravel()})

    sums = dict(
        memberships.mapInArrow(sum_partition, "cell BIGINT, tokens DOUBLE")
        .groupBy("cell")
        .sum("tokens")
        .collect()
    )
    return np.array(
        [sums.get(cell, 0.0) for cell in range(num_weightings * num_domains)]
    ).reshape(num_weightings, num_domains)
