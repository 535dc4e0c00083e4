"""Shared training utilities for the small models: bounded sampling of labelled texts, and an Adam optimiser."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.texts import iter_text_chunks, sanitize_text

Weights = dict[str, np.ndarray]


def sample_labelled_features(
    docs: DataFrame,
    labels: DataFrame,
    key: str,
    text: str,
    label: str,
    max_rows: int,
    feature_fn: Callable[[pa.Array], pa.ListArray],
) -> pa.Table:
    """Collect the ``label`` and ``features`` of at most ``max_rows`` labelled documents, sampled by key hash.

    Features are computed on the executors. Labels that are null or have no matching document are dropped.
    Duplicate labels count once, and a key with several texts uses the first in sort order.
    """
    texts = docs.select(F.col(key).alias("key"), sanitize_text(text).alias("text"))
    valid_labels = (
        labels.select(F.col(key).alias("key"), F.col(label).alias("label"))
        .dropna()
        .distinct()
    )
    valid_labels = valid_labels.join(texts.select("key").distinct(), "key")
    sampled_labels = valid_labels.orderBy(F.xxhash64("key"), "key", "label").limit(
        max_rows
    )
    sample = (
        texts.join(F.broadcast(sampled_labels), "key")
        .groupBy("key", "label")
        .agg(F.min("text").alias("text"))
    )

    @F.arrow_udf("ARRAY<FLOAT>")
    def extract_features(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [feature_fn(chunk) for chunk in iter_text_chunks(batch)]
        )

    feature_table = sample.select(
        "key", "label", extract_features("text").alias("features")
    ).toArrow()
    return feature_table.sort_by([("key", "ascending"), ("label", "ascending")])


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def adam_minimise(
    weights: Weights, gradient_fn: Callable[[Weights], Weights], steps: int, rate: float
) -> Weights:
    """Optimise ``weights`` with Adam, decaying the learning rate linearly from ``rate`` to zero."""
    weights = {name: value.copy() for name, value in weights.items()}
    first_moment = dict.fromkeys(weights, 0)
    second_moment = dict.fromkeys(weights, 0)
    for step in range(1, steps + 1):
        for name, grad in gradient_fn(weights).items():
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * grad**2
            direction = (
                first_moment[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moment[name] / (1 - 0.999**step)) + 1e-8)
            )
            weights[name] -= rate * (1 - (step - 1) / steps) * direction
    return weights
