"""Predict per-domain probabilities for documents with a classifier trained on labelled examples."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import flatten_list_array, to_list_array
from quayside.llm.learning import Weights, sample_labelled_features, adam_minimise
from quayside.llm.texts import get_text_buffers

_TRIGRAM_HASH_BITS = 10
_NUM_FEATURES = 1 << _TRIGRAM_HASH_BITS
_BATCH_SIZE = 256


class DomainModel(NamedTuple):
    """Softmax regression over the frequencies of hashed byte trigrams."""

    domains: tuple[str, ...]
    centre: np.ndarray
    weights: Weights

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per entry in ``domains``."""
        return _softmax(self.weights, _trigram_features(texts) - self.centre)


def train_domain_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label: str = "domain",
    key: str = "doc_id",
    text: str = "text",
    max_documents: int = 4000,
    steps: int = 300,
) -> DomainModel:
    """Fit a model on at most ``max_documents`` labelled documents. Its domains are the distinct labels in that sample."""

    def extract_features(texts: pa.Array) -> pa.ListArray:
        return to_list_array(
            _trigram_features(texts).ravel(), np.arange(len(texts) + 1) * _NUM_FEATURES
        )

    labels_df = labels_df.withColumn(label, F.col(label).cast("string"))
    sample = sample_labelled_features(
        docs_df, labels_df, key, text, label, max_documents, extract_features
    )
    domains, targets = np.unique(sample["label"].to_numpy(), return_inverse=True)
    weights = {
        "slopes": np.zeros((_NUM_FEATURES, len(domains))),
        "bias": np.zeros(len(domains)),
    }
    if not len(domains):
        return DomainModel((), np.zeros(_NUM_FEATURES), weights)
    feature_matrix = flatten_list_array(sample["features"])[0].reshape(
        -1, _NUM_FEATURES
    )
    feature_means = feature_matrix.mean(axis=0, dtype=float)
    rng = np.random.default_rng(0)

    def compute_gradient(params: Weights) -> Weights:
        batch_indices = rng.integers(len(targets), size=_BATCH_SIZE)
        inputs = feature_matrix[batch_indices] - feature_means
        error = (
            _softmax(params, inputs) - np.eye(len(domains))[targets[batch_indices]]
        ) / len(batch_indices)
        return {
            "slopes": inputs.T @ error + 0.05 / len(targets) * params["slopes"],
            "bias": error.sum(axis=0),
        }

    return DomainModel(
        tuple(domains),
        feature_means,
        adam_minimise(weights, compute_gradient, steps, rate=0.1),
    )


def _softmax(weights: Weights, features: np.ndarray) -> np.ndarray:
    logits = features @ weights["slopes"] + weights["bias"]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _trigram_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of hashed trigram frequencies, so that non-zero feature vectors have unit L2 norm."""
    data, offsets = get_text_buffers(texts)
    byte_windows = np.ndarray(
        len(data), "<u4", np.concatenate([data, np.zeros(4, np.uint8)]), strides=(1,)
    )
    trigram_hashes = (byte_windows << 8) * np.uint32(0x9E3779B1) >> (
        32 - _TRIGRAM_HASH_BITS
    )
    features = np.zeros((len(texts), _NUM_FEATURES), np.float32)
    for row, start, end in zip(features, offsets, offsets[1:] - 2):
        if start < end:
            row[:] = np.bincount(trigram_hashes[start:end], minlength=_NUM_FEATURES) / (
                end - start
            )
    return np.sqrt(features)
