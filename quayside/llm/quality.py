"""Score document quality with attention-based multiple-instance learning.

Based on Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning" (ICML 2018). A document is a
bag of passages, and labels exist only at document level. A small network encodes each passage from its character,
word and repetition features. Gated attention weights the passages, and a logistic unit scores their weighted mean.
All three components are trained jointly, so a single bad passage can determine the score of a long document if the
labels support that. Scoring makes one pass over each full text and requires no shuffle.
"""

from string import ascii_lowercase, ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    lengths_to_offsets,
    flatten_list_array,
    parent_indices,
    element_positions,
    splitmix64,
    to_list_array,
)
from quayside.llm.learning import (
    Weights,
    sample_labelled_features,
    adam_minimise,
    sigmoid,
)
from quayside.llm.texts import (
    iter_text_chunks,
    split_words,
    get_text_buffers,
    sanitize_text,
)

PASSAGE_WORDS = 64

# Byte classes counted as features. The last three are UTF-8 continuation and lead bytes.
_BYTE_CLASSES = [
    *(
        chars.encode()
        for chars in (
            *punctuation,
            *ascii_lowercase,
            ascii_uppercase,
            digits,
            " ",
            "\n",
        )
    ),
    *(bytes(range(*bounds)) for bounds in ((0x80, 0xC0), (0xC0, 0xE0), (0xE0, 0x100))),
]
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES] for byte in range(256)], np.float32
)
_NUM_WORD_LENGTH_BINS = 16
_NUM_WORD_BUCKETS = 32
_NUM_FEATURES = len(_BYTE_CLASSES) + _NUM_WORD_LENGTH_BINS + _NUM_WORD_BUCKETS + 4

_ENCODER_DIM = 24
_ATTENTION_DIM = 12
_BATCH_SIZE = 96


class QualityModel(NamedTuple):
    """Standardisation parameters for the passage features, and the network weights."""

    centre: np.ndarray
    spread: np.ndarray
    weights: Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        return sigmoid(self._forward(texts).logit.astype(np.float64))

    def attention(self, text: str) -> np.ndarray:
        """Return the attention weight of each passage in the text."""
        return self._forward(pa.array([text])).attention

    def _forward(self, texts: pa.Array) -> "_Pass":
        features, bag_sizes = passage_features(texts)
        return _forward(self.weights, (features - self.centre) / self.spread, bag_sizes)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    key_col: str = "doc_id",
    text_col: str = "text",
    max_documents: int = 6000,
    max_passages: int = 32,
    steps: int = 800,
) -> QualityModel:
    """Train the network on ``docs`` with binary ``labels``.

    The training sample is capped at ``max_documents`` documents and ``max_passages`` evenly spaced passages per
    document. Labels other than 0 and 1 are ignored. With no labels, the model scores every text 0.5.
    """

    def featurise_bags(texts: pa.Array) -> pa.ListArray:
        features, bag_sizes = passage_features(texts)
        sample_sizes = np.minimum(bag_sizes, max_passages)
        bag_idx = parent_indices(sample_sizes)
        rows = (
            lengths_to_offsets(bag_sizes)[bag_idx]
            + element_positions(sample_sizes)
            * bag_sizes[bag_idx]
            // sample_sizes[bag_idx]
        )
        return to_list_array(
            features[rows].ravel(), lengths_to_offsets(sample_sizes) * _NUM_FEATURES
        )

    labels = labels.withColumn(label_col, F.col(label_col).cast("int")).filter(
        F.col(label_col).isin(0, 1)
    )
    sample = sample_labelled_features(
        docs, labels, key_col, text_col, label_col, max_documents, featurise_bags
    )
    values, lengths = flatten_list_array(sample["features"])
    return _fit(
        values.reshape(-1, _NUM_FEATURES),
        lengths // _NUM_FEATURES,
        sample["label"].to_numpy(),
        steps,
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add ``score_col``, a quality score in [0, 1] that depends only on the model and the full text.

    A null text or a text with no words is scored as a single empty passage. Identical texts get identical scores,
    empty input produces empty output, and an existing ``score_col`` column is overwritten.
    """
    return docs.withColumn(score_col, _make_score_udf(model)(sanitize_text(text_col)))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float, text_col: str = "text"
) -> DataFrame:
    """Return the rows whose :func:`score_quality` score is at least ``threshold``, without modifying them."""
    return docs.filter(_make_score_udf(model)(sanitize_text(text_col)) >= threshold)


def _make_score_udf(model: QualityModel):
    @F.arrow_udf("DOUBLE")
    def score(texts: pa.Array) -> pa.Array:
        # Round off floating-point noise that depends on the text's position in its batch.
        return pa.array(
            np.concatenate(
                [model.score(chunk) for chunk in iter_text_chunks(texts)]
            ).round(9)
        )

    # Mark as nondeterministic so the optimiser does not duplicate the UDF call in downstream filters.
    return score.asNondeterministic()


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts evenly into passages of up to 64 words; return per-passage features and per-text passage counts."""
    words, (data, text_offsets) = split_words(texts), get_text_buffers(texts)
    bag_sizes = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    text_idx = parent_indices(bag_sizes)
    passage_pos = element_positions(bag_sizes)
    word_offsets = (
        lengths_to_offsets(words.counts)[text_idx]
        + passage_pos * words.counts[text_idx] // bag_sizes[text_idx]
    )
    byte_offsets = np.where(
        passage_pos > 0,
        np.append(words.starts, 0)[word_offsets],
        text_offsets[text_idx],
    )
    n_words = np.diff(word_offsets, append=len(words.hashes))
    n_bytes = np.diff(byte_offsets, append=len(data))
    passage_idx = parent_indices(n_words)

    def bin_frequencies(
        values: np.ndarray, num_bins: int, totals: np.ndarray
    ) -> np.ndarray:
        flat_bins = np.repeat(np.arange(len(totals)) * num_bins, totals)
        flat_bins += values
        histogram = np.bincount(flat_bins, minlength=len(totals) * num_bins).reshape(
            -1, num_bins
        )
        return histogram / np.maximum(totals, 1)[:, None]

    def count_repeats(hashes: np.ndarray, scope: np.ndarray) -> np.ndarray:
        """Count the hashes in each passage that already occurred in the same scope."""
        index_bits = len(text_idx).bit_length()
        keys = np.sort(
            splitmix64(hashes) >> index_bits << index_bits | passage_idx.view(np.uint64)
        )
        passages = (keys & np.uint64((1 << index_bits) - 1)).view(np.int64)
        is_repeat = (keys[1:] >> index_bits == keys[:-1] >> index_bits) & (
            scope[passages[1:]] == scope[passages[:-1]]
        )
        return np.bincount(passages[1:][is_repeat], minlength=len(text_idx))

    def lag_hashes(offset: int) -> np.ndarray:
        return np.where(word_pos >= offset, np.roll(words.hashes, offset), 0)

    word_pos = element_positions(words.counts)
    repeat_counts = [
        np.bincount(
            passage_idx[words.hashes == lag_hashes(1)], minlength=len(text_idx)
        ),
        count_repeats(words.hashes, np.arange(len(text_idx))),
        count_repeats(words.hashes + 3 * lag_hashes(1) + 9 * lag_hashes(2), text_idx),
    ]
    feature_groups = [
        bin_frequencies(data, 256, n_bytes) @ _BYTE_CLASS_MATRIX,
        bin_frequencies(
            np.minimum(words.ends - words.starts, _NUM_WORD_LENGTH_BINS) - 1,
            _NUM_WORD_LENGTH_BINS,
            n_words,
        ),
        bin_frequencies(
            (words.hashes % _NUM_WORD_BUCKETS).view(np.int64),
            _NUM_WORD_BUCKETS,
            n_words,
        ),
        np.stack(repeat_counts, axis=1) / np.maximum(n_words, 1)[:, None],
        n_words[:, None] / PASSAGE_WORDS,
    ]
    return np.sqrt(np.hstack(feature_groups)).astype(np.float32), bag_sizes


class _Pass(NamedTuple):
    """Forward-pass activations: per-passage values, followed by per-bag values."""

    encoding: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logit: np.ndarray


def _forward(weights: Weights, features: np.ndarray, bag_sizes: np.ndarray) -> _Pass:
    bag_starts = lengths_to_offsets(bag_sizes)[:-1]
    bag_idx = parent_indices(bag_sizes)
    encoding = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoding @ weights["content"])
    gate = sigmoid(encoding @ weights["gate"])
    attention_logits = (content * gate) @ weights["attention"]
    attention = np.exp(
        attention_logits - np.maximum.reduceat(attention_logits, bag_starts)[bag_idx]
    )
    attention /= np.add.reduceat(attention, bag_starts)[bag_idx]
    pooled = np.add.reduceat(attention[:, None] * encoding, bag_starts)
    return _Pass(
        encoding,
        content,
        gate,
        attention,
        pooled,
        pooled @ weights["output"] + weights["output_bias"],
    )


def _backward(
    weights: Weights, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean cross-entropy loss."""
    encoding, content, gate, attention, pooled, logit = _forward(
        weights, features, bag_sizes
    )
    bag_idx = parent_indices(bag_sizes)
    d_logit = (sigmoid(logit) - labels) / len(labels)
    d_attention_logits = (
        d_logit[bag_idx]
        * attention
        * ((encoding - pooled[bag_idx]) @ weights["output"])
    )
    d_gated = d_attention_logits[:, None] * weights["attention"]
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoding = (d_logit[bag_idx] * attention)[:, None] * weights["output"]
    d_encoding += d_content @ weights["content"].T + d_gate @ weights["gate"].T
    d_encoding *= 1 - encoding**2
    return {
        "encoder": features.T @ d_encoding,
        "encoder_bias": d_encoding.sum(axis=0),
        "content": encoding.T @ d_content,
        "gate": encoding.T @ d_gate,
        "attention": d_attention_logits @ (content * gate),
        "output": d_logit @ pooled,
        "output_bias": d_logit.sum(keepdims=True),
    }


def _init_weights(rng: np.random.Generator) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 / np.sqrt(shape[0]), shape)

    return {
        "encoder": sample_normal(_NUM_FEATURES, _ENCODER_DIM),
        "encoder_bias": np.zeros(_ENCODER_DIM),
        "content": sample_normal(_ENCODER_DIM, _ATTENTION_DIM),
        "gate": sample_normal(_ENCODER_DIM, _ATTENTION_DIM),
        "attention": sample_normal(_ATTENTION_DIM),
        "output": np.zeros(_ENCODER_DIM),
        "output_bias": np.zeros(1),
    }


def _fit(
    features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray, steps: int
) -> QualityModel:
    rng = np.random.default_rng(0)
    if not len(labels):
        return QualityModel(
            np.zeros(_NUM_FEATURES), np.ones(_NUM_FEATURES), _init_weights(rng)
        )
    mean = features.mean(axis=0, dtype=float)
    scale = features.std(axis=0).astype(float) + 0.05
    bag_starts = lengths_to_offsets(bag_sizes)
    # Regularise more strongly when there are few labels. Only the encoder has enough weights to need it.
    weight_decay = 4 / len(labels)

    def compute_gradient(weights: Weights) -> Weights:
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        rows = np.repeat(bag_starts[batch], bag_sizes[batch]) + element_positions(
            bag_sizes[batch]
        )
        grads = _backward(
            weights, (features[rows] - mean) / scale, bag_sizes[batch], labels[batch]
        )
        return grads | {"encoder": grads["encoder"] + weight_decay * weights["encoder"]}

    return QualityModel(
        mean,
        scale,
        adam_minimise(_init_weights(rng), compute_gradient, steps, rate=0.02),
    )
