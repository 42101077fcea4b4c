"""Document quality classifier: a two-layer network over pooled random-indexing vectors, with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm.fitting import (
    fit_logistic,
    sample_labelled_docs,
    sigmoid,
    smooth_labels,
)
from tastemill.llm.frames import map_texts
from tastemill.llm.random_indexing import (
    POOLED_SIZE,
    learn_word_vectors,
    pool_word_vectors,
)
from tastemill.operators.arrays import from_matrix, pickle_module_by_value, to_matrix

HIDDEN_UNITS = 32
STEPS = 400
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3
# Every nth labelled document is held out from training to calibrate the temperature.
CALIBRATION_STEP = 5
TEMPERATURE_RANGE = (0.25, 4.0)


@dataclass(frozen=True)
class Network:
    """A feedforward network with standardised inputs, one ReLU hidden layer and a single output."""

    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        activations = np.maximum(
            (features - self.centre) / self.spread @ self.hidden + self.hidden_bias, 0
        )
        return (activations @ self.output + self.output_bias) / self.temperature


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and the network that scores the pooled document vectors."""

    vectors: np.ndarray
    network: Network

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that a text is high quality. Broadcasts the fixed-size word vector table."""
        vectors = spark.sparkContext.broadcast(self.vectors)
        network = self.network
        return map_texts(
            text,
            lambda texts: pa.array(
                sigmoid(network.logits(pool_word_vectors(vectors.value, texts))).round(
                    9
                )
            ),
            "double",
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_docs: int = 20_000, seed: int = 0
) -> QualityModel:
    """Learn word vectors from all of ``docs(doc_id, text)`` and train the network on ``labels(doc_id, label)``.

    The network and its temperature are fitted on at most ``max_docs`` labelled documents; see `sample_labelled_docs`
    for how null and duplicate rows are handled. Only the pooled vectors are collected, not the texts. Without labels,
    every score is 0.5.
    """
    vectors = learn_word_vectors(docs, seed)
    vectors_bc = docs.sparkSession.sparkContext.broadcast(vectors)
    pooled = map_texts(
        F.col("text"),
        lambda texts: from_matrix(pool_word_vectors(vectors_bc.value, texts)),
        "array<double>",
    )
    sample = sample_labelled_docs(docs, labels, max_docs).select(
        "draw", "doc_id", "label", pooled.alias("pooled")
    )
    sample = sample.toArrow().sort_by([("draw", "ascending"), ("doc_id", "ascending")])
    features = (
        to_matrix(sample["pooled"]) if len(sample) else np.zeros((0, POOLED_SIZE))
    )
    targets = sample["label"].to_numpy()
    is_holdout = np.arange(len(sample)) % CALIBRATION_STEP == CALIBRATION_STEP - 1
    network = train_network(features[~is_holdout], targets[~is_holdout], seed)
    return QualityModel(
        vectors, calibrate(network, features[is_holdout], targets[is_holdout])
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is high quality, in one pass without a shuffle.

    Null or empty texts get the score of the zero vector. Long texts are not truncated. All rows are kept, including
    duplicates, and identical texts get identical scores. Other columns pass through, but an existing ``score`` is
    overwritten. Empty input returns no rows.
    """
    return docs.withColumn("score", model.score(docs.sparkSession, F.col("text")))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows whose `score_quality` score is at least ``threshold``, with their columns unchanged."""
    return docs.filter(model.score(docs.sparkSession, F.col("text")) >= threshold)


def train_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train the network with full-batch Adam, minimising log loss with weight decay."""
    n_samples = max(len(labels), 1)
    n_features = features.shape[1]
    mean = features.sum(axis=0) / n_samples
    std = np.sqrt(((features - mean) ** 2).sum(axis=0) / n_samples) + 1e-3
    inputs = (features - mean) / std
    hidden_weights = np.random.default_rng(seed).normal(
        0, n_features**-0.5, (n_features, HIDDEN_UNITS)
    )
    hidden_bias = np.zeros(HIDDEN_UNITS)
    output_weights = np.zeros(HIDDEN_UNITS)
    output_bias = np.zeros(1)
    params = hidden_weights, hidden_bias, output_weights, output_bias
    moments = [np.zeros((2, *param.shape)) for param in params]
    for step in range(1, STEPS + 1):
        activations = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        output_delta = (
            sigmoid(activations @ output_weights + output_bias) - labels
        ) / n_samples
        hidden_delta = np.outer(output_delta, output_weights) * (activations > 0)
        grads = (
            inputs.T @ hidden_delta + WEIGHT_DECAY * hidden_weights,
            hidden_delta.sum(axis=0),
            activations.T @ output_delta + WEIGHT_DECAY * output_weights,
            output_delta.sum(),
        )
        for param, (first_moment, second_moment), grad in zip(params, moments, grads):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= (
                LEARNING_RATE
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
    return Network(mean, std, *params)


def calibrate(network: Network, features: np.ndarray, labels: np.ndarray) -> Network:
    """Fit the temperature on held-out examples. Return the network unchanged unless both classes are present."""
    if len(set(labels)) < 2:
        return network
    (inverse_temp,) = fit_logistic(
        network.logits(features)[:, None], smooth_labels(labels), ridge=1e-6
    )
    min_temp, max_temp = TEMPERATURE_RANGE
    return replace(
        network,
        temperature=float(1 / np.clip(inverse_temp, 1 / max_temp, 1 / min_temp)),
    )


pickle_module_by_value(__name__)
