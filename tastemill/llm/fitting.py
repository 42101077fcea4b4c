"""Shared classifier training utilities: bounded sampling of labelled texts and in-memory logistic regression."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.arrays import pickle_module_by_value
from tastemill.operators.ranking import top_n

NEWTON_STEPS = 60


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Sample up to ``max_docs`` labelled documents by id hash, returning ``doc_id, draw, label, text``.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and conflicts resolve to 1.
    Documents are deduplicated by id, keeping the first text in code point order. ``draw`` is a pseudorandom sort key.
    """
    valid_labels = (
        labels.filter("label IN (0, 1) AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = (
        valid_labels.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(max_docs)
    )
    texts = docs.select(
        "doc_id", F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    )
    return top_n(
        texts.join(F.broadcast(sampled_labels), "doc_id"), ["doc_id"], ["text"], 1
    ).drop("rank")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Return Platt scaling targets, which cap the confidence for a class with n examples at (n + 1) / (n + 2)."""
    positives = labels.sum()
    return np.where(
        labels == 1,
        (positives + 1) / (positives + 2),
        1 / (len(labels) - positives + 2),
    )


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    ridge: float,
    weights: np.ndarray | float = 1.0,
):
    """Fit coefficients that minimise the ridge-penalised weighted log loss on targets in [0, 1] by damped Newton."""

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return (
            np.sum(weights * (np.logaddexp(0, logits) - targets * logits))
            + ridge * candidate @ candidate / 2
        )

    coefficients = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        predicted = sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (predicted - targets)) + ridge * coefficients
        hessian = (
            features.T * (weights * predicted * (1 - predicted))
        ) @ features + ridge * np.eye(len(gradient))
        step = np.linalg.solve(hessian, gradient)
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients -= step
        if np.abs(step).max() < 1e-9:
            break
    return coefficients


pickle_module_by_value(__name__)
