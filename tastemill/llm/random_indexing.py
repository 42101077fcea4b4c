"""Learn word vectors by random indexing (Kanerva et al. 2000) and pool them into document vectors.

Every term has two fixed sparse index vectors, for left and right context, each with one +1 and one -1. A term's vector
is the sum of its neighbours' index vectors across the corpus. Each word maps to two terms: its hashed spelling and its
word shape, which lets rare words share statistics based on capitalisation, symbols and length.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.words import Words, mix64, text_batch_slices
from tastemill.operators.arrays import from_matrix, pickle_module_by_value, to_matrix

SPELLING_BUCKETS = 1 << 15
SHAPE_BUCKETS = 1 << 12
DIMENSIONS = 32
POOLED_SIZE = 2 * (DIMENSIONS + 2)

# Lowercase letters, uppercase letters, digits and non-ASCII bytes each form one class; every symbol has its own.
_BYTE_CLASSES = np.array(
    [
        (
            0x80
            if not char.isascii()
            else (
                1
                if char.islower()
                else 2 if char.isupper() else 3 if char.isdigit() else code
            )
        )
        for code, char in enumerate(map(chr, range(256)))
    ]
)


def learn_word_vectors(docs: DataFrame, seed: int = 0) -> np.ndarray:
    """Learn a unit vector per term from all words in the ``text`` column. Terms with no neighbours get a zero vector.

    Each task aggregates into a fixed-size table, so neither the shuffle nor the result grows with the vocabulary.
    """

    def sum_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = np.random.default_rng(seed).integers(
            DIMENSIONS, size=(2, 2, SPELLING_BUCKETS + SHAPE_BUCKETS), dtype=np.uint8
        )
        sums = np.zeros((SPELLING_BUCKETS + SHAPE_BUCKETS, DIMENSIONS), np.int64)
        for texts in (
            batch["text"][batch_slice]
            for batch in batches
            for batch_slice in text_batch_slices(batch["text"])
        ):
            words = Words.between_spaces(texts)
            right_positions = np.flatnonzero(~words.opens_text())
            for terms in _term_indices(words):
                left = terms[right_positions - 1]
                right = terms[right_positions]
                for (plus_dims, minus_dims), target, neighbour in (
                    (index[0], right, left),
                    (index[1], left, right),
                ):
                    np.add.at(
                        sums.ravel(), target * DIMENSIONS + plus_dims[neighbour], 1
                    )
                    np.add.at(
                        sums.ravel(), target * DIMENSIONS + minus_dims[neighbour], -1
                    )
        nonzero_terms = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            {"term": nonzero_terms, "context": from_matrix(sums[nonzero_terms])}
        )

    partial_sums = docs.select("text").mapInArrow(
        sum_contexts, "term bigint, context array<bigint>"
    )
    context_sum = F.array(
        *(F.expr(f"sum(context[{dimension}])") for dimension in range(DIMENSIONS))
    )
    totals = partial_sums.groupBy("term").agg(context_sum.alias("context")).toArrow()
    vectors = np.zeros((SPELLING_BUCKETS + SHAPE_BUCKETS, DIMENSIONS))
    if len(totals):
        vectors[totals["term"].to_numpy()] = to_matrix(totals["context"])
    for submatrix in np.split(vectors, [SPELLING_BUCKETS]):
        # Project out the common component, which reflects only neighbour frequency.
        common_direction = _l2_normalise(submatrix.sum(axis=0))
        submatrix -= np.outer(submatrix @ common_direction, common_direction)
    return _l2_normalise(vectors).astype(np.float32)


def pool_word_vectors(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return `POOLED_SIZE` features per text, all zero for texts with no words.

    For both spellings and shapes, the features are the mean vector, its L2 norm and the average cosine similarity of
    adjacent words.
    """
    words, columns = Words.between_spaces(texts), []
    has_previous = ~words.opens_text()
    counts = np.maximum(words.counts, 1)
    for terms in _term_indices(words):
        term_vectors, similarity = vectors.take(terms, axis=0), np.zeros(len(words))
        similarity[1:] = np.einsum("ij,ij->i", term_vectors[1:], term_vectors[:-1])
        mean = np.array(
            [
                term_vectors[start:end].sum(axis=0)
                for start, end in zip(words.bounds, words.bounds[1:])
            ]
        )
        mean = mean / counts[:, None]
        columns += [
            mean,
            np.linalg.norm(mean, axis=1),
            words.per_text(np.add, similarity * has_previous) / counts,
        ]
    return np.column_stack(columns)


def _term_indices(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the vector table row indices for each word's spelling and shape."""
    first_class = _BYTE_CLASSES[words.data[words.starts]]
    last_class = _BYTE_CLASSES[words.data[words.ends - 1]]
    shapes = mix64(
        first_class << 16
        | last_class << 8
        | np.minimum((words.ends - words.starts) >> 1, 8)
    )
    return words.hashes().view(np.int64) & (SPELLING_BUCKETS - 1), SPELLING_BUCKETS + (
        shapes.view(np.int64) & (SHAPE_BUCKETS - 1)
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-3)


pickle_module_by_value(__name__)
