"""NumPy versions of `tastemill.functions.measures` over float arrays of co-rating sums; NaN means undefined."""

import sys
from collections.abc import Callable
from types import SimpleNamespace

import numpy as np
from pyspark import cloudpickle

Formula = Callable[[SimpleNamespace], np.ndarray]


def _safe_divide(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    return dividend / np.where(divisor == 0, np.nan, divisor)


def pearson(pair: SimpleNamespace) -> np.ndarray:
    variance_product = (pair.n * pair.sum_xx - pair.sum_x**2) * (
        pair.n * pair.sum_yy - pair.sum_y**2
    )
    return _safe_divide(
        pair.n * pair.sum_xy - pair.sum_x * pair.sum_y, np.sqrt(variance_product)
    )


def cosine(pair: SimpleNamespace) -> np.ndarray:
    return _safe_divide(pair.sum_xy, np.sqrt(pair.sum_xx * pair.sum_yy))


def euclidean(pair: SimpleNamespace) -> np.ndarray:
    return 1 / (
        1 + np.sqrt(np.maximum(pair.sum_xx - 2 * pair.sum_xy + pair.sum_yy, 0) / pair.n)
    )


def cooccurrence(pair: SimpleNamespace) -> np.ndarray:
    return pair.n


def jaccard(pair: SimpleNamespace) -> np.ndarray:
    return pair.n / (pair.raters_a + pair.raters_b - pair.n)


def city_block(pair: SimpleNamespace) -> np.ndarray:
    return 1 / (1 + pair.raters_a + pair.raters_b - 2 * pair.n)


def log_likelihood(pair: SimpleNamespace) -> np.ndarray:
    n = pair.n
    a = pair.raters_a
    b = pair.raters_b
    total = pair.population
    not_a, not_b = total - a, total - b
    cells = (
        (n, a, b),
        (a - n, a, not_b),
        (b - n, not_a, b),
        (not_a - b + n, not_a, not_b),
    )
    terms = (
        cell * np.log(np.where(cell > 0, _safe_divide(cell * total, row * column), 1))
        for cell, row, column in cells
    )
    return 1 - 1 / (1 + np.maximum(2 * sum(terms), 0))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
