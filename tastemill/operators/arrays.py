"""Small helpers for the Arrow and NumPy code that runs inside tasks."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from tastemill.functions.numeric import SCORE_DECIMALS

SCORES_SCHEMA = "appid bigint, uid string, iid string, score double"


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that use them, so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def encode(ids: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ids, returning the distinct ids in code point order and each input's index into them."""
    encoded = pc.dictionary_encode(ids)
    order = pc.sort_indices(encoded.dictionary).to_numpy().astype(np.int64)
    return encoded.dictionary.take(order), np.argsort(order)[encoded.indices.to_numpy()]


def index_in(
    ids: pa.Array | pa.ChunkedArray, known_ids: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return the index of each id in ``known_ids``, or -1 if it is missing."""
    return np.asarray(pc.index_in(ids, known_ids).fill_null(-1), dtype=np.int64)


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray, row_mask: np.ndarray | bool = True) -> pa.Array:
    """Convert matrix rows to a list array, with empty lists where ``row_mask`` is false."""
    row_mask = np.broadcast_to(row_mask, len(matrix))
    offsets = np.concatenate([[0], np.cumsum(row_mask)]) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), matrix[row_mask].ravel())


def sum_by(group_ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum matrix rows by zero-based group id."""
    return np.column_stack(
        [np.bincount(group_ids, column) for column in np.ascontiguousarray(rows.T)]
    )


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.ones(len(keys), dtype=bool)
    np.not_equal(keys[1:], keys[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.repeat(starts + sizes - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def first_n_mask(keys: np.ndarray, n: int) -> np.ndarray:
    """Return a mask that selects the first ``n`` entries of each run in the sorted keys."""
    mask = np.ones(len(keys), dtype=bool)
    np.not_equal(keys[n:], keys[:-n], out=mask[n:])
    return mask


def rank_within_runs(keys: np.ndarray) -> np.ndarray:
    """Return the one-based position of each sorted key within its run."""
    sizes = np.diff(run_starts(keys), append=len(keys))
    return concat_ranges(np.ones_like(sizes), sizes).astype(np.int32)


def round_scores(scores: np.ndarray) -> np.ndarray:
    """Round scores the same way as `tastemill.functions.numeric.round_score`."""
    scale = 10.0**SCORE_DECIMALS
    return np.rint(scores * scale * (1 + 2.0**-52)) / scale + 0.0


def top_n_per_row(row_ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the top ``n`` scores per row. ``row_ids`` must be sorted; ties go to the lower index."""
    if not len(row_ids):
        return np.arange(0)
    # A fast unstable sort finds each row's cutoff, which leaves few entries for the slower stable sort.
    key = row_ids * (2 * np.abs(scores).max() + 1) - scores
    starts = run_starts(row_ids)
    sizes = np.diff(starts, append=len(row_ids))
    candidates = np.flatnonzero(
        key <= np.repeat(np.sort(key)[starts + np.minimum(sizes, n) - 1], sizes)
    )
    ranked = candidates[np.lexsort((-scores[candidates], row_ids[candidates]))]
    return ranked[first_n_mask(row_ids[ranked], n)]


def score_table(
    appid: pa.Scalar, uids: pa.Array, iids: pa.Array, scores: np.ndarray
) -> pa.Table:
    """Build a table of one app's scores that matches `SCORES_SCHEMA`."""
    return pa.table(
        {
            "appid": pa.repeat(appid, len(scores)),
            "uid": uids,
            "iid": iids,
            "score": scores,
        }
    )


def empty_score_table() -> pa.Table:
    """Return an empty `score_table`."""
    return score_table(
        pa.scalar(0), pa.array([], pa.string()), pa.array([], pa.string()), np.zeros(0)
    )


pickle_module_by_value(__name__)
