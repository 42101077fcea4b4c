"""Tiled co-rating aggregation: each task joins two bounded blocks, partitioned by entity, and emits only final sums.

Co-ratings outnumber ratings by orders of magnitude, and most pairs have just one. Tiling avoids shuffling them.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators import parcels
from tastemill.operators.arrays import (
    encode,
    index_in,
    concat_ranges,
    run_starts,
    pickle_module_by_value,
)
from tastemill.operators.parcels import EncodedIds, split_into_batches, unpack_block

# Bounds on ratings per block. Within them, blocks are as large as possible while still using every core.
MIN_BLOCK_ENTRIES = 50_000
MAX_BLOCK_ENTRIES = 2_000_000

# Tiles share a task when their blocks have fewer entries than this.
ENTRIES_PER_TASK = 20_000

# Approximate number of co-ratings a task aggregates per batch.
CO_RATINGS_PER_BATCH = 100_000

# Maximum number of distinct rating values, since terms are precomputed for every pair of values.
MAX_LEVELS = 100

# Counts emitted with the sums: the total raters of each entity in the pair, and their number of shared hot keys.
COUNT_COLUMNS = ("raters_a", "raters_b", "n_busy")


class Block:
    """A block's entries, sorted by entity and ``via``. ``by_via`` indexes candidate neighbours' entries by ``via``."""

    def __init__(self, packed_block: pa.Scalar, levels: pa.Array):
        rows = unpack_block(packed_block)
        self.entity = EncodedIds(rows["entity"])
        self.via = EncodedIds(rows["via"])
        self.level = index_in(rows["rating"], levels)
        self.crowd = rows["crowd"].to_numpy()
        self.raters = np.bincount(self.entity.index)
        candidate_rows = np.flatnonzero(rows["partner"].to_numpy(zero_copy_only=False))
        self.by_via = candidate_rows[
            np.argsort(self.via.index[candidate_rows], kind="stable")
        ]

    def deferred(self, defer: str) -> np.ndarray:
        """Return a mask of the entries that are skipped in pair generation and only looked up for existing pairs."""
        if defer != "busiest":
            return (self.crowd > 0) & (defer == "busy")
        hot_rows = np.flatnonzero(self.crowd)
        hot_rows = hot_rows[
            np.lexsort((-self.crowd[hot_rows], self.entity.index[hot_rows]))
        ]
        mask = np.zeros(len(self.crowd), dtype=bool)
        mask[hot_rows[run_starts(self.entity.index[hot_rows])]] = True
        return mask


@dataclass(frozen=True)
class PairingPlan:
    """Settings and lookup tables for aggregating co-ratings within a tile. See `plan_pairing`.

    ``terms`` holds each term's value for every pair of rating ``levels``, and ``types`` holds its SQL type.
    """

    levels: pa.Array
    terms: Mapping[str, np.ndarray]
    types: Mapping[str, str]
    defer: str
    min_overlap: int
    directed: bool
    include_self: bool = False

    def of_tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for appid, packed_left, packed_right in zip(
                batch["appid"], batch["own"], batch["other"]
            ):
                left = Block(packed_left, self.levels)
                right = (
                    Block(packed_right, self.levels) if packed_right.is_valid else left
                )
                yield from self._rows(appid, left, right)
                if packed_right.is_valid:
                    yield from self._rows(appid, right, left)

    def _rows(
        self, appid: pa.Scalar, left: Block, right: Block
    ) -> Iterator[pa.RecordBatch]:
        for a, b, sums in self.between(left, right):
            keys = {
                "appid": pa.repeat(appid, len(a)),
                "a": left.entity.ids.take(a),
                "b": right.entity.ids.take(b),
            }
            yield pa.record_batch(keys | sums)

    def between(
        self, left: Block, right: Block
    ) -> Iterator[tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]]:
        """Yield batches of co-rating sums for pairs with ``a`` in the left block and ``b`` in the right block.

        The composite keys ``(via, b)`` and ``(a, b)`` are each encoded as a single integer.
        """
        stride = len(right.entity.ids)
        via = index_in(left.via.ids, right.via.ids)[left.via.index]
        right_entity = right.entity.index[right.by_via]
        right_level = right.level[right.by_via]
        right_keys = np.append(
            right.via.index[right.by_via] * stride + right_entity,
            np.iinfo(np.int64).max,
        )
        left_rank, right_rank = np.split(
            encode(pa.concat_arrays([left.entity.ids, right.entity.ids]))[1], [-stride]
        )
        min_b = (
            0
            if self.directed
            else np.searchsorted(right_rank, left_rank, "right")[left.entity.index]
        )
        is_deferred = left.deferred(self.defer)
        starts = np.searchsorted(right_keys, via * stride + min_b)
        lengths = np.where(
            is_deferred, 0, np.searchsorted(right_keys, (via + 1) * stride) - starts
        )
        deferred_rows = np.flatnonzero(is_deferred)
        n_deferred = np.bincount(
            left.entity.index[deferred_rows], minlength=len(left.raters)
        )
        deferred_starts = np.cumsum(n_deferred) - n_deferred

        for batch in split_into_batches(
            left.entity.index, lengths, CO_RATINGS_PER_BATCH
        ):
            left_idx, right_idx = np.repeat(batch, lengths[batch]), concat_ranges(
                starts[batch], lengths[batch]
            )
            pair_keys, pair_idx = np.unique(
                left.entity.index[left_idx] * stride + right_entity[right_idx],
                return_inverse=True,
            )
            a, b = np.divmod(pair_keys, stride)
            probe_pair, probe_left = (
                np.repeat(np.arange(len(a)), n_deferred[a]),
                deferred_rows[concat_ranges(deferred_starts[a], n_deferred[a])],
            )
            probe_keys = via[probe_left] * stride + b[probe_pair]
            probe_right = np.searchsorted(right_keys, probe_keys)
            matched = right_keys[probe_right] == probe_keys
            pair_idx, left_idx, right_idx = (
                np.append(x, y[matched])
                for x, y in (
                    (pair_idx, probe_pair),
                    (left_idx, probe_left),
                    (right_idx, probe_right),
                )
            )
            pair_mask = (np.bincount(pair_idx) >= self.min_overlap) & (
                (left_rank[a] != right_rank[b]) | self.include_self
            )
            if not pair_mask.any():
                continue
            row_mask = pair_mask[pair_idx]
            a = a[pair_mask]
            b = b[pair_mask]
            pair_idx, left_idx, right_idx = (
                pair_idx[row_mask],
                left_idx[row_mask],
                right_idx[row_mask],
            )
            lookup_idx = (
                left.level[left_idx] * len(self.levels) + right_level[right_idx]
            )
            sums = {}
            for name, values in self.terms.items():
                sums[name] = np.bincount(pair_idx, values[lookup_idx], len(pair_mask))[
                    pair_mask
                ].astype(values.dtype)
            n_hot = np.bincount(
                pair_idx[left.crowd[left_idx] > 0], minlength=len(pair_mask)
            )[pair_mask]
            yield a, b, sums | dict(
                zip(COUNT_COLUMNS, (left.raters[a], right.raters[b], n_hot))
            )


def plan_pairing(
    ratings: DataFrame,
    terms: Mapping[str, str],
    defer: str,
    min_overlap: int,
    directed: bool,
) -> PairingPlan | None:
    """Build a plan for aggregating the pairs that share at least ``min_overlap`` ``via`` keys.

    Pairs are ``a`` < ``b`` unless ``directed``. ``defer`` selects the keys of ``a`` to skip in pair generation:
    ``none``, its hottest key (``busiest``) or all its hot keys (``busy``).

    Return None if the ratings are empty, contain nulls or have more than `MAX_LEVELS` distinct values.
    """
    distinct_ratings = (
        ratings.select("rating").distinct().limit(MAX_LEVELS + 1).toArrow()
    )
    levels = distinct_ratings["rating"].combine_chunks()
    if not 0 < len(levels) <= MAX_LEVELS or levels.null_count:
        return None
    x, y = np.divmod(np.arange(len(levels) ** 2), len(levels))
    combinations = ratings.sparkSession.createDataFrame(
        pa.table({"x": levels.take(x), "y": levels.take(y)})
    )
    evaluated_terms = combinations.selectExpr(
        *(f"({term}) + 0L AS {name}" for name, term in terms.items())
    )
    table = evaluated_terms.toArrow()
    term_values = {name: table[name].to_numpy() for name in terms}
    return PairingPlan(
        levels, term_values, dict(evaluated_terms.dtypes), defer, min_overlap, directed
    )


def compute_tiled_sums(
    entries: DataFrame, ratings: DataFrame, plan: PairingPlan
) -> DataFrame:
    """Compute the co-rating sums and `COUNT_COLUMNS` for each pair.

    ``entries`` has ``appid``, ``entity``, ``via``, ``rating``, ``crowd`` (the key's frequency if hot, otherwise 0) and
    ``partner`` (whether the entity is a candidate neighbour). Tiles are sized from the entries' source ``ratings``.
    """
    block_plan = parcels.plan_blocks(ratings, MIN_BLOCK_ENTRIES, MAX_BLOCK_ENTRIES)
    # Give each tile of full blocks its own task, so downstream processing of its pairs need not spill.
    num_tasks = ceil(
        sum(
            min(app.blocks, app.size / ENTRIES_PER_TASK) * (app.blocks + 1) / 2
            for app in block_plan.collect()
        )
    )
    num_tasks = max(num_tasks, entries.sparkSession.sparkContext.defaultParallelism)
    blocks = parcels.pack_blocks(entries, block_plan, "entity", ["entity", "via"]).join(
        block_plan, "appid"
    )
    replicated = blocks.selectExpr(
        "appid", "block", "parcel", "explode(sequence(0L, blocks - 1)) AS facing"
    )
    tile_id = "greatest(block, facing) * (greatest(block, facing) + 1) DIV 2 + least(block, facing)"
    assigned = replicated.selectExpr(
        "*",
        f"{tile_id} AS tile",
        f"int(pmod(hash(appid) + {tile_id}, {num_tasks})) AS task",
    )
    tiles = assigned.repartitionById(num_tasks, "task").groupBy("task", "appid", "tile")
    block_pairs = tiles.agg(
        F.expr("first(parcel) FILTER (WHERE block <= facing) AS own"),
        F.expr("first(parcel) FILTER (WHERE block > facing) AS other"),
    )
    id_type = dict(entries.dtypes)["entity"]
    sums_ddl = ", ".join(map(" ".join, plan.types.items()))
    schema = f"appid bigint, a {id_type}, b {id_type}, {sums_ddl}, " + ", ".join(
        f"{name} bigint" for name in COUNT_COLUMNS
    )
    return block_pairs.select("appid", "own", "other").mapInArrow(
        lambda batches: plan.of_tiles(batches), schema
    )


pickle_module_by_value(__name__)
