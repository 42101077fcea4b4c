"""Top-k neighbours per entity, selected in the task that generates the candidate pairs.

Truncating every tile to k neighbours per entity would still shuffle k rows per entity and block, which is quadratic in
app size. Instead, each task keeps one block of entities and their top-k lists in memory and streams through a band (a
group of candidate blocks) one block at a time. A shuffle to merge the lists is only needed if an app has multiple bands.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.array_measures import Formula
from tastemill.functions.measures import Measure
from tastemill.functions.numeric import round_score
from tastemill.operators import pair_tiles, parcels
from tastemill.operators.arrays import (
    top_n_per_row,
    encode,
    rank_within_runs,
    round_scores,
    run_starts,
    pickle_module_by_value,
)
from tastemill.operators.pair_tiles import Block, PairingPlan
from tastemill.operators.ranking import top_n
from tastemill.operators.skew import with_block_counts
from tastemill.session import get_partition_count

BAND_BLOCKS = 32

# Longer neighbour lists would leave room for too few entities per block.
MAX_NEIGHBOURS = 1000

# Number of top-k slots that use as much task memory as one rating.
SLOTS_PER_ENTRY = 4

# Approximate number of rows per output batch.
BATCH_ROWS = 100_000

_BAND_KEY = ["appid", "block", "band"]


class _TopKAccumulator:
    """Tracks the running top ``k`` neighbours of each entity. Neighbours are indexed in id order."""

    def __init__(self, entity_ids: pa.Array, k: int):
        self._owners = entity_ids
        self._k = k
        self._ids = entity_ids[:0]
        self._partners = np.zeros((len(entity_ids), k), np.int32)
        self._scores = np.full((len(entity_ids), k), -np.inf)

    def admit(self, ids: pa.Array) -> np.ndarray:
        """Register candidate ``ids`` and return their indexes, evicting earlier ids that are in no top-k list."""
        is_referenced = np.zeros(len(self._ids), dtype=bool)
        is_referenced[self._partners[self._scores > -np.inf]] = True
        self._ids, indexes = encode(
            pa.concat_arrays([ids, self._ids.filter(is_referenced)])
        )
        if is_referenced.any():
            index_map = np.zeros(len(is_referenced), np.int32)
            index_map[is_referenced] = indexes[len(ids) :]
            self._partners = index_map[self._partners]
        return indexes[: len(ids)]

    def offer(self, a: np.ndarray, b: np.ndarray, scores: np.ndarray) -> None:
        """Merge pairs, which must be sorted by ``a``, into the top k by rounded score; ties go to the smaller ``b``."""
        rounded = round_scores(scores)
        thresholds = round_scores(self._scores[a, -1])
        qualifies = (rounded > thresholds) | (
            (rounded == thresholds) & (b < self._partners[a, -1])
        )
        candidates = a[qualifies], b[qualifies], scores[qualifies]
        a, b, scores = map(
            np.concatenate,
            zip(candidates, self._entries(candidates[0][run_starts(candidates[0])])),
        )
        order = np.argsort(a << 32 | b)
        top_k = order[top_n_per_row(a[order], round_scores(scores[order]), self._k)]
        slots = a[top_k], rank_within_runs(a[top_k]) - 1
        self._partners[slots], self._scores[slots] = b[top_k], scores[top_k]

    def _entries(
        self, entity_indexes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        filled = self._scores[entity_indexes] > -np.inf
        return (
            np.repeat(entity_indexes, filled.sum(axis=1)),
            self._partners[entity_indexes][filled],
            self._scores[entity_indexes][filled],
        )

    def rows(self, appid: pa.Scalar) -> Iterator[pa.RecordBatch]:
        for entity_indexes in np.array_split(
            np.arange(len(self._owners)), self._scores.size // BATCH_ROWS + 1
        ):
            a, b, scores = self._entries(entity_indexes)
            key_columns = {
                "appid": pa.repeat(appid, len(a)),
                "a": self._owners.take(a),
                "b": self._ids.take(b),
            }
            yield pa.record_batch(
                key_columns | {"score": scores, "rank": rank_within_runs(a)}
            )


def _compute_top_k_per_band(
    pairing: PairingPlan, score_fn: Formula, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top-k lists for each band. In ``batches``, each query block must precede its band's candidate blocks."""
    rows = (
        row
        for batch in batches
        for row in zip(*batch.select([*_BAND_KEY, "population", "parcel"]).columns)
    )
    for (appid, *_), band_rows in groupby(rows, itemgetter(0, 1, 2)):
        *_, population, payload = next(band_rows)
        query_block = Block(payload, pairing.levels)
        accumulator = _TopKAccumulator(query_block.entity.ids, k)
        for *_, payload in band_rows:
            candidate_block = Block(payload, pairing.levels)
            indexes = accumulator.admit(candidate_block.entity.ids)
            for a, b, sums in pairing.between(query_block, candidate_block):
                stats = {name: values.astype(float) for name, values in sums.items()}
                accumulator.offer(
                    a,
                    indexes[b],
                    score_fn(SimpleNamespace(population=population.as_py(), **stats)),
                )
        yield from accumulator.rows(appid)


def shortlists(
    entries: DataFrame,
    all_entries: DataFrame,
    pairing: PairingPlan,
    measure: Measure,
    k: int,
) -> DataFrame:
    """Return each entity's top ``k`` neighbours as ``appid``, ``a``, ``b``, ``score`` and ``rank``.

    ``entries`` is a subset of ``all_entries`` in the input format of `compute_tiled_sums`. ``pairing`` must be
    directed, and ``measure`` must support ``on_arrays``.
    """
    size_expr = f"greatest(count(*), approx_count_distinct(entity) * {k:d} DIV {SLOTS_PER_ENTRY}) AS size"
    sizes = all_entries.groupBy("appid").agg(F.expr(size_expr))
    if measure.needs_population:
        populations = all_entries.groupBy("appid").agg(
            F.expr("count(DISTINCT via) AS population")
        )
        sizes = sizes.join(populations, "appid")
    else:
        sizes = sizes.withColumn("population", F.lit(0))
    apps = with_block_counts(
        sizes, pair_tiles.MIN_BLOCK_ENTRIES, pair_tiles.MAX_BLOCK_ENTRIES
    )
    apps = apps.withColumn("bands", F.expr(f"int(ceil(blocks / {BAND_BLOCKS}))"))

    sides = entries, entries.filter("partner")
    queries, candidates = (
        parcels.pack_blocks(df, apps, "entity", ["entity", "via"]).join(apps, "appid")
        for df in sides
    )
    queries = queries.selectExpr(
        "*", "false AS passes", "explode(sequence(0, bands - 1)) AS band"
    )
    candidates = candidates.selectExpr("*", "true AS passes", "block % bands AS band")
    replicated = queries.unionByName(
        candidates.withColumn("block", F.expr("explode(sequence(0, blocks - 1))"))
    )
    num_partitions = get_partition_count(entries.sparkSession)
    score_fn = measure.on_arrays
    entity_type = dict(entries.dtypes)["entity"]
    partitioned = replicated.repartitionById(
        num_partitions,
        F.expr(
            f"int(pmod(hash(appid) + bigint(block) * bands + band, {num_partitions}))"
        ),
    )
    neighbours = partitioned.sortWithinPartitions(*_BAND_KEY, "passes").mapInArrow(
        lambda batches: _compute_top_k_per_band(pairing, score_fn, k, batches),
        f"appid bigint, a {entity_type}, b {entity_type}, score double, rank int",
    )
    if apps.filter("bands > 1").isEmpty():
        return neighbours
    return top_n(
        neighbours.drop("rank"),
        ["a", "appid"],
        [round_score(F.col("score")).desc(), "b"],
        k,
    )


pickle_module_by_value(__name__)
