"""Exact similarity join within crowds: large clusters of sets too similar for MinHash tokens to separate well.

A tree compares a crowd's members with a few pivots. A member just below the threshold for every pivot may still match
another member, so this module resolves the remaining pairs deterministically. Overlaps are counted in tiles of bounded
size, each of which emits only the edges that merge components. When many members are unconnected, overlap bounds first
prune most of them in linear time (the prefix and positional filters of Xiao et al. 2008).
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.components import connected_components
from tastemill.llm.words import sizes_to_offsets, concat_ranges
from tastemill.operators.arrays import pickle_module_by_value
from tastemill.operators.skew import join_summary
from tastemill.session import get_partition_count
from tastemill.sources.scratch import materialize

# Approximate maximum number of shingles on each side of a tile.
TILE_SHINGLES = 500_000
# Shingles in more than this fraction of a tile's sets are counted with bitsets, and rarer ones with posting lists.
DENSITY_THRESHOLD = 1 / 32

_TILE_KEY = ["crowd", "row", "column"]


def find_missing_edges(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges ``a, b`` between roots that connect all sets in a crowd with Jaccard similarity >= ``threshold``.

    ``sets`` has ``crowd``, ``root`` and ``shingles`` (distinct integers). Sets with the same root are already
    connected. A crowd with a single row of tiles already takes linear time, so only the others are pruned first.
    """
    sets = materialize(
        sets.selectExpr("crowd", "root", "shingles", "bigint(size(shingles)) AS size")
    )
    grids = _grids(sets)
    tiles = _partition_into_tiles(sets, grids.filter("rows = 1"))
    if not grids.filter("rows > 1").isEmpty():
        candidates = _prune_candidates(
            sets.join(grids.filter("rows > 1"), "crowd", "left_semi"), threshold
        )
        tiles = tiles.union(_partition_into_tiles(candidates, _grids(candidates)))
    tiles = tiles.repartition(
        get_partition_count(sets.sparkSession), *_TILE_KEY
    ).groupBy(*_TILE_KEY)
    return tiles.applyInArrow(
        lambda tile: _find_tile_edges(threshold, tile), "a bigint, b bigint"
    )


def _prune_candidates(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep the sets that may match a set with another root, regrouped into smaller crowds by their candidate edges."""
    members = materialize(
        sets.drop("crowd").withColumn("member", F.monotonically_increasing_id())
    )
    edges = materialize(_candidate_edges(members, threshold))
    candidates = members.join(edges.selectExpr("a AS member"), "member", "left_semi")
    regrouped = candidates.join(
        connected_components(edges).toDF("member", "crowd"), "member", "left"
    )
    return materialize(regrouped.withColumn("crowd", F.coalesce("crowd", "member")))


def _candidate_edges(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges ``a, b``, a few per set, that transitively connect each set to all similar sets with other roots.

    The overlap of two sets is limited to their rarest shared shingle and their more frequent ones. This gives an upper
    bound, ``room``, on the size of a matching set. A passage common to many texts therefore produces no edges: the
    texts whose bound admits the shortest of them already share its root.
    """
    num = threshold.numerator
    denom = threshold.denominator
    has_multiple_roots = F.expr("min(root) < max(root) AS mixed")
    postings = sets.select(
        "member", "root", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = materialize(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"), has_multiple_roots)
        .filter("mixed")
    )
    max_overlap = F.expr(
        "decimal(row_number() OVER (PARTITION BY member ORDER BY holders DESC, shingle))"
    )
    ranked = postings.join(shared_shingles, "shingle").withColumn(
        "overlap", max_overlap
    )
    max_match_size = f"overlap * {denom + num} DIV {num} - size AS room"
    prefixes = ranked.filter(f"overlap * {denom} >= decimal(size) * {num}")
    prefixes = materialize(
        prefixes.selectExpr("shingle", "member", "root", "size", max_match_size)
    )

    size_bounds = prefixes.groupBy("shingle").agg(
        F.min("size").alias("least_size"), F.max("room").alias("most_room")
    )
    candidates = materialize(
        join_summary(prefixes, size_bounds, ["shingle"]).filter(
            "room >= least_size AND size <= most_room"
        )
    )
    hubs = (
        candidates.groupBy("shingle")
        .agg(F.min("member").alias("b"), has_multiple_roots)
        .filter("mixed")
    )
    return (
        join_summary(candidates, hubs, ["shingle"])
        .selectExpr("member AS a", "b")
        .distinct()
    )


def _grids(sets: DataFrame) -> DataFrame:
    """Return each crowd's ``largest`` root and tile grid size: ``rows`` for sets outside it, ``columns`` for all."""
    root_sizes = sets.groupBy("crowd", "root").agg(F.sum("size").alias("size"))
    grids = root_sizes.groupBy("crowd").agg(
        F.expr("max(struct(size, root)).root AS largest"),
        F.expr(f"greatest(ceil((sum(size) - max(size)) / {TILE_SHINGLES}), 1) AS rows"),
        F.expr(f"ceil(sum(size) / {TILE_SHINGLES}) AS columns"),
    )
    return materialize(grids)


def _partition_into_tiles(sets: DataFrame, grids: DataFrame) -> DataFrame:
    """Tile each crowd so that every ``probe`` (a set outside the largest root) is paired with every set once."""
    sets_with_grid = sets.filter("size > 0").join(grids, "crowd")
    base_columns = ["crowd", "root", "shingles"]
    set_hash = "xxhash64(root, shingles)"
    probes = sets_with_grid.filter("root != largest").selectExpr(
        *base_columns,
        "true AS probe",
        f"pmod({set_hash}, rows) AS row",
        "explode(sequence(0L, columns - 1)) AS column",
    )
    targets = sets_with_grid.selectExpr(
        *base_columns,
        "false AS probe",
        "explode(sequence(0L, rows - 1)) AS row",
        f"pmod({set_hash}, columns) AS column",
    )
    return probes.union(targets)


class _OverlapCounter:
    """Counts the shingles that one set in a collection shares with every set in that collection."""

    def __init__(self, sets: pa.ChunkedArray):
        self.sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
        set_ids = np.repeat(np.arange(len(sets)), self.sizes)
        _, shingles, counts = np.unique(
            pc.list_flatten(sets).to_numpy(), return_inverse=True, return_counts=True
        )
        frequent = counts > max(DENSITY_THRESHOLD * len(sets), 1)
        dense = frequent[shingles]
        bitmap = np.zeros(
            (len(sets), 64 * (np.count_nonzero(frequent) // 64 + 1)), bool
        )
        bitmap[set_ids[dense], (np.cumsum(frequent) - 1)[shingles[dense]]] = True
        self.bits = np.packbits(bitmap, axis=1).view(np.uint64).T.copy()
        self.rare = shingles[~dense]
        self.rare_bounds = sizes_to_offsets(
            np.bincount(set_ids[~dense], minlength=len(sets))
        )
        self.postings = set_ids[~dense][np.argsort(self.rare, kind="stable")]
        self.lengths = np.where(frequent, 0, counts)
        self.starts = sizes_to_offsets(self.lengths)

    def of(self, number: int) -> np.ndarray:
        shingles = self.rare[self.rare_bounds[number] : self.rare_bounds[number + 1]]
        rare_overlaps = np.bincount(
            self.postings[concat_ranges(self.starts[shingles], self.lengths[shingles])],
            minlength=len(self.sizes),
        )
        return rare_overlaps + np.bitwise_count(
            self.bits & self.bits[:, number, None]
        ).sum(axis=0, dtype=np.int64)


def _find_tile_edges(threshold: Fraction, tile: pa.Table) -> pa.Table:
    overlaps = _OverlapCounter(tile["shingles"])
    roots = tile["root"].to_numpy()
    # Minimum overlap of two sets, indexed by the sum of their sizes. Python integers keep it exact for any threshold.
    size_sums = np.arange(2 * overlaps.sizes.max() + 1, dtype=object)
    min_overlap = -(
        -size_sums
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    ).astype(np.int64)
    merged_roots = roots.copy()
    for probe in np.flatnonzero(tile["probe"].to_numpy()):
        matched_roots = merged_roots[
            overlaps.of(probe) >= min_overlap[overlaps.sizes + overlaps.sizes[probe]]
        ]
        if matched_roots.min() < matched_roots.max():
            merged_roots[np.isin(merged_roots, matched_roots)] = matched_roots.min()
    edges = np.unique(np.stack([roots, merged_roots])[:, roots != merged_roots], axis=1)
    return pa.table({"a": edges[0], "b": edges[1]})


pickle_module_by_value(__name__)
