"""Detect documents that contain benchmark items, even with reordered passages, using greedy string tiling.

A seed is an n-gram of ``min_match`` words. Every tile consists of seeds that both texts share, so one corpus scan keeps
only the positions of benchmark seeds in each document. All later joins use those few positions instead of full texts.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.frames import filter_by_keys, map_texts
from tastemill.llm.tiling import greedy_tiles
from tastemill.llm.words import Words, to_list_array, concat_ranges
from tastemill.operators.arrays import pickle_module_by_value
from tastemill.operators.ranking import top_n
from tastemill.operators.skew import join_summary
from tastemill.sources.scratch import materialize

# The Bloom filter of benchmark seeds has one 64-bit cell per seed, up to this limit (16 MB). Additional seeds only
# increase the number of false positives that reach the join.
MAX_FILTER_CELLS = 1 << 21
# A seed that occurs in the benchmark more often than this is boilerplate, such as a question template.
COMMON_NGRAM_THRESHOLD = 8

_FILTER_SHIFTS = (0, 6, 12)
_TILES_TYPE = pa.list_(
    pa.struct(
        [("doc_word", pa.int32()), ("item_word", pa.int32()), ("length", pa.int32())]
    )
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
):
    """Return ``doc_id, contaminated, coverage, item_id, matches`` for each row of ``docs(doc_id, text)``.

    Words are lowercased runs of letters and digits. A document matches an item of ``benchmark(item_id, text)`` if
    tiles of at least ``min_match`` words, in any order, cover ``min_coverage`` of the item's words. ``matches`` lists
    all such items with their coverage and tiles, ordered by descending coverage and then by id. ``coverage`` and
    ``item_id`` come from the best match, and are 0 and null for a clean document.

    Null texts, and texts or items of fewer than ``min_match`` words, never match. Long texts are not truncated.
    The result depends only on the text, so ids may be null or duplicated. Duplicate items count once, and other
    columns are ignored. An empty corpus returns no rows, and an empty benchmark marks every document as clean.
    """
    scanned, contaminated = _match_corpus(docs, benchmark, min_match, min_coverage)
    return scanned.join(contaminated, "text_key", "left").selectExpr(
        "doc_id",
        "matches IS NOT NULL AS contaminated",
        "coalesce(matches[0].coverage, 0D) AS coverage",
        "matches[0].item_id AS item_id",
        "coalesce(matches, array()) AS matches",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
):
    """Drop the rows that `find_contamination` flags, preserving all columns."""
    _, contaminated = _match_corpus(docs, benchmark, min_match, min_coverage)
    return filter_by_keys(
        docs, F.xxhash64("text"), contaminated.select("text_key"), keep=False
    )


def _match_corpus(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
):
    """Return each document's ``text_key`` and each contaminated text's ``matches``. Duplicate texts are tiled once."""
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError("need min_match >= 1 and 0 < min_coverage <= 1")
    items = _tokenize_items(benchmark, min_match, min_coverage)
    item_seeds = items.select("item", F.posexplode("seeds").alias("item_word", "seed"))
    seed_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds)
    )
    candidate_ngrams = map_texts(
        F.col("text"),
        partial(_find_candidate_ngrams, seed_filter, min_match),
        "array<struct<doc_word: int, seed: bigint>>",
    )
    scanned = materialize(
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_key"),
            candidate_ngrams.alias("places"),
        )
    )
    distinct_texts = top_n(
        scanned.filter("size(places) > 0"), ["text_key"], ["doc_id"], 1
    )
    doc_seeds = materialize(distinct_texts.select("text_key", F.inline("places")))

    anchor_hits = (
        doc_seeds.select("text_key", "seed")
        .distinct()
        .join(_select_anchor_ngrams(items, item_seeds, min_match), "seed")
    )
    candidates = (
        anchor_hits.groupBy("text_key", "item", "lacking")
        .count()
        .filter(f"count * {min_match:d} >= lacking")
    )
    first_seeds = materialize(
        item_seeds.groupBy("item", "seed").agg(F.min("item_word").alias("item_word"))
    )
    shared_seeds = (
        candidates.join(first_seeds, "item")
        .join(doc_seeds, ["text_key", "seed"])
        .groupBy("text_key", "item")
    )
    pairs = shared_seeds.agg(
        F.expr("sort_array(collect_list(array(doc_word, item_word))) AS shared")
    ).join(items, "item")

    @F.arrow_udf("array<struct<doc_word: int, item_word: int, length: int>>")
    def find_tiles(words: pa.Array, seeds: pa.Array) -> pa.Array:
        return pa.array(
            [
                _tile_pair(*pair, min_match)
                for pair in zip(words.to_pylist(), seeds.to_pylist())
            ],
            _TILES_TYPE,
        )

    tiled = materialize(
        pairs.select(
            "text_key",
            "item_id",
            "n_words",
            "needed",
            find_tiles("words", "shared").alias("tiles"),
        )
    )
    scored = tiled.withColumn(
        "covered", F.expr("aggregate(tiles.length, 0, (total, more) -> total + more)")
    )
    ranked = (
        "sort_array(collect_list(struct(-covered / n_words AS lack, item_id, tiles)))"
    )
    matches = F.expr(
        f"transform({ranked}, m -> struct(m.item_id AS item_id, -m.lack AS coverage, m.tiles AS tiles))"
    )
    return scanned, materialize(
        scored.filter("covered >= needed")
        .groupBy("text_key")
        .agg(matches.alias("matches"))
    )


def _tokenize_items(
    benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return the items long enough to tile, with a surrogate key, words, seeds and the covered words ``needed``."""

    def tokenize(texts: pa.Array) -> pa.Array:
        words = Words.normalised(texts)
        seeds, offsets = words.ngrams(min_match)
        fields = [
            to_list_array(words.bounds, words.hashes().view(np.int64)),
            to_list_array(offsets, seeds.view(np.int64)),
        ]
        return pa.StructArray.from_arrays(fields, ["words", "seeds"])

    tokenized = map_texts(
        F.col("text"), tokenize, "words array<bigint>, seeds array<bigint>"
    ).alias("parts")
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .select("item_id", tokenized)
        .selectExpr(
            "monotonically_increasing_id() AS item",
            "item_id",
            "parts.*",
            "size(parts.words) AS n_words",
            f"int(ceil(size(parts.words) * {min_coverage:.12f}BD)) AS needed",
        )
    )
    return materialize(items).filter(f"n_words >= {min_match:d}")


def _select_anchor_ngrams(
    items: DataFrame, item_seeds: DataFrame, min_match: int
) -> DataFrame:
    """Select the seeds used as each item's join keys, with the word count they must cover: ``seed, item, lacking``.

    Joining on a common n-gram would pair every document with every item that shares it. Each item therefore excludes
    its most frequent seeds, as long as they alone can't reach the required coverage, and assumes their words match.
    """
    seed_counts = join_summary(
        item_seeds, item_seeds.groupBy("seed").count(), ["seed"]
    ).groupBy("item")
    stats = items.join(
        seed_counts.agg(
            F.expr("sort_array(collect_list(struct(item_word, count))).count AS uses")
        ),
        "item",
    )
    covering_counts = f"slice(uses, greatest(word - {min_match - 1:d}, 1), least(word, {min_match:d}))"
    stats = stats.withColumn(
        "word_uses",
        F.expr(
            f"transform(sequence(1, n_words), word -> array_max({covering_counts}))"
        ),
    )
    stats = stats.withColumn(
        "most",
        F.expr(
            f"greatest(sort_array(word_uses, false)[needed - 1], {COMMON_NGRAM_THRESHOLD})"
        ),
    )
    stats = stats.withColumn(
        "lacking", F.expr("needed - size(filter(word_uses, count -> count > most))")
    )
    seeds = stats.selectExpr(
        "item", "lacking", "most", "inline(arrays_zip(seeds, uses)) AS (seed, count)"
    )
    return materialize(seeds.filter("count <= most").select("seed", "item", "lacking"))


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter: a seed's high bits select a cell and its low bits select three bits within it."""
    cells = np.zeros(
        min(1 << item_seeds.count().bit_length(), MAX_FILTER_CELLS), np.int64
    )
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    by_cell = item_seeds.groupBy(
        F.expr(f"shiftright(seed, 32) & {len(cells) - 1} AS cell")
    )
    cell_masks = by_cell.agg(F.expr(f"bit_or({bitmask}) AS bits")).toArrow()
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return cells


def _find_candidate_ngrams(
    seed_filter: Broadcast, min_match: int, texts: pa.Array
) -> pa.Array:
    """Return the positions and hashes of each text's seeds that pass the Bloom filter."""
    seeds, offsets = Words.normalised(texts).ngrams(min_match)
    seeds = seeds.view(np.int64)
    cells = seed_filter.value[(seeds >> 32) & (len(seed_filter.value) - 1)]
    in_filter = 1
    for shift in _FILTER_SHIFTS:
        in_filter &= cells >> ((seeds >> shift) & 63)
    hits = np.flatnonzero(in_filter)
    fields = [concat_ranges(0, np.diff(offsets))[hits].astype(np.int32), seeds[hits]]
    return to_list_array(
        np.searchsorted(hits, offsets),
        pa.StructArray.from_arrays(fields, ["doc_word", "seed"]),
    )


def _tile_pair(
    item_words: list[int], shared_seeds: list[list[int]], min_match: int
) -> list[tuple[int, int, int]]:
    """Tile an item against the document spans reconstructed from ``shared_seeds``, which are in document order."""
    positions, doc_words = [-1], [None]
    for doc_pos, item_pos in shared_seeds:
        if doc_pos > positions[-1] + 1:
            positions.append(doc_pos - 1)
            doc_words.append(None)
        for offset in range(positions[-1] + 1 - doc_pos, min_match):
            positions.append(doc_pos + offset)
            doc_words.append(item_words[item_pos + offset])
    return sorted(
        (positions[start], item_start, length)
        for item_start, start, length in greedy_tiles(item_words, doc_words, min_match)
    )


pickle_module_by_value(__name__)
