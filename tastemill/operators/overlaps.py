"""Set similarity join that finds high-overlap pairs without comparing every pair that shares a ``via`` key.

An entity of size d must share k = max(min_overlap, min_jaccard * d) keys with a match, so the pair still
joins when its k - 1 hottest keys are excluded (prefix filtering; Chaudhuri, Ganti and Kaushik 2006).
These deferred keys are looked up afterwards, and only for pairs that can still reach the threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.pairs import (
    ENTITY_KEY,
    PAIR_KEY,
    VIA_KEY,
    Axis,
    top_hot_entries_per_entity,
    find_hot_vias,
    join_on_via,
)
from tastemill.operators.skew import join_summary
from tastemill.sources.scratch import materialize

# Maximum number of hot keys deferred per entity. The rest are joined as usual, so no pair is lost.
MAX_DEFERRED = 32

_PAIR_WITH_SIZES = [*PAIR_KEY, "size_a", "size_b"]


def find_overlapping_pairs(
    ratings: DataFrame, axis: Axis, min_jaccard: float, min_overlap: int = 2
) -> DataFrame:
    """Return all pairs ``a`` < ``b`` with ``n`` >= ``min_overlap`` and a Jaccard ``score`` >= ``min_jaccard``."""
    threshold_sql = f"{float(min_jaccard)}D"
    entries = axis.entries(ratings.select("appid", "uid", "iid"))
    with_sizes = join_summary(
        entries, entries.groupBy(ENTITY_KEY).agg(F.expr("count(*) AS size")), ENTITY_KEY
    )
    hot_vias = find_hot_vias(entries)

    def meets_thresholds(overlap: str) -> str:
        return f"{overlap} >= {min_overlap:d} AND {overlap} >= {threshold_sql} * (size_a + size_b - ({overlap}))"

    def count_overlaps(left_entries: DataFrame, *extra_columns: str) -> DataFrame:
        left = left_entries.selectExpr(
            *VIA_KEY, "entity AS a", "size AS size_a", *extra_columns
        )
        joined = join_on_via(
            left,
            with_sizes.selectExpr(*VIA_KEY, "entity AS b", "size AS size_b"),
            hot_vias,
        )
        size_filtered = joined.filter("a < b").filter(
            meets_thresholds("least(size_a, size_b)")
        )
        return size_filtered.groupBy(*_PAIR_WITH_SIZES, *extra_columns).agg(
            F.expr("count(*) AS n")
        )

    def count_with_prefix_filter() -> DataFrame:
        suffix = top_hot_entries_per_entity(with_sizes, hot_vias, MAX_DEFERRED).filter(
            f"rank < greatest({min_overlap:d}, size * {threshold_sql})"
        )
        deferred = materialize(
            suffix.groupBy(ENTITY_KEY).agg(F.expr("collect_list(via) AS deferred"))
        )
        prefix = with_sizes.join(deferred, ENTITY_KEY, "left").filter(
            "array_contains(deferred, via) IS NOT TRUE"
        )
        partial_counts = count_overlaps(
            prefix.withColumn("open", F.expr("coalesce(array_size(deferred), 0)")),
            "open",
        )
        candidates = partial_counts.filter(meets_thresholds("n + open")).join(
            deferred.withColumnRenamed("entity", "a"), PAIR_KEY[:2], "left"
        )
        hot_entries = entries.join(hot_vias, VIA_KEY).selectExpr(
            *VIA_KEY, "entity AS b", "true AS found"
        )
        with_matches = candidates.withColumn("via", F.explode_outer("deferred")).join(
            hot_entries, [*VIA_KEY, "b"], "left"
        )
        return with_matches.groupBy(_PAIR_WITH_SIZES).agg(
            F.expr("max(n) + count(found) AS n")
        )

    overlaps = (
        count_overlaps(with_sizes) if hot_vias is None else count_with_prefix_filter()
    )
    return overlaps.filter(meets_thresholds("n")).selectExpr(
        *PAIR_KEY, "n", "n / (size_a + size_b - n) AS score"
    )
