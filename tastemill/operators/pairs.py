"""Aggregate co-rating statistics for item pairs or user pairs.

Entities are paired on a shared join key (the ``via``: a user for item pairs, an item for user pairs), so the
cost scales with the number of co-ratings rather than the square of the catalog size. Hot vias are handled in two ways:

* their entries are split into blocks or salt buckets of bounded size, which spreads pair generation across tasks;
* when a pair must share at least two vias, each entity's hottest via is excluded from the join and looked up
  afterwards. Users who rated a very popular item are then never joined on that item.

Ratings on a small discrete scale, such as stars, are aggregated by `compute_tiled_sums`; all others use a join.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.measures import MOMENTS, Measure
from tastemill.functions.numeric import hash_bucket
from tastemill.operators.pair_tiles import (
    COUNT_COLUMNS,
    plan_pairing,
    compute_tiled_sums,
)
from tastemill.operators.ranking import top_n
from tastemill.operators.shortlists import MAX_NEIGHBOURS, shortlists
from tastemill.operators.skew import find_hot_keys, join_summary
from tastemill.session import get_partition_count
from tastemill.sources.scratch import materialize_summary, materialize

# A via with more entries than this is treated as a hot key.
LANE_SIZE = 500

PAIR_KEY = ["appid", "a", "b"]
ENTITY_KEY = ["appid", "entity"]
VIA_KEY = ["via", "appid"]


@dataclass(frozen=True)
class Axis:
    """The rating matrix dimension to compare (``entity``) and the dimension to join on (``via``)."""

    entity: str
    via: str

    def entries(self, ratings: DataFrame) -> DataFrame:
        """Rename the id columns to the axis-independent names ``entity`` and ``via``."""
        return ratings.withColumnsRenamed({self.entity: "entity", self.via: "via"})

    def ratings(self, entries: DataFrame) -> DataFrame:
        """Restore the original id column names; the inverse of `entries`."""
        return entries.withColumnsRenamed({"entity": self.entity, "via": self.via})

    def named(self, pairs: DataFrame) -> DataFrame:
        """Prefix ``a`` and ``b`` with the entity column name, e.g. ``iid_a``."""
        return pairs.withColumnsRenamed(
            {"a": f"{self.entity}_a", "b": f"{self.entity}_b"}
        )


ITEMS = Axis("iid", "uid")
USERS = Axis("uid", "iid")


def find_hot_vias(entries: DataFrame) -> DataFrame | None:
    """Return the hot vias with their entry ``count``, or None if no via exceeds `LANE_SIZE`."""
    return find_hot_keys(entries, VIA_KEY, LANE_SIZE)


def join_on_via(left: DataFrame, right: DataFrame, busy: DataFrame | None) -> DataFrame:
    """Join ``a`` entries to ``b`` entries on the via, salting the hot vias listed in ``busy``."""
    join_key = VIA_KEY
    num_partitions = get_partition_count(left.sparkSession)
    if busy is not None:
        join_key = [*VIA_KEY, "lane"]
        num_salts = F.expr(f"int(ceil(coalesce(count, 1) / {LANE_SIZE}))")
        left = (
            left.join(busy, VIA_KEY, "left")
            .withColumn("lane", F.explode(F.sequence(F.lit(0), num_salts - 1)))
            .drop("count")
        )
        right = (
            right.join(busy, VIA_KEY, "left")
            .withColumn("lane", hash_bucket("b", num_salts))
            .drop("count")
        )
    return left.repartition(num_partitions, *join_key).join(
        right.repartition(num_partitions, *join_key).hint("merge"), join_key
    )


def top_hot_entries_per_entity(
    entries: DataFrame, busy: DataFrame, k: int
) -> DataFrame:
    """Return each entity's entries for its ``k`` hottest vias, with their rank."""
    return top_n(
        entries.join(busy, VIA_KEY), ["entity", "appid"], [F.desc("count"), "via"], k
    )


def sum_terms(df: DataFrame, keys: list[str], terms: Mapping[str, str]) -> DataFrame:
    """Group by ``keys`` and sum each SQL expression in ``terms``, aliased to its name."""
    return df.groupBy(keys).agg(
        *(F.expr(f"sum({term}) AS {name}") for name, term in terms.items())
    )


class CoRatings:
    """Sums ``terms`` over the common raters of each pair ``a`` < ``b`` on one axis that has at least one.

    ``support`` is the minimum and maximum rating count for an entity to be included. If ``partners``, a predicate
    on ``b``, is given, each ``a`` is paired only with other entities that satisfy it, regardless of id order.
    With ``count_raters``, tiled sums keep their `COUNT_COLUMNS`, which avoids the joins in `with_rater_counts`.
    """

    def __init__(
        self,
        ratings: DataFrame,
        axis: Axis,
        support: tuple[int, int] | None = None,
        partners: Column | None = None,
        count_raters: bool = False,
    ):
        self._count_raters = count_raters
        self.ratings = ratings.select("appid", "uid", "iid", "rating")
        self.axis = axis
        self._partners = partners
        self.entries = axis.entries(
            filter_by_support(self.ratings, axis, *support) if support else self.ratings
        )
        self.busy = find_hot_vias(axis.entries(self.ratings))

    def only_partners(self, df: DataFrame) -> DataFrame:
        """Keep the rows whose ``b`` satisfies the ``partners`` predicate, if there is one."""
        return df if self._partners is None else df.filter(self._partners)

    def directed(self, pairs: DataFrame) -> DataFrame:
        """Convert this instance's pairs to directed pairs. With ``partners``, they are already directed."""
        return symmetrize(pairs) if self._partners is None else pairs

    def _meet(self, left_entries: DataFrame) -> DataFrame:
        left = left_entries.withColumnsRenamed({"entity": "a", "rating": "x"})
        right = self.only_partners(
            self.entries.withColumnsRenamed({"entity": "b", "rating": "y"})
        )
        return join_on_via(left, right, self.busy).filter(
            "a < b" if self._partners is None else "a != b"
        )

    def _marked(self) -> DataFrame:
        """Return the entries with the hot via count (``crowd``) and ``partner`` flag that tiling requires."""
        if self.busy is None:
            entries = self.entries.withColumn("count", F.lit(0))
        else:
            entries = self.entries.join(self.busy, VIA_KEY, "left")
        is_partner = (
            F.lit(True)
            if self._partners is None
            else F.coalesce(self._partners, F.lit(False))
        )
        flagged = entries.withColumn("b", F.col("entity")).withColumn(
            "partner", is_partner
        )
        return flagged.selectExpr(
            *ENTITY_KEY, "via", "rating", "coalesce(count, 0) AS crowd", "partner"
        )

    def closest(
        self, measure: Measure, k: int, min_overlap: int = 1, include_self: bool = False
    ) -> DataFrame | None:
        """Return each entity's top ``k`` neighbours as `shortlists`, or None for unsupported ratings, measure or ``k``."""
        if measure.on_arrays is None or not 0 < k <= MAX_NEIGHBOURS:
            return None
        defer_mode = "busiest" if min_overlap > 1 else "none"
        if (
            pairing := plan_pairing(
                self.ratings, measure.terms, defer_mode, min_overlap, directed=True
            )
        ) is None:
            return None
        pairing = replace(pairing, include_self=include_self)
        return shortlists(
            self._marked(), self.axis.entries(self.ratings), pairing, measure, k
        )

    def _sums(
        self, terms: Mapping[str, str], defer_mode: str, min_overlap: int = 1
    ) -> DataFrame:
        defer_mode = "none" if self.busy is None else defer_mode
        directed = self._partners is not None
        if (
            pairing := plan_pairing(
                self.ratings, terms, defer_mode, min_overlap, directed
            )
        ) is not None:
            tiled_sums = compute_tiled_sums(self._marked(), self.ratings, pairing)
            return tiled_sums if self._count_raters else tiled_sums.drop(*COUNT_COLUMNS)
        join_fn = {
            "none": self._join_all,
            "busiest": self._join_beyond_busiest,
            "busy": self._join_beyond_busy,
        }[defer_mode]
        return (
            join_fn(terms).filter(f"n >= {min_overlap:d}")
            if min_overlap > 1
            else join_fn(terms)
        )

    def all_sums(self, terms: Mapping[str, str] = MOMENTS) -> DataFrame:
        """Return one row of sums for every pair."""
        return self._sums(terms, "none")

    def sums_beyond_busiest(
        self, terms: Mapping[str, str] = MOMENTS, min_overlap: int = 1
    ) -> DataFrame:
        """Return complete sums, excluding pairs that share only the hottest via of ``a``."""
        return self._sums(terms, "busiest", min_overlap)

    def sums_beyond_busy(
        self, terms: Mapping[str, str] = MOMENTS, min_overlap: int = 1
    ) -> DataFrame:
        """Return complete sums, excluding pairs that share only hot vias."""
        return self._sums(terms, "busy", min_overlap)

    def _join_all(self, terms: Mapping[str, str]) -> DataFrame:
        return sum_terms(self._meet(self.entries), PAIR_KEY, terms)

    def _join_beyond_busiest(self, terms: Mapping[str, str]) -> DataFrame:
        hottest_entries = top_hot_entries_per_entity(self.entries, self.busy, 1)
        deferred = hottest_entries.selectExpr(
            "appid", "entity", "via AS deferred", "rating AS own_rating"
        )
        remaining_entries = join_summary(
            self.entries, deferred, ENTITY_KEY, "left"
        ).filter("via IS DISTINCT FROM deferred")
        partial_sums = sum_terms(
            self._meet(remaining_entries), [*PAIR_KEY, "deferred", "own_rating"], terms
        )
        hot_entries = self.entries.join(self.busy, VIA_KEY).selectExpr(
            "appid", "entity AS b", "via AS deferred", "rating AS y"
        )
        joined = partial_sums.withColumnRenamed("own_rating", "x").join(
            hot_entries, ["appid", "b", "deferred"], "left"
        )
        total_exprs = (
            f"{name} + IF(y IS NULL, 0, {term}) AS {name}"
            for name, term in terms.items()
        )
        return joined.selectExpr(*PAIR_KEY, *total_exprs)

    def _join_beyond_busy(self, terms: Mapping[str, str]) -> DataFrame:
        partial_sums = materialize(
            sum_terms(
                self._meet(self.entries.join(self.busy, VIA_KEY, "left_anti")),
                PAIR_KEY,
                terms,
            )
        )
        hot_entries = self.entries.join(self.busy, VIA_KEY, "left_semi")
        left = partial_sums.select(PAIR_KEY).join(
            hot_entries.selectExpr(*VIA_KEY, "entity AS a", "rating AS x"),
            ["appid", "a"],
        )
        hot_co_ratings = left.join(
            hot_entries.selectExpr(*VIA_KEY, "entity AS b", "rating AS y"),
            [*VIA_KEY, "b"],
        )
        hot_terms = hot_co_ratings.selectExpr(
            *PAIR_KEY, *(f"{term} AS {name}" for name, term in terms.items())
        )
        return sum_terms(
            partial_sums.unionByName(hot_terms),
            PAIR_KEY,
            {name: name for name in terms},
        )

    def sums(
        self, min_overlap: int = 1, terms: Mapping[str, str] = MOMENTS
    ) -> DataFrame:
        """Return sums for pairs with at least ``min_overlap`` common raters. The term ``n`` must count those raters."""
        if min_overlap <= 1:
            return self.all_sums(terms)
        return self.sums_beyond_busiest(terms, min_overlap)


def filter_by_support(
    ratings: DataFrame, axis: Axis, min_ratings: int, max_ratings: int
) -> DataFrame:
    """Keep the ratings of entities whose rating count is within the inclusive bounds."""
    entity_key = ["appid", axis.entity]
    out_of_range = (
        ratings.groupBy(entity_key)
        .count()
        .filter(f"count NOT BETWEEN {min_ratings:d} AND {max_ratings:d}")
    )
    return join_summary(ratings, out_of_range, entity_key, "left_anti")


def with_rater_counts(pairs: DataFrame, ratings: DataFrame, axis: Axis) -> DataFrame:
    """Add ``raters_a`` and ``raters_b``, the total rating count for each side of the pair."""
    counts = ratings.groupBy("appid", axis.entity).count()
    for side in "ab":
        side_counts = counts.toDF("appid", side, f"raters_{side}")
        pairs = join_summary(pairs, side_counts, ["appid", side]).select(
            *pairs.columns, f"raters_{side}"
        )
    return pairs


def score_pairs(
    sums: DataFrame, ratings: DataFrame, axis: Axis, measure: Measure
) -> DataFrame:
    """Add the measure's ``score`` to co-rating sums, dropping the pairs for which it is undefined."""
    if measure.needs_raters and "raters_a" not in sums.columns:
        sums = with_rater_counts(sums, ratings, axis)
    if measure.needs_population:
        population = ratings.groupBy("appid").agg(
            F.count_distinct(axis.via).alias("population")
        )
        sums = sums.join(materialize_summary(population), "appid")
    for step in measure.steps:
        # Use a SQL generator so codegen doesn't inline all steps into one method too large for the JVM to compile.
        columns = ", ".join(
            f"{expression} AS {name}" for name, expression in step.items()
        )
        sums = sums.selectExpr("*", f"inline(array(struct({columns})))")
    return sums.withColumn("score", measure.score()).filter("score IS NOT NULL")


def similarities(
    ratings: DataFrame,
    axis: Axis,
    measure: Measure,
    min_overlap: int = 1,
    support: tuple[int, int] | None = None,
) -> DataFrame:
    """Return the sums and ``score`` for every pair ``a`` < ``b`` with at least ``min_overlap`` common raters."""
    co_ratings = CoRatings(ratings, axis, support, count_raters=measure.needs_raters)
    return score_pairs(
        co_ratings.sums(min_overlap, measure.terms), ratings, axis, measure
    ).drop("n_busy")


def compute_self_similarities(
    ratings: DataFrame, axis: Axis, measure: Measure
) -> DataFrame:
    """Return the sums and ``score`` for each entity paired with itself. Depending on the measure, the score may not be 1."""
    diagonal = ratings.selectExpr(
        "appid",
        f"{axis.entity} AS a",
        f"{axis.entity} AS b",
        "rating AS x",
        "rating AS y",
    )
    return score_pairs(
        sum_terms(diagonal, PAIR_KEY, measure.terms), ratings, axis, measure
    )


def symmetrize(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions in a single pass. Self-pairs are emitted once."""
    directions = (
        "inline(slice(array(struct(a, b), struct(b AS a, a AS b)), 1, IF(a = b, 1, 2)))"
    )
    return pairs.selectExpr(
        *(name for name in pairs.columns if name not in ("a", "b")), directions
    )
