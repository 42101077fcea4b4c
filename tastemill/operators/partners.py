"""Generate nearest-neighbour candidates without enumerating every pair on a giant via (an extremely hot join key).

A crawler that has visited a million items produces half a trillion pairs, and in nearly all of them it is the
only common rater. Two very popular items have the same effect on user pairs. Such pairs score the same whenever
their entities are peers, meaning they have identical ratings on the hot vias and the same rater count. Peer groups
are therefore scored against each other, and each entity's best groups are expanded into only as many candidates
as could reach its top k.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.measures import Measure
from tastemill.functions.numeric import round_score
from tastemill.operators import pairs
from tastemill.operators.pairs import ENTITY_KEY, PAIR_KEY, VIA_KEY, CoRatings
from tastemill.operators.ranking import with_position
from tastemill.operators.skew import explode_range, join_summary
from tastemill.sources.scratch import materialize

# Up to this many entries, enumerating a via's pairs is cheaper than grouping peers.
GIANT_VIA = 3000

# Few entities match on all hot vias, so grouping them only pays off if giant vias produce more pairs per rating than this.
PAIRS_PER_RATING = 2000

# A group pair is materialized and shuffled, so to pay off it must replace this many pairs that a task would only scan.
PAIRS_PER_GROUP_PAIR = 100


def find_neighbour_candidates(
    source: CoRatings,
    measure: Measure,
    k: int | None,
    allowed: DataFrame | None = None,
    min_overlap: int = 1,
) -> DataFrame:
    """Return scored pairs with at least ``min_overlap`` common raters, covering each ``a``'s top ``k`` (all if None).

    ``allowed`` restricts ``b`` to the listed ``appid`` and ``entity`` values. If it also has a non-negative ``factor``
    column, the top ``k`` are determined by the product of that factor and the rounded score.
    """
    if k is None or not _should_group_peers(source, min_overlap):
        return _filter_allowed(
            _score_directed_pairs(
                source, source.sums(min_overlap, measure.terms), measure
            ),
            "b",
            allowed,
        )
    split_fn = _split_by_single_via if min_overlap <= 1 else _split_by_all_hot_vias
    sums, members, group_sums = split_fn(source, measure)
    has_min_overlap = F.col("n") >= min_overlap
    group_pairs = pairs.score_pairs(
        group_sums.filter(has_min_overlap), source.ratings, source.axis, measure
    )
    # Groups only represent pairs that share enough hot vias, so expansion cannot duplicate any other enumerated pair.
    possible_duplicates = (
        sums.filter(F.col("n_busy") >= min_overlap)
        if "n_busy" in sums.columns
        else sums
    )
    known_pairs = source.directed(possible_duplicates.select(PAIR_KEY))
    expanded = _expand_peer_candidates(
        source,
        members,
        materialize(group_pairs.select("peers", "others", "score")),
        known_pairs,
        k,
        allowed,
    )
    return _filter_allowed(
        _score_directed_pairs(source, sums.filter(has_min_overlap), measure),
        "b",
        allowed,
    ).unionByName(expanded)


def try_direct_top_k(
    source: CoRatings,
    measure: Measure,
    k: int | None,
    min_overlap: int = 1,
    include_self: bool = False,
) -> DataFrame | None:
    """Delegate to `CoRatings.closest`, or return None if ``k`` is None or giant vias favour `find_neighbour_candidates`."""
    if k is None or _should_group_peers(source, min_overlap):
        return None
    return source.closest(measure, k, min_overlap, include_self)


def _should_group_peers(source: CoRatings, min_overlap: int) -> bool:
    """Return whether grouping peers is cheaper than enumerating the pairs on giant vias."""
    if source.busy is None:
        return False
    giant_vias = source.busy.filter(f"count > {GIANT_VIA}")
    if min_overlap <= 1:
        return not giant_vias.isEmpty()
    pair_count = _estimate_pair_count(giant_vias)
    if not pair_count or pair_count <= PAIRS_PER_RATING * source.ratings.count():
        return False
    hot_entries = source.entries.join(source.busy, VIA_KEY, "left_semi")
    signatures = hot_entries.groupBy(ENTITY_KEY).agg(
        F.expr("bit_xor(xxhash64(via)) AS habit")
    )
    giant_via_entries = join_summary(
        hot_entries.join(giant_vias, VIA_KEY, "left_semi"), signatures, ENTITY_KEY
    )
    group_counts = giant_via_entries.groupBy(VIA_KEY).agg(
        F.expr("count(DISTINCT habit) AS count")
    )
    return pair_count > PAIRS_PER_GROUP_PAIR * _estimate_pair_count(group_counts)


def _estimate_pair_count(via_counts: DataFrame) -> float:
    # Pairs that must share two vias are never joined on the hottest one, so exclude each app's largest via.
    pair_counts = via_counts.groupBy("appid").agg(
        F.expr("sum(pow(count, 2)) - max(pow(count, 2)) AS pairs")
    )
    return pair_counts.agg(F.sum("pairs")).first()[0] or 0.0


def _score_directed_pairs(
    source: CoRatings, sums: DataFrame, measure: Measure
) -> DataFrame:
    return source.directed(
        pairs.score_pairs(sums, source.ratings, source.axis, measure).select(
            *PAIR_KEY, "score"
        )
    )


def _filter_allowed(
    df: DataFrame, entity_col: str, allowed: DataFrame | None
) -> DataFrame:
    join_key = ["appid", entity_col]
    return (
        df
        if allowed is None
        else df.join(allowed.select(ENTITY_KEY).toDF(*join_key), join_key, "left_semi")
    )


def _get_hot_entries(source: CoRatings) -> DataFrame:
    rater_counts = source.entries.groupBy(ENTITY_KEY).agg(F.expr("count(*) AS raters"))
    return join_summary(
        source.entries.join(source.busy, VIA_KEY, "left_semi"), rater_counts, ENTITY_KEY
    )


def _split_by_single_via(
    source: CoRatings, measure: Measure
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return sums for enumerated pairs, each entity's ``peers`` groups, and sums for ``peers``/``others`` group pairs.

    An entity belongs to one peer group per hot via, and group pairs represent entity pairs that share only that via.
    """
    peer_cols = ["rating"] * measure.needs_ratings + ["raters"] * measure.needs_raters
    members = materialize(
        _get_hot_entries(source).select(
            *VIA_KEY, "entity", "rating", F.struct(*VIA_KEY, *peer_cols).alias("peers")
        )
    )
    groups = members.groupBy(*VIA_KEY, "peers").agg(F.min("entity"), F.min("rating"))
    joined = pairs.join_on_via(
        groups.toDF(*VIA_KEY, "peers", "a", "x"),
        groups.toDF(*VIA_KEY, "others", "b", "y"),
        source.busy,
    )
    group_sums = joined.withColumns(
        {name: F.expr(term) for name, term in measure.terms.items()}
    )
    return materialize(source.sums_beyond_busiest(measure.terms)), members, group_sums


def _split_by_all_hot_vias(
    source: CoRatings, measure: Measure
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Like `_split_by_single_via`, but peers match on all hot vias and groups represent pairs that share only hot vias."""
    hot_entries = materialize(_get_hot_entries(source))
    entry = F.struct(
        "via", *["rating"] * measure.needs_ratings, *["raters"] * measure.needs_raters
    )
    signatures = hot_entries.groupBy(ENTITY_KEY).agg(
        F.sha2(F.to_json(F.sort_array(F.collect_list(entry))), 256).alias("habit")
    )
    members = materialize(
        signatures.select(*ENTITY_KEY, F.struct("appid", "habit").alias("peers"))
    )
    representatives = materialize(
        members.groupBy("appid", "peers").agg(F.min("entity").alias("entity"))
    )
    representative_entries = hot_entries.join(representatives, ENTITY_KEY, "left_semi")
    cross_group_sums = CoRatings(
        source.axis.ratings(representative_entries), source.axis
    ).sums(2, measure.terms)
    self_pairs = representative_entries.selectExpr(
        "appid", "entity AS a", "entity AS b", "rating AS x", "rating AS y"
    )
    group_sums = pairs.symmetrize(
        cross_group_sums.unionByName(
            pairs.sum_terms(self_pairs, PAIR_KEY, measure.terms)
        )
    )
    for group_col, entity_col in (("peers", "a"), ("others", "b")):
        group_sums = group_sums.join(
            representatives.toDF("appid", group_col, entity_col), ["appid", entity_col]
        )
    return (
        materialize(source.sums_beyond_busy(measure.terms, min_overlap=2)),
        members,
        group_sums,
    )


def _expand_peer_candidates(
    source: CoRatings,
    members: DataFrame,
    group_pairs: DataFrame,
    known_pairs: DataFrame,
    k: int,
    allowed: DataFrame | None,
) -> DataFrame:
    """Expand group pairs into entity pairs that could reach the top ``k`` for their ``a``, excluding ``known_pairs``."""
    # Fetch extra candidates, since the entity itself and all its known neighbours may be filtered out.
    known_counts = known_pairs.groupBy("appid", F.col("a").alias("entity")).count()
    search_depths = join_summary(members, known_counts, ENTITY_KEY, "left").selectExpr(
        "peers", "entity AS a", f"coalesce(count, 0) + {k + 1:d} AS depth"
    )
    group_pairs = join_summary(
        group_pairs,
        search_depths.groupBy("peers").agg(F.expr("max(depth) AS deepest")),
        ["peers"],
    )
    candidates = source.only_partners(members.withColumn("b", F.col("entity")))
    candidates = candidates if allowed is None else candidates.join(allowed, ENTITY_KEY)
    ranked_candidates = _rank_group_candidates(
        group_pairs.withColumn("level", round_score(F.col("score"))), candidates
    )
    expanded = explode_range(search_depths, "depth", "position").join(
        ranked_candidates, ["peers", "position"]
    )
    return (
        expanded.filter("a != b")
        .join(known_pairs, PAIR_KEY, "left_anti")
        .select(*PAIR_KEY, "score")
    )


def _rank_group_candidates(group_pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return at least the top ``deepest`` candidates ``b`` for each ``peers`` group, ranked by ``position``."""
    is_weighted = "factor" in candidates.columns
    # Sort by factor descending for positive scores and ascending for negative ones; for zero scores, sort by id only.
    signs_expr, factor_expr = (
        ("array(-1D, 0D, 1D)", "factor")
        if is_weighted
        else ("array(0D)", "1D AS factor")
    )
    candidates = candidates.selectExpr(
        "appid", "b", "peers", factor_expr, f"explode({signs_expr}) AS sign"
    )
    candidates = candidates.withColumn(
        "line", F.expr("struct(peers AS others, sign)")
    ).drop("peers")
    ranked_members = with_position(
        candidates, "line", [F.expr("-sign * factor + 0D"), "b"]
    )
    group_pairs = group_pairs.withColumn(
        "line", F.expr(f"struct(others, IF({is_weighted}, sign(level), 0D) AS sign)")
    )
    group_pairs = group_pairs.join(
        ranked_members.filter("position = 1").select("line", "total"), "line"
    )
    window_sum = "sum(total) OVER (PARTITION BY peers ORDER BY level DESC RANGE BETWEEN {} AND CURRENT ROW)".format
    # Without factors, all members of a higher-scoring group rank first.
    preceding_count = (
        "0"
        if is_weighted
        else f"{window_sum('UNBOUNDED PRECEDING')} - {window_sum('CURRENT ROW')}"
    )
    limits = group_pairs.selectExpr(
        "peers",
        "line",
        "score",
        "level",
        f"least(total, deepest - ({preceding_count})) AS wanted",
    )
    top_members = explode_range(limits.filter("wanted > 0"), "wanted", "position").join(
        ranked_members, ["line", "position"]
    )
    order_by = [F.expr("level * factor + 0D").desc(), "b"]
    return with_position(
        top_members.select("peers", "appid", "b", "score", "level", "factor"),
        "peers",
        order_by,
    )
