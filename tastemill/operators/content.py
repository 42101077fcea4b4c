"""Content-based recommendation: user preferences are weights over item types, and items are scored by their types.

A content model is one table of ``appid``, ``uid``, ``itype``, ``weight`` with three kinds of row:

* ``uid`` and ``itype``: a user's preference weight for that type;
* ``uid`` only: a cold-start user, with this uniform weight for every type in the vocabulary;
* ``itype`` only: a type in the app's vocabulary.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.defaults import TOP_N
from tastemill.functions.catalog import matches_type_filter, is_active, is_null_or_empty
from tastemill.functions.numeric import round_score
from tastemill.functions.timeslots import TimeSlots
from tastemill.operators.ranking import top_n_by_score, top_n, with_position
from tastemill.operators.skew import join_summary
from tastemill.session import get_partition_count
from tastemill.sources.scratch import materialize_summary, materialize

# A rating above this threshold counts as a preference for the item's types.
LIKE_THRESHOLD = 3

# Items with up to this many types are indexed under every subset of them.
MAX_INDEXED_TYPES = 4

_QUERY_KEY = ["ask", "appid"]
_SUBSET_KEY = ["appid", "slot", "filter", "subset"]
_FALLBACK_LIST_KEY = ["slot", "appid", "undecided", "filter"]
_ITEM_FILTERS = "explode(array_append(transform(array_distinct(itypes), itype -> array(itype)), array()))"
_QUERY_FILTERS = "explode(IF(size(wanted) > 0, transform(wanted, itype -> array(itype)), array(array())))"


def app_types(items: DataFrame) -> DataFrame:
    """Return each app's item types with their ``item_count``, including inactive and expired items."""
    item_types = items.selectExpr("appid", "explode(array_distinct(itypes)) AS itype")
    return item_types.groupBy("appid", "itype").agg(F.expr("count(*) AS item_count"))


def engine_vocabulary(engines: DataFrame, items: DataFrame) -> DataFrame:
    """Return each engine's allowed types with their ``position``: in its configured order, else alphabetical."""
    types = join_summary(
        engines.select("engineid", "appid", "itypes"), app_types(items), ["appid"]
    )
    indexed = types.withColumn("listed", F.expr("array_position(itypes, itype)"))
    allowed = indexed.filter(
        is_null_or_empty(F.col("itypes")) | (F.col("listed") > 0)
    ).drop("itypes")
    ranked = with_position(allowed, "engineid", ["listed", "itype"])
    return ranked.selectExpr(
        "engineid", "itype", "int(position) AS position", "item_count"
    )


def fit_model(
    users: DataFrame,
    items: DataFrame,
    actions: DataFrame,
    features: list[str] | None = None,
) -> DataFrame:
    """Weight each type by its relative frequency among the types of a user's liked items, counting repeat ratings.

    ``features`` limits the vocabulary to those types.
    """
    item_types = items.selectExpr(
        "appid", "iid", "explode(array_distinct(itypes)) AS itype"
    )
    if features:
        item_types = item_types.filter(F.col("itype").isin(features))
    liked = (
        actions.filter(f"action = 'rate' AND v > {LIKE_THRESHOLD}")
        .groupBy("appid", "uid", "iid")
        .count()
    )
    counts = (
        liked.join(item_types, ["appid", "iid"])
        .groupBy("appid", "uid", "itype")
        .agg(F.expr("sum(count) AS hits"))
    )
    shares = counts.selectExpr(
        "appid",
        "uid",
        "itype",
        "hits / sum(hits) OVER (PARTITION BY appid, uid) AS share",
    )
    vocabulary = item_types.select("appid", "itype").distinct()
    sizes = vocabulary.groupBy("appid").agg(F.expr("count(*) AS size"))
    profiles = join_summary(users.select("appid", "uid"), sizes, ["appid"]).join(
        shares, ["appid", "uid"], "left"
    )
    weights = profiles.selectExpr(
        "appid", "uid", "itype", "coalesce(share, 1 / size) AS weight"
    )
    return weights.unionByName(vocabulary, allowMissingColumns=True)


def _vocabulary(model: DataFrame) -> DataFrame:
    return model.filter("uid IS NULL").select("appid", "itype")


def user_profiles(model: DataFrame) -> DataFrame:
    """Return one row per user and type with a positive weight, expanding cold-start users over the vocabulary."""
    cold_start = (
        model.filter("itype IS NULL").drop("itype").join(_vocabulary(model), "appid")
    )
    return model.filter("uid IS NOT NULL AND itype IS NOT NULL").unionByName(cold_start)


def _group_by_type_set(catalog: DataFrame, depth: int) -> DataFrame:
    """Group each slot's items by type set, since items with the same types score equally for any user.

    Ties go to the smaller id, so only a group's first ``depth`` items can be recommended, and the
    top items always come from the top groups when groups are ranked by their ``first`` item.
    """
    key = ["itypes", "appid", "slot"]
    top_items = top_n(
        catalog.withColumn("itypes", F.sort_array("itypes")), key, ["iid"], depth
    )
    return top_items.groupBy(key).agg(
        F.expr("min(iid) AS first"), F.expr("sort_array(collect_list(iid)) AS iids")
    )


def _extend_subset_key(subset: str, itype: str) -> str:
    """Return SQL that appends a type to a subset key. Length prefixes prevent key collisions."""
    return f"concat({subset}, length({itype}), ':', {itype})"


def _build_subset_index(item_groups: DataFrame, depth: int) -> DataFrame:
    """Index the ``depth`` smallest item ids per slot, ``filter`` (one requested type or none) and type ``subset``."""
    merge_sql = f"(names, itype) -> concat(names, transform(names, name -> {_extend_subset_key('name', 'itype')}))"
    subsets = F.expr(
        f"array_except(aggregate(itypes, array(''), {merge_sql}), array(''))"
    )
    exploded = item_groups.withColumn("subset", F.explode(subsets))
    top_items = top_n(
        exploded.select(*_SUBSET_KEY, F.explode("iids").alias("iid")),
        _SUBSET_KEY,
        ["iid"],
        depth,
    )
    return top_items.groupBy(_SUBSET_KEY).agg(
        F.expr("sort_array(collect_list(iid)) AS iids")
    )


def _index_requested_filters(
    queries: DataFrame, item_groups: DataFrame, depth: int
) -> DataFrame:
    """Materialize the result of `_build_subset_index` for only the filters that the queries use."""
    filters = queries.selectExpr("appid", f"{_QUERY_FILTERS} AS filter").distinct()
    matched = item_groups.withColumn("filter", F.expr(_ITEM_FILTERS)).join(
        materialize(filters), ["appid", "filter"], "semi"
    )
    return materialize(_build_subset_index(matched, depth))


def matching_subsets(
    queries: DataFrame,
    item_groups: DataFrame,
    model: DataFrame,
    depth: int,
    levels: int,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each subset of a user's types that some item has, with its total ``weight`` and item count (``stock``).

    Subsets are extended one type at a time and pruned when no item in the app has them. A type may repeat, as in
    an item. Expansion runs once per query; slots and filters are exploded only once the preferences can be dropped.
    """
    index = (
        _index_requested_filters(queries, item_groups, depth)
        if index is None
        else index
    )
    item_counts = materialize(index.selectExpr(*_SUBSET_KEY, "size(iids) AS stock"))
    catalog_subsets = materialize_summary(
        item_counts.select("appid", "subset").distinct()
    )
    preferences = model.filter("uid IS NOT NULL AND itype IS NOT NULL").groupBy(
        "appid", "uid"
    )
    preferences = preferences.agg(
        F.expr("sort_array(collect_list(struct(itype, weight))) AS tastes")
    )
    per_query = queries.groupBy(*_QUERY_KEY, "uid", "n", "wanted").agg(
        F.expr("collect_list(slot) AS slots")
    )
    joined = join_summary(per_query, preferences, ["appid", "uid"]).repartition(
        get_partition_count(queries.sparkSession), *_QUERY_KEY
    )
    matches = joined.selectExpr("*", "'' AS subset", "0D AS weight", "0 AS last")
    # An index past the user's last type leaves the subset unchanged, so the result includes matches of every size.
    for _ in range(levels):
        extended = matches.withColumn(
            "last", F.expr("explode(sequence(last, size(tastes)))")
        ).selectExpr(
            *_QUERY_KEY,
            *("n", "slots", "wanted", "tastes", "last"),
            f"coalesce({_extend_subset_key('subset', 'get(tastes, last).itype')}, subset) AS subset",
            "weight + coalesce(get(tastes, last).weight, 0) AS weight",
        )
        matches = extended.join(catalog_subsets, ["appid", "subset"])
    exploded = matches.withColumn("slot", F.explode("slots")).withColumn(
        "filter", F.expr(_QUERY_FILTERS)
    )
    return exploded.select("ask", "n", "weight", *_SUBSET_KEY).join(
        item_counts, _SUBSET_KEY
    )


def _indexed_candidates(
    queries: DataFrame,
    item_groups: DataFrame,
    model: DataFrame,
    depth: int,
    levels: int,
) -> DataFrame:
    """Generate candidates from items with few types, at a cost that doesn't grow with the catalog.

    An item's score is the weight of the subset it shares with the user. All items with that subset score at least
    as much, so only those with the smallest ids can reach the top N. Ids are fetched only for the best subsets.
    """
    index = _index_requested_filters(queries, item_groups, depth)
    scored = matching_subsets(
        queries, item_groups, model, depth, levels, index
    ).withColumn("score", round_score(F.col("weight")))
    score_cutoff = F.expr(
        "max(IF(stock >= n, score, 0)) OVER (PARTITION BY ask, appid)"
    )
    top_subsets = (
        scored.withColumn("assured", score_cutoff)
        .filter("score >= assured")
        .join(index, _SUBSET_KEY)
    )
    return top_subsets.selectExpr(
        *_QUERY_KEY, "n", "explode(slice(iids, 1, n)) AS iid", "score"
    )


def _unindexed_candidates(
    queries: DataFrame, item_groups: DataFrame, model: DataFrame, depth: int
) -> DataFrame:
    """Generate candidates from the top-scoring item groups that have one of the user's preferred types."""
    by_type = item_groups.selectExpr(
        "appid", "slot", "first", "itypes", "explode(itypes) AS itype"
    )
    preferences = queries.join(model, ["appid", "uid"]).repartition(
        get_partition_count(queries.sparkSession), *_QUERY_KEY
    )
    allowed = preferences.join(by_type, ["appid", "slot", "itype"]).filter(
        matches_type_filter(F.col("itypes"), F.col("wanted"))
    )
    scored = allowed.groupBy(*_QUERY_KEY, "n", "slot", "first").agg(
        round_score(F.sum("weight")).alias("score")
    )
    top_groups = (
        top_n_by_score(scored, _QUERY_KEY, depth, "first")
        .filter("rank <= n")
        .join(item_groups, ["appid", "slot", "first"])
    )
    return top_groups.selectExpr(
        *_QUERY_KEY, "n", "explode(slice(iids, 1, n - rank + 1)) AS iid", "score"
    )


def _build_fallback_lists(
    item_groups: DataFrame, model: DataFrame, depth: int
) -> DataFrame:
    """Build non-personalized top item lists per slot and ``filter`` (one requested type or none).

    For cold-start (``undecided``) users, these are the items with the most ``types`` in the vocabulary. For other
    users they are the smallest ids, used as backfill when too few items match their preferences.
    """
    group_key = ["appid", "slot", "first"]
    group_types = item_groups.selectExpr(*group_key, "explode(itypes) AS itype")
    type_counts = (
        group_types.join(_vocabulary(model), ["appid", "itype"], "left_semi")
        .groupBy(group_key)
        .count()
    )
    scored = (
        join_summary(item_groups, type_counts, group_key, "left")
        .withColumn("filter", F.expr(_ITEM_FILTERS))
        .withColumn("undecided", F.expr("explode(array(true, false))"))
        .selectExpr(
            *_FALLBACK_LIST_KEY,
            "IF(undecided, coalesce(count, 0), 0) AS score",
            "explode(iids) AS iid",
        )
    )
    entries = F.expr(
        "sort_array(collect_list(struct(rank, iid, score AS types))) AS entries"
    )
    return (
        top_n_by_score(scored, _FALLBACK_LIST_KEY, depth)
        .groupBy(_FALLBACK_LIST_KEY)
        .agg(entries)
    )


def _fallback_candidates(
    queries: DataFrame, item_groups: DataFrame, model: DataFrame, depth: int
) -> DataFrame:
    """Generate candidates from `_build_fallback_lists` for each requested type."""
    lookups = queries.withColumn("undecided", F.expr("even_weight > 0")).withColumn(
        "filter", F.expr(_QUERY_FILTERS)
    )
    matched = join_summary(
        lookups, _build_fallback_lists(item_groups, model, depth), _FALLBACK_LIST_KEY
    )
    candidates = matched.selectExpr(
        *_QUERY_KEY, "n", "even_weight", "inline(slice(entries, 1, n))"
    )
    return candidates.select(
        *_QUERY_KEY,
        "n",
        "iid",
        round_score(F.expr("types * even_weight")).alias("score"),
    )


def _rank_by_content(
    queries: DataFrame, catalog: DataFrame, model: DataFrame, depth: int
) -> DataFrame:
    """Rank the top ``n`` <= ``depth`` items per query (``ask``). ``queries`` has one row per query and slot."""
    item_groups = materialize(_group_by_type_set(catalog, depth))
    num_partitions = get_partition_count(queries.sparkSession)
    queries = join_summary(
        queries,
        item_groups.select("appid", "slot").distinct(),
        ["appid", "slot"],
        "left_semi",
    )
    indexable = F.size("itypes") <= MAX_INDEXED_TYPES
    levels, num_unindexed = item_groups.select(
        F.max(F.when(indexable, F.size("itypes"))), F.count_if(~indexable)
    ).first()
    candidates = _fallback_candidates(queries, item_groups, model, depth)
    if levels:
        candidates = candidates.union(
            _indexed_candidates(
                queries, item_groups.filter(indexable), model, depth, levels
            )
        )
    if num_unindexed:
        candidates = candidates.union(
            _unindexed_candidates(queries, item_groups.filter(~indexable), model, depth)
        )
    scores = (
        candidates.repartition(num_partitions, *_QUERY_KEY)
        .groupBy(*_QUERY_KEY, "n", "iid")
        .agg(F.expr("max(score) AS score"))
    )
    return top_n_by_score(scores, _QUERY_KEY, depth).filter("rank <= n")


def _profiled_users(model: DataFrame) -> DataFrame:
    """Return every user in the model with ``even_weight``: the uniform weight for cold-start users, otherwise 0."""
    users = model.filter("uid IS NOT NULL")
    return users.selectExpr(
        "appid", "uid", "IF(itype IS NULL, weight, 0) AS even_weight"
    ).distinct()


def recommend(model: DataFrame, items: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return each user's top ``n`` active items, scored by summing the user's weights over the item's types."""
    no_filter = "CAST(NULL AS array<string>) AS wanted"
    queries = _profiled_users(model).selectExpr(
        "*", "uid AS ask", "0L AS slot", f"{n:d} AS n", no_filter
    )
    catalog = items.filter(is_active()).selectExpr(
        "appid", "0L AS slot", "iid", "itypes"
    )
    return _rank_by_content(queries, catalog, model, n).selectExpr(
        "appid", "ask AS uid", "iid", "score", "rank"
    )


def serve_requests(
    requests: DataFrame, model: DataFrame, items: DataFrame
) -> DataFrame:
    """Serve each request from the catalog as of the time it was received, so new items need no retraining.

    ``requests`` has ``request_id``, ``appid``, ``uid``, ``n``, ``itypes`` and ``received``. An item
    is eligible if it is active and the request falls strictly between its start and end times.
    """
    time_sql = "unix_micros(received)"
    min_time, max_time, depth = requests.selectExpr(
        f"nvl(min({time_sql}), 0)", f"nvl(max({time_sql}), 0)", "nvl(max(n), 1)"
    ).first()
    slots = TimeSlots(min_time, max_time)
    matched = join_summary(requests, _profiled_users(model), ["appid", "uid"])
    by_slot = matched.withColumn("slot", F.explode(slots.holding(time_sql)))
    queries = by_slot.selectExpr(
        "request_id AS ask",
        "appid",
        "uid",
        "even_weight",
        "slot",
        "n",
        "itypes AS wanted",
    )

    item_slots = F.explode(
        slots.tiling("unix_micros(starttime) + 1", "unix_micros(endtime)")
    ).alias("slot")
    catalog = items.filter(is_active() & F.isnotnull("starttime")).select(
        "appid", item_slots, "iid", "itypes"
    )
    query_slots = requests.select(
        "appid", F.explode(slots.holding(time_sql)).alias("slot")
    ).distinct()
    ranked = _rank_by_content(
        queries,
        join_summary(catalog, query_slots, ["appid", "slot"], "left_semi"),
        model,
        depth,
    )
    return ranked.selectExpr("ask AS request_id", "rank", "iid", "score")
