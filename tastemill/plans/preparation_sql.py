"""DuckDB SQL for ratings and seen pairs, plus SQL fragments shared with other jobs."""

AS_OF = "TIMESTAMPTZ '2024-07-01 00:00:00+00'"
TEST_FROM = "TIMESTAMPTZ '2024-06-01 00:00:00+00'"


def matches_item_types(itypes: str, allowed_types: str) -> str:
    """Build a predicate that is true if ``allowed_types`` is null, is empty or overlaps ``itypes``."""
    return f"(coalesce(len({allowed_types}), 0) = 0 OR list_has_any({itypes}, {allowed_types}))"


def top_n_sql(scores: str, keys: str, item_col: str = "iid", n: int | str = 10) -> str:
    """Build a query for the top ``n`` rows per key by score, with their rank."""
    return f"""
    SELECT *, (row_number() OVER (PARTITION BY {keys} ORDER BY score DESC, {item_col}))::INT AS rank
    FROM ({scores}) QUALIFY rank <= {n}"""


def eligible(items: str = "catalog_items", at: str = AS_OF) -> str:
    """Build a query for the items eligible for recommendation at the given time."""
    return f"""
    SELECT * FROM {items}
    WHERE inactive IS NOT TRUE AND coalesce(starttime <= {at}, true) AND coalesce({at} < endtime, true)"""


def ratings(
    actions: str = "user_actions",
    users: str = "app_users",
    items: str = "catalog_items",
) -> str:
    """Build a query for the latest rating and timestamp per known user and item, using the default action ratings."""
    return f"""
    SELECT * FROM (
        SELECT appid, uid, iid, t, CASE action WHEN 'rate' THEN IF(v BETWEEN 1 AND 5, v, NULL)
            WHEN 'dislike' THEN 1 WHEN 'view' THEN 3 WHEN 'like' THEN 4 WHEN 'conversion' THEN 5 END AS rating
        FROM {actions} SEMI JOIN {users} USING (appid, uid) SEMI JOIN {items} USING (appid, iid))
    WHERE rating IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY appid, uid, iid ORDER BY t DESC, rating DESC) = 1"""


RATINGS = ratings()
ELIGIBLE = eligible()
SEEN = """
    SELECT DISTINCT appid, uid, iid FROM user_actions
    WHERE action IN ('rate', 'like', 'dislike', 'view', 'conversion')"""

_ENGINE_ACTIONS = f"""
    SELECT engineid, uid, iid, action, t, conflict_policy, seen_actions,
        CASE action WHEN 'rate' THEN IF(v BETWEEN 1 AND 5, v, NULL) WHEN 'view' THEN view_value
            WHEN 'like' THEN like_value WHEN 'dislike' THEN dislike_value
            WHEN 'conversion' THEN conversion_value END AS value
    FROM user_actions JOIN engines USING (appid) JOIN app_users USING (appid, uid) JOIN catalog_items USING (appid, iid)
    WHERE {matches_item_types("catalog_items.itypes", "engines.itypes")}"""

ENGINE_RATINGS = f"""
    SELECT engineid, uid, iid, CASE conflict_policy WHEN 'highest' THEN max(value) WHEN 'lowest' THEN min(value)
        ELSE first(value ORDER BY t DESC, value DESC) END AS rating
    FROM ({_ENGINE_ACTIONS}) WHERE value IS NOT NULL GROUP BY engineid, uid, iid, conflict_policy"""

ENGINE_SEEN_PAIRS = f"""
    SELECT DISTINCT engineid, uid, iid FROM ({_ENGINE_ACTIONS})
    WHERE IF(len(seen_actions) > 0, action IN seen_actions, action = 'rate' OR value IS NOT NULL)"""

CANDIDATE_COUNTS = f"""
    SELECT appid, uid, count(iid) AS eligible, count(acted) AS seen, count(iid) - count(acted) AS candidates
    FROM app_users LEFT JOIN ({ELIGIBLE}) USING (appid)
        LEFT JOIN (SELECT *, true AS acted FROM ({SEEN})) USING (appid, uid, iid)
    GROUP BY appid, uid"""
