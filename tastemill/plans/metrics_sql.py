"""DuckDB reference queries for the metric jobs."""

from tastemill.plans.preparation_sql import TEST_FROM, top_n_sql

# Given the ranked list ``offered`` and the relevant set ``wanted``: the hit ranks and the sum of precision at each.
_HIT_RANKS = "[r FOR r IN range(1, len(offered) + 1) IF offered[r] IN wanted]"
_PRECISION_SUM = (
    f"coalesce(list_sum(list_transform({_HIT_RANKS}, lambda r, hits: hits / r)), 0)"
)


def user_average_precisions(
    lists_sql: str, relevant_sql: str, keys: str, extra_keys: str = ""
) -> str:
    """Build a query for each user's average precision.

    ``extra_keys`` optionally lists more grouping columns from ``relevant_sql``, each preceded by a comma.
    """
    return f"""
    SELECT {keys}{extra_keys}, uid, len(wanted) AS relevant, coalesce(len(offered), 0)::INT AS listed,
        coalesce(len({_HIT_RANKS}), 0)::INT AS hits, IF(listed = 0, 0, {_PRECISION_SUM} / least(listed, relevant)) AS ap
    FROM (SELECT {keys}{extra_keys}, uid, list(DISTINCT iid) AS wanted FROM ({relevant_sql}) GROUP BY ALL)
        LEFT JOIN (SELECT {keys}, uid, list(iid ORDER BY rank) AS offered FROM ({lists_sql}) GROUP BY ALL)
        USING ({keys}, uid)"""


def _item_mean_precisions(
    lists_sql: str, visits_sql: str, relevant_sql: str, keys: str, divisor: str
) -> str:
    return f"""
    SELECT {keys}, iid, avg({_PRECISION_SUM} / {divisor}) AS value
    FROM (SELECT {keys}, iid, list(simiid ORDER BY rank) AS offered FROM ({lists_sql}) GROUP BY ALL)
        JOIN (SELECT DISTINCT {keys}, uid, iid FROM ({visits_sql})) USING ({keys}, iid)
        LEFT JOIN (SELECT {keys}, uid, list(DISTINCT iid) AS wanted FROM ({relevant_sql}) GROUP BY ALL) USING ({keys}, uid)
    GROUP BY {keys}, iid"""


def visitor_scores(
    lists_sql: str, visits_sql: str, relevant_sql: str, keys: str
) -> str:
    """Build a query for ISMAP: the AP of each item's list, averaged over its visitors and then over items."""
    item_scores_sql = _item_mean_precisions(
        lists_sql, visits_sql, relevant_sql, keys, "len(offered)"
    )
    return f"SELECT {keys}, count(*) AS item_count, avg(value) AS score FROM ({item_scores_sql}) GROUP BY ALL"


_HELD_OUT = f"FROM user_actions JOIN engines USING (appid) WHERE t >= {TEST_FROM}"
_MEETS_GOAL = """CASE WHEN goal IN ('view', 'like', 'conversion') THEN action = goal
    WHEN goal IN ('rate3', 'rate4', 'rate5') THEN action = 'rate' AND v >= try_cast(goal[5] AS INT) END"""


def _relevant_pairs(kind: str) -> str:
    return (
        f"SELECT engineid, uid, iid {_HELD_OUT} AND {_MEETS_GOAL} AND kind = '{kind}'"
    )


def _ranked_lists(kind: str, subject_col: str, item_col: str) -> str:
    scores_sql = f"""SELECT engineid, subject AS {subject_col}, iid AS {item_col}, score
        FROM stored_scores JOIN engines USING (engineid) WHERE kind = '{kind}' AND isfinite(score)"""
    return top_n_sql(scores_sql, f"engineid, {subject_col}", item_col)


_USER_LISTS = _ranked_lists("itemrec", "uid", "iid")
_ITEM_LISTS = _ranked_lists("itemsim", "iid", "simiid")

RELEVANT_PAIRS = f"SELECT engineid, uid, iid, count(*) AS actions {_HELD_OUT} AND {_MEETS_GOAL} GROUP BY ALL"

AVERAGE_PRECISIONS = user_average_precisions(
    _USER_LISTS, _relevant_pairs("itemrec"), "engineid"
)

MEAN_AVERAGE_PRECISIONS = f"""
    SELECT engineid, count(*) AS users, count(*) FILTER (ap = 0) AS zero_users, coalesce(lists, 0) AS listed_users,
        avg(ap) AS score, IF(lists IS NULL, NULL, sum(ap) / least(count(*), lists)) AS score_min_users
    FROM ({AVERAGE_PRECISIONS})
        LEFT JOIN (SELECT engineid, count(DISTINCT uid) AS lists FROM ({_USER_LISTS}) GROUP BY ALL) USING (engineid)
    GROUP BY engineid, lists"""

VISITOR_SCORES = visitor_scores(
    _ITEM_LISTS,
    f"SELECT engineid, uid, iid {_HELD_OUT}",
    _relevant_pairs("itemsim"),
    "engineid",
)

_RELEVANT_USER_PRECISIONS = _item_mean_precisions(
    _ITEM_LISTS,
    _relevant_pairs("itemsim"),
    _relevant_pairs("itemsim"),
    "engineid",
    "least(len(offered), len(wanted))",
)

RELEVANT_USER_SCORES = f"""
    SELECT engineid, listed_items, relevant_items, coalesce(total, 0) / least(listed_items, relevant_items) AS score
    FROM (SELECT engineid, count(DISTINCT iid) AS listed_items FROM ({_ITEM_LISTS}) GROUP BY ALL)
        JOIN (SELECT engineid, count(DISTINCT iid) AS relevant_items FROM ({_relevant_pairs("itemsim")}) GROUP BY ALL)
        USING (engineid)
        LEFT JOIN (SELECT engineid, sum(value) AS total FROM ({_RELEVANT_USER_PRECISIONS}) GROUP BY ALL) USING (engineid)"""
