"""DuckDB reference queries for the content-based jobs, scoring every item for each user or request."""

from tastemill.plans.preparation_sql import top_n_sql, matches_item_types

_ITEM_TYPES = "SELECT DISTINCT appid, iid, unnest(itypes) AS itype FROM catalog_items"

ENGINE_VOCABULARY = f"""
    SELECT engineid, itype,
        (row_number() OVER (PARTITION BY engineid ORDER BY list_position(itypes, itype), itype))::INT AS position,
        item_count
    FROM engines JOIN (SELECT appid, itype, count(*) AS item_count FROM ({_ITEM_TYPES}) GROUP BY ALL) USING (appid)
    WHERE {matches_item_types("[itype]", "itypes")}"""

PROFILES = f"""
    SELECT appid, uid, itype,
        IF(sum(hits) OVER own > 0, hits / sum(hits) OVER own, 1 / count(*) OVER own) AS weight
    FROM app_users JOIN (SELECT DISTINCT appid, itype FROM ({_ITEM_TYPES})) USING (appid) LEFT JOIN (
        SELECT appid, uid, itype, count(*) AS hits FROM user_actions JOIN ({_ITEM_TYPES}) USING (appid, iid)
        WHERE action = 'rate' AND v > 3 GROUP BY ALL) USING (appid, uid, itype)
    WINDOW own AS (PARTITION BY appid, uid) QUALIFY weight > 0"""

_WEIGHTS = f"SELECT appid, uid, map_from_entries(list((itype, weight))) AS weights FROM ({PROFILES}) GROUP BY ALL"
_SCORE = (
    "round(coalesce(list_sum([weights[itype] FOR itype IN i.itypes]), 0), 9) AS score"
)

CONTENT_LISTS = top_n_sql(
    f"SELECT appid, uid, iid, {_SCORE} FROM ({_WEIGHTS}) JOIN catalog_items i USING (appid) WHERE inactive IS NOT TRUE",
    "appid, uid",
)

_LIVE_SCORES = f"""
    SELECT request_id, n, iid, {_SCORE}
    FROM rec_requests r JOIN engines USING (engineid) JOIN ({_WEIGHTS}) USING (appid, uid)
        JOIN catalog_items i USING (appid)
    WHERE kind = 'itemrec' AND n BETWEEN 1 AND 100 AND inactive IS NOT TRUE
        AND starttime < received AND coalesce(received < endtime, true) AND {matches_item_types("i.itypes", "r.itypes")}"""

LIVE_CONTENT_ANSWERS = f"SELECT request_id, rank, iid, score FROM ({top_n_sql(_LIVE_SCORES, 'request_id', n='n')})"
