"""DuckDB reference queries for the retraining, merge and full-cycle jobs."""

from tastemill.plans.baselines_sql import popular_lists
from tastemill.plans.ingestion_sql import SYNCED_ACTIONS, SYNCED_ITEMS, SYNCED_USERS
from tastemill.plans.neighbourhoods_sql import correlated_item_lists, weighted_sum_lists
from tastemill.plans.preparation_sql import (
    ELIGIBLE,
    ENGINE_RATINGS,
    RATINGS,
    top_n_sql,
    eligible,
    ratings,
)
from tastemill.plans.serving_sql import recommendations


def _ratings_for_algorithm(algorithm: str) -> str:
    return f"FROM engine_rated WHERE algorithm = '{algorithm}'"


RETRAINED_SCORES = f"""
    WITH due AS (
        FROM engines WHERE training_disabled IS NOT TRUE AND algorithm IN ('weighted_sum', 'popular', 'similar_items')
    ), engine_rated AS MATERIALIZED (
        SELECT engineid AS appid, uid, iid, rating, algorithm FROM ({ENGINE_RATINGS}) JOIN due USING (engineid)
    ), offered AS MATERIALIZED (
        SELECT engineid AS appid, iid, i.itypes FROM ({ELIGIBLE}) i JOIN due USING (appid)
    ), trained AS (
        SELECT appid, uid AS subject, iid, score FROM ({weighted_sum_lists(_ratings_for_algorithm("weighted_sum"), "FROM offered")})
        UNION ALL SELECT appid, uid, iid, score FROM ({popular_lists(_ratings_for_algorithm("popular"), "FROM offered")})
        UNION ALL SELECT appid, iid, simiid, score
        FROM ({correlated_item_lists(_ratings_for_algorithm("similar_items"), "FROM offered")})
    )
    SELECT appid AS engineid, subject, iid, score, itypes, true AS retrained
    FROM trained JOIN offered USING (appid, iid)
    UNION ALL SELECT engineid, subject, iid, score, itypes, false FROM stored_scores ANTI JOIN due USING (engineid)"""

MERGED_LISTS = top_n_sql(
    f"""
    SELECT engineid, uid, iid, score, rated, itypes FROM (
        SELECT engineid, appid, uid, iid, score, false AS rated
        FROM (SELECT *, subject AS uid FROM stored_scores) s JOIN engines e USING (engineid)
            SEMI JOIN app_users USING (appid, uid) ANTI JOIN ({RATINGS}) USING (appid, uid, iid)
        WHERE kind = 'itemrec' AND isfinite(score) AND NOT (unseen_only IS TRUE AND EXISTS (
            FROM user_actions a WHERE a.appid = e.appid AND a.uid = s.uid AND a.iid = s.iid AND action IN seen_actions))
        UNION ALL SELECT engineid, appid, uid, iid, rating, true FROM ({RATINGS}) JOIN engines USING (appid)
        WHERE kind = 'itemrec' AND unseen_only IS NOT TRUE)
    JOIN ({ELIGIBLE}) USING (appid, iid)""",
    "engineid, uid",
)

FULL_CYCLE_ANSWERS = f"""
    WITH new_items AS MATERIALIZED (
        SELECT * REPLACE (timezone('UTC', starttime) AS starttime, timezone('UTC', endtime) AS endtime)
        FROM ({SYNCED_ITEMS})
    ), new_ratings AS MATERIALIZED (
        {ratings(f"({SYNCED_ACTIONS})", f"({SYNCED_USERS})", "new_items")}
    ), new_model AS MATERIALIZED (
        SELECT engineid, uid AS subject, iid, score, l.itypes
        FROM ({weighted_sum_lists("FROM new_ratings", eligible("new_items"))}) l JOIN engines USING (appid)
    )
    SELECT * FROM ({recommendations("new_model", "FROM new_items")})"""
