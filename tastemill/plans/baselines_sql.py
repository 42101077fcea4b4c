"""DuckDB reference queries for the popularity and recency baselines, scoring all user-item pairs."""

from tastemill.plans.preparation_sql import ELIGIBLE, RATINGS, top_n_sql


def popular_lists(ratings_sql: str = RATINGS, eligible_sql: str = ELIGIBLE) -> str:
    """Build a query for the most popular unrated items of each user who has ratings."""
    scores_sql = f"""
    SELECT appid, uid, iid, score
    FROM (SELECT DISTINCT appid, uid FROM ({ratings_sql}))
        JOIN (SELECT appid, iid, sum(rating)::DOUBLE AS score FROM ({ratings_sql}) GROUP BY ALL) USING (appid)
        SEMI JOIN ({eligible_sql}) USING (appid, iid) ANTI JOIN ({ratings_sql}) USING (appid, uid, iid)"""
    return top_n_sql(scores_sql, "appid, uid")


_RECENCY_SCORES = f"SELECT appid, iid, floor(epoch_us(starttime) / 1000) AS score FROM ({ELIGIBLE}) WHERE starttime IS NOT NULL"

POPULAR_LISTS = popular_lists()
NEWEST_LISTS = top_n_sql(
    f"SELECT appid, uid, iid, score FROM app_users JOIN ({_RECENCY_SCORES}) USING (appid)",
    "appid, uid",
)
NEWEST_OTHER_ITEM_LISTS = top_n_sql(
    f"""SELECT appid, i.iid, d.iid AS simiid, score
    FROM catalog_items i JOIN ({_RECENCY_SCORES}) d USING (appid) WHERE i.iid != d.iid""",
    "appid, iid",
    "simiid",
)
