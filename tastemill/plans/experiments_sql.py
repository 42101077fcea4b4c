"""DuckDB reference queries for the offline experiment scores."""

from tastemill.plans.baselines_sql import (
    NEWEST_LISTS,
    NEWEST_OTHER_ITEM_LISTS,
    popular_lists,
)
from tastemill.plans.metrics_sql import user_average_precisions, visitor_scores
from tastemill.plans.neighbourhoods_sql import correlated_item_lists, weighted_sum_lists
from tastemill.plans.preparation_sql import ratings
from tastemill.plans.splits_sql import TIME_SPLIT, time_split

_RELEVANT = (
    "FROM split WHERE splitset IN ('validation', 'test') AND action = 'rate' AND v >= 3"
)


def _split_ctes(split_sql: str = TIME_SPLIT) -> str:
    training_sql = ratings("(FROM split WHERE splitset = 'training')")
    return f"WITH split AS MATERIALIZED ({split_sql}), training AS MATERIALIZED ({training_sql})"


def _recommender_score(algorithm: str, recommendations_sql: str) -> str:
    return f"""
    SELECT appid, '{algorithm}' AS algorithm, splitset, count(*) AS users, count(*) FILTER (ap = 0) AS zero_users,
        avg(ap) AS score
    FROM ({user_average_precisions(recommendations_sql, _RELEVANT, "appid", ", splitset")}) GROUP BY ALL"""


def _similar_item_score(algorithm: str, similar_items_sql: str) -> str:
    test_sql = "FROM split WHERE splitset = 'test'"
    scores_sql = visitor_scores(
        similar_items_sql, test_sql, f"{test_sql} AND action = 'view'", "appid"
    )
    return f"SELECT *, '{algorithm}' AS algorithm FROM ({scores_sql})"


RECOMMENDER_SCORES = f"""
    {_split_ctes()}
    {_recommender_score("weighted_sum", weighted_sum_lists("FROM training"))}
    UNION ALL {_recommender_score("popular", popular_lists("FROM training"))}
    UNION ALL {_recommender_score("latest", NEWEST_LISTS)}"""

SIMILAR_ITEM_SCORES = f"""
    {_split_ctes()}
    {_similar_item_score("similar_items", correlated_item_lists("FROM training"))}
    UNION ALL {_similar_item_score("similar_latest", NEWEST_OTHER_ITEM_LISTS)}"""


def trial_scores(prior_count: int, min_overlap: int) -> str:
    """Build a query for the validation and test scores of one tuning trial."""
    recommendations_sql = weighted_sum_lists(
        "FROM training", prior_count=prior_count, min_overlap=min_overlap
    )
    return f"{_split_ctes(time_split(0.55, 0.2, 0.95))} {_recommender_score('weighted_sum', recommendations_sql)}"
