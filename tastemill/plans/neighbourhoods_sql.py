"""DuckDB reference queries for the neighbourhood models."""

from tastemill.plans.preparation_sql import AS_OF, ELIGIBLE, RATINGS, top_n_sql
from tastemill.plans.similarity_sql import (
    JACCARD,
    LOG_LIKELIHOOD,
    PEARSON,
    SUPPORT_FILTER,
    pair_sums,
)


def correlations(ratings_sql: str, prior_count: int = 10, min_overlap: int = 1) -> str:
    """Build a query for the shrunk correlation ``s`` of item pairs within the support bounds, in both directions."""
    return f"""
    SELECT appid, iid_a, iid_b, coalesce({PEARSON}, 0) * n / (n + {prior_count}) AS s
    FROM ({pair_sums(ratings_sql, compare="!=")}) WHERE {SUPPORT_FILTER} AND n >= {min_overlap}"""


def _predictions(
    ratings_sql: str, eligible_sql: str, min_votes: int = 1, **shrinkage: int
) -> str:
    return f"""
    SELECT appid, uid, iid, score, itypes FROM (
        SELECT r.appid, uid, iid_b AS iid, round(sum(s * rating) / sum(abs(s)), 9) + 0 AS score
        FROM ({ratings_sql}) r JOIN ({correlations(ratings_sql, **shrinkage)}) c ON r.appid = c.appid AND r.iid = iid_a
        WHERE s != 0 GROUP BY ALL HAVING count(*) >= {min_votes})
    JOIN ({eligible_sql}) USING (appid, iid) ANTI JOIN ({ratings_sql}) USING (appid, uid, iid)"""


def weighted_sum_lists(
    ratings_sql: str = RATINGS, eligible_sql: str = ELIGIBLE, **shrinkage: int
) -> str:
    """Build a query for each user's top unrated items; ``shrinkage`` may set ``prior_count`` and ``min_overlap``."""
    return top_n_sql(_predictions(ratings_sql, eligible_sql, **shrinkage), "appid, uid")


def correlated_item_lists(
    ratings_sql: str = RATINGS, eligible_sql: str = ELIGIBLE
) -> str:
    """Build a query for each item's most correlated items."""
    scores_sql = f"""
    SELECT c.appid, iid_a AS iid, iid_b AS simiid, round(s, 9) + 0 AS score, itypes
    FROM ({correlations(ratings_sql)}) c JOIN ({eligible_sql}) o ON c.appid = o.appid AND iid_b = o.iid"""
    return top_n_sql(scores_sql, "appid, iid", "simiid")


WEIGHTED_SUM_LISTS = weighted_sum_lists()
CORRELATED_ITEM_LISTS = correlated_item_lists()

BLENDED_LISTS = top_n_sql(
    f"""
    SELECT appid, uid, iid, score, false AS rated FROM ({_predictions(RATINGS, ELIGIBLE, min_votes=3)})
    UNION ALL SELECT appid, uid, iid, rating, true FROM ({RATINGS}) SEMI JOIN ({ELIGIBLE}) USING (appid, iid)""",
    "appid, uid",
)


def _log_likelihood_item_lists(decay: str) -> str:
    scores_sql = f"""
    SELECT p.appid, iid_a AS iid, iid_b AS simiid, round({LOG_LIKELIHOOD}, 9) * {decay} AS score
    FROM ({pair_sums(compare="!=")}) p JOIN ({ELIGIBLE}) o ON p.appid = o.appid AND iid_b = o.iid"""
    return top_n_sql(scores_sql, "appid, iid", "simiid")


LOG_LIKELIHOOD_ITEM_LISTS = _log_likelihood_item_lists("1")
FRESH_ITEM_LISTS = _log_likelihood_item_lists(
    f"exp(-coalesce(epoch_us({AS_OF}) - epoch_us(starttime), 0) / 604800e6 / 6)"
)


def _item_votes(include_self: bool) -> str:
    self_pairs_union = f"UNION ALL ({pair_sums(compare='=')})" if include_self else ""
    return f"""
    SELECT r.appid, uid, iid_b AS iid, s, rating
    FROM ({RATINGS}) r JOIN (
        SELECT appid, iid_a, iid_b, {LOG_LIKELIHOOD} AS s FROM (({pair_sums(compare="!=")}) {self_pairs_union})
        QUALIFY row_number() OVER (PARTITION BY appid, iid_a ORDER BY round(s, 9) DESC, iid_b) <= 100
    ) p ON r.appid = p.appid AND r.iid = iid_a
    WHERE round(s, 9) > 0
    QUALIFY row_number() OVER (PARTITION BY r.appid, uid, iid_b ORDER BY round(s, 9) DESC, iid_a) <= 10"""


def user_votes(
    measure: str = PEARSON, condition: str = "s IS NOT NULL", k: int | None = 10
) -> str:
    """Build a query for the ratings of each user's ``k`` nearest neighbours among pairs that meet ``condition``."""
    top_k_clause = (
        f"QUALIFY row_number() OVER (PARTITION BY appid, uid_a ORDER BY round(s, 9) DESC, uid_b) <= {k}"
        if k
        else ""
    )
    return f"""
    SELECT r.appid, uid_a AS uid, iid, s, rating
    FROM ({RATINGS}) r JOIN (
        SELECT appid, uid_a, uid_b, {measure} AS s FROM ({pair_sums(entity="uid", compare="!=")})
        WHERE n >= 2 AND {condition} {top_k_clause}
    ) p ON r.appid = p.appid AND r.uid = uid_b"""


def mean_vote_lists(votes_sql: str) -> str:
    """Build a query ranking items by the weighted mean of two or more votes, clamped to the app's rating scale."""
    scores_sql = f"""
    SELECT appid, uid, iid, round(least(greatest(sum(s * rating) / sum(s), low), high), 9) AS score
    FROM ({votes_sql}) SEMI JOIN ({ELIGIBLE}) USING (appid, iid)
        JOIN (SELECT appid, min(rating) AS low, max(rating) AS high FROM ({RATINGS}) GROUP BY ALL) USING (appid)
    GROUP BY appid, uid, iid, low, high HAVING count(*) >= 2 AND round(sum(s), 9) != 0"""
    return top_n_sql(scores_sql, "appid, uid")


def _summed_vote_lists(votes_sql: str) -> str:
    scores_sql = f"""
    SELECT appid, uid, iid, round(sum(s), 9) AS score
    FROM ({votes_sql}) SEMI JOIN ({ELIGIBLE}) USING (appid, iid) ANTI JOIN ({RATINGS}) USING (appid, uid, iid)
    GROUP BY ALL"""
    return top_n_sql(scores_sql, "appid, uid")


ITEM_KNN_LISTS = mean_vote_lists(_item_votes(include_self=True))
BOOLEAN_ITEM_KNN_LISTS = _summed_vote_lists(_item_votes(include_self=False))
USER_KNN_LISTS = mean_vote_lists(user_votes())
USER_THRESHOLD_LISTS = mean_vote_lists(user_votes(condition="round(s, 9) > 0", k=None))
BOOLEAN_USER_KNN_LISTS = _summed_vote_lists(user_votes(JACCARD))
