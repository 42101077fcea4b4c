"""DuckDB SQL for the expected output of the similarity jobs, using plain self-joins over all co-ratings."""

from tastemill.plans.preparation_sql import RATINGS, ratings

_SUM_COLUMNS = "n, sum_x, sum_y, sum_xy, sum_xx, sum_yy"


def pair_sums(
    ratings_sql: str = RATINGS, entity: str = "iid", compare: str = "<"
) -> str:
    """Build a query for the co-rating sums and counts of ``entity`` pairs whose IDs satisfy ``compare``."""
    join_key = "uid" if entity == "iid" else "iid"
    return f"""
    WITH counted AS MATERIALIZED (
        SELECT appid, uid, iid, rating, count(*) OVER (PARTITION BY appid, {entity}) AS raters,
            count(DISTINCT {join_key}) OVER (PARTITION BY appid) AS population
        FROM ({ratings_sql})
    )
    SELECT appid, a.{entity} AS {entity}_a, b.{entity} AS {entity}_b, count(*) AS n,
        sum(a.rating)::BIGINT AS sum_x, sum(b.rating)::BIGINT AS sum_y, sum(a.rating * b.rating)::BIGINT AS sum_xy,
        sum(a.rating * a.rating)::BIGINT AS sum_xx, sum(b.rating * b.rating)::BIGINT AS sum_yy,
        a.raters AS raters_a, b.raters AS raters_b, a.population
    FROM counted a JOIN counted b USING (appid, {join_key}) WHERE a.{entity} {compare} b.{entity} GROUP BY ALL"""


def _g_test_term(observed: str, row_total: str, column_total: str) -> str:
    expected = f"({row_total}) * ({column_total}) / population"
    return f"CASE WHEN {observed} > 0 THEN ({observed}) * ln(({observed}) / ({expected})) ELSE 0 END"


SUPPORT_FILTER = "raters_a BETWEEN 3 AND 10000 AND raters_b BETWEEN 3 AND 10000"
PEARSON = "(n * sum_xy - sum_x * sum_y) / nullif(sqrt((n * sum_xx - sum_x ^ 2) * (n * sum_yy - sum_y ^ 2)), 0)"
JACCARD = "n / (raters_a + raters_b - n)"
LOG_LIKELIHOOD = f"""1 - 1 / (1 + 2 * greatest(0,
    {_g_test_term("n", "raters_a", "raters_b")}
    + {_g_test_term("raters_a - n", "raters_a", "population - raters_b")}
    + {_g_test_term("raters_b - n", "population - raters_a", "raters_b")}
    + {_g_test_term("population - raters_a - raters_b + n", "population - raters_a", "population - raters_b")}))"""


def _item_similarities(score_expr: str) -> str:
    return f"SELECT appid, iid_a, iid_b, n, {score_expr} AS score FROM ({pair_sums()})"


ITEM_PAIR_SUMS = (
    f"SELECT * EXCLUDE (population) FROM ({pair_sums()}) WHERE {SUPPORT_FILTER}"
)
ITEM_COSINE = _item_similarities("sum_xy / sqrt(sum_xx * sum_yy)")
ITEM_JACCARD = _item_similarities(JACCARD)
ITEM_EUCLIDEAN = _item_similarities(
    "1 / (1 + sqrt((sum_xx - 2 * sum_xy + sum_yy) / n))"
)
ITEM_CITY_BLOCK = _item_similarities("1 / (1 + raters_a + raters_b - 2 * n)")
ITEM_LOG_LIKELIHOOD = _item_similarities(LOG_LIKELIHOOD)
ITEM_SHRUNK_CORRELATION = _item_similarities(f"coalesce({PEARSON}, 0) * n / (n + 10)")

ITEM_WEIGHTED_CORRELATION = f"""
    SELECT appid, iid_a, iid_b, n, pearson, IF(pearson >= 0, 1 - c * (1 - pearson), -1 + c * (1 + pearson)) AS score
    FROM (SELECT *, coalesce({PEARSON}, 0) AS pearson, 1 - n / (population + 1) AS c FROM ({pair_sums()}))"""

_RATINGS_BEFORE_CUTOFF = ratings(
    "(FROM user_actions WHERE t < TIMESTAMPTZ '2024-06-30 00:00:00+00')"
)

CHANGED_PAIR_SUMS = f"""
    SELECT appid, iid_a, iid_b, {_SUM_COLUMNS}, earlier IS NULL AS is_new
    FROM ({pair_sums()})
        LEFT JOIN (SELECT appid, iid_a, iid_b, [{_SUM_COLUMNS}] AS earlier FROM ({pair_sums(_RATINGS_BEFORE_CUTOFF)}))
        USING (appid, iid_a, iid_b)
    WHERE earlier IS DISTINCT FROM [{_SUM_COLUMNS}]"""

USER_CORRELATION = f"""
    SELECT appid, uid_a, uid_b, n, {PEARSON} AS score FROM ({pair_sums(entity="uid")}) WHERE score IS NOT NULL"""

USER_RANK_CORRELATION = f"""
    WITH rated AS MATERIALIZED ({RATINGS}), shared AS (
        SELECT appid, a.uid AS uid_a, b.uid AS uid_b, a.rating AS rating_a, b.rating AS rating_b
        FROM rated a JOIN rated b USING (appid, iid) WHERE a.uid < b.uid
        QUALIFY count(*) OVER (PARTITION BY appid, uid_a, uid_b) >= 2
    ), ranked AS (
        SELECT appid, uid_a, uid_b,
            (rank() OVER by_a + count(*) OVER by_a) / 2 AS x, (rank() OVER by_b + count(*) OVER by_b) / 2 AS y
        FROM shared
        WINDOW by_a AS (PARTITION BY appid, uid_a, uid_b ORDER BY rating_a),
               by_b AS (PARTITION BY appid, uid_a, uid_b ORDER BY rating_b)
    )
    SELECT appid, uid_a, uid_b, count(*) AS n, round(corr(x, y), 12) AS score
    FROM ranked GROUP BY ALL HAVING min(x) < max(x) AND min(y) < max(y)"""

OVERLAPPING_USERS = f"""
    SELECT appid, uid_a, uid_b, n AS shared, {JACCARD} AS score
    FROM ({pair_sums(entity="uid")}) WHERE n >= 2 AND score >= 0.25"""

EXACT_TWO_HOP_POOLS = f"""
    WITH rated AS MATERIALIZED ({RATINGS}), together AS (
        SELECT DISTINCT appid, a.iid, b.iid AS reached FROM rated a JOIN rated b USING (appid, uid)
    )
    SELECT appid, uid, count(DISTINCT iid) AS own_items, count(DISTINCT reached) AS pool_size
    FROM rated JOIN together USING (appid, iid) GROUP BY ALL"""

UNSUPPORTED_ITEMS = f"""
    SELECT appid, iid, count(*) AS raters, count(*) > 10000 AS too_many
    FROM ({RATINGS}) GROUP BY ALL HAVING raters NOT BETWEEN 3 AND 10000"""
