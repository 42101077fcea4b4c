"""DuckDB reference query for the ranking models' scores."""

from tastemill.plans.neighbourhoods_sql import correlations
from tastemill.plans.preparation_sql import ENGINE_RATINGS

REQUESTED_PAIR_SCORES = f"""
    WITH engine_rated AS MATERIALIZED (
        SELECT engineid AS appid, uid, iid, rating, algorithm
        FROM ({ENGINE_RATINGS}) JOIN engines USING (engineid) WHERE kind = 'itemrank'
    ), by_popularity AS (
        FROM engine_rated WHERE algorithm = 'popular'
    ), by_similarity AS (
        FROM engine_rated WHERE algorithm = 'weighted_sum'
    ), all_scores AS (
        SELECT appid AS engineid, uid, iid, sum(rating)::DOUBLE AS score
        FROM (SELECT DISTINCT appid, uid FROM by_popularity)
            JOIN (SELECT * EXCLUDE (uid) FROM by_popularity) USING (appid)
        GROUP BY ALL
        UNION ALL SELECT r.appid, uid, iid_b, round(sum(s * rating) / sum(abs(s)), 9) + 0
        FROM by_similarity r JOIN ({correlations("FROM by_similarity")}) c ON r.appid = c.appid AND r.iid = iid_a
        WHERE s != 0 GROUP BY ALL
    )
    FROM all_scores
        SEMI JOIN (SELECT engineid, uid, unnest(iids) AS iid FROM rec_requests) USING (engineid, uid, iid)"""
