"""DuckDB SQL for the expected output of the serving jobs."""

from tastemill.plans.catalog_sql import great_circle_distance
from tastemill.plans.preparation_sql import TEST_FROM, top_n_sql, matches_item_types

_SETTINGS = "SELECT engineid, appid, kind, freshness, freshness_unit, serendipity, dedup_attribute FROM engines"

_AGE = "greatest((epoch_us(received) - epoch_us(starttime)) // 1000000 // freshness_unit, 0)"
_DECAY = f"exp(-({_AGE} // (11 - freshness)))"
_FRESH_SCORE = (
    f"IF(freshness BETWEEN 1 AND 10 AND freshness_unit > 0, score * {_DECAY}, score)"
)


def _valid_requests(kind: str, requests: str = "rec_requests") -> str:
    return f"SELECT * FROM {requests} JOIN ({_SETTINGS}) USING (engineid) WHERE kind = '{kind}' AND n BETWEEN 1 AND 100"


def _model_candidates(requests: str, model: str = "stored_scores") -> str:
    return f"""
    SELECT a.*, iid, score FROM ({requests}) a JOIN {model} m USING (engineid, subject)
    WHERE isfinite(score) AND {matches_item_types("m.itypes", "a.itypes")}"""


def _apply_serving_rules(candidates: str) -> str:
    return f"""
    SELECT * REPLACE ({_FRESH_SCORE} + 0 AS score) FROM (
        SELECT c.*, starttime, IF(dedup_attribute != '', i.attributes[dedup_attribute], iid) AS variety
        FROM ({candidates}) c JOIN _catalog i USING (appid, iid)
        WHERE (inactive OR starttime > received OR endtime < received) IS NOT TRUE AND variety IS NOT NULL
            AND (c.latlng.lat + c.latlng.lng IS NULL OR {great_circle_distance("c.latlng", "i.latlng")} <= coalesce(radius, 'inf'))
        QUALIFY row_number() OVER (PARTITION BY request_id, variety ORDER BY score DESC, iid) = 1)"""


def _ranked_responses(
    candidates: str,
    keys: str = "request_id",
    n: str = "n",
    items: str = "FROM catalog_items",
) -> str:
    return f"WITH _catalog AS ({items}) SELECT {keys}, rank, iid, score FROM ({top_n_sql(_apply_serving_rules(candidates), keys, n=n)})"


def recommendations(
    model: str = "stored_scores", items: str = "FROM catalog_items", n: str = "n"
) -> str:
    """Build a query for the responses to ``itemrec`` requests, using the given model and catalog."""
    return _ranked_responses(
        _model_candidates(
            f"SELECT *, uid AS subject FROM ({_valid_requests('itemrec')})", model
        ),
        n=n,
        items=items,
    )


RECOMMENDATIONS = recommendations()
SERENDIPITY_POOLS = recommendations(
    n="n * (1 + IF(serendipity BETWEEN 1 AND 10, serendipity, 0))"
)

_LOOKUPS = f"""
    SELECT DISTINCT request_id, engineid, n, itypes, unnest(IF(kind = 'itemsim', iids, [uid])) AS subject
    FROM rec_requests JOIN ({_SETTINGS}) USING (engineid)"""

STORED_LISTS = f"""
    SELECT request_id, subject, rank, iid, score
    FROM ({top_n_sql(_model_candidates(_LOOKUPS), "request_id, subject", n="n OR coalesce(n, 0) <= 0")})"""

_SEED_ITEMS = f"SELECT *, unnest(iids) AS subject, generate_subscripts(iids, 1) AS place FROM ({_valid_requests('itemsim')})"

SIMILAR_ITEM_ANSWERS = _ranked_responses(f"""
    SELECT r.*, iid, IF(len(iids) = 1, plain, round(standardised, 9)) AS score
    FROM ({_valid_requests("itemsim")}) r JOIN (
        SELECT request_id, iid, sum(score) AS plain, sum(z) AS standardised FROM (
            SELECT *, IF(min(score) OVER seed = max(score) OVER seed, 0,
                         (score - avg(score) OVER seed) / stddev_samp(score) OVER seed) AS z
            FROM ({_model_candidates(_SEED_ITEMS)}) WINDOW seed AS (PARTITION BY request_id, place))
        GROUP BY ALL) USING (request_id)
    WHERE len(iids) = 1 OR iid NOT IN iids""")

ORDERED_LISTS = f"""
    SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY score DESC NULLS LAST, place))::INT AS rank,
        iid, score
    FROM (
        SELECT request_id, place, iid, {_FRESH_SCORE} + 0 AS score
        FROM (SELECT *, uid AS subject, unnest(iids) AS iid, generate_subscripts(iids, 1) AS place FROM rec_requests)
            JOIN ({_SETTINGS}) USING (engineid)
            LEFT JOIN (FROM stored_scores WHERE isfinite(score)) m USING (engineid, subject, iid)
            LEFT JOIN catalog_items USING (appid, iid)
        WHERE kind = 'itemrank'
        QUALIFY m.score IS NULL OR place = min(place) OVER (PARTITION BY request_id, iid))"""

ALL_ANSWERS = f"""
    SELECT *, 'itemrec' AS kind FROM ({RECOMMENDATIONS})
    UNION ALL SELECT *, 'itemsim' FROM ({SIMILAR_ITEM_ANSWERS})
    UNION ALL SELECT *, 'itemrank' FROM ({ORDERED_LISTS})"""

ANSWER_ATTRIBUTES = f"""
    SELECT request_id, rank, attribute, iid, attributes[attribute] AS value
    FROM ({ALL_ANSWERS})
        JOIN (SELECT DISTINCT request_id, engineid, unnest(attributes) AS attribute FROM rec_requests)
        USING (request_id)
        JOIN engines USING (engineid) LEFT JOIN catalog_items USING (appid, iid)"""

_DEFAULT_REQUESTS = f"""
    SELECT *, engineid || ':' || subject AS request_id, {TEST_FROM} AS received, NULL::VARCHAR[] AS itypes,
        NULL::STRUCT(lat DOUBLE, lng DOUBLE) AS latlng, NULL::DOUBLE AS radius, 'km' AS unit
    FROM ({_SETTINGS}) JOIN (
        SELECT 'itemrec' AS kind, appid, uid AS subject FROM app_users
        UNION ALL SELECT 'itemsim', appid, iid FROM catalog_items) USING (kind, appid)"""

SERVED_LISTS = _ranked_responses(
    _model_candidates(_DEFAULT_REQUESTS), "engineid, subject", "10"
)
