"""DuckDB reference queries for the lookup and maintenance jobs."""

from tastemill.plans.ingestion_sql import STORED_ITEMS, STORED_USERS
from tastemill.plans.preparation_sql import AS_OF, matches_item_types


def great_circle_distance(a: str, b: str) -> str:
    """Build an SQL expression for the great-circle distance between two locations, in the request's ``unit``."""
    haversine = f"""pow(sin(radians({b}.lat - {a}.lat) / 2), 2)
        + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lng - {a}.lng) / 2), 2)"""
    return f"2 * IF(unit = 'mi', 3959, 6371) * asin(sqrt(IF({haversine} > 1, 1, {haversine})))"


def union_entities(users_sql: str, items_sql: str) -> str:
    """Build a query that unions users and items into a common schema."""
    return f"""
    SELECT 'users' AS resource, appid, uid AS entity_id, ct, NULL::VARCHAR[] AS itypes, latlng, inactive, attributes
    FROM ({users_sql})
    UNION ALL SELECT 'items', appid, iid, ct, itypes, latlng, inactive, attributes FROM ({items_sql})"""


APP_COUNTS = """
    SELECT appid,
        (SELECT count(*) FROM app_users WHERE appid = apps.appid) AS user_count,
        (SELECT count(*) FROM catalog_items WHERE appid = apps.appid) AS item_count,
        (SELECT count(*) FROM user_actions WHERE appid = apps.appid) AS action_count
    FROM apps"""

PURGE_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, appid, count(*) AS rows_before, count(appkey) AS rows_after
    FROM {table} LEFT JOIN apps USING (appid) GROUP BY appid"""
    for table in ("app_users", "catalog_items", "user_actions")
)

AVAILABILITY = f"""
    SELECT engineid, iid,
        (inactive OR starttime > {AS_OF} OR endtime <= {AS_OF}) IS NOT TRUE AS for_training,
        (inactive OR starttime > {AS_OF} OR endtime < {AS_OF}) IS NOT TRUE AS for_serving,
        (inactive OR starttime IS NULL OR starttime >= {AS_OF} OR endtime <= {AS_OF}) IS NOT TRUE AS for_listing
    FROM engines JOIN catalog_items USING (appid) WHERE {matches_item_types("catalog_items.itypes", "engines.itypes")}"""

NEAREST_ITEMS = f"""
    SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY round(distance, 6), iid))::INT AS rank,
        iid, distance
    FROM (
        SELECT request_id, n, radius, iid, {great_circle_distance("r.latlng", "i.latlng")} AS distance
        FROM rec_requests r JOIN engines USING (engineid) JOIN catalog_items i USING (appid)
        WHERE n BETWEEN 1 AND 100 AND r.latlng IS NOT NULL AND i.latlng IS NOT NULL)
    WHERE distance <= coalesce(radius, distance) QUALIFY rank <= n"""

FETCHED_ENTITIES = f"""
    SELECT call_id, stored.*
    FROM api_calls JOIN apps ON appkey = form['appkey']
        JOIN ({union_entities(STORED_USERS, STORED_ITEMS)}) stored USING (resource, appid, entity_id)
    WHERE verb = 'GET'"""

FETCHED_ACTIONS = """
    SELECT request_id, uid, iid, action, timezone('UTC', t) AS t, v
    FROM rec_requests JOIN engines USING (engineid) JOIN user_actions USING (appid, uid) WHERE iid IN iids"""

ITEM_HISTORIES = """
    SELECT appid, iid, dense_rank() OVER (PARTITION BY appid, iid ORDER BY uid) AS user_rank, uid, action,
        timezone('UTC', t) AS t, latlng, v, price
    FROM user_actions SEMI JOIN (
        SELECT appid, unnest(iids) AS iid FROM rec_requests JOIN engines USING (engineid) WHERE kind = 'itemsim')
    USING (appid, iid)"""

NEWEST_NAMED_ITEMS = f"""
    SELECT request_id,
        (row_number() OVER (PARTITION BY request_id ORDER BY starttime DESC NULLS LAST, iid))::INT AS rank,
        iid, starttime
    FROM (SELECT DISTINCT request_id, engineid, unnest(iids) AS iid FROM rec_requests)
        JOIN engines USING (engineid) JOIN ({STORED_ITEMS}) USING (appid, iid)"""

FLAT_ATTRIBUTES = """
    SELECT appid, iid, attributes['title'] AS ca_title, attributes['brand'] AS ca_brand,
        attributes['colour'] AS ca_colour, attributes['description'] AS ca_description,
        IF(len(others) > 0, map_from_entries(others), NULL) AS other_attributes
    FROM (
        SELECT *,
            [e FOR e IN map_entries(attributes) IF e.key NOT IN ('title', 'brand', 'colour', 'description')] AS others
        FROM catalog_items)"""
