"""DuckDB reference queries for the export jobs."""

from tastemill.plans.catalog_sql import AVAILABILITY
from tastemill.plans.preparation_sql import ENGINE_RATINGS, ENGINE_SEEN_PAIRS, RATINGS


def _epoch_millis(timestamp: str) -> str:
    return f"epoch_ms(date_trunc('millisecond', {timestamp}))"


def _lines(
    file_name: str,
    table: str,
    fields: list[str],
    text_fields: str,
    condition: str = "true",
) -> str:
    field_exprs = ", ".join(f"coalesce(({field})::VARCHAR, 'NONE')" for field in fields)
    return rf"""
    SELECT '{file_name}' AS file_name, appid, concat_ws(chr(9), {field_exprs}) AS line FROM {table}
    WHERE [x FOR x IN {text_fields} IF NOT regexp_full_match(x, '[^\t\r\n]+')] = [] AND {condition}"""


_TYPES = "coalesce(array_to_string(itypes, ','), '')"
_ITEM_FIELDS = [
    "iid",
    _TYPES,
    "appid",
    _epoch_millis("starttime"),
    _epoch_millis("ct"),
    _epoch_millis("endtime"),
    "inactive",
]
_ACTION_FIELDS = ["action", "uid", "iid", _epoch_millis("t"), "v", "appid"]

EXPORTED_LINES = " UNION ALL ".join(
    [
        _lines(
            "users.tsv", "app_users", ["uid", "appid", _epoch_millis("ct")], "[uid]"
        ),
        _lines(
            "items.tsv",
            "catalog_items",
            _ITEM_FIELDS,
            "[iid] || itypes",
            "[x FOR x IN itypes IF ',' IN x] = []",
        ),
        _lines("actions.tsv", "user_actions", _ACTION_FIELDS, "[action, uid, iid]"),
    ]
)

PACKED_MODELS = f"""
    SELECT engineid, subject, list(iid ORDER BY score DESC, iid) AS iids,
        list(score ORDER BY score DESC, iid) AS scores,
        string_agg('[' || {_TYPES} || ']', ',' ORDER BY score DESC, iid) AS itypes_text
    FROM stored_scores WHERE isfinite(score) GROUP BY ALL"""

INDEXED_ENTITIES = " UNION ALL ".join(
    f"""
    SELECT appid, '{entity_type}' AS side, {key} AS entity_id, row_number() OVER (PARTITION BY appid ORDER BY {key}) AS idx,
        count(rating) AS ratings
    FROM {table} LEFT JOIN ({RATINGS}) USING (appid, {key}) GROUP BY appid, {key}"""
    for entity_type, table, key in (
        ("user", "app_users", "uid"),
        ("item", "catalog_items", "iid"),
    )
)

LEARNER_LINES = rf"""
    WITH fed AS (
        SELECT engineid, appid FROM engines WHERE algorithm = 'external'
    ), users AS (
        SELECT engineid, uid, row_number() OVER (PARTITION BY engineid ORDER BY uid) AS u
        FROM fed JOIN app_users USING (appid) WHERE regexp_full_match(uid, '[^\t\r\n]+')
    ), items AS (
        SELECT engineid, iid, {_TYPES} AS itypes_text, for_training,
            row_number() OVER (PARTITION BY engineid ORDER BY iid) AS i
        FROM fed JOIN ({AVAILABILITY}) USING (engineid) JOIN catalog_items USING (appid, iid)
        WHERE regexp_full_match(iid, '[^\t\r\n]+')
            AND [x FOR x IN itypes IF NOT regexp_full_match(x, '[^\t\r\n,]+')] = []
    )
    SELECT engineid, 'users_index.tsv' AS file_name, uid, concat_ws(chr(9), u, uid) AS line FROM users
    UNION ALL BY NAME
    SELECT engineid, 'items_index.tsv' AS file_name, iid, itypes_text, concat_ws(chr(9), i, iid, itypes_text) AS line
    FROM items
    UNION ALL BY NAME
    SELECT engineid, 'ratings.csv' AS file_name, uid, iid, rating, concat_ws(',', u, i, rating) AS line
    FROM ({ENGINE_RATINGS}) JOIN users USING (engineid, uid) JOIN items USING (engineid, iid)
    UNION ALL BY NAME SELECT engineid, 'seen.csv' AS file_name, uid, iid, concat_ws(',', u, i) AS line
    FROM ({ENGINE_SEEN_PAIRS}) JOIN users USING (engineid, uid) JOIN items USING (engineid, iid)
    UNION ALL BY NAME SELECT engineid, 'recommend_items.csv' AS file_name, iid, i::VARCHAR AS line
    FROM items WHERE for_training"""
