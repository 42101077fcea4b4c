"""DuckDB reference queries for the ingestion jobs."""

_FIELDS = (
    "uid",
    "iid",
    "itypes",
    "latlng",
    "inactive",
    "price",
    "profit",
    "startT",
    "endT",
    "action",
    "rate",
    "t",
)
_NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]*)?"
_HOUR_MINUTE_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = rf"T{_HOUR_MINUTE_PATTERN}(:[0-5][0-9](\.[0-9]{{3}})?)?"


def _parse_timestamp(text: str) -> str:
    local_time = f"try_cast(regexp_replace({text}, '(Z|[+-]..:..)$', '') AS TIMESTAMP)"
    sign = f"IF({text}[-6] = '-', -1, 1)"
    offset = f"IF({text} LIKE '%Z', 0, {sign} * ({text}[-5:-4]::INT * 60 + {text}[-2:]::INT))"
    with_previous_offset = (
        f"timezone(zone, {local_time} - INTERVAL 24 HOUR) + INTERVAL 24 HOUR"
    )
    with_zone_offset = f"timezone(zone, {local_time})"
    return f"""CASE
        WHEN regexp_full_match({text}, '-?[0-9]{{1,13}}') THEN epoch_ms({text}::BIGINT)
        WHEN regexp_full_match({text}, '{_DATE_PATTERN}{_TIME_PATTERN}(Z|[+-]{_HOUR_MINUTE_PATTERN})') THEN {local_time} - to_minutes({offset})
        WHEN regexp_full_match({text}, '{_DATE_PATTERN}({_TIME_PATTERN})?') THEN timezone('UTC', IF(
            timezone(zone, {with_previous_offset}) != {local_time} AND timezone(zone, {with_zone_offset}) = {local_time},
            {with_zone_offset}, {with_previous_offset})) END"""


def _validated_submissions(submissions_sql: str) -> str:
    """Build a query that parses each submission and lists its invalid fields in ``faults``."""
    raw_fields = ", ".join(
        f"nullif(form['{name}'], '') AS f_{name}" for name in _FIELDS
    )
    return f"""
    WITH given AS (
        SELECT s.*, appid, coalesce(timezone, 'UTC') AS zone, {raw_fields}
        FROM ({submissions_sql}) s LEFT JOIN apps ON appkey = nullif(form['appkey'], '')
    ), parsed AS (
        SELECT *, timezone('UTC', received) AS ct, f_uid AS uid, f_iid AS iid,
            string_split(rtrim(f_itypes, ','), ',') AS itypes,
            IF(regexp_full_match(f_latlng, '{_NUMBER_PATTERN},{_NUMBER_PATTERN}'),
               {{lat: try_cast(split_part(f_latlng, ',', 1) AS DOUBLE),
                 lng: try_cast(split_part(f_latlng, ',', 2) AS DOUBLE)}}, NULL) AS latlng,
            {_parse_timestamp("f_startT")} AS starttime, {_parse_timestamp("f_endT")} AS endtime, {_parse_timestamp("f_t")} AS t
        FROM given
    )
    SELECT *, list_sort(list_filter([
        IF(appid IS NULL, 'appkey', NULL),
        IF(resource != 'items' AND replace(coalesce(uid, ''), ' ', '') = '', 'uid', NULL),
        IF(resource != 'users' AND replace(coalesce(iid, ''), ' ', '') = '', 'iid', NULL),
        IF(resource = 'items' AND (itypes IS NULL OR list_contains(itypes, '') OR contains(f_itypes, chr(9))),
           'itypes', NULL),
        IF(f_latlng IS NOT NULL AND (latlng.lat >= -90 AND latlng.lat < 90
           AND latlng.lng >= -180 AND latlng.lng < 180) IS NOT TRUE, 'latlng', NULL),
        IF(resource != 'actions' AND f_inactive NOT IN ('true', 'false'), 'inactive', NULL),
        IF(resource != 'users' AND NOT regexp_full_match(f_price, '{_NUMBER_PATTERN}'), 'price', NULL),
        IF(resource = 'items' AND NOT regexp_full_match(f_profit, '{_NUMBER_PATTERN}'), 'profit', NULL),
        IF(resource = 'items' AND f_startT IS NOT NULL AND starttime IS NULL, 'startT', NULL),
        IF(resource = 'items' AND f_endT IS NOT NULL AND endtime IS NULL, 'endT', NULL),
        IF(resource = 'actions' AND f_t IS NOT NULL AND t IS NULL, 't', NULL),
        IF(resource = 'actions' AND (f_action IN ('rate', 'like', 'dislike', 'view', 'conversion')) IS NOT TRUE,
           'action', NULL),
        IF(resource = 'actions' AND coalesce(f_rate NOT IN ('1', '2', '3', '4', '5'), f_action = 'rate'), 'rate', NULL)
    ], lambda name: name IS NOT NULL)) AS faults
    FROM parsed"""


def _custom_attributes(*reserved: str) -> str:
    custom_entries = f"list_filter(map_entries(form), lambda entry: entry.key NOT IN {('appkey', 'ct', *reserved)})"
    return f"IF(len({custom_entries}) > 0, map_from_entries({custom_entries}), NULL) AS attributes"


def _accepted_users(validated_sql: str, source_id: str) -> str:
    return f"""
    SELECT {source_id}, appid, uid, ct, latlng, f_inactive = 'true' AS inactive,
        {_custom_attributes("uid", "latlng", "inactive")}
    FROM ({validated_sql}) WHERE resource = 'users' AND faults = []"""


def _accepted_items(validated_sql: str, source_id: str) -> str:
    return f"""
    SELECT {source_id}, appid, iid, ct, itypes, coalesce(starttime, ct) AS starttime, endtime,
        try_cast(f_price AS DOUBLE) AS price, try_cast(f_profit AS DOUBLE) AS profit, latlng,
        f_inactive = 'true' AS inactive,
        {_custom_attributes("iid", "itypes", "price", "profit", "latlng", "inactive", "startT", "endT")}
    FROM ({validated_sql}) WHERE resource = 'items' AND faults = []"""


def _accepted_actions(validated_sql: str, source_id: str) -> str:
    return f"""
    SELECT {source_id}, appid, f_action AS action, uid, iid, coalesce(t, ct) AS t, latlng,
        IF(f_action = 'rate', try_cast(f_rate AS INT), NULL) AS v, try_cast(f_price AS DOUBLE) AS price
    FROM ({validated_sql}) WHERE resource = 'actions' AND faults = []"""


_VALIDATED_CALLS = _validated_submissions(
    "SELECT * FROM api_calls WHERE verb = 'POST' AND resource IN ('users', 'items', 'actions')"
)

ACCEPTED_USERS = _accepted_users(_VALIDATED_CALLS, "call_id")
ACCEPTED_ITEMS = _accepted_items(_VALIDATED_CALLS, "call_id")
ACCEPTED_ACTIONS = _accepted_actions(_VALIDATED_CALLS, "call_id")
REJECTED_CALLS = f"SELECT call_id, resource, appid, faults FROM ({_VALIDATED_CALLS}) WHERE faults != []"

# Match a percent-encoded UTF-8 character, or else its longest valid prefix, which decodes to a single U+FFFD.
_UTF8_CONTINUATION_BYTE = "%[89ab][0-9a-f]"
_UTF8_THREE_BYTE_PREFIX = (
    f"%e0%[ab][0-9a-f]|%ed%[89][0-9a-f]|%e[1-9a-cef]{_UTF8_CONTINUATION_BYTE}"
)
_UTF8_FOUR_BYTE_PREFIX = (
    f"%f0%[9ab][0-9a-f]|%f4%8[0-9a-f]|%f[1-3]{_UTF8_CONTINUATION_BYTE}"
)
_URL_TOKEN_PATTERN = f"(?is)[^%]+|(?:%c[2-9a-f]|%d[0-9a-f]){_UTF8_CONTINUATION_BYTE}|(?:{_UTF8_THREE_BYTE_PREFIX})(?:{_UTF8_CONTINUATION_BYTE})?|(?:{_UTF8_FOUR_BYTE_PREFIX})(?:{_UTF8_CONTINUATION_BYTE}){{0,2}}|%.."


def _url_decode(text: str) -> str:
    tokens = f"regexp_extract_all(replace({text}, '+', ' '), '{_URL_TOKEN_PATTERN}')"
    return f"coalesce(array_to_string([coalesce(try(url_decode(p)), chr(65533)) FOR p IN {tokens}], ''), '')"


_VALIDATED_HITS = _validated_submissions(
    rf"""
    WITH hits AS (
        SELECT *, split_part(url, '?', 1) AS path, regexp_extract(url, '(?s)\?(.*)', 1) AS query,
            regexp_extract(path, '^/p/actions/u2i/([^/.]+)\.[^/.]+$', 1) AS action,
            IF(action != '', 'actions', nullif(regexp_extract(path, '^/p/(users|items)\.[^/.]+$', 1), '')) AS resource
        FROM pixel_hits
    ), pairs AS (
        SELECT hit_id, unnest(string_split(query, '&')) AS pair,
            generate_subscripts(string_split(query, '&'), 1) AS place
        FROM hits WHERE NOT contains(regexp_replace(query, '%[0-9A-Fa-f]{{2}}', '', 'g'), '%')
    ), entries AS (
        SELECT hit_id, name, arg_min(value, place) AS value FROM (
            SELECT hit_id, place, {_url_decode("split_part(pair, '=', 1)")} AS name,
                {_url_decode("regexp_extract(pair, '(?s)=(.*)', 1)")} AS value FROM pairs
            UNION ALL SELECT hit_id, 0, 'action', action FROM hits WHERE action != '')
        WHERE name != '' GROUP BY ALL
    )
    SELECT hit_id, received, resource, form FROM hits LEFT JOIN (
        SELECT hit_id, map_from_entries(list((name, value))) AS form FROM entries GROUP BY ALL) USING (hit_id)"""
)

PIXEL_ACTIONS = _accepted_actions(_VALIDATED_HITS, "hit_id")

PIXEL_OUTCOMES = f"""
    WITH checked AS MATERIALIZED ({_VALIDATED_HITS}), records AS (
        {_accepted_users("FROM checked", "hit_id")}
        UNION ALL BY NAME {_accepted_items("FROM checked", "hit_id")}
        UNION ALL BY NAME {_accepted_actions("FROM checked", "hit_id")}
    )
    SELECT hit_id, resource, appid IS NOT NULL AS accepted, appid, uid, iid, action, t, v, itypes, latlng, attributes
    FROM (SELECT hit_id, resource FROM checked) LEFT JOIN records USING (hit_id)"""

STORED_USERS = "SELECT appid, uid, timezone('UTC', ct) AS ct, latlng, inactive, attributes FROM app_users"
STORED_ITEMS = """
    SELECT appid, iid, timezone('UTC', ct) AS ct, itypes, timezone('UTC', starttime) AS starttime,
        timezone('UTC', endtime) AS endtime, price, profit, latlng, inactive, attributes
    FROM catalog_items"""


def _synced_entities(
    stored_sql: str, accepted_sql: str, resource: str, key: str
) -> str:
    return f"""
    SELECT * EXCLUDE (call_id, received, gone) FROM (
        SELECT * FROM (
            {stored_sql}
            UNION ALL BY NAME SELECT *, ct AS received FROM ({accepted_sql})
            UNION ALL BY NAME
            SELECT appid, entity_id AS {key}, call_id, timezone('UTC', received) AS received, true AS gone
            FROM api_calls JOIN apps ON appkey = form['appkey'] WHERE verb = 'DELETE' AND resource = '{resource}')
        QUALIFY row_number() OVER (PARTITION BY appid, {key} ORDER BY received DESC NULLS LAST, call_id DESC) = 1)
    WHERE gone IS NULL"""


SYNCED_USERS = _synced_entities(STORED_USERS, ACCEPTED_USERS, "users", "uid")
SYNCED_ITEMS = _synced_entities(STORED_ITEMS, ACCEPTED_ITEMS, "items", "iid")
SYNCED_ACTIONS = f"""
    SELECT appid, action, uid, iid, timezone('UTC', t) AS t, latlng, v, price FROM user_actions
    UNION ALL SELECT * EXCLUDE (call_id) FROM ({ACCEPTED_ACTIONS})"""


def _updated_entities(stored_sql: str, accepted_sql: str, key: str) -> str:
    return f"""
    SELECT * EXCLUDE (call_id), call_id IS NOT NULL AS updated
    FROM ({stored_sql} UNION ALL BY NAME SELECT * FROM ({accepted_sql}) SEMI JOIN ({stored_sql}) USING (appid, {key}))
    QUALIFY row_number() OVER (PARTITION BY appid, {key} ORDER BY updated DESC, ct DESC, call_id DESC) = 1"""


UPDATED_USERS = _updated_entities(STORED_USERS, ACCEPTED_USERS, "uid")
UPDATED_ITEMS = _updated_entities(STORED_ITEMS, ACCEPTED_ITEMS, "iid")
