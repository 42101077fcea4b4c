"""DuckDB SQL for the time-based split and the snapshot counts."""

from tastemill.plans.preparation_sql import matches_item_types


def time_split(
    training_fraction: float = 0.6,
    validation_fraction: float = 0.2,
    used_fraction: float = 1,
) -> str:
    """Build a query that splits actions on known items chronologically; those beyond ``used_fraction`` are unused."""
    return f"""
    SELECT appid, uid, iid, action, timezone('UTC', t) AS t, v,
        CASE WHEN least(training, validation, used - training - validation) = 0 OR place > used THEN 'unused'
             WHEN place <= training THEN 'training' WHEN place <= training + validation THEN 'validation'
             ELSE 'test' END AS splitset
    FROM (
        SELECT *, row_number() OVER (PARTITION BY appid ORDER BY t, uid, iid, action, v NULLS FIRST) AS place,
            count(*) OVER (PARTITION BY appid) AS total, floor({training_fraction} * total) AS training,
            floor({validation_fraction} * total) AS validation, floor({used_fraction} * total) AS used
        FROM user_actions SEMI JOIN catalog_items USING (appid, iid))"""


TIME_SPLIT = time_split()

SNAPSHOT_COUNTS = f"""
    WITH selected AS (
        SELECT engineid, appid, iid FROM engines e JOIN catalog_items i USING (appid)
        WHERE {matches_item_types("i.itypes", "e.itypes")}
    )
    SELECT engineid, (SELECT count(*) FROM app_users WHERE appid = e.appid) AS user_count,
        count(DISTINCT iid) AS item_count, count(t) AS action_count,
        timezone('UTC', min(t)) AS first_t, timezone('UTC', max(t)) AS last_t
    FROM engines e LEFT JOIN selected USING (engineid, appid) LEFT JOIN user_actions USING (appid, iid)
    WHERE goal IS NOT NULL GROUP BY engineid, e.appid"""
