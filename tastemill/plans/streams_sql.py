"""DuckDB SQL for the expected contents of the streaming output tables after all input is processed.

The action and response streams produce the same rows as their batch jobs and reuse those jobs' SQL.
"""

from tastemill.plans.catalog_sql import union_entities
from tastemill.plans.ingestion_sql import SYNCED_ITEMS, SYNCED_USERS
from tastemill.plans.preparation_sql import RATINGS

CURRENT_ENTITIES = union_entities(SYNCED_USERS, SYNCED_ITEMS)
CURRENT_RATINGS = (
    f"SELECT appid, uid, iid, rating, timezone('UTC', t) AS t FROM ({RATINGS})"
)
ITEM_POPULARITY = f"SELECT appid, iid, count(*) AS raters, sum(rating)::BIGINT AS score FROM ({RATINGS}) GROUP BY ALL"
