"""DuckDB reference queries for exact recommendations from stored factor vectors, scoring all user-item pairs."""

from tastemill.plans.preparation_sql import ELIGIBLE, SEEN, top_n_sql

_VALID_FACTORS = "FROM stored_factors WHERE len(features) = 8 AND list_bool_and([isfinite(x) FOR x IN features])"

DOT_PRODUCTS = f"""
    SELECT appid, uid, iid, round(list_dot_product(p, q), 9) + 0 AS score
    FROM (SELECT appid, entity_id AS uid, features AS p {_VALID_FACTORS} AND side = 'user')
        JOIN (SELECT appid, entity_id AS iid, features AS q {_VALID_FACTORS} AND side = 'item') USING (appid)
        SEMI JOIN app_users USING (appid, uid) SEMI JOIN ({ELIGIBLE}) USING (appid, iid)
        ANTI JOIN ({SEEN}) USING (appid, uid, iid)"""

DOT_PRODUCT_LISTS = top_n_sql(DOT_PRODUCTS, "appid, uid")
