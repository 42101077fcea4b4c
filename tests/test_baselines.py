from collections import Counter
from tastemill.plans import baselines as jobs
from tastemill.plans.preparation_sql import ELIGIBLE
from tests.support import collect_by_key, create_df, run_sql


def named(spark, id_col, ids):
    return create_df(
        spark,
        f"appid bigint, {id_col} string",
        [(1, str(entity_id)) for entity_id in ids],
    )


def test_random_models_return_full_top_n_of_eligible_items(spark, awkward_dir):
    eligible = {
        (row["appid"], row["iid"]) for row in run_sql(awkward_dir, ELIGIBLE).to_pylist()
    }
    for job, table, key_col, item_col in (
        (jobs.train_random, "app_users", "uid", "iid"),
        (jobs.train_similar_random, "catalog_items", "iid", "simiid"),
    ):
        recommendations_df = job(spark, awkward_dir)
        ranks = collect_by_key(recommendations_df, "appid", key_col, item_col, "rank")
        counts_by_key = Counter(key[:2] for key in ranks)
        for row in run_sql(
            awkward_dir, f"SELECT appid, {key_col} AS id FROM {table}"
        ).to_pylist():
            query_iid = row["id"] if item_col == "simiid" else None
            candidates = {
                iid
                for appid, iid in eligible
                if appid == row["appid"] and iid != query_iid
            }
            assert counts_by_key[row["appid"], row["id"]] == min(10, len(candidates))
        assert {(appid, iid) for appid, _, iid in ranks} <= eligible
        assert recommendations_df.filter("score != 11 - rank").isEmpty()
