"""Jobs that evaluate live models on held-out actions from ``test_from`` onwards, using each engine's goal."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.defaults import TOP_N, TEST_START
from tastemill.operators import metrics
from tastemill.operators.models import top_k_lists
from tastemill.session import run_concurrently
from tastemill.sources.appdata import AppData
from tastemill.sources.livemodels import ModelRegistry
from tastemill.sources.warehouse import Warehouse

_ENGINE_KEY = ["engineid"]
_LIST_COLUMNS = {"itemrec": ("uid", "iid"), "itemsim": ("iid", "simiid")}


def _get_held_out_actions(
    data: AppData, test_from: datetime, kind: str | None = None
) -> DataFrame:
    engines = (
        data.engines if kind is None else data.engines.filter(F.col("kind") == kind)
    )
    return data.actions.filter(F.col("t") >= test_from).join(
        engines.select("engineid", "appid", "goal"), "appid"
    )


def _get_relevant_pairs(data: AppData, test_from: datetime, kind: str) -> DataFrame:
    return metrics.relevant_pairs(
        _get_held_out_actions(data, test_from, kind), F.col("goal"), _ENGINE_KEY
    )


def _load_ranked_lists(data: AppData, out: Warehouse, kind: str, k: int) -> DataFrame:
    model = (
        ModelRegistry(out)
        .read(data.scores)
        .join(data.engines.filter(F.col("kind") == kind), "engineid", "left_semi")
    )
    subject_col, item_col = _LIST_COLUMNS[kind]
    return top_k_lists(model, k).selectExpr(
        "engineid", f"subject AS {subject_col}", f"iid AS {item_col}", "rank"
    )


def relevant_items(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_from: datetime = TEST_START,
) -> DataFrame:
    """Write each engine's ground truth: ``relevant_items`` by user and, for ``itemsim``, ``relevant_users`` by item."""
    data = AppData(spark, data_dir)
    out = Warehouse(spark, out_dir)
    by_user = metrics.relevant_pairs(
        _get_held_out_actions(data, test_from), F.col("goal"), _ENGINE_KEY
    )
    by_item = _get_relevant_pairs(data, test_from, "itemsim").select(
        "engineid", "iid", "uid", "actions"
    )
    writes = [
        partial(
            out.table("relevant_items").replace,
            by_user.sortWithinPartitions("engineid", "uid"),
        ),
        partial(
            out.table("relevant_users").replace,
            by_item.sortWithinPartitions("engineid", "iid"),
        ),
    ]
    return run_concurrently(spark, writes)[0]


def average_precision_at_k(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_from: datetime = TEST_START,
    k: int = TOP_N,
) -> DataFrame:
    """Compute the average precision (AP@k) of each user's recommendations against their held-out relevant items."""
    data = AppData(spark, data_dir)
    ranked_lists = _load_ranked_lists(data, Warehouse(spark, out_dir), "itemrec", k)
    return metrics.average_precision(
        ranked_lists, _get_relevant_pairs(data, test_from, "itemrec"), _ENGINE_KEY
    )


def map_at_k(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_from: datetime = TEST_START,
    k: int = TOP_N,
) -> DataFrame:
    """Write per-user AP@k to ``user_precisions`` and per-engine MAP@k (both averaging methods) to ``map_scores``."""
    data = AppData(spark, data_dir)
    out = Warehouse(spark, out_dir)
    ranked_lists = _load_ranked_lists(data, out, "itemrec", k)
    precisions = metrics.average_precision(
        ranked_lists, _get_relevant_pairs(data, test_from, "itemrec"), _ENGINE_KEY
    )
    map_scores = metrics.mean_average_precision(
        out.table("user_precisions").replace(precisions), _ENGINE_KEY
    )
    return out.table("map_scores").replace(
        metrics.with_listed_users(map_scores, ranked_lists, _ENGINE_KEY)
    )


def ismap_at_k(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_from: datetime = TEST_START,
    k: int = TOP_N,
) -> DataFrame:
    """Write each item's mean AP@k over its visitors to ``item_values`` and per-engine means to ``ismap_scores``."""
    data = AppData(spark, data_dir)
    out = Warehouse(spark, out_dir)
    held_out = _get_held_out_actions(data, test_from, "itemsim")
    item_scores = metrics.similar_list_values(
        _load_ranked_lists(data, out, "itemsim", k),
        held_out,
        F.col("goal"),
        _ENGINE_KEY,
    )
    return out.table("ismap_scores").replace(
        metrics.mean_list_value(
            out.table("item_values").replace(item_scores), _ENGINE_KEY
        )
    )


def ismap_at_k_ap(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_from: datetime = TEST_START,
    k: int = TOP_N,
) -> DataFrame:
    """Write ``ismap_ap_scores``, evaluating each item's list only for users who met the goal on that item."""
    data = AppData(spark, data_dir)
    out = Warehouse(spark, out_dir)
    relevant = _get_relevant_pairs(data, test_from, "itemsim")
    scores = metrics.similar_list_precision(
        _load_ranked_lists(data, out, "itemsim", k), relevant, _ENGINE_KEY
    )
    return out.table("ismap_ap_scores").replace(scores)
