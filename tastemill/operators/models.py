"""Convert ranked scores to model formats: add item types, group by subject, and reconcile external predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.numeric import is_finite
from tastemill.operators.ranking import top_n_by_score, with_position
from tastemill.operators.ratings import TrainingData, exclude_seen


def list_columns(lists: DataFrame) -> tuple[str, str]:
    """Return the subject and recommended item column names for similar-item or user recommendation lists."""
    return ("iid", "simiid") if "simiid" in lists.columns else ("uid", "iid")


def with_item_types(
    lists: DataFrame, items: DataFrame, item_column: str = "iid"
) -> DataFrame:
    """Add each recommended item's ``itypes`` from the catalog, so serving can filter without a catalog lookup."""
    return lists.join(
        items.selectExpr("appid", f"iid AS {item_column}", "itypes"),
        ["appid", item_column],
    )


def as_scores(lists: DataFrame, items: DataFrame) -> DataFrame:
    """Convert similar-item or user lists to the live model schema, with ``appid`` in place of ``engineid``."""
    subject_column, item_column = list_columns(lists)
    return with_item_types(
        lists.selectExpr(
            "appid", f"{subject_column} AS subject", f"{item_column} AS iid", "score"
        ),
        items,
    )


def pack_lists(lists: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, collecting its rows into an ``entries`` array sorted by rank."""
    entry = F.struct(
        "rank", *(name for name in lists.columns if name not in (*keys, "rank"))
    )
    # Repartition first: a key's rows usually span partitions, so partial aggregation would shuffle
    # single-element arrays, which are larger than the raw rows.
    return (
        lists.repartition(*keys)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )


def unpack_lists(packed: DataFrame) -> DataFrame:
    """Explode ``entries`` into one row per entry, reversing `pack_lists`."""
    return packed.select("*", F.inline("entries")).drop("entries")


def top_k_lists(model: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` finite scores per engine and subject, with their ``rank``."""
    return top_n_by_score(
        model.filter(is_finite(F.col("score"))), ["subject", "engineid"], k
    )


def to_parallel_arrays(model: DataFrame) -> DataFrame:
    """Collect finite scores per engine and subject into ``iids``, ``scores`` and ``itypes_text``, highest first."""
    entry = "struct(-score AS order, iid, score, concat('[', array_join(itypes, ','), ']') AS types)"
    finite_scores = model.filter(is_finite(F.col("score")))
    packed = finite_scores.groupBy("subject", "engineid").agg(
        F.expr(f"sort_array(collect_list({entry})) AS entries")
    )
    columns = (
        "entries.iid AS iids",
        "entries.score AS scores",
        "array_join(entries.types, ',') AS itypes_text",
    )
    return packed.selectExpr("engineid", "subject", *columns)


def reconcile_predictions(
    model: DataFrame, engines: DataFrame, data: TrainingData, actions: DataFrame, n: int
) -> DataFrame:
    """Return each known user's top ``n`` eligible items from the external predictions of ``itemrec`` engines.

    Predictions for already rated pairs are dropped. Unseen-only engines also exclude pairs with one of their
    ``seen_actions``; all other engines include the known ratings as scores, flagged as ``rated``.
    """
    pair_key = ["appid", "uid", "iid"]
    engines = engines.filter("kind = 'itemrec'")
    finite_scores = model.filter(is_finite(F.col("score")))
    predictions = finite_scores.selectExpr(
        "engineid", "subject AS uid", "iid", "score", "false AS rated"
    )
    candidates = predictions.join(engines.select("engineid", "appid"), "engineid").join(
        data.users, pair_key[:2], "left_semi"
    )
    seen_actions = engines.filter("unseen_only").selectExpr(
        "engineid", "appid", "explode(seen_actions) AS action"
    )
    seen_pairs = (
        actions.join(seen_actions, ["appid", "action"])
        .select("engineid", *pair_key)
        .distinct()
    )
    unseen = exclude_seen(candidates, data.ratings).join(
        seen_pairs, seen_pairs.columns, "left_anti"
    )
    known_ratings = data.ratings.join(
        engines.filter("unseen_only IS NOT TRUE"), "appid"
    ).selectExpr("engineid", *pair_key, "double(rating) AS score", "true AS rated")
    return top_n_by_score(
        data.only_eligible(unseen.unionByName(known_ratings)), ["uid", "engineid"], n
    )


def index_ids(entities: DataFrame, id_column: str, owner: str = "appid") -> DataFrame:
    """Add ``idx``, a 1-based row number partitioned by ``owner`` and ordered by ``id_column``."""
    return (
        with_position(entities, owner, [id_column])
        .withColumnRenamed("position", "idx")
        .drop("total")
    )
