"""Jobs that compute item-item and user-user similarity. Only pairs with co-ratings are included."""

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.defaults import AS_OF
from tastemill.functions import measures
from tastemill.operators import overlaps, pair_updates, pairs, reach
from tastemill.operators.neighbourhoods import PRIOR_COUNT, SUPPORT_BOUNDS
from tastemill.operators.pairs import ITEMS, PAIR_KEY, USERS
from tastemill.operators.ranking import latest_per_key
from tastemill.operators.ratings import (
    build_app_ratings,
    latest_ratings,
    convert_actions_to_ratings,
    filter_actions,
)
from tastemill.session import run_concurrently
from tastemill.sources.appdata import AppData
from tastemill.sources.scratch import materialize
from tastemill.sources.warehouse import KeyedTable, Table, Warehouse


def _load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    data = AppData(spark, data_dir)
    return materialize(build_app_ratings(data.users, data.items, data.actions))


def item_pair_stats(
    spark: SparkSession, data_dir: str, *, support: tuple[int, int] = SUPPORT_BOUNDS
) -> DataFrame:
    """Compute the co-rating sums used by the similarity measures, for item pairs within the ``support`` bounds."""
    ratings = _load_ratings(spark, data_dir)
    return ITEMS.named(
        pairs.with_rater_counts(
            pairs.CoRatings(ratings, ITEMS, support).sums(), ratings, ITEMS
        )
    )


def stored_pair_sums(out: Warehouse) -> KeyedTable:
    """Return the co-rating sums maintained by `refresh_pair_stats`, keeping the latest ``generation`` per pair."""
    return KeyedTable(
        out.table("item_pair_sums"),
        partial(latest_per_key, keys=PAIR_KEY, sequence=["generation"]),
    )


def refresh_pair_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    since: datetime = AS_OF - timedelta(days=1),
) -> DataFrame:
    """Incrementally update ``item_pair_sums`` from the changed ratings and return the updated pairs.

    Reads only action files added since the last run, and processes only the users in those files and those affected
    by an added or deleted user or item. An empty warehouse is first backfilled from the actions before ``since``.
    A pair with no remaining common raters stays in the table with ``n`` set to 0.
    """
    data = AppData(spark, data_dir)
    out = Warehouse(spark, out_dir)
    sums = stored_pair_sums(out)
    ratings_log = out.table("summed_ratings")
    last_generation = int(sums.table.manifest().tag or 0)

    def get_snapshot_table(name: str, generation: int) -> Table:
        # Alternate between two tables so the snapshot backing the live sums is never overwritten.
        return out.table(f"summed_{name}/{generation % 2}")

    def write_snapshots(generation: int, **tables: DataFrame) -> list[DataFrame]:
        return run_concurrently(
            spark,
            (
                partial(get_snapshot_table(name, generation).replace, df)
                for name, df in tables.items()
            ),
        )

    known_ids = {
        "users": data.users.select("appid", "uid"),
        "items": data.items.select("appid", "iid"),
    }
    users, items, files = write_snapshots(
        last_generation + 1, **known_ids, files=_list_action_files(data)
    )
    if not sums.table.exists():
        write_snapshots(0, users=users, items=items, files=files.limit(0))
        initial_ratings = latest_ratings(
            convert_actions_to_ratings(data.actions.filter(F.col("t") < since))
        )
        initial_ratings = filter_actions(
            ratings_log.replace(initial_ratings.withColumn("generation", F.lit(0))),
            items,
            users,
        )
        sums.table.replace(
            pairs.CoRatings(initial_ratings, ITEMS)
            .sums()
            .withColumn("generation", F.lit(0))
        )

    (min_mtime_us,) = (
        files.subtract(get_snapshot_table("files", last_generation).read())
        .select(F.unix_micros(F.min("modified")))
        .first()
    )
    is_new = F.col("_metadata.file_modification_time") >= F.timestamp_micros(
        F.lit(min_mtime_us).cast("bigint")
    )
    incoming_ratings = materialize(
        latest_ratings(
            convert_actions_to_ratings(
                data.actions_from(lambda part: part.filter(is_new))
            )
        )
    )
    previous_ids = pair_updates.KnownIds(
        get_snapshot_table("users", last_generation).read(),
        get_snapshot_table("items", last_generation).read(),
    )
    old_ratings, new_ratings, rating_updates = pair_updates.get_affected_ratings(
        ratings_log.read().filter(f"generation <= {last_generation}"),
        incoming_ratings,
        previous_ids,
        pair_updates.KnownIds(users, items),
    )
    deltas = materialize(pair_updates.pair_sum_changes(old_ratings, new_ratings, ITEMS))
    updated_sums = materialize(
        pair_updates.apply_pair_changes(sums.read(deltas.select(PAIR_KEY)), deltas)
    )
    ratings_log.append(
        rating_updates.withColumn("generation", F.lit(last_generation + 1))
    )
    sums.merge(
        updated_sums.drop("is_new").withColumn(
            "generation", F.lit(last_generation + 1)
        ),
        tag=str(last_generation + 1),
    )
    return ITEMS.named(updated_sums.filter("n > 0"))


def _list_action_files(data: AppData) -> DataFrame:
    metadata_cols = (
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_modification_time AS modified",
    )
    return reduce(
        DataFrame.union,
        (part.selectExpr(*metadata_cols) for part in data.action_parts()),
    ).distinct()


def unsupported_items(
    spark: SparkSession, data_dir: str, *, support: tuple[int, int] = SUPPORT_BOUNDS
) -> DataFrame:
    """Return the rated items excluded from the correlation models for having too few or too many ``raters``."""
    data, (min_raters, max_raters) = AppData(spark, data_dir), support
    counts = (
        build_app_ratings(data.users, data.items, data.actions)
        .groupBy("appid", "iid")
        .agg(F.expr("count(*) AS raters"))
    )
    return counts.filter(~F.col("raters").between(min_raters, max_raters)).withColumn(
        "too_many", F.col("raters") > max_raters
    )


def _compute_item_similarities(
    spark: SparkSession, data_dir: str, measure: measures.Measure
) -> DataFrame:
    return ITEMS.named(
        pairs.similarities(_load_ratings(spark, data_dir), ITEMS, measure).select(
            *PAIR_KEY, "n", "score"
        )
    )


def item_sim_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity between items over their common raters' ratings."""
    return _compute_item_similarities(spark, data_dir, measures.COSINE)


def item_sim_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Jaccard similarity between items' sets of raters."""
    return _compute_item_similarities(spark, data_dir, measures.JACCARD)


def item_sim_euclidean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item similarity from the Euclidean distance between common raters' ratings."""
    return _compute_item_similarities(spark, data_dir, measures.EUCLIDEAN)


def item_sim_city_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item similarity from city block distance: the number of users who rated exactly one of the two."""
    return _compute_item_similarities(spark, data_dir, measures.CITY_BLOCK)


def item_sim_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item similarity from the log-likelihood ratio of rater co-occurrence."""
    return _compute_item_similarities(spark, data_dir, measures.LOG_LIKELIHOOD)


def item_sim_regularized(
    spark: SparkSession,
    data_dir: str,
    *,
    measure: str = "pearson",
    prior_count: float = PRIOR_COUNT,
    prior: float = 0,
) -> DataFrame:
    """Compute item similarity with shrinkage toward ``prior`` for pairs with few common raters."""
    return _compute_item_similarities(
        spark,
        data_dir,
        measures.MEASURES[measure].or_zero().regularized(prior_count, prior),
    )


def item_sim_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item Pearson correlation, unweighted and weighted by the fraction of the app's users who rated both."""
    pearson = measures.PEARSON.or_zero()
    similarities = pairs.similarities(
        _load_ratings(spark, data_dir), ITEMS, pearson.weighted()
    )
    return ITEMS.named(
        similarities.select(*PAIR_KEY, "n", pearson.score().alias("pearson"), "score")
    )


def _compute_user_similarities(
    spark: SparkSession, data_dir: str, measure: measures.Measure
) -> DataFrame:
    similarities = pairs.similarities(
        _load_ratings(spark, data_dir), USERS, measure, min_overlap=2
    )
    return USERS.named(similarities.select(*PAIR_KEY, "n", "score"))


def user_sim_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlation between users over co-rated items, omitting pairs where it is undefined."""
    return _compute_user_similarities(spark, data_dir, measures.PEARSON)


def user_sim_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman rank correlation between users over co-rated items, which ignores per-user rating bias."""
    return _compute_user_similarities(spark, data_dir, measures.SPEARMAN)


def similar_users_approx(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.25
) -> DataFrame:
    """Find user pairs with at least two common items and a Jaccard similarity of at least ``min_share``.

    Candidate filtering avoids comparing users just because they share a popular item, with no false negatives.
    """
    similar_pairs = overlaps.find_overlapping_pairs(
        _load_ratings(spark, data_dir), USERS, min_share
    )
    return USERS.named(similar_pairs).withColumnRenamed("n", "shared")


def two_hop_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of candidate items each user can reach through users who share an item with them."""
    return reach.estimate_two_hop_pool_sizes(_load_ratings(spark, data_dir))
