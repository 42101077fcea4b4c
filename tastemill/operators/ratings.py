"""Build the rating matrix by mapping raw actions to ratings and resolving conflicts per user and item."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.defaults import RATING_LEVELS
from tastemill.functions.catalog import (
    Freshness,
    available_for_training,
    matches_type_filter,
)
from tastemill.operators.skew import skew_aware_semi_join
from tastemill.sources.scratch import materialize

# Implicit rating for each action other than ``rate``, unless an engine overrides it.
DEFAULT_ACTION_RATINGS = {"view": 3, "like": 4, "dislike": 1, "conversion": 5}
RATED_ACTIONS = ("rate", *DEFAULT_ACTION_RATINGS)

CONFLICT_POLICIES = ("latest", "highest", "lowest")

# Pack an action's timestamp and rating into one integer that sorts by time, then rating. Its max can use a hash
# aggregate, whereas the max of a struct needs a sort. Timestamps beyond the year 38,000 are clamped and compare equal.
RATING_ENCODING_BASE = 8
_ENCODED_RATING = f"least(greatest(unix_micros(t), {-(2**60)}), {2**60 - 1}) * {RATING_ENCODING_BASE} + rating"
_DECODED_TIME = "timestamp_micros(shiftright(stamp, 3))"
_DECODED_RATING = "int(stamp & 7)"


def encode_time_and_rating() -> Column:
    """Return an integer that sorts by time, then rating. Its value modulo `RATING_ENCODING_BASE` is the rating."""
    return F.expr(_ENCODED_RATING)


def action_to_rating(action_ratings: Mapping[str, int | None]) -> Column:
    """Return the explicit rating for a valid ``rate`` action, otherwise the action's value in ``action_ratings``, or null."""
    rating_expr = F.when(
        F.expr(
            f"action = 'rate' AND v BETWEEN {RATING_LEVELS[0]} AND {RATING_LEVELS[-1]}"
        ),
        F.col("v"),
    )
    for action, rating in action_ratings.items():
        rating_expr = rating_expr.when(F.col("action") == action, rating)
    return rating_expr


def filter_actions(
    actions: DataFrame,
    items: DataFrame,
    users: DataFrame | None = None,
    skew_aware: bool = False,
) -> DataFrame:
    """Filter actions to the given items and, if provided, the given users.

    With ``skew_aware``, actions are counted first so that a hot item's rows are never shuffled to a single task.
    """
    if skew_aware:
        item_actions = skew_aware_semi_join(actions, items, ["appid", "iid"])
    else:
        item_actions = actions.join(
            items.select("appid", "iid"), ["appid", "iid"], "left_semi"
        )
    filtered = (
        item_actions
        if users is None
        else item_actions.join(
            users.select("appid", "uid"), ["appid", "uid"], "left_semi"
        )
    )
    return filtered.select(actions.columns)


def convert_actions_to_ratings(
    actions: DataFrame,
    action_ratings: Mapping[str, int | None] = DEFAULT_ACTION_RATINGS,
) -> DataFrame:
    """Return ``appid``, ``uid``, ``iid``, ``rating`` and ``t`` for every action that maps to a rating."""
    if any(
        rating is not None and rating not in RATING_LEVELS
        for rating in action_ratings.values()
    ):
        raise ValueError(
            f"action values must be {RATING_LEVELS[0]}..{RATING_LEVELS[-1]} or None: {action_ratings}"
        )
    return actions.select(
        "appid", "uid", "iid", action_to_rating(action_ratings).alias("rating"), "t"
    ).filter("rating IS NOT NULL")


def latest_ratings(rated: DataFrame) -> DataFrame:
    """Return the latest ``rating`` and its ``t`` per user and item, breaking ties by highest rating."""
    latest_encoded = rated.groupBy("appid", "uid", "iid").agg(
        F.expr(f"max({_ENCODED_RATING}) AS stamp")
    )
    return latest_encoded.selectExpr(
        "appid", "uid", "iid", f"{_DECODED_RATING} AS rating", f"{_DECODED_TIME} AS t"
    )


def resolve_conflicts(rated: DataFrame, policy: str = "latest") -> DataFrame:
    """Deduplicate to one rating per user and item, keeping the ``latest``, ``highest`` or ``lowest``."""
    if policy not in CONFLICT_POLICIES:
        raise ValueError(
            f"conflict policy must be one of {CONFLICT_POLICIES}: {policy!r}"
        )
    if policy == "latest":
        return latest_ratings(rated).drop("t")
    agg_fn = F.max if policy == "highest" else F.min
    return rated.groupBy("appid", "uid", "iid").agg(agg_fn("rating").alias("rating"))


def build_app_ratings(
    users: DataFrame,
    items: DataFrame,
    actions: DataFrame,
    action_ratings: Mapping[str, int | None] = DEFAULT_ACTION_RATINGS,
    policy: str = "latest",
) -> DataFrame:
    """Build each app's ratings for known users and items, including inactive and expired ones.

    Actions are aggregated before the joins, so the largest table is shuffled once, after partial aggregation.
    """
    return filter_actions(
        resolve_conflicts(convert_actions_to_ratings(actions, action_ratings), policy),
        items,
        users,
    )


def get_seen_pairs(
    actions: DataFrame, seen_actions: Sequence[str] = RATED_ACTIONS
) -> DataFrame:
    """Return the distinct ``appid``, ``uid``, ``iid`` that have an action in ``seen_actions``."""
    return (
        actions.filter(F.col("action").isin(*seen_actions))
        .select("appid", "uid", "iid")
        .distinct()
    )


def get_engine_items(engines: DataFrame, items: DataFrame) -> DataFrame:
    """Return the items that match each engine's app and item type filter, with the ``engineid``."""
    type_filters = engines.selectExpr("engineid", "appid", "itypes AS wanted")
    engine_items = items.join(type_filters, "appid").filter(
        matches_type_filter(F.col("itypes"), F.col("wanted"))
    )
    return engine_items.select("engineid", *items.columns)


def _join_engines(
    pairs: DataFrame, engines: DataFrame, users: DataFrame, items: DataFrame
) -> DataFrame:
    """Filter to known users and join each row to the settings of every engine whose type filter matches the item."""
    known_user_pairs = pairs.join(
        users.select("appid", "uid"), ["appid", "uid"], "left_semi"
    )
    with_item_types = known_user_pairs.join(
        items.selectExpr("appid", "iid", "itypes AS item_types"), ["appid", "iid"]
    )
    return with_item_types.join(engines, "appid").filter(
        matches_type_filter(F.col("item_types"), F.col("itypes"))
    )


def engine_ratings(
    engines: DataFrame, users: DataFrame, items: DataFrame, actions: DataFrame
) -> DataFrame:
    """``engineid``, ``uid``, ``iid``, ``rating`` under each engine's item types, action values and policy.

    One shuffle sums up each pair's history in a row from which any settings can be read off, so the
    actions are never multiplied by the number of engines.
    """
    rated = actions.withColumn("rating", action_to_rating({}))
    history = rated.groupBy("appid", "uid", "iid").agg(
        *map(
            F.expr,
            (
                f"max({_ENCODED_RATING}) AS stamp",
                "min(rating) AS lowest",
                "max(rating) AS highest",
            ),
        ),
        *(
            F.expr(f"max(t) FILTER (WHERE action = '{action}') AS last_{action}")
            for action in DEFAULT_ACTION_RATINGS
        ),
    )
    implicit_ratings = ", ".join(
        f"IF(last_{action} IS NULL, NULL, {action}_value)"
        for action in DEFAULT_ACTION_RATINGS
    )
    events = [
        (_DECODED_TIME, _DECODED_RATING),
        *((f"last_{action}", f"{action}_value") for action in DEFAULT_ACTION_RATINGS),
    ]
    event_structs = ", ".join(
        f"IF({t} IS NULL OR {v} IS NULL, NULL, struct({t} AS t, {v} AS v))"
        for t, v in events
    )
    rating_expr = f"""CASE conflict_policy WHEN 'highest' THEN greatest(highest, {implicit_ratings})
                                      WHEN 'lowest' THEN least(lowest, {implicit_ratings})
                                      ELSE greatest({event_structs}).v END AS rating"""
    engine_history = _join_engines(history, engines, users, items)
    return engine_history.selectExpr("engineid", "uid", "iid", rating_expr).filter(
        "rating IS NOT NULL"
    )


def engine_seen(
    engines: DataFrame, users: DataFrame, items: DataFrame, actions: DataFrame
) -> DataFrame:
    """Return each engine's seen user-item pairs, based on its ``seen_actions`` or, by default, the actions it trains on."""
    training_actions = ", ".join(
        f"IF({action}_value IS NULL, 'rate', '{action}')"
        for action in DEFAULT_ACTION_RATINGS
    )
    seen_actions_expr = F.expr(
        f"IF(size(seen_actions) > 0, seen_actions, array('rate', {training_actions}))"
    )
    engines = engines.withColumn("counted", seen_actions_expr)
    # Collect only actions used by at least one engine, to bound the size of each pair's set.
    relevant_actions = actions.join(
        engines.selectExpr("explode(counted) AS action"), "action", "left_semi"
    )
    history = relevant_actions.groupBy("appid", "uid", "iid").agg(
        F.expr("collect_set(action) AS done")
    )
    engine_history = _join_engines(history, engines, users, items)
    return engine_history.filter("arrays_overlap(done, counted)").select(
        "engineid", "uid", "iid"
    )


@dataclass(frozen=True)
class TrainingData:
    """Model training inputs: users, items, ratings, and the as-of timestamp ``at``.

    ``seen`` lists the pairs that an unseen-only model must exclude, and defaults to the rated pairs.
    With ``freshness``, learned scores decay with item age before top-N selection.
    """

    users: DataFrame
    items: DataFrame
    ratings: DataFrame
    at: datetime
    seen: DataFrame | None = None
    freshness: Freshness | None = None

    @classmethod
    def from_actions(
        cls, users: DataFrame, items: DataFrame, actions: DataFrame, as_of: datetime
    ) -> "TrainingData":
        """Build training data with the default rating settings, materializing the ratings for reuse."""
        return cls(
            users, items, materialize(build_app_ratings(users, items, actions)), as_of
        )

    def of_apps(self, appids: Sequence[int]) -> "TrainingData":
        """Return a copy with users, items and ratings filtered to the given apps."""
        in_apps = F.col("appid").isin(list(appids))
        return replace(
            self,
            users=self.users.filter(in_apps),
            items=self.items.filter(in_apps),
            ratings=self.ratings.filter(in_apps),
        )

    @property
    def eligible(self) -> DataFrame:
        """The items eligible for recommendation."""
        return filter_eligible_items(self.items, self.at)

    @property
    def seen_pairs(self) -> DataFrame:
        """The ``appid``, ``uid``, ``iid`` of the items each user has already seen."""
        return (self.ratings if self.seen is None else self.seen).select(
            "appid", "uid", "iid"
        )

    def only_eligible(self, df: DataFrame) -> DataFrame:
        """Keep the rows whose item is eligible. Models apply this before top-N selection."""
        return df.join(
            self.eligible.select("appid", "iid"), ["appid", "iid"], "left_semi"
        )

    def with_freshness_factor(self, df: DataFrame) -> DataFrame:
        """Add ``factor``, the freshness multiplier for the scores of each row's item."""
        if self.freshness is None:
            return df.withColumn("factor", F.lit(1.0))
        factors = self.items.select(
            "appid", "iid", self.freshness.stepped(self.at).alias("factor")
        )
        return df.join(factors, ["appid", "iid"])


def filter_eligible_items(items: DataFrame, as_of: datetime) -> DataFrame:
    """Keep the items that are active and available for a model trained at ``as_of``."""
    return items.filter(available_for_training(F.lit(as_of)))


def exclude_seen(scores: DataFrame, seen: DataFrame) -> DataFrame:
    """Drop scores for items the user has already seen."""
    return scores.join(
        seen.select("appid", "uid", "iid"), ["appid", "uid", "iid"], "left_anti"
    )
