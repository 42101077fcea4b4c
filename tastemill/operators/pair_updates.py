"""Incremental updates to stored co-rating sums, at a cost that scales with the number of changed ratings."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.measures import MOMENTS
from tastemill.operators.pairs import (
    PAIR_KEY,
    VIA_KEY,
    Axis,
    find_hot_vias,
    join_on_via,
    sum_terms,
)
from tastemill.operators.ratings import latest_ratings, filter_actions
from tastemill.sources.scratch import materialize


class KnownIds(NamedTuple):
    """A snapshot of the user and item ids that exist at a point in time."""

    users: DataFrame
    items: DataFrame


def get_affected_ratings(
    logged: DataFrame, incoming: DataFrame, old_ids: KnownIds, new_ids: KnownIds
) -> tuple[DataFrame, ...]:
    """Return the old and new ratings of affected users only, and the ``incoming`` ratings not yet logged.

    ``logged`` and ``incoming`` hold ratings with a timestamp ``t``. They include ratings for unknown users and
    items, which may become known later.
    """
    user_key = ["appid", "uid"]
    changed_users, changed_items = (
        old.subtract(new).union(new.subtract(old)) for old, new in zip(old_ids, new_ids)
    )
    affected_users = (
        incoming.select(user_key)
        .union(changed_users)
        .union(filter_actions(logged, changed_items).select(user_key))
        .distinct()
    )
    old = materialize(
        latest_ratings(logged.join(materialize(affected_users), user_key, "left_semi"))
    )
    new = latest_ratings(old.union(incoming))
    valid_ratings = filter_actions(old, old_ids.items, old_ids.users), filter_actions(
        new, new_ids.items, new_ids.users
    )
    return *valid_ratings, new.subtract(old)


def pair_sum_changes(old: DataFrame, new: DataFrame, axis: Axis) -> DataFrame:
    """Compute the deltas of each pair's sums between the ``old`` and ``new`` ratings.

    Only inserted, updated or deleted ratings are joined to the other ratings with the same ``via`` key.
    """
    join_key = ["appid", "uid", "iid"]
    merged = old.selectExpr(*join_key, "rating AS old").join(
        new.selectExpr(*join_key, "rating AS new"), join_key, "full"
    )
    entries = materialize(
        axis.entries(merged).withColumn("changed", F.expr("old IS DISTINCT FROM new"))
    )
    changed = entries.filter("changed")
    affected = entries.join(changed.select(VIA_KEY), VIA_KEY, "left_semi")
    joined = join_on_via(
        changed.selectExpr(*VIA_KEY, "entity AS a", "struct(old, new) AS of_a"),
        affected.selectExpr(
            *VIA_KEY, "entity AS b", "struct(old, new) AS of_b", "changed"
        ),
        find_hot_vias(affected),
    )
    # Deduplicate pairs where both ratings changed, as the join produces them in both directions.
    canonical_pairs = joined.filter("a < b OR NOT changed").selectExpr(
        "appid",
        "least(a, b) AS a",
        "greatest(a, b) AS b",
        "IF(a < b, of_a, of_b) AS p",
        "IF(a < b, of_b, of_a) AS q",
    )
    signed_expr = "inline(array(struct(-1 AS sign, p.old AS x, q.old AS y), struct(1 AS sign, p.new AS x, q.new AS y)))"
    signed_rows = canonical_pairs.selectExpr(*PAIR_KEY, signed_expr).filter(
        "x IS NOT NULL AND y IS NOT NULL"
    )
    terms = {name: f"sign * {term}" for name, term in MOMENTS.items()}
    return sum_terms(signed_rows, PAIR_KEY, terms).filter(
        " OR ".join(f"{name} != 0" for name in terms)
    )


def apply_pair_changes(stored_sums: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return the updated sums of changed pairs, setting ``is_new`` for those that previously had no common rater."""
    previous = stored_sums.select(*PAIR_KEY, F.struct(*MOMENTS).alias("before"))
    updated_sums = (
        f"{name} + coalesce(before.{name}, 0) AS {name}" for name in MOMENTS
    )
    return deltas.join(previous, PAIR_KEY, "left").selectExpr(
        *PAIR_KEY, *updated_sums, "coalesce(before.n, 0) = 0 AS is_new"
    )
