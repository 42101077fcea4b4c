"""Models that score user-item pairs on demand, for ranking lists that aren't known at training time.

Precomputing all scores would take users * items rows. A model instead stores user edges (``links``) and item
edges (``offers``), joins them on ``via``, and scores a pair as ``sum(links.value * offers.value) / sum(weight)``.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.numeric import round_score
from tastemill.operators import neighbourhoods, pairs
from tastemill.operators.skew import join_summary

_USER_KEY = ["engineid", "uid"]
_ITEM_KEY = ["engineid", "iid"]
_PAIR_KEY = ["engineid", "uid", "iid"]


class PairModel(NamedTuple):
    """A scoring model stored as ``links(engineid, uid, via, value)`` and ``offers(engineid, via, iid, value, weight)``."""

    links: DataFrame
    offers: DataFrame

    def score(self, requests: DataFrame) -> DataFrame:
        """Return ``engineid``, ``uid``, ``iid`` and ``score`` for each distinct requested pair sharing a ``via`` key.

        Each pair is joined first on the user side or the item side, whichever has fewer keys.
        """
        links = self.links.withColumnRenamed("value", "linked")
        requested = requests.selectExpr(
            "engineid", "uid", "explode(iids) AS iid"
        ).distinct()
        for id_column, edges in (("uid", links), ("iid", self.offers)):
            via_counts = edges.groupBy("engineid", id_column).agg(
                F.count("*").alias(f"{id_column}_vias")
            )
            requested = join_summary(requested, via_counts, ["engineid", id_column])
        by_user = (
            requested.filter("uid_vias <= iid_vias")
            .join(links, _USER_KEY)
            .join(self.offers, [*_ITEM_KEY, "via"])
        )
        by_item = (
            requested.filter("uid_vias > iid_vias")
            .join(self.offers, _ITEM_KEY)
            .join(links, [*_USER_KEY, "via"])
        )
        score = round_score(F.expr("sum(linked * value) / sum(weight)")).alias("score")
        return by_user.unionByName(by_item).groupBy(_PAIR_KEY).agg(score)


def by_popularity(ratings: DataFrame) -> PairModel:
    """Build a model that scores each item as the sum of its ratings, for any user with at least one rating."""
    item_totals = ratings.groupBy("engineid", "iid").agg(
        F.expr("double(sum(rating)) AS value")
    )
    return PairModel(
        ratings.selectExpr("engineid", "uid", "'' AS via", "1D AS value").distinct(),
        item_totals.selectExpr("engineid", "'' AS via", "iid", "value", "1D AS weight"),
    )


def by_weighted_sum(ratings: DataFrame) -> PairModel:
    """Build a model that scores each item as ``sum(s * rating) / sum(|s|)`` over the user's other rated items.

    ``s`` is the shrunk correlation between the rated item and the item being scored.
    """
    similarities = neighbourhoods.compute_weighted_sum_similarities(
        ratings.withColumnRenamed("engineid", "appid")
    )
    directed_pairs = pairs.symmetrize(
        similarities.select(*pairs.PAIR_KEY, "score").filter("score != 0")
    )
    return PairModel(
        ratings.selectExpr("engineid", "uid", "iid AS via", "double(rating) AS value"),
        directed_pairs.selectExpr(
            "appid AS engineid",
            "a AS via",
            "b AS iid",
            "score AS value",
            "abs(score) AS weight",
        ),
    )


PAIR_MODELS = {"popular": by_popularity, "weighted_sum": by_weighted_sum}
