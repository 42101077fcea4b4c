"""Steps shared by all training jobs: preparing ratings and publishing the model."""

from collections.abc import Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, field
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.defaults import AS_OF, TOP_N
from tastemill.functions.catalog import Freshness
from tastemill.operators import models
from tastemill.operators.ratings import (
    DEFAULT_ACTION_RATINGS,
    TrainingData,
    build_app_ratings,
    get_seen_pairs,
    filter_eligible_items,
)
from tastemill.sources.appdata import AppData
from tastemill.sources.livemodels import ModelRegistry
from tastemill.sources.warehouse import Warehouse


@dataclass
class TrainingRun:
    """A training job's input and output, and the settings that all training jobs accept as ``**common``.

    at: the as-of timestamp of the model.
    n: the maximum number of items per list.
    itypes: restrict training and recommendations to items with one of these types.
    values: the implicit rating for each action other than ``rate``.
    conflict_policy: how to resolve multiple ratings of an item by the same user.
    seen_actions: the actions that make an unseen-only model exclude an item; defaults to any rating.
    freshness, freshness_unit: the strength of the recency boost (0 to 10), and the unit of item age in seconds.
    engineids: the engines to deploy the model to; each serves its own app's lists.
    """

    spark: SparkSession
    data_dir: str
    out_dir: str | None = None
    _: KW_ONLY
    at: datetime = AS_OF
    n: int = TOP_N
    itypes: Sequence[str] = ()
    values: Mapping[str, int | None] = field(
        default_factory=lambda: DEFAULT_ACTION_RATINGS
    )
    conflict_policy: str = "latest"
    seen_actions: Sequence[str] = ()
    freshness: int = 0
    freshness_unit: int = 3600
    engineids: Sequence[int] = ()

    def __post_init__(self) -> None:
        self.tables = AppData(self.spark, self.data_dir)
        self.out = Warehouse(self.spark, self.out_dir)

    @cached_property
    def items(self) -> DataFrame:
        """The items to train on, filtered by ``itypes`` if set."""
        items = self.tables.items
        return (
            items.filter(F.arrays_overlap("itypes", F.lit(list(self.itypes))))
            if self.itypes
            else items
        )

    @property
    def eligible(self) -> DataFrame:
        """The items eligible for recommendation."""
        return filter_eligible_items(self.items, self.at)

    @property
    def ratings(self) -> DataFrame:
        """The unmaterialized ratings for this run's settings."""
        return build_app_ratings(
            self.tables.users,
            self.items,
            self.tables.actions,
            self.values,
            self.conflict_policy,
        )

    def with_ratings(self, ratings: DataFrame) -> TrainingData:
        """Build training data from the given ratings and this run's settings."""
        seen_pairs = (
            get_seen_pairs(self.tables.actions, self.seen_actions)
            if self.seen_actions
            else None
        )
        freshness = (
            Freshness(self.freshness, self.freshness_unit) if self.freshness else None
        )
        return TrainingData(
            self.tables.users, self.items, ratings, self.at, seen_pairs, freshness
        )

    @cached_property
    def data(self) -> TrainingData:
        """The training data. The first access writes its ratings to the ``ratings`` table."""
        return self.with_ratings(self.out.table("ratings").replace(self.ratings))

    def publish(
        self, name: str, ranked_lists: DataFrame, *extra_cols: str
    ) -> DataFrame:
        """Overwrite ``<name>_model`` with one list per user or item, adding item types to each entry.

        Returns the published entries with their rank, score and any ``extra_cols``.
        """
        subject_col, item_col = models.list_columns(ranked_lists)
        packed = models.pack_lists(
            models.with_item_types(ranked_lists, self.items, item_col),
            [subject_col, "appid"],
        )
        published = models.unpack_lists(self.out.table(f"{name}_model").replace(packed))
        if self.engineids:
            self._go_live(
                published.selectExpr(
                    "appid",
                    f"{subject_col} AS subject",
                    f"{item_col} AS iid",
                    "score",
                    "itypes",
                ),
                item_col,
            )
        return published.select(
            "appid", subject_col, "rank", item_col, "score", *extra_cols
        )

    def _go_live(self, scores: DataFrame, item_col: str) -> None:
        is_compatible = (F.col("kind") == "itemsim") == (item_col == "simiid")
        engines = self.tables.engines.filter(
            is_compatible & F.col("engineid").isin(list(self.engineids))
        )
        if invalid_ids := set(self.engineids) - set(collect_engine_ids(engines)):
            raise ValueError(
                f"these engines are unknown or can't serve such lists: {sorted(invalid_ids)}"
            )
        ModelRegistry(self.out).publish(
            scores.join(engines.select("engineid", "appid"), "appid"),
            self.engineids,
            self.at,
        )


def collect_engine_ids(engines: DataFrame) -> list[int]:
    """Collect engine IDs to the driver. This is safe because the configuration table doesn't grow with the data."""
    return [engine.engineid for engine in engines.select("engineid").collect()]
