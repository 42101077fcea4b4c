"""Registry of the scores each engine serves: its latest trained model, falling back to externally supplied scores."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.pair_scoring import PairModel
from tastemill.session import run_concurrently
from tastemill.sources.appdata import SCHEMAS
from tastemill.sources.folders import make_unique_path, remove_own_folder
from tastemill.sources.warehouse import Warehouse

_PAIR_RUN_PREFIX = "pairs-"


class ModelRegistry:
    """Stores trained models under ``models/`` and tracks each engine's live model in the small ``trainings`` table."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._folder = f"{warehouse.folder}/models"
        self.trainings = warehouse.table("trainings")
        self.retired = warehouse.table("retired_models")
        self._parameters = warehouse.table("engine_parameters")

    def _live_runs(self) -> dict[str, list[int]]:
        """Map each live training run to the engines it serves. Only one row per engine is collected."""
        engines_by_run: dict[str, list[int]] = {}
        for training in (
            self.trainings.read().collect() if self.trainings.exists() else []
        ):
            engines_by_run.setdefault(training.run, []).append(training.engineid)
        return engines_by_run

    def read(
        self, external_scores: DataFrame, requests: DataFrame | None = None
    ) -> DataFrame:
        """Return all live scores, with ``retrained`` set to false for rows from ``external_scores``.

        A `PairModel` has no precomputed scores. It scores only the pairs in ``requests``, with empty ``itypes``.
        """
        engines_by_run = self._live_runs()
        trained_engineids = [
            engineid for engineids in engines_by_run.values() for engineid in engineids
        ]
        live_scores = external_scores.filter(
            ~F.col("engineid").isin(trained_engineids)
        ).withColumn("retrained", F.lit(False))
        for run, engineids in engines_by_run.items():
            folder, engine_filter = f"{self._folder}/{run}", F.col("engineid").isin(
                engineids
            )
            if not run.startswith(_PAIR_RUN_PREFIX):
                scores = self._spark.read.schema(SCHEMAS["stored_scores"]).parquet(
                    folder
                )
            elif requests is None:
                continue
            else:
                model = PairModel(
                    *(
                        self._spark.read.parquet(f"{folder}/{field}")
                        for field in PairModel._fields
                    )
                )
                scores = model.score(requests.filter(engine_filter)).withColumnRenamed(
                    "uid", "subject"
                )
                scores = scores.withColumn("itypes", F.array().cast("array<string>"))
            live_scores = live_scores.unionByName(
                scores.filter(engine_filter).withColumn("retrained", F.lit(True))
            )
        return live_scores

    def publish(
        self, scores: DataFrame, engineids: Sequence[int], trained_at: datetime
    ) -> None:
        """Replace each given engine's entire model with ``scores``, even if it has no rows for that engine.

        The scores are written alongside the live models, then a single write to ``trainings`` switches all the
        engines. A run that no longer serves any engine is deleted if this process wrote it. Otherwise it is
        recorded in ``retired_models`` for cleanup by the storage retention policy.
        """
        if engineids:
            folder = make_unique_path(self._folder, "run-")
            scores.select(
                "engineid", "subject", "iid", "score", "itypes"
            ).write.partitionBy("engineid").parquet(folder)
            self._switch(folder, engineids, trained_at)

    def publish_pair_model(
        self, model: PairModel, engineids: Sequence[int], trained_at: datetime
    ) -> None:
        """Publish a model that scores on demand, with the same semantics as `publish`."""
        if engineids:
            folder = make_unique_path(self._folder, _PAIR_RUN_PREFIX)
            write_tasks = (
                partial(df.write.parquet, f"{folder}/{field}")
                for field, df in model._asdict().items()
            )
            run_concurrently(self._spark, write_tasks)
            self._switch(folder, engineids, trained_at)

    def parameters(self) -> dict[tuple[int, str], str]:
        """Return the selected parameters for each engine and algorithm, as a JSON object string."""
        rows = self._parameters.read().collect() if self._parameters.exists() else []
        return {(row.engineid, row.algorithm): row.parameters for row in rows}

    def choose_parameters(self, parameters_df: DataFrame) -> None:
        """Upsert ``parameters`` by ``engineid`` and ``algorithm`` for later retraining."""
        if self._parameters.exists():
            parameters_df = parameters_df.unionByName(
                self._parameters.read().join(
                    parameters_df, ["engineid", "algorithm"], "left_anti"
                )
            )
        self._parameters.replace(parameters_df)

    def _switch(
        self, folder: str, engineids: Sequence[int], trained_at: datetime
    ) -> None:
        previous_runs = self._live_runs()
        run_columns = {
            "run": F.lit(folder.rpartition("/")[2]),
            "trained_at": F.lit(trained_at),
        }
        trainings_df = self._rows("engineid", engineids, "bigint").withColumns(
            run_columns
        )
        if previous_runs:
            trainings_df = trainings_df.unionByName(
                self.trainings.read().filter(~F.col("engineid").isin(list(engineids)))
            )
        self.trainings.replace(trainings_df)
        self._drop(
            [
                run
                for run, run_engineids in previous_runs.items()
                if set(run_engineids) <= set(engineids)
            ],
            trained_at,
        )

    def _drop(self, runs: Sequence[str], retired_at: datetime) -> None:
        undeleted_runs = [
            run
            for run in runs
            if not remove_own_folder(self._spark, f"{self._folder}/{run}")
        ]
        if undeleted_runs:
            self.retired.append(
                self._rows("run", undeleted_runs, "string").withColumn(
                    "retired_at", F.lit(retired_at)
                )
            )

    def _rows(self, column: str, values: Sequence, data_type: str) -> DataFrame:
        values_array = F.lit(list(values)).cast(f"array<{data_type}>")
        return self._spark.range(1, numPartitions=1).select(
            F.explode(values_array).alias(column)
        )
