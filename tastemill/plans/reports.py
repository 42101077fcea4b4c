"""Reporting jobs over the score log written by evaluations and tuning runs."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import reports
from tastemill.sources.appdata import AppData
from tastemill.sources.warehouse import KeyedTable, Warehouse


def save_eval_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the score log into ``eval_results``, keeping the latest record per key so replays are idempotent."""
    results = KeyedTable(
        Warehouse(spark, out_dir).table("eval_results"), reports.current_results
    )
    results.merge(AppData(spark, data_dir).saves)
    return results.read().select(*reports.RESULT_KEY, "score", "save_id")


def eval_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the mean score per evaluation, algorithm and metric; write ``eval_grid`` to show missing iterations."""
    grid = reports.build_iteration_grid(
        reports.current_results(AppData(spark, data_dir).saves)
    )
    return reports.compute_evaluation_means(
        Warehouse(spark, out_dir).table("eval_grid").replace(grid)
    )


def tune_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the parameter sets of each tuning run by validation score; test scores never affect the ranking."""
    return reports.rank_trials(reports.current_results(AppData(spark, data_dir).saves))
