"""Reports over saved evaluation scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.numeric import round_score
from tastemill.operators.ranking import latest_per_key, with_position
from tastemill.operators.skew import explode_range, join_summary

RESULT_KEY = ["evalid", "metricid", "algoid", "iteration", "splitset"]
_CELL_KEY = ["evalid", "algoid", "metricid"]


def current_results(saves: DataFrame) -> DataFrame:
    """Return the latest saved score per result key, so a rerun replaces a result instead of duplicating it."""
    return latest_per_key(saves, RESULT_KEY, ["save_id"])


def build_iteration_grid(results: DataFrame) -> DataFrame:
    """Return the test ``score`` per evaluation, algorithm, metric and planned iteration, or null if missing.

    Scores from tuning runs are excluded. An evaluation with no planned iterations gets one with a null score.
    """
    scores = results.filter("tuneid IS NULL AND splitset = 'test'")
    iteration_counts = scores.groupBy("evalid").agg(
        F.max("iterations").alias("iterations")
    )
    algorithms = join_summary(
        scores.select("evalid", "algoid").distinct(), iteration_counts, ["evalid"]
    )
    cells = join_summary(
        algorithms, scores.select("evalid", "metricid").distinct(), ["evalid"]
    )
    grid = explode_range(
        cells.withColumn("slots", F.expr("greatest(iterations, 1)")),
        "slots",
        "iteration",
    )
    scored_grid = grid.join(
        scores.select(*_CELL_KEY, "iteration", "score"),
        [*_CELL_KEY, "iteration"],
        "left",
    )
    score_expr = "IF(iterations > 0, score, NULL) AS score"
    return scored_grid.selectExpr(
        *_CELL_KEY, "iterations", "int(iteration) AS iteration", score_expr
    )


def compute_evaluation_means(grid: DataFrame) -> DataFrame:
    """Count the ``saved`` scores per algorithm and metric, and compute their mean if none is missing."""
    return grid.groupBy(*_CELL_KEY, "iterations").agg(
        F.expr("count(score) AS saved"),
        F.expr("IF(count(score) = count(*), avg(score), NULL) AS mean_score"),
    )


def rank_trials(results: DataFrame) -> DataFrame:
    """Rank tuning trials by mean validation score. A mean is null unless all of the run's evaluations have a score."""
    trial_key = ["tuneid", "tune_loop", "paramset"]
    scores = results.filter("tuneid IS NOT NULL").fillna(
        {"tune_loop": 0, "paramset": 0}
    )
    evaluation_counts = scores.groupBy("tuneid").agg(
        F.count_distinct("evalid").alias("evaluations")
    )
    totals, means = [], []
    for split in ("validation", "test"):
        totals += [
            F.expr(f"{agg}(score) FILTER (WHERE splitset = '{split}') AS {split}_{agg}")
            for agg in ("sum", "count")
        ]
        mean_expr = f"sum({split}_sum) / sum({split}_count)"
        means.append(
            F.expr(
                f"IF(count({split}_sum) = evaluations, {mean_expr}, NULL) AS {split}_score"
            )
        )
    per_evaluation = join_summary(
        scores.groupBy(*trial_key, "evalid").agg(*totals), evaluation_counts, ["tuneid"]
    )
    trials = per_evaluation.groupBy(*trial_key, "evaluations").agg(*means)
    order = [
        round_score(F.col("validation_score")).desc_nulls_last(),
        "tune_loop",
        "paramset",
    ]
    ranked = with_position(trials, "tuneid", order)
    return ranked.selectExpr(
        *trial_key, "validation_score", "test_score", "int(position) AS rank"
    )
