"""DuckDB SQL for the expected output of the evaluation and tuning reports."""

_LATEST_SAVES = """
    FROM eval_saves
    QUALIFY save_id = max(save_id) OVER (PARTITION BY evalid, metricid, algoid, iteration, splitset)"""

CURRENT_RESULTS = f"SELECT evalid, metricid, algoid, iteration, splitset, score, save_id {_LATEST_SAVES}"

EVALUATION_MEANS = f"""
    WITH used AS (FROM ({_LATEST_SAVES}) WHERE tuneid IS NULL AND splitset = 'test'), cells AS (
        FROM (SELECT evalid, max(iterations) AS iterations FROM used GROUP BY ALL)
            JOIN (SELECT DISTINCT evalid, algoid FROM used) USING (evalid)
            JOIN (SELECT DISTINCT evalid, metricid FROM used) USING (evalid)
    )
    SELECT c.evalid, c.algoid, c.metricid, c.iterations, count(score) AS saved,
        IF(saved = c.iterations, avg(score), NULL) AS mean_score
    FROM cells c LEFT JOIN used u ON c.evalid = u.evalid AND c.algoid = u.algoid AND c.metricid = u.metricid
        AND iteration BETWEEN 1 AND c.iterations
    GROUP BY c.evalid, c.algoid, c.metricid, c.iterations"""


def _mean_if_complete(splitset: str) -> str:
    split_filter = f"FILTER (splitset = '{splitset}')"
    return f"IF(count(DISTINCT evalid) {split_filter} = evaluations, avg(score) {split_filter}, NULL) AS {splitset}_score"


RANKED_TRIALS = f"""
    SELECT *, (row_number() OVER (
        PARTITION BY tuneid ORDER BY round(validation_score, 9) DESC NULLS LAST, tune_loop, paramset))::INT AS rank
    FROM (
        SELECT tuneid, tune_loop, paramset, {_mean_if_complete("validation")}, {_mean_if_complete("test")}
        FROM (
            SELECT * REPLACE (coalesce(tune_loop, 0) AS tune_loop, coalesce(paramset, 0) AS paramset),
                count(DISTINCT evalid) OVER (PARTITION BY tuneid) AS evaluations
            FROM ({_LATEST_SAVES}) WHERE tuneid IS NOT NULL)
        GROUP BY tuneid, tune_loop, paramset, evaluations)"""
