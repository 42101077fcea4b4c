"""Resample sources to target weights using entropy balancing (Hainmueller 2012).

Each document is assigned a sampling rate. The rates minimize relative entropy from a baseline of 1, subject to every
source meeting its target word count and no rate exceeding ``max_copies``. The solution is
``min(exp(multiplier * size), max_copies)`` with one dual multiplier per source. The mix changes as few documents as
possible, so long documents are upsampled or dropped before short ones.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators.ranking import top_n
from tastemill.sources.scratch import materialize

# The per-source table is collected to the driver and broadcast, so inputs with more sources are rejected.
MAX_SOURCES = 100_000
MAX_NEWTON_STEPS = 100
TOLERANCE = 1e-7
# Number of candidates to try when rounding up the next document would overshoot its source's target.
RESERVE = 32
# A multiplier large enough to push every rate to its upper bound, or to 0 if negated.
_SATURATION_LIMIT = 1e3

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute the sampling rate and number of copies for each row of ``docs(doc_id, source, text)``.

    Returns ``doc_id, source, size, source_size, target, rate, copies``, with one row per input row.

    Sizes are word counts, split on ASCII whitespace. A budget of ``volume`` times the total word count is allocated
    to sources in proportion to ``weights``: either a mapping (missing sources default to 0) or a callable that receives
    the sources in code point order, nulls last. Each target is capped at ``max_copies`` times the source size, and the
    excess is redistributed to the other sources. ``copies`` is the rate randomly rounded up or down. Each source ends
    up within half a document of its target, and usually within the length of a short one. Results are deterministic
    regardless of partitioning.

    Null is treated as a regular source. Null or blank texts have size 0 and no copies; long texts are not truncated.
    IDs may be null. Duplicate rows are counted individually and rounded identically. Other columns are ignored, and
    empty input returns no rows.
    """
    sized_df = materialize(docs.select("doc_id", *_sampling_columns(seed)))
    plan_df = _solve_mix(sized_df, weights, volume, max_copies).with_copies(sized_df)
    return plan_df.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
):
    """Repeat or drop each row according to `plan_mix`, preserving its columns. Document text is never shuffled."""
    plan = _solve_mix(
        materialize(docs.select(*_sampling_columns(seed))), weights, volume, max_copies
    )
    plan_df = plan.with_copies(
        docs.select(F.struct("*").alias("row"), *_sampling_columns(seed))
    )
    return plan_df.selectExpr("row", "explode(array_repeat(0, copies))").select("row.*")


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], volume: float, max_copies: int
) -> list[float]:
    """Allocate ``volume`` times the total size by weight, capping each source at ``max_copies`` times its size."""
    weights = [Fraction(str(weight)) for weight in weights]
    budget = Fraction(str(volume)) * sum(sizes)
    remaining_weight = sum(weights)
    targets = [0.0] * len(sizes)
    nonzero_indices = [idx for idx, weight in enumerate(weights) if weight]
    for idx in sorted(nonzero_indices, key=lambda idx: sizes[idx] / weights[idx]):
        target = min(budget * weights[idx] / remaining_weight, max_copies * sizes[idx])
        budget, remaining_weight, targets[idx] = (
            budget - target,
            remaining_weight - weights[idx],
            float(target),
        )
    return targets


def _sampling_columns(seed: int) -> list[Column]:
    size = F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("bigint")
    draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    return [
        F.col("source").cast("string").alias("source"),
        size.alias("size"),
        draw.alias("draw"),
    ]


@dataclass
class _MixPlan:
    """Per-source sampling parameters, stored in ``columns`` as arrays aligned with ``sources``."""

    spark: SparkSession
    sources: list[Source]
    columns: dict[str, np.ndarray | pa.Array]
    max_copies: int

    def with_rates(self, df: DataFrame) -> DataFrame:
        """Join each row to its source's parameters and index (``number``), then add its sampling ``rate``."""
        key_columns = {
            "name": pa.array(self.sources, pa.string()),
            "number": np.arange(len(self.sources)),
        }
        lookup_df = F.broadcast(
            self.spark.createDataFrame(pa.table({**key_columns, **self.columns}))
        )
        rate = f"""CASE WHEN size = 0 THEN 0D WHEN multiplier * size >= ln({self.max_copies:d}) THEN {self.max_copies:d}
            ELSE exp(multiplier * size) END"""
        return df.join(lookup_df, F.expr("source <=> name")).withColumn(
            "rate", F.expr(rate)
        )

    def with_priorities(self, df: DataFrame) -> DataFrame:
        """Add a Pareto sampling ``priority`` (Rosen 1997) in [0, 1]. Lower values round up first; 1 never does."""
        rates_df = self.with_rates(df).withColumn("rest", F.expr("rate - floor(rate)"))
        return rates_df.withColumn(
            "priority",
            F.expr("draw * (1 - rest) / (draw * (1 - rest) + rest * (1 - draw))"),
        )

    def with_copies(self, df: DataFrame) -> DataFrame:
        copies = F.expr(
            "int(floor(rate)) + int(rest > 0 AND (priority < cutoff OR array_contains(extra, priority)))"
        )
        return self.with_priorities(df).withColumn("copies", copies)

    def per_source(self, df: DataFrame, *aggregates: str) -> np.ndarray:
        """Return an array of per-source values for each SQL aggregate, using 0 for sources with no rows."""
        result = (
            df.groupBy("number")
            .agg(*(F.expr(f"double({agg_expr})") for agg_expr in aggregates))
            .toArrow()
        )
        totals = np.zeros((len(aggregates), len(self.sources)))
        totals[:, result["number"].to_numpy()] = [
            column.fill_null(0).to_numpy() for column in result.columns[1:]
        ]
        return totals


def _solve_mix(
    sized_df: DataFrame, weights: Weights, volume: float, max_copies: int
) -> _MixPlan:
    histogram_df = materialize(sized_df.groupBy("source", "size").count())
    totals = histogram_df.groupBy("source").agg(
        F.expr("sum(size * count) AS size"), F.expr("sum(count) AS docs")
    )
    totals = (
        totals.orderBy(F.asc_nulls_last("source"))
        .limit(MAX_SOURCES + 1)
        .toArrow()
        .to_pydict()
    )
    sources, sizes = totals["source"], totals["size"]
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them first")
    shares = (
        [weights.get(source, 0) for source in sources]
        if isinstance(weights, Mapping)
        else weights(sources)
    )
    if volume < 0 or max_copies < 1 or any(share < 0 for share in shares):
        raise ValueError("need volume >= 0, max_copies >= 1 and no negative weight")
    columns = {
        "source_size": np.array(sizes, np.int64),
        "target": np.array(capped_targets(sizes, shares, volume, max_copies), float),
        "bands": np.ceil(np.sqrt(totals["docs"])),
    }
    plan = _MixPlan(sized_df.sparkSession, sources, columns, max_copies)
    _fit_multipliers(plan, histogram_df)
    _find_cutoffs(plan, sized_df)
    return plan


def _fit_multipliers(plan: _MixPlan, histogram_df: DataFrame) -> None:
    """Fit each source's ``multiplier`` using Newton's method on the dual problem.

    Also sets ``owed``, the word deficit left after rounding all rates down.

    The gradient is the expected word count minus the target, and the Hessian is diagonal. Each iteration computes both
    in one aggregation over the document counts by source and size. Falls back to bisection when a Newton step leaves
    the interval that brackets the solution.
    """
    target = plan.columns["target"]
    size = plan.columns["source_size"]
    is_free = (target > 0) & (target < plan.max_copies * size)
    multiplier = np.where(
        is_free, 0, np.where(target > 0, _SATURATION_LIMIT, -_SATURATION_LIMIT)
    )
    low = np.minimum(np.log(np.where(is_free, target / np.maximum(size, 1), 1)), 0) - 1
    high = np.full(len(target), math.log(plan.max_copies))
    for _ in range(MAX_NEWTON_STEPS):
        plan.columns["multiplier"] = multiplier
        expected, hessian, floored_words = plan.per_source(
            plan.with_rates(histogram_df),
            "sum(rate * size * count)",
            f"sum(rate * size * size * count) FILTER (WHERE multiplier * size <= ln({plan.max_copies:d}))",
            "sum(floor(rate) * size * count)",
        )
        unconverged = is_free & (np.abs(expected - target) > TOLERANCE * target)
        if not unconverged.any():
            plan.columns["owed"] = target - floored_words
            return
        low = np.where(expected < target, multiplier, low)
        high = np.where(expected > target, multiplier, high)
        newton = multiplier - (expected - target) / np.maximum(hessian, 1e-100)
        # Round to single precision to mask floating-point noise from nondeterministic summation order.
        next_multiplier = np.where(
            (newton > low) & (newton < high), newton, (low + high) / 2
        ).astype(np.float32)
        is_free &= next_multiplier != multiplier
        multiplier = np.where(unconverged, next_multiplier, multiplier)
    raise ArithmeticError("the mix did not converge")


def _find_cutoffs(plan: _MixPlan, sized_df: DataFrame) -> None:
    """Select the rows to round up to cover each source's word deficit: priorities below ``cutoff`` or in ``extra``.

    A source's n documents are first aggregated into about sqrt(n) priority bands, and only the bands where the
    cumulative word count reaches the deficit are sorted. This limits each task to about sqrt(n) of the source's
    documents. At most `RESERVE` priorities per source are collected to the driver.
    """
    banded_df = (
        plan.with_priorities(sized_df)
        .filter("rest > 0")
        .withColumn("band", F.expr("floor(priority * bands)"))
    )
    band_totals_df = banded_df.groupBy("number", "owed", "band").agg(
        F.sum("size").alias("words")
    )
    cutoff_bands_df = _steps_from_cutoff(band_totals_df, "band", 1).selectExpr(
        "number", "band AS last", "owed"
    )
    boundary_df = banded_df.drop("owed").join(F.broadcast(cutoff_bands_df), "number")
    boundary_df = boundary_df.filter(
        f"band BETWEEN last AND last + 1 + {RESERVE} DIV bigint(bands)"
    )
    priority_totals_df = boundary_df.groupBy("number", "owed", "priority").agg(
        F.sum("size").alias("words")
    )
    by_source = _steps_from_cutoff(priority_totals_df, "priority", RESERVE).groupBy(
        "number"
    )
    by_source = by_source.agg(
        F.max("owed"), F.expr("sort_array(collect_list(array(priority, words)))")
    ).toArrow()
    cutoffs = np.ones(len(plan.sources))
    extras = [[] for _ in plan.sources]
    for row in zip(*by_source.columns):
        idx, deficit, candidates = (value.as_py() for value in row)
        cutoffs[idx], extras[idx] = candidates[0][0], _fill(deficit, candidates)
    plan.columns |= {
        "cutoff": cutoffs,
        "extra": pa.array(extras, pa.list_(pa.float64())),
    }


def _steps_from_cutoff(steps: DataFrame, sort_col: str, limit: int) -> DataFrame:
    """Return up to ``limit`` rows per source, starting where the running total of ``words`` reaches ``owed``.

    Each row's ``owed`` is reduced by the word count of the preceding rows.
    """
    df = steps.withColumn(
        "owed",
        F.expr(
            f"owed - (sum(words) OVER (PARTITION BY number ORDER BY {sort_col}) - words)"
        ),
    )
    return top_n(df.filter("words >= owed"), ["number"], [sort_col], limit)


def _fill(deficit: float, candidates: Sequence[Sequence[float]]) -> list[float]:
    """Greedily select the (priority, word count) candidates that fit within ``deficit`` and return their priorities.

    If overshooting with the first candidate alone is closer to the target, return only its priority.
    """
    remaining, selected = deficit, []
    for priority, word_count in candidates:
        if word_count <= remaining:
            remaining -= word_count
            selected.append(priority)
    first_priority, word_count = candidates[0]
    return [first_priority] if abs(word_count - deficit) < remaining else selected
