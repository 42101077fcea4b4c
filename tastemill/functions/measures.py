"""Similarity measures as expressions over the co-rating sums of a pair.

For two items (or users) a and b, sums cover only their common raters, where x and y are one rater's
ratings of a and b. ``raters_a`` and ``raters_b`` count all raters of each, and ``population`` counts all
raters in the app.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastemill.defaults import RATING_LEVELS
from tastemill.functions import array_measures
from tastemill.functions.array_measures import Formula

# Sufficient statistics for most measures, each mapped to the SQL expression to sum.
MOMENTS = {
    "n": "1",
    "sum_x": "x",
    "sum_y": "y",
    "sum_xy": "x * y",
    "sum_xx": "x * x",
    "sum_yy": "y * y",
}


@dataclass(frozen=True)
class Measure:
    """A symmetric similarity ``score``, null where undefined, and its required inputs.

    ``terms`` are the required sums, including ``n``. Each entry in ``steps`` adds derived columns.
    ``on_arrays`` is an optional NumPy equivalent that lets tasks prune low-scoring pairs as they are generated.
    """

    score: Callable[[], Column]
    terms: Mapping[str, str] = field(default_factory=lambda: MOMENTS)
    steps: Sequence[Mapping[str, str]] = ()
    needs_raters: bool = False
    needs_population: bool = False
    on_arrays: Formula | None = None

    @property
    def needs_ratings(self) -> bool:
        """Whether the measure uses rating values rather than only rater counts."""
        return set(self.terms) != {"n"}

    def or_zero(self) -> "Measure":
        """Treat an undefined similarity as 0."""
        return replace(
            self, score=lambda: F.coalesce(self.score(), F.lit(0.0)), on_arrays=None
        )

    def regularized(self, prior_count: float, prior: float = 0.0) -> "Measure":
        """Shrink the score toward ``prior`` using ``prior_count`` pseudo-observations."""

        def score() -> Column:
            return (self.score() * F.col("n") + prior * prior_count) / (
                F.col("n") + prior_count
            )

        return replace(self, score=score, on_arrays=None)

    def weighted(self) -> "Measure":
        """Weight the score toward 1 or -1 by the fraction of the population that rated both."""

        def score() -> Column:
            raw_score = self.score()
            scale = F.expr("1 - n / (population + 1)")
            return F.when(raw_score >= 0, 1 - scale * (1 - raw_score)).otherwise(
                -1 + scale * (1 + raw_score)
            )

        return replace(self, score=score, needs_population=True, on_arrays=None)


def _rating_measure(score: str, on_arrays: Formula) -> Measure:
    return Measure(partial(F.expr, score), on_arrays=on_arrays)


def _binary_measure(score: str, on_arrays: Formula) -> Measure:
    return Measure(
        partial(F.expr, score), terms={"n": "1"}, needs_raters=True, on_arrays=on_arrays
    )


def _log_likelihood() -> Measure:
    """Build Dunning's (1993) G-squared statistic over the pair's rated/unrated contingency table, mapped to 0..1."""
    cells_with_margins = (
        ("n", "raters_a", "raters_b"),
        ("raters_a - n", "raters_a", "population - raters_b"),
        ("raters_b - n", "population - raters_a", "raters_b"),
        (
            "population - raters_a - raters_b + n",
            "population - raters_a",
            "population - raters_b",
        ),
    )
    half_statistic = " + ".join(
        f"IF({cell} > 0, ({cell}) * ln(try_divide(double({cell}) * population, double({row}) * ({column}))), 0)"
        for cell, row, column in cells_with_margins
    )
    score = f"1 - 1 / (1 + greatest(2 * ({half_statistic}), 0))"
    return replace(
        _binary_measure(score, array_measures.log_likelihood), needs_population=True
    )


def _rank_correlation() -> Measure:
    """Build Spearman's rank correlation over the co-rated set, using average ranks for ties.

    Ratings have few distinct values, so ranks are derived from the count of each (x, y) combination. This
    avoids collecting or sorting each pair's ratings.
    """

    def sum_levels(template: str) -> str:
        return "({})".format(
            " + ".join(template.replace("#", str(level)) for level in RATING_LEVELS)
        )

    counts = {
        f"c{x}{y}": f"IF(x = {x} AND y = {y}, 1D, 0D)"
        for x, y in product(RATING_LEVELS, repeat=2)
    }
    ties = {f"ties_x{x}": sum_levels(f"c{x}#") for x in RATING_LEVELS}
    ties |= {f"ties_y{y}": sum_levels(f"c#{y}") for y in RATING_LEVELS}
    # The count below a value minus the count above it equals twice its mean-centred average rank.
    ranks = {
        f"rank_{side}{value}": sum_levels(f"sign({value} - #) * ties_{side}#")
        for side, value in product("xy", RATING_LEVELS)
    }
    moments = {
        "covariance": " + ".join(
            f"rank_x{x} * " + sum_levels(f"c{x}# * rank_y#") for x in RATING_LEVELS
        ),
        "spreads": " * ".join(
            sum_levels(f"ties_{side}# * rank_{side}# * rank_{side}#") for side in "xy"
        ),
    }
    score = partial(F.expr, "try_divide(covariance, sqrt(spreads)) + 0D")
    return Measure(score, terms={"n": "1", **counts}, steps=(ties, ranks, moments))


PEARSON = _rating_measure(
    "try_divide(double(n) * sum_xy - double(sum_x) * sum_y, "
    "sqrt((double(n) * sum_xx - double(sum_x) * sum_x) * (double(n) * sum_yy - double(sum_y) * sum_y)))",
    array_measures.pearson,
)
COSINE = _rating_measure(
    "try_divide(sum_xy, sqrt(double(sum_xx) * sum_yy))", array_measures.cosine
)
EUCLIDEAN = _rating_measure(
    "1 / (1 + sqrt(greatest(sum_xx - 2 * sum_xy + sum_yy, 0) / n))",
    array_measures.euclidean,
)
SPEARMAN = _rank_correlation()
COOCCURRENCE = _binary_measure("double(n)", array_measures.cooccurrence)
JACCARD = _binary_measure("n / (raters_a + raters_b - n)", array_measures.jaccard)
CITY_BLOCK = _binary_measure(
    "1 / (1 + raters_a + raters_b - 2 * n)", array_measures.city_block
)
LOG_LIKELIHOOD = _log_likelihood()

MEASURES = {
    "pearson": PEARSON,
    "pearson_weighted": PEARSON.weighted(),
    "cosine": COSINE,
    "cosine_weighted": COSINE.weighted(),
    "euclidean": EUCLIDEAN,
    "euclidean_weighted": EUCLIDEAN.weighted(),
    "spearman": SPEARMAN,
    "cooccurrence": COOCCURRENCE,
    "jaccard": JACCARD,
    "city_block": CITY_BLOCK,
    "log_likelihood": LOG_LIKELIHOOD,
}
