"""Column expressions for catalog items: type filters, availability and time decay of scores.

The expressions read the columns ``starttime``, ``endtime`` and ``inactive``. A null ``inactive`` means
active, and a null start or end time is unbounded unless stated otherwise.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_FRESHNESS = 10

# Prefix for custom attributes stored as separate columns or document fields.
ATTRIBUTE_PREFIX = "ca_"


def is_null_or_empty(values: Column) -> Column:
    """Return whether an array is null or empty."""
    return F.coalesce(F.array_size(values), F.lit(0)) == 0


def matches_type_filter(itypes: Column, requested_types: Column) -> Column:
    """Return whether an item has any of the requested types. A null or empty filter matches all items."""
    return is_null_or_empty(requested_types) | F.arrays_overlap(itypes, requested_types)


def null_if_empty(attributes: Column) -> Column:
    """Return the attribute map, or null if it is empty."""
    return F.when(F.size(attributes) > 0, attributes)


def is_active() -> Column:
    """Return whether the item is active, meaning ``inactive`` is false or null."""
    return F.expr("inactive IS NOT TRUE")


def _true_if_null(comparison: Column) -> Column:
    return F.coalesce(comparison, F.lit(True))


def available_for_training(as_of: Column) -> Column:
    """Return whether the item is eligible for training: active with starttime <= as_of < endtime."""
    return (
        is_active()
        & _true_if_null(F.col("starttime") <= as_of)
        & _true_if_null(as_of < F.col("endtime"))
    )


def available_for_serving(as_of: Column) -> Column:
    """Return whether the item is eligible for serving: active with starttime <= as_of <= endtime."""
    return (
        is_active()
        & _true_if_null(F.col("starttime") <= as_of)
        & _true_if_null(as_of <= F.col("endtime"))
    )


def available_for_listing(as_of: Column) -> Column:
    """Return whether catalog queries list the item: active with starttime < as_of < endtime and non-null starttime."""
    return (
        is_active()
        & F.coalesce(F.col("starttime") < as_of, F.lit(False))
        & _true_if_null(as_of < F.col("endtime"))
    )


def _age_micros(as_of: Column) -> Column:
    return F.greatest(F.unix_micros(as_of) - F.unix_micros("starttime"), F.lit(0))


def apply_stepped_decay(
    score: Column, as_of: Column, freshness: Column, unit_seconds: Column
) -> Column:
    """Divide a score by e for every full (11 - freshness) time units of the item's age.

    The score is unchanged if freshness is outside 1..10, the unit isn't positive, or the age is zero or unknown.
    """
    steps = _age_micros(as_of)
    for divisor in (F.lit(1_000_000), unit_seconds, MAX_FRESHNESS + 1 - freshness):
        steps = F.call_function("div", steps, divisor)
    should_decay = freshness.between(1, MAX_FRESHNESS) & (unit_seconds > 0)
    return F.when(should_decay, score * F.exp(-steps)).otherwise(score)


@dataclass(frozen=True)
class Freshness:
    """Time decay settings for training: a ``level`` of 1 to 10 (higher favours newer items) and the unit of age."""

    level: int
    unit_seconds: int

    def __post_init__(self) -> None:
        if not 1 <= self.level <= MAX_FRESHNESS or self.unit_seconds <= 0:
            raise ValueError(
                f"the level must be 1..{MAX_FRESHNESS} and the unit positive: {self}"
            )

    def stepped(self, as_of: datetime) -> Column:
        """Return the decay factor that `apply_stepped_decay` applies to an item's score."""
        return apply_stepped_decay(
            F.lit(1.0), F.lit(as_of), F.lit(self.level), F.lit(self.unit_seconds)
        )

    def smooth(self, as_of: datetime) -> Column:
        """Return the continuous version of the `stepped` decay factor."""
        return F.exp(
            -(_age_micros(F.lit(as_of)) / (self.unit_seconds * 1e6))
            / (MAX_FRESHNESS + 1 - self.level)
        )
