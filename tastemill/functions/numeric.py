"""Rounding, finiteness checks and deterministic random values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are compared at this precision so that floating-point summation order can't affect ties.
SCORE_DECIMALS = 9


def round_score(value: Column, decimals: int = SCORE_DECIMALS) -> Column:
    """Round half away from zero using float arithmetic, avoiding the per-row decimal that Spark's ``round`` creates."""
    scale = 10.0**decimals
    # rint rounds half to even; multiplying by 1 + machine epsilon makes exact halves round away from zero.
    return F.rint(value * scale * (1 + 2.0**-52)) / scale + 0.0


def is_finite(value: Column) -> Column:
    """Return whether a value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a pseudorandom 64-bit integer, independent of partitioning and task retries."""
    return F.xxhash64(F.lit(seed), *keys)


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a deterministic uniform value in [0, 1), derived from `seeded_hash`."""
    return F.shiftrightunsigned(seeded_hash(seed, *keys), 11) / 2.0**53


def hash_bucket(key: Column | str, num_buckets: Column | str) -> Column:
    """Hash keys uniformly into buckets 0 to ``num_buckets`` - 1."""
    return F.pmod(F.xxhash64(key), num_buckets).cast("int")
