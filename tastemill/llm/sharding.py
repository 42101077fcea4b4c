"""Two-pass external shuffle into shards with equal row counts, in pure Spark SQL.

The first pass assigns rows to small buckets by a seeded hash. The second permutes each bucket with Fisher-Yates.
Concatenating the buckets gives a uniformly random permutation of all rows, which is then split into shards.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.llm.frames import with_offsets
from tastemill.operators import skew
from tastemill.sources.scratch import materialize


def shuffle_into_shards(
    df: DataFrame,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = 32 << 20,
    bucket_rows: int = 256,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based position in its shard. Shard sizes differ by at most one row.

    ``bucket_bytes`` and ``bucket_rows`` cap the average bucket size; the cost of computing a row's shuffled position
    is linear in the latter. The order depends on the data and the seed, not on the input partitioning.

    Any schema is supported, including null, empty and long values. Columns pass through, except that ``shard`` and
    ``slot`` are overwritten. Duplicate rows are kept and shuffled independently. Empty input gives empty output.
    """
    if n_shards < 1:
        raise ValueError("need at least one shard")
    df = df.drop("shard", "slot")
    values = [F.col("row")[name].cast("string") for name in df.columns]
    hashed = df.select(F.struct("*").alias("row")).select(
        "row",
        F.xxhash64(
            F.lit(seed), *(part for value in values for part in (value.isNull(), value))
        ).alias("content"),
        sum(
            F.coalesce(F.octet_length(value), F.lit(0)).cast("bigint")
            for value in values
        ).alias("bytes"),
    )
    counts = materialize(
        hashed.groupBy("content").agg(
            F.count("*").alias("repeats"), F.sum("bytes").alias("bytes")
        )
    )
    n_rows, n_bytes, max_repeats = (
        counts.selectExpr("sum(repeats)", "sum(bytes)", "max(repeats)")
        .fillna(1)
        .first()
    )
    n_buckets = max(math.ceil(n_rows / bucket_rows), math.ceil(n_bytes / bucket_bytes))
    if max_repeats > 1:
        hashed = hashed.groupBy("content", "row").agg(F.count("*").alias("repeats"))
        # Use the counts grouped by the full row, because hashes can collide.
        hashed = counts = materialize(hashed)

    def assign_buckets(distinct_rows: DataFrame) -> DataFrame:
        keyed = _explode_copies(distinct_rows, max_repeats).withColumn(
            "draw", F.xxhash64("content", "copy")
        )
        return keyed.withColumn("bucket", F.pmod("draw", F.lit(n_buckets)))

    offsets = materialize(
        with_offsets(
            materialize(assign_buckets(counts).groupBy("bucket").count()),
            ["bucket"],
            "count",
        )
    )
    initial_index = (
        F.row_number().over(Window.partitionBy("bucket").orderBy("draw")).cast("bigint")
        - 1
    )
    bucketed = (
        assign_buckets(hashed)
        .select("row", "bucket", initial_index.alias("arrival"))
        .join(offsets, "bucket")
    )
    shuffled_index = fisher_yates_position(
        F.col("arrival"), F.col("count"), F.col("bucket") + seed * n_buckets
    )
    shuffled = bucketed.select(
        "row", (F.col("offset") + shuffled_index).alias("position")
    )
    shard_sql = f"position * {n_shards:d} DIV {n_rows}"
    shard_start_sql = f"({shard_sql} * {n_rows} + {n_shards - 1}) DIV {n_shards}"
    return shuffled.selectExpr(
        "row.*", f"int({shard_sql}) AS shard", f"position - {shard_start_sql} AS slot"
    )


def write_shards(
    df: DataFrame, folder: str, n_shards: int, **shuffle_options
) -> DataFrame:
    """Write `shuffle_into_shards` output to a new folder as ``shard=N``, each file sorted by slot, and read it back."""
    sharded = shuffle_into_shards(df, n_shards, **shuffle_options)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    return (
        df.sparkSession.read.schema(sharded.schema)
        .parquet(folder)
        .select(*map(_quote_identifier, sharded.columns))
    )


def swap_index(seed: Column, step: Column) -> Column:
    """Return the index in ``[0, step]`` that the shuffle with this ``seed`` swaps with index ``step``."""
    return F.pmod(F.xxhash64(seed, step), step + 1)


def fisher_yates_position(start: Column, size: Column, seed: Column) -> Column:
    """Return the final position of the element at ``start`` after swapping each index in turn with its `swap_index`.

    Steps before ``start`` do not affect the element. Step ``start`` moves it to that step's swap index. A later step
    moves it to index ``step`` if its swap index equals the element's current position.
    """
    steps = F.slice(F.sequence(start, size - 1), 2, size.cast("int"))
    return F.aggregate(
        steps,
        swap_index(seed, start),
        lambda pos, step: F.when(swap_index(seed, step) == pos, step).otherwise(pos),
    )


def _explode_copies(distinct_rows: DataFrame, max_repeats: int) -> DataFrame:
    """Replicate each row ``repeats`` times, numbered by ``copy``. Large counts are spread across tasks to avoid skew."""
    if max_repeats == 1:
        return distinct_rows.withColumn("copy", F.expr("1L"))
    if max_repeats <= skew.RUN_LENGTH:
        return distinct_rows.withColumn(
            "copy", F.expr("explode(sequence(1L, repeats))")
        )
    return skew.explode_range(distinct_rows, "repeats", "copy")


def _quote_identifier(name: str) -> str:
    return "`{}`".format(name.replace("`", "``"))
