"""Per-key sequences without putting a whole key in one task.

Consecutive arrivals of one envelope are compared with ``lag``-like logic.  A
plain ``Window.partitionBy(key)`` would send every copy of a hot envelope to a
single task, so the rows are instead sorted globally by (key, order): range
partitioning splits a hot key across partitions.  Each partition then works on
its own contiguous chunks, and the one value a chunk needs from the partitions
before it (the previous row, or the last row matching a condition) comes from
a table of one row per (partition, key) chunk, which is bounded by the number
of partitions a key spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _chunked(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    return (
        df.orderBy(F.col(key), *[F.col(c) for c in order])
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )


def with_previous(df: DataFrame, key: str, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key in ``order``, and ``has_prev``."""
    rows = _chunked(df, key, order)
    w = Window.partitionBy("_part", key).orderBy("_seq")
    local = rows.withColumn("_prev", F.lag(F.struct(F.col(value).alias("v")), 1).over(w))
    chunk_last = rows.groupBy("_part", key).agg(
        F.max_by(F.struct(F.col(value).alias("v")), "_seq").alias("_last")
    )
    # Carry into each chunk the last row of the same key's previous chunk (bounded by partitions).
    cw = Window.partitionBy(key).orderBy("_part")
    carry = chunk_last.select("_part", key, F.lag("_last", 1).over(cw).alias("_carry"))
    joined = local.join(carry, ["_part", key], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return joined.select(
        *[c for c in df.columns],
        prev.getField("v").alias(out),
        prev.isNotNull().alias("has_prev"),
    )


def with_last_matching_before(
    df: DataFrame, key: str, order: list[str], value: str, cond: Column, out: str
) -> DataFrame:
    """Add ``out``: ``value`` of the latest earlier row of the same key where ``cond`` holds (else NULL)."""
    rows = _chunked(df.withColumn("_match", cond), key, order)
    hit = F.when(F.col("_match"), F.struct(F.col(value).alias("v")))
    w = Window.partitionBy("_part", key).orderBy("_seq").rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("_before", F.last(hit, ignorenulls=True).over(w))
    chunk_last = rows.groupBy("_part", key).agg(
        F.max_by(hit, F.when(F.col("_match"), F.col("_seq"))).alias("_last_hit")
    )
    cw = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_last.select("_part", key, F.last("_last_hit", ignorenulls=True).over(cw).alias("_carry"))
    joined = local.join(carry, ["_part", key], "left")
    return joined.select(
        *[c for c in df.columns],
        F.coalesce(F.col("_before"), F.col("_carry")).getField("v").alias(out),
    )
