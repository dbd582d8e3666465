"""Ordered previews, repeatable samples and per-epoch minibatch shuffles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordered_preview(df: DataFrame, order: Sequence[str], n: int = 20) -> DataFrame:
    """First ``n`` rows in ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a TakeOrderedAndProject: every task keeps
    its own top n and only those reach the final merge.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def hash_key(seed: int, keys: Sequence[str]) -> F.Column:
    """A 64-bit pseudo-random number fixed by the seed and the row's key."""
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])


def sample_rows(df: DataFrame, keys: Sequence[str], n: int, seed: int) -> DataFrame:
    """``min(n, rows)`` distinct rows, each equally likely, repeatable by seed.

    Rows are ranked by a keyed hash (a random permutation fixed by the seed)
    and the n smallest kept; the top-n runs per task before the merge.
    """
    return (df.withColumn("_h", hash_key(seed, keys))
            .orderBy("_h", *keys).limit(n).drop("_h"))


def assign_minibatches(df: DataFrame, keys: Sequence[str], epochs: Sequence[int],
                       batch_size: int, seed: int) -> DataFrame:
    """Per epoch, a fresh permutation of the rows cut into batches.

    The permutation orders rows by a hash of (seed, epoch, key). Positions
    are computed without a global window: rows are range-partitioned on the
    hash, each partition is numbered locally, and partition offsets come from
    a small per-partition count.
    """
    per_epoch = (df.select(*keys)
                 .withColumn("epoch", F.explode(F.array(*[F.lit(int(e)) for e in epochs])))
                 .withColumn("_h", F.xxhash64(F.lit(seed), F.col("epoch"), *[F.col(k) for k in keys])))
    ordered = per_epoch.repartitionByRange("epoch", "_h", *keys).withColumn("_part", F.spark_partition_id())
    local = ordered.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", "epoch").orderBy("_h", *keys)) - 1)
    counts = local.groupBy("_part", "epoch").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_c").over(
            Window.partitionBy("epoch").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
    # One offset row per (range partition, epoch): its size is set by the
    # partition count and the epoch list, never by the data.
    out = local.join(F.broadcast(offsets.select("_part", "epoch", "_offset")), ["_part", "epoch"])
    pos = (F.col("_local") + F.col("_offset")).cast("long")
    return out.select(F.col("epoch").cast("int").alias("epoch"), *keys, pos.alias("position"),
                      F.floor(pos / batch_size).cast("long").alias("batch"))
