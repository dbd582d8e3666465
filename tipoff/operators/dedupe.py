"""Reduce re-fetched rows to the current one per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Keep, per ``keys``, the row that is greatest in ``order``.

    Written as ``max(struct(order..., rest...))`` so Spark combines copies in a
    partial aggregate before the shuffle: a key fetched many times costs one
    row per map task, not one task holding every copy. The remaining columns
    break ties, which makes the pick deterministic even for unequal rows.

    ``columns`` limits the carried columns. Catalyst cannot prune fields of
    the packed struct later, so callers name what they need and the scan
    reads only those columns.
    """
    keys = list(keys)
    wanted = list(columns) if columns is not None else df.columns
    rest = [c for c in wanted if c not in keys]
    packed = [*order, *[c for c in rest if c not in order]]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in packed])).alias("_latest"))
    return picked.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in rest])
