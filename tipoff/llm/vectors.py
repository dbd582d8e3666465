"""Blocks of vectors, and pairs of blocks, for jobs that compare vectors."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.session import cut_lineage, ship_with_tasks

ship_with_tasks(__name__)

BLOCK = "block long, ids binary, counts binary, vectors binary"
BLOCKS_AT_ONCE = 32  # about as many blocks of one side does a task compare with those of the other


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))),
                      F.lit(False))


def matrix(column: pa.ListArray) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lengths = column.value_lengths().to_numpy()
    table = np.zeros((len(lengths), lengths.max(initial=0)))
    table[np.arange(table.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return table


def _pack(rows: pa.Table, single: bool) -> pa.Table:
    rows = rows.sort_by("id").combine_chunks()
    table = matrix(rows["vector"].chunk(0)).astype(np.float32 if single else np.float64)
    return pa.table({"block": rows["block"][:1], "ids": [rows["id"].to_numpy().tobytes()],
                     "counts": [rows["count"].to_numpy().tobytes()], "vectors": [table.tobytes()]})


def _single(vectors: DataFrame) -> bool:
    return vectors.schema["vector"].dataType.elementType.simpleString() == "float"


def pack(vectors: DataFrame, blocks: int) -> DataFrame:
    """Gather rows of ``id long, count long, vector array`` into ``blocks`` blocks, one row each, and store them.

    They are stored in enough parts to give every core pairs of parts, and in
    more where a part would hold too many blocks.
    """
    single = vectors.schema["vector"].dataType.elementType.simpleString() == "float"
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    parts = min(blocks, max(math.isqrt(16 * cores), -(-blocks // BLOCKS_AT_ONCE)))
    packed = (vectors.select("id", "count", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
              .repartition(parts, "block")
              .groupBy("block").applyInArrow(lambda rows: _pack(rows, single), BLOCK))
    return cut_lineage(packed.withColumn("single", F.lit(single))).coalesce(parts)


def compare(left: DataFrame, right: DataFrame | None,
            task: Callable[[list[tuple[np.ndarray, np.ndarray, np.ndarray]]], pa.Table], schema: str) -> DataFrame:
    """Run ``task`` on every pair of a packed block of ``left`` and one of ``right``.

    Without ``right``, blocks of ``left`` are compared with each other: each
    pair once, and each block alone with itself. ``task`` gets the one or two
    blocks as (ids, counts, vectors), with vectors padded to the same width.

    The pairs come from a Cartesian product, in which every task reads the
    blocks it needs. So what is shuffled and stored grows with the vectors, and
    not with the number of pairs.
    """
    def block(rows: pa.RecordBatch, at: int, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, counts, vectors = (rows[f"{side}_{c}"][at].as_buffer() for c in ("ids", "counts", "vectors"))
        ids = np.frombuffer(ids, np.int64)
        kind = np.float32 if rows[f"{side}_single"][at].as_py() else np.float64
        return ids, np.frombuffer(counts, np.int64), np.frombuffer(vectors, kind).reshape(len(ids), -1).astype(np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for at in range(rows.num_rows):
                found = [block(rows, at, "left")]
                if not alone or rows["left_block"][at] != rows["right_block"][at]:
                    found.append(block(rows, at, "right"))
                width = max(b[2].shape[1] for b in found)
                yield from task([(i, n, np.pad(v, ((0, 0), (0, width - v.shape[1])))) for i, n, v in found]).to_batches()

    def named(blocks: DataFrame, side: str) -> DataFrame:
        return blocks.select(*[F.col(c).alias(f"{side}_{c}") for c in blocks.columns])

    alone = right is None
    once = F.col("left_block") <= F.col("right_block") if alone else F.lit(True)
    pairs = named(left, "left").hint("shuffle_replicate_nl").join(named(left if alone else right, "right"), once)
    return pairs.mapInArrow(run, schema)
