"""Exact search for the vectors with the largest inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tipoff.llm.vectors import compare, pack, usable
from tipoff.session import cut_lineage, ship_with_tasks, table_path

ship_with_tasks(__name__)

SHARD_VECTORS = 8192
QUERY_VECTORS = 1024
RANGE = 64
EXACT_SUM = 2.0 ** 53  # whole numbers up to here are exact in double precision
LOWEST = -(2 ** 63 - 1)  # below every score


def _order(table: np.ndarray) -> np.ndarray:
    """An order that puts vectors near the same reference vector next to each other."""
    references = table[::max(1, len(table) // 128)]
    lengths = np.maximum(np.linalg.norm(references, axis=1), 1e-300)
    return np.argsort((table @ (references / lengths[:, None]).T).argmax(axis=1), kind="stable")


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    if np.abs(left).sum(axis=1).max(initial=0) * np.abs(right).max(initial=0) < EXACT_SUM:
        return (left @ right.T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


def search(queries: np.ndarray, query_ids: np.ndarray, table: np.ndarray, ids: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each query's ``k`` best rows of ``table``, ties to smaller ids; score ``LOWEST`` where none is left.

    Rows are put into ranges with their largest and smallest value per term.
    A query visits ranges from the highest possible score down and stops when
    no later range can reach its k-th best.
    """
    order = _order(table)
    table, ids = table[order], ids[order]
    starts = np.arange(0, len(table), RANGE)
    most, least = np.maximum.reduceat(table, starts), np.minimum.reduceat(table, starts)
    bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
    bounds += np.abs(bounds) * 1e-12 + 1  # rounding of very large sums
    ranks = np.argsort(-bounds, axis=1)
    best, found = np.full((len(queries), k), LOWEST), np.zeros((len(queries), k), np.int64)
    for turn in range(len(starts)):
        block = ranks[:, turn]
        open_queries = np.flatnonzero(bounds[np.arange(len(queries)), block] >= best[:, -1])
        if not len(open_queries):
            break
        for one in np.unique(block[open_queries]):
            who = open_queries[block[open_queries] == one]
            span = slice(starts[one], starts[one] + RANGE)
            scores = _products(queries[who], table[span])
            names = np.broadcast_to(ids[span], scores.shape)
            scores = np.where(names == query_ids[who][:, None], LOWEST, scores)
            scores, names = np.hstack([best[who], scores]), np.hstack([found[who], names])
            top = np.lexsort((names, -scores), axis=1)[:, :k]
            best[who], found[who] = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)
    return found, best


def _answer(blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]], k: int, scale: int) -> pa.Table:
    (query_ids, _, queries), (ids, _, table) = blocks
    names, scores = search(np.floor(queries * scale), query_ids, np.floor(table * scale), ids, k)
    there = scores > LOWEST
    return pa.table({"query_id": np.repeat(query_ids, there.sum(axis=1)), "vec_id": names[there],
                     "score": scores[there]})


def top_vectors(queries: DataFrame, vectors: DataFrame, k: int = 5, scale: int = 256,
                id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, itself left out.

    Each component x counts as ``floor(scale * x)``, so scores are whole
    numbers and exact. Returns ``query_id, rank, vec_id, score``; equal scores
    rank by smaller id. Fewer rows come back where there are fewer vectors.

    Both sides are dealt into blocks, and each pair of blocks is searched on
    its own with pruning. Every block of vectors returns at most ``k`` rows a
    query. Scores must fit 64-bit integers.

    Rows with a null id or a vector that is null or holds null or non-finite
    components take no part. Ids are distinct. Shorter vectors
    count as ending in zeros.
    """
    def clean(df: DataFrame) -> DataFrame:
        return cut_lineage(df.where(usable(F.col(vector_column)) & F.col(id_column).isNotNull()).select(
            F.col(id_column).cast("long").alias("id"), F.lit(1).cast("long").alias("count"),
            F.col(vector_column).alias("vector")))

    asked, held = clean(queries), clean(vectors)
    groups, shards = asked.count() // QUERY_VECTORS + 1, held.count() // SHARD_VECTORS + 1
    found = compare(pack(asked, groups), pack(held, shards), lambda tile: _answer(tile, k, scale),
                    "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding."""
    vectors = spark.read.parquet(table_path(root, "embeddings"))
    return top_vectors(vectors.where("vec_id % 50 = 0"), vectors)
