"""Near-duplicate vectors by cosine similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.components import connected_components, forest
from tipoff.llm.vectors import compare, pack, usable
from tipoff.session import cut_lineage, ship_with_tasks, table_path

ship_with_tasks(__name__)

BLOCK_VECTORS = 2048
EXACT_SUM = 1 << 24  # whole numbers up to here are exact in single precision


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as 8-bit whole numbers times a scale each, and the length of what that leaves out."""
    scale = np.abs(unit).max(axis=1, initial=1e-300) / 127
    steps = np.rint(unit / scale[:, None]).astype(np.int8)
    return steps, scale, np.linalg.norm(unit - steps * scale[:, None], axis=1)


def whole_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of 8-bit vectors, exact: sums stay below ``EXACT_SUM`` in each slice."""
    step = EXACT_SUM // 127 ** 2
    total = np.zeros((len(left), len(right)), np.float32 if left.shape[1] <= step else np.float64)
    for start in range(0, left.shape[1], step):
        total += left[:, start:start + step].astype(np.float32) @ right[:, start:start + step].astype(np.float32).T
    return total


def similar(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs of unit vectors whose cosine is ``threshold`` or more.

    The 8-bit product of two vectors differs from their cosine by no more than
    the lengths that quantising left out. Only pairs whose cosine could lie on
    either side of the threshold are computed again in double precision.
    """
    (a, a_scale, a_rest), (b, b_scale, b_rest) = quantise(left), quantise(right)
    cosine = whole_products(a, b)
    cosine *= a_scale[:, None].astype(np.float32)
    cosine *= b_scale.astype(np.float32)
    most = a_rest.max() + (1 + a_rest.max()) * b_rest.max() + 1e-6
    rows, columns = np.nonzero(cosine >= np.float32(threshold - most))
    slack = a_rest[rows] + (1 + a_rest[rows]) * b_rest[columns] + 1e-6
    cosines = cosine[rows, columns].astype(np.float64)
    found = cosines - slack >= threshold
    unsure = np.flatnonzero(~found & (cosines + slack >= threshold))
    for start in range(0, len(unsure), 100_000):
        part = unsure[start:start + 100_000]
        found[part] = np.einsum("ij,ij->i", left[rows[part]], right[columns[part]]) >= threshold
    return rows[found], columns[found]


def _link(blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]], threshold: float) -> pa.Table:
    """Per vector the copies it links with in this tile, and links that connect the tile's groups."""
    ids, copies = np.concatenate([b[0] for b in blocks]), np.concatenate([b[1] for b in blocks])
    # Scaling by the largest component first keeps squares of very large or small values in range.
    scaled = [v / np.abs(v).max(axis=1, keepdims=True) for _, _, v in blocks]
    units = [v / np.linalg.norm(v, axis=1, keepdims=True) for v in scaled]
    rows, columns = similar(units[0], units[-1], threshold)
    columns = columns + (len(units[0]) if len(units) > 1 else 0)
    met, places = np.unique(np.concatenate([rows, columns]), return_inverse=True)
    linked = np.zeros((len(met), len(met)), bool)
    linked[places[:len(rows)], places[len(rows):]] = True
    linked |= linked.T
    np.fill_diagonal(linked, False)
    pairs = met[forest(linked)]
    return pa.table({
        "a": np.concatenate([ids[met], ids[pairs[:, 0]]]), "b": np.concatenate([ids[met], ids[pairs[:, 1]]]),
        "n": np.concatenate([linked @ copies[met], np.zeros(len(pairs), np.int64)]).astype(np.int64)})


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                 threshold: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is ``threshold`` or more, and name the groups that links connect.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links) and ``kept`` (true for
    that vector) for every row.

    Equal vectors are folded into one with a count. The rest are dealt into
    blocks, and every pair of blocks is one tile of 8-bit products. A tile
    returns sums and connecting links, at most two rows per vector, so dense
    groups cost no more than others. The time for the tiles grows with the
    square of the number of different vectors; what is shuffled and stored
    grows with the vectors and the links.

    Vectors that are null, zero, or hold null or non-finite components link
    with nothing. Of two vectors of different length, the shorter one counts
    as ending in zeros.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"))
    zero = F.lit(0).cast(rows.schema["vector"].dataType.elementType)
    rows = rows.withColumn("vector", F.when(
        usable(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull(),
        F.transform("vector", lambda x: F.when(x == 0, zero).otherwise(x))))  # -0.0 is 0.0
    key = [F.xxhash64("vector").alias("k1"), F.xxhash64(F.lit(1), "vector").alias("k2")]
    keyed = rows.where("vector is not null").select("vec_id", "vector", *key)
    different = cut_lineage(keyed.groupBy("k1", "k2").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("count"), F.first("vector").alias("vector")))

    blocks = different.count() // BLOCK_VECTORS + 1
    found = cut_lineage(compare(pack(different, blocks), None, lambda tile: _link(tile, threshold),
                                "a long, b long, n long"))

    components = connected_components(found.where("a != b").select("a", "b"))
    sums = found.groupBy("a").agg(F.sum("n").alias("links"))
    facts = cut_lineage(different.select("k1", "k2", "id", "count")
                        .join(sums, F.col("id") == F.col("a"), "left")
                        .join(components.withColumnRenamed("id", "member"), F.col("id") == F.col("member"), "left")
                        .select("k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("count") - 1).alias("links"),
                                F.coalesce("component", "id").alias("component")))
    return (rows.select("vec_id", F.when(F.col("vector").isNotNull(), key[0]).alias("k1"),
                        F.when(F.col("vector").isNotNull(), key[1]).alias("k2"))
            .join(facts, ["k1", "k2"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return near_vectors(spark.read.parquet(table_path(root, "embeddings")))
