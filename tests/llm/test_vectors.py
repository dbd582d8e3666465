"""Operators on vectors, against all pairs."""

import numpy as np
from pyspark.sql import functions as F

from tipoff.llm.near_vectors import near_vectors
from tipoff.llm.top_vectors import top_vectors
from tipoff.session import cut_lineage

VECTORS = "vec_id long, embedding array<float>, id int, vector int"


def table(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 8))
    rows = [*base, *(base[:20] + rng.normal(size=(20, 8)) * 0.15), *base[:6], *base[:2] * 3]
    rows = [[float(np.float32(x)) for x in row] for row in rows]
    odd = [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] * 8]
    return rows, spark.createDataFrame([(i, v, 1, 2) for i, v in enumerate(rows + odd)], VECTORS)


def test_near_vectors(spark):
    rows, df = table(spark)
    units = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    reach = np.linalg.matrix_power(linked.astype(float), 1)
    for _ in rows:
        reach = np.minimum(reach @ linked, 1)
    found = {r.vec_id: r for r in near_vectors(df).collect()}
    assert [found[i].n_links for i in range(len(rows))] == (linked.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(len(rows))] == (reach > 0).argmax(axis=1).tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(len(rows), len(rows) + 5))
    assert near_vectors(df.where("false")).count() == 0


def test_top_vectors_with_ties(spark):
    rows, df = table(spark)
    whole = np.floor(np.array(rows) * 256).astype(int)
    expected = []
    for query in (0, 10, 50, 66):
        scores = [(-int(whole[query] @ whole[i]), i) for i in range(len(rows)) if i != query]
        scores += [(0, len(rows) + 1)]  # the zero vector takes part
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:5], 1)]
    found = top_vectors(df.where("vec_id in (0, 10, 50, 66)"), df).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == expected
    assert top_vectors(df.where("false"), df).count() == 0 and top_vectors(df, df.where("false")).count() == 0


def test_blocks_are_not_shuffled_to_every_other_block(spark, monkeypatch):
    """More blocks make more pairs to compare, but no more copies of the vectors."""
    rows, df = table(spark)
    whole = {r.vec_id: tuple(r) for r in near_vectors(df).collect()}
    monkeypatch.setattr("tipoff.llm.near_vectors.BLOCK_VECTORS", 6)
    stored = []
    monkeypatch.setattr("tipoff.llm.vectors.cut_lineage", lambda df: stored.append(cut_lineage(df)) or stored[-1])
    assert {r.vec_id: tuple(r) for r in near_vectors(df).collect()} == whole
    [blocks] = stored
    assert blocks.count() > 5
    assert blocks.agg(F.sum(F.length("ids")) / 8).first()[0] == len({tuple(row) for row in rows})
