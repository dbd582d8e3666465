"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.session import cut_lineage, ship_with_tasks

ship_with_tasks(__name__)

ROWS_PER_TASK = 250_000


def forest(linked: np.ndarray) -> np.ndarray:
    """Links (pairs of positions) that connect what a symmetric link matrix connects.

    There are fewer links than positions, however dense the matrix is.
    """
    unseen = linked.any(axis=1)
    found: list[np.ndarray] = []
    while unseen.any():
        stack = [int(unseen.argmax())]
        unseen[stack[0]] = False
        while stack:
            at = stack.pop()
            reached = np.flatnonzero(linked[at] & unseen)
            unseen[reached] = False
            stack.extend(reached.tolist())
            found.append(np.column_stack([np.full(len(reached), at), reached]))
    return np.concatenate(found) if found else np.zeros((0, 2), np.int64)


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` of a few numbers each, stored and read back in no more tasks than they need.

    What fits one task is then grouped and joined there, without a shuffle into
    many nearly empty tasks.
    """
    rows = cut_lineage(rows)
    return rows.coalesce(rows.count() // ROWS_PER_TASK + 1)


def _lower(links: DataFrame) -> DataFrame:
    """Every ``a`` with its smallest ``b``, stored so that the join with a hot ``a`` can be split."""
    return stored(links.groupBy("a").agg(F.min("b").alias("low")))


def _pairs(*columns: tuple[str, str]) -> Column:
    """A row ``(a, b)`` for each of the given pairs of columns."""
    return F.inline(F.array(*[F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in columns]))


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in the columns ``a`` and ``b`` of ``links``.

    A component is named by its smallest id. Links move towards it by turns:
    larger neighbours of an id are tied to the smallest one, then smaller
    neighbours are (the alternating star method). Each turn is a partial
    aggregate and a join, and is stored before the next. Links of an id with
    itself or with null are ignored; repeated links count once.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct())
    while True:
        both = links.select(_pairs(("a", "b"), ("b", "a")))
        larger = (both.where("b > a").join(_lower(both), "a")
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        larger = stored(larger)
        links = stored(larger.join(_lower(larger), "a").select(_pairs(("a", "low"), ("b", "low")))
                       .where("a > b").distinct())
        ends = links.select(_pairs(("a", "b"), ("b", "b"))).groupBy("a").agg(
            F.count_if(F.col("a") > F.col("b")).alias("down"), F.count("*").alias("n"))
        if ends.where("down > 1 OR down = 1 AND n > 1").isEmpty():  # one link each, straight to the smallest id
            break
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
