"""Running totals and ranks over a whole table in a given order."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tipoff.session import cut_lineage, ship_with_tasks

ship_with_tasks(__name__)


def _within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    part, total = TaskContext.get().partitionId(), 0
    for batch in batches:
        if batch.num_rows:
            ends = pc.add(pc.cumulative_sum(batch["amount"]), total)
            total = ends[-1].as_py()
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pc.subtract(ends, batch["amount"]), batch["amount"],
                 pa.array([part] * batch.num_rows, pa.int32())], ["id", "before", "amount", "part"])


def running_totals(rows: DataFrame, by: list[str]) -> DataFrame:
    """``id`` and ``start``: the sum of ``amount`` over all rows before this one, ordered by ``by``.

    Rows of ``id long, amount long`` and the order columns are sorted across
    tasks, each task adds up its own rows, and the totals of the tasks before
    it are added after. ``by`` should tell all rows apart.
    """
    sums = cut_lineage(rows.repartitionByRange(*by).sortWithinPartitions(*by).select("id", "amount")
                       .mapInArrow(_within, "id long, before long, amount long, part int"))
    parts = sums.groupBy("part").agg(F.sum("amount").alias("amount"))  # one row a task
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("amount").over(earlier), F.lit(0)).alias("offset"))
    return sums.join(F.broadcast(parts), "part").select("id", (F.col("before") + F.col("offset")).alias("start"))


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    part, seen = TaskContext.get().partitionId(), 0
    for batch in batches:
        places = pa.array(range(seen + 1, seen + batch.num_rows + 1), pa.int64())
        seen += batch.num_rows
        yield pa.RecordBatch.from_arrays([*batch.columns, places, pa.array([part] * batch.num_rows, pa.int32())],
                                         [*batch.schema.names, "_place", "_part"])


def ranked(rows: DataFrame, by: list[Column], name: str) -> DataFrame:
    """``rows`` with their place in the order ``by`` as the column ``name``, from 1.

    Rows are sorted across tasks, each task numbers its own, and the numbers of
    rows of the tasks before it are added after. Equal rows get different places.
    """
    schema = StructType([*rows.schema.fields, StructField("_place", LongType()), StructField("_part", IntegerType())])
    placed = cut_lineage(rows.repartitionByRange(*by).sortWithinPartitions(*by).mapInArrow(_numbered, schema))
    parts = placed.groupBy("_part").agg(F.count("*").alias("_n"))  # one row a task
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return placed.join(F.broadcast(parts), "_part").select(*rows.columns, (F.col("_place") + F.col("_before")).alias(name))
