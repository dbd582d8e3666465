"""Table writers: partitioned, restart-safe outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tipoff.session import checkpoint_dir


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the
    partitions present in ``df`` (dynamic partition overwrite), so a rerun of
    some seasons leaves the others untouched and a rerun after a stop
    rewrites the same partitions with the same rows. Until it is complete,
    ``stage_done`` is false, also where an earlier write had finished.

    Rows are gathered by partition first, so each one gets few files; Spark
    splits partitions that are too large for one task."""
    if stage_done(df.sparkSession, path):
        _mark(df.sparkSession, path, "writing")
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).format(fmt).save(path))
    mark_done(df.sparkSession, path)


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark._jsc.hadoopConfiguration())


def _mark(spark: SparkSession, path: str, state: str) -> None:
    jvm, hpath, fs = _fs(spark, path)
    out = fs.create(jvm.org.apache.hadoop.fs.Path(hpath, "_DONE"), True)
    out.write(bytearray(state.encode()))
    out.close()


def mark_done(spark: SparkSession, path: str) -> None:
    """Record that the stage writing ``path`` finished (a ``_DONE`` marker)."""
    _mark(spark, path, "done")


def stage_done(spark: SparkSession, path: str) -> bool:
    """True when the stage writing ``path`` finished, so a resumed job can
    skip it; a stage interrupted mid-write runs again."""
    jvm, hpath, fs = _fs(spark, path)
    marker = jvm.org.apache.hadoop.fs.Path(hpath, "_DONE")
    return bool(fs.exists(marker)) and fs.getFileStatus(marker).getLen() == len("done")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for job state (stream checkpoints, landed or staged
    tables) under the session's shared checkpoint folder.

    State must outlive any one executor, so the folder comes from the
    cluster's ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A session that names neither gets a temporary folder if it runs on one
    machine, and is refused on a cluster.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="tipoff-")
    if not base:
        raise ValueError("job state needs a shared folder: set spark.checkpoint.dir on the session")
    return os.path.join(base, "tipoff", name, uuid.uuid4().hex)


def store_table(df: DataFrame, name: str) -> DataFrame:
    """Work out ``df`` once, for jobs that read it several times.

    Stored by column it takes a small part of the room of a checkpoint's rows,
    and each later pass reads only the columns it needs. A session without a
    shared folder keeps the rows in its cache instead.
    """
    spark = df.sparkSession
    if not checkpoint_dir(spark):
        return df.cache()
    path = os.path.join(work_folder(spark, name), "rows")
    df.write.parquet(path)
    return spark.read.parquet(path)
