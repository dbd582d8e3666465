"""Session helpers shared by every job."""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "tipoff", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    Dates and fetch times are compared in UTC and the web UI stays off. AQE
    re-plans joins at run time: a side measured under
    ``spark.sql.adaptive.autoBroadcastJoinThreshold`` is broadcast, larger
    ones stay sort-merge joins whose skewed partitions are split, and small
    shuffle partitions are coalesced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        spark.sparkContext.setCheckpointDir(path)
    return path or spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably so later stages do not recompute it.

    Uses ``checkpoint()`` into the session's shared checkpoint folder, which
    survives the loss of executors; without one the plan is cached instead.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.cache()


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def ship_with_tasks(module_name: str) -> None:
    """Send a module's functions to Python workers by value.

    Modules whose functions run inside tasks (vectorized UDFs, per-partition
    model kernels) register themselves, so executors need only PySpark,
    NumPy and pandas, not an installed copy of this package.
    """
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
