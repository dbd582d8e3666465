"""Readers for the raw tables, one Parquet dataset per table under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.session import table_path

RAW_TABLES = ("schedule", "boxscores", "ratings", "odds_lines", "team_aliases",
              "payloads", "forecasts")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw table; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy access to the raw tables of one data root."""

    def __init__(self, spark: SparkSession, root: str, fetched_before: str | None = None):
        self.spark = spark
        self.root = root
        self.fetched_before = fetched_before

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            table = read_table(self.spark, self.root, name)
            if self.fetched_before and "fetched_at" in table.columns:
                table = table.where(F.col("fetched_at") < F.lit(self.fetched_before).cast("timestamp"))
            return table
        raise AttributeError(name)
