"""Streaming grading of forecasts against closing totals.

Forecasts arrive as files (re-issues and repeats included); the schedule,
odds sheets and aliases are read in full once. Each micro-batch merges its
forecasts into the current-forecast table (latest issued_at, then greatest
forecast_id, per model, game and team) and regrades only the (model, game)
pairs it touched. Both state tables are partitioned by a hash bucket of
(model, game), so a batch reads and replaces only the buckets it touches;
the counts are a sum over the per-game outcome table. Re-applying a batch after a restart
gives the same tables, so no forecast is counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.operators import grading
from tipoff.operators.dedupe import latest_per_key
from tipoff.streaming.state import BucketTable, bucket_of

CURRENT = ["model", "game_id", "team_id", "forecast_id", "predicted_pts", "issued_at"]


def grade_forecast_stream(spark: SparkSession, landing: str, schema, clean: DataFrame, state: str,
                          season: int = 2020, buffer: float = 1.0, files_per_batch: int = 1) -> str:
    """Run the forecast stream to completion; returns the outcome table path.

    ``clean`` is the clean-odds table with schedule points; it is computed
    once and cached, since every batch joins against it.
    """
    clean = clean.cache()
    out_path = os.path.join(state, "game_outcomes")
    current, outcomes = BucketTable(spark, os.path.join(state, "current_forecasts")), BucketTable(spark, out_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(*CURRENT).withColumn("bucket", bucket_of("model", "game_id")).cache()
        hit = [r["bucket"] for r in new.select("bucket").distinct().collect()]
        if not hit:
            return
        name = f"forecasts-{batch_id}"
        cur = current.read(hit, name)
        merged = new if cur is None else cur.unionByName(new)
        latest = latest_per_key(merged, ["model", "game_id", "team_id", "bucket"], ["issued_at", "forecast_id"])
        current.replace(latest.select(*CURRENT, "bucket"), hit, name)
        touched = new.select("model", "game_id").distinct()
        cur = current.read(hit).join(touched, ["model", "game_id"], "left_semi")
        preds = cur.select("model", "game_id", "team_id", F.col("predicted_pts").alias("predicted"))
        rows = grading.market_rows(grading.game_pairs(grading.align_predictions(preds, clean)))
        graded = (rows.where((F.col("market") == "total") & (F.col("line") == "close") & (F.col("season") == season))
                  .select("model", "game_id", grading.bet_outcome(F.col("line_value"), F.col("actual"),
                                                                   F.col("predicted"), F.lit(buffer)).alias("outcome"))
                  .withColumn("bucket", bucket_of("model", "game_id")))
        old = outcomes.read(hit, name)
        kept = graded if old is None else (old.join(touched, ["model", "game_id"], "left_anti").unionByName(graded))
        outcomes.replace(kept, hit, name)
        new.unpersist()

    q = (spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", files_per_batch).parquet(landing)
         .writeStream.foreachBatch(apply).option("checkpointLocation", os.path.join(state, "checkpoint")).start())
    q.processAllAvailable()
    q.stop()
    return out_path


def outcome_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Per model: games, won, lost, pushed from the outcome table."""
    rows = BucketTable(spark, out_path).read()
    if rows is None:
        rows = spark.createDataFrame([], "model string, outcome string")
    return rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("outcome") == "won").alias("won"),
        F.count_if(F.col("outcome") == "lost").alias("lost"),
        F.count_if(F.col("outcome") == "pushed").alias("pushed"))
