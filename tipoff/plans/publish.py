"""Jobs that write their tables: partitioned outputs, quality reports beside
them, and resumable multi-stage runs.

Every table is written with dynamic partition overwrite, so a job replaces
only the partitions it recomputes and a rerun after a stop rewrites them
with the same rows. Stages record completion, and resumed runs skip
finished stages.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.ml import store
from tipoff.ml.train import ATTENTION_DEFAULT, MLP_DEFAULT
from tipoff.operators import checks, grading
from tipoff.plans import features as feature_jobs
from tipoff.plans import grading as grading_jobs
from tipoff.plans import ingest, models, odds, players, quality, ratings, schedule
from tipoff.plans.common import League
from tipoff.plans.grading import aligned_rows
from tipoff.plans.refresh import refresh_features
from tipoff.sources.sinks import mark_done, stage_done, write_partitioned
from tipoff.streaming.state import BucketTable, finished_folders


def _report(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
    mark_done(df.sparkSession, path)


def publish_schedule(spark: SparkSession, root: str, out: str) -> str:
    """Current team games by league and season, plus the matchup report."""
    path = os.path.join(out, "schedule")
    write_partitioned(schedule.load_schedule(spark, root), path, ["league_id", "season"])
    _report(quality.check_matchups(spark, root), os.path.join(out, "reports", "schedule_matchups"))
    return path


def publish_boxscores(spark: SparkSession, root: str, out: str) -> str:
    """Current player lines by league and season; malformed clock text is
    quarantined with its raw text and repeated player dates reported."""
    lines, bad = players.current_boxscores(spark, root)
    path = os.path.join(out, "boxscores")
    write_partitioned(lines.withColumn("season", F.coalesce("season", F.lit(-1))), path, ["league_id", "season"])
    _report(bad, os.path.join(out, "quarantine", "boxscores_clock"))
    _report(checks.repeated_player_dates(League(spark, root).played()),
            os.path.join(out, "reports", "player_dates"))
    return path


def publish_payload_lines(spark: SparkSession, root: str, out: str) -> tuple[str, str]:
    """Box-score and game-log payload rows by league and season, with the
    payloads set aside and their reasons."""
    lines, bad = ingest.boxscore_payloads(spark, root)
    box_path = os.path.join(out, "payload_boxscores")
    write_partitioned(lines, box_path, ["league_id", "season"])
    _report(bad, os.path.join(out, "quarantine", "boxscore_payloads"))
    from tipoff.sources import payloads as pl
    parsed = pl.parse_payloads(League(spark, root).raw.payloads, pl.GAMELOG_ENDPOINT)
    log_path = os.path.join(out, "payload_gamelogs")
    write_partitioned(pl.gamelog_rows(parsed), log_path, ["league_id", "season"])
    _report(pl.quarantine(parsed), os.path.join(out, "quarantine", "gamelog_payloads"))
    return box_path, log_path


def merge_refetches_into(spark: SparkSession, root: str, table: str) -> str:
    """Merge the payloads' lines into the line table kept in folder ``table``.

    The merge keeps the latest fetch per key (the stored row on ties), so
    merging the same payloads again gives the same table. Each merge is written
    as a new version beside the last complete one, which stays readable and is
    where a rerun after a stop starts from. Returns the path of the new version.
    """
    lines, _ = ingest.boxscore_payloads(spark, root)
    versions = finished_folders(spark, table)
    stored = spark.read.parquet(f"{table}/{versions[-1]}") if versions else League(spark, root).raw.boxscores
    number = int(versions[-1].partition("-")[0]) + 1 if versions else 0
    path = f"{table}/{number:09d}-{uuid.uuid4().hex}"
    ingest.merge_refetches(stored, lines).write.parquet(path)
    return path


PRESETS = {"base": feature_jobs.base_features, "rated": feature_jobs.rated_features,
           "prior": lambda lg: feature_jobs.rated_features(lg, sub_by="prior", mode="prior"),
           "wide": feature_jobs.wide_features}


def publish_features(spark: SparkSession, root: str, out: str, preset: str = "base") -> BucketTable:
    """Bring the stored feature table up to date, with a report of the rows that changed.

    All seasons are computed in one pass; only those that differ from the stored
    table are written.
    """
    table = BucketTable(spark, os.path.join(out, f"features_{preset}"))
    changes = refresh_features(PRESETS[preset](League(spark, root)), table, uuid.uuid4().hex)
    _report(changes, os.path.join(out, "reports", f"features_{preset}_changes"))
    _report(quality.check_unique_keys(spark, root), os.path.join(out, "reports", "repeated_keys"))
    _report(quality.check_matchups(spark, root), os.path.join(out, "reports", "game_shapes"))
    return table


def publish_rating_links(spark: SparkSession, root: str, out: str) -> str:
    """Rating rows linked to players, with the name pairs that only folding links."""
    path = os.path.join(out, "rating_links")
    write_partitioned(ratings.player_rating_link_folded(spark, root), path, ["league_id", "target_season"])
    _report(ratings.folded_name_pairs(spark, root), os.path.join(out, "reports", "folded_name_pairs"))
    return path


def publish_score(spark: SparkSession, root: str, out: str, **bet) -> str:
    """One model's bets, with the team games left out because their points differ."""
    path = os.path.join(out, "score")
    _report(grading_jobs.score_model_mismatches(spark, root), os.path.join(out, "reports", "score_mismatches"))
    _report(grading_jobs.score_model(spark, root, **bet), path)
    return path


def publish_clean_odds(spark: SparkSession, root: str, out: str) -> str:
    """Clean lines by league and season, with pair and coverage reports."""
    path = os.path.join(out, "clean_odds")
    write_partitioned(odds.clean_odds(spark, root), path, ["league_id", "season"])
    _report(odds.check_odds_pairs(spark, root), os.path.join(out, "reports", "odds_pairs"))
    _report(odds.check_team_coverage(spark, root), os.path.join(out, "reports", "team_coverage"))
    return path


def run_model_report(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Features, models, predictions and the graded table, stage by stage.

    Each stage is skipped when its output is complete, so a stopped run
    resumes from the last finished stage.
    """
    lg = League(spark, root)
    feats = os.path.join(out, "inputs")
    if not stage_done(spark, feats):
        mlp_in = models.mlp_inputs(lg).select("game_id", "team_id", "split", F.col("z").alias("x"), "y")
        attn_in = models.attention_inputs(lg).select("game_id", "team_id", "split",
                                                     F.flatten("tokens").alias("x"), "y")
        both = (mlp_in.withColumn("kind", F.lit("mlp"))
                .unionByName(attn_in.withColumn("kind", F.lit("attention"))))
        write_partitioned(both, feats, ["kind"])
    preds = os.path.join(out, "predictions")
    if not stage_done(spark, preds):
        made = []
        for kind, cfg in (("mlp", MLP_DEFAULT), ("attention", ATTENTION_DEFAULT)):
            trained = models.fit(spark, root, [cfg])[0]
            store.save(spark, root, f"report_{kind}", trained)
            from tipoff.ml.train import predict
            rows = spark.read.parquet(feats).where((F.col("kind") == kind) & (F.col("split") == "test"))
            made.append(predict(rows, "x", trained).select(F.lit(kind).alias("model"), "game_id", "team_id",
                                                           F.col("y_hat").alias("predicted")))
        _report(made[0].unionByName(made[1]), preds)
    graded_path = os.path.join(out, "graded")
    if not stage_done(spark, graded_path):
        graded = grading.buffer_sweep(grading.game_pairs(aligned_rows(lg, spark.read.parquet(preds))), 2020)
        _report(graded, graded_path)
    return spark.read.parquet(graded_path)
