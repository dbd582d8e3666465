"""Ingest jobs: service payloads to typed lines and rows, and the merge of
re-fetched box scores into the current line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.functions.columns import BOX_STATS
from tipoff.operators.dedupe import latest_per_key
from tipoff.plans.common import League
from tipoff.sources import payloads as pl

BOX_LINE_COLUMNS = ["payload_id", "fetched_at", "game_id", "team_id", "player_id", "player_name",
                    "start_position", "comment", "min", *BOX_STATS]
GAMELOG_COLUMNS = ["payload_id", "fetched_at", "league_id", "season", "season_id", "game_id", "team_id",
                   "team_abbreviation", "team_name", "game_date", "matchup", "wl", "min", *BOX_STATS]
MERGED_COLUMNS = ["game_id", "team_id", "player_id", "player_name", "start_position", "min", *BOX_STATS,
                  "fetched_at", "source"]


def boxscore_payloads(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(lines, quarantine) of the box-score payloads."""
    parsed = pl.parse_payloads(League(spark, root).raw.payloads, pl.BOXSCORE_ENDPOINT)
    return pl.boxscore_lines(parsed), pl.quarantine(parsed)


def ingest_boxscore_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Typed player lines of every good box-score payload."""
    return boxscore_payloads(spark, root)[0].select(*BOX_LINE_COLUMNS)


def ingest_gamelog_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Typed team game rows of every good game-log payload."""
    parsed = pl.parse_payloads(League(spark, root).raw.payloads, pl.GAMELOG_ENDPOINT)
    return pl.gamelog_rows(parsed).select(*GAMELOG_COLUMNS)


def merge_refetches(table: DataFrame, fetched: DataFrame) -> DataFrame:
    """Latest line per (game, team, player) over the stored table and fetched
    payload lines; on equal fetch times the stored row wins. A stored table
    that already carries ``source`` keeps it, so merging the same payloads
    again changes nothing.

    Lines are dealt out by key before the latest are taken: combining them where
    they are read would sort all lines of an input file in memory."""
    cols = ["game_id", "team_id", "player_id", "player_name", "start_position", "min", *BOX_STATS, "fetched_at"]
    source = F.col("source") if "source" in table.columns else F.lit("table")
    stored = (table.select(*cols, source.alias("source"))
              .withColumn("start_position", F.when(F.col("start_position") != "", F.col("start_position")))
              .withColumn("_rank", F.lit(1)))
    new = fetched.select(*cols).withColumn("source", F.lit("payload")).withColumn("_rank", F.lit(0))
    key = ["game_id", "team_id", "player_id"]
    both = stored.unionByName(new).repartition(*key)
    return latest_per_key(both, key, ["fetched_at", "_rank"]).select(*MERGED_COLUMNS)


def upsert_boxscore_refetches(spark: SparkSession, root: str) -> DataFrame:
    """Current line table after merging the payloads' re-fetched lines."""
    lines, _ = boxscore_payloads(spark, root)
    box = League(spark, root).raw.boxscores
    typed = box.select(*[F.col(c).cast("double").alias(c) if c in BOX_STATS else F.col(c) for c in box.columns])
    return merge_refetches(typed, lines)
