"""Quality jobs: repeated keys, game shapes and points reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tipoff.operators import checks
from tipoff.plans.common import League


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys with more than one row where one is expected, before and after
    taking the latest fetch."""
    lg = League(spark, root)
    return (checks.repeated_rows(lg.raw.schedule, ["game_id", "team_id"], "schedule")
            .unionByName(checks.repeated_rows(lg.raw.boxscores, ["game_id", "team_id", "player_id"], "boxscores"))
            .unionByName(checks.repeated_player_dates(lg.played(names=False)))
            .unionByName(checks.repeated_rating_names(lg.raw.ratings)))


def check_matchups(spark: SparkSession, root: str) -> DataFrame:
    """Games without two teams on one date; league seasons without a home row."""
    return checks.check_matchups(League(spark, root).team_games())


def reconcile_team_totals(spark: SparkSession, root: str) -> DataFrame:
    """Team games whose points differ from their players' points."""
    lg = League(spark, root)
    return checks.reconcile_team_totals(lg.team_games(), lg.lines(("game_id", "team_id", "player_id", "min", "pts", "fetched_at")))
