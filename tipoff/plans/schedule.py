"""Jobs over the team-game log: current schedule, game counts, eligibility,
pairing, splits, summaries, previews and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.functions.columns import season_from_id, season_split
from tipoff.operators import games, sampling, strengths
from tipoff.plans.common import League

SCHEDULE_COLUMNS = ["game_id", "team_id", "league_id", "season", "game_date", "team_name",
                    "team_abbreviation", "matchup", "home", "wl", "pts", "fetched_at"]


def load_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Current team-game table: latest fetch per team and game, season number,
    home flag and regular team name."""
    return League(spark, root).team_games(named=True).select(*SCHEDULE_COLUMNS)


def games_played_before(spark: SparkSession, root: str) -> DataFrame:
    """Per team game, the team's earlier games that season."""
    tg = games.games_played_before(League(spark, root).team_games())
    return tg.select("game_id", "team_id", "season", "game_date", "games_before")


def eligible_games(spark: SparkSession, root: str, cutoff: int = 3) -> DataFrame:
    """Games where both teams are past ``cutoff`` earlier games."""
    return games.eligible_games(games.games_played_before(League(spark, root).team_games()), cutoff)


def pair_opponents(spark: SparkSession, root: str) -> DataFrame:
    """Each two-team game mirrored into a row per team beside its opponent."""
    return games.pair_opponents(League(spark, root).team_games())


def assign_season_split(spark: SparkSession, root: str) -> DataFrame:
    """Train / dev / test label per league season."""
    schedule = League(spark, root).raw.schedule
    return (schedule.select("league_id", season_from_id("season_id").alias("season")).distinct()
            .withColumn("split", season_split("season")))


def season_summary(spark: SparkSession, root: str) -> DataFrame:
    """Games, teams, players, stat lines and date span per league season."""
    lg = League(spark, root)
    tg = lg.team_games()
    lines = lg.lines(("game_id", "team_id", "player_id", "min", "fetched_at")).where(F.col("min").isNotNull()).join(
        tg.select("game_id", "team_id", "league_id", "season").withColumnRenamed("league_id", "_tg_league"),
        ["game_id", "team_id"], "inner")
    per_lines = lines.groupBy(F.col("_tg_league").alias("league_id"), "season").agg(
        F.count_distinct("player_id").alias("players"), F.count(F.lit(1)).alias("stat_lines"))
    per_games = tg.groupBy("league_id", "season").agg(
        F.count_distinct("game_id").alias("games"), F.count_distinct("team_id").alias("teams"),
        F.min("game_date").alias("first_date"), F.max("game_date").alias("last_date"),
        F.max(F.year("game_date")).alias("season_year"))
    return (per_games.join(per_lines, ["league_id", "season"], "left")
            .select("league_id", "season", "games", "teams",
                    F.coalesce("players", F.lit(0)).cast("long").alias("players"),
                    F.coalesce("stat_lines", F.lit(0)).cast("long").alias("stat_lines"),
                    "first_date", "last_date", F.col("season_year").cast("int").alias("season_year")))


def approx_season_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct games and players per league season from HyperLogLog++
    sketches (relative standard deviation 1%), merged map-side, so the
    aggregate never keeps a set of ids per group."""
    lg = League(spark, root)
    tg = lg.team_games()
    lines = lg.lines(("game_id", "team_id", "player_id", "min", "fetched_at")).where(F.col("min").isNotNull()).join(
        tg.select("game_id", "team_id", F.col("league_id").alias("_tg_league"), "season"),
        ["game_id", "team_id"], "inner")
    players = lines.groupBy(F.col("_tg_league").alias("league_id"), "season").agg(
        F.approx_count_distinct("player_id", 0.01).alias("approx_players"))
    games_ = tg.groupBy("league_id", "season").agg(
        F.approx_count_distinct("game_id", 0.01).alias("approx_games"))
    return (games_.join(players, ["league_id", "season"], "left")
            .select("league_id", "season", F.col("approx_games").cast("double"),
                    F.coalesce("approx_players", F.lit(0)).cast("double").alias("approx_players")))


def build_team_form_features(spark: SparkSession, root: str) -> DataFrame:
    """Record, rest and average statistics of every team before each of its games."""
    return games.team_form(League(spark, root).raw.schedule)


def team_strength_forecast(spark: SparkSession, root: str, cutoff: int = 3) -> DataFrame:
    """Both teams' points of every eligible game, from team strengths as known the night before."""
    return strengths.strength_forecasts(games.games_played_before(League(spark, root).team_games()), cutoff)


def ordered_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` team games by date, game and team."""
    tg = League(spark, root).team_games()
    top = sampling.ordered_preview(tg.select("game_id", "team_id", "game_date", "team_name", "pts"),
                                   ["game_date", "game_id", "team_id"], n)
    return top.select("rank", "game_id", "team_id", "game_date", "team_name", "pts")


def sample_rows(spark: SparkSession, root: str, n: int = 1000, seed: int = 7) -> DataFrame:
    """A repeatable uniform sample of ``n`` team games."""
    tg = League(spark, root).team_games().select("game_id", "team_id", "game_date", "pts")
    return sampling.sample_rows(tg, ["game_id", "team_id"], n, seed)
