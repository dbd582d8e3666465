"""Odds jobs: dates, names, pick'em cells, pairing, decoding, clean lines and
their reconciliation with the schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.operators import checks, odds
from tipoff.operators.odds import CLEAN_ODDS_COLUMNS
from tipoff.plans.common import League


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return League(spark, root).raw.odds_lines


def infer_odds_dates(spark: SparkSession, root: str) -> DataFrame:
    """Full date of every odds row, the year inferred from season and January."""
    return odds.infer_odds_dates(_lines(spark, root)).select("source_file", "row_idx", "season", "game_date")


def canonicalize_teams(spark: SparkSession, root: str) -> DataFrame:
    """Regular team name of every odds row's alias (null when unknown)."""
    lg = League(spark, root)
    return odds.canonicalize_teams(lg.raw.odds_lines, lg.raw.team_aliases).select(
        "source_file", "row_idx", "team", "team_name")


def normalize_pickem(spark: SparkSession, root: str) -> DataFrame:
    """Opening and closing cells as numbers, pick'em as 0."""
    return odds.normalize_pickem(_lines(spark, root)).select("source_file", "row_idx", "open_value",
                                                             "close_value")


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    return odds.odds_pairs(odds.normalize_pickem(odds.infer_odds_dates(_lines(spark, root))))


def pair_odds_rows(spark: SparkSession, root: str) -> DataFrame:
    """Adjacent rows paired into games with home and away rows."""
    return (_pairs(spark, root).where("has_sides")
            .select("source_file", "pair_no", F.col("home.row_idx").alias("home_row_idx"),
                    F.col("away.row_idx").alias("away_row_idx")))


def decode_total_spread(spark: SparkSession, root: str) -> DataFrame:
    """Game total and spread of each pair, for open and close."""
    return (odds.decode_total_spread(_pairs(spark, root)).where("has_sides")
            .select("source_file", "pair_no", "ou_open", "spread_open", "ou_close", "spread_close"))


def sign_spreads(spark: SparkSession, root: str) -> DataFrame:
    """Signed spreads of both teams of each pair: favourite negative."""
    return (odds.sign_spreads(odds.decode_total_spread(_pairs(spark, root)))
            .select("source_file", "row_idx", "side", "is_favorite", "spread_open", "spread_close"))


def clean_odds_full(lg: League) -> DataFrame:
    return odds.clean_odds(lg.raw.odds_lines, lg.raw.team_aliases, lg.team_games(named=True))


def clean_odds(spark: SparkSession, root: str) -> DataFrame:
    """One clean line row per scheduled team game."""
    return clean_odds_full(League(spark, root)).select(*CLEAN_ODDS_COLUMNS)


def attach_schedule_ids(spark: SparkSession, root: str) -> DataFrame:
    """The odds row (file, row) matched to every scheduled team game."""
    return clean_odds_full(League(spark, root)).select("game_id", "team_id", "source_file", "row_idx")


def check_odds_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Unpaired rows, pairs on two dates and pairs without sides."""
    return checks.check_odds_pairs(_pairs(spark, root))


def check_team_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Teams without matched odds in a league season that has a workbook."""
    lg = League(spark, root)
    return checks.check_team_coverage(clean_odds_full(lg), lg.raw.odds_lines)


def reconcile_points(spark: SparkSession, root: str) -> DataFrame:
    """Matched team games whose schedule and odds points differ."""
    return checks.reconcile_points(clean_odds_full(League(spark, root)))


def approx_line_error_quantiles(spark: SparkSession, root: str,
                                quantiles: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9)) -> DataFrame:
    """Quantiles of (actual game total - closing total) per league season.

    ``percentile_approx`` keeps a bounded-size summary per group (accuracy
    10,000, rank error at most n / 10,000), merged across tasks.
    """
    clean = clean_odds_full(League(spark, root)).where(
        F.col("ou_close").isNotNull() & F.col("schedule_pts").isNotNull())
    r = F.struct("team_id", "ou_close", "schedule_pts", "league_id", "season")
    games_ = (clean.groupBy("game_id").agg(F.count(F.lit(1)).alias("_n"), F.min_by(r, F.col("team_id")).alias("a"),
                                           F.max_by(r, F.col("team_id")).alias("b"))
              .where(F.col("_n") == 2)
              .select(F.col("a.league_id").alias("league_id"), F.col("a.season").alias("season"),
                      ((F.col("a.schedule_pts") + F.col("b.schedule_pts")) - F.col("a.ou_close")).alias("error")))
    qs = list(quantiles)
    agg = games_.groupBy("league_id", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.percentile_approx("error", qs, 10000).alias("_values"))
    return (agg.select("league_id", "season", "games",
                       F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                              F.col("_values").alias("value"))).alias("p"))
            .select("league_id", "season", F.col("p.q").alias("q"), F.col("p.value").cast("double").alias("value"),
                    F.col("games").cast("long").alias("games")))
