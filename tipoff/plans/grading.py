"""Grading jobs: current forecasts, alignment with betting lines, game
reductions, backtests, hit rates, losses and the model leaderboard."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tipoff.operators import blending, grading
from tipoff.operators.lineups import SLOTS
from tipoff.plans.common import League
from tipoff.plans.features import base_features
from tipoff.plans.odds import clean_odds_full

log = logging.getLogger(__name__)

BETS = {"over/under": "total", "spread": "spread"}
CATEGORIES = ("open", "close")


def aligned_rows(lg: League, predictions: DataFrame | None = None) -> DataFrame:
    """Aligned (model, game, team) rows; ``predictions`` defaults to the
    current forecast log and may be any (model, game_id, team_id, predicted)."""
    if predictions is None:
        predictions = grading.forecast_predictions(lg.raw.forecasts)
    return grading.align_predictions(predictions, clean_odds_full(lg))


def pairs(lg: League, predictions: DataFrame | None = None) -> DataFrame:
    return grading.game_pairs(aligned_rows(lg, predictions))


def current_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """The forecast in force per model, team and game."""
    return grading.current_forecasts(League(spark, root).raw.forecasts)


def align_predictions_odds(spark: SparkSession, root: str) -> DataFrame:
    """Current forecasts beside actual points and complete lines."""
    return aligned_rows(League(spark, root)).drop("ml")


def game_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total line beside actual and predicted combined scores per game."""
    return grading.game_totals(pairs(League(spark, root)))


def game_margins(spark: SparkSession, root: str) -> DataFrame:
    """Line margin beside actual and predicted margins per game."""
    return grading.game_margins(pairs(League(spark, root)))


def backtest_totals(spark: SparkSession, root: str, season: int = 2020, buffer: float = 1.0) -> DataFrame:
    """Over/under bets on closing totals: won, lost and skipped per model."""
    return grading.backtest(pairs(League(spark, root)), "total", "close", buffer, season)


def backtest_spreads(spark: SparkSession, root: str, season: int = 2020, buffer: float = 1.0) -> DataFrame:
    """Spread bets on closing spreads: won, lost and skipped per model."""
    return grading.backtest(pairs(League(spark, root)), "spread", "close", buffer, season)


def backtest_buffer_sweep(spark: SparkSession, root: str, season: int = 2020) -> DataFrame:
    """Every model, market and line over a range of buffers."""
    return grading.buffer_sweep(pairs(League(spark, root)), season)


def backtest_hit_rates(spark: SparkSession, root: str, season: int = 2020) -> DataFrame:
    """Share of games on the right side of each line, without a buffer."""
    return grading.hit_rates(pairs(League(spark, root)), season)


def backtest_moneyline(spark: SparkSession, root: str) -> DataFrame:
    """Profit per model and season of one unit bet on each predicted winner."""
    return grading.moneyline_returns(grading.game_pairs(aligned_rows(League(spark, root)), "ml"))


def compare_with_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each model's error on totals and margins beside that of the opening and closing lines."""
    return grading.line_comparison(pairs(League(spark, root)))


def bet_sheet(spark: SparkSession, root: str, season: int = 2020, buffer: float = 1.0) -> DataFrame:
    """Bets each model recommends on opening lines, from what is known the night before."""
    lg = League(spark, root)
    return grading.bet_sheet(lg.raw.forecasts, clean_odds_full(lg), season, buffer)


def validate_score_args(bet: str, category: str, buffer: float) -> None:
    if bet not in BETS:
        raise ValueError(f"bet must be 'spread' or 'over/under', not {bet!r}")
    if category not in CATEGORIES:
        raise ValueError(f"category must be 'open' or 'close', not {category!r}")
    if buffer < 0:
        raise ValueError(f"buffer must not be negative, got {buffer}")


def score_model(spark: SparkSession, root: str, model: str = "attn_rated_h8_d2", bet: str = "over/under",
                category: str = "close", buffer: float = 1.0, season: int = 2020) -> DataFrame:
    """Bets won, lost and skipped for one model, bet type, line and buffer."""
    validate_score_args(bet, category, buffer)
    lg = League(spark, root)
    preds = grading.forecast_predictions(lg.raw.forecasts).where(F.col("model") == model)
    graded = grading.backtest(pairs(lg, preds), BETS[bet], category, buffer, season)
    return graded.select("model", F.lit(bet).alias("bet"), F.lit(category).alias("category"),
                         F.lit(float(buffer)).alias("buffer"), "won", "lost", "pushed")


def score_model_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Team games left out of scoring because schedule and odds points differ."""
    from tipoff.operators.checks import reconcile_points
    return reconcile_points(clean_odds_full(League(spark, root)))


def fixed_forecast_totals_backtest(spark: SparkSession, root: str, season: int = 2020,
                                   buffers: tuple[int, ...] = (0, 2, 10, 20, 48)) -> DataFrame:
    """Closing-total backtest of a stand-in forecast: 0.625 times the sum of
    the lineup's live scoring rates."""
    lg = League(spark, root)
    feats = base_features(lg).where(F.col("season") == season)
    forecast = F.lit(0.625) * sum((F.col(f"this_{s.lower()}.pts") for s in SLOTS), F.lit(0.0))
    rows = feats.select("game_id", "team_id", "team_pts", forecast.alias("forecast"))
    lines = clean_odds_full(lg).where(F.col("ou_close").isNotNull()).select("game_id", "team_id", "ou_close")
    joined = rows.join(lines, ["game_id", "team_id"], "inner")
    r = F.struct("team_id", "team_pts", "forecast", "ou_close")
    games_ = (joined.groupBy("game_id")
              .agg(F.count(F.lit(1)).alias("_n"), F.min_by(r, F.col("team_id")).alias("a"),
                   F.max_by(r, F.col("team_id")).alias("b"))
              .where(F.col("_n") == 2)
              .select(F.col("a.ou_close").alias("line"),
                      (F.col("a.team_pts") + F.col("b.team_pts")).cast("double").alias("actual"),
                      (F.col("a.forecast") + F.col("b.forecast")).alias("predicted")))
    graded = (games_.withColumn("buffer", F.explode(F.array(*[F.lit(b) for b in buffers])))
              .withColumn("outcome", grading.bet_outcome(F.col("line"), F.col("actual"), F.col("predicted"),
                                                         F.col("buffer").cast("double"))))
    return graded.groupBy("buffer").agg(
        F.count_if(F.col("outcome") == "won").alias("won"),
        F.count_if(F.col("outcome") == "lost").alias("lost"),
        F.count_if(F.col("outcome") == "pushed").alias("pushed")).select(
        F.col("buffer").cast("int").alias("buffer"), "won", "lost", "pushed")


def _forecast_vs_actual(lg: League) -> DataFrame:
    cur = grading.current_forecasts(lg.raw.forecasts).where(F.col("predicted_pts").isNotNull())
    tg = lg.team_games().where(F.col("pts").isNotNull()).select("game_id", "team_id", "season", "pts")
    return cur.join(tg, ["game_id", "team_id"], "inner").withColumn("e", F.col("predicted_pts") - F.col("pts"))


def smooth_l1(e: F.Column) -> F.Column:
    return F.when(F.abs(e) < 1, e * e / 2).otherwise(F.abs(e) - 0.5)


def regression_losses(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute and smooth absolute error per model and season."""
    rows = _forecast_vs_actual(League(spark, root))
    return rows.groupBy("model", "season").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs("e")).alias("l1"), F.avg(smooth_l1(F.col("e"))).alias("smooth_l1"))


def paired_game_losses(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute error of game totals and margins per model and season."""
    rows = _forecast_vs_actual(League(spark, root))
    r = F.struct("team_id", "season", "pts", "predicted_pts")
    g = (rows.groupBy("model", "game_id")
         .agg(F.count(F.lit(1)).alias("_n"), F.min_by(r, F.col("team_id")).alias("a"),
              F.max_by(r, F.col("team_id")).alias("b"))
         .where(F.col("_n") == 2))
    ou = F.abs((F.col("a.predicted_pts") + F.col("b.predicted_pts")) - (F.col("a.pts") + F.col("b.pts")))
    sp = F.abs((F.col("b.pts") - F.col("a.pts")) - (F.col("b.predicted_pts") - F.col("a.predicted_pts")))
    return g.groupBy("model", F.col("a.season").alias("season")).agg(
        F.count(F.lit(1)).alias("games"), F.avg(ou).alias("ou_loss"), F.avg(sp).alias("spread_loss"))


def blend_weights(spark: SparkSession, root: str, season: int = 2019) -> DataFrame:
    """Weight of each model in the blend fitted on ``season``."""
    weights = blending.fit_weights(_forecast_vs_actual(League(spark, root)).where(F.col("season") == season))
    return spark.createDataFrame(list(weights.items()), "model string, weight double")


def blend_forecasts(spark: SparkSession, root: str, season: int = 2020) -> DataFrame:
    """All models' forecasts of a season as one, weighted by the season before.

    The weights are logged; ``blend_weights`` returns them as a table.
    """
    rows = _forecast_vs_actual(League(spark, root))
    weights = blending.fit_weights(rows.where(F.col("season") == season - 1))
    for model, weight in weights.items():
        log.info("weight of %s: %.4f", model, weight)
    return blending.blend(rows.where(F.col("season") == season), weights)


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Models ranked per season by error, with closing-total betting results."""
    lg = League(spark, root)
    aligned = aligned_rows(lg)
    per_rows = aligned.groupBy("model", "season").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("l1"))
    p = grading.game_pairs(aligned)
    bets = grading.market_rows(p).where((F.col("market") == "total") & (F.col("line") == "close"))
    graded = bets.withColumn("outcome", grading.bet_outcome(F.col("line_value"), F.col("actual"),
                                                            F.col("predicted"), F.lit(1.0)))
    graded = graded.withColumn("_ok", grading.hit_correct(F.col("market"), F.col("line_value"), F.col("actual"),
                                                          F.col("predicted")).cast("int"))
    per_games = graded.groupBy("model", "season").agg(
        F.count_if(F.col("outcome") == "won").alias("won"),
        F.count_if(F.col("outcome") == "lost").alias("lost"),
        F.count_if(F.col("outcome") == "pushed").alias("pushed"),
        F.avg("_ok").alias("hit_rate"))
    out = per_rows.join(per_games, ["model", "season"], "left")
    w = Window.partitionBy("season").orderBy("l1")
    return out.select("model", "season", "rows", "l1",
                      F.coalesce("won", F.lit(0)).cast("long").alias("won"),
                      F.coalesce("lost", F.lit(0)).cast("long").alias("lost"),
                      F.coalesce("pushed", F.lit(0)).cast("long").alias("pushed"),
                      "hit_rate", F.rank().over(w).cast("int").alias("rank"))
