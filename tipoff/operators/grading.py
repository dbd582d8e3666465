"""Forecasts against betting lines: alignment, game reductions, backtests.

Everything is keyed by (model, game_id): a game's two team rows are reduced
with a grouped aggregate (first and second by team_id), then buffers are
expanded per game row with a generator, so one pass of the aligned rows feeds
every market, line and buffer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.operators.dedupe import latest_per_key

FORECAST_KEY = ("model", "game_id", "team_id")
TOTAL_BUFFERS = list(range(0, 49, 2))
SPREAD_BUFFERS = list(range(0, 29, 2))


def current_forecasts(forecasts: DataFrame) -> DataFrame:
    """The forecast in force per (model, game, team): latest issued_at, then
    greatest forecast_id; a null latest value stays null."""
    return latest_per_key(forecasts, FORECAST_KEY, ["issued_at", "forecast_id"]).select(
        "model", "game_id", "team_id", "forecast_id", "predicted_pts", "issued_at")


def align_predictions(predictions: DataFrame, clean: DataFrame) -> DataFrame:
    """Join (model, game_id, team_id, predicted) to complete clean lines.

    Keeps team games whose schedule points equal the odds points; ``clean``
    is the output of ``clean_odds`` (with ``schedule_pts``).
    """
    complete = clean.where(F.col("pts").isNotNull() & F.col("ml").isNotNull()
                           & F.col("ou_open").isNotNull() & F.col("ou_close").isNotNull()
                           & F.col("spread_open").isNotNull() & F.col("spread_close").isNotNull()
                           & F.col("league_id").isNotNull() & F.col("season").isNotNull()
                           & F.col("team_name").isNotNull() & F.col("game_date").isNotNull())
    agreed = complete.where(F.col("schedule_pts") == F.col("pts"))
    return (predictions.where(F.col("predicted").isNotNull())
            .join(agreed, ["game_id", "team_id"], "inner")
            .select("model", "game_id", "team_id", "season",
                    F.col("schedule_pts").cast("int").alias("actual"), "predicted",
                    "ou_open", "ou_close", "spread_open", "spread_close", "ml"))


def forecast_predictions(forecasts: DataFrame) -> DataFrame:
    return current_forecasts(forecasts).select(
        "model", "game_id", "team_id", F.col("predicted_pts").alias("predicted"))


def game_pairs(aligned: DataFrame, *extra: str) -> DataFrame:
    """Per (model, game) with both team rows: ``first`` and ``second`` by team_id,
    each with the ``extra`` columns too."""
    r = F.struct("team_id", "season", "actual", "predicted", "ou_open", "ou_close",
                 "spread_open", "spread_close", *extra)
    return (aligned.groupBy("model", "game_id")
            .agg(F.count(F.lit(1)).alias("_n"), F.min_by(r, F.col("team_id")).alias("first"),
                 F.max_by(r, F.col("team_id")).alias("second"))
            .where(F.col("_n") == 2).drop("_n"))


def game_totals(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "model", "game_id", F.col("first.season").alias("season"),
        F.col("first.ou_open").alias("line_open"), F.col("first.ou_close").alias("line_close"),
        (F.col("first.actual") + F.col("second.actual")).cast("long").alias("actual_total"),
        (F.col("first.predicted") + F.col("second.predicted")).alias("predicted_total"))


def game_margins(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "model", "game_id", F.col("first.season").alias("season"),
        ((F.col("second.spread_open") - F.col("first.spread_open")) / F.lit(-2.0)).alias("line_open"),
        ((F.col("second.spread_close") - F.col("first.spread_close")) / F.lit(-2.0)).alias("line_close"),
        (F.col("second.actual") - F.col("first.actual")).cast("long").alias("actual_margin"),
        (F.col("second.predicted") - F.col("first.predicted")).alias("predicted_margin"))


def market_rows(pairs: DataFrame) -> DataFrame:
    """One row per (model, game, market, line kind) with line, actual, predicted.

    Totals and margins come from the same pair row in one projection.
    """
    f, s = "first", "second"
    actual_total = (F.col(f"{f}.actual") + F.col(f"{s}.actual")).cast("double")
    predicted_total = F.col(f"{f}.predicted") + F.col(f"{s}.predicted")
    actual_margin = (F.col(f"{s}.actual") - F.col(f"{f}.actual")).cast("double")
    predicted_margin = F.col(f"{s}.predicted") - F.col(f"{f}.predicted")

    def entry(market, kind, line, actual, predicted):
        return F.struct(F.lit(market).alias("market"), F.lit(kind).alias("line"),
                        line.alias("line_value"), actual.alias("actual"),
                        predicted.alias("predicted"))

    def margin_line(kind):
        return (F.col(f"{s}.spread_{kind}") - F.col(f"{f}.spread_{kind}")) / F.lit(-2.0)

    markets = F.array(
        entry("total", "open", F.col(f"{f}.ou_open"), actual_total, predicted_total),
        entry("total", "close", F.col(f"{f}.ou_close"), actual_total, predicted_total),
        entry("spread", "open", margin_line("open"), actual_margin, predicted_margin),
        entry("spread", "close", margin_line("close"), actual_margin, predicted_margin))
    return (pairs.select("model", "game_id", F.col(f"{f}.season").alias("season"),
                         F.explode(markets).alias("r"))
            .select("model", "game_id", "season", "r.*"))


def bet_outcome(line, actual, predicted, buffer):
    """'won', 'lost' or 'pushed' (no bet).

    Over (or long) when predicted - buffer > line, won if actual > line; under
    (or short) when predicted + buffer < line, won if actual < line. A bet
    whose actual lands on the line is lost.
    """
    over = (predicted - buffer) > line
    under = (predicted + buffer) < line
    won = (over & (actual > line)) | (under & (actual < line))
    return F.when(~(over | under), F.lit("pushed")).when(won, F.lit("won")).otherwise(F.lit("lost"))


def _counts(outcome_col: str = "outcome"):
    return [F.count(F.lit(1)).alias("games"),
            F.count_if(F.col(outcome_col) == "won").alias("won"),
            F.count_if(F.col(outcome_col) == "lost").alias("lost"),
            F.count_if(F.col(outcome_col) == "pushed").alias("pushed")]


def backtest(pairs: DataFrame, market: str, line: str, buffer: float, season: int | None) -> DataFrame:
    """Per model: games, won, lost, pushed for one market, line kind and buffer."""
    rows = market_rows(pairs).where((F.col("market") == market) & (F.col("line") == line))
    if season is not None:
        rows = rows.where(F.col("season") == season)
    graded = rows.withColumn("outcome", bet_outcome(F.col("line_value"), F.col("actual"),
                                                    F.col("predicted"), F.lit(float(buffer))))
    return graded.groupBy("model").agg(*_counts())


def buffer_sweep(pairs: DataFrame, season: int | None = 2020,
                 total_buffers: Sequence[int] = TOTAL_BUFFERS,
                 spread_buffers: Sequence[int] = SPREAD_BUFFERS) -> DataFrame:
    """Grade every model, market and line over a range of buffers in one pass."""
    rows = market_rows(pairs)
    if season is not None:
        rows = rows.where(F.col("season") == season)
    buffers = F.when(F.col("market") == "total", F.array(*[F.lit(b) for b in total_buffers])) \
        .otherwise(F.array(*[F.lit(b) for b in spread_buffers]))
    graded = (rows.withColumn("buffer", F.explode(buffers))
              .withColumn("outcome", bet_outcome(F.col("line_value"), F.col("actual"),
                                                 F.col("predicted"), F.col("buffer").cast("double"))))
    agg = graded.groupBy("model", "market", "line", "buffer").agg(*_counts())
    return agg.select(
        "model", "market", "line", F.col("buffer").cast("int").alias("buffer"), "won", "lost", "pushed",
        F.when(F.col("won") + F.col("lost") == 0, F.lit(0.0))
        .otherwise(F.col("won") / (F.col("won") + F.col("lost"))).alias("win_pct"),
        (F.col("pushed") / F.col("games")).alias("push_pct"))


def hit_correct(market, line, actual, predicted):
    m = F.bround(predicted, 0)
    total_ok = ((m < line) & (actual <= line)) | ((m > line) & (actual >= line)) | (m == line)
    spread_ok = ((m > line) & (actual > line)) | ((m < line) & (actual < line)) | (m == line)
    return F.when(market == "total", total_ok).otherwise(spread_ok)


def hit_rates(pairs: DataFrame, season: int | None = 2020) -> DataFrame:
    """Share of games where the rounded forecast sits on the right side of the line."""
    rows = market_rows(pairs)
    if season is not None:
        rows = rows.where(F.col("season") == season)
    ok = hit_correct(F.col("market"), F.col("line_value"), F.col("actual"), F.col("predicted"))
    return (rows.withColumn("_ok", ok.cast("int"))
            .groupBy("model", "market", "line")
            .agg(F.count(F.lit(1)).alias("games"), F.avg("_ok").alias("hit_rate")))


def moneyline_returns(pairs: DataFrame) -> DataFrame:
    """Result of betting one unit per game on the team predicted to score more.

    A game without a favourite in the prediction, or whose chosen team has no
    moneyline (0), gets no bet. A drawn game returns the stake.
    """
    first, second = F.col("first"), F.col("second")
    chosen = (F.when(first["predicted"] > second["predicted"], F.struct(
                  first["ml"].alias("ml"), (first["actual"] - second["actual"]).alias("lead")))
              .when(second["predicted"] > first["predicted"], F.struct(
                  second["ml"].alias("ml"), (second["actual"] - first["actual"]).alias("lead"))))
    bets = pairs.select("model", first["season"].alias("season"), chosen.alias("bet")).select(
        "model", "season", "bet.lead", F.when(F.col("bet.ml") != 0, F.col("bet.ml")).alias("ml"))
    win = F.when(F.col("ml") > 0, F.col("ml") / 100).otherwise(100 / -F.col("ml"))
    profit = F.when(F.col("lead") > 0, win).when(F.col("lead") < 0, F.lit(-1.0)).otherwise(F.lit(0.0))
    graded = bets.groupBy("model", "season").agg(
        F.count("*").alias("games"), F.count("ml").alias("bets"),
        F.count_if(F.col("ml").isNotNull() & (F.col("lead") > 0)).alias("won"),
        F.count_if(F.col("ml").isNotNull() & (F.col("lead") < 0)).alias("lost"),
        F.coalesce(F.sum(F.when(F.col("ml").isNotNull(), profit)), F.lit(0.0)).alias("profit"))
    return graded.withColumn("roi", F.when(F.col("bets") > 0, F.col("profit") / F.col("bets")).otherwise(F.lit(0.0)))


def line_comparison(pairs: DataFrame) -> DataFrame:
    """Mean error of each model beside that of the betting line, over the same games.

    ``lead`` is how much closer the model comes on average and ``lead_se`` its
    standard error over games, null for a single game.
    """
    errors = market_rows(pairs).select(
        "model", "season", "market", "line",
        F.abs(F.col("predicted") - F.col("actual")).alias("model_error"),
        F.abs(F.col("line_value") - F.col("actual")).alias("line_error"))
    lead = F.col("line_error") - F.col("model_error")
    return errors.groupBy("model", "season", "market", "line").agg(
        F.count("*").alias("games"), F.avg("model_error").alias("model_l1"), F.avg("line_error").alias("line_l1"),
        F.count_if(lead > 0).alias("closer"), F.avg(lead).alias("lead"),
        (F.stddev_samp(lead) / F.sqrt(F.count("*"))).alias("lead_se"))


def bet_sheet(forecasts: DataFrame, clean: DataFrame, season: int, buffer: float) -> DataFrame:
    """Bets on the opening lines of a season, from forecasts issued before the day of the game (UTC).

    ``clean`` is the output of ``clean_odds``. Only its opening lines are read,
    never points or closing lines. A model whose latest forecast in time is
    null for either team makes no bet on that game.
    """
    team = F.struct("team_id", "ou_open", "spread_open")
    low, high = F.col("low"), F.col("high")
    games = (clean.where(F.col("season") == season).groupBy("game_id")
             .agg(F.count("*").alias("teams"), F.min("game_date").alias("game_date"),
                  F.max("game_date").alias("last_date"), F.count("ou_open").alias("totals"),
                  F.count("spread_open").alias("spreads"), F.min_by(team, "team_id").alias("low"),
                  F.max_by(team, "team_id").alias("high"))
             .where("teams = 2 AND totals = 2 AND spreads = 2 AND game_date = last_date")
             .select("game_id", "game_date", low["team_id"].alias("low_id"), high["team_id"].alias("high_id"),
                     low["ou_open"].alias("total_line"),
                     ((high["spread_open"] - low["spread_open"]) / -2).alias("spread_line")))
    in_time = F.unix_micros("issued_at") < F.unix_date("game_date").cast("long") * 86_400_000_000
    issued = F.struct("issued_at", "forecast_id", "predicted_pts")
    predicted = (forecasts.join(games, "game_id").where(in_time)
                 .groupBy("model", *games.columns)
                 .agg(*[F.max(F.when(F.col("team_id") == F.col(f"{side}_id"), issued))["predicted_pts"].alias(side)
                        for side in ("low", "high")])
                 .where("low IS NOT NULL AND high IS NOT NULL"))
    markets = F.array(
        F.struct(F.lit("total").alias("market"), F.lit("over").alias("above"), F.lit("under").alias("below"),
                 F.col("total_line").alias("line"), (low + high).alias("predicted")),
        F.struct(F.lit("spread").alias("market"), F.col("high_id").cast("string").alias("above"),
                 F.col("low_id").cast("string").alias("below"), F.col("spread_line").alias("line"),
                 (high - low).alias("predicted")))
    line, forecast = F.col("line"), F.col("predicted")
    return (predicted.select("model", "game_id", "game_date", F.inline(markets))
            .where((forecast - buffer > line) | (forecast + buffer < line))
            .select("model", "game_id", "market", "game_date",
                    F.when(forecast > line, F.col("above")).otherwise(F.col("below")).alias("pick"),
                    "line", "predicted", F.abs(forecast - line).alias("edge")))
