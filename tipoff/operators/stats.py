"""Player lines and point-in-time player form.

The season-to-date windows are partitioned by (season, player_id) and ordered
by the game date as a day number, so one window group is one player's season:
at most one row per calendar day of a season, however large the league grows.
All fourteen sums share one window spec, hence one sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff.functions.columns import (RATE_STATS, clock_malformed, clock_to_seconds, per48)
from tipoff.operators.dedupe import latest_per_key

LINE_KEY = ("game_id", "team_id", "player_id")
# Box-score columns carried by the current line table; team abbreviation,
# city and the free-text comment (sometimes long) are never read.
LINE_COLUMNS = ("game_id", "team_id", "player_id", "league_id", "player_name", "start_position", "min",
                "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast", "stl", "blk", "tov",
                "pf", "pts", "plus_minus", "fetched_at")


# Columns the point-in-time form needs: identity, position, clock and the
# thirteen rate stats.
FORM_COLUMNS = ("game_id", "team_id", "player_id", "player_name", "start_position", "min",
                *RATE_STATS, "fetched_at")


def current_lines(boxscores: DataFrame, columns=LINE_COLUMNS) -> DataFrame:
    """Latest fetch per (game_id, team_id, player_id), with seconds and a
    ``malformed`` flag for clock text of another shape. ``columns`` are the
    box-score columns carried (and read from the scan)."""
    return (latest_per_key(boxscores, LINE_KEY, ["fetched_at"], columns)
            .withColumn("seconds", clock_to_seconds("min"))
            .withColumn("malformed", clock_malformed("min")))


def dated_lines(lines: DataFrame, tg: DataFrame) -> DataFrame:
    """Attach league, game_date and season from the team game; lines without one go."""
    dates = tg.select("game_id", "team_id", "league_id", "game_date", "season")
    return lines.drop("league_id").join(dates, ["game_id", "team_id"], "inner")


def played_lines(boxscores: DataFrame, tg: DataFrame, columns=FORM_COLUMNS) -> DataFrame:
    """Current, dated lines of players who played (clock M:SS, 0:00 included).

    Lines are dealt out by team game, so that finding the latest ones and their
    dates takes one shuffle of them; nearly all lines are fetched only once.
    """
    lines = current_lines(boxscores.repartition("game_id", "team_id"), columns).where(F.col("seconds").isNotNull())
    return dated_lines(lines, tg)


def _season_window(frame_end: int):
    return (Window.partitionBy("season", "player_id")
            .orderBy(F.unix_date("game_date"))
            .rangeBetween(Window.unboundedPreceding, frame_end))


def _sum_as_long(c: str, w) -> F.Column:
    return F.coalesce(F.sum(F.coalesce(F.col(c), F.lit(0))).over(w), F.lit(0)).cast("long")


def running_player_totals(played: DataFrame) -> DataFrame:
    """Season-to-date totals through each line's date, same-date lines included."""
    w = _season_window(0)
    return played.select("*", _sum_as_long("seconds", w).alias("total_seconds"),
                         *[_sum_as_long(s, w).alias(f"total_{s}") for s in RATE_STATS])


def with_prior_form(played: DataFrame) -> DataFrame:
    """Add ``prior_seconds`` and ``{stat}_per48`` from strictly earlier dates of
    the season, any team; a line never sees its own date.

    All sums go into one projection (one Window operator), then the rates
    into a second; chained ``withColumn`` calls would multiply planning work.
    """
    return with_rates(with_prior_sums(played))


def with_prior_sums(played: DataFrame) -> DataFrame:
    """Add the sums that the rates of ``with_prior_form`` are made of; whole numbers take less room in a shuffle."""
    w = _season_window(-1)
    return played.select("*", _sum_as_long("seconds", w).alias("prior_seconds"),
                         *[_sum_as_long(s, w).alias(f"_prior_{s}") for s in RATE_STATS])


def with_rates(sums: DataFrame) -> DataFrame:
    """Put ``{stat}_per48`` in place of the sums of ``with_prior_sums``."""
    rates = [per48(F.col(f"_prior_{s}"), F.col("prior_seconds")).alias(f"{s}_per48") for s in RATE_STATS]
    return sums.select(*[c for c in sums.columns if not c.startswith("_prior_")], *rates)


def form_before(played: DataFrame, asked: DataFrame) -> DataFrame:
    """The rows of ``asked`` (season, player_id, game_date and any others) with the player's form
    from strictly earlier dates of the season.

    The asked dates join the player's lines as lines without any playing time,
    which change no sum, so that one window answers for all dates.
    """
    lines = played.select("season", "player_id", "game_date", "seconds", *RATE_STATS, F.lit(False).alias("_asked"))
    both = lines.unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    return with_prior_form(both).where("_asked").select(*asked.columns, "prior_seconds", *RATE_COLUMNS)


RATE_COLUMNS = [f"{s}_per48" for s in RATE_STATS]


def _rates_from_totals(df: DataFrame, seconds_col: str) -> list:
    return [per48(F.col(f"_t_{s}"), F.col(seconds_col)).alias(f"{s}_per48") for s in RATE_STATS]


def player_stats_asof(played: DataFrame, as_of: dt.date, season: int) -> DataFrame:
    """Each player's season form from lines of ``season`` dated before ``as_of``."""
    before = played.where((F.col("season") == season) & (F.col("game_date") < F.lit(as_of)))
    agg = before.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("seconds").cast("long").alias("prior_seconds"),
        *[F.sum(F.coalesce(F.col(s), F.lit(0))).cast("long").alias(f"_t_{s}") for s in RATE_STATS])
    return agg.select("player_id", F.lit(as_of).alias("as_of"), "games", "prior_seconds",
                      *_rates_from_totals(agg, "prior_seconds"))


def player_season_rates(played: DataFrame) -> DataFrame:
    """Full-season per-48 rates per (season, player_id), across teams."""
    agg = played.groupBy("season", "player_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("seconds").cast("long").alias("seconds"),
        *[F.sum(F.coalesce(F.col(s), F.lit(0))).cast("long").alias(f"_t_{s}") for s in RATE_STATS])
    return agg.select("season", "player_id", "games", "seconds",
                      *_rates_from_totals(agg, "seconds"))


def player_calendar(played: DataFrame) -> DataFrame:
    """Dense (league, season, day, player) form as of the night before each day.

    Days span the league season's first to last played date. Form only changes
    after a game day, so the running totals are taken over game days, plus one
    mark before the season's first day and one on its last. Each of these rows
    then spreads over the days since the row before it.
    """
    daily = played.groupBy("league_id", "season", "player_id", "game_date").agg(
        F.sum("seconds").cast("long").alias("_d_seconds"),
        *[F.sum(F.coalesce(F.col(s), F.lit(0))).cast("long").alias(f"_d_{s}") for s in RATE_STATS])
    bounds = daily.groupBy("league_id", "season").agg(
        F.min("game_date").alias("_lo"), F.max("game_date").alias("_hi"))
    players = daily.select("league_id", "season", "player_id").distinct()
    marks = players.join(bounds, ["league_id", "season"]).select(
        "league_id", "season", "player_id", F.explode(F.array(F.date_sub("_lo", 1), F.col("_hi"))).alias("game_date"))
    days = daily.withColumn("_mark", F.lit(0)).unionByName(
        marks.withColumn("_mark", F.lit(1)), allowMissingColumns=True)
    order = Window.partitionBy("league_id", "season", "player_id").orderBy("game_date", "_mark")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    spans = days.select(
        "league_id", "season", "player_id", F.lag("game_date").over(order).alias("_since"), "game_date",
        F.coalesce(F.sum("_d_seconds").over(before), F.lit(0)).cast("long").alias("prior_seconds"),
        *[F.coalesce(F.sum(f"_d_{s}").over(before), F.lit(0)).cast("long").alias(f"_t_{s}") for s in RATE_STATS])
    rated = spans.where("_since < game_date").select(
        "league_id", "season", "player_id", "_since", "game_date", "prior_seconds",
        *_rates_from_totals(spans, "prior_seconds"))
    return rated.select(
        "league_id", "season", F.explode(F.sequence(F.date_add("_since", 1), F.col("game_date"))).alias("calendar_date"),
        "player_id", "prior_seconds", *RATE_COLUMNS)


def player_crosswalk(played: DataFrame) -> DataFrame:
    """Distinct (league_id, season, player_id, player_name) among played lines."""
    return played.select("league_id", "season", "player_id", "player_name").distinct()
