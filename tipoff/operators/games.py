"""Team-game operators: the current schedule, game counts, eligibility, pairing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff.functions.columns import home_flag, season_from_id
from tipoff.operators.dedupe import latest_per_key

TEAM_GAME_KEY = ("game_id", "team_id")
# Schedule columns carried by the current team-game table; team stat totals
# other than points are not used downstream and are never read.
TEAM_GAME_COLUMNS = ("game_id", "team_id", "league_id", "season_id", "team_abbreviation", "team_name",
                     "game_date", "matchup", "wl", "pts", "fetched_at")


def alias_map(team_aliases: DataFrame, used_by: str) -> DataFrame:
    """(league_id, alias) -> regular team_name for one side ('odds' or 'schedule')."""
    return (team_aliases.where(F.col("used_by") == used_by)
            .groupBy("league_id", "alias")
            .agg(F.min("team_name").alias("regular_name")))


def team_games(schedule: DataFrame, team_aliases: DataFrame | None = None) -> DataFrame:
    """One row per (game_id, team_id): the latest fetch, with season and home flag.

    With ``team_aliases``, a schedule name listed as a 'schedule' alias of its
    league is replaced by the regular name; other names stay as given.
    """
    tg = (latest_per_key(schedule, TEAM_GAME_KEY, ["fetched_at"], TEAM_GAME_COLUMNS)
          .withColumn("season", season_from_id("season_id"))
          .withColumn("home", home_flag("matchup")))
    if team_aliases is not None:
        names = alias_map(team_aliases, "schedule")
        tg = (tg.join(names, (tg.league_id == names.league_id) & (tg.team_name == names["alias"]), "left")
              .select(tg["*"], names.regular_name)
              .withColumn("team_name", F.coalesce("regular_name", "team_name"))
              .drop("regular_name"))
    return tg


def games_played_before(tg: DataFrame) -> DataFrame:
    """Add ``games_before``: the team's earlier games that season, by (date, game id).

    The window is partitioned by (season, team_id), so one group is one team's
    season, bounded by the length of a season whatever the data size.
    """
    w = Window.partitionBy("season", "team_id").orderBy("game_date", "game_id")
    return tg.withColumn("games_before", (F.row_number().over(w) - 1).cast("long"))


def game_shapes(tg: DataFrame, teams: Sequence[str] = ()) -> DataFrame:
    """Per game: team rows, distinct dates, least league and season, first date.

    ``teams`` names columns to return of the teams with the least and greatest
    team_id, as ``first`` and ``second``.

    ``dates`` is 1 when every row has the same date and 2 otherwise, from the
    least and greatest date; a distinct count would add a second shuffle.
    """
    return tg.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("team_rows"),
        F.when(F.min("game_date") == F.max("game_date"), F.lit(1)).otherwise(F.lit(2)).alias("dates"),
        F.min("league_id").alias("league_id"),
        F.min("season").alias("season"),
        F.min("game_date").alias("game_date"),
        F.min("games_before").alias("min_games_before") if "games_before" in tg.columns
        else F.lit(None).cast("long").alias("min_games_before"),
        *([F.min_by(F.struct(*teams), "team_id").alias("first"), F.max_by(F.struct(*teams), "team_id").alias("second")]
          if teams else []),
    )


def eligible_games(tg_with_counts: DataFrame, cutoff: int = 3, teams: Sequence[str] = ()) -> DataFrame:
    """Games with exactly two team rows on one date where both teams have more
    than ``cutoff`` earlier games, so a team's fifth game is its first eligible one.
    ``teams`` adds columns of both teams, see ``game_shapes``."""
    shapes = game_shapes(tg_with_counts, teams)
    return (shapes.where((F.col("team_rows") == 2) & (F.col("dates") == 1)
                         & (F.col("min_games_before") > cutoff))
            .select("game_id", "league_id", "season", "game_date", *(["first", "second"] if teams else [])))


def mirror_pairs(df: DataFrame, key: str = "game_id", order: str = "team_id",
                 payload: list[str] | None = None) -> DataFrame:
    """Mirror every two-row group of ``key`` into (row, other row) pairs.

    One aggregate per game takes the row count and the first and last row
    by ``order`` (``min_by``/``max_by``, combined map-side, so a dirty key
    with many rows never collects them in one task); groups of any size but
    two are dropped, and each game expands into both orders. One shuffle on
    ``key``, no self-join.
    """
    cols = payload or [c for c in df.columns if c != key]
    r = F.struct(*cols)
    grouped = (df.groupBy(key)
               .agg(F.count(F.lit(1)).alias("_n"), F.min_by(r, F.col(order)).alias("_a"),
                    F.max_by(r, F.col(order)).alias("_b"))
               .where(F.col("_n") == 2))
    both = grouped.select(key, F.explode(F.array(
        F.struct(F.col("_a").alias("own"), F.col("_b").alias("opp")),
        F.struct(F.col("_b").alias("own"), F.col("_a").alias("opp")))).alias("p"))
    return both.select(key, "p.own", "p.opp")


def pair_opponents(tg: DataFrame) -> DataFrame:
    """Two rows per two-team game: each team beside its opponent."""
    pairs = mirror_pairs(tg.select("game_id", "team_id", "home", "pts"))
    return pairs.select(
        "game_id",
        F.col("own.team_id").alias("team_id"),
        F.col("opp.team_id").alias("opp_team_id"),
        F.col("own.home").alias("home"),
        F.col("opp.home").alias("opp_home"),
        F.col("own.pts").alias("pts"),
        F.col("opp.pts").alias("opp_pts"),
    )


# Team totals averaged in the team form table.
TEAM_STATS = ("pts", "ast", "oreb", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "stl", "dreb", "blk", "tov")


def team_form(schedule: DataFrame) -> DataFrame:
    """Every team game with the team's season so far, as known the night before.

    Counts and means cover the team's games of that season on strictly earlier
    dates; a mean skips games without a value. Points allowed come from games
    with exactly two teams.
    """
    tg = (latest_per_key(schedule, TEAM_GAME_KEY, ["fetched_at"],
                         ["season_id", "game_date", "wl", "fetched_at", *TEAM_STATS])
          .withColumn("season", season_from_id("season_id")))
    game = Window.partitionBy("game_id")
    by_team = game.orderBy("team_id")
    other_pts = F.when(F.row_number().over(by_team) == 1, F.lead("pts").over(by_team)).otherwise(
        F.lag("pts").over(by_team))
    rows = tg.select("*", F.when(F.count("*").over(game) == 2, other_pts).alias("opp_pts"))
    before = (Window.partitionBy("season", "team_id").orderBy(F.unix_date("game_date"))
              .rangeBetween(Window.unboundedPreceding, -1))
    return rows.select(
        "game_id", "team_id", "season", "game_date",
        F.count("*").over(before).alias("prior_games"),
        F.count(F.when(F.col("wl") == "W", 1)).over(before).alias("prior_wins"),
        F.date_diff("game_date", F.max("game_date").over(before)).alias("rest_days"),
        *[F.avg(s).over(before).alias(f"{s}_avg") for s in (*TEAM_STATS, "opp_pts")])
