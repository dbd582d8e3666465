"""Points forecast from team strengths, adjusted for opponents and fitted anew every day.

A team's points are a base, a bonus at home, the team's attack and the
opponent's defence. This is the plain forecast that player-based models have to beat.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.session import ship_with_tasks

ship_with_tasks(__name__)

HOME_PENALTY = 1.0
TEAM_PENALTY = 10.0
TOLERANCE = 1e-12
FORECASTS = "game_id long, team_id long, season int, game_date date, prior_games long, predicted_pts double"


def expected_points(strengths: np.ndarray, team: np.ndarray, opponent: np.ndarray, home: np.ndarray) -> np.ndarray:
    """``strengths`` holds the base, the home bonus, every team's attack, then every team's defence."""
    attack, defence = np.split(strengths[2:], 2)
    return strengths[0] + strengths[1] * home + attack[team] - defence[opponent]


def fit_strengths(start: np.ndarray, team: np.ndarray, opponent: np.ndarray, home: np.ndarray,
                  pts: np.ndarray) -> np.ndarray:
    """Strengths with the least squared error plus penalty, by conjugate gradients from ``start``.

    Only sums per team are kept, so memory grows with games and teams, never
    with pairs of teams.
    """
    teams = len(start) // 2 - 1
    penalty = np.r_[0.0, HOME_PENALTY, np.full(2 * teams, TEAM_PENALTY)]

    def sums(values: np.ndarray) -> np.ndarray:
        return np.r_[values.sum(), values @ home, np.bincount(team, values, teams), -np.bincount(opponent, values, teams)]

    scale = np.abs(sums(np.ones(len(pts)))) + penalty
    goal = TOLERANCE ** 2 * (sums(pts) ** 2 / scale).sum()
    found = start.copy()
    left = sums(pts - expected_points(found, team, opponent, home)) - penalty * found
    step = left / scale
    size = left @ step
    for _ in range(10 * len(start)):  # exact arithmetic needs one turn per strength
        if size <= goal:
            break
        bent = sums(expected_points(step, team, opponent, home)) + penalty * step
        length = size / (step @ bent)
        found += length * step
        left -= length * bent
        before, size = size, left @ (left / scale)
        step = left / scale + size / before * step
    return found


def _forecast_season(games: pd.DataFrame) -> pd.DataFrame:
    """Forecasts for the wanted games of one league season, each from the days before it."""
    games = games.sort_values(["day", "game_id"], ignore_index=True)
    names, sides = np.unique(games[["low_id", "high_id"]].to_numpy(), return_inverse=True)
    sides = sides.reshape(-1, 2)
    homes = games[["low_home", "high_home"]].to_numpy(float)
    days, wanted = games["day"].to_numpy(), games["wanted"].to_numpy(bool)
    known = games[["low_pts", "high_pts"]].notna().all(axis=1).to_numpy()
    team, opponent, home = sides[known].ravel(), sides[known][:, ::-1].ravel(), homes[known].ravel()
    pts = games.loc[known, ["low_pts", "high_pts"]].to_numpy(float).ravel()
    strengths, found = np.zeros(2 + 2 * len(names)), []
    for day in np.unique(days[wanted]):
        prior = int(np.searchsorted(days[known], day))
        if not prior:
            continue
        past = slice(0, 2 * prior)
        strengths = fit_strengths(strengths, team[past], opponent[past], home[past], pts[past])
        today = np.flatnonzero(wanted & (days == day))
        for side, column in enumerate(("low_id", "high_id")):
            rows = games.loc[today, ["game_id", column, "season", "game_date"]].set_axis(
                ["game_id", "team_id", "season", "game_date"], axis=1)
            found.append(rows.assign(prior_games=prior, predicted_pts=expected_points(
                strengths, sides[today, side], sides[today, 1 - side], homes[today, side])))
    empty = pd.DataFrame(columns=["game_id", "team_id", "season", "game_date", "prior_games", "predicted_pts"])
    return pd.concat(found) if found else empty


def strength_forecasts(tg_with_counts: DataFrame, cutoff: int = 3) -> DataFrame:
    """Forecast points of both teams of every game where both are past ``cutoff`` earlier games.

    Games need exactly two team rows on one date. Games without both teams'
    points are forecast but not learned from. One task handles one league
    season, as a row of a few numbers per game.
    """
    side = F.struct("team_id", "home", "pts")
    games = (tg_with_counts.groupBy("game_id")
             .agg(F.count("*").alias("teams"), F.min("league_id").alias("league_id"), F.min("season").alias("season"),
                  F.min("game_date").alias("game_date"), F.max("game_date").alias("last_date"),
                  (F.min("games_before") > cutoff).alias("wanted"),
                  F.min_by(side, "team_id").alias("low"), F.max_by(side, "team_id").alias("high"))
             .where("teams = 2 AND game_date = last_date")
             .select("game_id", "league_id", "season", "game_date", F.unix_date("game_date").alias("day"), "wanted",
                     *[F.col(f"{which}.{field}").alias(f"{which}_{name}") for which in ("low", "high")
                       for field, name in (("team_id", "id"), ("home", "home"), ("pts", "pts"))]))
    return games.groupBy("league_id", "season").applyInPandas(_forecast_season, FORECASTS)
