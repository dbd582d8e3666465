"""Small raw tables for tests, with every column the jobs read."""

from __future__ import annotations

import datetime as dt

SCHEDULE_SCHEMA = ("game_id long, league_id string, season_id string, team_id long, team_abbreviation string, "
                   "team_name string, game_date date, matchup string, wl string, min int, pts int, "
                   "fetched_at timestamp")
BOX_SCHEMA = ("game_id long, league_id string, team_id long, team_abbreviation string, team_city string, "
              "player_id long, player_name string, start_position string, comment string, min string, "
              "fgm double, fga double, fg3m double, fg3a double, ftm double, fta double, oreb double, "
              "dreb double, reb double, ast double, stl double, blk double, tov double, pf double, pts double, "
              "plus_minus double, fetched_at timestamp")
T0 = dt.datetime(2020, 6, 1, 12, 0, 0)


def schedule_row(game_id, team_id, date, season_id="22014", home=True, pts=100, league="00", name=None,
                 fetched=T0):
    matchup = "AAA vs. BBB" if home else "AAA @ BBB"
    return (game_id, league, season_id, team_id, "AAA", name or f"Team {team_id}", date, matchup, "W", 240, pts,
            fetched)


def box_row(game_id, team_id, player_id, minutes, pts=0.0, position=None, league="00", name=None, fetched=T0,
            **stats):
    vals = {s: stats.get(s, 0.0) for s in ("fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb",
                                            "ast", "stl", "blk", "tov", "pf")}
    if minutes is None:
        vals = {k: None for k in vals}
        pts = None
    return (game_id, league, team_id, "AAA", "City", player_id, name or f"Player {player_id}", position, "",
            minutes, vals["fgm"], vals["fga"], vals["fg3m"], vals["fg3a"], vals["ftm"], vals["fta"],
            vals["oreb"], vals["dreb"], vals["reb"], vals["ast"], vals["stl"], vals["blk"], vals["tov"],
            vals["pf"], pts, 0.0, fetched)
