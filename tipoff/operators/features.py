"""Matchup feature tables: own lineup offense beside opponent lineup defense."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.functions.columns import DEFENSE_STATS, OFFENSE_STATS, season_split
from tipoff.operators.games import eligible_games, games_played_before, mirror_pairs
from tipoff.operators.lineups import SLOTS, pivot_lineup

# Rating columns added per slot in the rated preset: the own player's offensive
# ratings and the opponent player's defensive ratings.
OWN_RATINGS = ("raptor_offense", "raptor_onoff_offense", "war_total", "pace_impact")
OPP_RATINGS = ("raptor_defense", "raptor_onoff_defense", "war_total", "pace_impact")
# The wide preset carries these ten ratings for both lineups.
WIDE_RATINGS = ("raptor_total", "raptor_box_offense", "raptor_box_defense", "raptor_onoff_defense",
                "raptor_onoff_total", "raptor_offense", "raptor_defense", "war_total", "war_reg_season",
                "pace_impact")


def matchup_features(tg: DataFrame, slots: DataFrame,
                     own_fields: Sequence[str] = OFFENSE_STATS,
                     opp_fields: Sequence[str] = DEFENSE_STATS,
                     own_ratings: Sequence[str] = (),
                     opp_ratings: Sequence[str] = (),
                     cutoff: int = 3, upcoming: bool = False) -> DataFrame:
    """Two rows per qualifying game with ``this_{slot}`` and ``other_{slot}`` structs.

    A game qualifies when it has exactly two team games on one date, both teams
    are past ``cutoff`` earlier games, and both lineups fill the six slots.
    ``slots`` holds one row per lineup player with its slot, per-48 rates
    (``{stat}_per48``) and, for rated presets, rating columns. Games without
    points are left out unless ``upcoming`` asks for them.
    """
    fields = [(s, f"{s}_per48") for s in dict.fromkeys([*own_fields, *opp_fields])]
    fields += [(r, r) for r in dict.fromkeys([*own_ratings, *opp_ratings])]
    piv = pivot_lineup(slots, fields)
    # Both teams of a game stand in one row, so that the wide lineups, dealt out by game, stay where they are.
    games = eligible_games(games_played_before(tg), cutoff, teams=["team_id", "season", "home", "pts"])
    teams = F.filter(F.array("first", "second"), lambda t: t["team_id"] == F.col("team_id"))
    rows = (piv.join(games.select("game_id", "first", "second"), "game_id")
            .withColumn("_team", F.get(teams, F.lit(0))).where("_team is not null")
            .select("game_id", "team_id", "_team.season", "_team.home", "_team.pts", *[s.lower() for s in SLOTS]))
    pairs = mirror_pairs(rows)
    own_names = [*own_fields, *own_ratings]
    opp_names = [*opp_fields, *opp_ratings]
    cols = [
        "game_id",
        F.col("own.team_id").alias("team_id"),
        F.col("own.season").alias("season"),
        season_split(F.col("own.season")).alias("split"),
        F.col("own.home").alias("home"),
        F.col("own.pts").cast("int").alias("team_pts"),
    ]
    for s in SLOTS:
        slot = s.lower()
        cols.append(F.struct(*[F.col(f"own.{slot}.{f}").alias(f) for f in own_names]).alias(f"this_{slot}"))
    for s in SLOTS:
        slot = s.lower()
        cols.append(F.struct(*[F.col(f"opp.{slot}.{f}").alias(f) for f in opp_names]).alias(f"other_{slot}"))
    return pairs.where(F.col("own.pts").isNotNull() | F.lit(upcoming)).select(*cols)
