"""Lineups: five starters by listed position plus one substitute, in six slots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOTS = ("C1", "F1", "F2", "G1", "G2", "S1")


def extract_lineups(form: DataFrame, sub_by: str = "game") -> DataFrame:
    """Starters (non-null start_position) plus the bench player chosen as sub; see ``mark_lineups``."""
    return mark_lineups(form, sub_by).where("_in_lineup").drop("_in_lineup")


def mark_lineups(form: DataFrame, sub_by: str = "game") -> DataFrame:
    """All lines, with ``_in_lineup`` for starters and the bench player chosen as sub.

    ``sub_by='game'`` takes the bench player with the most seconds in this
    game; ``sub_by='prior'`` the one with the most season seconds before the
    game, which is known in advance. Ties go to the lower player_id.

    The window groups by team game only, with bench rows ordered first, so
    the slot ranking that follows reuses its partitioning: one shuffle for
    both, and a group is one team's box score.
    """
    if sub_by not in ("game", "prior"):
        raise ValueError(f"sub_by must be 'game' or 'prior', not {sub_by!r}")
    bench = F.col("start_position").isNull()
    key = F.col("seconds") if sub_by == "game" else F.col("prior_seconds")
    w = Window.partitionBy("game_id", "team_id").orderBy(bench.desc(), key.desc(), F.col("player_id").asc())
    ranked = form.withColumn("_is_sub", bench).withColumn("_rn", F.row_number().over(w))
    return (ranked.withColumn("_in_lineup", ~F.col("_is_sub") | (F.col("_rn") == 1))
            .withColumn("position", F.coalesce(F.col("start_position"), F.lit("S")))
            .drop("_rn"))


def rank_lineup_slots(lineup: DataFrame) -> DataFrame:
    """Slot = position + rank within position by prior seconds (desc, then
    lower player_id); the sub is ranked alone and becomes S1."""
    w = (Window.partitionBy("game_id", "team_id", "_is_sub", "position")
         .orderBy(F.col("prior_seconds").desc(), F.col("player_id").asc()))
    return lineup.withColumn("slot", F.concat(F.col("position"), F.row_number().over(w).cast("string")))


def expected_lineups(tg: DataFrame, form: DataFrame) -> DataFrame:
    """Each team game's expected players: the lineup of the team's latest earlier game of the season.

    That is the greatest (game_date, game_id) with played lines before the
    game's own date; teams without one have no rows. ``lineup_game_id`` says
    which game it is. Positions and the substitute are those of that game.
    """
    lineups = extract_lineups(form).select("game_id", "team_id", "player_id", "position", "_is_sub")
    dates = tg.select("season", "game_id", "team_id", "league_id", "game_date")
    known = dates.join(lineups.select("game_id", "team_id").distinct().withColumn("_known", F.lit(True)),
                       ["game_id", "team_id"], "left")
    earlier = (Window.partitionBy("season", "team_id").orderBy(F.unix_date("game_date"))
               .rangeBetween(Window.unboundedPreceding, -1))
    latest = known.select(
        *dates.columns,
        F.max(F.when(F.col("_known"), F.struct("game_date", "game_id"))).over(earlier)["game_id"].alias("lineup_game_id"))
    return latest.join(lineups.withColumnRenamed("game_id", "lineup_game_id"), ["lineup_game_id", "team_id"])


def pivot_lineup(slots: DataFrame, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per team game whose lineup fills exactly the six slots.

    ``fields`` are (output field, source column) pairs packed into one struct
    per slot, in lower-case slot columns c1 ... s1. The pivot values are fixed,
    so the plan never inspects the data to find them.
    """
    value = F.struct(*[F.col(src).cast("double").alias(name) for name, src in fields])
    aggs = [F.count(F.lit(1)).alias("_n")]
    for s in SLOTS:
        aggs.append(F.count_if(F.col("slot") == s).alias(f"_n_{s}"))
        aggs.append(F.max(F.when(F.col("slot") == s, value)).alias(s.lower()))
    piv = slots.groupBy("game_id", "team_id").agg(*aggs)
    complete = F.col("_n") == 6
    for s in SLOTS:
        complete = complete & (F.col(f"_n_{s}") == 1)
    return piv.where(complete).select("game_id", "team_id", *[s.lower() for s in SLOTS])
