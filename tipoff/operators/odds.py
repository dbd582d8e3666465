"""Odds sheets to clean betting lines.

A sheet lists one row per team and no year; rows 2i and 2i+1 of a file are one
game. Nothing here windows over a whole file: the year roll-over comes from a
per-file aggregate (the first January row, one row per workbook, broadcast
back) and pairing from a group per (file,
pair number), so a file holding a large share of all rows is still spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.functions.columns import no_negative_zero, pickem_number, season_from_source_file
from tipoff.operators.games import alias_map


def infer_odds_dates(odds: DataFrame) -> DataFrame:
    """Add ``season`` and ``game_date``.

    The year is season - 1 before the file's first January row (in row_idx
    order) and the season year from that row on, even if later months are
    larger; a file without January never rolls over. Impossible month/day
    pairs give a null date.
    """
    month = F.floor(F.col("month_day") / 100).cast("int")
    day = (F.col("month_day") % 100).cast("int")
    jan = (odds.where(month == 1).groupBy("source_file")
           .agg(F.min("row_idx").alias("_first_jan")))
    out = odds.join(jan, "source_file", "left")
    season = season_from_source_file("source_file")
    rolled = F.col("_first_jan").isNotNull() & (F.col("row_idx") >= F.col("_first_jan"))
    year = F.when(rolled, season).otherwise(season - 1)
    date = F.try_to_date(F.format_string("%04d-%02d-%02d", year, month, day), "yyyy-MM-dd")
    return (out.withColumn("season", season)
            .withColumn("game_date", F.when(month.between(1, 12) & day.between(1, 31), date))
            .drop("_first_jan"))


def canonicalize_teams(odds: DataFrame, team_aliases: DataFrame) -> DataFrame:
    """Add ``team_name``: the league's regular name for the odds alias, or null."""
    names = alias_map(team_aliases, "odds")
    return (odds.join(names, (odds.league_id == names.league_id) & (odds.team == names["alias"]), "left")
            .select(odds["*"], names.regular_name.alias("team_name")))


def normalize_pickem(odds: DataFrame) -> DataFrame:
    """Add ``open_value`` and ``close_value``: the cells as numbers, pick'em as 0."""
    return (odds.withColumn("open_value", pickem_number("open_line"))
            .withColumn("close_value", pickem_number("close_line")))


_ROW_FIELDS = ("row_idx", "vh", "game_date", "open_value", "close_value", "ml", "team",
               "team_name", "final", "league_id", "season")


def odds_pairs(rows: DataFrame) -> DataFrame:
    """Group rows into pairs (source_file, pair_no = row_idx div 2).

    Returns one row per pair number with ``n`` (rows present), ``first`` and
    ``second`` (even and odd row), ``home`` and ``away`` and ``has_sides``.
    Home is the first row if its vh is 'H', else the second; away is the
    second if its vh is 'V', else the first; a pair where both land on one row
    (H,H or V,V) has no sides.
    """
    fields = [c for c in _ROW_FIELDS if c in rows.columns]
    r = F.struct(*[F.col(c) for c in fields])
    g = (rows.withColumn("pair_no", F.floor(F.col("row_idx") / 2).cast("long"))
         .groupBy("source_file", "pair_no")
         .agg(F.count(F.lit(1)).alias("n"),
              F.max(F.when(F.col("row_idx") % 2 == 0, r)).alias("first"),
              F.max(F.when(F.col("row_idx") % 2 == 1, r)).alias("second")))
    paired = F.col("first").isNotNull() & F.col("second").isNotNull()
    home = F.when(F.col("first.vh") == "H", F.col("first")).otherwise(F.col("second"))
    away = F.when(F.col("second.vh") == "V", F.col("second")).otherwise(F.col("first"))
    return (g.withColumn("paired", paired)
            .withColumn("home", F.when(paired, home))
            .withColumn("away", F.when(paired, away))
            .withColumn("has_sides", paired & (F.col("home.row_idx") != F.col("away.row_idx"))))


def _total_and_spread(a, b):
    both = a.isNotNull() & b.isNotNull()
    return F.when(both, F.greatest(a, b)), F.when(both, F.least(a, b))


def decode_total_spread(pairs: DataFrame) -> DataFrame:
    """Add ou/spread for open and close: the larger cell is the total, the
    smaller the spread; a missing cell nulls both."""
    ou_o, sp_o = _total_and_spread(F.col("home.open_value"), F.col("away.open_value"))
    ou_c, sp_c = _total_and_spread(F.col("home.close_value"), F.col("away.close_value"))
    return (pairs.withColumn("ou_open", ou_o).withColumn("spread_open", sp_o)
            .withColumn("ou_close", ou_c).withColumn("spread_close", sp_c))


def sign_spreads(decoded: DataFrame) -> DataFrame:
    """Two rows per pair with sides: home and away, each with signed spreads.

    Home is favourite when both moneylines are present and home's is not
    greater; the favourite's spreads are negated. One moneyline signs both
    the opening and the closing spread.
    """
    home_fav = (F.col("home.ml").isNotNull() & F.col("away.ml").isNotNull()
                & (F.col("home.ml") <= F.col("away.ml")))

    def side(name: str, fav):
        return F.struct(
            F.lit(name).alias("side"), F.col(f"{name}.row_idx").alias("row_idx"),
            fav.alias("is_favorite"),
            no_negative_zero(F.when(fav, F.lit(0.0) - F.col("spread_open")).otherwise(F.col("spread_open"))).alias("spread_open"),
            no_negative_zero(F.when(fav, F.lit(0.0) - F.col("spread_close")).otherwise(F.col("spread_close"))).alias("spread_close"),
            F.col(f"{name}.game_date").alias("game_date"),
            F.col(f"{name}.team").alias("team"),
            F.col(f"{name}.team_name").alias("team_name") if _has(decoded, "team_name") else F.lit(None).cast("string").alias("team_name"),
            F.col(f"{name}.final").alias("final"),
            F.col(f"{name}.ml").alias("ml"),
            F.col(f"{name}.league_id").alias("league_id"),
            F.col(f"{name}.season").alias("season"),
        )

    same_date = F.col("first.game_date").isNotNull() & (F.col("first.game_date") == F.col("second.game_date"))
    return (decoded.where("has_sides")
            .select("source_file", "pair_no", "ou_open", "ou_close", same_date.alias("same_date"),
                    F.explode(F.array(side("home", home_fav), side("away", ~home_fav))).alias("s"))
            .select("source_file", "pair_no", "ou_open", "ou_close", "same_date", "s.*"))


def _has(df: DataFrame, field: str) -> bool:
    return field in df.schema["first"].dataType.fieldNames()


def odds_team_rows(odds_lines: DataFrame, team_aliases: DataFrame) -> DataFrame:
    """Decoded, dated and named team rows of every pair with sides.

    Includes the ``same_date`` flag; clean lines use only rows where it holds
    and the team name is known.
    """
    rows = canonicalize_teams(normalize_pickem(infer_odds_dates(odds_lines)), team_aliases)
    return sign_spreads(decode_total_spread(odds_pairs(rows)))


def clean_odds(odds_lines: DataFrame, team_aliases: DataFrame, tg: DataFrame) -> DataFrame:
    """One row per team game with its matched line, odds columns null if none.

    Odds rows are reduced to one per (league, team, date) before the join
    (lowest source_file, row_idx), so the join never multiplies team games.
    ``tg`` must carry regular team names. Keeps ``schedule_pts``,
    ``source_file`` and ``row_idx`` for reconciliation.
    """
    rows = (odds_team_rows(odds_lines, team_aliases)
            .where(F.col("same_date") & F.col("team_name").isNotNull()))
    best = (rows.groupBy("league_id", "team_name", "game_date")
            .agg(F.min(F.struct("source_file", "row_idx", F.col("final").alias("pts"), "ml",
                                "ou_open", "ou_close", "spread_open", "spread_close")).alias("o")))
    base = tg.select("game_id", "team_id", "league_id", "season", "team_name", "game_date",
                     F.col("pts").alias("schedule_pts"))
    return (base.join(best, ["league_id", "team_name", "game_date"], "left")
            .select("game_id", "team_id", "league_id", "season", "team_name", "game_date",
                    F.col("o.pts").cast("int").alias("pts"), F.col("o.ml").cast("int").alias("ml"),
                    "o.ou_open", "o.ou_close", "o.spread_open", "o.spread_close",
                    "schedule_pts", "o.source_file", "o.row_idx"))


CLEAN_ODDS_COLUMNS = ["game_id", "team_id", "league_id", "season", "team_name", "game_date", "pts",
                      "ml", "ou_open", "ou_close", "spread_open", "spread_close"]
