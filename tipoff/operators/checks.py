"""Data-quality checks. Each returns a DataFrame of violations (empty when
clean); ``raise_if_any`` turns one into a hard failure for strict jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff.operators.games import game_shapes


def raise_if_any(violations: DataFrame, what: str) -> None:
    """Fail with a sample of the problems if ``violations`` has any row."""
    sample = violations.limit(5).collect()
    if sample:
        raise ValueError(f"{what}: {len(sample)}+ problems, e.g. {sample}")


def repeated_rows(df: DataFrame, keys: list[str], check: str) -> DataFrame:
    """Keys with more than one distinct row (exact copies count once); rows without a key are left out.

    Whole rows are dealt out once, by key. Most keys have a single row and go
    there; the rest are compared and counted where they are.
    """
    rows = df.dropna(subset=keys).withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    counted = rows.where("_rows > 1").drop("_rows").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") > 1).select(
        F.lit(check).alias("check"),
        F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_text"),
        F.col("n").cast("long").alias("n"))


def repeated_player_dates(played: DataFrame) -> DataFrame:
    """(player_id, game_date) with more than one played line."""
    return (played.groupBy("player_id", "game_date").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(F.lit("player_date").alias("check"),
                    F.concat_ws("|", F.col("player_id").cast("string"),
                                F.date_format("game_date", "yyyy-MM-dd")).alias("key_text"),
                    F.col("n").cast("long").alias("n")))


def repeated_rating_names(ratings: DataFrame) -> DataFrame:
    """(league_id, player_name) whose exact name has several rating ids."""
    return (ratings.groupBy("league_id", "player_name")
            .agg(F.count_distinct("player_id").alias("n"))
            .where(F.col("n") > 1)
            .select(F.lit("rating_name").alias("check"),
                    F.concat_ws("|", "league_id", "player_name").alias("key_text"),
                    F.col("n").cast("long").alias("n")))


def check_matchups(tg: DataFrame) -> DataFrame:
    """Games without exactly two team rows or with two dates, and league
    seasons with no home team row."""
    shapes = game_shapes(tg)
    per_game = shapes.select("league_id", "season", "game_id", F.explode(F.array(
        F.when(F.col("team_rows") != 2, F.lit("row_count")),
        F.when(F.col("dates") > 1, F.lit("two_dates")))).alias("problem")).where(F.col("problem").isNotNull())
    no_home = (tg.groupBy("league_id", "season").agg(F.bool_or("home").alias("_any"))
               .where(~F.col("_any"))
               .select("league_id", "season", F.lit(None).cast("long").alias("game_id"),
                       F.lit("no_home").alias("problem")))
    return per_game.unionByName(no_home)


def check_odds_pairs(pairs: DataFrame) -> DataFrame:
    """Unpaired rows, pairs on two dates and pairs without home and away."""
    problems = F.array(
        F.when(~F.col("paired"), F.lit("unpaired_row")),
        F.when(F.col("paired") & ~F.coalesce(F.col("first.game_date") == F.col("second.game_date"),
                                             F.lit(False)), F.lit("dates_differ")),
        F.when(F.col("paired") & ~F.col("has_sides"), F.lit("no_sides")))
    return (pairs.select("source_file", "pair_no", F.explode(problems).alias("problem"))
            .where(F.col("problem").isNotNull()))


def check_team_coverage(clean: DataFrame, odds_lines: DataFrame) -> DataFrame:
    """Teams of a league season with a workbook whose team games never matched."""
    from tipoff.functions.columns import season_from_source_file
    books = odds_lines.select("league_id", season_from_source_file("source_file").alias("season")).distinct()
    teams = (clean.groupBy("league_id", "season", "team_name")
             .agg(F.bool_or(F.col("source_file").isNotNull()).alias("_matched")))
    return (teams.join(books, ["league_id", "season"], "left_semi")
            .where(~F.col("_matched")).select("league_id", "season", "team_name"))


def reconcile_points(clean: DataFrame) -> DataFrame:
    """Matched team games whose schedule points differ from the odds final."""
    return (clean.where(F.col("pts").isNotNull())
            .where(F.col("schedule_pts").isNull() | (F.col("schedule_pts") != F.col("pts")))
            .select("game_id", "team_id", F.col("schedule_pts").cast("int").alias("schedule_pts"),
                    F.col("pts").cast("int").alias("odds_pts")))


def reconcile_team_totals(tg: DataFrame, lines: DataFrame) -> DataFrame:
    """Team games whose points differ from the sum of their players' points."""
    sums = lines.groupBy("game_id", "team_id").agg(
        F.sum(F.coalesce(F.col("pts"), F.lit(0.0))).cast("long").alias("lines_pts"))
    joined = tg.select("game_id", "team_id", F.col("pts").alias("schedule_pts")).join(
        sums, ["game_id", "team_id"], "inner")
    return (joined.where(F.col("schedule_pts").isNull() | (F.col("schedule_pts") != F.col("lines_pts")))
            .select("game_id", "team_id", F.col("schedule_pts").cast("int").alias("schedule_pts"), "lines_pts"))
