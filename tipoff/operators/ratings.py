"""Season player ratings, linked to box-score players by exact name.

Ratings use their own player code and are kept in file order (``row_idx``).
Per player the operators work on that player's few rows (one per season,
plus repeats). Joins with the table of target seasons are left to Spark, which
broadcasts it once its measured size is small and otherwise splits the
partitions of large leagues.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from tipoff.session import ship_with_tasks

# All rating values carried by a snapshot, in the order of the ratings file.
RATING_VALUES = ("poss", "mp", "raptor_box_offense", "raptor_box_defense", "raptor_onoff_offense",
                 "raptor_onoff_defense", "raptor_onoff_total", "raptor_offense", "raptor_defense",
                 "raptor_total", "war_total", "war_reg_season", "pace_impact")
# The eleven ratings that are zero-filled for unmatched players.
ZERO_FILLED = RATING_VALUES[2:]


def target_seasons(played: DataFrame) -> DataFrame:
    """(league_id, target_season) with played box-score lines."""
    return played.select("league_id", F.col("season").alias("target_season")).distinct()


def link_player_ids(ratings: DataFrame, crosswalk: DataFrame, targets: DataFrame) -> DataFrame:
    """Each ratings row, per target season of its league, with the box player
    ids of that league season carrying exactly its name (null if none)."""
    r = (ratings.join(targets, "league_id")
         .select("league_id", "target_season", "row_idx",
                 F.col("player_id").alias("rating_player_id"), "player_name", "season"))
    cw = crosswalk.select("league_id", F.col("season").alias("target_season"), "player_name",
                          "player_id").distinct()
    return r.join(cw, ["league_id", "target_season", "player_name"], "left").select(
        "league_id", "target_season", "row_idx", "rating_player_id", "player_name", "season",
        "player_id")


def _values_struct(df: DataFrame):
    return F.struct(F.col("season").alias("source_season"), F.col("row_idx").alias("source_row_idx"),
                    *[F.col(c) for c in RATING_VALUES])


def select_rating_snapshot(ratings: DataFrame, targets: DataFrame) -> DataFrame:
    """Per (league, target season T, rating player): the last row in file
    order whose season is not T (a later season can win).

    Per player only two candidates matter: the last row overall, and the last
    row from a season other than that row's season. T picks the first unless
    T is its season. This needs one window per player and no range join.
    """
    w = Window.partitionBy("league_id", "player_id")
    v = _values_struct(ratings)
    per_row = ratings.withColumn("_last_season", F.max_by("season", "row_idx").over(w))
    cands = (per_row.groupBy("league_id", "player_id")
             .agg(F.max_by(v, F.col("row_idx")).alias("last"),
                  F.max_by(F.when(F.col("season") != F.col("_last_season"), v),
                           F.when(F.col("season") != F.col("_last_season"), F.col("row_idx"))).alias("other")))
    joined = cands.join(targets, "league_id")
    pick = F.when(F.col("last.source_season") != F.col("target_season"), F.col("last")).otherwise(F.col("other"))
    return (joined.select("league_id", "target_season", F.col("player_id").alias("rating_player_id"),
                          pick.alias("s"))
            .where(F.col("s").isNotNull())
            .select("league_id", "target_season", "rating_player_id", "s.*"))


def select_rating_snapshot_prior(ratings: DataFrame, targets: DataFrame) -> DataFrame:
    """Per (league, target season T, rating player): the row of the greatest
    season before T, ties to the greatest row_idx; nothing if none is earlier.

    Written as an as-of lookup: probe rows (one per player and target) are
    unioned with the rating rows, ordered by season with probes ahead of rows
    of their own season, and a running ``last`` over the player's rows picks
    the latest earlier rating.
    """
    value_type = ratings.select(_values_struct(ratings).alias("v")).schema["v"].dataType
    players = ratings.select("league_id", "player_id").distinct()
    probes = (players.join(targets, "league_id")
              .select("league_id", "player_id", F.col("target_season").alias("_season"),
                      F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("_order"),
                      F.lit(None).cast(value_type).alias("v")))
    rows = ratings.select("league_id", "player_id", F.col("season").alias("_season"),
                          F.lit(1).alias("_kind"), F.col("row_idx").alias("_order"),
                          _values_struct(ratings).alias("v"))
    both = probes.unionByName(rows)
    w = (Window.partitionBy("league_id", "player_id").orderBy("_season", "_kind", "_order")
         .rowsBetween(Window.unboundedPreceding, 0))
    found = both.withColumn("_pick", F.last("v", ignorenulls=True).over(w))
    return (found.where((F.col("_kind") == 0) & F.col("_pick").isNotNull())
            .select("league_id", F.col("_season").alias("target_season"),
                    F.col("player_id").alias("rating_player_id"), "_pick.*"))


def impute_missing_ratings(ratings: DataFrame, crosswalk: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Prior ratings for every (league, season, player) with played lines.

    A player is matched when the league's ratings rows carrying one of the
    player's exact names in that season all have one rating id, and that id
    has a snapshot for the season. Unmatched players get zeros, and poss and
    mp equal to the mean over the league season's matched players.
    """
    rating_names = ratings.select("league_id", "player_name",
                                  F.col("player_id").alias("rating_player_id")).distinct()
    cands = (crosswalk.join(rating_names, ["league_id", "player_name"], "inner")
             .groupBy("league_id", "season", "player_id")
             .agg(F.count_distinct("rating_player_id").alias("_ids"),
                  F.min("rating_player_id").alias("rating_player_id")))
    unique = cands.where(F.col("_ids") == 1).drop("_ids")
    snap = snapshot.select("league_id", F.col("target_season").alias("season"), "rating_player_id",
                           *RATING_VALUES)
    matched = unique.join(snap, ["league_id", "season", "rating_player_id"], "inner").drop("rating_player_id")
    players = crosswalk.select("league_id", "season", "player_id").distinct()
    means = matched.groupBy("league_id", "season").agg(F.avg("poss").alias("_poss"), F.avg("mp").alias("_mp"))
    out = (players.join(matched.withColumn("matched", F.lit(True)), ["league_id", "season", "player_id"], "left")
           .join(means, ["league_id", "season"], "left"))
    filled = [F.coalesce("matched", F.lit(False)).alias("matched"),
              F.when(F.col("matched").isNull(), F.col("_poss")).otherwise(F.col("poss")).alias("poss"),
              F.when(F.col("matched").isNull(), F.col("_mp")).otherwise(F.col("mp")).alias("mp")]
    filled += [F.when(F.col("matched").isNull(), F.lit(0.0)).otherwise(F.col(c)).alias(c) for c in ZERO_FILLED]
    return out.select("league_id", "season", "player_id", *filled)


def ambiguous_rating_names(ratings: DataFrame, played: DataFrame) -> DataFrame:
    """Exact names held by more than one rating id or box id within a league."""
    r = ratings.groupBy("league_id", "player_name").agg(F.count_distinct("player_id").alias("rating_ids"))
    b = played.groupBy("league_id", "player_name").agg(F.count_distinct("player_id").alias("box_ids"))
    both = r.join(b, ["league_id", "player_name"], "full")
    return (both.select("league_id", "player_name",
                        F.coalesce("rating_ids", F.lit(0)).cast("long").alias("rating_ids"),
                        F.coalesce("box_ids", F.lit(0)).cast("long").alias("box_ids"))
            .where((F.col("rating_ids") > 1) | (F.col("box_ids") > 1)))


def fold_name(name: str | None) -> str | None:
    """Compatibility decomposition, combining marks removed, lower case,
    trimmed, inner runs of spaces made one."""
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFKD", name)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return re.sub(" +", " ", stripped.lower().strip(" "))


def _fold_series(names: pd.Series) -> pd.Series:
    return names.map(fold_name)


fold_name_udf = pandas_udf(_fold_series, StringType())

ship_with_tasks(__name__)


def unmatched_rating_names(ratings: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Box players whose exact name is missing from the league's ratings but
    whose folded name equals a rating name's folded form.

    Folding runs as a vectorized UDF over distinct names only, never per line.
    """
    exact = ratings.select("league_id", "player_name").distinct()
    missing = crosswalk.join(exact, ["league_id", "player_name"], "left_anti")
    box_names = missing.select("league_id", "player_name").distinct().withColumn(
        "_fold", fold_name_udf("player_name"))
    rating_groups = (ratings.select("league_id", F.col("player_id").alias("rating_player_id"),
                                    F.col("player_name").alias("rating_name")).distinct()
                     .withColumn("_fold", fold_name_udf("rating_name")))
    pairs = box_names.join(rating_groups, ["league_id", "_fold"], "inner").drop("_fold")
    return (missing.join(pairs, ["league_id", "player_name"], "inner")
            .select("league_id", "season", "player_id", "player_name", "rating_player_id", "rating_name"))


def linked_names(ratings: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Pairs of box-score name and ratings name per league, with how they match.

    A name that the league's ratings carry exactly links to itself. Any other
    name links to every ratings name that is equal after folding.
    """
    rated = ratings.select("league_id", F.col("player_name").alias("rating_name")).distinct()
    names = crosswalk.select("league_id", "player_name").distinct()
    exact = rated.withColumn("player_name", F.col("rating_name"))
    known = names.join(exact, ["league_id", "player_name"], "left")
    missing = (known.where(F.col("rating_name").isNull()).select("league_id", "player_name")
               .withColumn("_fold", fold_name_udf("player_name")))
    folded = missing.join(rated.withColumn("_fold", fold_name_udf("rating_name")), ["league_id", "_fold"])
    columns = ["league_id", "player_name", "rating_name"]
    return (known.where(F.col("rating_name").isNotNull()).select(*columns, F.lit("exact").alias("match"))
            .unionByName(folded.select(*columns, F.lit("folded").alias("match"))))


def link_folded_names(ratings: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Each ratings row, per target season of its league, with the box players
    linked by exact or folded name (null if none).

    A player whose several names reach one ratings row counts once, as an
    exact match if any of the names is exact.
    """
    links = (crosswalk.join(linked_names(ratings, crosswalk), ["league_id", "player_name"])
             .groupBy("league_id", F.col("season").alias("target_season"), F.col("rating_name").alias("player_name"),
                      "player_id").agg(F.min("match").alias("match")))
    targets = crosswalk.select("league_id", F.col("season").alias("target_season")).distinct()
    rows = ratings.join(targets, "league_id").select(
        "league_id", "target_season", "row_idx", F.col("player_id").alias("rating_player_id"), "player_name", "season")
    return rows.join(links, ["league_id", "target_season", "player_name"], "left").select(
        "league_id", "target_season", "row_idx", "rating_player_id", "player_name", "season", "player_id", "match")
