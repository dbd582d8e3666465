"""Rating jobs: the name link, prior-season snapshots, imputation and name review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tipoff.operators import ratings
from tipoff.operators.ratings import RATING_VALUES
from tipoff.plans.common import League

SNAPSHOT_COLUMNS = ["league_id", "target_season", "rating_player_id", "source_season", "source_row_idx",
                    *RATING_VALUES]


def link_player_ids(spark: SparkSession, root: str) -> DataFrame:
    """Box-score player ids of every ratings row, by exact name per target season."""
    lg = League(spark, root)
    return ratings.link_player_ids(lg.raw.ratings, lg.crosswalk(), lg.targets())


def select_rating_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Prior rating per player and target season: last row from another season."""
    return League(spark, root).snapshot("any").select(*SNAPSHOT_COLUMNS)


def select_rating_snapshot_prior(spark: SparkSession, root: str) -> DataFrame:
    """Prior rating per player and target season from earlier seasons only."""
    return League(spark, root).snapshot("prior").select(*SNAPSHOT_COLUMNS)


def impute_missing_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Ratings for every league-season player; unrated ones zero-filled."""
    return League(spark, root).imputed("any")


def attach_player_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Prior ratings beside the live form of every played line."""
    lg = League(spark, root)
    imputed = lg.imputed("any")
    form = lg.form().select("game_id", "team_id", "player_id", "league_id", "season", "prior_seconds")
    return (form.join(imputed, ["league_id", "season", "player_id"], "left")
            .select("game_id", "team_id", "player_id", "season", "prior_seconds", "matched",
                    *RATING_VALUES))


def ambiguous_rating_names(spark: SparkSession, root: str) -> DataFrame:
    """Exact names that several rating ids or box ids share within a league."""
    lg = League(spark, root)
    return ratings.ambiguous_rating_names(lg.raw.ratings, lg.played())


def unmatched_rating_names(spark: SparkSession, root: str) -> DataFrame:
    """Box names that miss the ratings exactly but match after folding."""
    lg = League(spark, root)
    return ratings.unmatched_rating_names(lg.raw.ratings, lg.crosswalk())


def player_rating_link_folded(spark: SparkSession, root: str) -> DataFrame:
    """Box-score players of every ratings row, by folded name where the exact name misses."""
    lg = League(spark, root)
    return ratings.link_folded_names(lg.raw.ratings, lg.crosswalk())


def folded_name_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The pairs of box-score name and ratings name that only folding links, for review."""
    lg = League(spark, root)
    return ratings.linked_names(lg.raw.ratings, lg.crosswalk()).where("match = 'folded'").drop("match")
