"""Feature jobs: matchup tables in three presets, model inputs and batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.functions.columns import DEFENSE_STATS, OFFENSE_STATS
from tipoff.operators import modelinputs, sampling
from tipoff.operators.features import OPP_RATINGS, OWN_RATINGS, WIDE_RATINGS, matchup_features
from tipoff.operators.ratings import ZERO_FILLED
from tipoff.plans.common import League

ROW_KEYS = ["game_id", "team_id"]


def _rated_slots(lg: League, sub_by: str, mode: str) -> DataFrame:
    lg.store_played()
    imputed = lg.imputed(mode).select("league_id", "season", "player_id", *ZERO_FILLED)
    return lg.slots(sub_by, imputed)


def base_features(lg: League) -> DataFrame:
    return matchup_features(lg.team_games(), lg.slots())


def rated_features(lg: League, sub_by: str = "game", mode: str = "any") -> DataFrame:
    return matchup_features(lg.team_games(), _rated_slots(lg, sub_by, mode),
                            OFFENSE_STATS, DEFENSE_STATS, OWN_RATINGS, OPP_RATINGS)


def wide_features(lg: League) -> DataFrame:
    return matchup_features(lg.team_games(), _rated_slots(lg, "game", "any"),
                            OFFENSE_STATS, DEFENSE_STATS, WIDE_RATINGS, WIDE_RATINGS)


def build_matchup_features(spark: SparkSession, root: str) -> DataFrame:
    """Base preset: own lineup offense and opponent lineup defense by slot."""
    return base_features(League(spark, root))


def build_matchup_features_rated(spark: SparkSession, root: str) -> DataFrame:
    """Rated preset: the base features plus prior ratings of both lineups."""
    return rated_features(League(spark, root))


def build_matchup_features_prior(spark: SparkSession, root: str) -> DataFrame:
    """Rated preset using only what is known before the game: substitute by
    prior seconds and ratings from earlier seasons only."""
    return rated_features(League(spark, root), sub_by="prior", mode="prior")


def build_matchup_features_wide(spark: SparkSession, root: str) -> DataFrame:
    """Wide preset: the base features plus ten prior ratings per slot player
    for both lineups (33 values per slot)."""
    return wide_features(League(spark, root))


def assemble_feature_vector(spark: SparkSession, root: str) -> DataFrame:
    """Base rows as (x, y): 79 inputs in column-name order, label team points."""
    return modelinputs.assemble_vector(base_features(League(spark, root)))


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Inputs standardized within each split by that split's statistics."""
    return modelinputs.standardize(modelinputs.assemble_vector(base_features(League(spark, root))),
                                   fit_on=None)


def standardize_features_train_fit(spark: SparkSession, root: str) -> DataFrame:
    """Inputs standardized by statistics fitted on the training split only."""
    return modelinputs.standardize(modelinputs.assemble_vector(base_features(League(spark, root))),
                                   fit_on="train")


def build_slot_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Rated rows as seven 21-wide tokens (six slots and home) for attention."""
    return modelinputs.slot_tokens(rated_features(League(spark, root)))


def assign_minibatches(spark: SparkSession, root: str, epochs: tuple[int, ...] = (1, 2, 3),
                       batch_size: int = 100, seed: int = 11) -> DataFrame:
    """Training rows shuffled into minibatches afresh each epoch."""
    train = base_features(League(spark, root)).where(F.col("split") == "train")
    return sampling.assign_minibatches(train, ROW_KEYS, epochs, batch_size, seed)
