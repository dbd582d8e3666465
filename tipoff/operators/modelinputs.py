"""Model inputs from feature tables: flat vectors, standardization, tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tipoff.functions.columns import DEFENSE_STATS, OFFENSE_STATS, SPLITS
from tipoff.operators.features import OPP_RATINGS, OWN_RATINGS
from tipoff.operators.lineups import SLOTS

NON_INPUTS = ("game_id", "team_id", "season", "split", "team_pts")
BASE_WIDTH = 1 + len(SLOTS) * (len(OFFENSE_STATS) + len(DEFENSE_STATS))
TOKEN_NAMES = ("C1", "F1", "F2", "G1", "G2", "S1", "HOME")


def input_columns(features: DataFrame) -> list[F.Column]:
    """Every input value, in ascending order of the values' names.

    A slot's struct gives one value per field, named ``role_field_slot``: the
    field ``blk`` of ``other_c1`` is ``other_blk_c1``. ``home`` counts as 1.0 or 0.0.
    """
    values = {}
    for name in (c for c in features.columns if c not in NON_INPUTS):
        dtype = features.schema[name].dataType
        if isinstance(dtype, StructType):
            role, slot = name.split("_")
            values |= {f"{role}_{f}_{slot}": F.col(f"{name}.{f}").cast("double") for f in dtype.fieldNames()}
        elif name == "home":
            values[name] = F.when(F.col("home"), F.lit(1.0)).otherwise(F.lit(0.0))
        else:
            values[name] = F.col(name).cast("double")
    return [values[name] for name in sorted(values)]


def assemble_vector(features: DataFrame) -> DataFrame:
    return features.select("game_id", "team_id", "split", F.array(*input_columns(features)).alias("x"),
                           F.col("team_pts").cast("double").alias("y"))


def vector_stats(vectors: DataFrame, fit_on: str | None = None, width: int = BASE_WIDTH) -> DataFrame:
    """Means and sample deviations of the first ``width`` positions of ``x``: a row per split.

    ``fit_on`` names a split whose statistics all others get too, rows
    without a split included. There are at most as many rows as splits.
    """
    values = [F.get(F.col("x"), F.lit(i)) for i in range(width)]
    found = vectors.where(F.col("split").isNotNull() if fit_on is None else F.col("split") == fit_on).groupBy("split").agg(
        F.array(*[F.avg(v) for v in values]).alias("_mean"), F.array(*[F.stddev_samp(v) for v in values]).alias("_sd"))
    if fit_on is None:
        return found
    every = F.explode(F.array(*[F.lit(s) for s in (*SPLITS, None)]))
    return found.select(every.alias("split"), "_mean", "_sd")


def apply_standardization(rows: DataFrame, stats: DataFrame) -> DataFrame:
    """``x`` of every row as ``z``, by the statistics of the row's split; 0 where there are none.

    ``stats`` has one row per split, so it is broadcast whatever the number of rows.
    """
    stats = F.broadcast(stats.withColumnRenamed("split", "_split"))
    joined = rows.join(stats, F.col("split").eqNullSafe(F.col("_split")), "left")
    z = F.transform("x", lambda v, i: F.when(
        F.coalesce(F.get(F.col("_sd"), i), F.lit(0.0)) == 0, F.lit(0.0))
        .otherwise((v - F.get(F.col("_mean"), i)) / F.get(F.col("_sd"), i)))
    return joined.select(*[z.alias("z") if c == "x" else F.col(c) for c in rows.columns])


def standardize(vectors: DataFrame, fit_on: str | None = None, width: int = BASE_WIDTH) -> DataFrame:
    """z = (x - mean) / sample sd per position; 0 when sd is 0 or undefined.

    ``fit_on=None`` fits each split on itself; ``fit_on='train'`` fits once on
    the training split and applies it to all rows, which keeps later seasons'
    statistics out of the inputs. Everything is one lazy plan, in which the
    statistics and the rows share the shuffle that built the features.
    """
    return apply_standardization(vectors, vector_stats(vectors, fit_on, width))


def token_width() -> int:
    return len(OFFENSE_STATS) + len(DEFENSE_STATS) + len(OWN_RATINGS) + len(OPP_RATINGS)


def slot_tokens(rated: DataFrame) -> DataFrame:
    """Seven tokens per row: per slot this stats, other stats, own ratings and
    opponent ratings; then the home flag repeated across the width."""
    k = token_width()
    tokens = []
    for s in SLOTS:
        slot = s.lower()
        vals = ([F.col(f"this_{slot}.{f}") for f in OFFENSE_STATS]
                + [F.col(f"other_{slot}.{f}") for f in DEFENSE_STATS]
                + [F.col(f"this_{slot}.{f}") for f in OWN_RATINGS]
                + [F.col(f"other_{slot}.{f}") for f in OPP_RATINGS])
        tokens.append(F.array(*[v.cast("double") for v in vals]))
    home = F.when(F.col("home"), F.lit(1.0)).otherwise(F.lit(0.0))
    tokens.append(F.array_repeat(home, k))
    return rated.select("game_id", "team_id", "split", F.array(*tokens).alias("tokens"),
                        F.col("team_pts").cast("double").alias("y"))


def token_inputs() -> dict[tuple[str, str], list[int]]:
    """The positions of each input, by role and statistic, in a row's seven tokens laid end to end."""
    names = ([("this", f) for f in OFFENSE_STATS] + [("other", f) for f in DEFENSE_STATS]
             + [("this", f) for f in OWN_RATINGS] + [("other", f) for f in OPP_RATINGS])
    width = token_width()
    found = {name: [slot * width + place for slot in range(len(SLOTS))] for place, name in enumerate(names)}
    return found | {("home", "home"): [len(SLOTS) * width + place for place in range(width)]}
