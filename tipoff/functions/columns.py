"""Column expressions used across the jobs; all built-in, so they stay in codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Counting stats tracked per player, in the order the feature tables use them:
# the nine offensive stats of a team's own lineup, then the four defensive
# stats taken from the opponent's lineup.
OFFENSE_STATS = ("pts", "ast", "oreb", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta")
DEFENSE_STATS = ("stl", "dreb", "blk", "tov")
RATE_STATS = OFFENSE_STATS + DEFENSE_STATS

# All stat columns of a box-score line, as the service lists them.
BOX_STATS = ("fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb",
             "ast", "stl", "blk", "tov", "pf", "pts", "plus_minus")

# Clock text of time played: minutes, a colon and exactly two second digits.
CLOCK_PATTERN = r"^[0-9]+:[0-9]{2}$"

SECONDS_PER_48 = 2880

# A four-digit year not embedded in a longer run of digits.
YEAR_PATTERN = r"(?:^|[^0-9])([0-9]{4})(?:[^0-9]|$)"


def season_from_id(season_id: str | Column = "season_id") -> Column:
    """'22019' -> 2020: the integer after the first character, plus one."""
    c = F.col(season_id) if isinstance(season_id, str) else season_id
    return (F.substr(c, F.lit(2)).try_cast("int") + F.lit(1)).cast("int")


def home_flag(matchup: str | Column = "matchup") -> Column:
    """True when the second space-separated word of the matchup is 'vs.'."""
    c = F.col(matchup) if isinstance(matchup, str) else matchup
    return F.coalesce(F.split_part(c, F.lit(" "), F.lit(2)) == F.lit("vs."), F.lit(False))


def clock_is_valid(minutes: str | Column = "min") -> Column:
    c = F.col(minutes) if isinstance(minutes, str) else minutes
    return c.rlike(CLOCK_PATTERN)


def clock_to_seconds(minutes: str | Column = "min") -> Column:
    """'34:07' -> 2047; null for null text and for any other shape."""
    c = F.col(minutes) if isinstance(minutes, str) else minutes
    mins = F.regexp_extract(c, r"^([0-9]+):", 1).try_cast("int")
    secs = F.regexp_extract(c, r":([0-9]{2})$", 1).try_cast("int")
    return F.when(clock_is_valid(c), (mins * 60 + secs).cast("int"))


def clock_malformed(minutes: str | Column = "min") -> Column:
    """Non-null clock text of any shape other than M:SS."""
    c = F.col(minutes) if isinstance(minutes, str) else minutes
    return c.isNotNull() & ~F.coalesce(clock_is_valid(c), F.lit(False))


def per48(total: Column, seconds: Column) -> Column:
    """Per-48-minute rate, total * 2880 / seconds; 0 without playing time."""
    return F.when(F.coalesce(seconds, F.lit(0)) == 0, F.lit(0.0)).otherwise(
        (F.coalesce(total, F.lit(0)) * F.lit(SECONDS_PER_48)) / seconds)


SPLITS = ("train", "dev", "test")


def season_split(season: str | Column = "season") -> Column:
    """2015-2018 train, 2019 dev, 2020 test, null otherwise."""
    c = F.col(season) if isinstance(season, str) else season
    return (F.when(c.between(2015, 2018), F.lit("train"))
            .when(c == 2019, F.lit("dev"))
            .when(c == 2020, F.lit("test")))


def season_from_source_file(source_file: str | Column = "source_file") -> Column:
    """'00/odds-2014-15.xlsx' -> 2015: the first standalone four-digit
    number (not part of a longer digit run such as a league code), plus one."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return (F.regexp_extract(c, YEAR_PATTERN, 1).try_cast("int") + F.lit(1)).cast("int")


def season_label(season: str | Column) -> Column:
    """2015 -> '2014-15'."""
    c = F.col(season) if isinstance(season, str) else season
    return F.format_string("%d-%02d", c - 1, c % 100)


def pickem_number(cell: str | Column) -> Column:
    """Odds cell as a number: any 'pk' (any case) is 0, else the trimmed text
    read as a double, null when empty or not a number."""
    c = F.col(cell) if isinstance(cell, str) else cell
    return (F.when(c.isNull(), F.lit(None).cast("double"))
            .when(F.lower(c).contains("pk"), F.lit(0.0))
            .otherwise(F.trim(c).try_cast("double")))


def no_negative_zero(c: Column) -> Column:
    """Replace -0.0 by 0.0, keeping nulls."""
    return F.when(c == 0, F.lit(0.0)).otherwise(c)
