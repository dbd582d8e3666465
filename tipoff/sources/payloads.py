"""Raw service responses (JSON bodies) to typed rows.

A body holds ``resultSets``, each with ``headers`` and positional ``rowSet``
rows; only the first result set is read, and values are looked up by header
name so the header order may differ between payloads. Parsing is the
built-in ``from_json``: every rowSet value is read as text and cast after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.functions.columns import BOX_STATS

BOXSCORE_ENDPOINT = "boxscoretraditionalv2"
GAMELOG_ENDPOINT = "leaguegamelog"

# Result sets stay text here, so that only the first one must have the shape below.
_BODY_SCHEMA = "struct<resultSets:array<string>,_corrupt_record:string>"
_SET_SCHEMA = "struct<headers:array<string>,rowSet:array<array<string>>>"

# Service header of each box-score stat; turnovers are 'TO' in box scores and
# 'TOV' in game logs.
_BOX_HEADERS = {s: s.upper() for s in BOX_STATS} | {"tov": "TO"}
_LOG_HEADERS = {s: s.upper() for s in BOX_STATS} | {"tov": "TOV"}


def parse_payloads(payloads: DataFrame, endpoint: str) -> DataFrame:
    """Add ``first_set`` (the first result set) and ``reason`` (null if good).

    Reasons: 'http_status' for a failed fetch, 'unparseable' for a body that
    is not valid JSON (such as a truncated one), 'no_result_set' when the
    first result set, its headers or its rows are missing.
    """
    parsed = (payloads.where(F.col("endpoint") == endpoint)
              .withColumn("_j", F.from_json("body", _BODY_SCHEMA,
                                            {"columnNameOfCorruptRecord": "_corrupt_record",
                                             "mode": "PERMISSIVE"})))
    first = F.from_json(F.get(F.col("_j.resultSets"), 0), _SET_SCHEMA)
    reason = (F.when(F.col("http_status") != 200, F.lit("http_status"))
              .when(F.col("_j").isNull() | F.col("_j._corrupt_record").isNotNull(), F.lit("unparseable"))
              .when(first.isNull() | first["headers"].isNull() | first["rowSet"].isNull(),
                    F.lit("no_result_set")))
    return parsed.withColumn("first_set", first).withColumn("reason", reason).drop("_j")


def quarantine(parsed: DataFrame) -> DataFrame:
    """Payloads set aside, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "payload_id", "endpoint", "league_id", "season", "game_id", "fetched_at", "http_status", "reason")


def _rows(parsed: DataFrame) -> DataFrame:
    good = parsed.where(F.col("reason").isNull())
    return good.select("payload_id", "league_id", "season", "fetched_at",
                       F.col("first_set.headers").alias("_h"),
                       F.explode("first_set.rowSet").alias("_row"))


def _v(name: str) -> F.Column:
    """The row's value under header ``name``; null if the header is absent."""
    pos = F.array_position(F.col("_h"), F.lit(name)).cast("int")
    return F.when(pos > 0, F.get(F.col("_row"), pos - 1))


def boxscore_lines(parsed: DataFrame) -> DataFrame:
    """Player lines of good box-score payloads, one per rowSet entry."""
    rows = _rows(parsed)
    start = _v("START_POSITION")
    return rows.select(
        "payload_id", "fetched_at",
        _v("GAME_ID").try_cast("long").alias("game_id"),
        _v("TEAM_ID").try_cast("long").alias("team_id"),
        _v("PLAYER_ID").try_cast("long").alias("player_id"),
        _v("PLAYER_NAME").alias("player_name"),
        F.when(start != "", start).alias("start_position"),
        _v("COMMENT").alias("comment"),
        _v("MIN").alias("min"),
        *[_v(h).try_cast("double").alias(s) for s, h in _BOX_HEADERS.items()],
        "league_id", "season",
    )


def gamelog_rows(parsed: DataFrame) -> DataFrame:
    """Team game rows of good game-log payloads, one per rowSet entry."""
    rows = _rows(parsed)
    return rows.select(
        "payload_id", "fetched_at", "league_id", F.col("season").cast("int").alias("season"),
        _v("SEASON_ID").alias("season_id"),
        _v("GAME_ID").try_cast("long").alias("game_id"),
        _v("TEAM_ID").try_cast("long").alias("team_id"),
        _v("TEAM_ABBREVIATION").alias("team_abbreviation"),
        _v("TEAM_NAME").alias("team_name"),
        F.try_to_date(_v("GAME_DATE"), "yyyy-MM-dd").alias("game_date"),
        _v("MATCHUP").alias("matchup"),
        _v("WL").alias("wl"),
        _v("MIN").try_cast("double").try_cast("int").alias("min"),
        *[_v(h).try_cast("double").try_cast("int").alias(s) for s, h in _LOG_HEADERS.items()],
    )
