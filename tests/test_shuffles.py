"""How jobs move their rows between tasks, and what they store on the way."""

import datetime as dt

from builders import BOX_SCHEMA, SCHEDULE_SCHEMA, box_row, schedule_row

from tipoff.operators.checks import repeated_rows
from tipoff.plans.common import League
from tipoff.plans.features import build_matchup_features
from tipoff.plans.ingest import merge_refetches


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_and_lineups_move_three_times(spark, tmp_path):
    """By team game, by player for the form, and by game; never as wide rows of lineups."""
    day = dt.date(2014, 11, 1)
    spark.createDataFrame([schedule_row(1, 10, day)], SCHEDULE_SCHEMA).write.parquet(f"{tmp_path}/schedule.parquet")
    spark.createDataFrame([box_row(1, 10, 5, "12:00")], BOX_SCHEMA).write.parquet(f"{tmp_path}/boxscores.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = build_matchup_features(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # The latest schedule rows are worked out twice, and games counted by team and by game.
    assert plan.count("Exchange hashpartitioning") <= 3 + 2 + 2


def test_whole_rows_move_once_to_find_repeated_keys(spark):
    rows = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (2, "b"), (2, None), (3, "a"), (None, "a"), (None, "b")],
        "k long, v string")
    found = repeated_rows(rows, ["k"], "rows")
    assert _plan(found).count("Exchange hashpartitioning") == 1
    assert [tuple(r) for r in found.collect()] == [("rows", "2", 3)]


def test_fetched_lines_are_not_sorted_where_they_are_read(spark):
    """A task that reads a large file would hold all its lines in memory."""
    lines = spark.createDataFrame([box_row(1, 10, 5, "12:00")], BOX_SCHEMA)
    plan = _plan(merge_refetches(lines, lines))
    before_exchange = plan[plan.rindex("Exchange hashpartitioning"):]
    assert "Sort" not in before_exchange and "Aggregate" not in before_exchange


def test_played_lines_are_stored_by_column(spark, tmp_path):
    day = dt.date(2014, 11, 1)
    spark.createDataFrame([schedule_row(1, 10, day)], SCHEDULE_SCHEMA).write.parquet(f"{tmp_path}/schedule.parquet")
    spark.createDataFrame([box_row(1, 10, 5, "12:00"), box_row(1, 10, 6, None)], BOX_SCHEMA).write.parquet(
        f"{tmp_path}/boxscores.parquet")
    names = League(spark, str(tmp_path)).store_played().crosswalk()
    assert [tuple(r) for r in names.collect()] == [("00", 2015, 5, "Player 5")]
    assert "ReadSchema: struct<player_id:bigint,player_name:string,league_id:string,season:int>" in _plan(names)
