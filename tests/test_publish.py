"""Written tables: partitions, reports and resumed runs."""

import os
import tempfile

from tipoff.plans import features, odds, publish, schedule
from tipoff.plans.features import base_features
from tipoff.sources.sinks import stage_done


def test_schedule_written_by_league_and_season(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="tipoff-publish-")
    path = publish.publish_schedule(spark, root, out)
    written = spark.read.parquet(path)
    assert written.count() == schedule.load_schedule(spark, root).count()
    assert {"league_id", "season"} <= set(written.columns)
    assert stage_done(spark, os.path.join(out, "reports", "schedule_matchups"))


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_features_are_written_again_only_where_they_differ(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="tipoff-features-")
    table = publish.publish_features(spark, root, out, "base")
    first = _rows(table.read())
    assert len(first) == features.build_matchup_features(spark, root).count()
    places = table._places(None)
    publish.publish_features(spark, root, out, "base")
    assert table._places(None) == places and _rows(table.read()) == first


def test_refetch_merge_is_idempotent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    table = os.path.join(tempfile.mkdtemp(prefix="tipoff-merge-"), "lines")
    once = _rows(spark.read.parquet(publish.merge_refetches_into(spark, root, table)))
    os.makedirs(os.path.join(table, "000000001-stopped"))  # what a merge that was stopped leaves
    assert _rows(spark.read.parquet(publish.merge_refetches_into(spark, root, table))) == once


def test_score_is_stored_with_the_team_games_it_leaves_out(spark, odd_root):
    out = tempfile.mkdtemp(prefix="tipoff-score-")
    spark.read.parquet(publish.publish_score(spark, odd_root, out))
    left_out = spark.read.parquet(os.path.join(out, "reports", "score_mismatches"))
    assert _rows(left_out) == _rows(odds.reconcile_points(spark, odd_root))
