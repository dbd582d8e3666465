"""Properties that hold on the real tables: sweep invariants, repeatable
samples, per-epoch permutations, argument checks, partition independence."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tipoff.operators import sampling
from tipoff.plans import features, grading, schedule


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_sweep_counts_add_up_and_pushes_grow(spark, root):
    sweep = grading.backtest_buffer_sweep(spark, root).cache()
    games = grading.game_totals(spark, root).where("season = 2020").groupBy("model").count()
    per = sweep.withColumn("n", F.col("won") + F.col("lost") + F.col("pushed"))
    joined = per.join(games, "model")
    assert joined.where(F.col("n") != F.col("count")).count() == 0
    w = Window.partitionBy("model", "market", "line").orderBy("buffer")
    dropped = sweep.withColumn("prev", F.lag("pushed").over(w)).where(F.col("pushed") < F.col("prev"))
    assert dropped.count() == 0


def test_sample_is_repeatable_and_exact_size(spark, root):
    a = schedule.sample_rows(spark, root, n=100, seed=3)
    b = schedule.sample_rows(spark, root, n=100, seed=3)
    c = schedule.sample_rows(spark, root, n=100, seed=4)
    ka = sorted((r["game_id"], r["team_id"]) for r in a.collect())
    assert len(set(ka)) == 100
    assert ka == sorted((r["game_id"], r["team_id"]) for r in b.collect())
    assert ka != sorted((r["game_id"], r["team_id"]) for r in c.collect())


def test_minibatches_are_fresh_permutations(spark, data_dir):
    df = spark.range(250).select(F.col("id").alias("game_id"), (F.col("id") % 2).alias("team_id"))
    mb = sampling.assign_minibatches(df.repartition(5), ["game_id", "team_id"], [1, 2, 3], 100, 9).cache()
    per = mb.groupBy("epoch").agg(F.count_distinct("position").alias("d"), F.min("position").alias("lo"),
                                  F.max("position").alias("hi")).collect()
    assert all((r["d"], r["lo"], r["hi"]) == (250, 0, 249) for r in per)
    sizes = sorted(r["count"] for r in mb.where("epoch = 1").groupBy("batch").count().collect())
    assert sizes == [50, 100, 100]
    e1 = {(r["game_id"], r["team_id"]): r["position"] for r in mb.where("epoch = 1").collect()}
    e2 = {(r["game_id"], r["team_id"]): r["position"] for r in mb.where("epoch = 2").collect()}
    assert e1 != e2
    again = sampling.assign_minibatches(df.repartition(3), ["game_id", "team_id"], [1], 100, 9)
    assert {(r["game_id"], r["team_id"]): r["position"] for r in again.collect()} == e1


@pytest.mark.parametrize("kwargs", [{"buffer": -1.0}, {"bet": "moneyline"}, {"category": "half"}])
def test_score_model_rejects_bad_arguments(spark, root, kwargs):
    with pytest.raises(ValueError):
        grading.score_model(spark, root, **kwargs)


def test_features_have_at_most_two_rows_per_game_and_79_inputs(spark, root):
    feats = features.build_matchup_features(spark, root)
    assert feats.groupBy("game_id").count().where("count > 2").count() == 0
    sizes = {r[0] for r in features.assemble_feature_vector(spark, root).select(F.size("x")).distinct().collect()}
    assert sizes == {79}
    tokens = features.build_slot_tokens(spark, root).select(F.size("tokens"), F.size(F.col("tokens")[0])).first()
    assert tuple(tokens) == (7, 21)
