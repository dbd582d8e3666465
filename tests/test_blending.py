"""Blended forecasts against a plain least-squares fit, and bets that later facts leave alone."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tipoff.operators import blending, grading as operators
from tipoff.plans import grading
from tipoff.plans.common import League
from tipoff.plans.odds import clean_odds_full

ROWS = "model string, game_id long, team_id long, predicted_pts double, pts int"


def _plain_weights(table):
    """``table`` has a row per team game and a column per model; gaps take the row's mean."""
    x = table.drop(columns="pts").apply(lambda r: r.fillna(r.mean()), axis=1).to_numpy()
    k = x.shape[1]
    return np.linalg.lstsq(np.vstack([x, np.eye(k)]), np.append(table.pts, np.full(k, 1 / k)), rcond=None)[0]


def test_weights_and_blend_equal_least_squares(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = grading._forecast_vs_actual(League(spark, root)).toPandas()
    keys = ["season", "game_id", "team_id"]
    wide = rows.pivot(index=keys, columns="model", values="predicted_pts")
    wide["pts"] = rows.groupby(keys).pts.first()
    want = _plain_weights(wide.loc[2019])
    got = {r.model: r.weight for r in grading.blend_weights(spark, root).collect()}
    assert [got[m] for m in wide.columns[:-1]] == pytest.approx(want, abs=1e-8)

    test = wide.loc[2020].drop(columns="pts")
    filled = test.apply(lambda r: r.fillna(r.mean()), axis=1) @ want
    blends = {(r.game_id, r.team_id): r for r in grading.blend_forecasts(spark, root).collect()}
    assert blends.keys() == set(filled.index) and test.isna().any(axis=None)
    for key, value in filled.items():
        assert blends[key].predicted_pts == pytest.approx(value, abs=1e-7)
        assert blends[key].models == test.loc[key].count()


def test_models_that_agree_share_the_weight(spark):
    rows = spark.createDataFrame([(m, g, 1, 100.0 + g, 100 + g) for m in ("a", "b") for g in range(9)], ROWS)
    weights = blending.fit_weights(rows)
    assert weights["a"] == pytest.approx(weights["b"]) == pytest.approx(0.5, abs=1e-4)


def test_no_earlier_season_gives_no_blend(spark):
    rows = spark.createDataFrame([("a", 1, 1, 100.0, 90)], ROWS)
    assert blending.fit_weights(rows.limit(0)) == {}
    assert blending.blend(rows, {}).count() == 0
    assert blending.blend(rows, {"b": 1.0}).count() == 0


def test_results_and_later_forecasts_never_change_the_bets(spark, data_dir):
    lg = League(spark, os.path.join(data_dir, "sf0.01"))
    forecasts, clean = lg.raw.forecasts, clean_odds_full(lg)
    before = operators.bet_sheet(forecasts, clean, 2020, 1.0).collect()
    late = (forecasts.join(lg.team_games().select("game_id", "team_id", "game_date"), ["game_id", "team_id"])
            .withColumn("issued_at", F.col("game_date").cast("timestamp"))
            .withColumn("forecast_id", -F.col("forecast_id")).withColumn("predicted_pts", F.lit(500.0)))
    unplayed = clean.withColumns({c: F.lit(None).cast("int") for c in ("pts", "schedule_pts", "ou_close")})
    after = operators.bet_sheet(forecasts.unionByName(late.select(forecasts.columns)), unplayed, 2020, 1.0).collect()
    assert len(before) > 100 and set(before) == set(after)
    assert {r.market for r in before} == {"total", "spread"} and all(r.edge > 1 for r in before)
