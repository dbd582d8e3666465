"""Team-strength forecasts against a direct solution of the same least squares."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import SCHEDULE_SCHEMA, schedule_row
from tipoff.operators import games
from tipoff.operators.strengths import strength_forecasts
from tipoff.plans import schedule
from tipoff.plans.common import League


def _direct(past, game):
    """Solve for the strengths with a row for every team game and every penalty."""
    teams = sorted({*past.team_id, *game.team_id})
    place = {t: i for i, t in enumerate(teams)}

    def inputs(rows):
        x = np.zeros((len(rows), 2 + 2 * len(teams)))
        for at, r in enumerate(rows.itertuples()):
            x[at, [0, 1, 2 + place[r.team_id]]] = 1, r.home, 1
            x[at, 2 + len(teams) + place[r.opp_team_id]] = -1
        return x

    penalty = np.diag(np.sqrt([0, 1] + [10] * 2 * len(teams)))
    found = np.linalg.lstsq(np.vstack([inputs(past), penalty]), np.append(past.pts, np.zeros(len(penalty))), rcond=None)
    return dict(zip(game.team_id, inputs(game) @ found[0]))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_forecasts_equal_a_direct_solution(spark, data_dir, odd_root, name):
    root = odd_root if name == "odd" else os.path.join(data_dir, name)
    tg = League(spark, root).team_games()
    dates = tg.select("game_id", "team_id", "league_id", "season", "game_date")
    rows = games.pair_opponents(tg).join(dates, ["game_id", "team_id"]).toPandas()
    rows = rows[rows.groupby("game_id").game_date.transform("nunique") == 1]
    whole = rows[rows.groupby("game_id").pts.transform("count") == 2]
    got = schedule.team_strength_forecast(spark, root).toPandas()
    eligible = {r.game_id for r in schedule.eligible_games(spark, root).collect()}
    assert len(got) > 200 and set(got.game_id) <= eligible and not got.duplicated(["game_id", "team_id"]).any()
    for game_id in sorted(eligible)[::23]:
        game = rows[rows.game_id == game_id]
        one = game.iloc[0]
        past = whole[(whole.league_id == one.league_id) & (whole.season == one.season)
                     & (whole.game_date < one.game_date)]
        found = got[got.game_id == game_id].set_index("team_id")
        assert len(found) == (2 if len(past) else 0)
        if len(past):
            assert (found.prior_games == len(past) // 2).all()
            assert found.predicted_pts.to_dict() == pytest.approx(_direct(past, game), abs=1e-6)


def test_scores_of_the_day_and_later_never_count(spark, data_dir):
    tg = games.games_played_before(League(spark, os.path.join(data_dir, "sf0.01")).team_games())
    day = F.lit(dt.date(2019, 1, 15))
    changed = tg.withColumn("pts", F.when(F.col("game_date") >= day, 500).otherwise(F.col("pts")))
    before, after = ({(r.game_id, r.team_id): r.predicted_pts for r in strength_forecasts(t).where(
        (F.col("game_date") <= day) & (F.col("season") == 2019)).collect()} for t in (tg, changed))
    assert len(before) > 50 and before == after


def test_nothing_to_learn_from_gives_no_forecast(spark):
    days = [dt.date(2014, 11, d) for d in range(1, 8)]
    rows = [schedule_row(i, t, day, home=t == 1, pts=None) for i, day in enumerate(days) for t in (1, 2)]
    tg = games.games_played_before(games.team_games(spark.createDataFrame(rows, SCHEDULE_SCHEMA)))
    assert strength_forecasts(tg).count() == 0
    assert strength_forecasts(tg.limit(0)).count() == 0
    scored = strength_forecasts(tg.withColumn("pts", F.lit(100))).collect()
    assert {r.game_id for r in scored} == {4, 5, 6}
    assert all(r.predicted_pts == pytest.approx(100, abs=1e-6) for r in scored)
