"""Hand-worked cases: point-in-time form, lineup slots, rating snapshots,
odds decoding and backtests, each with its expected values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import BOX_SCHEMA, SCHEDULE_SCHEMA, box_row, schedule_row
from tipoff.operators import grading, modelinputs, odds, ratings, stats
from tipoff.operators.games import team_games
from tipoff.operators.lineups import extract_lineups, rank_lineup_slots

D = dt.date


def test_live_form_follows_trades_and_resets_each_season(spark):
    sched = spark.createDataFrame([
        schedule_row(1, 1, D(2014, 10, 28)), schedule_row(2, 1, D(2014, 10, 30)),
        schedule_row(3, 1, D(2014, 11, 1)), schedule_row(4, 2, D(2014, 11, 3)),
        schedule_row(5, 2, D(2015, 10, 28), season_id="22015"),
    ], SCHEDULE_SCHEMA)
    box = spark.createDataFrame([
        box_row(1, 1, 7, "24:00", 10.0), box_row(2, 1, 7, None), box_row(3, 1, 7, "36:00", 20.0),
        box_row(4, 2, 7, "12:00", 5.0), box_row(5, 2, 7, "30:00", 9.0),
    ], BOX_SCHEMA)
    form = stats.with_prior_form(stats.played_lines(box, team_games(sched)))
    got = {r["game_id"]: (r["prior_seconds"], r["pts_per48"]) for r in form.collect()}
    assert got == {1: (0, 0.0), 3: (1440, 20.0), 4: (3600, 24.0), 5: (0, 0.0)}


def test_same_date_lines_do_not_see_each_other(spark):
    sched = spark.createDataFrame([schedule_row(1, 1, D(2014, 10, 28)), schedule_row(2, 2, D(2014, 10, 28)),
                                   schedule_row(3, 1, D(2014, 10, 29))], SCHEDULE_SCHEMA)
    box = spark.createDataFrame([box_row(1, 1, 7, "10:00", 4.0), box_row(2, 2, 7, "20:00", 6.0),
                                 box_row(3, 1, 7, "5:00", 1.0)], BOX_SCHEMA)
    form = stats.with_prior_form(stats.played_lines(box, team_games(sched)))
    got = {r["game_id"]: r["prior_seconds"] for r in form.collect()}
    assert got == {1: 0, 2: 0, 3: 1800}


def _lineup_frame(spark):
    rows = [(1, 1, 11, "F", 2400, 900), (1, 1, 12, "F", 1500, 1200), (1, 1, 13, "C", 1800, 800),
            (1, 1, 14, "G", 1800, 1000), (1, 1, 15, "G", 2100, 1000), (1, 1, 16, None, 1200, 100),
            (1, 1, 17, None, 1200, 700)]
    return spark.createDataFrame(rows, "game_id long, team_id long, player_id long, start_position string, "
                                       "seconds int, prior_seconds long")


def test_lineup_slots_rank_by_prior_seconds(spark):
    slots = rank_lineup_slots(extract_lineups(_lineup_frame(spark), "game"))
    got = {r["player_id"]: r["slot"] for r in slots.collect()}
    assert got == {11: "F2", 12: "F1", 13: "C1", 14: "G1", 15: "G2", 16: "S1"}


def test_substitute_by_prior_seconds(spark):
    slots = rank_lineup_slots(extract_lineups(_lineup_frame(spark), "prior"))
    got = {r["player_id"]: r["slot"] for r in slots.collect()}
    assert got[17] == "S1" and 16 not in got


def _ratings(spark):
    cols = ", ".join(f"{c} double" for c in ratings.RATING_VALUES)
    rows = []
    for idx, (name, season, v) in enumerate([("A", 2014, 1.0), ("A", 2015, 2.0), ("A", 2016, 3.0),
                                             ("A", 2017, 4.0), ("B", 2016, 3.0), ("C", 2016, 1.0),
                                             ("C", 2017, 5.0)]):
        rows.append((name, name.lower(), season, "00", idx) + tuple(v for _ in ratings.RATING_VALUES))
    return spark.createDataFrame(rows, f"player_name string, player_id string, season int, league_id string, "
                                       f"row_idx long, {cols}")


def test_rating_snapshot_default_and_prior(spark):
    targets = spark.createDataFrame([("00", 2016)], "league_id string, target_season int")
    r = _ratings(spark)
    default = {x["rating_player_id"]: x["war_total"] for x in ratings.select_rating_snapshot(r, targets).collect()}
    prior = {x["rating_player_id"]: x["war_total"]
             for x in ratings.select_rating_snapshot_prior(r, targets).collect()}
    assert default == {"a": 4.0, "c": 5.0}
    assert prior == {"a": 2.0}


def test_odds_dates_sides_and_signed_spreads(spark):
    rows = [("T/odds-2014-15.xlsx", "T", 0, 1028, "V", "Away", "195", "191.5", 400),
            ("T/odds-2014-15.xlsx", "T", 1, 1028, "H", "Home", "7.5", "9.5", -500),
            ("T/odds-2014-15.xlsx", "T", 2, 101, "V", "Away", "PK", "1", -110),
            ("T/odds-2014-15.xlsx", "T", 3, 101, "H", "Home", "200", "201", -110),
            ("T/odds-2014-15.xlsx", "T", 4, 1005, "N", "Away", "3", "4", -170),
            ("T/odds-2014-15.xlsx", "T", 5, 1005, "N", "Home", "210", "212", 150)]
    lines = spark.createDataFrame(rows, "source_file string, league_id string, row_idx long, month_day int, "
                                        "vh string, team string, open_line string, close_line string, ml int") \
        .withColumn("final", F.lit(100))
    dated = {r["row_idx"]: r["game_date"] for r in odds.infer_odds_dates(lines).collect()}
    assert dated == {0: D(2014, 10, 28), 1: D(2014, 10, 28), 2: D(2015, 1, 1), 3: D(2015, 1, 1),
                     4: D(2015, 10, 5), 5: D(2015, 10, 5)}
    pairs = odds.decode_total_spread(odds.odds_pairs(odds.normalize_pickem(odds.infer_odds_dates(lines))))
    signed = {r["row_idx"]: (r["side"], r["ou_open"], r["ou_close"], r["spread_open"], r["spread_close"])
              for r in odds.sign_spreads(pairs).collect()}
    assert signed == {0: ("away", 195.0, 191.5, 7.5, 9.5), 1: ("home", 195.0, 191.5, -7.5, -9.5),
                      2: ("away", 200.0, 201.0, 0.0, 1.0), 3: ("home", 200.0, 201.0, 0.0, -1.0),
                      4: ("away", 210.0, 212.0, -3.0, -4.0), 5: ("home", 210.0, 212.0, 3.0, 4.0)}
    assert all(str(v[3]) != "-0.0" and str(v[4]) != "-0.0" for v in signed.values())


def _aligned(spark):
    games = [(1, (100, 110), (98.0, 108.0), 215.0, -5.0), (2, (105, 100), (110.0, 102.0), 205.0, 5.0),
             (3, (90, 95), (100.0, 101.0), 200.0, -2.0), (4, (120, 100), (104.0, 106.5), 210.0, -2.0)]
    rows = []
    for g, (a1, a2), (p1, p2), total, s2 in games:
        rows.append(("m", g, 1, 2020, a1, p1, total, total, -s2, -s2))
        rows.append(("m", g, 2, 2020, a2, p2, total, total, s2, s2))
    return spark.createDataFrame(rows, "model string, game_id long, team_id long, season int, actual int, "
                                       "predicted double, ou_open double, ou_close double, spread_open double, "
                                       "spread_close double")


@pytest.mark.parametrize("buffer,totals,spreads", [(0.0, (2, 2, 0), (1, 3, 0)), (1.0, (1, 1, 2), (1, 1, 2))])
def test_backtests(spark, buffer, totals, spreads):
    pairs = grading.game_pairs(_aligned(spark))
    t = grading.backtest(pairs, "total", "close", buffer, 2020).collect()[0]
    s = grading.backtest(pairs, "spread", "close", buffer, 2020).collect()[0]
    assert (t["won"], t["lost"], t["pushed"]) == totals
    assert (s["won"], s["lost"], s["pushed"]) == spreads


def test_hit_rates_round_half_to_even(spark):
    got = {(r["market"], r["line"]): r["hit_rate"]
           for r in grading.hit_rates(grading.game_pairs(_aligned(spark)), 2020).collect()}
    assert got[("total", "close")] == 0.75 and got[("spread", "close")] == 0.5


def test_paired_and_row_losses(spark):
    from tipoff.plans.grading import smooth_l1
    pairs = grading.game_pairs(_aligned(spark))
    t = grading.game_totals(pairs).select(F.avg(F.abs(F.col("predicted_total") - F.col("actual_total")))).first()[0]
    m = grading.game_margins(pairs).select(
        F.avg(F.abs(F.col("predicted_margin") - F.col("actual_margin")))).first()[0]
    assert (t, m) == (9.125, 7.375)
    e = _aligned(spark).select((F.col("predicted") - F.col("actual")).alias("e"))
    l1, sl1 = e.select(F.avg(F.abs("e")), F.avg(smooth_l1(F.col("e")))).first()
    assert (l1, sl1) == (6.1875, 5.6875)


def test_folded_names_link_only_where_the_exact_name_misses(spark):
    rated = spark.createDataFrame(
        [("00", 0, "a1", "Luka Dončić", 2014), ("00", 1, "b1", "Ann Lee", 2014), ("00", 2, "c1", "ann lee", 2015),
         ("00", 3, "d1", "Nobody Else", 2014)],
        "league_id string, row_idx long, player_id string, player_name string, season int")
    crosswalk = spark.createDataFrame(
        [("00", 2015, 7, "Luka Doncic"), ("00", 2015, 7, "Luka Dončić"), ("00", 2016, 7, "luka  doncic"),
         ("00", 2015, 8, "Ann Lee")], "league_id string, season int, player_id long, player_name string")
    got = {(r.target_season, r.row_idx, r.player_id, r.match)
           for r in ratings.link_folded_names(rated, crosswalk).collect()}
    assert got == {(2015, 0, 7, "exact"), (2016, 0, 7, "folded"), (2015, 1, 8, "exact"), (2016, 1, None, None),
                   (2015, 2, None, None), (2016, 2, None, None), (2015, 3, None, None), (2016, 3, None, None)}
    pairs = ratings.linked_names(rated, crosswalk).where("match = 'folded'")
    assert {(r.player_name, r.rating_name) for r in pairs.collect()} == {
        ("Luka Doncic", "Luka Dončić"), ("luka  doncic", "Luka Dončić")}


def test_standardized_inputs_have_mean_zero_and_deviation_one(spark):
    rows = spark.createDataFrame(
        [(1, 1, "train", [1.0, 5.0], 0.0), (2, 1, "train", [3.0, 5.0], 0.0), (3, 1, "train", [5.0, 5.0], 0.0),
         (4, 1, "test", [9.0, 2.0], 0.0)], "game_id long, team_id long, split string, x array<double>, y double")
    own = {r.game_id: r.z for r in modelinputs.standardize(rows).collect()}
    assert own == {1: [-1.0, 0.0], 2: [0.0, 0.0], 3: [1.0, 0.0], 4: [0.0, 0.0]}
    fitted = {r.game_id: r.z for r in modelinputs.standardize(rows, "train").collect()}
    assert fitted[4] == [3.0, 0.0]
    assert modelinputs.standardize(rows.limit(0)).count() == 0
