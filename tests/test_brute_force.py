"""Queries without reference SQL, checked against plain computations over
the same small tables."""

import os
import unicodedata
import re

import pytest
from pyspark.sql import functions as F

from compare import duck
from tipoff.plans import features, odds, ratings, schedule
from tipoff.plans.reference_sql import PLAYER_CROSSWALK, SEASON_SUMMARY


def _fold(name):
    s = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.combining(c))
    return re.sub(" +", " ", s.lower().strip(" "))


def test_unmatched_names_match_a_python_fold(spark, odd_root):
    con = duck(odd_root)
    cross = con.sql(PLAYER_CROSSWALK).fetchall()
    rat = con.sql("SELECT DISTINCT league_id, player_id, player_name FROM ratings").fetchall()
    exact = {(lg, n) for lg, _, n in rat}
    by_fold = {}
    for lg, rid, n in rat:
        by_fold.setdefault((lg, _fold(n)), set()).add((rid, n))
    want = set()
    for lg, season, pid, name in cross:
        if (lg, name) in exact:
            continue
        for rid, rname in by_fold.get((lg, _fold(name)), ()):
            want.add((lg, season, pid, name, rid, rname))
    got = {tuple(r) for r in ratings.unmatched_rating_names(spark, odd_root).collect()}
    assert got == want


def test_approx_summary_within_five_percent(spark, odd_root):
    exact = {(r[0], r[1]): (r[2], r[4]) for r in duck(odd_root).sql(SEASON_SUMMARY).fetchall()}
    got = schedule.approx_season_summary(spark, odd_root).collect()
    assert len(got) == len(exact)
    for r in got:
        games, players = exact[(r["league_id"], r["season"])]
        assert abs(r["approx_games"] - games) <= 0.05 * games
        assert abs(r["approx_players"] - players) <= 0.05 * players


def test_line_error_quantiles_have_the_right_rank(spark, odd_root):
    from tipoff.plans.common import League
    lg = League(spark, odd_root)
    c = odds.clean_odds_full(lg).where(F.col("ou_close").isNotNull() & F.col("schedule_pts").isNotNull())
    rows = c.select("game_id", "team_id", "league_id", "season", "ou_close", "schedule_pts").collect()
    games = {}
    for r in rows:
        games.setdefault(r["game_id"], []).append(r)
    errors = {}
    for rs in games.values():
        if len(rs) != 2:
            continue
        a, b = sorted(rs, key=lambda r: r["team_id"])
        errors.setdefault((a["league_id"], a["season"]), []).append(a["schedule_pts"] + b["schedule_pts"] - a["ou_close"])
    got = odds.approx_line_error_quantiles(spark, odd_root).collect()
    assert {(r["league_id"], r["season"]) for r in got} == set(errors)
    for r in got:
        errs = sorted(errors[(r["league_id"], r["season"])])
        n = len(errs)
        assert r["games"] == n
        ranks = [i + 1 for i, e in enumerate(errs) if e == r["value"]]
        assert ranks and min(abs(k - r["q"] * n) for k in ranks) <= max(0.01 * n, 1)


def test_feature_vector_is_the_columns_in_name_order(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    feats = features.build_matchup_features(spark, root).orderBy("game_id", "team_id").first()
    vec = features.assemble_feature_vector(spark, root).orderBy("game_id", "team_id").first()
    slots = ("c1", "f1", "f2", "g1", "g2", "s1")
    expect = [1.0 if feats.home else 0.0]
    for role, stats in (("other", "blk dreb stl tov"), ("this", "ast fg3a fg3m fga fgm fta ftm oreb pts")):
        expect += [feats[f"{role}_{slot}"][stat] for stat in stats.split() for slot in slots]
    assert len(expect) == 79
    assert vec["x"] == pytest.approx(expect) and vec["y"] == feats["team_pts"]


def test_wide_preset_keeps_the_base_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    base = features.build_matchup_features(spark, root).select("game_id", "team_id")
    wide = features.build_matchup_features_wide(spark, root)
    assert len(wide.schema["this_c1"].dataType.fields) == 19 and len(wide.schema["other_c1"].dataType.fields) == 14
    keys = wide.select("game_id", "team_id")
    assert keys.exceptAll(base).count() == 0 and base.exceptAll(keys).count() == 0
