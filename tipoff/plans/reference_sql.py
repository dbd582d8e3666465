"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant is a complete query over views named like the raw tables
(schedule, boxscores, ratings, odds_lines, team_aliases, forecasts). They
are written independently of the DataFrame plans (windows where the plans
aggregate, joins where the plans group) and the tests compare both.
"""

from __future__ import annotations

STATS = ("pts", "ast", "oreb", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "stl", "dreb", "blk", "tov")


def _cols(fmt: str, sep: str = ", ") -> str:
    return sep.join(fmt.format(s=s) for s in STATS)


TEAM_GAMES_CTE = """
tg AS (
  SELECT * EXCLUDE (rn),
         CAST(substr(season_id, 2) AS INTEGER) + 1 AS season,
         coalesce(split_part(matchup, ' ', 2) = 'vs.', false) AS home
  FROM (SELECT *, row_number() OVER (PARTITION BY game_id, team_id ORDER BY fetched_at DESC) AS rn
        FROM schedule) WHERE rn = 1
)"""

NAMED_TEAM_GAMES_CTE = TEAM_GAMES_CTE + """,
sched_alias AS (SELECT league_id, alias, min(team_name) AS regular FROM team_aliases
                WHERE used_by = 'schedule' GROUP BY ALL),
tgn AS (
  SELECT tg.* REPLACE (coalesce(a.regular, tg.team_name) AS team_name)
  FROM tg LEFT JOIN sched_alias a ON a.league_id = tg.league_id AND a.alias = tg.team_name
)"""

LINES_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY fetched_at DESC) AS rn
    FROM boxscores) WHERE rn = 1
),
lines AS (
  SELECT *,
         CASE WHEN regexp_full_match(min, '[0-9]+:[0-9]{2}')
              THEN CAST(split_part(min, ':', 1) AS INTEGER) * 60 + CAST(split_part(min, ':', 2) AS INTEGER)
         END AS seconds,
         min IS NOT NULL AND NOT regexp_full_match(min, '[0-9]+:[0-9]{2}') AS malformed
  FROM cur
)"""

PLAYED_CTE = TEAM_GAMES_CTE + "," + LINES_CTE + """,
played AS (
  SELECT l.* REPLACE (t.league_id AS league_id), t.game_date, t.season FROM lines l JOIN tg t USING (game_id, team_id)
  WHERE l.seconds IS NOT NULL
)"""

FORM_CTE = PLAYED_CTE + f""",
form AS (
  SELECT *, CAST(coalesce(sum(seconds) OVER w, 0) AS BIGINT) AS prior_seconds,
         {_cols("CAST(coalesce(sum(coalesce({s}, 0)) OVER w, 0) AS BIGINT) AS p_{s}")}
  FROM played
  WINDOW w AS (PARTITION BY season, player_id ORDER BY date_diff('day', DATE '1970-01-01', game_date)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
rated AS (
  SELECT *, {_cols("CASE WHEN prior_seconds = 0 THEN 0.0 ELSE p_{s} * 2880 / prior_seconds END AS {s}_per48")}
  FROM form
)"""

RATES = _cols("{s}_per48")

LINEUP_CTE = FORM_CTE + """,
bench_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY game_id, team_id ORDER BY seconds DESC, player_id) AS rn_game,
            row_number() OVER (PARTITION BY game_id, team_id ORDER BY prior_seconds DESC, player_id) AS rn_prior
  FROM rated WHERE start_position IS NULL
),
lineup AS (
  SELECT *, start_position AS position, false AS is_sub FROM rated WHERE start_position IS NOT NULL
  UNION ALL BY NAME
  SELECT * EXCLUDE (rn_game, rn_prior), 'S' AS position, true AS is_sub FROM bench_ranked WHERE rn_game = 1
),
slots AS (
  SELECT *, position || CAST(row_number() OVER (PARTITION BY game_id, team_id, is_sub, position
                                                ORDER BY prior_seconds DESC, player_id) AS VARCHAR) AS slot
  FROM lineup
)"""

LOAD_SCHEDULE = "WITH " + NAMED_TEAM_GAMES_CTE + """
SELECT game_id, team_id, league_id, season, game_date, team_name, team_abbreviation, matchup, home, wl, pts,
       fetched_at FROM tgn"""

LOAD_BOXSCORES = "WITH " + TEAM_GAMES_CTE + "," + LINES_CTE + """
SELECT l.game_id, l.team_id, l.player_id, l.league_id, t.season, t.game_date, l.player_name, l.start_position,
       l.seconds, l.seconds IS NOT NULL AS played, l.fgm, l.fga, l.fg3m, l.fg3a, l.ftm, l.fta, l.oreb, l.dreb,
       l.reb, l.ast, l.stl, l.blk, l.tov, l.pf, l.pts, l.plus_minus, l.fetched_at
FROM lines l LEFT JOIN tg t USING (game_id, team_id) WHERE NOT l.malformed"""

CLOCK_TO_SECONDS = """
SELECT game_id, team_id, player_id, fetched_at, min,
       CASE WHEN regexp_full_match(min, '[0-9]+:[0-9]{2}')
            THEN CAST(split_part(min, ':', 1) AS INTEGER) * 60 + CAST(split_part(min, ':', 2) AS INTEGER) END
         AS seconds,
       coalesce(min IS NOT NULL AND NOT regexp_full_match(min, '[0-9]+:[0-9]{2}'), false) AS malformed
FROM boxscores"""

GAMES_PLAYED_BEFORE = "WITH " + TEAM_GAMES_CTE + """
SELECT game_id, team_id, season, game_date,
       CAST(count(*) OVER (PARTITION BY season, team_id ORDER BY game_date, game_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS BIGINT) AS games_before
FROM tg"""

RUNNING_PLAYER_TOTALS = "WITH " + PLAYED_CTE + f"""
SELECT game_id, team_id, player_id, season, game_date,
       CAST(sum(seconds) OVER w AS BIGINT) AS total_seconds,
       {_cols("CAST(sum(coalesce({s}, 0)) OVER w AS BIGINT) AS total_{s}")}
FROM played
WINDOW w AS (PARTITION BY season, player_id ORDER BY date_diff('day', DATE '1970-01-01', game_date)
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

LIVE_PLAYER_STATS = "WITH " + FORM_CTE + f"""
SELECT game_id, team_id, player_id, season, game_date, prior_seconds, {RATES} FROM rated"""

PLAYER_STATS_ASOF = "WITH " + PLAYED_CTE + f""",
agg AS (
  SELECT player_id, count(*) AS games, CAST(sum(seconds) AS BIGINT) AS prior_seconds,
         {_cols("CAST(sum(coalesce({s}, 0)) AS BIGINT) AS t_{s}")}
  FROM played WHERE season = 2020 AND game_date < DATE '2020-01-15' GROUP BY player_id
)
SELECT player_id, DATE '2020-01-15' AS as_of, CAST(games AS BIGINT) AS games, prior_seconds,
       {_cols("CASE WHEN prior_seconds = 0 THEN 0.0 ELSE t_{s} * 2880 / prior_seconds END AS {s}_per48")}
FROM agg"""

PLAYER_SEASON_RATES = "WITH " + PLAYED_CTE + f""",
agg AS (
  SELECT season, player_id, count(*) AS games, CAST(sum(seconds) AS BIGINT) AS seconds,
         {_cols("CAST(sum(coalesce({s}, 0)) AS BIGINT) AS t_{s}")}
  FROM played GROUP BY season, player_id
)
SELECT season, player_id, CAST(games AS BIGINT) AS games, seconds,
       {_cols("CASE WHEN seconds = 0 THEN 0.0 ELSE t_{s} * 2880 / seconds END AS {s}_per48")}
FROM agg"""

PLAYER_CALENDAR = "WITH " + PLAYED_CTE + f""",
daily AS (
  SELECT league_id, season, player_id, game_date, sum(seconds) AS d_seconds,
         {_cols("sum(coalesce({s}, 0)) AS d_{s}")}
  FROM played GROUP BY ALL
),
bounds AS (SELECT league_id, season, min(game_date) AS lo, max(game_date) AS hi FROM played GROUP BY ALL),
players AS (SELECT DISTINCT league_id, season, player_id FROM played),
grid AS (
  SELECT p.league_id, p.season, p.player_id, CAST(d.day AS DATE) AS calendar_date
  FROM players p JOIN bounds b USING (league_id, season),
       LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS day) d
),
acc AS (
  SELECT g.league_id, g.season, g.calendar_date, g.player_id,
         CAST(coalesce(sum(d.d_seconds), 0) AS BIGINT) AS prior_seconds,
         {_cols("CAST(coalesce(sum(d.d_{s}), 0) AS BIGINT) AS t_{s}")}
  FROM grid g LEFT JOIN daily d
    ON d.league_id = g.league_id AND d.season = g.season AND d.player_id = g.player_id
   AND d.game_date < g.calendar_date
  GROUP BY ALL
)
SELECT league_id, season, calendar_date, player_id, prior_seconds,
       {_cols("CASE WHEN prior_seconds = 0 THEN 0.0 ELSE t_{s} * 2880 / prior_seconds END AS {s}_per48")}
FROM acc"""

PLAYER_CROSSWALK = "WITH " + PLAYED_CTE + """
SELECT DISTINCT league_id, season, player_id, player_name FROM played"""

SEASON_SUMMARY = "WITH " + TEAM_GAMES_CTE + """,
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY fetched_at DESC) AS rn
    FROM boxscores) WHERE rn = 1
),
per_lines AS (
  SELECT t.league_id, t.season, CAST(count(DISTINCT c.player_id) AS BIGINT) AS players,
         CAST(count(*) AS BIGINT) AS stat_lines
  FROM cur c JOIN tg t USING (game_id, team_id) WHERE c.min IS NOT NULL GROUP BY ALL
),
per_games AS (
  SELECT league_id, season, CAST(count(DISTINCT game_id) AS BIGINT) AS games,
         CAST(count(DISTINCT team_id) AS BIGINT) AS teams, min(game_date) AS first_date,
         max(game_date) AS last_date, CAST(max(year(game_date)) AS INTEGER) AS season_year
  FROM tg GROUP BY ALL
)
SELECT g.league_id, g.season, g.games, g.teams, coalesce(l.players, 0) AS players,
       coalesce(l.stat_lines, 0) AS stat_lines, g.first_date, g.last_date, g.season_year
FROM per_games g LEFT JOIN per_lines l USING (league_id, season)"""

EXTRACT_LINEUPS = "WITH " + LINEUP_CTE + """
SELECT game_id, team_id, player_id, position, seconds FROM lineup"""

EXTRACT_LINEUPS_PRIOR_SUB = "WITH " + FORM_CTE + """,
bench AS (
  SELECT *, row_number() OVER (PARTITION BY game_id, team_id ORDER BY prior_seconds DESC, player_id) AS rn
  FROM rated WHERE start_position IS NULL
)
SELECT game_id, team_id, player_id, start_position AS position, seconds FROM rated
WHERE start_position IS NOT NULL
UNION ALL
SELECT game_id, team_id, player_id, 'S' AS position, seconds FROM bench WHERE rn = 1"""

RANK_LINEUP_SLOTS = "WITH " + LINEUP_CTE + """
SELECT game_id, team_id, player_id, prior_seconds, slot FROM slots"""

ELIGIBLE_GAMES = "WITH " + TEAM_GAMES_CTE + """,
gb AS (
  SELECT *, count(*) OVER (PARTITION BY season, team_id ORDER BY game_date, game_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS games_before
  FROM tg
)
SELECT game_id, min(league_id) AS league_id, min(season) AS season, min(game_date) AS game_date
FROM gb GROUP BY game_id
HAVING count(*) = 2 AND count(DISTINCT game_date) = 1 AND min(games_before) > 3"""

PAIR_OPPONENTS = "WITH " + TEAM_GAMES_CTE + """,
two AS (SELECT game_id FROM tg GROUP BY game_id HAVING count(*) = 2)
SELECT a.game_id, a.team_id, b.team_id AS opp_team_id, a.home, b.home AS opp_home, a.pts, b.pts AS opp_pts
FROM tg a JOIN tg b ON a.game_id = b.game_id AND a.team_id <> b.team_id
WHERE a.game_id IN (SELECT game_id FROM two)"""

ASSIGN_SEASON_SPLIT = """
SELECT DISTINCT league_id, CAST(substr(season_id, 2) AS INTEGER) + 1 AS season,
       CASE WHEN CAST(substr(season_id, 2) AS INTEGER) + 1 BETWEEN 2015 AND 2018 THEN 'train'
            WHEN CAST(substr(season_id, 2) AS INTEGER) + 1 = 2019 THEN 'dev'
            WHEN CAST(substr(season_id, 2) AS INTEGER) + 1 = 2020 THEN 'test' END AS split
FROM schedule"""

ODDS_DATED_CTE = """
od AS (
  SELECT *, CAST(regexp_extract(source_file, '(?:^|[^0-9])([0-9]{4})(?:[^0-9]|$)', 1) AS INTEGER) + 1 AS season,
         month_day // 100 AS mon, month_day % 100 AS dy
  FROM odds_lines
),
jan AS (SELECT source_file, min(row_idx) AS first_jan FROM od WHERE mon = 1 GROUP BY source_file),
dated AS (
  SELECT od.*, try_strptime(printf('%04d-%02d-%02d',
           CASE WHEN jan.first_jan IS NOT NULL AND od.row_idx >= jan.first_jan THEN od.season ELSE od.season - 1 END,
           od.mon, od.dy), '%Y-%m-%d')::DATE AS game_date
  FROM od LEFT JOIN jan USING (source_file)
)"""

INFER_ODDS_DATES = "WITH " + ODDS_DATED_CTE + """
SELECT source_file, row_idx, season, game_date FROM dated"""

ODDS_ALIAS_CTE = """
odds_alias AS (SELECT league_id, alias, min(team_name) AS regular FROM team_aliases
               WHERE used_by = 'odds' GROUP BY ALL)"""

CANONICALIZE_TEAMS = "WITH " + ODDS_ALIAS_CTE + """
SELECT o.source_file, o.row_idx, o.team, a.regular AS team_name
FROM odds_lines o LEFT JOIN odds_alias a ON a.league_id = o.league_id AND a.alias = o.team"""

PICKEM = """CASE WHEN {c} IS NULL THEN NULL WHEN contains(lower({c}), 'pk') THEN 0.0
                 ELSE try_cast(trim({c}) AS DOUBLE) END"""

NORMALIZE_PICKEM = f"""
SELECT source_file, row_idx, {PICKEM.format(c="open_line")} AS open_value,
       {PICKEM.format(c="close_line")} AS close_value
FROM odds_lines"""

PAIRS_CTE = ODDS_DATED_CTE + "," + ODDS_ALIAS_CTE + f""",
cells AS (
  SELECT d.*, {PICKEM.format(c="d.open_line")} AS open_value, {PICKEM.format(c="d.close_line")} AS close_value,
         a.regular AS team_name, d.row_idx // 2 AS pair_no
  FROM dated d LEFT JOIN odds_alias a ON a.league_id = d.league_id AND a.alias = d.team
),
pairs AS (
  SELECT f.source_file, f.pair_no, f.row_idx AS first_idx, s.row_idx AS second_idx,
         CASE WHEN f.vh = 'H' THEN f.row_idx ELSE s.row_idx END AS home_idx,
         CASE WHEN s.vh = 'V' THEN s.row_idx ELSE f.row_idx END AS away_idx,
         coalesce(f.game_date = s.game_date, false) AS same_date
  FROM cells f JOIN cells s ON f.source_file = s.source_file AND f.row_idx % 2 = 0 AND s.row_idx = f.row_idx + 1
),
sided AS (
  SELECT p.*, h.open_value AS h_open, w.open_value AS a_open, h.close_value AS h_close, w.close_value AS a_close,
         h.ml AS h_ml, w.ml AS a_ml
  FROM pairs p JOIN cells h ON h.source_file = p.source_file AND h.row_idx = p.home_idx
               JOIN cells w ON w.source_file = p.source_file AND w.row_idx = p.away_idx
  WHERE p.home_idx <> p.away_idx
),
decoded AS (
  SELECT *,
    CASE WHEN h_open IS NOT NULL AND a_open IS NOT NULL THEN greatest(h_open, a_open) END AS ou_open,
    CASE WHEN h_open IS NOT NULL AND a_open IS NOT NULL THEN least(h_open, a_open) END AS sp_open,
    CASE WHEN h_close IS NOT NULL AND a_close IS NOT NULL THEN greatest(h_close, a_close) END AS ou_close,
    CASE WHEN h_close IS NOT NULL AND a_close IS NOT NULL THEN least(h_close, a_close) END AS sp_close,
    coalesce(h_ml IS NOT NULL AND a_ml IS NOT NULL AND h_ml <= a_ml, false) AS home_fav
  FROM sided
),
signed AS (
  SELECT source_file, pair_no, same_date, ou_open, ou_close, home_idx AS row_idx, 'home' AS side,
         home_fav AS is_favorite,
         CASE WHEN home_fav THEN 0.0 - sp_open ELSE sp_open END AS spread_open,
         CASE WHEN home_fav THEN 0.0 - sp_close ELSE sp_close END AS spread_close
  FROM decoded
  UNION ALL
  SELECT source_file, pair_no, same_date, ou_open, ou_close, away_idx, 'away', NOT home_fav,
         CASE WHEN NOT home_fav THEN 0.0 - sp_open ELSE sp_open END,
         CASE WHEN NOT home_fav THEN 0.0 - sp_close ELSE sp_close END
  FROM decoded
)"""

PAIR_ODDS_ROWS = "WITH " + PAIRS_CTE + """
SELECT source_file, pair_no, home_idx AS home_row_idx, away_idx AS away_row_idx FROM pairs
WHERE home_idx <> away_idx"""

DECODE_TOTAL_SPREAD = "WITH " + PAIRS_CTE + """
SELECT source_file, pair_no, ou_open, sp_open AS spread_open, ou_close, sp_close AS spread_close FROM decoded"""

SIGN_SPREADS = "WITH " + PAIRS_CTE + """
SELECT source_file, row_idx, side, is_favorite,
       CASE WHEN spread_open = 0 THEN 0.0 ELSE spread_open END AS spread_open,
       CASE WHEN spread_close = 0 THEN 0.0 ELSE spread_close END AS spread_close
FROM signed"""

CLEAN_CTE = PAIRS_CTE + "," + NAMED_TEAM_GAMES_CTE + """,
odds_rows AS (
  SELECT s.source_file, s.row_idx, c.league_id, c.team_name, c.game_date, c.final AS pts, c.ml,
         s.ou_open, s.ou_close,
         CASE WHEN s.spread_open = 0 THEN 0.0 ELSE s.spread_open END AS spread_open,
         CASE WHEN s.spread_close = 0 THEN 0.0 ELSE s.spread_close END AS spread_close
  FROM signed s JOIN cells c ON c.source_file = s.source_file AND c.row_idx = s.row_idx
  WHERE s.same_date AND c.team_name IS NOT NULL
),
matched AS (
  SELECT t.game_id, t.team_id, t.league_id, t.season, t.team_name, t.game_date, t.pts AS schedule_pts,
         o.source_file, o.row_idx, o.pts, o.ml, o.ou_open, o.ou_close, o.spread_open, o.spread_close,
         row_number() OVER (PARTITION BY t.game_id, t.team_id ORDER BY o.source_file, o.row_idx) AS rn
  FROM tgn t LEFT JOIN odds_rows o
    ON o.league_id = t.league_id AND o.team_name = t.team_name AND o.game_date = t.game_date
),
clean AS (SELECT * EXCLUDE (rn) FROM matched WHERE rn = 1)"""

CLEAN_ODDS = "WITH " + CLEAN_CTE + """
SELECT game_id, team_id, league_id, season, team_name, game_date, CAST(pts AS INTEGER) AS pts,
       CAST(ml AS INTEGER) AS ml, ou_open, ou_close, spread_open, spread_close FROM clean"""

ATTACH_SCHEDULE_IDS = "WITH " + CLEAN_CTE + """
SELECT game_id, team_id, source_file, row_idx FROM clean"""

CHECK_ODDS_PAIRS = "WITH " + ODDS_DATED_CTE + """,
grp AS (
  SELECT source_file, row_idx // 2 AS pair_no, count(*) AS n,
         max(CASE WHEN row_idx % 2 = 0 THEN vh END) AS f_vh, max(CASE WHEN row_idx % 2 = 1 THEN vh END) AS s_vh,
         max(CASE WHEN row_idx % 2 = 0 THEN game_date END) AS f_date,
         max(CASE WHEN row_idx % 2 = 1 THEN game_date END) AS s_date
  FROM dated GROUP BY ALL
)
SELECT source_file, pair_no, 'unpaired_row' AS problem FROM grp WHERE n = 1
UNION ALL
SELECT source_file, pair_no, 'dates_differ' FROM grp WHERE n = 2 AND NOT coalesce(f_date = s_date, false)
UNION ALL
SELECT source_file, pair_no, 'no_sides' FROM grp
WHERE n = 2 AND (CASE WHEN f_vh = 'H' THEN 0 ELSE 1 END) = (CASE WHEN s_vh = 'V' THEN 1 ELSE 0 END)"""

CHECK_TEAM_COVERAGE = "WITH " + CLEAN_CTE + """,
books AS (SELECT DISTINCT league_id, CAST(regexp_extract(source_file, '(?:^|[^0-9])([0-9]{4})(?:[^0-9]|$)', 1) AS INTEGER) + 1 AS season
          FROM odds_lines)
SELECT c.league_id, c.season, c.team_name FROM clean c JOIN books b USING (league_id, season)
GROUP BY ALL HAVING count(c.source_file) = 0"""

RECONCILE_POINTS = "WITH " + CLEAN_CTE + """
SELECT game_id, team_id, CAST(schedule_pts AS INTEGER) AS schedule_pts, CAST(pts AS INTEGER) AS odds_pts
FROM clean WHERE pts IS NOT NULL AND (schedule_pts IS NULL OR schedule_pts <> pts)"""

RECONCILE_TEAM_TOTALS = "WITH " + TEAM_GAMES_CTE + "," + LINES_CTE + """,
sums AS (SELECT game_id, team_id, CAST(sum(coalesce(pts, 0)) AS BIGINT) AS lines_pts FROM lines GROUP BY ALL)
SELECT t.game_id, t.team_id, t.pts AS schedule_pts, s.lines_pts FROM tg t JOIN sums s USING (game_id, team_id)
WHERE t.pts IS NULL OR t.pts <> s.lines_pts"""

CHECK_MATCHUPS = "WITH " + TEAM_GAMES_CTE + """,
g AS (SELECT game_id, min(league_id) AS league_id, min(season) AS season, count(*) AS n,
             count(DISTINCT game_date) AS d FROM tg GROUP BY game_id)
SELECT league_id, season, game_id, 'row_count' AS problem FROM g WHERE n <> 2
UNION ALL SELECT league_id, season, game_id, 'two_dates' FROM g WHERE d > 1
UNION ALL SELECT league_id, season, CAST(NULL AS BIGINT), 'no_home' FROM tg GROUP BY ALL HAVING NOT bool_or(home)"""

CHECK_UNIQUE_KEYS = "WITH " + PLAYED_CTE + """
SELECT 'schedule' AS "check", concat_ws('|', game_id, team_id) AS key_text, CAST(count(*) AS BIGINT) AS n
FROM (SELECT DISTINCT * FROM schedule) GROUP BY game_id, team_id HAVING count(*) > 1
UNION ALL
SELECT 'boxscores', concat_ws('|', game_id, team_id, player_id), CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT * FROM boxscores) GROUP BY game_id, team_id, player_id HAVING count(*) > 1
UNION ALL
SELECT 'player_date', concat_ws('|', player_id, strftime(game_date, '%Y-%m-%d')), CAST(count(*) AS BIGINT)
FROM played GROUP BY player_id, game_date HAVING count(*) > 1
UNION ALL
SELECT 'rating_name', concat_ws('|', league_id, player_name), CAST(count(DISTINCT player_id) AS BIGINT)
FROM ratings GROUP BY league_id, player_name HAVING count(DISTINCT player_id) > 1"""

ORDERED_PREVIEW = "WITH " + TEAM_GAMES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY game_date, game_id, team_id) AS INTEGER) AS rank, game_id, team_id,
       game_date, team_name, pts
FROM tg ORDER BY game_date, game_id, team_id LIMIT 20"""

CURRENT_FORECASTS = """
SELECT model, game_id, team_id, forecast_id, predicted_pts, issued_at FROM (
  SELECT *, row_number() OVER (PARTITION BY model, game_id, team_id ORDER BY issued_at DESC, forecast_id DESC) AS rn
  FROM forecasts) WHERE rn = 1"""

ALIGNED_CTE = CLEAN_CTE + """,
fc AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY model, game_id, team_id ORDER BY issued_at DESC, forecast_id DESC) AS rn
  FROM forecasts) WHERE rn = 1 AND predicted_pts IS NOT NULL),
aligned AS (
  SELECT f.model, f.game_id, f.team_id, c.season, CAST(c.schedule_pts AS INTEGER) AS actual,
         f.predicted_pts AS predicted, c.ou_open, c.ou_close, c.spread_open, c.spread_close
  FROM fc f JOIN clean c USING (game_id, team_id)
  WHERE c.pts IS NOT NULL AND c.ml IS NOT NULL AND c.ou_open IS NOT NULL AND c.ou_close IS NOT NULL
    AND c.spread_open IS NOT NULL AND c.spread_close IS NOT NULL AND c.schedule_pts = c.pts
),
paired AS (
  SELECT a.model, a.game_id, a.season, a.ou_open, a.ou_close,
         CAST(a.actual + b.actual AS BIGINT) AS actual_total, a.predicted + b.predicted AS predicted_total,
         (b.spread_open - a.spread_open) / -2.0 AS m_open, (b.spread_close - a.spread_close) / -2.0 AS m_close,
         CAST(b.actual - a.actual AS BIGINT) AS actual_margin, b.predicted - a.predicted AS predicted_margin
  FROM aligned a JOIN aligned b ON a.model = b.model AND a.game_id = b.game_id AND a.team_id < b.team_id
  WHERE (SELECT count(*) FROM aligned x WHERE x.model = a.model AND x.game_id = a.game_id) = 2
),
markets AS (
  SELECT model, game_id, season, 'total' AS market, 'open' AS line, ou_open AS lv,
         CAST(actual_total AS DOUBLE) AS a, predicted_total AS p FROM paired
  UNION ALL SELECT model, game_id, season, 'total', 'close', ou_close, actual_total, predicted_total FROM paired
  UNION ALL SELECT model, game_id, season, 'spread', 'open', m_open, actual_margin, predicted_margin FROM paired
  UNION ALL SELECT model, game_id, season, 'spread', 'close', m_close, actual_margin, predicted_margin FROM paired
)"""

OUTCOME = """CASE WHEN NOT (p - {b} > lv OR p + {b} < lv) THEN 'pushed'
                  WHEN (p - {b} > lv AND a > lv) OR (p + {b} < lv AND a < lv) THEN 'won' ELSE 'lost' END"""

ALIGN_PREDICTIONS_ODDS = "WITH " + ALIGNED_CTE + """
SELECT model, game_id, team_id, season, actual, predicted, ou_open, ou_close, spread_open, spread_close
FROM aligned"""

GAME_TOTALS = "WITH " + ALIGNED_CTE + """
SELECT model, game_id, season, ou_open AS line_open, ou_close AS line_close, actual_total, predicted_total
FROM paired"""

GAME_MARGINS = "WITH " + ALIGNED_CTE + """
SELECT model, game_id, season, m_open AS line_open, m_close AS line_close, actual_margin, predicted_margin
FROM paired"""


def _backtest(market: str, line: str, buffer: str, extra: str = "") -> str:
    return "WITH " + ALIGNED_CTE + f""",
graded AS (SELECT *, {OUTCOME.format(b=buffer)} AS outcome FROM markets
           WHERE season = 2020 AND market = '{market}' AND line = '{line}' {extra})
SELECT model, CAST(count(*) AS BIGINT) AS games, CAST(count_if(outcome = 'won') AS BIGINT) AS won,
       CAST(count_if(outcome = 'lost') AS BIGINT) AS lost, CAST(count_if(outcome = 'pushed') AS BIGINT) AS pushed
FROM graded GROUP BY model"""


BACKTEST_TOTALS = _backtest("total", "close", "1.0e0")
BACKTEST_SPREADS = _backtest("spread", "close", "1.0e0")

SCORE_MODEL = "WITH " + ALIGNED_CTE + f""",
graded AS (SELECT *, {OUTCOME.format(b="1.0e0")} AS outcome FROM markets
           WHERE season = 2020 AND market = 'total' AND line = 'close' AND model = 'attn_rated_h8_d2')
SELECT model, 'over/under' AS bet, 'close' AS category, 1.0e0 AS buffer,
       CAST(count_if(outcome = 'won') AS BIGINT) AS won, CAST(count_if(outcome = 'lost') AS BIGINT) AS lost,
       CAST(count_if(outcome = 'pushed') AS BIGINT) AS pushed
FROM graded GROUP BY model"""

BACKTEST_BUFFER_SWEEP = "WITH " + ALIGNED_CTE + f""",
bufs AS (SELECT 'total' AS market, unnest(range(0, 49, 2)) AS buffer
         UNION ALL SELECT 'spread', unnest(range(0, 29, 2))),
graded AS (SELECT m.*, b.buffer, {OUTCOME.format(b="CAST(b.buffer AS DOUBLE)")} AS outcome
           FROM markets m JOIN bufs b USING (market) WHERE m.season = 2020),
agg AS (SELECT model, market, line, CAST(buffer AS INTEGER) AS buffer, count(*) AS games,
               CAST(count_if(outcome = 'won') AS BIGINT) AS won, CAST(count_if(outcome = 'lost') AS BIGINT) AS lost,
               CAST(count_if(outcome = 'pushed') AS BIGINT) AS pushed
        FROM graded GROUP BY ALL)
SELECT model, market, line, buffer, won, lost, pushed,
       CASE WHEN won + lost = 0 THEN 0.0 ELSE won / (won + lost) END AS win_pct, pushed / games AS push_pct
FROM agg"""

HIT = """CASE WHEN market = 'total'
              THEN (round_even(p, 0) < lv AND a <= lv) OR (round_even(p, 0) > lv AND a >= lv) OR round_even(p, 0) = lv
              ELSE (round_even(p, 0) > lv AND a > lv) OR (round_even(p, 0) < lv AND a < lv) OR round_even(p, 0) = lv END"""

BACKTEST_HIT_RATES = "WITH " + ALIGNED_CTE + f"""
SELECT model, market, line, CAST(count(*) AS BIGINT) AS games, avg(CASE WHEN {HIT} THEN 1 ELSE 0 END) AS hit_rate
FROM markets WHERE season = 2020 GROUP BY ALL"""

MODEL_LEADERBOARD = "WITH " + ALIGNED_CTE + f""",
r AS (SELECT model, season, CAST(count(*) AS BIGINT) AS rows, avg(abs(predicted - actual)) AS l1
      FROM aligned GROUP BY ALL),
g AS (SELECT model, season, CAST(count_if({OUTCOME.format(b="1.0e0")} = 'won') AS BIGINT) AS won,
             CAST(count_if({OUTCOME.format(b="1.0e0")} = 'lost') AS BIGINT) AS lost,
             CAST(count_if({OUTCOME.format(b="1.0e0")} = 'pushed') AS BIGINT) AS pushed,
             avg(CASE WHEN {HIT} THEN 1 ELSE 0 END) AS hit_rate
      FROM markets WHERE market = 'total' AND line = 'close' GROUP BY ALL)
SELECT r.model, r.season, r.rows, r.l1, coalesce(g.won, 0) AS won, coalesce(g.lost, 0) AS lost,
       coalesce(g.pushed, 0) AS pushed, g.hit_rate,
       CAST(rank() OVER (PARTITION BY r.season ORDER BY r.l1) AS INTEGER) AS rank
FROM r LEFT JOIN g USING (model, season)"""

LOSS_ROWS_CTE = TEAM_GAMES_CTE + """,
fc AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY model, game_id, team_id ORDER BY issued_at DESC, forecast_id DESC) AS rn
  FROM forecasts) WHERE rn = 1 AND predicted_pts IS NOT NULL),
ev AS (SELECT f.model, f.game_id, f.team_id, t.season, t.pts, f.predicted_pts, f.predicted_pts - t.pts AS e
       FROM fc f JOIN tg t USING (game_id, team_id) WHERE t.pts IS NOT NULL)"""

REGRESSION_LOSSES = "WITH " + LOSS_ROWS_CTE + """
SELECT model, season, CAST(count(*) AS BIGINT) AS rows, avg(abs(e)) AS l1,
       avg(CASE WHEN abs(e) < 1 THEN e * e / 2 ELSE abs(e) - 0.5e0 END) AS smooth_l1
FROM ev GROUP BY ALL"""

PAIRED_GAME_LOSSES = "WITH " + LOSS_ROWS_CTE + """,
two AS (SELECT model, game_id FROM ev GROUP BY ALL HAVING count(*) = 2)
SELECT a.model, a.season, CAST(count(*) AS BIGINT) AS games,
       avg(abs((a.predicted_pts + b.predicted_pts) - (a.pts + b.pts))) AS ou_loss,
       avg(abs((b.pts - a.pts) - (b.predicted_pts - a.predicted_pts))) AS spread_loss
FROM ev a JOIN ev b ON a.model = b.model AND a.game_id = b.game_id AND a.team_id < b.team_id
JOIN two t ON t.model = a.model AND t.game_id = a.game_id
GROUP BY a.model, a.season"""

RATING_VALUES = ("poss", "mp", "raptor_box_offense", "raptor_box_defense", "raptor_onoff_offense",
                 "raptor_onoff_defense", "raptor_onoff_total", "raptor_offense", "raptor_defense", "raptor_total",
                 "war_total", "war_reg_season", "pace_impact")
_VALUES = ", ".join(RATING_VALUES)

TARGETS_CTE = PLAYED_CTE + """,
targets AS (SELECT DISTINCT league_id, season AS target_season FROM played)"""

SNAPSHOT_CTE = TARGETS_CTE + f""",
snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT t.league_id, t.target_season, r.player_id AS rating_player_id, r.season AS source_season,
           r.row_idx AS source_row_idx, {", ".join("r." + v for v in RATING_VALUES)},
           row_number() OVER (PARTITION BY t.league_id, t.target_season, r.player_id ORDER BY r.row_idx DESC) AS rn
    FROM ratings r JOIN targets t ON t.league_id = r.league_id AND r.season <> t.target_season
  ) WHERE rn = 1
)"""

SELECT_RATING_SNAPSHOT = "WITH " + SNAPSHOT_CTE + f"""
SELECT league_id, target_season, rating_player_id, source_season, source_row_idx, {_VALUES} FROM snap"""

SELECT_RATING_SNAPSHOT_PRIOR = "WITH " + TARGETS_CTE + f"""
SELECT league_id, target_season, rating_player_id, source_season, source_row_idx, {_VALUES} FROM (
  SELECT t.league_id, t.target_season, r.player_id AS rating_player_id, r.season AS source_season,
         r.row_idx AS source_row_idx, {", ".join("r." + v for v in RATING_VALUES)},
         row_number() OVER (PARTITION BY t.league_id, t.target_season, r.player_id
                            ORDER BY r.season DESC, r.row_idx DESC) AS rn
  FROM ratings r JOIN targets t ON t.league_id = r.league_id AND r.season < t.target_season
) WHERE rn = 1"""

LINK_PLAYER_IDS = "WITH " + TARGETS_CTE + """,
cw AS (SELECT DISTINCT league_id, season, player_name, player_id FROM played)
SELECT t.league_id, t.target_season, r.row_idx, r.player_id AS rating_player_id, r.player_name, r.season,
       cw.player_id
FROM ratings r JOIN targets t ON t.league_id = r.league_id
LEFT JOIN cw ON cw.league_id = r.league_id AND cw.season = t.target_season AND cw.player_name = r.player_name"""

IMPUTE_CTE = SNAPSHOT_CTE + f""",
cw AS (SELECT DISTINCT league_id, season, player_id, player_name FROM played),
ids AS (
  SELECT cw.league_id, cw.season, cw.player_id, count(DISTINCT r.player_id) AS n_ids,
         min(r.player_id) AS rating_player_id
  FROM cw JOIN ratings r ON r.league_id = cw.league_id AND r.player_name = cw.player_name
  GROUP BY ALL
),
matched AS (
  SELECT i.league_id, i.season, i.player_id, {", ".join("s." + v for v in RATING_VALUES)}
  FROM ids i JOIN snap s ON s.league_id = i.league_id AND s.target_season = i.season
                        AND s.rating_player_id = i.rating_player_id
  WHERE i.n_ids = 1
),
means AS (SELECT league_id, season, avg(poss) AS m_poss, avg(mp) AS m_mp FROM matched GROUP BY ALL),
everyone AS (SELECT DISTINCT league_id, season, player_id FROM played),
imputed AS (
  SELECT e.league_id, e.season, e.player_id, m.player_id IS NOT NULL AS matched,
         CASE WHEN m.player_id IS NULL THEN mm.m_poss ELSE m.poss END AS poss,
         CASE WHEN m.player_id IS NULL THEN mm.m_mp ELSE m.mp END AS mp,
         {", ".join(f"CASE WHEN m.player_id IS NULL THEN 0.0 ELSE m.{v} END AS {v}" for v in RATING_VALUES[2:])}
  FROM everyone e LEFT JOIN matched m USING (league_id, season, player_id)
  LEFT JOIN means mm USING (league_id, season)
)"""

IMPUTE_MISSING_RATINGS = "WITH " + IMPUTE_CTE + f"""
SELECT league_id, season, player_id, matched, {_VALUES} FROM imputed"""

AMBIGUOUS_RATING_NAMES = "WITH " + PLAYED_CTE + """,
r AS (SELECT league_id, player_name, count(DISTINCT player_id) AS rating_ids FROM ratings GROUP BY ALL),
b AS (SELECT league_id, player_name, count(DISTINCT player_id) AS box_ids FROM played GROUP BY ALL),
j AS (SELECT coalesce(r.league_id, b.league_id) AS league_id, coalesce(r.player_name, b.player_name) AS player_name,
             CAST(coalesce(rating_ids, 0) AS BIGINT) AS rating_ids, CAST(coalesce(box_ids, 0) AS BIGINT) AS box_ids
      FROM r FULL JOIN b ON r.league_id = b.league_id AND r.player_name = b.player_name)
SELECT * FROM j WHERE rating_ids > 1 OR box_ids > 1"""

BUILD_TEAM_FORM_FEATURES = "WITH " + TEAM_GAMES_CTE + f""",
sides AS (
  SELECT a.*, b.pts AS opp_pts
  FROM tg a LEFT JOIN tg b ON a.game_id = b.game_id AND a.team_id <> b.team_id
       AND a.game_id IN (SELECT game_id FROM tg GROUP BY game_id HAVING count(*) = 2)
)
SELECT a.game_id, a.team_id, a.season, a.game_date, count(b.game_id) AS prior_games,
       count(b.game_id) FILTER (b.wl = 'W') AS prior_wins,
       CAST(a.game_date - max(b.game_date) AS INTEGER) AS rest_days,
       {_cols("avg(b.{s}) AS {s}_avg")}, avg(b.opp_pts) AS opp_pts_avg
FROM tg a LEFT JOIN sides b ON a.team_id = b.team_id AND a.season = b.season AND b.game_date < a.game_date
GROUP BY a.game_id, a.team_id, a.season, a.game_date"""

BACKTEST_MONEYLINE = "WITH " + ALIGNED_CTE + """,
sides AS (
  SELECT a.model, a.game_id, a.season, a.team_id, c.ml, a.actual - b.actual AS lead,
         a.predicted > b.predicted AS chosen
  FROM aligned a JOIN aligned b ON a.model = b.model AND a.game_id = b.game_id AND a.team_id <> b.team_id
  JOIN clean c ON c.game_id = a.game_id AND c.team_id = a.team_id
),
bets AS (
  SELECT *, CASE WHEN lead < 0 THEN -1.0e0 WHEN lead = 0 THEN 0.0e0 WHEN ml > 0 THEN ml / 100.0e0
                 ELSE 100.0e0 / abs(ml) END AS gain
  FROM sides WHERE chosen AND ml <> 0
),
played_games AS (SELECT model, season, count(DISTINCT game_id) AS games FROM sides GROUP BY ALL),
results AS (
  SELECT model, season, count(*) AS bets, count(*) FILTER (lead > 0) AS won, count(*) FILTER (lead < 0) AS lost,
         sum(gain) AS profit
  FROM bets GROUP BY ALL
)
SELECT g.model, g.season, g.games, coalesce(bets, 0) AS bets, coalesce(won, 0) AS won, coalesce(lost, 0) AS lost,
       coalesce(profit, 0.0e0) AS profit, coalesce(profit / bets, 0.0e0) AS roi
FROM played_games g LEFT JOIN results r ON g.model = r.model AND g.season = r.season"""

COMPARE_WITH_LINES = "WITH " + ALIGNED_CTE + """
SELECT model, season, market, line, count(*) AS games, avg(abs(p - a)) AS model_l1, avg(abs(lv - a)) AS line_l1,
       count(*) FILTER (abs(p - a) < abs(lv - a)) AS closer, avg(abs(lv - a)) - avg(abs(p - a)) AS lead,
       stddev_samp(abs(lv - a) - abs(p - a)) / sqrt(count(*)) AS lead_se
FROM markets GROUP BY ALL"""

BET_SHEET = "WITH " + CLEAN_CTE + """,
known AS (
  SELECT f.model, f.game_id, f.team_id, f.predicted_pts
  FROM forecasts f JOIN tg USING (game_id, team_id)
  WHERE epoch_us(f.issued_at) < epoch_us(CAST(tg.game_date AS TIMESTAMP))
  QUALIFY row_number() OVER (PARTITION BY f.model, f.game_id, f.team_id
                             ORDER BY f.issued_at DESC, f.forecast_id DESC) = 1
),
two AS (SELECT game_id FROM tg GROUP BY game_id HAVING count(*) = 2 AND count(DISTINCT game_date) = 1),
sides AS (SELECT k.*, c.game_date, c.ou_open, c.spread_open
          FROM known k JOIN clean c USING (game_id, team_id) JOIN two USING (game_id)
          WHERE c.season = 2020 AND k.predicted_pts IS NOT NULL AND c.ou_open IS NOT NULL
            AND c.spread_open IS NOT NULL),
offers AS (
  SELECT a.model, a.game_id, a.game_date, 'total' AS market, 'over' AS above, 'under' AS below,
         a.ou_open AS line, a.predicted_pts + b.predicted_pts AS predicted
  FROM sides a JOIN sides b ON a.model = b.model AND a.game_id = b.game_id AND a.team_id < b.team_id
  UNION ALL
  SELECT a.model, a.game_id, a.game_date, 'spread', CAST(b.team_id AS VARCHAR), CAST(a.team_id AS VARCHAR),
         (b.spread_open - a.spread_open) / -2.0, b.predicted_pts - a.predicted_pts
  FROM sides a JOIN sides b ON a.model = b.model AND a.game_id = b.game_id AND a.team_id < b.team_id
)
SELECT model, game_id, market, game_date, CASE WHEN predicted > line THEN above ELSE below END AS pick,
       line, predicted, abs(predicted - line) AS edge
FROM offers WHERE predicted - 1 > line OR predicted + 1 < line"""

# Query name -> reference SQL, for every job that has one.
REFERENCE_SQL = {
    "load_schedule": LOAD_SCHEDULE,
    "games_played_before": GAMES_PLAYED_BEFORE,
    "season_summary": SEASON_SUMMARY,
    "eligible_games": ELIGIBLE_GAMES,
    "pair_opponents": PAIR_OPPONENTS,
    "assign_season_split": ASSIGN_SEASON_SPLIT,
    "infer_odds_dates": INFER_ODDS_DATES,
    "canonicalize_teams": CANONICALIZE_TEAMS,
    "normalize_pickem": NORMALIZE_PICKEM,
    "pair_odds_rows": PAIR_ODDS_ROWS,
    "decode_total_spread": DECODE_TOTAL_SPREAD,
    "sign_spreads": SIGN_SPREADS,
    "clean_odds": CLEAN_ODDS,
    "attach_schedule_ids": ATTACH_SCHEDULE_IDS,
    "check_odds_pairs": CHECK_ODDS_PAIRS,
    "check_team_coverage": CHECK_TEAM_COVERAGE,
    "check_unique_keys": CHECK_UNIQUE_KEYS,
    "check_matchups": CHECK_MATCHUPS,
    "reconcile_points": RECONCILE_POINTS,
    "reconcile_team_totals": RECONCILE_TEAM_TOTALS,
    "ordered_preview": ORDERED_PREVIEW,
    "current_forecasts": CURRENT_FORECASTS,
    "align_predictions_odds": ALIGN_PREDICTIONS_ODDS,
    "game_totals": GAME_TOTALS,
    "game_margins": GAME_MARGINS,
    "backtest_totals": BACKTEST_TOTALS,
    "backtest_spreads": BACKTEST_SPREADS,
    "backtest_buffer_sweep": BACKTEST_BUFFER_SWEEP,
    "backtest_hit_rates": BACKTEST_HIT_RATES,
    "score_model": SCORE_MODEL,
    "regression_losses": REGRESSION_LOSSES,
    "paired_game_losses": PAIRED_GAME_LOSSES,
    "model_leaderboard": MODEL_LEADERBOARD,
    "select_rating_snapshot": SELECT_RATING_SNAPSHOT,
    "select_rating_snapshot_prior": SELECT_RATING_SNAPSHOT_PRIOR,
    "link_player_ids": LINK_PLAYER_IDS,
    "impute_missing_ratings": IMPUTE_MISSING_RATINGS,
    "ambiguous_rating_names": AMBIGUOUS_RATING_NAMES,
    "build_team_form_features": BUILD_TEAM_FORM_FEATURES,
    "backtest_moneyline": BACKTEST_MONEYLINE,
    "compare_with_lines": COMPARE_WITH_LINES,
    "bet_sheet": BET_SHEET,
}
