"""Only the first result set of a service response is read."""

from pyspark.sql import functions as F

from tipoff.sources import payloads as pl

# Made-up responses: one good, one whose second set has another shape, one cut short in its second set.
FIRST = '{"name": "PlayerStats", "headers": ["GAME_ID", "TEAM_ID", "PLAYER_ID", "PTS"], "rowSet": [["0021", 5, 7, 12]]}'
BODIES = [
    f'{{"resultSets": [{FIRST}]}}',
    f'{{"resultSets": [{FIRST}, {{"name": "Other", "headers": {{"a": 1}}, "rowSet": [{{"b": [2]}}]}}]}}',
    f'{{"resultSets": [{FIRST}, {{"name": "Oth',
    '{"resultSets": []}',
]


def test_later_result_sets_do_not_matter(spark):
    rows = [(i, pl.BOXSCORE_ENDPOINT, "00", 2020, 21, 200, body) for i, body in enumerate(BODIES)]
    raw = spark.createDataFrame(rows, "payload_id long, endpoint string, league_id string, season int, game_id long, "
                                      "http_status int, body string").withColumn("fetched_at", F.current_timestamp())
    parsed = pl.parse_payloads(raw, pl.BOXSCORE_ENDPOINT)
    assert {(r.payload_id, r.game_id, r.player_id, r.pts) for r in pl.boxscore_lines(parsed).collect()} == {
        (0, 21, 7, 12.0), (1, 21, 7, 12.0)}
    assert {(r.payload_id, r.reason) for r in pl.quarantine(parsed).collect()} == {
        (2, "unparseable"), (3, "no_result_set")}
