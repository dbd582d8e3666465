"""Payload parsing, workbook decoding and partitioned writes."""

import csv
import datetime as dt
import io
import json
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from tipoff.sources import payloads as pl
from tipoff.sources.sinks import stage_done, write_partitioned
from tipoff.sources.workbooks import decode_odds_workbook

PAYLOAD_SCHEMA = ("payload_id long, endpoint string, league_id string, season int, game_id long, "
                  "fetched_at timestamp, http_status int, body string")


def _body(headers, rows):
    return json.dumps({"resource": "boxscore", "parameters": {},
                       "resultSets": [{"name": "PlayerStats", "headers": headers, "rowSet": rows},
                                      {"name": "TeamStats", "headers": ["X"], "rowSet": [[1]]}]})


def test_boxscore_payloads_by_header_name(spark):
    # Made-up service responses for the test, including a failed fetch and a truncated body.
    h1 = ["GAME_ID", "TEAM_ID", "PLAYER_ID", "PLAYER_NAME", "START_POSITION", "COMMENT", "MIN", "PTS", "TO"]
    h2 = ["PTS", "MIN", "TO", "PLAYER_NAME", "PLAYER_ID", "TEAM_ID", "GAME_ID", "COMMENT", "START_POSITION"]
    good1 = _body(h1, [["0021500001", 5, 9, "Ann Bee", "F", "", "30:15", 12, 3],
                       ["0021500001", 5, 10, "Cy Dee", "", "DNP", None, None, None]])
    good2 = _body(h2, [[7, "10:00", 1, "Ann Bee", 9, 5, "0021500002", "", "G"]])
    rows = [(1, "boxscoretraditionalv2", "00", 2015, 21500001, None, 200, good1),
            (2, "boxscoretraditionalv2", "00", 2015, 21500002, None, 200, good2),
            (3, "boxscoretraditionalv2", "00", 2015, 21500003, None, 429, '{"message": "slow down"}'),
            (4, "boxscoretraditionalv2", "00", 2015, 21500004, None, 200, good1[:60]),
            (5, "boxscoretraditionalv2", "00", 2015, 21500005, None, 200, '{"resultSets": []}')]
    df = spark.createDataFrame(rows, PAYLOAD_SCHEMA).withColumn("fetched_at", F.current_timestamp())
    parsed = pl.parse_payloads(df, pl.BOXSCORE_ENDPOINT)
    lines = {(r["payload_id"], r["player_id"]): r for r in pl.boxscore_lines(parsed).collect()}
    assert set(lines) == {(1, 9), (1, 10), (2, 9)}
    assert lines[(1, 9)]["game_id"] == 21500001 and lines[(1, 9)]["pts"] == 12.0 and lines[(1, 9)]["tov"] == 3.0
    assert lines[(1, 10)]["start_position"] is None and lines[(1, 10)]["min"] is None
    assert lines[(2, 9)]["pts"] == 7.0 and lines[(2, 9)]["start_position"] == "G"
    reasons = {r["payload_id"]: r["reason"] for r in pl.quarantine(parsed).collect()}
    assert reasons == {3: "http_status", 4: "unparseable", 5: "no_result_set"}


def _xlsx(rows_xml: str, shared: list[str]) -> bytes:
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rns}"><sheets>'
                                      f'<sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId7" Target="worksheets/first.xml" Type="x"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}">' + "".join(f"<si><t>{s}</t></si>" for s in shared)
                   + "</sst>")
        z.writestr("xl/worksheets/first.xml", f'<worksheet xmlns="{ns}"><sheetData>{rows_xml}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_first_sheet_rows_and_positions():
    heads = ["Date", "Rot", "VH", "Team", "1st", "2nd", "3rd", "4th", "Final", "Open", "Close", "ML"]
    header = '<row r="1">' + "".join(f'<c r="{chr(65 + i)}1" t="s"><v>{i}</v></c>' for i in range(12)) + "</row>"
    r2 = ('<row r="2"><c r="A2"><v>1028</v></c><c r="B2"><v>501</v></c><c r="C2" t="inlineStr"><is><t>V</t></is></c>'
          '<c r="D2" t="inlineStr"><is><t>Away</t></is></c><c r="I2"><v>99</v></c>'
          '<c r="J2" t="inlineStr"><is><t>pk</t></is></c><c r="K2"><v>209.5</v></c><c r="L2"><v>-110</v></c></row>')
    r5 = '<row r="5"><c r="A5"><v>1028</v></c><c r="C5" t="inlineStr"><is><t>H</t></is></c></row>'
    df = decode_odds_workbook("L1/odds-2014-15.xlsx", "L1", _xlsx(header + r2 + r5, heads))
    assert list(df["row_idx"]) == [0, 3]
    first = df.iloc[0]
    assert (first["month_day"], first["rot"], first["vh"], first["team"], first["final"]) == (1028, 501, "V", "Away", 99)
    assert (first["open_line"], first["close_line"], first["ml"]) == ("pk", "209.5", -110)
    assert df.iloc[1]["team"] is None or df.iloc[1]["team"] != df.iloc[1]["team"]


def test_partitioned_write_replaces_only_its_partitions(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="tipoff-sink-"), "t")
    write_partitioned(spark.createDataFrame([("a", 1, 1), ("b", 2, 1)], "k string, season int, v int"), out, ["season"])
    write_partitioned(spark.createDataFrame([("c", 2, 5)], "k string, season int, v int"), out, ["season"])
    got = sorted((r["k"], r["season"], r["v"]) for r in spark.read.parquet(out).collect())
    assert got == [("a", 1, 1), ("c", 2, 5)]
    assert stage_done(spark, out)
