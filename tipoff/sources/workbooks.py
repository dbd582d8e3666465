"""Odds workbooks (.xlsx) to typed sheet rows.

Each league season's odds come as one workbook whose first sheet lists one
row per team in game order. Files are read with the binary file source (one
file per row) and decoded inside the tasks with ``zipfile`` and
``xml.etree``: shared strings, inline strings and numbers are supported,
empty cells are null, and the sheet row number is kept as ``row_idx`` (data
rows counted from 0 below the header), because row order pairs the teams.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tipoff.session import ship_with_tasks

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "p": "http://schemas.openxmlformats.org/package/2006/relationships"}

# Sheet header of an odds workbook and the column each heading fills.
HEADINGS = {"Date": "month_day", "Rot": "rot", "VH": "vh", "Team": "team", "1st": "q1", "2nd": "q2",
            "3rd": "q3", "4th": "q4", "Final": "final", "Open": "open_line", "Close": "close_line", "ML": "ml"}
INT_COLUMNS = ("rot", "month_day", "q1", "q2", "q3", "q4", "final", "ml")
TEXT_COLUMNS = ("vh", "team", "open_line", "close_line")

ROW_SCHEMA = ("source_file string, league_id string, row_idx long, rot int, month_day int, vh string, "
              "team string, q1 int, q2 int, q3 int, q4 int, final int, open_line string, "
              "close_line string, ml int")

_CELL = re.compile(r"([A-Z]+)([0-9]+)")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", NS)
    rid = sheet.get(f"{{{NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
    return "xl/worksheets/sheet1.xml"


def read_first_sheet(content: bytes) -> dict[int, dict[int, str]]:
    """{sheet row number: {column index: cell text}} of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")))
        sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    rows: dict[int, dict[int, str]] = {}
    for row in sheet.iter(f"{{{NS['m']}}}row"):
        for c in row.findall("m:c", NS):
            m = _CELL.fullmatch(c.get("r", ""))
            if not m:
                continue
            kind = c.get("t")
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{NS['m']}}}t"))
            else:
                v = c.find("m:v", NS)
                if v is None or v.text is None:
                    continue
                text = shared[int(v.text)] if kind == "s" else v.text
            rows.setdefault(int(m.group(2)), {})[_col_index(m.group(1))] = text
    return rows


def _as_int(text):
    if text is None or text == "":
        return None
    try:
        return int(round(float(text)))
    except ValueError:
        return None


def decode_odds_workbook(source_file: str, league_id: str, content: bytes) -> pd.DataFrame:
    """Typed rows of one workbook; the header row names the columns."""
    cells = read_first_sheet(content)
    if not cells:
        return pd.DataFrame(columns=[c.split(" ")[0] for c in ROW_SCHEMA.split(", ")])
    header_row = min(cells)
    names = {i: HEADINGS.get(str(t).strip()) for i, t in cells[header_row].items()}
    out = []
    for r in sorted(k for k in cells if k > header_row):
        rec = {"source_file": source_file, "league_id": league_id, "row_idx": r - header_row - 1}
        for i, text in cells[r].items():
            col = names.get(i)
            if col in INT_COLUMNS:
                rec[col] = _as_int(text)
            elif col in TEXT_COLUMNS:
                rec[col] = text
        out.append(rec)
    df = pd.DataFrame(out)
    for col in ("rot", "month_day", "vh", "team", "q1", "q2", "q3", "q4", "final", "open_line", "close_line", "ml"):
        if col not in df.columns:
            df[col] = None
    for col in INT_COLUMNS:
        df[col] = df[col].astype("Int32")
    return df[["source_file", "league_id", "row_idx", "rot", "month_day", "vh", "team", "q1", "q2", "q3", "q4",
               "final", "open_line", "close_line", "ml"]]


def _decode_batches(batches):
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            parts = path.rstrip("/").split("/")
            source_file = "/".join(parts[-2:])
            yield decode_odds_workbook(source_file, parts[-2], bytes(content))


def scan_odds_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every ``LEAGUE/odds-YYYY-YY.xlsx`` workbook under ``folder``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    return files.mapInPandas(_decode_batches, ROW_SCHEMA)


ship_with_tasks(__name__)
