"""Column expressions: clock text, pick'em cells, season labels, name folding."""

from pyspark.sql import functions as F

from tipoff.functions.columns import (clock_malformed, clock_to_seconds, pickem_number, season_from_id,
                                      season_from_source_file, season_label)
from tipoff.operators.ratings import fold_name


def test_clock_shapes(spark):
    rows = [("34:07",), ("0:00",), (None,), ("",), ("34",), ("31.000000:07",), ("12:5",), ("123:45",)]
    got = [(r[0], r[1]) for r in spark.createDataFrame(rows, "min string").select(
        clock_to_seconds("min"), clock_malformed("min")).collect()]
    assert got == [(2047, False), (0, False), (None, False), (None, True), (None, True), (None, True),
                   (None, True), (7425, False)]


def test_pickem_and_numbers(spark):
    rows = [("pk",), ("PK",), ("Pk ",), (" 7.5 ",), ("-3",), ("",), (None,), ("abc",)]
    got = [r[0] for r in spark.createDataFrame(rows, "c string").select(pickem_number("c")).collect()]
    assert got == [0.0, 0.0, 0.0, 7.5, -3.0, None, None, None]


def test_season_names(spark):
    df = spark.createDataFrame([("22019", "L00016/odds-2019-20.xlsx", 2015)], "s string, f string, y int")
    r = df.select(season_from_id("s"), season_from_source_file("f"), season_label("y")).first()
    assert tuple(r) == (2020, 2020, "2014-15")


def test_fold_name():
    assert fold_name("  José   O'Neil ") == "jose o'neil"
    assert fold_name("Ｊｏ") == "jo"
