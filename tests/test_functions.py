"""Rounding, escaping, names, periods and fundamentals display on rows the tests build."""

import datetime as dt

from pyspark.sql import functions as F

from marketlens.functions.periods import in_period, is_valid_interval, is_valid_period
from marketlens.functions.scalar import artifact_name, html_escape, round_display, round_scaled


def test_rounding(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (0.375,)], "x double")
    got = [r[0] for r in df.select(round_display("x", 2)).collect()]
    assert got == [2.67, 0.12, 0.38]
    assert spark.range(1).select(round_scaled(F.lit(2.675))).first()[0] == 2.68


def test_names_and_escape(spark):
    r = spark.range(1).select(
        artifact_name(F.lit("A&B.NS"), F.lit("1y"), F.lit("1d"), "html").alias("n"),
        html_escape(F.lit("A&B.NS <'\">")).alias("e")).first()
    assert r.n == "A&B_NS_1y_1d.html"
    assert r.e == "A&amp;B.NS &lt;&#x27;&quot;&gt;"


def test_periods(spark):
    ok = ["1d", "10d", "3mo", "1y", "ytd", "max"]
    bad = ["1yr", "daily", "", "0d", "Y1", "12 months", None]
    df = spark.createDataFrame([(p,) for p in ok + bad], "p string")
    got = [r[0] for r in df.select(is_valid_period("p")).collect()]
    assert got == [True] * len(ok) + [False] * len(bad)
    iv = spark.createDataFrame([(i,) for i in ["5m", "1h", "1d", "1wk", "1mo", "3mo", "3000000000m", "1min", "daily", ""]], "i string")
    assert [r[0] for r in iv.select(is_valid_interval("i")).collect()] == [True] * 7 + [False] * 3
    a = dt.datetime(2024, 12, 31)
    rows = spark.createDataFrame([(dt.datetime(2023, 12, 31),), (dt.datetime(2024, 1, 1),)], "ts timestamp")
    one_year = [r[0] for r in rows.select(in_period(F.col("ts"), F.lit(a), F.lit("1y"))).collect()]
    ytd = [r[0] for r in rows.select(in_period(F.col("ts"), F.lit(a), F.lit("ytd"))).collect()]
    assert one_year == [False, True] and ytd == [False, True]


def _snap(spark, rows):
    return spark.createDataFrame([(s, dt.datetime(2024, 1, 1), j) for s, j in rows],
                                 "symbol string, fetched_at timestamp, info_json string")
