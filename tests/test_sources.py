"""Round trips of the bar reader through Parquet, CSV and JSON files the test writes."""

import datetime as dt
import tempfile

import pytest
from marketlens.sources.tables import read_bars

# made-up bars: a corrected load of one key and a missing volume
ROWS = [
    ("A&B.NS", dt.datetime(2024, 1, 2), 10.0, 11.0, 9.5, 10.5, 100, 1),
    ("A&B.NS", dt.datetime(2024, 1, 2), 10.0, 11.0, 9.5, 10.75, 120, 2),
    ("3M.NS", dt.datetime(2024, 1, 2), 5.0, 5.5, 4.5, 5.25, None, 1),
]
SCHEMA = "symbol string, ts timestamp, open double, high double, low double, close double, volume long, seq long"


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_read_bars_round_trip(spark, fmt):
    path = tempfile.mkdtemp() + "/bars"
    df = spark.createDataFrame(ROWS, SCHEMA)
    writer = df.write.format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)
    got = sorted(tuple(r) for r in read_bars(spark, path, fmt, seq_col="seq").collect())
    assert got == sorted([ROWS[1][:7], ROWS[2][:7]])


def test_read_bars_names_missing_columns(spark):
    path = tempfile.mkdtemp() + "/bars"
    spark.createDataFrame([("X.NS", 1.0)], "symbol string, close double").write.parquet(path)
    with pytest.raises(ValueError, match="found"):
        read_bars(spark, path)


def test_list_files_round_trip(spark):
    # made-up list files in the layout of the ticker lists
    root = tempfile.mkdtemp()
    import os
    os.makedirs(f"{root}/sector")
    with open(f"{root}/symbols-A.md", "w") as f:
        f.write("# Symbols Starting with A\n\nSymbols listed with `.NS` suffix.\n\n- ABC.NS\n* abd.ns \r\n- ABC.NS\n")
    with open(f"{root}/sector/IT.md", "w") as f:
        f.write("# It\n\nA note.\n\n- ABC.NS\n- XYZ.NS\n")
    from marketlens.sources.lists import read_sector_lists, read_symbol_lists
    assert sorted(tuple(r) for r in read_symbol_lists(spark, root).collect()) == [("ABC.NS", "A"), ("ABD.NS", "A")]
    assert sorted(tuple(r) for r in read_sector_lists(spark, root).collect()) == [("ABC.NS", "IT"), ("XYZ.NS", "IT")]
