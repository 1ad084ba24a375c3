"""One odd stock, request or file beside normal ones: the job goes on and the normal rows stay right."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlens.functions.periods import in_period, is_valid_period
from marketlens.operators.risk import risk_figures
from marketlens.operators.windows import with_price_means
from marketlens.plans import market
from marketlens.sources.tables import read_bars
from marketlens.streaming import tables

DAY = dt.datetime(2024, 1, 1)


def _bars(spark, **closes):
    rows = [(s, DAY + dt.timedelta(days=i), float(c)) for s, values in closes.items() for i, c in enumerate(values)]
    return spark.createDataFrame(rows, "symbol string, ts timestamp, close double")


def test_zero_first_close_has_no_drawdown_until_the_peak_is_positive(spark):
    got = {r.symbol: r.max_drawdown for r in risk_figures(_bars(spark, Z=[0, 10, 5], N=[10, 8, 9])).collect()}
    assert got == {"Z": 0.5, "N": pytest.approx(0.2)}


def test_huge_and_infinite_closes_leave_other_means_alone(spark):
    bars = _bars(spark, H=[1e10, 1e10], I=[float("inf"), 1], N=[1, 2])
    got = {(r.symbol, r.ts.day): r.m for r in with_price_means(bars, "close", {"m": 2}).collect()}
    assert got[("H", 2)] == 1e10 and got[("I", 2)] is None and got[("N", 2)] == 1.5


def test_flat_stock_has_no_correlation_or_fit(spark):
    # made-up daily bars: one stock that never moves, one that does
    folder = tempfile.mkdtemp()
    rows = [(s, DAY + dt.timedelta(days=i), c, c, c, c, 1, "X", i, DAY) for s in ("FLAT", "MOVES") for i in range(60)
            for c in [100.0 if s == "FLAT" else 100.0 + i % 7]]
    spark.createDataFrame(rows, "symbol string, ts timestamp, open double, high double, low double, close double, volume long, "
                                "exchange string, load_seq long, loaded_at timestamp").write.parquet(f"{folder}/daily_bars.parquet")
    beta = {r.symbol: r for r in market.beta_to_market(spark, folder).collect()}
    assert beta["FLAT"].corr is None and beta["MOVES"].corr == pytest.approx(1) and beta["MOVES"].beta == pytest.approx(2)
    fit = {r.symbol: r.r2 for r in market.trend_slope(spark, folder).collect()}
    assert fit["FLAT"] is None and 0 <= fit["MOVES"] < 1


def test_a_period_longer_than_time_has_no_lower_bound(spark):
    rows = spark.createDataFrame([(p,) for p in ("999999999y", "999999999999d", "1d", "0y", "1yr")], "p string")
    old = F.lit("1950-01-01").cast("timestamp")
    got = {r.p: (r.valid, r.inside) for r in rows.select("p", is_valid_period("p").alias("valid"),
                                                         in_period(old, F.lit(DAY), F.col("p")).alias("inside")).collect()}
    assert got["999999999y"] == got["999999999999d"] == (True, True)
    assert got["1d"] == (True, False) and not got["0y"][0] and not got["1yr"][0]


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_bars_are_read_by_column_name(spark, fmt):
    path = tempfile.mkdtemp() + "/bars"
    rows = spark.createDataFrame([(10.0, "x", "A", DAY, 7, 8.0, 12.0, 9.0)], "Close double, note string, SYMBOL string, Ts timestamp, volume long, low double, high double, open double")
    rows.write.format(fmt).options(**({"header": "true"} if fmt == "csv" else {})).save(path)
    assert tuple(read_bars(spark, path, fmt).first()) == ("A", DAY, 9.0, 12.0, 8.0, 10.0, 7)


def test_unreadable_commits_fail_instead_of_emptying_the_table(spark):
    folder = tempfile.mkdtemp()
    assert tables.latest_version(spark, folder) is None
    spark.createDataFrame([("no parquet",)], "value string").write.text(f"{folder}/_commits/epoch=1")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        tables.latest_version(spark, folder)
