"""Trade signals on made-up series."""

import datetime as dt

from pyspark.sql import functions as F

from marketlens.operators.trades import recommend, with_outcomes

T0 = dt.datetime(2024, 1, 1)
COLUMNS = "symbol string, ts timestamp, close double, sma20 double, sma50 double, sma200 double, macd double, macd_signal double, rsi double"


def _series(symbol, closes, rising=True):
    level = 0.0 if rising else 1e6  # all averages below the price, or above it
    return [(symbol, T0 + dt.timedelta(days=i), float(c), level, level, level, 1.0 if rising else 0.0, 0.5, 50.0) for i, c in enumerate(closes)]


def test_confidence_comes_from_what_followed(spark):
    up = [*range(100, 130), 105, 105]  # of the first 12 bars, the closes 20 bars later are higher but for the last two
    rows = _series("UP.NS", up) + _series("DOWN.NS", [200 - i for i in range(32)], rising=False) + _series("NEW.NS", range(32))[-3:] + _series("OLD.NS", [5, 6])
    found = {r.symbol: tuple(r)[2:] for r in recommend(with_outcomes(spark.createDataFrame(rows, COLUMNS)), F.lit(T0 + dt.timedelta(days=31))).collect()}
    assert found["UP.NS"] == ("buy", 105.0, 105.0, 129.0, 12, 10 / 12, None)
    assert found["DOWN.NS"] == ("sell", 169.0, 169.0, 188.0, 12, 1.0, 0.0)
    assert found["NEW.NS"] == ("buy", 31.0, 29.0, 31.0, 0, None, 0.0) and "OLD.NS" not in found


def test_later_bars_do_not_change_earlier_outcomes(spark):
    closes = [100 + (i * 37) % 23 for i in range(60)]
    whole, part = (with_outcomes(spark.createDataFrame(_series("S.NS", closes[:n]), COLUMNS)).where("hit is not null").collect() for n in (60, 45))
    assert sorted(part) == sorted(whole)[:25]
