"""Hand-derived indicator and summary cases on series the tests build."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from marketlens.operators import indicators as ind
from marketlens.operators.ema import ema_recurrence
from marketlens.operators.clean import clean_bars
from marketlens.schemas import DAILY_BARS

T0 = dt.datetime(2020, 1, 1)


def bars(spark, closes, symbol="T.NS", volume=None):
    """Made-up daily bars for one symbol: high and low one unit around the close."""
    rows = []
    for i, c in enumerate(closes):
        v = 100 if volume is None else volume[i]
        rows.append((symbol, T0 + dt.timedelta(days=i), float(c), float(c) + 1, float(c) - 1, float(c), v))
    return spark.createDataFrame(rows, "symbol string, ts timestamp, open double, high double, low double, close double, volume long")


def last_row(df):
    return df.orderBy(F.col("ts").desc()).first()


def summary(spark, closes):
    return ind.summarize(bars(spark, closes)).first()


def test_rise(spark):
    closes = list(range(1, 251))
    r = last_row(ind.compute_indicators(bars(spark, closes)))
    assert (r.sma20, r.sma50, r.sma100, r.sma200) == (240.5, 225.5, 200.5, 150.5)
    assert math.isclose((r.bb_upper - r.bb_middle) / 2, math.sqrt(35))
    assert r.atr == 2 and r.rsi == 50 and r.trigger
    s = summary(spark, closes)
    assert s.trend == "bullish" and s.support == 231 and s.resistance == 250
    assert s.change_pct == 0.4 and s.macd == 7.0 and s.rsi == 50 and s.rsi_signal == "neutral"


def test_fall(spark):
    closes = [251 - i for i in range(1, 251)]
    rows = ind.compute_indicators(bars(spark, closes)).orderBy("ts").collect()
    assert all(r.rsi == 50 for r in rows[:14]) and all(r.rsi == 0 for r in rows[14:])
    assert all(r.atr is None for r in rows[:13]) and all(r.atr == 2 for r in rows[13:])
    s = summary(spark, closes)
    assert s.trend == "bearish" and s.rsi_signal == "oversold" and s.change_pct == -50.0


def test_flat(spark):
    r = last_row(ind.compute_indicators(bars(spark, [100] * 250)))
    assert r.bb_upper == r.bb_lower == r.bb_middle == 100 and r.rsi == 50 and r.macd == 0 and not r.trigger
    s = summary(spark, [100] * 250)
    assert s.trend == "mixed" and s.momentum == "bearish"


def test_short(spark):
    rows = ind.compute_indicators(bars(spark, list(range(1, 200)))).orderBy("ts").collect()
    assert rows[-1].sma200 is None
    assert not any(r.trigger for r in rows[:19]) and all(r.trigger for r in rows[19:])
    assert summary(spark, list(range(1, 200))).trend == "mixed"


def test_one_and_two_bars(spark):
    one = summary(spark, [10])
    assert (one.change_pct, one.rsi, one.macd, one.support, one.resistance, one.momentum) == (0, 50, 0, 10, 10, "bearish")
    two = ind.compute_indicators(bars(spark, [10, 23]))
    r = last_row(two)
    assert round(r.macd, 3) == 1.037 and round(r.macd_signal, 3) == 0.207
    s = summary(spark, [10, 23])
    assert s.momentum == "bullish" and s.change_pct == 130.0 and s.macd == 1.037 and s.macd_signal == 0.207


@pytest.mark.parametrize("steps,label", [([7] * 7 + [-3] * 7, "overbought"), ([3] * 7 + [-7] * 7, "oversold")])
def test_rsi_edges(spark, steps, label):
    closes = [100]
    for d in steps:
        closes.append(closes[-1] + d)
    s = summary(spark, closes)
    assert s.rsi in (70.0, 30.0) and s.rsi_signal == label


def test_zero_previous_close(spark):
    assert summary(spark, [0, 5]).change_pct == 0


def test_volume_hole(spark):
    vol = [100] * 60
    vol[24] = None
    rows = ind.compute_indicators(bars(spark, list(range(1, 61)), volume=vol)).orderBy("ts").collect()
    have = [i + 1 for i, r in enumerate(rows) if r.vol_ma20 is not None]
    assert have == list(range(20, 25)) + list(range(45, 61))


def test_hair_above(spark):
    s = summary(spark, [100] * 199 + [100.004])
    assert s.trend == "bullish" and s.price == 100.0 and s.sma200 == 100.0


def test_dirty_closes(spark):
    # made-up loads: bad closes become missing and drop out before any window
    raw = [("D.NS", T0 + dt.timedelta(days=i), 1.0, 2.0, 0.5, c, 10, "X", i, T0) for i, c in
           enumerate([10.0, float("nan"), None, float("nan"), 12.0])]
    df = spark.createDataFrame(raw, DAILY_BARS)
    clean = clean_bars(df)
    assert clean.count() == 2
    assert ind.summarize(clean).first().change_pct == 20.0


def test_ema_matches_recurrence_and_fold(spark):
    closes = [100 + ((i * 37) % 11) - 5 + 0.05 * i for i in range(300)]
    per_bar = [r.macd for r in ind.compute_indicators(bars(spark, closes)).orderBy("ts").collect()]
    e12, e26 = ema_recurrence(closes, 2 / 13), ema_recurrence(closes, 2 / 27)
    assert per_bar == list(e12 - e26)
    assert summary(spark, closes).macd == round(per_bar[-1], 3)
    raw = ind.summarize(bars(spark, closes), rounded=False).first()
    assert raw.macd == per_bar[-1]


def test_symbols_do_not_interact(spark):
    a = bars(spark, list(range(1, 80)), "A.NS")
    b = bars(spark, [50] * 30, "B.NS")
    both = ind.compute_indicators(a.unionByName(b)).filter("symbol = 'A.NS'").orderBy("ts").collect()
    alone = ind.compute_indicators(a).orderBy("ts").collect()
    assert both == alone
