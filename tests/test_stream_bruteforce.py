"""The signal and alert streams against a plain pandas replay of the same loads.

The replay applies load dates in order: per date the latest load of each ts,
NaN and missing closes skipped, bars newer than the last applied one kept.
Indicators are then computed over each symbol's applied bars from their
definitions, with no Spark involved.
"""

import math
from fractions import Fraction

import pandas as pd
import pytest

from marketlens.plans import streams


def applied_bars(path):
    df = pd.read_parquet(path)
    df["close"] = df["close"].where(~df["close"].isna())
    df["load_date"] = df["loaded_at"].dt.floor("D")
    last, out = {}, []
    for _, day in df.sort_values(["load_date", "ts", "load_seq"]).groupby("load_date", sort=True):
        best = day.groupby(["symbol", "ts"], sort=True).tail(1)
        best = best[best["close"].notna()].sort_values(["symbol", "ts"])
        for sym, ts, close in zip(best["symbol"], best["ts"], best["close"]):
            if sym in last and ts <= last[sym]:
                continue
            last[sym] = ts
            out.append((sym, ts, float(close)))
    return pd.DataFrame(out, columns=["symbol", "ts", "close"])


def mean_last(xs, n):
    if len(xs) < n:
        return None
    return float(sum(Fraction(repr(x)) for x in xs[-n:]) / n)


def summary(xs):
    e12 = e26 = xs[0]
    sig = xs[0] - xs[0]
    for x in xs[1:]:
        e12 = e12 + (2 / 13) * (x - e12)
        e26 = e26 + (2 / 27) * (x - e26)
        sig = sig + (2 / 10) * ((e12 - e26) - sig)
    if len(xs) >= 15:
        d = [b - a for a, b in zip(xs[-15:-1], xs[-14:])]
        g = sum(max(v, 0.0) for v in d) / 14
        lo = sum(max(-v, 0.0) for v in d) / 14
        rsi = 50.0 if lo == 0 else 100 - 100 / (1 + g / lo)
    else:
        rsi = 50.0
    prev = xs[-2] if len(xs) > 1 else None
    return {"rsi": rsi, "sma20": mean_last(xs, 20), "sma50": mean_last(xs, 50), "sma200": mean_last(xs, 200),
            "macd": e12 - e26, "macd_signal": sig,
            "change_pct": (xs[-1] - prev) / prev * 100 if prev else 0.0,
            "support": min(xs[-20:]), "resistance": max(xs[-20:])}


@pytest.fixture(scope="module")
def replay(small):
    return applied_bars(f"{small}/daily_bars.parquet")


def close_enough(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_stream_signals_match_replay(spark, small, replay):
    got = {r.symbol: r for r in streams.stream_signals(spark, small).collect()}
    assert set(got) == set(replay["symbol"])
    for sym, bars in replay.groupby("symbol"):
        xs = list(bars.sort_values("ts")["close"])
        exp = summary(xs)
        r = got[sym]
        assert r.bars_applied == len(xs)
        for k, v in exp.items():
            assert close_enough(getattr(r, k), v), (sym, k, getattr(r, k), v)


def test_trigger_alerts_match_replay(spark, small, replay):
    got = {(r.symbol, r.ts.replace(tzinfo=None)): r.direction
           for r in streams.stream_trigger_alerts(spark, small).collect()}
    exp = {}
    for sym, bars in replay.groupby("symbol"):
        bars = bars.sort_values("ts")
        xs, prev = [], None
        for ts, x in zip(bars["ts"], bars["close"]):
            xs.append(x)
            m = mean_last(xs, 20)
            now = m is not None and x > m
            if prev is not None and now != prev:
                exp[(sym, ts.tz_convert("UTC").tz_localize(None).to_pydatetime())] = "up" if now else "down"
            prev = now
    assert got == exp
