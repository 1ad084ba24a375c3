"""Each single-indicator operator agrees with the full indicator table."""

import datetime as dt

from marketlens.operators import indicators as ind
from marketlens.operators import single

T0 = dt.datetime(2022, 1, 3)


def made_up_bars(spark):
    """Made-up bars for two symbols with a missing volume."""
    rows = []
    for sym, base in (("A.NS", 100.0), ("B&C.NS", 50.0)):
        for i in range(230):
            c = base + ((i * 7) % 13) * 0.05 - ((i * 3) % 5) * 0.1
            v = None if i == 40 else 1000 + i
            rows.append((sym, T0 + dt.timedelta(days=i), c, c + 0.5, c - 0.5, c, v))
    return spark.createDataFrame(rows, "symbol string, ts timestamp, open double, high double, low double, "
                                       "close double, volume long")


def test_single_operators_match_table(spark):
    bars = made_up_bars(spark)
    full = {(r.symbol, r.ts): r for r in ind.compute_indicators(bars).collect()}
    chained = (bars.transform(single.sma).transform(single.rsi).transform(single.macd)
               .transform(single.bollinger).transform(single.atr).transform(single.volume_ma)
               .transform(single.sma_trigger))
    cols = ["sma20", "sma50", "sma100", "sma200", "rsi", "macd", "macd_signal", "macd_hist",
            "bb_middle", "bb_upper", "bb_lower", "atr", "vol_ma20", "vol_ma50", "trigger"]
    for r in chained.collect():
        f = full[(r.symbol, r.ts)]
        for c in cols:
            assert getattr(r, c) == getattr(f, c), (r.symbol, r.ts, c)
    last = single.latest_bar(bars).collect()
    assert {r.symbol: r.ts for r in last} == {"A.NS": T0 + dt.timedelta(days=229), "B&C.NS": T0 + dt.timedelta(days=229)}
