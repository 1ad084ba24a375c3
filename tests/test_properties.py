"""Laws of the indicator table on random series the tests generate."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens.operators import indicators as ind
from marketlens.operators.windows import support_resistance

T0 = dt.datetime(2021, 3, 1)

prices = st.lists(st.integers(min_value=20, max_value=4000), min_size=1, max_size=240)


def frame(spark, series, parts=1, shuffle=False):
    """Made-up bars from generated prices, optionally reversed and repartitioned."""
    rows = []
    for sym, ticks in series.items():
        for i, t in enumerate(ticks):
            c = t * 0.05
            rows.append((sym, T0 + dt.timedelta(days=i), c, c + 0.5, c - 0.5, c, 100 + i))
    if shuffle:
        rows = rows[::-1]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, open double, high double, low double, "
                                     "close double, volume long")
    return df.repartition(parts)


def table(df):
    return {(r.symbol, r.ts): r for r in ind.compute_indicators(df).collect()}


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(a=prices, b=prices)
def test_bounds_and_order(spark, a, b):
    rows = table(frame(spark, {"A.NS": a, "B.NS": b}))
    for r in rows.values():
        assert 0 <= r.rsi <= 100
        if r.bb_middle is not None:
            assert r.bb_lower <= r.bb_middle <= r.bb_upper
    sr = frame(spark, {"A.NS": a}).withColumns(support_resistance(20)).collect()
    assert all(r.support <= r.close <= r.resistance for r in sr)


@SETTINGS
@given(a=prices, b=prices, cut=st.integers(min_value=1, max_value=239))
def test_layout_and_new_bars_change_nothing_old(spark, a, b, cut):
    base = table(frame(spark, {"A.NS": a, "B.NS": b}))
    moved = table(frame(spark, {"A.NS": a, "B.NS": b}, parts=3, shuffle=True))
    assert base == moved
    alone = table(frame(spark, {"A.NS": a}))
    assert alone == {k: v for k, v in base.items() if k[0] == "A.NS"}
    prefix = table(frame(spark, {"A.NS": a[:cut]}))
    assert prefix == {k: v for k, v in alone.items() if k in prefix}
