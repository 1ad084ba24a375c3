"""The selection model recovers a planted signal on held-out rows the test builds."""

import datetime as dt
import random

from pyspark.sql import functions as F

from marketlens.operators import selection as sel


def test_holdout_ic_finds_planted_signal(spark):
    # made-up features with a planted linear signal in the forward return
    rng = random.Random(7)
    rows = []
    t0 = dt.datetime(2023, 1, 2)
    for d in range(120):
        ts = t0 + dt.timedelta(days=d)
        for s in range(30):
            f = {c: rng.gauss(0, 1) for c in sel.FEATURES}
            label = 0.02 * f["mom20"] - 0.01 * f["gap50"] + rng.gauss(0, 0.005)
            rows.append((f"S{s}.NS", ts, ts + dt.timedelta(days=20), label, *[f[c] for c in sel.FEATURES]))
    cols = "symbol string, ts timestamp, label_end timestamp, label double, " + ", ".join(f"{c} double" for c in sel.FEATURES)
    df = spark.createDataFrame(rows, cols)
    cut = F.lit(t0 + dt.timedelta(days=90)).cast("timestamp")
    model, ic, scored = sel.fit_and_check(df, cut)
    r = ic.first()
    assert r.holdout_days == 30
    assert r.holdout_ic > 0.8
    exact, _, _ = sel.fit_and_check(df, cut, reg=0.0)
    coef = dict(zip(sel.FEATURES, exact.coefficients.toArray()))
    assert abs(coef["mom20"] - 0.02) < 0.001 and abs(coef["gap50"] + 0.01) < 0.001
