"""Streams against their batch counterparts, over several micro-batches and a restart."""

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlens.operators import indicators as ind
from marketlens.operators.clean import clean_bars
from marketlens.plans import streams
from marketlens.schemas import DAILY_BARS
from marketlens.streaming import bar_store, signals
from marketlens.streaming.tables import newest, read_epochs, write_epoch

T0 = dt.datetime(2024, 1, 1)


def _loads(spark, n=60):
    # made-up bar loads: a rising series with a correction and a late bar
    rows = []
    for i in range(n):
        ts = T0 + dt.timedelta(days=i)
        c = 100.0 + i + (i % 3) * 0.05
        rows.append(("S.NS", ts, c, c + 1, c - 1, c, 100, "X", i, ts + dt.timedelta(hours=12)))
    late = T0 + dt.timedelta(days=10)
    rows.append(("S.NS", late, 1.0, 2.0, 0.5, 1.0, 5, "X", 1000, T0 + dt.timedelta(days=45, hours=13)))
    return spark.createDataFrame(rows, DAILY_BARS)


def _land(df, folder, cuts):
    """Write loads as one file per group of load dates, oldest first."""
    day = F.to_date("loaded_at")
    for i, (lo, hi) in enumerate(cuts):
        part = df.filter((day >= F.lit(lo)) & (day < F.lit(hi)))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch={i:03d}")


def test_stream_signals_equal_batch_across_restart(spark):
    loads = _loads(spark)
    land, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    d = [T0.date() + dt.timedelta(days=k) for k in (0, 20, 40, 70)]
    _land(loads, land, [(d[0], d[1]), (d[1], d[2])])
    signals.run_to_table(signals.signal_stream(signals.read_bar_stream(spark, land, "*.parquet", 1)), out)
    # restart: a new load file lands and the query resumes from its checkpoint
    loads.filter(F.to_date("loaded_at") >= F.lit(d[2])).coalesce(1).write.parquet(f"{land}/batch=002")
    signals.run_to_table(signals.signal_stream(signals.read_bar_stream(spark, land, "*.parquet", 1)), out)
    got = signals.latest_signals(spark.read.parquet(f"{out}/rows")).first()
    # the late bar (day 10, loaded on day 45) is older than applied bars: dropped
    expect = ind.summarize(clean_bars(loads.filter("load_seq < 1000")), rounded=False).first()
    assert got.bars_applied == 60
    for c in ("rsi", "sma20", "sma50", "macd", "macd_signal", "change_pct", "support", "resistance"):
        assert math.isclose(getattr(got, c), getattr(expect, c), rel_tol=1e-12, abs_tol=1e-12), c
    assert (got.trend, got.momentum, got.rsi_signal) == (expect.trend, expect.momentum, expect.rsi_signal)


def test_bar_store_is_order_free_and_idempotent(spark):
    loads = _loads(spark)
    land = tempfile.mkdtemp()
    d = [T0.date() + dt.timedelta(days=k) for k in (0, 30, 70)]
    _land(loads, land, [(d[1], d[2]), (d[0], d[1])])
    out = tempfile.mkdtemp()
    store = bar_store.run_bar_store(spark, land, out, "*.parquet", 1)
    direct = newest(loads, ("symbol", "ts"), "load_seq")
    assert sorted(store.collect()) == sorted(direct.select(*store.columns).collect())
    # a batch that is applied again writes the same rows to the same place
    again = spark.createDataFrame(spark.read.parquet(f"{out}/store/epoch=0").collect(), DAILY_BARS)
    write_epoch(again, 0, f"{out}/store")
    assert sorted(read_epochs(spark, f"{out}/store", ("symbol", "ts"), "load_seq").select(*store.columns).collect()) == sorted(direct.select(*store.columns).collect())


JOBS = [streams.stream_tick_bars, streams.stream_signals, streams.stream_trigger_alerts, streams.stream_latest_quotes,
        streams.stream_intraday_vwap, streams.stream_clean_ticks, streams.upsert_daily_bars]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_table_of_many_files_gives_the_same_result(spark, tiny, many_files, job):
    def rows(base):  # the order in which prices are added up may change the last digits of a mean
        return sorted(str([float(f"{x:.12g}") if isinstance(x, float) else x for x in r]) for r in job(spark, base).collect())

    assert rows(many_files) == rows(tiny)


@pytest.fixture(scope="module")
def many_files(spark, tiny, tmp_path_factory):
    """The tables as folders whose files hold rows of any date."""
    base = str(tmp_path_factory.mktemp("tables"))
    for name in ("trade_ticks", "daily_bars"):
        spark.read.parquet(f"{tiny}/{name}.parquet").repartition(5, "symbol", "ts").write.parquet(f"{base}/{name}.parquet")
    return base
