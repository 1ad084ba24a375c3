"""Keep every symbol's indicators and signal summary current from a daily-bar stream.

Bar loads arrive in micro-batches. Within one load date the latest ``load_seq``
of each (symbol, ts) counts, NaN reads as NULL and bars without a close are
skipped; a bar is applied only if it is newer than every bar already applied
for its symbol, so late bars and corrections of applied bars are dropped.
A micro-batch that holds several load dates applies them in date order, which
makes the result independent of how loads are cut into micro-batches.

State per symbol is bounded: the last 200 closes, three EMA values, the last
applied time, the bar count and the last trigger. ``groupBy(symbol)
.applyInPandasWithState`` keeps it in Spark's checkpointed state store.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from marketlens import ship_with_tasks
from marketlens.operators.ema import alpha
from marketlens.schemas import DAILY_BARS
from marketlens.streaming.tables import file_stream

ship_with_tasks(__name__)

HISTORY = 200
EIGHT = Decimal("1e-8")
UNIT = 10 ** 8

STATE = StructType([
    StructField("closes", ArrayType(DoubleType()), True),
    StructField("e12", DoubleType(), True),
    StructField("e26", DoubleType(), True),
    StructField("sig", DoubleType(), True),
    StructField("last_ts", TimestampType(), True),
    StructField("applied", LongType(), True),
    StructField("trigger", BooleanType(), True),
])

SIGNALS = StructType([
    StructField("symbol", StringType()), StructField("ts", TimestampType()),
    StructField("close", DoubleType()), StructField("bars_applied", LongType()),
    StructField("rsi", DoubleType()), StructField("sma20", DoubleType()),
    StructField("sma50", DoubleType()), StructField("sma200", DoubleType()),
    StructField("macd", DoubleType()), StructField("macd_signal", DoubleType()),
    StructField("change_pct", DoubleType()), StructField("support", DoubleType()),
    StructField("resistance", DoubleType()), StructField("trend", StringType()),
    StructField("momentum", StringType()), StructField("rsi_signal", StringType()),
])

ALERTS = StructType([
    StructField("symbol", StringType()), StructField("ts", TimestampType()),
    StructField("direction", StringType()), StructField("close", DoubleType()),
    StructField("sma20", DoubleType()),
])


def _units(x: float) -> int:
    """A price in exact units of 1e-8, rounded half up as Spark casts it to decimal(18,8)."""
    return int(Decimal(repr(x)).quantize(EIGHT, rounding=ROUND_HALF_UP).scaleb(8))


def _mean_last(units, n):
    """Exact mean of the last n prices, rounded once to the nearest float."""
    if len(units) < n:
        return None
    return sum(units[-n:]) / (UNIT * n)


def _rsi(xs):
    if len(xs) < 15:
        return 50.0
    window = xs[-15:]
    g = lo = 0.0
    for a, b in zip(window[:-1], window[1:]):
        d = b - a
        g += max(d, 0.0)
        lo += max(-d, 0.0)
    g, lo = g / 14, lo / 14
    if lo == 0:
        return 50.0
    return 100 - 100 / (1 + g / lo)


def _gt(a, b):
    return a is not None and b is not None and a > b


def _lt(a, b):
    return a is not None and b is not None and a < b


def _summary(xs, units, e12, e26, sig):
    price = xs[-1]
    prev = xs[-2] if len(xs) > 1 else None
    change = (price - prev) / prev * 100 if prev else 0.0
    s20, s50, s200 = _mean_last(units, 20), _mean_last(units, 50), _mean_last(units, 200)
    rsi = _rsi(xs)
    macd = e12 - e26
    if _gt(price, s20) and _gt(price, s50) and _gt(price, s200):
        trend = "bullish"
    elif _lt(price, s20) and _lt(price, s50) and _lt(price, s200):
        trend = "bearish"
    else:
        trend = "mixed"
    zone = "overbought" if rsi >= 70 else ("oversold" if rsi <= 30 else "neutral")
    tail = xs[-20:]
    return {"rsi": rsi, "sma20": s20, "sma50": s50, "sma200": s200, "macd": macd,
            "macd_signal": sig, "change_pct": change, "support": min(tail), "resistance": max(tail),
            "trend": trend, "momentum": "bullish" if macd > sig else "bearish", "rsi_signal": zone}


def _in_apply_order(pdf: pd.DataFrame) -> pd.DataFrame:
    """Rows in the order they are applied: by load date, then ts.

    Within a load date only the latest load of each ts counts, NaN reads as NULL
    and rows without a close are skipped.
    """
    pdf = pdf.assign(load_date=pd.to_datetime(pdf["loaded_at"], utc=True).dt.floor("D"))
    pdf = pdf.sort_values(["load_date", "ts", "load_seq"], kind="stable")
    best = pdf.drop_duplicates(["load_date", "ts"], keep="last")
    return best[best["close"].notna()]


def _utc(ts) -> pd.Timestamp:
    t = pd.Timestamp(ts)
    return t.tz_localize("UTC") if t.tzinfo is None else t.tz_convert("UTC")


def _step(emit: str):
    a12, a26, a9 = alpha(12), alpha(26), alpha(9)

    def step(key, pdfs, state: GroupState):
        symbol = key[0]
        if state.exists:
            closes, e12, e26, sig, last_ts, applied, trig = state.get
            closes = list(closes or [])
        else:
            closes, e12, e26, sig, last_ts, applied, trig = [], None, None, None, None, 0, None
        last = _utc(last_ts) if last_ts is not None else None
        units = [_units(v) for v in closes]
        rows = []
        ordered = _in_apply_order(pd.concat(list(pdfs), ignore_index=True))
        for ts, close in zip(ordered["ts"], ordered["close"]):
            t = _utc(ts)
            if last is not None and t <= last:
                continue
            x = float(close)
            if applied == 0:
                e12, e26, sig = x, x, x - x
            else:
                e12 = e12 + a12 * (x - e12)
                e26 = e26 + a26 * (x - e26)
                sig = sig + a9 * ((e12 - e26) - sig)
            closes = (closes + [x])[-HISTORY:]
            units = (units + [_units(x)])[-HISTORY:]
            applied += 1
            last = t
            if emit == "signals":
                rows.append({"symbol": symbol, "ts": t, "close": x, "bars_applied": applied,
                             **_summary(closes, units, e12, e26, sig)})
            else:
                s20 = _mean_last(units, 20)
                now = s20 is not None and x > s20
                if trig is not None and now != trig:
                    rows.append({"symbol": symbol, "ts": t, "direction": "up" if now else "down",
                                 "close": x, "sma20": s20})
                trig = now
        state.update((closes, e12, e26, sig, last.to_pydatetime() if last is not None else None, applied, trig))
        schema = SIGNALS if emit == "signals" else ALERTS
        yield pd.DataFrame(rows, columns=[f.name for f in schema.fields])

    return step


def prepared(stream: DataFrame) -> DataFrame:
    """The columns the state step reads; NaN closes read as NULL."""
    close = F.nanvl(F.col("close"), F.lit(None).cast("double"))
    return stream.select("symbol", "ts", close.alias("close"), "load_seq", "loaded_at")


def signal_stream(stream: DataFrame) -> DataFrame:
    """Updated indicators and summary for every applied bar (append mode)."""
    return prepared(stream).groupBy("symbol").applyInPandasWithState(
        _step("signals"), SIGNALS, STATE, "append", GroupStateTimeout.NoTimeout)


def alert_stream(stream: DataFrame) -> DataFrame:
    """An alert for every applied bar whose close crosses its 20-bar mean (append mode)."""
    return prepared(stream).groupBy("symbol").applyInPandasWithState(
        _step("alerts"), ALERTS, STATE, "append", GroupStateTimeout.NoTimeout)


def read_bar_stream(spark: SparkSession, path: str, pattern: str | None = None,
                    max_files: int | None = None) -> DataFrame:
    """Daily-bar loads of a file or landing in a folder, as a stream with the declared schema."""
    return file_stream(spark, DAILY_BARS, path, pattern, max_files)


def run_to_table(stream: DataFrame, out_dir: str) -> None:
    """Append the stream's rows to ``out_dir/rows`` until the input is exhausted."""
    q = (stream.writeStream.outputMode("append").format("parquet")
         .option("path", f"{out_dir}/rows").option("checkpointLocation", f"{out_dir}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def latest_signals(rows: DataFrame) -> DataFrame:
    """The state after the last batch: each symbol's most recent emitted row."""
    cols = [f.name for f in SIGNALS.fields if f.name != "symbol"]
    last = rows.groupBy("symbol").agg(F.max_by(F.struct(*cols), "ts").alias("s"))
    return last.select("symbol", *[F.col(f"s.{c}").alias(c) for c in cols])
