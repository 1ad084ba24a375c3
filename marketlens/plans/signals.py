"""Indicator tables, signal summaries and per-bar series over daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.periods import STANDARD_PERIODS, in_period
from marketlens.functions.scalar import round_display, rsi_zone, trend_label, typical_price
from marketlens.operators import indicators as ind
from marketlens.operators.bars import last_n_bars as take_last_n
from marketlens.operators.bars import number_bars, resample
from marketlens.operators.ema import add_ema
from marketlens.operators.windows import (
    change_pct,
    full_mean,
    support_resistance,
    trailing,
    true_range,
    with_prev_close,
)
from marketlens.plans.inputs import as_of, clean_daily, period_daily


def compute_indicators(spark: SparkSession, base: str) -> DataFrame:
    """The 15 indicator columns on every clean daily bar, whole history."""
    return ind.compute_indicators(clean_daily(spark, base))


def summarize_signals(spark: SparkSession, base: str) -> DataFrame:
    """The rounded 13-field signal summary of each symbol's last year."""
    return ind.summarize(period_daily(spark, base, "1y")).drop("ts")


def latest_signal_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Latest price, trend, RSI zone, support and resistance over the whole history.

    Only the last 200 bars of a symbol can reach its last bar's figures, so the
    windows run on those (a per-symbol top-k that Spark limits inside the sort).
    """
    recent = take_last_n(clean_daily(spark, base), 200).drop("recency")
    rows = ind.signal_rows(recent)
    last = rows.groupBy("symbol").agg(
        F.max_by(F.struct("ts", "close", "sma20", "sma50", "sma200", "rsi", "support", "resistance"), "ts").alias("l")
    ).select("symbol", "l.*")
    return last.select(
        "symbol", "ts",
        round_display("close").alias("price"),
        trend_label("close", "sma20", "sma50", "sma200").alias("trend"),
        round_display("rsi").alias("rsi"),
        rsi_zone("rsi").alias("rsi_signal"),
        round_display("support").alias("support"),
        round_display("resistance").alias("resistance"),
    )


def ema_series(spark: SparkSession, base: str) -> DataFrame:
    """EMA12 and EMA26 of close on every clean bar, from each symbol's first bar."""
    bars = clean_daily(spark, base).select("symbol", "ts", "close")
    return add_ema(bars).select("symbol", "ts", "close", "ema12", "ema26")


def change_pct_series(spark: SparkSession, base: str) -> DataFrame:
    """Percent change from the previous surviving bar, 0 on bar 1 or after a zero close."""
    bars = with_prev_close(clean_daily(spark, base).select("symbol", "ts", "close"))
    return bars.select("symbol", "ts", "close", "prev_close", change_pct().alias("change_pct"))


def true_range_series(spark: SparkSession, base: str) -> DataFrame:
    """True range and the 14-bar average true range on every clean bar."""
    bars = with_prev_close(clean_daily(spark, base).select("symbol", "ts", "high", "low", "close"))
    bars = bars.withColumn("true_range", true_range())
    return bars.select("symbol", "ts", "true_range", full_mean("true_range", 14).alias("atr"))


def typical_price_series(spark: SparkSession, base: str) -> DataFrame:
    """(high + low + close) / 3 on every clean bar."""
    return clean_daily(spark, base).select("symbol", "ts", typical_price().alias("typical_price"))


def support_resistance_series(spark: SparkSession, base: str) -> DataFrame:
    """Lowest and highest close of the last 20 bars, current included, on every clean bar."""
    bars = clean_daily(spark, base).select("symbol", "ts", "close")
    return bars.withColumns(support_resistance(20))


def period_range(spark: SparkSession, base: str) -> DataFrame:
    """Highest and lowest close, bar count and span per symbol for each standard period.

    One pass: each bar is tagged with the periods it falls in (an explode of at
    most eight tags), then a single grouped aggregate with map-side combine.
    """
    bars = clean_daily(spark, base).select("symbol", "ts", "close")
    bars = bars.withColumn("as_of", as_of(spark, base))
    tags = F.filter(
        F.array(*[F.lit(p) for p in STANDARD_PERIODS]),
        lambda p: in_period(F.col("ts"), F.col("as_of"), p),
    )
    tagged = bars.withColumn("period", F.explode(tags))
    return tagged.groupBy("symbol", "period").agg(
        F.max("close").alias("period_high"),
        F.min("close").alias("period_low"),
        F.count("*").alias("bars"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def last_n_bars(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The newest n clean bars of each symbol, recency 1 for the newest."""
    out = take_last_n(clean_daily(spark, base), n)
    return out.select("symbol", "ts", "recency", "open", "high", "low", "close", "volume")


def order_bars(spark: SparkSession, base: str) -> DataFrame:
    """Each clean bar numbered from 1 in time, with the symbol's bar count."""
    return number_bars(clean_daily(spark, base)).select("symbol", "ts", "bar_no", "bars_total")


def resample_daily_bars(spark: SparkSession, base: str, intervals=("1wk", "1mo")) -> DataFrame:
    """Weekly (from Monday) and monthly OHLCV bars per symbol."""
    bars = clean_daily(spark, base)
    parts = [resample(bars, i).withColumn("interval", F.lit(i)) for i in intervals]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("symbol", "interval", "bucket", "open", "high", "low", "close", "volume", "bars")


def rolling_vwap(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """Volume-weighted typical price over the current bar and the 19 before it.

    NULL before bar n, when any of the n bars lacks a typical price or a volume,
    or when their volume sums to 0.
    """
    bars = clean_daily(spark, base).select("symbol", "ts", "high", "low", "close", "volume")
    bars = bars.withColumn("tp", typical_price())
    w = trailing(n)
    both = F.when(F.col("tp").isNotNull() & F.col("volume").isNotNull(), F.lit(1))
    pv = F.sum(F.col("tp") * F.col("volume")).over(w)
    vol = F.sum("volume").over(w)
    vwap = F.when((F.count(both).over(w) == n) & (vol != 0), pv / vol)
    return bars.select("symbol", "ts", vwap.alias("vwap20"))
