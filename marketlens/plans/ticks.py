"""Jobs over the raw trade-tick feed: OHLCV bars, intraday indicators and feed quality.

Duplicate deliveries share ``seq`` and are identical, so ticks are first
reduced to one row per seq. Aggregates group by (symbol, bucket) with a
map-side partial step, so a symbol that trades far more than the rest is spread
over its buckets instead of landing in one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.periods import interval_bucket
from marketlens.operators import long_series
from marketlens.operators.bars import resample_by
from marketlens.operators.ema import add_ema
from marketlens.operators.indicators import SUMMARY_FIELDS, summarize
from marketlens.operators.windows import add_core_indicators
from marketlens.operators.ticks import tick_bars
from marketlens.sources import tables


def resample_ticks_to_bars(spark: SparkSession, base: str, interval: str = "5m") -> DataFrame:
    """Five-minute OHLCV bars per symbol from trade ticks."""
    ticks = tables.trade_ticks(spark, base)
    bars = tick_bars(ticks, interval_bucket("ts", interval))
    return bars.select("symbol", "bucket", "open", "high", "low", "close", "volume", "trades")


def daily_bars_from_ticks(spark: SparkSession, base: str) -> DataFrame:
    """One daily bar per symbol and UTC session, in the layout of the bar store."""
    ticks = tables.trade_ticks(spark, base)
    bars = tick_bars(ticks, F.date_trunc("day", "ts"))
    return bars.select("symbol", F.col("bucket").alias("ts"), "open", "high", "low", "close", "volume", "trades")


def band_indicators(bars: DataFrame, in_blocks_of: int | None = None) -> DataFrame:
    """SMA20, its deviation, RSI and the moving averages of bars by ``bucket``; long series in blocks of so many bars."""
    columns = ["symbol", "bucket", "close", "sma20", "rsi", "bb_sd"]
    if in_blocks_of is None:
        return add_ema(add_core_indicators(bars, order="bucket", smas=(20,), volume=False).select(*columns), order="bucket")
    blocks = long_series.in_blocks(bars, in_blocks_of, order="bucket")
    windows = add_core_indicators(blocks, order="bucket", key=["symbol", "block"], smas=(20,), volume=False).where("not carried")
    return long_series.add_ema_in_blocks(windows.select(*columns, "block"), order="bucket").drop("block")


def intraday_indicators(spark: SparkSession, base: str, interval: str = "5m") -> DataFrame:
    """SMA20, RSI, MACD, its signal and Bollinger bands on five-minute bars from ticks.

    Each symbol's bars form one series over the whole tick span; sessions are
    not reset and empty buckets are not filled. A span that can hold more bars than fit one task is worked on in blocks.
    """
    bars = resample_ticks_to_bars(spark, base, interval)
    span = tables.trade_ticks(spark, base).agg(F.count_distinct(interval_bucket("ts", "1d")).alias("days")).first()
    most = span.days * 86_400 / pd.Timedelta(interval).total_seconds()
    ind = band_indicators(bars, in_blocks_of=long_series.BLOCK_BARS if most > long_series.BLOCK_BARS else None)
    mid, sd = F.col("sma20"), F.col("bb_sd")
    return ind.select("symbol", "bucket", "close", "sma20", "rsi", "macd", "macd_signal",
                      (mid + 2 * sd).alias("bb_upper"), (mid - 2 * sd).alias("bb_lower"),
                      F.coalesce(F.col("close") > mid, F.lit(False)).alias("trigger"))


#: Bar lengths of the intraday analysis, in seconds.
INTRADAY = {"5m": 300, "1h": 3600}


def summarize_intervals(bars: DataFrame, intervals: dict[str, int] = INTRADAY) -> DataFrame:
    """The signal summary of each symbol's last bar, once for every interval.

    ``bars`` are the finest bars needed, by ``bucket``; each interval must be a
    multiple of theirs. Every bar is dealt to all intervals at once, so the
    ticks are aggregated only once.
    """
    dealt = F.explode(F.array(*(
        F.struct(F.lit(name).alias("interval"), F.timestamp_seconds(F.floor(F.unix_seconds("bucket") / s) * s).alias("start"))
        for name, s in intervals.items())))
    rows = bars.withColumn("dealt", dealt).select(
        F.struct("symbol", "dealt.interval").alias("series"), "dealt.start",
        F.col("bucket").alias("ts"), "open", "high", "low", "close", "volume")
    series = resample_by(rows, "start", key="series").withColumnRenamed("start", "ts")
    summary = summarize(series, key="series", with_range=True)
    return summary.select("series.symbol", "series.interval", "ts", *SUMMARY_FIELDS, "period_high", "period_low")


def analyze_intraday(spark: SparkSession, base: str) -> DataFrame:
    """Trend, momentum, RSI and price levels of every symbol on five-minute and hourly bars from ticks.

    A symbol's bars over the whole tick span form one series per interval.
    """
    return summarize_intervals(resample_ticks_to_bars(spark, base, "5m"))


def approx_active_symbols_per_session(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC session: exact distinct tick count and an estimate of distinct symbols."""
    ticks = tables.trade_ticks(spark, base).select("symbol", "seq", F.to_date("ts").alias("session"))
    # Apart from each other: next to a distinct count, every tick would carry a sketch of its own through the shuffle.
    symbols = ticks.groupBy("session").agg(F.approx_count_distinct("symbol", rsd).alias("symbols"))
    counts = ticks.groupBy("session").agg(F.count_distinct("seq").alias("ticks"))
    both = counts.alias("c").join(symbols.alias("s"), F.equal_null("c.session", "s.session"))
    return both.select("c.session", "ticks", "symbols")


def tick_quality_report(spark: SparkSession, base: str, late_after_s: int = 60) -> DataFrame:
    """Per symbol: duplicate deliveries, late arrivals, missing prices, empty trades, delays.

    One scan: a grouped aggregate by seq collapses the copies of each tick
    (counting them), then a second aggregate by symbol sums the counts.
    """
    ticks = tables.trade_ticks(spark, base)
    u = ticks.groupBy("seq").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.any_value(c).alias(c) for c in ("symbol", "ts", "price", "size", "recv_ts")])
    delay_us = F.unix_micros("recv_ts") - F.unix_micros("ts")
    u = u.withColumns({"delay_us": delay_us, "delay_ms": F.floor(delay_us / 1000).cast("long")})
    stats = u.groupBy("symbol").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("ticks"),
        F.count(F.when(F.col("delay_us") > late_after_s * 1_000_000, 1)).alias("late_ticks"),
        F.count(F.when(F.col("price").isNull(), 1)).alias("null_price"),
        F.count(F.when(F.col("size") == 0, 1)).alias("zero_size"),
        F.max("delay_ms").alias("max_delay_ms"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return stats.select("symbol", "rows", (F.col("rows") - F.col("ticks")).alias("duplicate_rows"),
                      "ticks", "late_ticks", "null_price", "zero_size", "max_delay_ms", "first_ts", "last_ts")
