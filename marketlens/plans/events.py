"""Event tables over the whole clean daily history of every symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.scalar import momentum_label, rsi_zone
from marketlens.operators import events as ev
from marketlens.operators.ema import add_ema
from marketlens.operators.windows import full, rsi_from_deltas, trailing, with_price_means, with_prev_close
from marketlens.plans.inputs import clean_daily


def _trigger_frame(spark, base):
    bars = clean_daily(spark, base).select("symbol", "ts", "close")
    return with_price_means(bars, "close", {"sma20": 20}).withColumn(
        "trigger", F.coalesce(F.col("close") > F.col("sma20"), F.lit(False)))


def trigger_crossovers(spark: SparkSession, base: str) -> DataFrame:
    """Bars where close crosses its 20-bar mean: 'up' when the trigger turns on, 'down' off."""
    ev_rows = ev.changes(_trigger_frame(spark, base), "trigger")
    direction = F.when(F.col("trigger"), "up").otherwise("down")
    return ev_rows.select("symbol", "ts", direction.alias("direction"), "close", "sma20")


def ma_cross_events(spark: SparkSession, base: str) -> DataFrame:
    """Golden and death crosses of the 50-bar mean over the 200-bar mean."""
    bars = clean_daily(spark, base).select("symbol", "ts", "close")
    bars = with_price_means(bars, "close", {"sma50": 50, "sma200": 200})
    return ev.crosses(bars, "sma50", "sma200").select("symbol", "ts", "cross", "sma50", "sma200")


def macd_cross_events(spark: SparkSession, base: str) -> DataFrame:
    """Bars where momentum (MACD above its signal) flips, with the new momentum."""
    bars = add_ema(clean_daily(spark, base).select("symbol", "ts", "close"))
    bars = bars.withColumn("momentum", momentum_label("macd", "macd_signal"))
    return ev.changes(bars, "momentum").select("symbol", "ts", "momentum", "macd", "macd_signal")


def rsi_zone_changes(spark: SparkSession, base: str) -> DataFrame:
    """Bars where the RSI zone (overbought, neutral, oversold) changes."""
    bars = with_prev_close(clean_daily(spark, base).select("symbol", "ts", "close"))
    bars = bars.withColumn("rsi", rsi_from_deltas()).withColumn("zone", rsi_zone("rsi"))
    out = ev.changes(bars, "zone")
    return out.select("symbol", "ts", F.col("prev_zone").alias("from_zone"),
                      F.col("zone").alias("to_zone"), "rsi")


def breakout_events(spark: SparkSession, base: str) -> DataFrame:
    """Closes beyond the prior 20-bar resistance (breakout) or support (breakdown)."""
    bars = clean_daily(spark, base).select("symbol", "ts", "close")
    return ev.breakouts(bars, 20).select("symbol", "ts", "kind", "close", "prior_high", "prior_low")


def volume_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Bars whose volume is 3 or more deviations above the mean of the prior 50 volumes."""
    bars = clean_daily(spark, base).select("symbol", "ts", "volume")
    bars = bars.withColumns(ev.zscore_vs_prior("volume", 50))
    return bars.filter(F.col("z") >= 3).select("symbol", "ts", "volume", "mu", "z")


def return_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Bars whose daily return lies 4 or more deviations from the prior 60 returns."""
    bars = with_prev_close(clean_daily(spark, base).select("symbol", "ts", "close"))
    r = F.when(F.col("prev_close") != 0, F.col("close") / F.col("prev_close") - 1)
    bars = bars.withColumn("r", r).withColumns(ev.zscore_vs_prior("r", 60))
    return bars.filter(F.abs(F.col("z")) >= 4).select("symbol", "ts", "r", "z")


def bollinger_squeeze(spark: SparkSession, base: str) -> DataFrame:
    """Bars whose Bollinger band width is the narrowest of the last 120 bars (ties count)."""
    bars = clean_daily(spark, base).select("symbol", "ts", "close")
    sd = full(F.stddev_samp, "close", trailing(20), 20)
    bars = with_price_means(bars.withColumn("sd", sd), "close", {"mid": 20})
    upper, lower = F.col("mid") + 2 * F.col("sd"), F.col("mid") - 2 * F.col("sd")
    width = F.when(F.col("mid").isNotNull() & (F.col("mid") != 0), (upper - lower) / F.col("mid"))
    bars = bars.withColumn("width", width)
    bars = bars.withColumn("squeeze", ev.narrowest("width", 120))
    return bars.filter("squeeze").select("symbol", "ts", "width")
