"""One operator per indicator and per-symbol reduction, for ``DataFrame.transform``.

Each takes clean bars ``(symbol, ts, open, high, low, close, volume)`` and adds
its columns with the same definitions ``compute_indicators`` uses, so a caller
can build just the figures it needs: ``bars.transform(sma).transform(rsi)``.
All of them share ``partitionBy(symbol).orderBy(ts)``; chaining them costs one
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators import windows as w
from marketlens.operators.ema import add_ema


def sma(bars: DataFrame, windows=(20, 50, 100, 200)) -> DataFrame:
    """sma<n>: exact mean of the last n closes, NULL before bar n."""
    return w.with_price_means(bars, "close", {f"sma{n}": n for n in windows})


def gain_loss(bars: DataFrame) -> DataFrame:
    """delta, gain, loss against the previous bar; all NULL on bar 1."""
    df = w.with_prev_close(bars)
    delta = F.col("close") - F.col("prev_close")
    return df.withColumns({
        "delta": delta,
        "gain": F.when(delta.isNotNull(), F.greatest(delta, F.lit(0.0))),
        "loss": F.when(delta.isNotNull(), F.greatest(-delta, F.lit(0.0))),
    }).drop("prev_close")


def rsi(bars: DataFrame, n: int = 14) -> DataFrame:
    """rsi with simple n-bar means of gains and losses; 50 where undefined."""
    return w.with_prev_close(bars).withColumn("rsi", w.rsi_from_deltas("prev_close", n)).drop("prev_close")


def ema(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """ema<fast>, ema<slow>, macd, macd_signal, macd_hist from each symbol's first bar."""
    return add_ema(bars, fast=fast, slow=slow, signal=signal)


def macd(bars: DataFrame) -> DataFrame:
    """macd, macd_signal and macd_hist (the EMA pass, without the two EMA columns)."""
    return ema(bars).drop("ema12", "ema26")


def rolling_std(bars: DataFrame, n: int = 20) -> DataFrame:
    """std<n>: sample standard deviation of the last n closes, NULL before bar n."""
    return bars.withColumn(f"std{n}", w.full(F.stddev_samp, "close", w.trailing(n), n))


def bollinger(bars: DataFrame, n: int = 20, k: float = 2.0) -> DataFrame:
    """bb_middle (the n-bar mean) and bb_upper, bb_lower k sample deviations away."""
    df = w.with_price_means(rolling_std(bars, n), "close", {"bb_middle": n})
    sd = F.col(f"std{n}")
    return df.withColumns({"bb_upper": F.col("bb_middle") + k * sd,
                           "bb_lower": F.col("bb_middle") - k * sd}).drop(f"std{n}")


def true_range(bars: DataFrame) -> DataFrame:
    """true_range: largest non-NULL of high - low, |high - prev close|, |low - prev close|."""
    return w.with_prev_close(bars).withColumn("true_range", w.true_range()).drop("prev_close")


def atr(bars: DataFrame, n: int = 14) -> DataFrame:
    """atr: mean of the last n true ranges, NULL unless all n are present."""
    df = true_range(bars)
    return df.withColumn("atr", w.full_mean("true_range", n)).drop("true_range")


def volume_ma(bars: DataFrame, windows=(20, 50)) -> DataFrame:
    """vol_ma<n>: mean of the last n volumes, NULL unless all n are present."""
    return bars.withColumns({f"vol_ma{n}": w.full_mean("volume", n) for n in windows})


def change_pct(bars: DataFrame) -> DataFrame:
    """change_pct from the previous bar; 0 on bar 1 or after a zero close."""
    return w.with_prev_close(bars).withColumn("change_pct", w.change_pct()).drop("prev_close")


def sma_trigger(bars: DataFrame) -> DataFrame:
    """trigger: close above its 20-bar mean, false while that mean is NULL."""
    df = w.with_price_means(bars, "close", {"_trigger_mean": 20})
    trigger = F.coalesce(F.col("close") > F.col("_trigger_mean"), F.lit(False))
    return df.withColumn("trigger", trigger).drop("_trigger_mean")


def latest_bar(df: DataFrame, key: str = "symbol", order: str = "ts") -> DataFrame:
    """The last row of each key, by ``order``."""
    cols = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.max_by(F.struct(*cols), order).alias("_r")).select(key, "_r.*")


def period_range(bars: DataFrame) -> DataFrame:
    """year_high, year_low: highest and lowest close of each symbol's bars."""
    return bars.groupBy("symbol").agg(F.max("close").alias("year_high"), F.min("close").alias("year_low"))
