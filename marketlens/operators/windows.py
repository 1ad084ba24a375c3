"""Trailing-window indicators over each symbol's bars in time order.

Every frame trails the current bar and counts rows, not time. A rolling mean
needs all n values: ``full_mean`` guards the frame with a count, so one missing
volume blanks the next n volume means, and nothing is reported before bar n.
All windows here share ``partitionBy(symbol).orderBy(ts)``: one shuffle and one
sort feed every indicator, and the work stays in whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def trailing(n: int, order: str = "ts", key: str = "symbol"):
    """The frame of the current row and the n - 1 rows before it."""
    return Window.partitionBy(key).orderBy(order).rowsBetween(1 - n, 0)


def preceding(n: int, order: str = "ts", key: str = "symbol"):
    """The frame of the n rows before the current one, current row excluded."""
    return Window.partitionBy(key).orderBy(order).rowsBetween(-n, -1)


def full(agg, c, frame, n: int) -> Column:
    """``agg`` over ``frame`` when all n values are present, else NULL."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(x).over(frame) == n, agg(x).over(frame))


def full_mean(c, n: int, order: str = "ts", key: str = "symbol") -> Column:
    """Mean of the last n values, NULL unless all n are present."""
    return full(F.avg, c, trailing(n, order, key), n)


# Prices are decimal quantities. Moving averages of prices are taken from exact
# decimal prefix sums: the sum of the last n prices is the difference of two
# running sums, exact at any window length and O(1) per row; the quotient is
# taken in decimal and rounded once to the nearest double. A flat series thus averages to exactly its price, and comparisons
# such as close > sma20 are never decided by summation order.
PRICE_DECIMAL = "decimal(28,8)"
WIDE_DECIMAL = "decimal(38,18)"


def with_price_means(df: DataFrame, value: str, windows: dict, order: str = "ts",
                     key: str = "symbol") -> DataFrame:
    """Add one exact n-bar mean of ``value`` per ``{name: n}``; NULL unless all n are present."""
    w = Window.partitionBy(key).orderBy(order)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    x = F.col(value).try_cast(PRICE_DECIMAL)  # infinite or absurd prices count as missing
    tmp = {"_ps": F.sum(x).over(run), "_pc": F.count(x).over(run)}
    out = df.withColumns(tmp)
    means = {}
    for name, n in windows.items():
        total = F.col("_ps") - F.coalesce(F.lag("_ps", n).over(w), F.lit(0))
        count = F.col("_pc") - F.coalesce(F.lag("_pc", n).over(w), F.lit(0))
        means[name] = F.when(count == n, (total.try_cast(WIDE_DECIMAL) / F.lit(n)).cast("double"))
    return out.withColumns(means).drop("_ps", "_pc")


def with_prev_close(bars: DataFrame, order: str = "ts", key: str = "symbol") -> DataFrame:
    """Add ``prev_close``: the close of the previous bar of the same symbol."""
    w = Window.partitionBy(key).orderBy(order)
    return bars.withColumn("prev_close", F.lag("close").over(w))


def change_pct(close="close", prev="prev_close") -> Column:
    """(close - prev) / prev * 100; 0 on the first bar and where prev is 0."""
    c, p = F.col(close), F.col(prev)
    return F.when(p.isNotNull() & (p != 0), (c - p) / p * 100).otherwise(F.lit(0.0))


def true_range(high="high", low="low", prev="prev_close") -> Column:
    """Largest non-NULL of high - low, |high - prev|, |low - prev|."""
    h, l, p = F.col(high), F.col(low), F.col(prev)
    return F.greatest(h - l, F.abs(h - p), F.abs(l - p))


def rsi_from_deltas(prev="prev_close", n: int = 14, order: str = "ts", key: str = "symbol") -> Column:
    """RSI with simple n-bar means of gains and losses; 50 where undefined.

    Undefined means the means are not both available (bars 1 to n) or the mean
    loss is 0, so a steady rise reads 50 and a steady fall 0.
    """
    delta = F.col("close") - F.col(prev)
    gain = F.when(delta.isNotNull(), F.greatest(delta, F.lit(0.0)))
    loss = F.when(delta.isNotNull(), F.greatest(-delta, F.lit(0.0)))
    g = full_mean(gain, n, order, key)
    lo = full_mean(loss, n, order, key)
    rsi = F.when(g.isNotNull() & lo.isNotNull() & (lo != 0), 100 - 100 / (1 + g / lo))
    return F.coalesce(rsi, F.lit(50.0))


def add_core_indicators(bars: DataFrame, order: str = "ts", key: str = "symbol",
                        smas=(20, 50, 100, 200), volume: bool = True) -> DataFrame:
    """Add SMAs, RSI, Bollinger bands, true range, ATR, volume means and the trigger.

    Expects one row per (key, order) with a non-NULL close.
    """
    df = with_prev_close(bars, order, key)
    df = with_price_means(df, "close", {f"sma{n}": n for n in smas}, order, key)
    cols = {}
    cols["rsi"] = rsi_from_deltas("prev_close", 14, order, key)
    sd = full(F.stddev_samp, "close", trailing(20, order, key), 20)
    cols["bb_sd"] = sd
    cols["true_range"] = true_range()
    if volume:
        cols["vol_ma20"] = full_mean("volume", 20, order, key)
        cols["vol_ma50"] = full_mean("volume", 50, order, key)
    df = df.withColumns(cols)
    df = df.withColumn("atr", full_mean("true_range", 14, order, key))
    mid = F.col("sma20")
    return df.withColumns({
        "bb_middle": mid,
        "bb_upper": mid + 2 * F.col("bb_sd"),
        "bb_lower": mid - 2 * F.col("bb_sd"),
        "trigger": F.coalesce(F.col("close") > mid, F.lit(False)),
    })


def support_resistance(n: int = 20, order: str = "ts", key: str = "symbol") -> dict:
    """Lowest and highest close of the last n bars, current included; fewer are enough."""
    frame = trailing(n, order, key)
    return {"support": F.min("close").over(frame), "resistance": F.max("close").over(frame)}
