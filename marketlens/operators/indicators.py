"""The indicator table and the per-symbol signal summary.

``compute_indicators`` adds the 15 indicator columns to every clean bar.
``summarize`` reduces each symbol's bars to the 13-field summary of its last
bar. Both expect clean bars (one row per symbol and ts, close present); cut a
look-back period first, because the EMAs start at the first bar they see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.scalar import (
    momentum_label,
    round_display,
    round_scaled,
    rsi_zone,
    trend_label,
)
from marketlens.operators.ema import add_ema, ema_fold
from marketlens.operators.windows import (
    add_core_indicators,
    change_pct,
    support_resistance,
)

INDICATOR_COLUMNS = (
    "sma20", "sma50", "sma100", "sma200", "rsi", "macd", "macd_signal", "macd_hist",
    "bb_middle", "bb_upper", "bb_lower", "atr", "vol_ma20", "vol_ma50", "trigger",
)

SUMMARY_FIELDS = (
    "trend", "momentum", "rsi", "rsi_signal", "change_pct", "support", "resistance",
    "price", "sma20", "sma50", "sma200", "macd", "macd_signal",
)


def compute_indicators(bars: DataFrame, key: str = "symbol", order: str = "ts") -> DataFrame:
    """Bars plus the 15 indicator columns, one row per bar.

    Plan: one shuffle by symbol and one sort feed the native windows; the pandas
    EMA pass reuses that partitioning (an EMA pass placed first would force a
    second shuffle for the windows). Only the window results cross into
    Python; the bands and the trigger are projected after it.
    """
    base = bars.select(key, order, "open", "high", "low", "close", "volume")
    windows = add_core_indicators(base, order=order, key=key).select(
        key, order, "open", "high", "low", "close", "volume",
        "sma20", "sma50", "sma100", "sma200", "rsi", "bb_sd", "atr", "vol_ma20", "vol_ma50")
    ind = add_ema(windows, key=key, order=order)
    mid, sd = F.col("sma20"), F.col("bb_sd")
    ind = ind.withColumns({
        "bb_middle": mid,
        "bb_upper": mid + 2 * sd,
        "bb_lower": mid - 2 * sd,
        "trigger": F.coalesce(F.col("close") > mid, F.lit(False)),
    })
    return ind.select(key, order, "open", "high", "low", "close", "volume", *INDICATOR_COLUMNS)


def signal_rows(bars: DataFrame, key: str = "symbol", order: str = "ts") -> DataFrame:
    """Per bar: the window figures a summary needs (SMAs, RSI, change, support, resistance)."""
    base = bars.select(key, order, "close", "high", "low", "volume")
    ind = add_core_indicators(base, order=order, key=key, smas=(20, 50, 200), volume=False)
    return ind.withColumns({"change_pct": change_pct(), **support_resistance(20, order, key)})


def summarize(bars: DataFrame, key: str = "symbol", order: str = "ts", rounded: bool = True,
              with_range: bool = False) -> DataFrame:
    """One row per symbol about its last bar: labels, RSI, change, levels, averages, MACD.

    With ``with_range`` it also returns the period's highest and lowest close
    (``period_high``, ``period_low``) from the same aggregate.
    Labels use unrounded values. With ``rounded`` the figures are then rounded
    half to even on their exact binary value (MACD and its signal to 3 decimals,
    change_pct as ``rint(x * 100) / 100``, the rest to 2).
    The windows and the grouped fold share one shuffle by symbol; the fold holds
    one symbol's closes of the period, never the whole table.
    """
    rows = signal_rows(bars, key, order)
    last_fields = ["close", "rsi", "sma20", "sma50", "sma200", "change_pct", "support", "resistance"]
    agg = rows.groupBy(key).agg(
        F.max_by(F.struct(order, *last_fields), order).alias("last"),
        F.array_sort(F.collect_list(F.struct(order, "close"))).alias("points"),
        F.max("close").alias("period_high"),
        F.min("close").alias("period_low"),
    )
    fold = ema_fold("points")
    s = agg.select(
        key,
        F.col(f"last.{order}").alias(order),
        F.col("last.close").alias("price"),
        *[F.col(f"last.{c}").alias(c) for c in last_fields[1:]],
        (fold["f"] - fold["s"]).alias("macd"),
        fold["g"].alias("macd_signal"),
        "period_high", "period_low",
    )
    s = s.withColumns({
        "trend": trend_label("price", "sma20", "sma50", "sma200"),
        "momentum": momentum_label("macd", "macd_signal"),
        "rsi_signal": rsi_zone("rsi"),
    })
    if rounded:
        s = s.withColumns({
            **{c: round_display(c, 2) for c in ("rsi", "support", "resistance", "price", "sma20", "sma50", "sma200")},
            "macd": round_display("macd", 3),
            "macd_signal": round_display("macd_signal", 3),
            "change_pct": round_scaled("change_pct"),
            "period_high": round_display("period_high", 2),
            "period_low": round_display("period_low", 2),
        })
    extra = ["period_high", "period_low"] if with_range else []
    return s.select(key, order, *SUMMARY_FIELDS, *extra)
