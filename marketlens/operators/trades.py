"""Trade signals with a record: how often the same signal was right for the same stock before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.scalar import momentum_label, rsi_zone, trend_label
from marketlens.operators.windows import support_resistance


def trade_action() -> Column:
    """``buy`` when trend and momentum rise and the stock is not overbought, ``sell`` for the opposite, else ``hold``."""
    trend, momentum, zone = trend_label("close", "sma20", "sma50", "sma200"), momentum_label("macd", "macd_signal"), rsi_zone("rsi")
    return (F.when((trend == "bullish") & (momentum == "bullish") & (zone != "overbought"), "buy")
            .when((trend == "bearish") & (momentum == "bearish") & (zone != "oversold"), "sell").otherwise("hold"))


def with_outcomes(indicators: DataFrame, horizon: int = 20) -> DataFrame:
    """Each bar's ``action`` and levels, and ``hit``: whether the close ``horizon`` bars later went the signal's way.

    ``hit`` is NULL where that bar is still to come, so a new bar decides the
    outcome of one earlier bar and changes no other.
    """
    later = F.lead("close", horizon).over(Window.partitionBy("symbol").orderBy("ts"))
    went = F.when(F.col("action") == "sell", F.col("later") < F.col("close")).otherwise(F.col("later") > F.col("close"))
    bars = indicators.select("symbol", "ts", "close", trade_action().alias("action"), later.alias("later"))
    return bars.select("symbol", "ts", "close", "action", went.alias("hit")).withColumns(support_resistance(20))


def recommend(outcomes: DataFrame, newest: Column, fresh_days: int = 7) -> DataFrame:
    """The signal of each stock's last bar, if that is at most ``fresh_days`` older than ``newest``.

    ``confidence`` is the share of the stock's earlier bars with the same
    signal (``cases``) that it was right for; ``reward_risk`` compares the way
    to the level ahead with that to the level behind.
    """
    record = [F.struct(F.lit(a).alias("action"), F.count(F.when(F.col("action") == a, F.col("hit"))).alias("cases"),
                       F.count_if((F.col("action") == a) & F.col("hit")).alias("hits")) for a in ("buy", "sell", "hold")]
    last = outcomes.groupBy("symbol").agg(
        F.max_by(F.struct("ts", "action", F.col("close").alias("price"), "support", "resistance"), "ts").alias("last"), F.array(*record).alias("record"))
    rows = last.select("symbol", "last.*", F.expr("filter(record, r -> r.action = last.action)[0]").alias("r"))
    up, down = F.col("resistance") - F.col("price"), F.col("price") - F.col("support")
    return rows.where(F.col("ts") >= newest - F.make_dt_interval(F.lit(fresh_days))).select(
        "symbol", "ts", "action", "price", "support", "resistance", F.col("r.cases").alias("cases"),
        F.when(F.col("action") != "hold", F.try_divide("r.hits", "r.cases")).alias("confidence"),
        F.when(F.col("action") == "buy", F.try_divide(up, down)).when(F.col("action") == "sell", F.try_divide(down, up)).alias("reward_risk"))
