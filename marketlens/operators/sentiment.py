"""News and social sentiment joined to bars by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.scalar import momentum_label, rsi_zone, trend_label

SOURCES = ("news", "social")


def daily_scores(items: DataFrame) -> DataFrame:
    """Sum and count of the scores of each source per symbol and day of publication (UTC).

    An item counts once, whatever the case of its source; scores that are
    missing or outside -1 to 1 and other sources do not count.
    """
    source = F.lower(F.trim("source"))
    usable = items.dropDuplicates(["item_id"]).where(F.col("score").between(-1, 1) & ~F.isnan("score") & source.isin(*SOURCES))
    sums = [agg(F.when(source == s, F.col("score"))).alias(f"{s}_{name}") for s in SOURCES for name, agg in (("sum", F.sum), ("n", F.count))]
    return usable.groupBy("symbol", F.to_date("published_at").alias("day")).agg(*sums)


def blend(indicators: DataFrame, items: DataFrame, days: int = 7) -> DataFrame:
    """Technical marks of every bar blended with the mean sentiment of its day and the ``days`` - 1 before.

    ``technical`` is the mean of three marks from -1 to 1: trend, momentum and
    the RSI zone (oversold counts as a chance to buy). ``blend`` is the mean of
    it and of the mean scores of news and of social posts, where there are any.
    Items are summed by day first, so a day of many posts is one row in the
    join, and each of those days is offered to the bars it can reach.
    """
    marks = (F.when(label == good, 1).when(label == bad, -1).otherwise(0) for label, good, bad in (
        (trend_label("close", "sma20", "sma50", "sma200"), "bullish", "bearish"),
        (momentum_label("macd", "macd_signal"), "bullish", "bearish"),
        (rsi_zone("rsi"), "oversold", "overbought")))
    bars = indicators.select("symbol", "ts", F.to_date("ts").alias("day"), (sum(marks) / F.lit(3.0)).alias("technical"))
    reach = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day")
    scores = daily_scores(items).select("symbol", reach, *(f"{s}_{name}" for s in SOURCES for name in ("sum", "n")))
    recent = scores.groupBy("symbol", "day").agg(*(F.sum(f"{s}_{name}").alias(f"{s}_{name}") for s in SOURCES for name in ("sum", "n")))
    joined = bars.join(recent, ["symbol", "day"], "left").withColumns(
        {f"{s}_score": F.when(F.col(f"{s}_n") > 0, F.col(f"{s}_sum") / F.col(f"{s}_n")) for s in SOURCES})
    parts = F.array_compact(F.array("technical", *(f"{s}_score" for s in SOURCES)))
    mean = F.aggregate(parts, F.lit(0.0), lambda a, x: a + x) / F.size(parts)
    items_in = sum(F.coalesce(f"{s}_n", F.lit(0)) for s in SOURCES)
    return joined.select("symbol", "ts", "technical", "news_score", "social_score", items_in.cast("long").alias("items"), mean.alias("blend"))
