"""Mutual funds against their benchmarks: two daily series that lack different days."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.periods import period_condition
from marketlens.operators.risk import TRADING_DAYS


def daily_values(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key``, ``ts`` and ``value`` once per day; a value that is NULL, NaN or not above 0 is missing."""
    usable = df.where((F.col(value) > 0) & ~F.isnan(value))
    return usable.groupBy(key, "ts").agg(F.max(value).alias(value))


def _change(value: str, series) -> Column:
    """Return against the previous row of the series."""
    return F.col(value) / F.lag(value).over(series) - 1


def track_funds(funds: DataFrame, navs: DataFrame, levels: DataFrame, period: str = "1y",
                least_returns: int = 60, fresh_days: int = 10) -> DataFrame:
    """Return, tracking error, volatility and suggested weight of every fund over ``period``.

    A fund is compared with its benchmark on their common dates only. Its
    volatility counts all its own values. Weights are proportional to
    1 / volatility among funds with ``least_returns`` returns and a value in the
    last ``fresh_days`` days, and add up to 1; all other funds get 0. Figures
    that need more dates than there are stay NULL. Each series has one row per
    trading date, and the weights are shared out over one row per fund.
    """
    inside = period_condition(navs, period)
    newest = navs.select(F.max("ts")).scalar()
    root = math.sqrt(TRADING_DAYS)
    series = Window.partitionBy("fund_id").orderBy("ts")

    values = daily_values(navs.where(inside), "fund_id", "nav")
    own = values.withColumn("r", _change("nav", series)).groupBy("fund_id").agg(
        (F.stddev_samp("r") * root).alias("volatility"), F.count("r").alias("returns"), F.max("ts").alias("last_ts"))

    pairs = values.join(funds.select("fund_id", "index_id"), "fund_id").join(
        daily_values(levels.where(inside), "index_id", "level"), ["index_id", "ts"])
    pairs = pairs.withColumn("active", _change("nav", series) - _change("level", series))

    def whole(value: str) -> Column:
        return F.when(F.count("ts") >= 2, F.max_by(value, "ts") / F.min_by(value, "ts") - 1)

    against = pairs.groupBy("fund_id").agg(
        whole("nav").alias("fund_return"), whole("level").alias("index_return"), (F.stddev_samp("active") * root).alias("tracking_error"))
    eligible = (F.col("returns") >= least_returns) & (F.col("volatility") > 0) & (F.col("last_ts") > newest - F.make_dt_interval(F.lit(fresh_days)))
    calm = own.select("*", F.when(eligible, 1 / F.col("volatility")).alias("calm"))
    share = F.col("calm") / calm.select(F.sum("calm")).scalar()
    return funds.join(against, "fund_id", "left").join(calm, "fund_id", "left").select(
        "fund_id", "fund_name", "asset_class", "index_id", "fund_return", "index_return",
        (F.col("fund_return") - F.col("index_return")).alias("excess_return"), "tracking_error", "volatility", F.coalesce(share, F.lit(0.0)).alias("weight"))
