"""Symbol universe, sector membership and coverage jobs over the list files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.clean import latest_loads, with_nan_as_null
from marketlens.operators.fundamentals import parse_info
from marketlens.sources import lists, tables


def load_symbol_universe(spark: SparkSession, base: str) -> DataFrame:
    """One row per listed (symbol, shard)."""
    return lists.symbol_lists(tables.list_lines(spark, base))


def load_sector_members(spark: SparkSession, base: str) -> DataFrame:
    """The many-to-many bridge of (symbol, sector_list)."""
    return lists.sector_lists(tables.list_lines(spark, base))


def symbol_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct listed symbols per shard (digits pooled as 0-9)."""
    uni = load_symbol_universe(spark, base)
    return uni.groupBy("shard").agg(F.count_distinct("symbol").alias("symbols"))


def sector_membership_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Symbols shared by each pair of sector lists."""
    return lists.list_overlap(load_sector_members(spark, base))


def usable_bar_symbols(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol of daily_bars: usable bar count (latest load has a close)."""
    latest = with_nan_as_null(latest_loads(tables.daily_bars(spark, base), columns=("close",)))
    return latest.groupBy("symbol").agg(
        F.count("close").alias("bar_count"),
    )


def missing_symbols(spark: SparkSession, base: str) -> DataFrame:
    """Listed symbols without a usable daily bar: 'no_bars' or 'no_valid_close'."""
    listed = lists.listed_symbols(tables.list_lines(spark, base))
    have = usable_bar_symbols(spark, base)
    out = listed.join(have, "symbol", "left").filter(F.coalesce(F.col("bar_count"), F.lit(0)) == 0)
    reason = F.when(F.col("bar_count").isNull(), "no_bars").otherwise("no_valid_close")
    return out.select("symbol", reason.alias("reason"))


def universe_coverage_report(spark: SparkSession, base: str) -> DataFrame:
    """Per listed or traded symbol: listed flag, usable bars, fundamentals, sector lists."""
    lines = tables.list_lines(spark, base)
    listed = lists.listed_symbols(lines).withColumn("listed", F.lit(True))
    bars = usable_bar_symbols(spark, base)
    info = parse_info(tables.company_info(spark, base)).groupBy("symbol").agg(
        F.max(F.col("info_ok").cast("int")).alias("_ok"))
    sectors = lists.sector_lists(lines).groupBy("symbol").agg(
        F.count_distinct("sector_list").alias("sector_count"))
    rows = listed.join(bars, "symbol", "full_outer")
    rows = rows.join(info, "symbol", "left").join(sectors, "symbol", "left")
    return rows.select(
        "symbol",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("bar_count", F.lit(0)).cast("long").alias("bar_count"),
        F.coalesce(F.col("_ok") == 1, F.lit(False)).alias("has_info"),
        F.coalesce("sector_count", F.lit(0)).cast("long").alias("sector_count"),
    )
