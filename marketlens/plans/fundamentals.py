"""Fundamentals jobs: typed fields, display maps, sector statistics and screens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators import fundamentals as fu
from marketlens.sources import lists, tables


def latest_info(spark: SparkSession, base: str) -> DataFrame:
    """Each symbol's latest provider record."""
    return fu.latest_snapshot(tables.company_info(spark, base))


def load_company_fundamentals(spark: SparkSession, base: str) -> DataFrame:
    """17 typed fundamentals and an error field from each symbol's latest snapshot."""
    return fu.extract_fundamentals(latest_info(spark, base))


def format_fundamentals(spark: SparkSession, base: str) -> DataFrame:
    """Each symbol's display map of the 17 fundamentals, or an error."""
    return fu.display_map(latest_info(spark, base))


def exact_median(values: str):
    """Middle value, or the mean of the two middle values for an even count."""
    return F.median(values)


def sector_fundamentals_medians(spark: SparkSession, base: str) -> DataFrame:
    """Median P/E, ROE and debt-to-equity of each sector list's members.

    Members join their fundamentals on symbol; the fundamentals side has one
    row per symbol, so Spark broadcasts it when its runtime size allows (AQE)
    and shuffles both sides otherwise.
    """
    members = lists.sector_lists(tables.list_lines(spark, base))
    f = load_company_fundamentals(spark, base).select("symbol", "pe_ratio", "roe", "debt_to_equity")
    rows = members.join(f, "symbol", "left")
    return rows.groupBy("sector_list").agg(
        F.median("pe_ratio").alias("median_pe"), F.count("pe_ratio").alias("pe_n"),
        F.median("roe").alias("median_roe"), F.count("roe").alias("roe_n"),
        F.median("debt_to_equity").alias("median_de"), F.count("debt_to_equity").alias("de_n"),
    )


def valuation_rank_in_sector(spark: SparkSession, base: str) -> DataFrame:
    """Members of each sector list ranked by positive P/E, cheapest first, with a percentile."""
    members = lists.sector_lists(tables.list_lines(spark, base))
    f = load_company_fundamentals(spark, base).select("symbol", "pe_ratio")
    rows = members.join(f, "symbol").filter(F.col("pe_ratio").isNotNull() & (F.col("pe_ratio") > 0))
    w = Window.partitionBy("sector_list").orderBy("pe_ratio")
    rows = rows.withColumns({
        "pe_rank": F.rank().over(w).cast("long"),
        "n": F.count(F.lit(1)).over(Window.partitionBy("sector_list")),
    })
    pct = F.when(F.col("n") == 1, F.lit(0.0)).otherwise((F.col("pe_rank") - 1) / (F.col("n") - 1))
    return rows.select("sector_list", "symbol", "pe_ratio", "pe_rank", "n", pct.alias("pe_pct"))
