"""Shared first steps of the jobs: clean bars, the as-of time and period cuts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from marketlens.functions.periods import newest_ts, period_condition
from marketlens.operators.clean import clean_bars
from marketlens.sources import tables


def clean_daily(spark: SparkSession, base: str) -> DataFrame:
    """Clean daily bars of the whole history."""
    return clean_bars(tables.daily_bars(spark, base))


def as_of(spark: SparkSession, base: str) -> Column:
    """Newest ts of any daily_bars row, as a scalar subquery."""
    return newest_ts(tables.daily_bars(spark, base))


def period_daily(spark: SparkSession, base: str, period: str = "1y") -> DataFrame:
    """Clean daily bars of ``period`` ending at the newest ts in daily_bars.

    The period cut is a filter on the grouping key of the de-duplication, so it
    runs below it, at the scan.
    """
    bounds_source = tables.daily_bars(spark, base)
    raw = tables.daily_bars(spark, base)
    return clean_bars(raw.filter(period_condition(bounds_source, period)))
