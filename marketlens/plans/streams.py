"""Stream jobs replayed over the stored feeds: each runs its streaming query until the
input is exhausted (``availableNow``), checkpointing under the shared work folder,
and returns the table the stream maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import new_work_dir
from marketlens.sources.tables import table_path
from marketlens.streaming import bar_store, signals, ticks

TICKS, BARS = "trade_ticks", "daily_bars"


def stream_tick_bars(spark: SparkSession, base: str) -> DataFrame:
    """One-minute bars emitted as they close (10 minutes' lateness), closed at end of input."""
    return ticks.run_tick_bars(spark, table_path(base, TICKS), new_work_dir(spark, "stream_tick_bars"))


def stream_latest_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Each symbol's latest trade, trade count and volume, upserted per micro-batch."""
    stream = ticks.quotes_stream(ticks.read_tick_stream(spark, table_path(base, TICKS)))
    return ticks.run_upserting(spark, stream, new_work_dir(spark, "stream_latest_quotes"), ["symbol"])


def stream_intraday_vwap(spark: SparkSession, base: str) -> DataFrame:
    """Running VWAP, volume and trade count per symbol and session."""
    stream = ticks.vwap_stream(ticks.read_tick_stream(spark, table_path(base, TICKS)))
    return ticks.run_upserting(spark, stream, new_work_dir(spark, "stream_intraday_vwap"), ["symbol", "session"])


def stream_clean_ticks(spark: SparkSession, base: str) -> DataFrame:
    """The clean tick table: each valid seq once, with its arrival delay."""
    return ticks.run_clean_ticks(spark, table_path(base, TICKS), new_work_dir(spark, "stream_clean_ticks"))


def stream_signals(spark: SparkSession, base: str) -> DataFrame:
    """Each symbol's indicators and summary after the last applied bar."""
    out = new_work_dir(spark, "stream_signals")
    signals.run_to_table(signals.signal_stream(signals.read_bar_stream(spark, table_path(base, BARS))), out)
    return signals.latest_signals(spark.read.parquet(f"{out}/rows"))


def stream_trigger_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Every alert raised when an applied bar's close crosses its 20-bar mean."""
    out = new_work_dir(spark, "stream_trigger_alerts")
    signals.run_to_table(signals.alert_stream(signals.read_bar_stream(spark, table_path(base, BARS))), out)
    return spark.read.parquet(f"{out}/rows")


def upsert_daily_bars(spark: SparkSession, base: str) -> DataFrame:
    """The bar store after merging every daily-bar load (later load_seq wins)."""
    return bar_store.run_bar_store(spark, table_path(base, BARS), new_work_dir(spark, "upsert_daily_bars"))
