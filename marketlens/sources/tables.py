"""Load the raw input tables with their declared schemas.

A table is one Parquet dataset named ``<name>.parquet`` under a base folder.
Only the columns a job selects are read: the scans prune columns and take
pushed filters, so a declared schema costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.schemas import TABLES


def table_path(base: str, name: str) -> str:
    """Path of input table ``name`` under folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read input table ``name`` from folder ``base``; known tables use their declared schema."""
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def daily_bars(spark: SparkSession, base: str) -> DataFrame:
    """Daily bar loads, every load of every (symbol, ts)."""
    return read_table(spark, base, "daily_bars")


def trade_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Trade ticks in arrival order, duplicate deliveries included."""
    return read_table(spark, base, "trade_ticks")


def company_info(spark: SparkSession, base: str) -> DataFrame:
    """Provider info snapshots."""
    return read_table(spark, base, "company_info")


def list_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the ticker list files."""
    return read_table(spark, base, "list_lines")


def bar_text_rows(spark: SparkSession, base: str) -> DataFrame:
    """All-text bar uploads."""
    return read_table(spark, base, "bar_text_rows")


def analysis_requests(spark: SparkSession, base: str) -> DataFrame:
    """Logged analysis requests as typed."""
    return read_table(spark, base, "analysis_requests")


def read_bars(spark: SparkSession, path: str, fmt: str = "parquet", seq_col: str | None = None) -> DataFrame:
    """Load OHLCV bars as delivered (no price adjustment) from Parquet, CSV or JSON.

    Columns are found by name, in any order and case; others are left out.
    Fails, naming the columns found, unless symbol, ts and the five OHLCV
    columns are present. With ``seq_col`` the row with the largest sequence
    value wins for each (symbol, ts).
    """
    from marketlens.operators.clean import latest_loads, require_columns
    from marketlens.schemas import BARS, OHLCV

    raw = spark.read.format(fmt).options(**({"header": "true"} if fmt == "csv" else {})).load(path)
    require_columns(raw, ("symbol", "ts") + OHLCV)
    found = {c.lower(): c for c in raw.columns}
    columns = [F.col(f"`{found[f.name]}`").try_cast(f.dataType).alias(f.name) for f in BARS.fields if f.name in found]
    if seq_col is None:
        return raw.select(*columns).select("symbol", "ts", *OHLCV)
    rows = raw.select(*columns, F.col(f"`{found[seq_col.lower()]}`").try_cast("long").alias(seq_col))
    return latest_loads(rows, columns=OHLCV, order=seq_col).select("symbol", "ts", *OHLCV)


def read_company_info(spark: SparkSession, path: str) -> DataFrame:
    """Provider info snapshots ``(symbol, fetched_at, info_json)`` from a Parquet dataset."""
    from marketlens.schemas import COMPANY_INFO

    return spark.read.schema(COMPANY_INFO).parquet(path)
