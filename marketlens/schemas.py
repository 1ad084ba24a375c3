"""Declared schemas of the raw inputs and of the main intermediate tables.

Reading with a declared schema keeps jobs from inferring types on every run
and makes a drifting upstream fail loudly instead of silently.
"""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


DAILY_BARS = _schema(
    ("symbol", StringType()),
    ("ts", TimestampType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("exchange", StringType()),
    ("load_seq", LongType()),
    ("loaded_at", TimestampType()),
)

TRADE_TICKS = _schema(
    ("symbol", StringType()),
    ("ts", TimestampType()),
    ("seq", LongType()),
    ("price", DoubleType()),
    ("size", LongType()),
    ("recv_ts", TimestampType()),
)

BAR_TEXT_ROWS = _schema(
    ("symbol", StringType()),
    ("date", StringType()),
    ("open", StringType()),
    ("high", StringType()),
    ("low", StringType()),
    ("close", StringType()),
    ("volume", StringType()),
    ("source_file", StringType()),
)

COMPANY_INFO = _schema(
    ("symbol", StringType()),
    ("fetched_at", TimestampType()),
    ("info_json", StringType()),
)

LIST_LINES = _schema(
    ("path", StringType()),
    ("line_no", LongType()),
    ("text", StringType()),
)

ANALYSIS_REQUESTS = _schema(
    ("request_id", LongType()),
    ("requested_at", TimestampType()),
    ("symbol", StringType()),
    ("period", StringType()),
    ("interval", StringType()),
    ("output_dir", StringType()),
)

NEWS_SENTIMENT = _schema(
    ("item_id", LongType()),
    ("symbol", StringType()),
    ("published_at", TimestampType()),
    ("source", StringType()),
    ("score", DoubleType()),
)

FUNDS = _schema(("fund_id", LongType()), ("fund_name", StringType()), ("asset_class", StringType()), ("index_id", LongType()))
FUND_NAV = _schema(("fund_id", LongType()), ("ts", TimestampType()), ("nav", DoubleType()))
INDEX_LEVELS = _schema(("index_id", LongType()), ("ts", TimestampType()), ("level", DoubleType()))

TABLES = {
    "daily_bars": DAILY_BARS,
    "trade_ticks": TRADE_TICKS,
    "bar_text_rows": BAR_TEXT_ROWS,
    "company_info": COMPANY_INFO,
    "list_lines": LIST_LINES,
    "analysis_requests": ANALYSIS_REQUESTS,
    "news_sentiment": NEWS_SENTIMENT,
    "funds": FUNDS,
    "fund_nav": FUND_NAV,
    "index_levels": INDEX_LEVELS,
}

# Clean bars: one row per (symbol, ts), the shape every indicator reads.
BARS = _schema(
    ("symbol", StringType()),
    ("ts", TimestampType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
)

OHLCV = ("open", "high", "low", "close", "volume")
PRICES = ("open", "high", "low", "close")


def extended(schema: StructType, *fields) -> StructType:
    """A new schema: ``schema`` plus ``(name, type)`` fields; the original is left unchanged."""
    return StructType(list(schema.fields) + [StructField(n, t, True) for n, t in fields])
