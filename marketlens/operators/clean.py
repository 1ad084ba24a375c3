"""Turn raw daily-bar loads into clean bars.

A bar load may repeat rows exactly or correct an earlier row with a later
``load_seq``. The latest load of each ``(symbol, ts)`` wins. NaN prices count as
missing, and a bar without a close is dropped before any window runs, so the
"previous bar" of every indicator is the previous surviving bar.

The de-duplication is a ``groupBy(symbol, ts)`` with one ``max_by`` per column:
all buffers are fixed width, so Spark runs a hash aggregate with a map-side
partial step, and copies collapse before the shuffle even when one key holds
a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.schemas import OHLCV, PRICES


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def require_columns(df: DataFrame, required=OHLCV) -> DataFrame:
    """Raise ``ValueError`` naming the columns found unless all ``required`` are present.

    Names compare without case, as Spark resolves them.
    """
    found = [c.lower() for c in df.columns]
    missing = [c for c in required if c.lower() not in found]
    if missing:
        raise ValueError(
            f"expected columns {list(required)}, missing {missing}; found {df.columns}"
        )
    return df


def latest_loads(raw: DataFrame, columns=OHLCV, order: str = "load_seq") -> DataFrame:
    """One row per (symbol, ts): the values of the row with the largest ``order``.

    Rows that tie on ``order`` are copies of each other, so any of them will do.
    """
    aggs = [F.max_by(c, order).alias(c) for c in columns]
    return raw.groupBy("symbol", "ts").agg(*aggs)


def with_nan_as_null(df: DataFrame, columns=PRICES) -> DataFrame:
    """NaN prices read as NULL in every price column present."""
    return df.withColumns({c: nan_to_null(c) for c in columns if c in df.columns})


def clean_bars(raw: DataFrame) -> DataFrame:
    """Clean daily bars: latest load per key, NaN as NULL, rows without close dropped."""
    latest = with_nan_as_null(latest_loads(raw))
    return latest.filter(F.col("close").isNotNull()).select("symbol", "ts", *OHLCV)


def select_symbols(bars: DataFrame, symbols) -> DataFrame:
    """Keep the requested symbols: a list becomes ``isin``, a DataFrame a semi join."""
    if isinstance(symbols, DataFrame):
        return bars.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    return bars.filter(F.col("symbol").isin(list(symbols)))
