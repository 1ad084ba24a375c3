"""Typed bars from all-text uploads (spreadsheet exports, CSV files).

Numbers are trimmed and read only when they are plain decimals: thousands
commas, letters, ``NaN``, ``n/a`` and spreadsheet errors read as NULL. A volume
must be whole; ``12345.0`` reads as 12345. Dates are ``YYYY-MM-DD``, optionally
followed by a time and an offset, and stand for 00:00 UTC of the date as
written. Lines whose date cannot be read are returned separately with the raw
line, for quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.sources.lists import strip_ws

DECIMAL = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
WHOLE = r"^-?[0-9]+(\.0*)?$"
DATE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?\s*(Z|[+-][0-9]{2}:?[0-9]{2})?)?$"
RAW_COLUMNS = ("symbol", "date", "open", "high", "low", "close", "volume", "source_file")


def parse_decimal(c) -> Column:
    """A trimmed plain decimal as double; NULL for anything else (commas, letters, NaN, empty)."""
    x = strip_ws(c)
    return F.when(x.rlike(DECIMAL), x.try_cast("double"))


def parse_whole(c) -> Column:
    """A trimmed whole number as long; a fraction of zeros is allowed, any other fraction gives NULL."""
    x = strip_ws(c)
    return F.when(x.rlike(WHOLE), F.regexp_extract(x, r"^(-?[0-9]+)", 1).try_cast("long"))


def parse_date(c) -> Column:
    """00:00 UTC of the written calendar date; NULL when the text is not a date."""
    x = strip_ws(c)
    day = F.regexp_extract(x, DATE, 1)
    return F.when(x.rlike(DATE), F.try_to_timestamp(day, F.lit("yyyy-MM-dd")))


def type_text_bars(rows: DataFrame):
    """Return ``(bars, rejected)`` from all-text rows.

    ``bars``: one row per (symbol, ts); identical lines count once, and when
    distinct lines share a key the greatest line (compared field by field)
    is kept, so reruns agree. ``rejected``: lines whose date cannot be read.
    """
    lines = rows.select(*RAW_COLUMNS).distinct()
    typed = lines.withColumns({
        "ts": parse_date("date"),
        "open_d": parse_decimal("open"),
        "high_d": parse_decimal("high"),
        "low_d": parse_decimal("low"),
        "close_d": parse_decimal("close"),
        "volume_l": parse_whole("volume"),
    })
    rejected = typed.filter(F.col("ts").isNull()).select(
        *RAW_COLUMNS, F.lit("unreadable date").alias("reason"))
    good = typed.filter(F.col("ts").isNotNull())
    pick = F.struct(*[F.coalesce(F.col(c), F.lit("")) for c in RAW_COLUMNS[1:]])
    best = good.groupBy("symbol", "ts").agg(F.max_by(
        F.struct(F.col("open_d").alias("open"), F.col("high_d").alias("high"), F.col("low_d").alias("low"),
                 F.col("close_d").alias("close"), F.col("volume_l").alias("volume"), "source_file"),
        pick).alias("b"))
    bars = best.select("symbol", "ts", "b.open", "b.high", "b.low", "b.close", "b.volume", "b.source_file")
    return bars, rejected
