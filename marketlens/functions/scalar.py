"""Scalar column functions shared by summaries, insights and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed_text(c, digits: int) -> Column:
    """The value printed with ``digits`` decimals and no grouping commas.

    ``format_number`` rounds half to even on the exact binary value, as Python's
    ``round`` does, so 2.675 prints as 2.67. NaN and infinities print as Spark
    casts them rather than through ``format_number``.
    """
    x = _col(c)
    special = F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return F.when(special, x.cast("string")).otherwise(
        F.regexp_replace(F.format_number(x, digits), ",", "")
    )


def round_display(c, digits: int = 2) -> Column:
    """Round half to even on the exact binary value (2.675 gives 2.67)."""
    x = _col(c)
    special = F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    rounded = F.regexp_replace(F.format_number(x, digits), ",", "").cast("double")
    return F.when(special, x).otherwise(rounded)


def round_scaled(c) -> Column:
    """``rint(x * 100) / 100``: the rounding used for percent changes."""
    return F.rint(_col(c) * 100) / 100


def typical_price(high="high", low="low", close="close") -> Column:
    """Mean of high, low and close; NULL when any is NULL."""
    return (_col(high) + _col(low) + _col(close)) / 3


def rsi_zone(rsi="rsi") -> Column:
    """overbought at 70 or more, oversold at 30 or less, else neutral."""
    r = _col(rsi)
    return (F.when(r >= 70, "overbought").when(r <= 30, "oversold").otherwise("neutral"))


def trend_label(price="price", sma20="sma20", sma50="sma50", sma200="sma200") -> Column:
    """bullish strictly above all three averages, bearish strictly below, else mixed.

    A comparison with NULL is false, so a series under 200 bars is mixed.
    """
    p, a, b, c = _col(price), _col(sma20), _col(sma50), _col(sma200)
    above = F.coalesce((p > a) & (p > b) & (p > c), F.lit(False))
    below = F.coalesce((p < a) & (p < b) & (p < c), F.lit(False))
    return F.when(above, "bullish").when(below, "bearish").otherwise("mixed")


def momentum_label(macd="macd", signal="macd_signal") -> Column:
    """bullish iff MACD is strictly above its signal; a tie is bearish."""
    return F.when(F.coalesce(_col(macd) > _col(signal), F.lit(False)), "bullish").otherwise("bearish")


def long_term_position(price="price", sma200="sma200") -> Column:
    """'above' when price exceeds its 200-bar average, else 'below' (also when NULL)."""
    return F.when(F.coalesce(_col(price) > _col(sma200), F.lit(False)), "above").otherwise("below")


def position_outlook(position="position") -> Column:
    """'strength' above the 200-bar average, 'weakness' otherwise."""
    return F.when(_col(position) == "above", "strength").otherwise("weakness")


def normalize_symbol(c="symbol") -> Column:
    """Upper-cased, surrounding white space removed."""
    return F.upper(F.trim(_col(c)))


def artifact_name(symbol, period, interval, ext: str) -> Column:
    """``<symbol>_<period>_<interval>.<ext>``; dots and slashes in the symbol become '_'."""
    safe = F.translate(_col(symbol), "./\\", "___")
    return F.concat(safe, F.lit("_"), _col(period), F.lit("_"), _col(interval), F.lit("." + ext))


def html_escape(c) -> Column:
    """Escape & < > " and ' (the last as &#x27;), ampersand first."""
    x = _col(c)
    x = F.replace(x, F.lit("&"), F.lit("&amp;"))
    x = F.replace(x, F.lit("<"), F.lit("&lt;"))
    x = F.replace(x, F.lit(">"), F.lit("&gt;"))
    x = F.replace(x, F.lit('"'), F.lit("&quot;"))
    return F.replace(x, F.lit("'"), F.lit("&#x27;"))


def generated_at(now=None) -> Column:
    """Generation time as UTC text ``yyyy-MM-dd HH:mm:ss UTC``; ``now`` pins the clock."""
    ts = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), F.lit(" UTC"))
