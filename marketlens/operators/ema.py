"""Exponential moving averages, MACD and its signal line.

The EMA is a recurrence, ``y1 = x1``, ``yt = yt-1 + a * (xt - yt-1)`` with
``a = 2 / (span + 1)``, started at each series' first bar with no warm-up.
Spark has no window function for it, so there are two routes; both keep a flat
series exactly flat, so its MACD ties with its signal at 0:

* ``add_ema``: every bar. One ``groupBy(key).applyInPandas`` pass after the
  native windows, sharing their shuffle; a group is one symbol's series, which
  grows with calendar time, not with the number of symbols.
* ``ema_fold``: only the last value. ``aggregate`` over the symbol's sorted
  closes inside a ``groupBy``, so the summary stays in the JVM.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marketlens import ship_with_tasks

ship_with_tasks(__name__)


def alpha(span: int) -> float:
    """Smoothing factor 2 / (span + 1)."""
    return 2.0 / (span + 1)


def ema_recurrence(x: np.ndarray, a: float) -> np.ndarray:
    """``y1 = x1``, ``yt = yt-1 + a * (xt - yt-1)``; pandas runs the recurrence in compiled code."""
    return pd.Series(x, dtype="float64").ewm(alpha=a, adjust=False).mean().to_numpy()


def macd_frame(close: np.ndarray, fast: int = 12, slow: int = 26, signal: int = 9) -> dict:
    """EMA(fast), EMA(slow), MACD = fast - slow, signal = EMA(signal) of MACD, histogram."""
    e_fast = ema_recurrence(close, alpha(fast))
    e_slow = ema_recurrence(close, alpha(slow))
    macd = e_fast - e_slow
    sig = ema_recurrence(macd, alpha(signal))
    return {f"ema{fast}": e_fast, f"ema{slow}": e_slow, "macd": macd,
            "macd_signal": sig, "macd_hist": macd - sig}


def add_ema(df: DataFrame, key: str = "symbol", order: str = "ts", value: str = "close",
            fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """Add ema<fast>, ema<slow>, macd, macd_signal and macd_hist to every row.

    Runs one Arrow-batched pandas pass per key group; the rows of a group are
    sorted by ``order`` inside the pass.
    """
    new_cols = [f"ema{fast}", f"ema{slow}", "macd", "macd_signal", "macd_hist"]
    schema = StructType(list(df.schema.fields) + [StructField(c, DoubleType(), True) for c in new_cols])

    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable").reset_index(drop=True)
        out = macd_frame(pdf[value].to_numpy(dtype="float64"), fast, slow, signal)
        for c in new_cols:
            pdf[c] = out[c]
        return pdf

    return df.groupBy(key).applyInPandas(per_group, schema=schema)


def ema_fold(points, value: str = "close", fast: int = 12, slow: int = 26,
             signal: int = 9) -> Column:
    """Last EMA(fast), EMA(slow) and MACD signal of an array of structs sorted by time.

    Returns ``struct(n, f, s, g)``: bar count, fast EMA, slow EMA and signal;
    MACD is ``f - s``. All NULL (n = 0) for an empty array.
    """
    arr = F.col(points) if isinstance(points, str) else points
    af, a_s, ag = F.lit(alpha(fast)), F.lit(alpha(slow)), F.lit(alpha(signal))

    def step(acc, p):
        x = p[value]
        nf = acc["f"] + af * (x - acc["f"])
        ns = acc["s"] + a_s * (x - acc["s"])
        first = F.struct(F.lit(1).alias("n"), x.alias("f"), x.alias("s"), (x - x).alias("g"))
        later = F.struct((acc["n"] + 1).alias("n"), nf.alias("f"), ns.alias("s"),
                         (acc["g"] + ag * ((nf - ns) - acc["g"])).alias("g"))
        return F.when(acc["n"] == 0, first).otherwise(later)

    none = F.lit(None).cast("double")
    init = F.struct(F.lit(0).alias("n"), none.alias("f"), none.alias("s"), none.alias("g"))
    return F.aggregate(arr, init, step)
