"""Indicators of very long series, cut into blocks that many tasks share.

A minute series of a busy stock over years is too long for one task. Its bars
are numbered without gathering them: days are counted first, and a bar's number
is its place in its day after all bars of earlier days. Blocks of equal length
follow from the numbers.

* Trailing windows: each block also gets the last bars of the block before it,
  as many as the longest window looks back.
* Moving averages by recurrence: what a block does to the values it starts
  with is a linear map. The maps of a series, one small row per block, are
  applied in order, which gives every block its true starting values.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from marketlens import ship_with_tasks
from marketlens.operators.ema import alpha, ema_recurrence
from marketlens.operators.indicators import INDICATOR_COLUMNS
from marketlens.operators.windows import add_core_indicators
from marketlens.schemas import extended

ship_with_tasks(__name__)

#: Bars of a block, and bars before it that the windows need (200 closes, and one before for changes).
BLOCK_BARS, LOOK_BACK = 50_000, 200


def number_distributed(bars: DataFrame, key: str = "symbol", order: str = "ts") -> DataFrame:
    """Add ``bar_no`` (1 = oldest); no task sees more than one day of a series."""
    dated = bars.withColumn("_day", F.to_date(order))
    days = dated.groupBy(key, "_day").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col(key), "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    in_day = F.row_number().over(Window.partitionBy(key, "_day").orderBy(order))
    return dated.withColumn("_in_day", in_day).join(days, [key, "_day"]).withColumn(
        "bar_no", F.col("_before") + F.col("_in_day")).drop("_day", "_in_day", "_before")


def in_blocks(bars: DataFrame, block_bars: int = BLOCK_BARS, look_back: int = LOOK_BACK, key: str = "symbol", order: str = "ts") -> DataFrame:
    """Every bar in its ``block``, and the last ``look_back`` bars of a block once more in the next one (``carried``)."""
    if look_back > block_bars:
        raise ValueError("a block must be as long as the windows look back")
    at = F.col("bar_no") - 1
    own = F.struct(F.floor(at / block_bars).alias("block"), F.lit(False).alias("carried"))
    again = F.struct((F.floor(at / block_bars) + 1).alias("block"), F.lit(True).alias("carried"))
    places = F.when(at % block_bars >= block_bars - look_back, F.array(own, again)).otherwise(F.array(own))
    numbered = number_distributed(bars, key, order)
    return numbered.select("*", F.inline(places))


def _run(close: np.ndarray, state: tuple[float, float, float], spans: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fast average, slow average and signal of their difference after each close, from the values before the first."""
    fast, slow = (ema_recurrence(np.r_[start, close], alpha(span))[1:] for start, span in zip(state[:2], spans))
    return fast, slow, ema_recurrence(np.r_[state[2], fast - slow], alpha(spans[2]))[1:]


def add_ema_in_blocks(blocks: DataFrame, key: str = "symbol", order: str = "ts", value: str = "close",
                      fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """Add the same columns as ``add_ema`` to rows that have a ``block``, one task per block.

    Equal to one run over the whole series up to rounding in the last digits.
    """
    spans = (fast, slow, signal)

    def block_map(name: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        """The values after the block as a linear map of those before it: a constant, and a row for each value."""
        close = pdf.sort_values(order, kind="stable")[value].to_numpy("float64")
        ends = [[x[-1] for x in _run(close, (0.0, 0.0, 0.0), spans)]]
        ends += [[x[-1] for x in _run(np.zeros(len(close)), tuple(row), spans)] for row in np.eye(3)]
        return pd.DataFrame([[*name, close[0], *np.ravel(ends)]])

    def starts(name: tuple, maps: pd.DataFrame) -> pd.DataFrame:
        maps = maps.sort_values("block")
        state = np.array([maps["first"].iloc[0], maps["first"].iloc[0], 0.0])  # the first averages are the first close
        rows = []
        for block, *ends in maps.drop(columns=[key, "first"]).itertuples(index=False):
            rows.append([*name, block, *state])
            constant, *effects = np.reshape(ends, (4, 3))
            state = constant + state @ np.array(effects)
        return pd.DataFrame(rows)

    new = [f"ema{fast}", f"ema{slow}", "macd", "macd_signal", "macd_hist"]

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable").reset_index(drop=True)
        f, s, g = _run(pdf[value].to_numpy("float64"), tuple(pdf.loc[0, ["_f", "_s", "_g"]]), spans)
        return pdf.drop(columns=["_f", "_s", "_g"]).assign(**dict(zip(new, (f, s, f - s, g, f - s - g))))

    kind = blocks.schema[key].dataType.simpleString()
    ends = ", ".join(f"m{i} double" for i in range(12))
    maps = blocks.select(key, "block", order, value).groupBy(key, "block").applyInPandas(block_map, f"{key} {kind}, block long, first double, {ends}")
    state = maps.groupBy(key).applyInPandas(starts, f"{key} {kind}, block long, _f double, _s double, _g double")
    schema = extended(blocks.schema, *((c, DoubleType()) for c in new))
    return blocks.join(state, [key, "block"]).select(*blocks.columns, "_f", "_s", "_g").groupBy(key, "block").applyInPandas(finish, schema)


def compute_long_indicators(bars: DataFrame, block_bars: int = BLOCK_BARS, key: str = "symbol", order: str = "ts") -> DataFrame:
    """The table of ``compute_indicators`` for series of any length: no task holds a whole series."""
    base = bars.select(key, order, "open", "high", "low", "close", "volume")
    blocks = in_blocks(base, block_bars, LOOK_BACK, key, order)
    windows = add_core_indicators(blocks, order=order, key=[key, "block"]).where("not carried")
    kept = [c for c in INDICATOR_COLUMNS if not c.startswith("macd")]
    rows = add_ema_in_blocks(windows.select(*base.columns, "block", *kept), key, order)
    return rows.select(*base.columns, *INDICATOR_COLUMNS)
