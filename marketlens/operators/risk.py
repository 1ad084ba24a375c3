"""Returns, risk figures and pairwise statistics per symbol."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens import ship_with_tasks

ship_with_tasks(__name__)

TRADING_DAYS = 252


def with_returns(bars: DataFrame, key: str = "symbol", order: str = "ts") -> DataFrame:
    """Add ``r = close / previous close - 1``; NULL on the first bar or after a zero close."""
    prev = F.lag("close").over(Window.partitionBy(key).orderBy(order))
    return bars.withColumn("prev_close", prev).withColumn(
        "r", F.when(F.col("prev_close") != 0, F.col("close") / F.col("prev_close") - 1))


def risk_figures(bars: DataFrame, key: str = "symbol", order: str = "ts") -> DataFrame:
    """Per symbol: return count and mean, annualised volatility, Sharpe ratio, max drawdown.

    Volatility and Sharpe use the sample deviation and need 2 returns; Sharpe
    assumes a zero risk-free rate and is NULL for a zero deviation. Drawdown is
    the largest ``1 - close / running peak``, none while the peak is 0. Windows and the aggregate share one
    shuffle by symbol.
    """
    w_run = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    df = with_returns(bars, key, order).withColumn(
        "peak", F.max("close").over(w_run)).withColumn("dd", F.when(F.col("peak") != 0, 1 - F.col("close") / F.col("peak")))
    g = df.groupBy(key).agg(
        F.count("r").alias("n_returns"),
        F.avg("r").alias("mean_return"),
        F.stddev_samp("r").alias("sd"),
        F.max("dd").alias("max_drawdown"),
    )
    root = math.sqrt(TRADING_DAYS)
    two = F.col("n_returns") >= 2
    return g.select(
        key, "n_returns", "mean_return",
        F.when(two, F.col("sd") * root).alias("volatility"),
        F.when(two & (F.col("sd") != 0), F.col("mean_return") / F.col("sd") * root).alias("sharpe"),
        F.coalesce(F.col("max_drawdown"), F.lit(0.0)).alias("max_drawdown"),
    )


def _pair_sums(pdf: pd.DataFrame) -> pd.DataFrame:
    """Partial co-moment sums of every member pair over one block of timestamps."""
    group = pdf["group"].iloc[0]
    wide = pdf.pivot_table(index="ts", columns="symbol", values="r", aggfunc="first")
    names = list(wide.columns)
    r = wide.to_numpy(dtype="float64")
    m = (~np.isnan(r)).astype("float64")
    r = np.nan_to_num(r)
    r2 = r * r
    n = m.T @ m
    sa = r.T @ m
    sb = m.T @ r
    saa = r2.T @ m
    sbb = m.T @ r2
    sab = r.T @ r
    ia, ib = np.triu_indices(len(names), k=1)
    keep = n[ia, ib] > 0
    ia, ib = ia[keep], ib[keep]
    sym = np.array(names, dtype=object)
    return pd.DataFrame({
        "group": group, "symbol_a": sym[ia], "symbol_b": sym[ib],
        "n": n[ia, ib].astype("int64"), "sa": sa[ia, ib], "sb": sb[ia, ib],
        "saa": saa[ia, ib], "sbb": sbb[ia, ib], "sab": sab[ia, ib],
    })


def pairwise_correlation(returns: DataFrame, group: str, block: str) -> DataFrame:
    """Pearson correlation of every member pair of each group over common timestamps.

    ``returns`` holds ``(group, block, symbol, ts, r)``. Each (group, block) task
    turns its returns into a timestamps-by-members matrix and emits one row of
    co-moment sums per pair; the sums are then added up across blocks. Work per
    task is bounded by the block length times the group's members, and pairs
    are produced once per block rather than once per timestamp.
    """
    schema = ("group string, symbol_a string, symbol_b string, n long, sa double, sb double, "
              "saa double, sbb double, sab double")
    src = returns.select(F.col(group).alias("group"), F.col(block).alias("block"), "symbol", "ts", "r")
    partial = src.groupBy("group", "block").applyInPandas(_pair_sums, schema=schema)
    tot = partial.groupBy("group", "symbol_a", "symbol_b").agg(
        *[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")])
    n = F.col("n").cast("double")
    cov = n * F.col("sab") - F.col("sa") * F.col("sb")
    va = n * F.col("saa") - F.col("sa") * F.col("sa")
    vb = n * F.col("sbb") - F.col("sb") * F.col("sb")
    corr = F.when((va > 0) & (vb > 0), cov / F.sqrt(va * vb))
    return tot.select(F.col("group").alias(group), "symbol_a", "symbol_b", corr.alias("corr"), "n")
