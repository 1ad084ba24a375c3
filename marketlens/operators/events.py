"""Signal events: level changes, crosses, breakouts and outliers per symbol.

Each event compares a bar with the previous bar of the same symbol through
``lag`` over the shared ``partitionBy(symbol).orderBy(ts)`` window, so event
detection adds no shuffle to the indicator windows it reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.windows import full, preceding, trailing


def _by(key: str, order: str):
    return Window.partitionBy(key).orderBy(order)


def changes(df: DataFrame, label: str, key: str = "symbol", order: str = "ts") -> DataFrame:
    """Rows whose ``label`` differs from the previous row's; adds ``prev_<label>``.

    The first row of each key has no previous row and is never an event.
    """
    prev = F.lag(label).over(_by(key, order))
    out = df.withColumn(f"prev_{label}", prev)
    return out.filter(F.col(f"prev_{label}").isNotNull() & (F.col(label) != F.col(f"prev_{label}")))


def crosses(df: DataFrame, fast: str, slow: str, key: str = "symbol", order: str = "ts") -> DataFrame:
    """Golden (fast crosses above slow) and death (below) crosses; adds ``cross``.

    Both averages must be present on the bar and the bar before.
    """
    w = _by(key, order)
    pf, ps = F.lag(fast).over(w), F.lag(slow).over(w)
    out = df.withColumns({"_pf": pf, "_ps": ps})
    f, s, pf, ps = F.col(fast), F.col(slow), F.col("_pf"), F.col("_ps")
    ok = f.isNotNull() & s.isNotNull() & pf.isNotNull() & ps.isNotNull()
    cross = (F.when(ok & (f > s) & (pf <= ps), "golden")
             .when(ok & (f < s) & (pf >= ps), "death"))
    return out.withColumn("cross", cross).filter(F.col("cross").isNotNull()).drop("_pf", "_ps")


def breakouts(bars: DataFrame, n: int = 20, key: str = "symbol", order: str = "ts") -> DataFrame:
    """Closes above the prior n-bar highest close or below the prior n-bar lowest.

    The prior range excludes the current bar and exists from bar n + 1.
    """
    frame = preceding(n, order, key)
    out = bars.withColumns({
        "prior_high": full(F.max, "close", frame, n),
        "prior_low": full(F.min, "close", frame, n),
    })
    kind = (F.when(F.col("close") > F.col("prior_high"), "breakout")
            .when(F.col("close") < F.col("prior_low"), "breakdown"))
    return out.withColumn("kind", kind).filter(F.col("kind").isNotNull())


def zscore_vs_prior(value: str, n: int, key: str = "symbol", order: str = "ts") -> dict:
    """Mean, sample deviation and z-score of ``value`` against the n rows before it.

    Defined when the current value and all n prior values are present; z is
    NULL when the deviation is 0.
    """
    frame = preceding(n, order, key)
    x = F.col(value)
    mu = full(F.avg, value, frame, n)
    sd = full(F.stddev_samp, value, frame, n)
    mu = F.when(x.isNotNull(), mu)
    z = F.when(x.isNotNull() & (sd != 0), (x - mu) / sd)
    return {"mu": mu, "sd": sd, "z": z}


def narrowest(value: str, n: int, key: str = "symbol", order: str = "ts") -> Column:
    """True where ``value`` is at or below the smallest of its last n values, all present."""
    frame = trailing(n, order, key)
    x = F.col(value)
    return F.coalesce((F.count(x).over(frame) == n) & (x <= F.min(x).over(frame)), F.lit(False))
