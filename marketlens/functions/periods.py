"""Look-back periods and bar intervals.

Periods are ``<n>d``, ``<n>mo``, ``<n>y`` (n >= 1), ``ytd`` and ``max`` in
calendar time, ending at ``as_of``: a bar is kept when
``as_of - period < ts <= as_of``; ``ytd`` keeps ts from 1 January of as_of's
year and ``max`` keeps everything up to as_of. Intervals are ``<n>m``, ``<n>h``,
``1d``, ``1wk``, ``1mo`` and ``3mo``; weeks start on Monday, months and
quarters on day 1, all in UTC.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD_PATTERN = r"^([0-9]+)(d|mo|y)$"
INTERVAL_PATTERN = r"^([0-9]+)(m|h)$|^(1d|1wk|1mo|3mo)$"

# The standard look-back periods a period-range report covers.
STANDARD_PERIODS = ("1mo", "3mo", "6mo", "1y", "2y", "5y", "ytd", "max")

# date_trunc units of the intervals of a day and longer.
CALENDAR_INTERVALS = {"1d": "day", "1wk": "week", "1mo": "month", "3mo": "quarter"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _count(number: Column) -> Column:
    """The count of a period or interval; 999,999,999 for longer numbers, NULL for none."""
    return F.when(F.length(F.ltrim(number, F.lit("0"))) > 9, F.lit(999_999_999)).otherwise(number.try_cast("int"))


def is_valid_period(period) -> Column:
    """True for <n>d, <n>mo, <n>y with n >= 1, ytd and max; false otherwise, NULL included."""
    p = _col(period)
    n = F.regexp_extract(p, PERIOD_PATTERN, 1)
    counted = p.rlike(PERIOD_PATTERN) & (_count(n) >= 1)
    return F.coalesce(counted | p.isin("ytd", "max"), F.lit(False))


def is_valid_interval(interval) -> Column:
    """True for <n>m and <n>h with n >= 1, 1d, 1wk, 1mo and 3mo; false otherwise."""
    i = _col(interval)
    n = F.regexp_extract(i, r"^([0-9]+)(m|h)$", 1)
    intraday = i.rlike(r"^([0-9]+)(m|h)$") & (_count(n) >= 1)
    return F.coalesce(intraday | i.isin(*CALENDAR_INTERVALS), F.lit(False))


def is_intraday(interval) -> Column:
    """True for intervals under a day (<n>m, <n>h)."""
    return _col(interval).rlike(r"^([0-9]+)(m|h)$")


def period_start(as_of, period) -> Column:
    """Exclusive lower bound of the period; for ``ytd`` the inclusive 1 January.

    NULL for ``max`` (no bound) and for an invalid period. A count that reaches
    back over 2,000 years is cut to that, which leaves out no bar.
    """
    a, p = _col(as_of), _col(period)
    n = _count(F.regexp_extract(p, PERIOD_PATTERN, 1))
    unit = F.regexp_extract(p, PERIOD_PATTERN, 2)
    return (
        F.when(p == "ytd", F.date_trunc("year", a))
        .when(unit == "d", a - F.make_dt_interval(F.least(n, F.lit(730_000))))
        .when(unit == "mo", a - F.make_ym_interval(F.lit(0), F.least(n, F.lit(24_000))))
        .when(unit == "y", a - F.make_ym_interval(F.least(n, F.lit(2_000)), F.lit(0)))
    )


def in_period(ts, as_of, period) -> Column:
    """True when ``ts`` lies in the period ending at ``as_of``."""
    t, a, p = _col(ts), _col(as_of), _col(period)
    start = period_start(a, p)
    lower = (
        F.when(p == "max", F.lit(True))
        .when(p == "ytd", t >= start)
        .otherwise(t > start)
    )
    return (t <= a) & lower


def check_period(period: str) -> str:
    """Return ``period`` if it is a valid period literal, else raise ``ValueError``."""
    m = re.fullmatch(PERIOD_PATTERN, period or "")
    if period in ("ytd", "max") or (m and int(m.group(1)) >= 1):
        return period
    raise ValueError(f"unknown period {period!r}")


def newest_ts(df: DataFrame) -> Column:
    """The newest ts of ``df`` as a scalar subquery, evaluated once per query."""
    return df.select(F.max("ts")).scalar()


def filter_period(bars: DataFrame, period: str = "1y", as_of=None) -> DataFrame:
    """Keep the bars of ``period`` ending at ``as_of``.

    ``as_of`` may be a timestamp literal, a Column, or None for the newest ts of
    ``bars`` itself. A literal lets Spark prune files and row groups by ts.
    """
    check_period(period)
    if as_of is None:
        as_of_col = newest_ts(bars)
    elif isinstance(as_of, Column):
        as_of_col = as_of
    else:
        as_of_col = F.lit(as_of).cast("timestamp")
    return bars.filter(in_period("ts", as_of_col, F.lit(period)))


def period_condition(source: DataFrame, period: str, ts: str = "ts") -> Column:
    """``ts`` within ``period`` ending at the newest ts of ``source``.

    The two bounds come from one small aggregate over ``source`` (a single row
    reaches the driver) and are applied as literals, so both reach the Parquet
    scan as pushed filters and skip row groups and partitions outside the period.
    """
    check_period(period)
    newest = F.max(ts)
    row = source.agg(newest.alias("hi"), period_start(newest, F.lit(period)).alias("lo")).first()
    t = F.col(ts)
    if row is None or row.hi is None:
        return F.lit(False)
    cond = t <= F.lit(row.hi)
    if period == "max":
        return cond
    lo = F.lit(row.lo)
    return cond & ((t >= lo) if period == "ytd" else (t > lo))


def interval_start(ts, interval) -> Column:
    """Start of the bar holding ``ts`` where each row names its own valid ``interval``; under a day counted from 1970."""
    t, i = _col(ts), _col(interval)
    unit = F.when(F.endswith(i, F.lit("h")), F.lit(3600)).otherwise(F.lit(60)).cast("long")
    seconds = F.when(is_intraday(i), _count(F.regexp_extract(i, r"^([0-9]+)(m|h)$", 1)) * unit)
    start = F.timestamp_seconds(F.unix_seconds(t) - F.pmod(F.unix_seconds(t), seconds))
    for name, unit in CALENDAR_INTERVALS.items():
        start = F.when(i == name, F.date_trunc(unit, t)).otherwise(start)
    return start


def interval_bucket(ts, interval: str) -> Column:
    """Start of the interval holding ``ts``: ``window`` below a day, ``date_trunc`` above."""
    if interval in CALENDAR_INTERVALS:
        return F.date_trunc(CALENDAR_INTERVALS[interval], _col(ts))
    m = re.fullmatch(r"([0-9]+)(m|h)", interval or "")
    if not m or int(m.group(1)) < 1:
        raise ValueError(f"unknown interval {interval!r}")
    unit = "minutes" if m.group(2) == "m" else "hours"
    return F.window(_col(ts), f"{m.group(1)} {unit}").start
