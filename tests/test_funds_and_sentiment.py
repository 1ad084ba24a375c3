"""Funds with gaps against their benchmark, and sentiment at the edges of its seven days; all rows made up."""

import datetime as dt
import math
import statistics

import pytest

from marketlens.operators.funds import track_funds
from marketlens.operators.sentiment import blend
from marketlens.schemas import FUND_NAV, FUNDS, INDEX_LEVELS, NEWS_SENTIMENT

END = dt.datetime(2024, 12, 31)


def _day(back):
    return END - dt.timedelta(days=back)


def test_funds_are_compared_on_common_dates(spark):
    navs = {d: 100.0 + (d * 7) % 13 for d in range(80)}
    levels = {d: 50.0 + (d * 5) % 11 for d in range(80) if d % 9}
    nav_rows = [(1, _day(d), v) for d, v in navs.items()]
    nav_rows += [(1, _day(3), navs[3]), (1, _day(400), 1.0), (2, _day(5), 10.0), (2, _day(4), None), (2, _day(3), math.nan), (2, _day(2), 0.0), (3, _day(1), 5.0)]
    nav_rows += [(4, _day(d), 20.0 + d % 3) for d in range(10, 90)]  # nothing new for ten days
    funds = [(1, "One", "equity", 7), (2, "Two", "debt", 7), (3, "Three", "debt", None), (4, "Four", "hybrid", 99), (5, "Five", "debt", 7)]
    found = {r.fund_id: r for r in track_funds(
        spark.createDataFrame(funds, FUNDS), spark.createDataFrame(nav_rows, FUND_NAV),
        spark.createDataFrame([(7, _day(d), v) for d, v in levels.items()] + [(7, _day(1), levels[1])], INDEX_LEVELS)).collect()}
    common = sorted(levels, reverse=True)
    active = [navs[b] / navs[a] - levels[b] / levels[a] for a, b in zip(common, common[1:])]
    own = [navs[d - 1] / navs[d] - 1 for d in range(79, 0, -1)]
    one = found[1]
    assert one.fund_return == pytest.approx(navs[common[-1]] / navs[common[0]] - 1)
    assert one.excess_return == pytest.approx(one.fund_return - (levels[common[-1]] / levels[common[0]] - 1))
    assert one.tracking_error == pytest.approx(statistics.stdev(active) * math.sqrt(252))
    assert one.volatility == pytest.approx(statistics.stdev(own) * math.sqrt(252)) and one.weight == 1.0
    assert len(found) == 5 and all(found[i].weight == 0 and found[i].fund_return is None for i in (2, 3, 4, 5))
    assert found[4].volatility > 0 and found[2].volatility is None


def test_sentiment_counts_for_seven_days(spark):
    bars = [("S.NS", _day(0), 10.0, 9.0, 8.0, 7.0, 1.0, 0.5, 50.0), ("S.NS", _day(1), 6.0, 9.0, 8.0, 7.0, 0.5, 0.5, 75.0), ("Q.NS", _day(0), 8.0, None, None, None, 0.0, 1.0, 20.0)]
    indicators = spark.createDataFrame(bars, "symbol string, ts timestamp, close double, sma20 double, sma50 double, sma200 double, macd double, macd_signal double, rsi double")
    micro = dt.timedelta(microseconds=1)
    items = [(1, "S.NS", _day(6), " News", 0.5), (2, "S.NS", _day(6) - micro, "news", -1.0), (3, "S.NS", _day(-1) - micro, "social", 0.25), (3, "S.NS", _day(-1) - micro, "social", 0.25),
             (4, "S.NS", _day(-1), "social", -1.0), (5, "S.NS", _day(0), "news", math.nan), (6, "S.NS", _day(0), "blog", 1.0), (7, "S.NS", _day(0), "news", 1.5), (8, "s.ns", _day(0), "news", 1.0)]
    found = {(r.symbol, r.ts): tuple(r)[2:] for r in blend(indicators, spark.createDataFrame(items, NEWS_SENTIMENT)).collect()}
    assert found[("S.NS", _day(0))] == pytest.approx((2 / 3, 0.5, 0.25, 2, (2 / 3 + 0.75) / 3))
    assert found[("S.NS", _day(1))] == pytest.approx((-1.0, -0.25, None, 2, -0.625))
    assert found[("Q.NS", _day(0))] == (0.0, None, None, 0, 0.0)
