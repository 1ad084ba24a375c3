"""Intraday summaries of a few ticks, with values worked out by hand, and reports and charts by symbol and interval."""

import datetime as dt

import pytest
from marketlens.operators import selection


def test_later_fundamentals_do_not_change_earlier_features(spark):
    day = [dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 9)]
    bars = spark.createDataFrame([("A", t) for t in day] + [("B", day[0])], "symbol string, ts timestamp")
    schema = "symbol string, fetched_at timestamp, pe_ratio double, roe double"
    first, later = ("A", day[2], 10.0, None), ("A", day[5], 20.0, 0.5)

    def ratios(rows):
        found = selection.with_fundamentals(bars, spark.createDataFrame(rows, schema)).collect()
        return [(r.pe, r.has_pe, r.has_roe) for r in sorted(found, key=lambda r: (r.symbol, r.ts))]

    one, both = ratios([first, first]), ratios([first, later])
    assert one == [(0.0, 0.0, 0.0)] * 2 + [(0.1, 1.0, 0.0)] * 6 + [(0.0, 0.0, 0.0)]
    assert both[:5] == one[:5] and both[5:8] == [(0.2, 1.0, 1.0)] * 3
