"""Physical plan shapes: shuffles, Python stages, pushed filters and group limits."""

import re

from marketlens.plans import market, signals, ticks


def plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def nodes(text, name):
    """Operators named ``name`` in the numbered details of a formatted plan."""
    return len(re.findall(rf"^\(\d+\) {name}\b", text, flags=re.M))


def test_indicators_two_exchanges_one_python_pass(spark, small, capsys):
    text = plan(signals.compute_indicators(spark, small), capsys)
    assert nodes(text, "Exchange") == 2
    assert nodes(text, "FlatMapGroupsInPandas") == 1
    assert nodes(text, "Sort") == 1
    assert "ReadSchema: struct<symbol:string,ts:timestamp,open:double,high:double,low:double,close:double,volume:bigint,load_seq:bigint>" in text


def test_summary_stays_in_the_jvm(spark, small, capsys):
    text = plan(signals.summarize_signals(spark, small), capsys)
    assert "Python" not in text and "Pandas" not in text


def test_snapshot_limits_each_symbol_before_the_windows(spark, small, capsys):
    text = plan(signals.latest_signal_snapshot(spark, small), capsys)
    assert "WindowGroupLimit" in text


def test_breadth_prunes_columns(spark, small, capsys):
    text = plan(market.market_breadth_daily(spark, small), capsys)
    assert "ReadSchema: struct<symbol:string,ts:timestamp,close:double,load_seq:bigint>" in text


def test_period_bounds_reach_the_scan(spark, small, capsys):
    text = plan(signals.summarize_signals(spark, small), capsys)
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", text)
    assert any("GreaterThan(ts," in p and "LessThanOrEqual(ts," in p for p in pushed)


def test_ticks_carry_no_sketch_of_their_own(spark, small, capsys):
    text = plan(ticks.approx_active_symbols_per_session(spark, small), capsys)
    keys = re.findall(r"^Keys \[\d+\]: \[(.*)\]\nFunctions \[\d+\]: \[.*approx_count_distinct", text, flags=re.M)
    assert keys and not any("seq" in k for k in keys)
