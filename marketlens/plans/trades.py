"""Jobs that turn signals into trade recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.trades import recommend, with_outcomes
from marketlens.plans.inputs import as_of
from marketlens.plans.oracle_sql import COMPUTE_INDICATORS_SQL
from marketlens.plans.signals import compute_indicators

RECOMMEND_TRADES_SQL = f"""
WITH ind AS ({COMPUTE_INDICATORS_SQL}),
acts AS (SELECT symbol, ts, close, lead(close, 20) OVER w AS later, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS back,
    min(close) OVER f AS support, max(close) OVER f AS resistance,
    CASE WHEN close > sma20 AND close > sma50 AND close > sma200 AND macd > macd_signal AND rsi < 70 THEN 'buy'
         WHEN close < sma20 AND close < sma50 AND close < sma200 AND NOT macd > macd_signal AND rsi > 30 THEN 'sell' ELSE 'hold' END AS action
    FROM ind WINDOW w AS (PARTITION BY symbol ORDER BY ts), f AS (PARTITION BY symbol ORDER BY ts ROWS 19 PRECEDING)),
record AS (SELECT symbol, action, count(later) AS cases,
    count(*) FILTER (CASE action WHEN 'sell' THEN later < close ELSE later > close END) AS hits FROM acts GROUP BY ALL)
SELECT symbol, ts, action, close AS price, support, resistance, cases,
    CASE WHEN action <> 'hold' AND cases > 0 THEN hits / cases END AS confidence,
    CASE action WHEN 'buy' THEN (resistance - close) / nullif(close - support, 0) WHEN 'sell' THEN (close - support) / nullif(resistance - close, 0) END AS reward_risk
FROM acts JOIN record USING (symbol, action) WHERE back = 1 AND ts >= (SELECT max(ts) FROM daily_bars) - INTERVAL 7 DAY
"""


def recommend_trades(spark: SparkSession, base: str) -> DataFrame:
    """A buy, sell or hold signal for each traded stock, with its record and its reward-to-risk ratio."""
    return recommend(with_outcomes(compute_indicators(spark, base)), as_of(spark, base))
