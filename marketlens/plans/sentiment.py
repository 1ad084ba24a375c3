"""Jobs that set scored news and social posts beside the technical signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.sentiment import blend
from marketlens.plans.oracle_sql import COMPUTE_INDICATORS_SQL
from marketlens.plans.signals import compute_indicators
from marketlens.sources.tables import read_table

SENTIMENT_TECHNICAL_BLEND_SQL = f"""
WITH ind AS ({COMPUTE_INDICATORS_SQL}),
items AS (SELECT DISTINCT item_id, symbol, published_at, lower(trim(source)) AS source, score FROM news_sentiment
          WHERE score BETWEEN -1 AND 1 AND NOT isnan(score)),
marks AS (SELECT symbol, ts,
    (CASE WHEN close > sma20 AND close > sma50 AND close > sma200 THEN 1 WHEN close < sma20 AND close < sma50 AND close < sma200 THEN -1 ELSE 0 END
     + CASE WHEN macd > macd_signal THEN 1 ELSE -1 END
     + CASE WHEN rsi >= 70 THEN -1 WHEN rsi <= 30 THEN 1 ELSE 0 END) / 3.0::DOUBLE AS technical FROM ind),
joined AS (SELECT m.symbol, m.ts, any_value(technical) AS technical,
    avg(score) FILTER (source = 'news') AS news_score, avg(score) FILTER (source = 'social') AS social_score,
    count(score) FILTER (source IN ('news', 'social')) AS items
    FROM marks m LEFT JOIN items i ON i.symbol = m.symbol AND published_at >= m.ts - INTERVAL 6 DAY AND published_at < m.ts + INTERVAL 1 DAY
    GROUP BY m.symbol, m.ts)
SELECT *, list_avg([technical, news_score, social_score]) AS blend FROM joined
"""


def sentiment_technical_blend(spark: SparkSession, base: str) -> DataFrame:
    """Every clean daily bar's technical mark blended with the sentiment of its last seven days."""
    return blend(compute_indicators(spark, base), read_table(spark, base, "news_sentiment"))
