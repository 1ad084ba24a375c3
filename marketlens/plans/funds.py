"""Fund jobs over daily net asset values and benchmark levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.funds import track_funds
from marketlens.sources.tables import read_table

FUND_BENCHMARK_TRACKING_SQL = """
WITH bound AS (SELECT max(ts) AS hi FROM fund_nav),
nav AS (SELECT fund_id, ts, max(nav) AS nav FROM fund_nav, bound
        WHERE nav > 0 AND NOT isnan(nav) AND ts > hi - INTERVAL 1 YEAR GROUP BY ALL),
lev AS (SELECT index_id, ts, max(level) AS level FROM index_levels, bound
        WHERE level > 0 AND NOT isnan(level) AND ts > hi - INTERVAL 1 YEAR AND ts <= hi GROUP BY ALL),
own AS (SELECT fund_id, stddev_samp(r) * sqrt(252) AS volatility, count(r) AS n, max(ts) AS last_ts
        FROM (SELECT *, nav / lag(nav) OVER (PARTITION BY fund_id ORDER BY ts) - 1 AS r FROM nav) GROUP BY fund_id),
pairs AS (SELECT fund_id, ts, nav, level,
                 nav / lag(nav) OVER w - level / lag(level) OVER w AS active
          FROM nav JOIN funds USING (fund_id) JOIN lev USING (index_id, ts) WINDOW w AS (PARTITION BY fund_id ORDER BY ts)),
against AS (SELECT fund_id, count(*) AS days, arg_max(nav, ts) / arg_min(nav, ts) - 1 AS f,
                   arg_max(level, ts) / arg_min(level, ts) - 1 AS i, stddev_samp(active) * sqrt(252) AS tracking_error
            FROM pairs GROUP BY fund_id),
calm AS (SELECT fund_id, 1 / volatility AS c FROM own, bound
         WHERE n >= 60 AND volatility > 0 AND last_ts > hi - INTERVAL 10 DAY)
SELECT fund_id, fund_name, asset_class, index_id,
       CASE WHEN days >= 2 THEN f END AS fund_return, CASE WHEN days >= 2 THEN i END AS index_return,
       CASE WHEN days >= 2 THEN f - i END AS excess_return, tracking_error, volatility,
       coalesce(c / (SELECT sum(c) FROM calm), 0) AS weight
FROM funds LEFT JOIN against USING (fund_id) LEFT JOIN own USING (fund_id) LEFT JOIN calm USING (fund_id)
"""


def fund_benchmark_tracking(spark: SparkSession, base: str) -> DataFrame:
    """Every fund's return against its benchmark over the last year, its risk and a suggested weight."""
    return track_funds(*(read_table(spark, base, name) for name in ("funds", "fund_nav", "index_levels")))
