"""DuckDB statements of what some jobs return, over the raw tables as views.

They state the results independently of the Spark plans, so tests can compare
the two. ``CLEAN_BARS`` is the shared first step: the latest load of each
(symbol, ts), NaN prices as NULL, bars without a close dropped.
"""

CLEAN_BARS = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY load_seq DESC) AS rn FROM daily_bars
),
bars AS (
  SELECT symbol, ts,
         CASE WHEN (lower(CAST(open AS VARCHAR)) LIKE '%nan') THEN NULL ELSE open END AS open,
         CASE WHEN (lower(CAST(high AS VARCHAR)) LIKE '%nan') THEN NULL ELSE high END AS high,
         CASE WHEN (lower(CAST(low AS VARCHAR)) LIKE '%nan') THEN NULL ELSE low END AS low,
         close, volume
  FROM ranked WHERE rn = 1 AND close IS NOT NULL AND NOT (lower(CAST(close AS VARCHAR)) LIKE '%nan')
)"""

LIST_BULLETS = r"""
stripped AS (
  SELECT path, regexp_replace(text, '^\s+|\s+$', '', 'g') AS line FROM list_lines
),
bullets AS (
  SELECT path, upper(regexp_replace(regexp_extract(line, '^[-*]\s+(\S.*)$', 1), '^\s+|\s+$', '', 'g')) AS symbol
  FROM stripped WHERE regexp_matches(line, '^[-*]\s+\S')
)"""

CHANGE_PCT_SERIES_SQL = f"""
WITH {CLEAN_BARS},
p AS (SELECT symbol, ts, close, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS prev_close FROM bars)
SELECT symbol, ts, close, prev_close,
       CASE WHEN prev_close IS NULL OR prev_close = 0 THEN 0.0
            ELSE (close - prev_close) / prev_close * 100 END AS change_pct
FROM p
"""

TYPICAL_PRICE_SERIES_SQL = f"""
WITH {CLEAN_BARS}
SELECT symbol, ts, (high + low + close) / 3 AS typical_price FROM bars
"""

SUPPORT_RESISTANCE_SERIES_SQL = f"""
WITH {CLEAN_BARS}
SELECT symbol, ts, close,
       min(close) OVER w AS support, max(close) OVER w AS resistance
FROM bars
WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

TRUE_RANGE_SERIES_SQL = f"""
WITH {CLEAN_BARS},
p AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS prev_close FROM bars),
t AS (SELECT symbol, ts, greatest(coalesce(high - low, abs(high - prev_close), abs(low - prev_close)), coalesce(abs(high - prev_close), high - low, abs(low - prev_close)), coalesce(abs(low - prev_close), high - low, abs(high - prev_close))) AS true_range FROM p)
SELECT symbol, ts, true_range,
       CASE WHEN count(true_range) OVER w = 14 THEN avg(true_range) OVER w END AS atr
FROM t
WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
"""

ORDER_BARS_SQL = f"""
WITH {CLEAN_BARS}
SELECT symbol, ts,
       row_number() OVER (PARTITION BY symbol ORDER BY ts) AS bar_no,
       count(*) OVER (PARTITION BY symbol) AS bars_total
FROM bars
"""

LAST_N_BARS_SQL = f"""
WITH {CLEAN_BARS},
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS recency FROM bars)
SELECT symbol, ts, CAST(recency AS INTEGER) AS recency, open, high, low, close, volume FROM r WHERE recency <= 20
"""

ROLLING_VWAP_SQL = f"""
WITH {CLEAN_BARS},
t AS (SELECT symbol, ts, (high + low + close) / 3 AS tp, volume FROM bars)
SELECT symbol, ts,
       CASE WHEN count(CASE WHEN tp IS NOT NULL AND volume IS NOT NULL THEN 1 END) OVER w = 20
             AND sum(volume) OVER w <> 0
            THEN sum(tp * volume) OVER w / sum(volume) OVER w END AS vwap20
FROM t
WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

TRIGGER_CROSSOVERS_SQL = f"""
WITH {CLEAN_BARS},
s AS (
  SELECT symbol, ts, close,
         CASE WHEN count(close) OVER w = 20 THEN CAST(avg(CAST(close AS DECIMAL(24,10))) OVER w AS DOUBLE) END AS sma20
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
t AS (SELECT *, coalesce(close > sma20, false) AS trig FROM s),
l AS (SELECT *, lag(trig) OVER (PARTITION BY symbol ORDER BY ts) AS prev FROM t)
SELECT symbol, ts, CASE WHEN trig THEN 'up' ELSE 'down' END AS direction, close, sma20
FROM l WHERE prev IS NOT NULL AND trig <> prev
"""

BREAKOUT_EVENTS_SQL = f"""
WITH {CLEAN_BARS},
p AS (
  SELECT symbol, ts, close,
         CASE WHEN count(close) OVER w = 20 THEN max(close) OVER w END AS prior_high,
         CASE WHEN count(close) OVER w = 20 THEN min(close) OVER w END AS prior_low
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT symbol, ts,
       CASE WHEN close > prior_high THEN 'breakout' ELSE 'breakdown' END AS kind,
       close, prior_high, prior_low
FROM p WHERE close > prior_high OR close < prior_low
"""

LATEST_SIGNAL_SNAPSHOT_SQL = f"""
WITH {CLEAN_BARS},
p AS (SELECT *, close - lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS delta FROM bars),
g AS (
  SELECT *,
         CASE WHEN delta IS NULL THEN NULL ELSE greatest(delta, 0.0) END AS gain,
         CASE WHEN delta IS NULL THEN NULL ELSE greatest(-delta, 0.0) END AS loss
  FROM p
),
w AS (
  SELECT symbol, ts, close,
         CASE WHEN count(close) OVER w20 = 20 THEN CAST(avg(CAST(close AS DECIMAL(24,10))) OVER w20 AS DOUBLE) END AS sma20,
         CASE WHEN count(close) OVER w50 = 50 THEN CAST(avg(CAST(close AS DECIMAL(24,10))) OVER w50 AS DOUBLE) END AS sma50,
         CASE WHEN count(close) OVER w200 = 200 THEN CAST(avg(CAST(close AS DECIMAL(24,10))) OVER w200 AS DOUBLE) END AS sma200,
         CASE WHEN count(gain) OVER w14 = 14 THEN avg(gain) OVER w14 END AS ag,
         CASE WHEN count(loss) OVER w14 = 14 THEN avg(loss) OVER w14 END AS al,
         min(close) OVER w20 AS support, max(close) OVER w20 AS resistance,
         row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS recency
  FROM g
  WINDOW w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         w200 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 199 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
l AS (
  SELECT *, CASE WHEN ag IS NOT NULL AND al IS NOT NULL AND al <> 0
                 THEN 100 - 100 / (1 + ag / al) ELSE 50.0 END AS rsi
  FROM w WHERE recency = 1
)
SELECT symbol, ts,
       CAST(printf('%.2f', close) AS DOUBLE) AS price,
       CASE WHEN coalesce(close > sma20 AND close > sma50 AND close > sma200, false) THEN 'bullish'
            WHEN coalesce(close < sma20 AND close < sma50 AND close < sma200, false) THEN 'bearish'
            ELSE 'mixed' END AS trend,
       CAST(printf('%.2f', rsi) AS DOUBLE) AS rsi,
       CASE WHEN rsi >= 70 THEN 'overbought' WHEN rsi <= 30 THEN 'oversold' ELSE 'neutral' END AS rsi_signal,
       CAST(printf('%.2f', support) AS DOUBLE) AS support,
       CAST(printf('%.2f', resistance) AS DOUBLE) AS resistance
FROM l
"""

LOAD_SYMBOL_UNIVERSE_SQL = f"""
WITH {LIST_BULLETS}
SELECT DISTINCT symbol, regexp_extract(path, '^symbols-(.+)\\.md$', 1) AS shard
FROM bullets WHERE regexp_matches(path, '^symbols-(.+)\\.md$')
"""

LOAD_SECTOR_MEMBERS_SQL = f"""
WITH {LIST_BULLETS}
SELECT DISTINCT symbol, regexp_extract(path, '^sector/(.+)\\.md$', 1) AS sector_list
FROM bullets WHERE regexp_matches(path, '^sector/(.+)\\.md$')
"""

SYMBOL_COUNTS_SQL = f"""
WITH {LIST_BULLETS}
SELECT regexp_extract(path, '^symbols-(.+)\\.md$', 1) AS shard, count(DISTINCT symbol) AS symbols
FROM bullets WHERE regexp_matches(path, '^symbols-(.+)\\.md$')
GROUP BY 1
"""

MISSING_SYMBOLS_SQL = f"""
WITH {LIST_BULLETS},
listed AS (SELECT DISTINCT symbol FROM bullets WHERE regexp_matches(path, '^symbols-(.+)\\.md$')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY load_seq DESC) AS rn FROM daily_bars
),
per_symbol AS (
  SELECT symbol, count(CASE WHEN close IS NOT NULL AND NOT (lower(CAST(close AS VARCHAR)) LIKE '%nan') THEN 1 END) AS usable
  FROM ranked WHERE rn = 1 GROUP BY symbol
)
SELECT l.symbol, CASE WHEN p.symbol IS NULL THEN 'no_bars' ELSE 'no_valid_close' END AS reason
FROM listed l LEFT JOIN per_symbol p ON l.symbol = p.symbol
WHERE coalesce(p.usable, 0) = 0
"""

RESAMPLE_TICKS_TO_BARS_SQL = """
WITH u AS (SELECT DISTINCT * FROM trade_ticks WHERE price IS NOT NULL),
b AS (SELECT *, to_timestamp(floor(epoch(ts) / 300) * 300) AS bucket FROM u)
SELECT symbol, bucket, arg_min(price, seq) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, seq) AS close, sum(size) AS volume, count(*) AS trades
FROM b GROUP BY symbol, bucket
"""

DAILY_BARS_FROM_TICKS_SQL = """
WITH u AS (SELECT DISTINCT * FROM trade_ticks WHERE price IS NOT NULL),
b AS (SELECT *, to_timestamp(floor(epoch(ts) / 86400) * 86400) AS day FROM u)
SELECT symbol, day AS ts, arg_min(price, seq) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, seq) AS close, sum(size) AS volume, count(*) AS trades
FROM b GROUP BY symbol, day
"""

MARKET_BREADTH_DAILY_SQL = f"""
WITH {CLEAN_BARS},
s AS (
  SELECT ts, close, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS prev,
         CASE WHEN count(close) OVER w = 200 THEN CAST(avg(CAST(close AS DECIMAL(24,10))) OVER w AS DOUBLE) END AS sma200
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
)
SELECT ts, count(*) AS symbols,
       count(CASE WHEN prev IS NOT NULL AND close > prev THEN 1 END) AS advancers,
       count(CASE WHEN prev IS NOT NULL AND close < prev THEN 1 END) AS decliners,
       count(CASE WHEN prev IS NOT NULL AND close = prev THEN 1 END) AS unchanged,
       count(sma200) AS with_sma200,
       count(CASE WHEN close > sma200 THEN 1 END) AS above_sma200,
       CASE WHEN count(sma200) > 0
            THEN count(CASE WHEN close > sma200 THEN 1 END) / count(sma200) * 100 END AS pct_above
FROM s GROUP BY ts
"""

TICK_QUALITY_REPORT_SQL = """
WITH raw AS (SELECT symbol, count(*) AS rows FROM trade_ticks GROUP BY symbol),
u AS (SELECT DISTINCT * FROM trade_ticks),
d AS (SELECT *, epoch_us(recv_ts) - epoch_us(ts) AS delay_us FROM u)
SELECT d.symbol, r.rows, r.rows - count(*) AS duplicate_rows, count(*) AS ticks,
       count(CASE WHEN delay_us > 60000000 THEN 1 END) AS late_ticks,
       count(CASE WHEN price IS NULL THEN 1 END) AS null_price,
       count(CASE WHEN size = 0 THEN 1 END) AS zero_size,
       max(CAST(floor(delay_us / 1000) AS BIGINT)) AS max_delay_ms,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM d JOIN raw r ON d.symbol = r.symbol
GROUP BY d.symbol, r.rows
"""

# The EMA recurrence as a recursive statement: y1 = x1, yt = yt-1 + a (xt - yt-1).
EMA_SERIES_SQL = f"""
WITH RECURSIVE {CLEAN_BARS},
b AS (SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n FROM bars),
e(symbol, n, ts, close, ema12, ema26) AS (
  SELECT symbol, n, ts, close, close, close FROM b WHERE n = 1
  UNION ALL
  SELECT b.symbol, b.n, b.ts, b.close,
         e.ema12 + (CAST(2 AS DOUBLE) / 13) * (b.close - e.ema12),
         e.ema26 + (CAST(2 AS DOUBLE) / 27) * (b.close - e.ema26)
  FROM e JOIN b ON b.symbol = e.symbol AND b.n = e.n + 1
)
SELECT symbol, ts, close, ema12, ema26 FROM e
"""

# The 1y summary as common table expressions ending in ``summary``: unrounded
# figures and labels of each symbol's last kept bar.
SUMMARY_1Y = f"""{CLEAN_BARS},
as_of AS (SELECT max(ts) AS a FROM daily_bars),
kept AS (SELECT bars.* FROM bars, as_of WHERE ts > a - INTERVAL 1 YEAR AND ts <= a),
b AS (SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n FROM kept),
e(symbol, n, f, s, g) AS (
  SELECT symbol, n, close, close, close - close FROM b WHERE n = 1
  UNION ALL
  SELECT b.symbol, b.n,
         e.f + (CAST(2 AS DOUBLE) / 13) * (b.close - e.f),
         e.s + (CAST(2 AS DOUBLE) / 27) * (b.close - e.s),
         e.g + (CAST(2 AS DOUBLE) / 10) * (((e.f + (CAST(2 AS DOUBLE) / 13) * (b.close - e.f))
                                           - (e.s + (CAST(2 AS DOUBLE) / 27) * (b.close - e.s))) - e.g)
  FROM e JOIN b ON b.symbol = e.symbol AND b.n = e.n + 1
),
p AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS prev FROM kept),
g AS (
  SELECT *,
         CASE WHEN prev IS NULL THEN NULL ELSE greatest(close - prev, 0.0) END AS gain,
         CASE WHEN prev IS NULL THEN NULL ELSE greatest(prev - close, 0.0) END AS loss
  FROM p
),
w AS (
  SELECT symbol, ts, close, prev,
         CASE WHEN count(close) OVER w20 = 20 THEN CAST(avg(CAST(close AS DECIMAL(18,8))) OVER w20 AS DOUBLE) END AS sma20,
         CASE WHEN count(close) OVER w50 = 50 THEN CAST(avg(CAST(close AS DECIMAL(18,8))) OVER w50 AS DOUBLE) END AS sma50,
         CASE WHEN count(close) OVER w200 = 200 THEN CAST(avg(CAST(close AS DECIMAL(18,8))) OVER w200 AS DOUBLE) END AS sma200,
         CASE WHEN count(gain) OVER w14 = 14 THEN avg(gain) OVER w14 END AS ag,
         CASE WHEN count(loss) OVER w14 = 14 THEN avg(loss) OVER w14 END AS al,
         min(close) OVER w20 AS support, max(close) OVER w20 AS resistance,
         row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS recency,
         count(*) OVER (PARTITION BY symbol) AS bars
  FROM g
  WINDOW w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         w200 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 199 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
l AS (
  SELECT w.*, e.f - e.s AS macd, e.g AS macd_signal,
         CASE WHEN ag IS NOT NULL AND al IS NOT NULL AND al <> 0 THEN 100 - 100 / (1 + ag / al) ELSE 50.0 END AS rsi,
         CASE WHEN prev IS NULL OR prev = 0 THEN 0.0 ELSE (close - prev) / prev * 100 END AS chg
  FROM w JOIN e ON e.symbol = w.symbol AND e.n = w.bars
  WHERE recency = 1
),
summary AS (
  SELECT symbol, close AS price, sma20, sma50, sma200, rsi, chg AS change_pct, support, resistance, macd, macd_signal,
         CASE WHEN coalesce(close > sma20 AND close > sma50 AND close > sma200, false) THEN 'bullish'
              WHEN coalesce(close < sma20 AND close < sma50 AND close < sma200, false) THEN 'bearish'
              ELSE 'mixed' END AS trend,
         CASE WHEN macd > macd_signal THEN 'bullish' ELSE 'bearish' END AS momentum,
         CASE WHEN rsi >= 70 THEN 'overbought' WHEN rsi <= 30 THEN 'oversold' ELSE 'neutral' END AS rsi_signal
  FROM l
),
rounded AS (
  SELECT symbol, trend, momentum, rsi_signal,
         CAST(printf('%.2f', rsi) AS DOUBLE) AS rsi,
         round_even(change_pct * 100, 0) / 100 AS change_pct,
         CAST(printf('%.2f', support) AS DOUBLE) AS support,
         CAST(printf('%.2f', resistance) AS DOUBLE) AS resistance,
         CAST(printf('%.2f', price) AS DOUBLE) AS price,
         CAST(printf('%.2f', sma20) AS DOUBLE) AS sma20,
         CAST(printf('%.2f', sma50) AS DOUBLE) AS sma50,
         CAST(printf('%.2f', sma200) AS DOUBLE) AS sma200,
         CAST(printf('%.3f', macd) AS DOUBLE) AS macd,
         CAST(printf('%.3f', macd_signal) AS DOUBLE) AS macd_signal
  FROM summary
)"""

SUMMARIZE_SIGNALS_SQL = f"""
WITH RECURSIVE {SUMMARY_1Y}
SELECT symbol, trend, momentum, rsi, rsi_signal, change_pct, support, resistance, price,
       sma20, sma50, sma200, macd, macd_signal
FROM rounded
"""

SECTOR_MEMBERS = LIST_BULLETS + """,
members AS (SELECT DISTINCT symbol, regexp_extract(path, '^sector/(.+)\\.md$', 1) AS sector_list
            FROM bullets WHERE regexp_matches(path, '^sector/(.+)\\.md$'))"""

ATTACH_SECTORS_SQL = f"""
WITH RECURSIVE {SUMMARY_1Y}, {SECTOR_MEMBERS}
SELECT r.symbol, m.sector_list, r.trend, r.rsi_signal, r.price, r.change_pct
FROM rounded r LEFT JOIN members m ON m.symbol = r.symbol
"""

SECTOR_SIGNAL_BREADTH_SQL = f"""
WITH RECURSIVE {SUMMARY_1Y}, {SECTOR_MEMBERS}
SELECT m.sector_list, count(DISTINCT m.symbol) AS members, count(r.symbol) AS summarised,
       count(*) FILTER (WHERE r.trend = 'bullish') AS bullish,
       count(*) FILTER (WHERE r.trend = 'bearish') AS bearish,
       count(*) FILTER (WHERE r.trend = 'mixed') AS mixed,
       count(*) FILTER (WHERE r.rsi_signal = 'overbought') AS overbought,
       count(*) FILTER (WHERE r.rsi_signal = 'oversold') AS oversold,
       count(*) FILTER (WHERE r.momentum = 'bullish') AS momentum_bullish,
       avg(r.change_pct) AS avg_change_pct
FROM members m LEFT JOIN rounded r ON r.symbol = m.symbol
GROUP BY m.sector_list
"""

TECHNICAL_SCREENER_SQL = f"""
WITH RECURSIVE {SUMMARY_1Y}
SELECT symbol,
       CASE WHEN rsi <= 30 AND price > sma200 THEN 'oversold_uptrend' ELSE 'overbought_downtrend' END AS screen,
       rsi, price, sma200
FROM summary
WHERE (rsi <= 30 AND price > sma200) OR (rsi >= 70 AND price < sma200)
"""

PERIOD_RANGE_SQL = f"""
WITH {CLEAN_BARS},
as_of AS (SELECT max(ts) AS a FROM daily_bars),
periods(period) AS (VALUES ('1mo'), ('3mo'), ('6mo'), ('1y'), ('2y'), ('5y'), ('ytd'), ('max')),
tagged AS (
  SELECT bars.*, period FROM bars, as_of, periods
  WHERE ts <= a AND CASE period
      WHEN '1mo' THEN ts > a - INTERVAL 1 MONTH
      WHEN '3mo' THEN ts > a - INTERVAL 3 MONTH
      WHEN '6mo' THEN ts > a - INTERVAL 6 MONTH
      WHEN '1y' THEN ts > a - INTERVAL 1 YEAR
      WHEN '2y' THEN ts > a - INTERVAL 2 YEAR
      WHEN '5y' THEN ts > a - INTERVAL 5 YEAR
      WHEN 'ytd' THEN timezone('UTC', ts) >= date_trunc('year', timezone('UTC', a))
      ELSE true END
)
SELECT symbol, period, max(close) AS period_high, min(close) AS period_low, count(*) AS bars,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM tagged GROUP BY symbol, period
"""

RESAMPLE_DAILY_BARS_SQL = f"""
WITH {CLEAN_BARS},
tagged AS (
  SELECT *, '1wk' AS interval, date_trunc('week', timezone('UTC', ts)) AS bucket FROM bars
  UNION ALL
  SELECT *, '1mo' AS interval, date_trunc('month', timezone('UTC', ts)) AS bucket FROM bars
)
SELECT symbol, interval, bucket, arg_min_null(open, ts) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, ts) AS close, sum(volume) AS volume, count(*) AS bars
FROM tagged GROUP BY symbol, interval, bucket
"""

RSI_ZONE_CHANGES_SQL = f"""
WITH {CLEAN_BARS},
p AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS prev FROM bars),
g AS (
  SELECT symbol, ts,
         CASE WHEN prev IS NULL THEN NULL ELSE greatest(close - prev, 0.0) END AS gain,
         CASE WHEN prev IS NULL THEN NULL ELSE greatest(prev - close, 0.0) END AS loss
  FROM p
),
m AS (
  SELECT symbol, ts,
         CASE WHEN count(gain) OVER w = 14 THEN avg(gain) OVER w END AS ag,
         CASE WHEN count(loss) OVER w = 14 THEN avg(loss) OVER w END AS al
  FROM g WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
r AS (
  SELECT symbol, ts,
         CASE WHEN ag IS NOT NULL AND al IS NOT NULL AND al <> 0 THEN 100 - 100 / (1 + ag / al) ELSE 50.0 END AS rsi
  FROM m
),
z AS (
  SELECT *, CASE WHEN rsi >= 70 THEN 'overbought' WHEN rsi <= 30 THEN 'oversold' ELSE 'neutral' END AS zone FROM r
),
c AS (SELECT *, lag(zone) OVER (PARTITION BY symbol ORDER BY ts) AS prev_zone FROM z)
SELECT symbol, ts, prev_zone AS from_zone, zone AS to_zone, rsi FROM c
WHERE prev_zone IS NOT NULL AND prev_zone <> zone
"""

MA_CROSS_EVENTS_SQL = f"""
WITH {CLEAN_BARS},
s AS (
  SELECT symbol, ts,
         CASE WHEN count(close) OVER w50 = 50 THEN CAST(avg(CAST(close AS DECIMAL(18,8))) OVER w50 AS DOUBLE) END AS sma50,
         CASE WHEN count(close) OVER w200 = 200 THEN CAST(avg(CAST(close AS DECIMAL(18,8))) OVER w200 AS DOUBLE) END AS sma200
  FROM bars
  WINDOW w50 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         w200 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
),
l AS (SELECT *, lag(sma50) OVER w AS p50, lag(sma200) OVER w AS p200 FROM s
      WINDOW w AS (PARTITION BY symbol ORDER BY ts))
SELECT symbol, ts, CASE WHEN sma50 > sma200 THEN 'golden' ELSE 'death' END AS cross, sma50, sma200
FROM l
WHERE sma50 IS NOT NULL AND sma200 IS NOT NULL AND p50 IS NOT NULL AND p200 IS NOT NULL
  AND ((sma50 > sma200 AND p50 <= p200) OR (sma50 < sma200 AND p50 >= p200))
"""

VOLUME_ANOMALIES_SQL = f"""
WITH {CLEAN_BARS},
s AS (
  SELECT symbol, ts, volume,
         count(volume) OVER w AS n, avg(volume) OVER w AS mu, stddev_samp(volume) OVER w AS sd
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)
)
SELECT symbol, ts, volume, mu, (volume - mu) / sd AS z
FROM s WHERE volume IS NOT NULL AND n = 50 AND sd <> 0 AND (volume - mu) / sd >= 3
"""

TOP_MOVERS_DAILY_SQL = f"""
WITH {CLEAN_BARS},
p AS (SELECT symbol, ts, close, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS prev FROM bars),
c AS (SELECT symbol, ts, (close - prev) / prev * 100 AS change_pct FROM p WHERE prev IS NOT NULL AND prev <> 0),
s AS (SELECT *, CASE WHEN change_pct > 0 THEN 'gainer' ELSE 'loser' END AS side FROM c WHERE change_pct <> 0),
r AS (
  SELECT *, row_number() OVER (PARTITION BY ts, side
            ORDER BY CASE WHEN side = 'gainer' THEN -change_pct ELSE change_pct END, symbol) AS rank
  FROM s
)
SELECT ts, side, CAST(rank AS INTEGER) AS rank, symbol, change_pct FROM r WHERE rank <= 10
"""

NEW_PERIOD_HIGHS_SQL = f"""
WITH {CLEAN_BARS},
as_of AS (SELECT max(ts) AS a FROM daily_bars),
kept AS (SELECT bars.* FROM bars, as_of WHERE ts > a - INTERVAL 1 YEAR AND ts <= a),
g AS (SELECT symbol, arg_max(close, ts) AS last_close, max(ts) AS last_ts, max(close) AS hi, min(close) AS lo,
             count(*) AS n FROM kept GROUP BY symbol)
SELECT symbol, 'high' AS kind, last_ts AS ts, last_close AS close FROM g WHERE n >= 2 AND last_close >= hi
UNION ALL
SELECT symbol, 'low' AS kind, last_ts AS ts, last_close AS close FROM g WHERE n >= 2 AND last_close <= lo
"""

RISK_METRICS_SQL = f"""
WITH {CLEAN_BARS},
as_of AS (SELECT max(ts) AS a FROM daily_bars),
kept AS (SELECT bars.* FROM bars, as_of WHERE ts > a - INTERVAL 1 YEAR AND ts <= a),
r AS (
  SELECT symbol, ts, close,
         CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS r,
         1 - close / max(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dd
  FROM kept WINDOW w AS (PARTITION BY symbol ORDER BY ts)
),
g AS (SELECT symbol, count(r) AS n, avg(r) AS m, stddev_samp(r) AS sd, max(dd) AS mdd FROM r GROUP BY symbol)
SELECT symbol, n AS n_returns, m AS mean_return,
       CASE WHEN n >= 2 THEN sd * sqrt(252) END AS volatility,
       CASE WHEN n >= 2 AND sd <> 0 THEN m / sd * sqrt(252) END AS sharpe,
       coalesce(mdd, 0.0) AS max_drawdown
FROM g
"""

SECTOR_MEMBERSHIP_OVERLAP_SQL = f"""
WITH {LIST_BULLETS},
m AS (SELECT DISTINCT symbol, regexp_extract(path, '^sector/(.+)\\.md$', 1) AS sector_list
      FROM bullets WHERE regexp_matches(path, '^sector/(.+)\\.md$'))
SELECT a.sector_list AS sector_a, b.sector_list AS sector_b, count(*) AS shared
FROM m a JOIN m b ON a.symbol = b.symbol AND a.sector_list < b.sector_list
GROUP BY 1, 2
"""

LATEST_LOADS = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY load_seq DESC) AS rn FROM daily_bars
),
latest AS (
  SELECT symbol, ts,
         CASE WHEN (lower(CAST(open AS VARCHAR)) LIKE '%nan') THEN NULL ELSE open END AS open,
         CASE WHEN (lower(CAST(high AS VARCHAR)) LIKE '%nan') THEN NULL ELSE high END AS high,
         CASE WHEN (lower(CAST(low AS VARCHAR)) LIKE '%nan') THEN NULL ELSE low END AS low,
         CASE WHEN (lower(CAST(close AS VARCHAR)) LIKE '%nan') THEN NULL ELSE close END AS close,
         volume, exchange, load_seq, loaded_at
  FROM ranked WHERE rn = 1
)"""

INGEST_DAILY_BARS_SQL = f"""
WITH {LATEST_LOADS}
SELECT symbol, ts, open, high, low, close, volume,
       coalesce(open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
                AND low <= least(open, close) AND high >= greatest(open, close), false) AS ohlc_ok
FROM latest WHERE close IS NOT NULL
"""

UPSERT_DAILY_BARS_SQL = f"""
WITH {LATEST_LOADS}
SELECT symbol, ts, open, high, low, close, volume, exchange, load_seq, loaded_at FROM latest
"""

STREAM_LATEST_QUOTES_SQL = """
WITH u AS (SELECT DISTINCT * FROM trade_ticks)
SELECT symbol,
       arg_max(ts, (ts, seq)) FILTER (WHERE price IS NOT NULL) AS last_ts,
       arg_max(seq, (ts, seq)) FILTER (WHERE price IS NOT NULL) AS last_seq,
       arg_max(price, (ts, seq)) FILTER (WHERE price IS NOT NULL) AS last_price,
       count(*) AS trades, sum(size) AS volume
FROM u GROUP BY symbol
"""

STREAM_INTRADAY_VWAP_SQL = """
WITH u AS (SELECT DISTINCT * FROM trade_ticks WHERE price IS NOT NULL AND size <> 0)
SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS session, sum(price * size) / sum(size) AS vwap,
       sum(size) AS volume, count(*) AS trades, min(ts) AS first_ts, max(ts) AS last_ts
FROM u GROUP BY 1, 2
"""

STREAM_CLEAN_TICKS_SQL = """
WITH u AS (SELECT DISTINCT * FROM trade_ticks WHERE price IS NOT NULL AND size > 0)
SELECT symbol, ts, seq, price, size, recv_ts,
       CAST(floor((epoch_us(recv_ts) - epoch_us(ts)) / 1000) AS BIGINT) AS delay_ms
FROM u
"""

STREAM_TICK_BARS_SQL = """
WITH u AS (SELECT DISTINCT * FROM trade_ticks WHERE price IS NOT NULL),
b AS (SELECT *, to_timestamp(floor(epoch(ts) / 60) * 60) AS bucket FROM u)
SELECT symbol, bucket, arg_min(price, seq) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, seq) AS close, sum(size) AS volume, count(*) AS trades
FROM b GROUP BY symbol, bucket
"""

# A JSON value's kind, read as the provider's record: NULL when absent.
LOAD_COMPANY_FUNDAMENTALS_SQL = """
WITH latest AS (
  SELECT symbol, max(fetched_at) AS fetched_at, arg_max(info_json, fetched_at) AS j FROM company_info GROUP BY symbol
),
v AS (
  SELECT *, coalesce(json_valid(j) AND starts_with(ltrim(j), '{') AND ends_with(rtrim(j), '}'), false) AS ok FROM latest
)
SELECT symbol, fetched_at,
  CASE WHEN ok AND json_type(j, '$.marketCap') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.marketCap') AS BIGINT)
       WHEN ok AND json_type(j, '$.marketCap') = 'DOUBLE' AND CAST(json_extract(j, '$.marketCap') AS DOUBLE)
            = floor(CAST(json_extract(j, '$.marketCap') AS DOUBLE)) THEN CAST(CAST(json_extract(j, '$.marketCap') AS DOUBLE) AS BIGINT)
  END AS market_cap,
  CASE WHEN ok AND json_type(j, '$.trailingPE') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.trailingPE') AS DOUBLE) END AS pe_ratio,
  CASE WHEN ok AND json_type(j, '$.priceToBook') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.priceToBook') AS DOUBLE) END AS pb_ratio,
  CASE WHEN ok AND json_type(j, '$.returnOnEquity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.returnOnEquity') AS DOUBLE) END AS roe,
  CASE WHEN ok AND json_type(j, '$.returnOnAssets') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.returnOnAssets') AS DOUBLE) END AS roa,
  CASE WHEN ok AND json_type(j, '$.trailingEps') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.trailingEps') AS DOUBLE) END AS eps,
  CASE WHEN ok AND json_type(j, '$.bookValue') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.bookValue') AS DOUBLE) END AS book_value,
  CASE WHEN ok AND json_type(j, '$.debtToEquity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.debtToEquity') AS DOUBLE) END AS debt_to_equity,
  CASE WHEN ok AND json_type(j, '$.currentRatio') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.currentRatio') AS DOUBLE) END AS current_ratio,
  CASE WHEN ok AND json_type(j, '$.dividendYield') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.dividendYield') AS DOUBLE) END AS dividend_yield,
  CASE WHEN ok AND json_type(j, '$.profitMargins') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.profitMargins') AS DOUBLE) END AS profit_margin,
  CASE WHEN ok AND json_type(j, '$.operatingMargins') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.operatingMargins') AS DOUBLE) END AS operating_margin,
  CASE WHEN ok AND json_type(j, '$.fiftyTwoWeekHigh') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.fiftyTwoWeekHigh') AS DOUBLE) END AS fifty_two_week_high,
  CASE WHEN ok AND json_type(j, '$.fiftyTwoWeekLow') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.fiftyTwoWeekLow') AS DOUBLE) END AS fifty_two_week_low,
  CASE WHEN NOT ok THEN NULL WHEN json_type(j, '$.longName') IS NULL THEN upper(symbol)
       WHEN json_type(j, '$.longName') = 'VARCHAR' THEN json_extract_string(j, '$.longName') END AS company_name,
  CASE WHEN ok AND json_type(j, '$.sector') = 'VARCHAR' THEN json_extract_string(j, '$.sector') END AS sector,
  CASE WHEN ok AND json_type(j, '$.industry') = 'VARCHAR' THEN json_extract_string(j, '$.industry') END AS industry,
  CASE WHEN NOT ok THEN 'info record is not a valid JSON object' END AS error
FROM v
"""

UNIVERSE_COVERAGE_REPORT_SQL = f"""
WITH {LIST_BULLETS}, {LATEST_LOADS},
listed AS (SELECT DISTINCT symbol FROM bullets WHERE regexp_matches(path, '^symbols-(.+)\\.md$')),
sectors AS (SELECT symbol, count(DISTINCT regexp_extract(path, '^sector/(.+)\\.md$', 1)) AS n
            FROM bullets WHERE regexp_matches(path, '^sector/(.+)\\.md$') GROUP BY symbol),
bars AS (SELECT symbol, count(close) AS bar_count FROM latest GROUP BY symbol),
info AS (SELECT symbol, bool_or(coalesce(json_valid(info_json) AND starts_with(ltrim(info_json), '{{')
                                         AND ends_with(rtrim(info_json), '}}'), false)) AS ok
         FROM company_info GROUP BY symbol),
everyone AS (SELECT symbol FROM listed UNION SELECT symbol FROM bars)
SELECT e.symbol, e.symbol IN (SELECT symbol FROM listed) AS listed,
       coalesce(b.bar_count, 0) AS bar_count, coalesce(i.ok, false) AS has_info, coalesce(s.n, 0) AS sector_count
FROM everyone e LEFT JOIN bars b USING (symbol) LEFT JOIN info i USING (symbol) LEFT JOIN sectors s USING (symbol)
"""

BAR_QUALITY_REPORT_SQL = """
WITH raw AS (SELECT symbol, count(*) AS rows FROM daily_bars GROUP BY symbol),
dist AS (SELECT symbol, count(*) AS d FROM (SELECT DISTINCT * FROM daily_bars) GROUP BY symbol),
keyed AS (
  SELECT symbol, ts, count(DISTINCT load_seq) AS loads,
         arg_max(open, load_seq) AS open, arg_max(high, load_seq) AS high, arg_max(low, load_seq) AS low,
         arg_max(close, load_seq) AS close, arg_max_null(volume, load_seq) AS volume,
         arg_max(loaded_at, load_seq) AS loaded_at
  FROM daily_bars GROUP BY symbol, ts
),
flags AS (
  SELECT *,
    close IS NULL OR (lower(CAST(close AS VARCHAR)) LIKE '%nan') AS missing_close,
    coalesce(close = 0 AND NOT (lower(CAST(close AS VARCHAR)) LIKE '%nan'), false) AS zero_close,
    coalesce((lower(CAST(open AS VARCHAR)) LIKE '%nan') OR (lower(CAST(high AS VARCHAR)) LIKE '%nan')
          OR (lower(CAST(low AS VARCHAR)) LIKE '%nan') OR (lower(CAST(close AS VARCHAR)) LIKE '%nan'), false) AS nan_prices,
    coalesce(high < low AND NOT (lower(CAST(high AS VARCHAR)) LIKE '%nan') AND NOT (lower(CAST(low AS VARCHAR)) LIKE '%nan'), false) AS inverted,
    volume IS NULL AS missing_volume,
    loaded_at > ts + INTERVAL 3 DAY AS late
  FROM keyed
),
rep AS (
  SELECT symbol, count(*) FILTER (WHERE loads > 1) AS corrected_keys, count(*) AS bars,
         count(*) FILTER (WHERE missing_close) AS missing_close, count(*) FILTER (WHERE zero_close) AS zero_close,
         count(*) FILTER (WHERE nan_prices) AS nan_prices, count(*) FILTER (WHERE inverted) AS inverted,
         count(*) FILTER (WHERE missing_volume) AS missing_volume, count(*) FILTER (WHERE late) AS late_loads,
         min(ts) AS first_ts, max(ts) AS last_ts
  FROM flags GROUP BY symbol
),
calendar AS (SELECT DISTINCT ts FROM daily_bars),
gaps AS (
  SELECT r.symbol, count(*) AS gaps FROM rep r JOIN calendar c ON c.ts > r.first_ts AND c.ts < r.last_ts
  WHERE NOT EXISTS (SELECT 1 FROM keyed k WHERE k.symbol = r.symbol AND k.ts = c.ts)
  GROUP BY r.symbol
)
SELECT rep.symbol, raw.rows, raw.rows - dist.d AS repeated_rows, corrected_keys, bars, missing_close, zero_close,
       nan_prices, inverted, missing_volume, late_loads, first_ts, last_ts, coalesce(gaps.gaps, 0) AS gaps
FROM rep JOIN raw USING (symbol) JOIN dist USING (symbol) LEFT JOIN gaps USING (symbol)
"""

BETA_TO_MARKET_SQL = f"""
WITH {CLEAN_BARS},
as_of AS (SELECT max(ts) AS a FROM daily_bars),
kept AS (SELECT bars.* FROM bars, as_of WHERE ts > a - INTERVAL 1 YEAR AND ts <= a),
r AS (SELECT symbol, ts, CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS r
      FROM kept WINDOW w AS (PARTITION BY symbol ORDER BY ts)),
rr AS (SELECT * FROM r WHERE r IS NOT NULL),
m AS (SELECT ts, avg(r) AS m FROM rr GROUP BY ts),
j AS (SELECT rr.symbol, rr.r, m.m FROM rr JOIN m USING (ts))
SELECT symbol, CASE WHEN var_samp(m) <> 0 THEN covar_samp(r, m) / var_samp(m) END AS beta,
       corr(r, m) AS corr, count(*) AS n
FROM j GROUP BY symbol HAVING count(*) >= 20
"""

TREND_SLOPE_SQL = f"""
WITH {CLEAN_BARS},
r AS (SELECT symbol, close, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS recency FROM bars),
t AS (SELECT symbol, close, 51 - recency AS x FROM r WHERE recency <= 50),
g AS (SELECT symbol, count(*) AS n, min(close) AS lo,
             regr_slope(ln(CASE WHEN close > 0 THEN close END), x) AS slope,
             corr(x, ln(CASE WHEN close > 0 THEN close END)) AS rho FROM t GROUP BY symbol)
SELECT symbol, slope, slope * 252 AS annual_slope, rho * rho AS r2 FROM g WHERE n = 50 AND lo > 0
"""

RETURN_ANOMALIES_SQL = f"""
WITH {CLEAN_BARS},
p AS (SELECT symbol, ts, CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS r
      FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY ts)),
s AS (SELECT *, count(r) OVER w AS n, avg(r) OVER w AS mu, stddev_samp(r) OVER w AS sd
      FROM p WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING))
SELECT symbol, ts, r, (r - mu) / sd AS z FROM s
WHERE r IS NOT NULL AND n = 60 AND sd <> 0 AND abs((r - mu) / sd) >= 4
"""

BOLLINGER_SQUEEZE_SQL = f"""
WITH {CLEAN_BARS},
b AS (
  SELECT symbol, ts,
         CASE WHEN count(close) OVER w = 20 THEN CAST(avg(CAST(close AS DECIMAL(18,8))) OVER w AS DOUBLE) END AS mid,
         CASE WHEN count(close) OVER w = 20 THEN stddev_samp(close) OVER w END AS sd
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
wd AS (SELECT symbol, ts, CASE WHEN mid <> 0 THEN ((mid + 2 * sd) - (mid - 2 * sd)) / mid END AS width FROM b),
m AS (SELECT *, count(width) OVER w AS n, min(width) OVER w AS lo
      FROM wd WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 119 PRECEDING AND CURRENT ROW))
SELECT symbol, ts, width FROM m WHERE width IS NOT NULL AND n = 120 AND width <= lo
"""

FUNDAMENTALS_SCREEN_SQL = f"""
WITH RECURSIVE {SUMMARY_1Y},
funds AS ({LOAD_COMPANY_FUNDAMENTALS_SQL})
SELECT f.symbol, f.company_name, f.pe_ratio, f.roe, f.debt_to_equity, r.trend
FROM funds f JOIN rounded r ON r.symbol = f.symbol
WHERE f.pe_ratio > 0 AND f.pe_ratio <= 25 AND f.roe >= 0.15 AND f.debt_to_equity <= 100 AND r.trend = 'bullish'
"""

VALUATION_RANK_IN_SECTOR_SQL = f"""
WITH {SECTOR_MEMBERS},
funds AS ({LOAD_COMPANY_FUNDAMENTALS_SQL}),
rows AS (SELECT m.sector_list, m.symbol, f.pe_ratio FROM members m JOIN funds f ON f.symbol = m.symbol
         WHERE f.pe_ratio IS NOT NULL AND f.pe_ratio > 0),
ranked AS (SELECT *, rank() OVER (PARTITION BY sector_list ORDER BY pe_ratio) AS pe_rank,
                  count(*) OVER (PARTITION BY sector_list) AS n FROM rows)
SELECT sector_list, symbol, pe_ratio, pe_rank, n,
       CASE WHEN n = 1 THEN 0.0 ELSE (pe_rank - 1) / (n - 1) END AS pe_pct
FROM ranked
"""

SECTOR_FUNDAMENTALS_MEDIANS_SQL = f"""
WITH {SECTOR_MEMBERS},
funds AS ({LOAD_COMPANY_FUNDAMENTALS_SQL})
SELECT m.sector_list,
       median(f.pe_ratio) AS median_pe, count(f.pe_ratio) AS pe_n,
       median(f.roe) AS median_roe, count(f.roe) AS roe_n,
       median(f.debt_to_equity) AS median_de, count(f.debt_to_equity) AS de_n
FROM members m LEFT JOIN funds f ON f.symbol = m.symbol
GROUP BY m.sector_list
"""

RISK_RANK_IN_SECTOR_SQL = f"""
WITH {SECTOR_MEMBERS},
risk AS ({RISK_METRICS_SQL}),
rows AS (SELECT m.sector_list, m.symbol, r.sharpe, r.volatility FROM members m JOIN risk r ON r.symbol = m.symbol
         WHERE r.sharpe IS NOT NULL)
SELECT sector_list, symbol, sharpe, volatility,
       rank() OVER (PARTITION BY sector_list ORDER BY sharpe DESC) AS sharpe_rank,
       count(*) OVER (PARTITION BY sector_list) AS n
FROM rows
"""

RETURN_CORRELATIONS_SQL = f"""
WITH {CLEAN_BARS}, {SECTOR_MEMBERS},
as_of AS (SELECT max(ts) AS a FROM daily_bars),
kept AS (SELECT bars.* FROM bars, as_of WHERE ts > a - INTERVAL 1 YEAR AND ts <= a),
r AS (SELECT symbol, ts, CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS r
      FROM kept WINDOW w AS (PARTITION BY symbol ORDER BY ts)),
mr AS (SELECT m.sector_list, r.symbol, r.ts, r.r FROM r JOIN members m ON m.symbol = r.symbol WHERE r.r IS NOT NULL)
SELECT a.sector_list, a.symbol AS symbol_a, b.symbol AS symbol_b,
       CASE WHEN var_samp(a.r) > 0 AND var_samp(b.r) > 0 THEN corr(a.r, b.r) END AS corr, count(*) AS n
FROM mr a JOIN mr b ON a.sector_list = b.sector_list AND a.ts = b.ts AND a.symbol < b.symbol
GROUP BY 1, 2, 3 HAVING count(*) >= 20
"""

# Every indicator on every clean bar: windows plus the EMA recurrence with its signal line.
COMPUTE_INDICATORS_SQL = f"""
WITH RECURSIVE {CLEAN_BARS},
b AS (SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n FROM bars),
e(symbol, n, f, s, g) AS (
  SELECT symbol, n, close, close, close - close FROM b WHERE n = 1
  UNION ALL
  SELECT b.symbol, b.n,
         e.f + (CAST(2 AS DOUBLE) / 13) * (b.close - e.f),
         e.s + (CAST(2 AS DOUBLE) / 27) * (b.close - e.s),
         e.g + (CAST(2 AS DOUBLE) / 10) * (((e.f + (CAST(2 AS DOUBLE) / 13) * (b.close - e.f))
                                           - (e.s + (CAST(2 AS DOUBLE) / 27) * (b.close - e.s))) - e.g)
  FROM e JOIN b ON b.symbol = e.symbol AND b.n = e.n + 1
),
p AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS prev,
             row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n FROM bars),
g AS (
  SELECT *,
         CASE WHEN prev IS NULL THEN NULL ELSE greatest(close - prev, 0.0) END AS gain,
         CASE WHEN prev IS NULL THEN NULL ELSE greatest(prev - close, 0.0) END AS loss,
         greatest(coalesce(high - low, abs(high - prev), abs(low - prev)),
                  coalesce(abs(high - prev), high - low, abs(low - prev)),
                  coalesce(abs(low - prev), high - low, abs(high - prev))) AS tr
  FROM p
),
w AS (
  SELECT symbol, ts, n, open, high, low, close, volume,
         CASE WHEN count(close) OVER w20 = 20 THEN CAST(avg(CAST(close AS DECIMAL(18,8))) OVER w20 AS DOUBLE) END AS sma20,
         CASE WHEN count(close) OVER w50 = 50 THEN CAST(avg(CAST(close AS DECIMAL(18,8))) OVER w50 AS DOUBLE) END AS sma50,
         CASE WHEN count(close) OVER w100 = 100 THEN CAST(avg(CAST(close AS DECIMAL(18,8))) OVER w100 AS DOUBLE) END AS sma100,
         CASE WHEN count(close) OVER w200 = 200 THEN CAST(avg(CAST(close AS DECIMAL(18,8))) OVER w200 AS DOUBLE) END AS sma200,
         CASE WHEN count(gain) OVER w14 = 14 THEN avg(gain) OVER w14 END AS ag,
         CASE WHEN count(loss) OVER w14 = 14 THEN avg(loss) OVER w14 END AS al,
         CASE WHEN count(close) OVER w20 = 20 THEN stddev_samp(close) OVER w20 END AS sd,
         CASE WHEN count(tr) OVER w14 = 14 THEN avg(tr) OVER w14 END AS atr,
         CASE WHEN count(volume) OVER w20 = 20 THEN avg(volume) OVER w20 END AS vol_ma20,
         CASE WHEN count(volume) OVER w50 = 50 THEN avg(volume) OVER w50 END AS vol_ma50
  FROM g
  WINDOW w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         w100 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 99 PRECEDING AND CURRENT ROW),
         w200 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 199 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT w.symbol, w.ts, open, high, low, close, volume, sma20, sma50, sma100, sma200,
       CASE WHEN ag IS NOT NULL AND al IS NOT NULL AND al <> 0 THEN 100 - 100 / (1 + ag / al) ELSE 50.0 END AS rsi,
       e.f - e.s AS macd, e.g AS macd_signal, (e.f - e.s) - e.g AS macd_hist,
       sma20 AS bb_middle, sma20 + 2 * sd AS bb_upper, sma20 - 2 * sd AS bb_lower,
       atr, vol_ma20, vol_ma50, coalesce(close > sma20, false) AS trigger
FROM w JOIN e ON e.symbol = w.symbol AND e.n = w.n
"""

MACD_CROSS_EVENTS_SQL = f"""
WITH RECURSIVE {CLEAN_BARS},
b AS (SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n FROM bars),
e(symbol, n, ts, f, s, g) AS (
  SELECT symbol, n, ts, close, close, close - close FROM b WHERE n = 1
  UNION ALL
  SELECT b.symbol, b.n, b.ts,
         e.f + (CAST(2 AS DOUBLE) / 13) * (b.close - e.f),
         e.s + (CAST(2 AS DOUBLE) / 27) * (b.close - e.s),
         e.g + (CAST(2 AS DOUBLE) / 10) * (((e.f + (CAST(2 AS DOUBLE) / 13) * (b.close - e.f))
                                           - (e.s + (CAST(2 AS DOUBLE) / 27) * (b.close - e.s))) - e.g)
  FROM e JOIN b ON b.symbol = e.symbol AND b.n = e.n + 1
),
m AS (SELECT symbol, ts, f - s AS macd, g AS macd_signal,
             CASE WHEN f - s > g THEN 'bullish' ELSE 'bearish' END AS momentum FROM e),
c AS (SELECT *, lag(momentum) OVER (PARTITION BY symbol ORDER BY ts) AS prev FROM m)
SELECT symbol, ts, momentum, macd, macd_signal FROM c WHERE prev IS NOT NULL AND prev <> momentum
"""

BUILD_CHART_SERIES_SQL = f"""
WITH {CLEAN_BARS},
as_of AS (SELECT max(ts) AS a FROM daily_bars),
kept AS (SELECT bars.* FROM bars, as_of WHERE ts > a - INTERVAL 1 YEAR AND ts <= a),
w AS (
  SELECT symbol, ts, close, volume,
         CASE WHEN count(close) OVER w20 = 20 THEN CAST(avg(CAST(close AS DECIMAL(18,8))) OVER w20 AS DOUBLE) END AS sma20,
         CASE WHEN count(close) OVER w50 = 50 THEN CAST(avg(CAST(close AS DECIMAL(18,8))) OVER w50 AS DOUBLE) END AS sma50,
         CASE WHEN count(close) OVER w200 = 200 THEN CAST(avg(CAST(close AS DECIMAL(18,8))) OVER w200 AS DOUBLE) END AS sma200,
         CASE WHEN count(close) OVER w20 = 20 THEN stddev_samp(close) OVER w20 END AS sd
  FROM kept
  WINDOW w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         w200 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
),
long AS (
  SELECT symbol, ts, 'price' AS panel, 'close' AS series, close AS value FROM w
  UNION ALL SELECT symbol, ts, 'price', 'sma20', sma20 FROM w
  UNION ALL SELECT symbol, ts, 'price', 'sma50', sma50 FROM w
  UNION ALL SELECT symbol, ts, 'price', 'sma200', sma200 FROM w
  UNION ALL SELECT symbol, ts, 'price', 'bb_upper', sma20 + 2 * sd FROM w
  UNION ALL SELECT symbol, ts, 'price', 'bb_lower', sma20 - 2 * sd FROM w
  UNION ALL SELECT symbol, ts, 'volume', 'volume', CAST(volume AS DOUBLE) FROM w
)
SELECT symbol, ts, panel, series, value,
       replace(replace(symbol, '.', '_'), '/', '_') || '_1y_1d.png' AS chart_name
FROM long
"""

INTRADAY_INDICATORS_SQL = f"""
WITH RECURSIVE
u AS (SELECT DISTINCT * FROM trade_ticks WHERE price IS NOT NULL),
bars AS (
  SELECT symbol, to_timestamp(floor(epoch(ts) / 300) * 300) AS bucket,
         arg_max(price, seq) AS close
  FROM u GROUP BY 1, 2
),
b AS (SELECT symbol, bucket, close, row_number() OVER (PARTITION BY symbol ORDER BY bucket) AS n FROM bars),
e(symbol, n, f, s, g) AS (
  SELECT symbol, n, close, close, close - close FROM b WHERE n = 1
  UNION ALL
  SELECT b.symbol, b.n,
         e.f + (CAST(2 AS DOUBLE) / 13) * (b.close - e.f),
         e.s + (CAST(2 AS DOUBLE) / 27) * (b.close - e.s),
         e.g + (CAST(2 AS DOUBLE) / 10) * (((e.f + (CAST(2 AS DOUBLE) / 13) * (b.close - e.f))
                                           - (e.s + (CAST(2 AS DOUBLE) / 27) * (b.close - e.s))) - e.g)
  FROM e JOIN b ON b.symbol = e.symbol AND b.n = e.n + 1
),
p AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY bucket) AS prev FROM b),
g AS (SELECT *, CASE WHEN prev IS NULL THEN NULL ELSE greatest(close - prev, 0.0) END AS gain,
                CASE WHEN prev IS NULL THEN NULL ELSE greatest(prev - close, 0.0) END AS loss FROM p),
w AS (
  SELECT symbol, bucket, n, close,
         CASE WHEN count(close) OVER w20 = 20 THEN CAST(avg(CAST(close AS DECIMAL(18,8))) OVER w20 AS DOUBLE) END AS sma20,
         CASE WHEN count(close) OVER w20 = 20 THEN stddev_samp(close) OVER w20 END AS sd,
         CASE WHEN count(gain) OVER w14 = 14 THEN avg(gain) OVER w14 END AS ag,
         CASE WHEN count(loss) OVER w14 = 14 THEN avg(loss) OVER w14 END AS al
  FROM g
  WINDOW w20 AS (PARTITION BY symbol ORDER BY bucket ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY symbol ORDER BY bucket ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT w.symbol, bucket, close, sma20,
       CASE WHEN ag IS NOT NULL AND al IS NOT NULL AND al <> 0 THEN 100 - 100 / (1 + ag / al) ELSE 50.0 END AS rsi,
       e.f - e.s AS macd, e.g AS macd_signal, sma20 + 2 * sd AS bb_upper, sma20 - 2 * sd AS bb_lower,
       coalesce(close > sma20, false) AS trigger
FROM w JOIN e ON e.symbol = w.symbol AND e.n = w.n
"""

SERVE_ANALYSIS_REQUESTS_SQL = f"""
WITH RECURSIVE {CLEAN_BARS},
as_of AS (SELECT max(ts) AS a FROM daily_bars),
req AS (SELECT request_id, any_value(symbol) AS symbol, any_value(period) AS period, any_value(interval) AS interval
        FROM analysis_requests GROUP BY request_id),
n AS (SELECT request_id, upper(trim(symbol)) AS symbol_norm, coalesce(period, '1y') AS period, interval FROM req),
v AS (
  SELECT *,
    coalesce(symbol_norm IS NULL OR symbol_norm = '' OR contains(symbol_norm, '/')
      OR NOT coalesce((regexp_matches(period, '^[0-9]+(d|mo|y)$')
                       AND TRY_CAST(regexp_extract(period, '^([0-9]+)', 1) AS BIGINT) >= 1) OR period IN ('ytd', 'max'), false)
      OR NOT coalesce((regexp_matches(interval, '^[0-9]+(m|h)$')
                       AND TRY_CAST(regexp_extract(interval, '^([0-9]+)', 1) AS BIGINT) >= 1)
                      OR interval IN ('1d', '1wk', '1mo', '3mo'), false), true) AS bad
  FROM n
),
keys AS (SELECT DISTINCT symbol_norm, period, interval, symbol_norm || '|' || period || '|' || interval AS k
         FROM v WHERE NOT bad AND interval IN ('1d', '1wk', '1mo', '3mo')),
kb AS (
  SELECT keys.k, keys.interval, bars.ts, bars.close
  FROM keys JOIN bars ON bars.symbol = keys.symbol_norm CROSS JOIN as_of
  WHERE bars.ts <= a AND CASE
    WHEN keys.period = 'max' THEN true
    WHEN keys.period = 'ytd' THEN timezone('UTC', bars.ts) >= date_trunc('year', timezone('UTC', a))
    WHEN keys.period LIKE '%mo' THEN bars.ts > a - to_months(CAST(regexp_extract(keys.period, '^([0-9]+)', 1) AS INTEGER))
    WHEN keys.period LIKE '%y' THEN bars.ts > a - to_years(CAST(regexp_extract(keys.period, '^([0-9]+)', 1) AS INTEGER))
    ELSE bars.ts > a - to_days(CAST(regexp_extract(keys.period, '^([0-9]+)', 1) AS INTEGER)) END
),
rs AS (SELECT k, ts, close, CASE interval WHEN '1d' THEN timezone('UTC', ts)
                                  WHEN '1wk' THEN date_trunc('week', timezone('UTC', ts))
                                  WHEN '1mo' THEN date_trunc('month', timezone('UTC', ts))
                                  ELSE date_trunc('quarter', timezone('UTC', ts)) END AS bucket
       FROM kb),
rb AS (SELECT k, bucket AS ts, arg_max(close, ts) AS close FROM rs GROUP BY k, bucket),
b AS (SELECT k, ts, close, row_number() OVER (PARTITION BY k ORDER BY ts) AS n FROM rb),
e(k, n, f, s, g) AS (
  SELECT k, n, close, close, close - close FROM b WHERE n = 1
  UNION ALL
  SELECT b.k, b.n,
         e.f + (CAST(2 AS DOUBLE) / 13) * (b.close - e.f),
         e.s + (CAST(2 AS DOUBLE) / 27) * (b.close - e.s),
         e.g + (CAST(2 AS DOUBLE) / 10) * (((e.f + (CAST(2 AS DOUBLE) / 13) * (b.close - e.f))
                                           - (e.s + (CAST(2 AS DOUBLE) / 27) * (b.close - e.s))) - e.g)
  FROM e JOIN b ON b.k = e.k AND b.n = e.n + 1
),
p AS (SELECT *, lag(close) OVER (PARTITION BY k ORDER BY ts) AS prev FROM rb),
g AS (SELECT *, CASE WHEN prev IS NULL THEN NULL ELSE greatest(close - prev, 0.0) END AS gain,
                CASE WHEN prev IS NULL THEN NULL ELSE greatest(prev - close, 0.0) END AS loss FROM p),
w AS (
  SELECT k, ts, close, prev,
         CASE WHEN count(close) OVER w20 = 20 THEN CAST(avg(CAST(close AS DECIMAL(18,8))) OVER w20 AS DOUBLE) END AS sma20,
         CASE WHEN count(close) OVER w50 = 50 THEN CAST(avg(CAST(close AS DECIMAL(18,8))) OVER w50 AS DOUBLE) END AS sma50,
         CASE WHEN count(close) OVER w200 = 200 THEN CAST(avg(CAST(close AS DECIMAL(18,8))) OVER w200 AS DOUBLE) END AS sma200,
         CASE WHEN count(gain) OVER w14 = 14 THEN avg(gain) OVER w14 END AS ag,
         CASE WHEN count(loss) OVER w14 = 14 THEN avg(loss) OVER w14 END AS al,
         row_number() OVER (PARTITION BY k ORDER BY ts DESC) AS recency,
         count(*) OVER (PARTITION BY k) AS bars
  FROM g
  WINDOW w20 AS (PARTITION BY k ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY k ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         w200 AS (PARTITION BY k ORDER BY ts ROWS BETWEEN 199 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY k ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
s AS (
  SELECT w.k, close AS price, sma20, sma50, sma200, e.f - e.s AS macd, e.g AS macd_signal,
         CASE WHEN ag IS NOT NULL AND al IS NOT NULL AND al <> 0 THEN 100 - 100 / (1 + ag / al) ELSE 50.0 END AS rsi,
         CASE WHEN prev IS NULL OR prev = 0 THEN 0.0 ELSE (close - prev) / prev * 100 END AS change_pct
  FROM w JOIN e ON e.k = w.k AND e.n = w.bars WHERE recency = 1
),
out AS (
  SELECT v.request_id, v.symbol_norm, v.period, v.interval,
         CASE WHEN v.bad THEN 'bad_argument'
              WHEN v.interval NOT IN ('1d', '1wk', '1mo', '3mo') OR s.k IS NULL THEN 'no_data' ELSE 'ok' END AS status,
         s.*
  FROM v LEFT JOIN s ON s.k = v.symbol_norm || '|' || v.period || '|' || v.interval AND NOT v.bad
)
SELECT request_id, symbol_norm, period, interval, status,
       CASE WHEN status = 'ok' THEN
         CASE WHEN coalesce(price > sma20 AND price > sma50 AND price > sma200, false) THEN 'bullish'
              WHEN coalesce(price < sma20 AND price < sma50 AND price < sma200, false) THEN 'bearish'
              ELSE 'mixed' END END AS trend,
       CASE WHEN status = 'ok' THEN CASE WHEN macd > macd_signal THEN 'bullish' ELSE 'bearish' END END AS momentum,
       CASE WHEN status = 'ok' THEN
         CASE WHEN rsi >= 70 THEN 'overbought' WHEN rsi <= 30 THEN 'oversold' ELSE 'neutral' END END AS rsi_signal,
       CASE WHEN status = 'ok' THEN rsi END AS rsi,
       CASE WHEN status = 'ok' THEN price END AS price,
       CASE WHEN status = 'ok' THEN change_pct END AS change_pct
FROM out
"""

INGEST_BAR_TEXT_SQL = r"""
WITH lines AS (SELECT DISTINCT symbol, date, open, high, low, close, volume, source_file FROM bar_text_rows),
t AS (
  SELECT *,
    regexp_replace(date, '^\s+|\s+$', '', 'g') AS d,
    regexp_replace(open, '^\s+|\s+$', '', 'g') AS o,
    regexp_replace(high, '^\s+|\s+$', '', 'g') AS h,
    regexp_replace(low, '^\s+|\s+$', '', 'g') AS l,
    regexp_replace(close, '^\s+|\s+$', '', 'g') AS c,
    regexp_replace(volume, '^\s+|\s+$', '', 'g') AS v
  FROM lines
),
p AS (
  SELECT symbol, source_file, date, open, high, low, close, volume,
    CASE WHEN regexp_matches(d, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?\s*(Z|[+-][0-9]{2}:?[0-9]{2})?)?$')
         THEN CAST(TRY_CAST(substr(d, 1, 10) AS DATE) AS TIMESTAMP) END AS ts,
    CASE WHEN regexp_matches(o, '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(o AS DOUBLE) END AS o2,
    CASE WHEN regexp_matches(h, '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(h AS DOUBLE) END AS h2,
    CASE WHEN regexp_matches(l, '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(l AS DOUBLE) END AS l2,
    CASE WHEN regexp_matches(c, '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(c AS DOUBLE) END AS c2,
    CASE WHEN regexp_matches(v, '^-?[0-9]+(\.0*)?$') THEN TRY_CAST(regexp_extract(v, '^(-?[0-9]+)', 1) AS BIGINT) END AS v2
  FROM t
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY
      coalesce(date, '') DESC, coalesce(open, '') DESC, coalesce(high, '') DESC, coalesce(low, '') DESC,
      coalesce(close, '') DESC, coalesce(volume, '') DESC, coalesce(source_file, '') DESC) AS rn
  FROM p WHERE ts IS NOT NULL
)
SELECT symbol, ts, o2 AS open, h2 AS high, l2 AS low, c2 AS close, v2 AS volume, source_file
FROM ranked WHERE rn = 1
"""

# Provider key of each fundamental, in report order, and the ones shown rounded.
FUNDAMENTAL_KEYS = (
    ("market_cap", "marketCap"), ("pe_ratio", "trailingPE"), ("pb_ratio", "priceToBook"),
    ("roe", "returnOnEquity"), ("roa", "returnOnAssets"), ("eps", "trailingEps"),
    ("book_value", "bookValue"), ("debt_to_equity", "debtToEquity"), ("current_ratio", "currentRatio"),
    ("dividend_yield", "dividendYield"), ("profit_margin", "profitMargins"),
    ("operating_margin", "operatingMargins"), ("fifty_two_week_high", "fiftyTwoWeekHigh"),
    ("fifty_two_week_low", "fiftyTwoWeekLow"), ("company_name", "longName"), ("sector", "sector"),
    ("industry", "industry"),
)
ROUNDED_FIELDS = ("pe_ratio", "pb_ratio", "roe", "roa", "eps", "book_value", "debt_to_equity", "current_ratio",
                  "dividend_yield", "profit_margin", "operating_margin", "fifty_two_week_high", "fifty_two_week_low")


def _shown(field: str, key: str) -> str:
    """DuckDB text of one fundamental as reports show it."""
    t = f"json_type(j, '$.{key}')"
    v = f"CAST(json_extract(j, '$.{key}') AS DOUBLE)"
    number = (f"printf('%.2f', {v})" if field in ROUNDED_FIELDS else
              f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.{key}') AS VARCHAR) "
              f"WHEN {v} = floor({v}) AND abs({v}) < 1e16 THEN CAST(CAST({v} AS BIGINT) AS VARCHAR) || '.0' "
              f"ELSE CAST({v} AS VARCHAR) END")
    absent = "upper(symbol)" if field == "company_name" else "'N/A'"
    return (f"CASE WHEN {t} IS NULL THEN {absent} WHEN {t} = 'NULL' THEN 'N/A' "
            f"WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {number} "
            f"WHEN {t} = 'VARCHAR' THEN json_extract_string(j, '$.{key}') "
            f"ELSE CAST(json_extract(j, '$.{key}') AS VARCHAR) END")


FORMAT_FUNDAMENTALS_SQL = f"""
WITH latest AS (SELECT symbol, arg_max(info_json, fetched_at) AS j FROM company_info GROUP BY symbol),
v AS (SELECT *, coalesce(json_valid(j) AND starts_with(ltrim(j), '{{') AND ends_with(rtrim(j), '}}'), false) AS ok
      FROM latest)
SELECT symbol,
       CASE WHEN ok THEN MAP([{", ".join(f"'{f}'" for f, _ in FUNDAMENTAL_KEYS)}],
                             [{", ".join(_shown(f, k) for f, k in FUNDAMENTAL_KEYS)}]) END AS display,
       CASE WHEN NOT ok THEN 'info record is not a valid JSON object' END AS error
FROM v
"""

REPORT_LABELS = (
    ("Company", "company_name"), ("Sector", "sector"), ("Industry", "industry"), ("Market Cap", "market_cap"),
    ("P/E Ratio", "pe_ratio"), ("P/B Ratio", "pb_ratio"), ("EPS", "eps"), ("ROE", "roe"), ("ROA", "roa"),
    ("Debt-to-Equity", "debt_to_equity"), ("Current Ratio", "current_ratio"), ("Dividend Yield", "dividend_yield"),
    ("Profit Margin", "profit_margin"), ("Operating Margin", "operating_margin"),
    ("52-Week High", "fifty_two_week_high"), ("52-Week Low", "fifty_two_week_low"),
)
_KEY_OF = dict(FUNDAMENTAL_KEYS)

REPORT_METRICS_SQL = f"""
WITH RECURSIVE {SUMMARY_1Y},
range AS (SELECT symbol, max(close) AS hi, min(close) AS lo FROM kept GROUP BY symbol),
tech AS (
  SELECT r.symbol, r.price, r.rsi, r.macd,
         CAST(printf('%.2f', g.hi) AS DOUBLE) AS hi, CAST(printf('%.2f', g.lo) AS DOUBLE) AS lo
  FROM rounded r JOIN range g USING (symbol)
),
latest AS (SELECT symbol, arg_max(info_json, fetched_at) AS j FROM company_info GROUP BY symbol),
info AS (SELECT *, coalesce(json_valid(j) AND starts_with(ltrim(j), '{{') AND ends_with(rtrim(j), '}}'), false) AS ok
         FROM latest),
a AS (SELECT t.*, i.j, coalesce(i.ok, false) AS ok FROM tech t LEFT JOIN info i USING (symbol)),
rows AS (
  SELECT symbol, 'technical' AS section, 1 AS position, 'Latest Close' AS label, printf('%.2f', price) AS value FROM a
  UNION ALL SELECT symbol, 'technical', 2, 'RSI (14)', printf('%.2f', rsi) FROM a
  UNION ALL SELECT symbol, 'technical', 3, 'MACD', printf('%.3f', macd) FROM a
  UNION ALL SELECT symbol, 'technical', 4, '52-Week High', printf('%.2f', hi) FROM a
  UNION ALL SELECT symbol, 'technical', 5, '52-Week Low', printf('%.2f', lo) FROM a
  UNION ALL SELECT symbol, 'fundamental', 1, 'Fundamental data not available', CAST(NULL AS VARCHAR) FROM a WHERE NOT ok
  {"".join(f"UNION ALL SELECT symbol, 'fundamental', {i + 1}, '{label}', {_shown(field, _KEY_OF[field])} FROM a WHERE ok " for i, (label, field) in enumerate(REPORT_LABELS))}
)
SELECT symbol, section, CAST(position AS INTEGER) AS position, label, value FROM rows
"""

# Bars a load-date-ordered stream applies: per load date the latest load of each
# ts with a close; applied iff newer than every candidate of an earlier load date
# (the running maximum of applied bars equals that of candidates).
APPLIED_BARS = """
loads AS (
  SELECT *, CAST(timezone('UTC', loaded_at) AS DATE) AS load_date,
         row_number() OVER (PARTITION BY symbol, ts, CAST(timezone('UTC', loaded_at) AS DATE)
                            ORDER BY load_seq DESC) AS rn
  FROM daily_bars
),
cand AS (
  SELECT symbol, ts, load_date, close FROM loads
  WHERE rn = 1 AND close IS NOT NULL AND NOT (lower(CAST(close AS VARCHAR)) LIKE '%nan')
),
marked AS (
  SELECT *, max(ts) OVER (PARTITION BY symbol ORDER BY load_date
                          RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS seen
  FROM cand
),
applied AS (SELECT symbol, ts, close FROM marked WHERE seen IS NULL OR ts > seen)"""

STREAM_SIGNALS_SQL = f"""
WITH RECURSIVE {APPLIED_BARS},
b AS (SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n FROM applied),
e(symbol, n, f, s, g) AS (
  SELECT symbol, n, close, close, close - close FROM b WHERE n = 1
  UNION ALL
  SELECT b.symbol, b.n,
         e.f + (CAST(2 AS DOUBLE) / 13) * (b.close - e.f),
         e.s + (CAST(2 AS DOUBLE) / 27) * (b.close - e.s),
         e.g + (CAST(2 AS DOUBLE) / 10) * (((e.f + (CAST(2 AS DOUBLE) / 13) * (b.close - e.f))
                                           - (e.s + (CAST(2 AS DOUBLE) / 27) * (b.close - e.s))) - e.g)
  FROM e JOIN b ON b.symbol = e.symbol AND b.n = e.n + 1
),
p AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS prev FROM applied),
g AS (SELECT *, CASE WHEN prev IS NULL THEN NULL ELSE greatest(close - prev, 0.0) END AS gain,
                CASE WHEN prev IS NULL THEN NULL ELSE greatest(prev - close, 0.0) END AS loss FROM p),
w AS (
  SELECT symbol, ts, close, prev,
         CASE WHEN count(close) OVER w20 = 20 THEN CAST(avg(CAST(close AS DECIMAL(18,8))) OVER w20 AS DOUBLE) END AS sma20,
         CASE WHEN count(close) OVER w50 = 50 THEN CAST(avg(CAST(close AS DECIMAL(18,8))) OVER w50 AS DOUBLE) END AS sma50,
         CASE WHEN count(close) OVER w200 = 200 THEN CAST(avg(CAST(close AS DECIMAL(18,8))) OVER w200 AS DOUBLE) END AS sma200,
         CASE WHEN count(gain) OVER w14 = 14 THEN avg(gain) OVER w14 END AS ag,
         CASE WHEN count(loss) OVER w14 = 14 THEN avg(loss) OVER w14 END AS al,
         min(close) OVER w20 AS support, max(close) OVER w20 AS resistance,
         row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS recency,
         count(*) OVER (PARTITION BY symbol) AS bars
  FROM g
  WINDOW w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         w200 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 199 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
l AS (
  SELECT w.*, e.f - e.s AS macd, e.g AS macd_signal,
         CASE WHEN ag IS NOT NULL AND al IS NOT NULL AND al <> 0 THEN 100 - 100 / (1 + ag / al) ELSE 50.0 END AS rsi,
         CASE WHEN prev IS NULL OR prev = 0 THEN 0.0 ELSE (close - prev) / prev * 100 END AS change_pct
  FROM w JOIN e ON e.symbol = w.symbol AND e.n = w.bars WHERE recency = 1
)
SELECT symbol, ts, close, bars AS bars_applied, rsi, sma20, sma50, sma200, macd, macd_signal, change_pct,
       support, resistance,
       CASE WHEN coalesce(close > sma20 AND close > sma50 AND close > sma200, false) THEN 'bullish'
            WHEN coalesce(close < sma20 AND close < sma50 AND close < sma200, false) THEN 'bearish'
            ELSE 'mixed' END AS trend,
       CASE WHEN macd > macd_signal THEN 'bullish' ELSE 'bearish' END AS momentum,
       CASE WHEN rsi >= 70 THEN 'overbought' WHEN rsi <= 30 THEN 'oversold' ELSE 'neutral' END AS rsi_signal
FROM l
"""

STREAM_TRIGGER_ALERTS_SQL = f"""
WITH {APPLIED_BARS},
s AS (
  SELECT symbol, ts, close,
         CASE WHEN count(close) OVER w = 20 THEN CAST(avg(CAST(close AS DECIMAL(18,8))) OVER w AS DOUBLE) END AS sma20
  FROM applied WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
t AS (SELECT *, coalesce(close > sma20, false) AS trig FROM s),
l AS (SELECT *, lag(trig) OVER (PARTITION BY symbol ORDER BY ts) AS prev FROM t)
SELECT symbol, ts, CASE WHEN trig THEN 'up' ELSE 'down' END AS direction, close, sma20
FROM l WHERE prev IS NOT NULL AND trig <> prev
"""

KEY_INSIGHTS_SQL = f"""
WITH RECURSIVE {SUMMARY_1Y},
latest AS (SELECT symbol, arg_max(info_json, fetched_at) AS j FROM company_info GROUP BY symbol),
info AS (
  SELECT symbol,
         coalesce(json_valid(j) AND starts_with(ltrim(j), '{{') AND ends_with(rtrim(j), '}}')
                  AND json_type(j, '$.trailingPE') IS NOT NULL AND json_type(j, '$.trailingPE') <> 'NULL', false) AS va
  FROM latest
),
x AS (
  SELECT r.*, coalesce(i.va, false) AS valuation_available,
         CASE WHEN coalesce(r.price > r.sma200, false) THEN 'above' ELSE 'below' END AS position
  FROM rounded r LEFT JOIN info i USING (symbol)
)
SELECT symbol, trend, momentum, rsi, rsi_signal, position,
       CASE WHEN position = 'above' THEN 'strength' ELSE 'weakness' END AS outlook,
       valuation_available, support, resistance,
       [printf('Trend %s, momentum %s, RSI %s (%s).',
               trend, momentum, printf('%.2f', rsi), rsi_signal),
        printf('Trades %s its 200-bar average: long-term %s.',
               position, CASE WHEN position = 'above' THEN 'strength' ELSE 'weakness' END),
        CASE WHEN valuation_available
             THEN 'Earnings multiple on file.'
             ELSE 'No earnings multiple on file, so the price cannot be judged by profit.' END,
        printf('A close under %s or over %s leaves the recent range.',
               printf('%.2f', support), printf('%.2f', resistance))] AS insights
FROM x
"""

SECTOR_ROTATION_SQL = f"""
WITH {CLEAN_BARS}, {SECTOR_MEMBERS},
as_of AS (SELECT max(ts) AS a FROM daily_bars),
kept AS (SELECT bars.* FROM bars, as_of WHERE ts > a - INTERVAL 6 MONTH AND ts <= a),
r AS (SELECT symbol, ts, CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS r
      FROM kept WINDOW w AS (PARTITION BY symbol ORDER BY ts)),
basket AS (SELECT m.sector_list, r.ts, avg(r.r) AS rb FROM r JOIN members m USING (symbol)
           WHERE r.r IS NOT NULL GROUP BY 1, 2),
g AS (
  SELECT sector_list, count(*) AS days,
         product(CASE WHEN ts > a - INTERVAL 1 MONTH THEN 1 + rb END) - 1 AS mom_1mo,
         product(CASE WHEN ts > a - INTERVAL 3 MONTH THEN 1 + rb END) - 1 AS mom_3mo,
         product(CASE WHEN ts > a - INTERVAL 6 MONTH THEN 1 + rb END) - 1 AS mom_6mo
  FROM basket, as_of GROUP BY sector_list
)
SELECT sector_list, days, mom_1mo, mom_3mo, mom_6mo,
       rank() OVER (ORDER BY mom_3mo DESC NULLS LAST) AS rank_3mo
FROM g
"""
