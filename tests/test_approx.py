"""Approximate quantiles and distinct counts within their stated error, against exact ranks."""

import pytest

from marketlens.plans import market, ticks
from tests.frames import duck

VOLUMES = """
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY load_seq DESC) AS rn FROM daily_bars)
SELECT symbol, volume FROM ranked WHERE rn = 1 AND volume IS NOT NULL
"""


def rank_span(values, v):
    """Positions (1-based) that value v occupies in the sorted values."""
    below = sum(1 for x in values if x < v)
    equal = sum(1 for x in values if x == v)
    return below + 1, below + equal


def within(values, v, q, tol=0.01):
    n = len(values)
    lo, hi = rank_span(values, v)
    return hi >= q * n - tol * n and lo <= q * n + tol * n


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_volume_quantiles_rank_error(spark, request, scale):
    base = request.getfixturevalue(scale)
    vols = duck(base, VOLUMES).groupby("symbol")["volume"].apply(list).to_dict()
    got = market.approx_volume_quantiles(spark, base).collect()
    assert {r.symbol for r in got} == set(vols)
    for r in got:
        vs = vols[r.symbol]
        assert r.n == len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert within(vs, v, q), (r.symbol, q, v)


def test_active_symbols_error(spark, small):
    exact = duck(small, """
        SELECT CAST(timezone('UTC', ts) AS DATE) AS session, count(DISTINCT seq) AS ticks,
               count(DISTINCT symbol) AS symbols FROM trade_ticks GROUP BY 1""")
    want = {r.session.date() if hasattr(r.session, "date") else r.session: (r.ticks, r.symbols)
            for r in exact.itertuples()}
    got = ticks.approx_active_symbols_per_session(spark, small).collect()
    assert len(got) == len(want)
    for r in got:
        t, s = want[r.session]
        assert r.ticks == t
        assert abs(r.symbols - s) <= max(1, 0.05 * s)


RETURNS_BY_SECTOR = r"""
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY load_seq DESC) AS rn FROM daily_bars),
bars AS (SELECT symbol, ts, close FROM ranked
         WHERE rn = 1 AND close IS NOT NULL AND NOT (lower(CAST(close AS VARCHAR)) LIKE '%nan')),
as_of AS (SELECT max(ts) AS a FROM daily_bars),
kept AS (SELECT bars.* FROM bars, as_of WHERE ts > a - INTERVAL 1 YEAR AND ts <= a),
r AS (SELECT symbol, CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS r
      FROM kept WINDOW w AS (PARTITION BY symbol ORDER BY ts)),
lines AS (SELECT path, regexp_replace(text, '^\s+|\s+$', '', 'g') AS line FROM list_lines),
members AS (SELECT DISTINCT upper(regexp_replace(regexp_extract(line, '^[-*]\s+(\S.*)$', 1), '^\s+|\s+$', '', 'g')) AS symbol,
                   regexp_extract(path, '^sector/(.+)\.md$', 1) AS sector_list
            FROM lines WHERE regexp_matches(line, '^[-*]\s+\S') AND regexp_matches(path, '^sector/(.+)\.md$'))
SELECT m.sector_list, r.r FROM r JOIN members m USING (symbol) WHERE r.r IS NOT NULL
"""


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_sector_return_quantiles_rank_error(spark, request, scale):
    base = request.getfixturevalue(scale)
    pools = duck(base, RETURNS_BY_SECTOR).groupby("sector_list")["r"].apply(list).to_dict()
    got = market.approx_return_quantiles_by_sector(spark, base).collect()
    assert {r.sector_list for r in got} == set(pools)
    for r in got:
        vs = pools[r.sector_list]
        assert r.n == len(vs)
        assert within(vs, r.p05, 0.05) and within(vs, r.p50, 0.5), r.sector_list
