"""Cross-sectional market jobs: movers, breadth, risk, sector views and screens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators import indicators as ind
from marketlens.operators import risk
from marketlens.operators.bars import last_n_bars
from marketlens.operators.clean import latest_loads
from marketlens.operators.windows import change_pct, with_prev_close, with_price_means
from marketlens.plans.fundamentals import load_company_fundamentals
from marketlens.plans.inputs import as_of, clean_daily, period_daily
from marketlens.sources import lists, tables


def _members(spark, base):
    return lists.sector_lists(tables.list_lines(spark, base))


def top_movers_daily(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k largest gainers and losers of every trading date by percent change.

    Ranking is a per-(ts, side) top-k, which Spark limits inside each sort.
    """
    bars = with_prev_close(clean_daily(spark, base).select("symbol", "ts", "close"))
    moves = bars.filter(F.col("prev_close").isNotNull() & (F.col("prev_close") != 0)) \
        .withColumn("change_pct", change_pct())
    moves = moves.filter(F.col("change_pct") != 0).withColumn(
        "side", F.when(F.col("change_pct") > 0, "gainer").otherwise("loser"))
    order = F.when(F.col("side") == "gainer", -F.col("change_pct")).otherwise(F.col("change_pct"))
    w = Window.partitionBy("ts", "side").orderBy(order, "symbol")
    ranked = moves.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("ts", "side", F.col("rank").cast("int"), "symbol", "change_pct")


def market_breadth_daily(spark: SparkSession, base: str) -> DataFrame:
    """Advancers, decliners and the share of stocks above their 200-bar mean, per date."""
    bars = with_prev_close(clean_daily(spark, base).select("symbol", "ts", "close"))
    bars = with_price_means(bars, "close", {"sma200": 200})
    c, p, s = F.col("close"), F.col("prev_close"), F.col("sma200")
    g = bars.groupBy("ts").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.count(F.when(p.isNotNull() & (c > p), 1)).alias("advancers"),
        F.count(F.when(p.isNotNull() & (c < p), 1)).alias("decliners"),
        F.count(F.when(p.isNotNull() & (c == p), 1)).alias("unchanged"),
        F.count(s).alias("with_sma200"),
        F.count(F.when(c > s, 1)).alias("above_sma200"),
    )
    pct = F.when(F.col("with_sma200") > 0, F.col("above_sma200") / F.col("with_sma200") * 100)
    return g.withColumn("pct_above", pct)


def new_period_highs(spark: SparkSession, base: str) -> DataFrame:
    """Stocks whose latest close is the highest ('high') or lowest ('low') of the last year."""
    bars = period_daily(spark, base, "1y")
    g = bars.groupBy("symbol").agg(
        F.max_by(F.struct("ts", "close"), "ts").alias("last"),
        F.max("close").alias("hi"), F.min("close").alias("lo"), F.count(F.lit(1)).alias("n"))
    g = g.filter(F.col("n") >= 2)
    kinds = F.filter(F.array(
        F.when(F.col("last.close") >= F.col("hi"), F.lit("high")),
        F.when(F.col("last.close") <= F.col("lo"), F.lit("low"))), lambda x: x.isNotNull())
    out = g.withColumn("kind", F.explode(kinds))
    return out.select("symbol", "kind", F.col("last.ts").alias("ts"), F.col("last.close").alias("close"))


def trend_slope(spark: SparkSession, base: str, n: int = 50) -> DataFrame:
    """Least-squares slope of ln(close) on bar number over each stock's last 50 bars."""
    recent = last_n_bars(clean_daily(spark, base).select("symbol", "ts", "close"), n)
    recent = recent.withColumns({"x": (F.lit(n + 1) - F.col("recency")).cast("double"),
                                 "y": F.when(F.col("close") > 0, F.ln("close"))})
    g = recent.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"), F.min("close").alias("min_close"),
        F.regr_slope("y", "x").alias("slope"), F.covar_pop("x", "y").alias("cov"), F.var_pop("x").alias("var_x"), F.var_pop("y").alias("var_y"))
    g = g.filter((F.col("bars") == n) & (F.col("min_close") > 0))
    return g.select("symbol", "slope", (F.col("slope") * 252).alias("annual_slope"),
                    F.when(F.col("var_y") != 0, F.col("cov") * F.col("cov") / (F.col("var_x") * F.col("var_y"))).alias("r2"))


def risk_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Volatility, Sharpe ratio and maximum drawdown of each symbol's last year."""
    return risk.risk_figures(period_daily(spark, base, "1y"))


def _returns_1y(spark, base):
    bars = period_daily(spark, base, "1y").select("symbol", "ts", "close")
    return risk.with_returns(bars).filter(F.col("r").isNotNull()).select("symbol", "ts", "r")


def beta_to_market(spark: SparkSession, base: str, min_obs: int = 20) -> DataFrame:
    """Beta and correlation of each stock against the equal-weighted market return.

    The market series has one row per date, so joining it back is cheap and
    broadcast when AQE sees its size.
    """
    r = _returns_1y(spark, base)
    market = r.groupBy("ts").agg(F.avg("r").alias("m"))
    j = r.join(market, "ts")
    g = j.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp("r", "m").alias("cov"),
        F.var_samp("m").alias("var_m"), F.var_samp("r").alias("var_r"))
    g = g.filter(F.col("n") >= min_obs)
    return g.select("symbol", F.when(F.col("var_m") != 0, F.col("cov") / F.col("var_m")).alias("beta"),
                    F.when((F.col("var_m") != 0) & (F.col("var_r") != 0), F.col("cov") / F.sqrt(F.col("var_m")) / F.sqrt(F.col("var_r"))).alias("corr"), "n")


def risk_rank_in_sector(spark: SparkSession, base: str) -> DataFrame:
    """Members of each sector list ranked by Sharpe ratio, best first (ties share a rank)."""
    figs = risk_metrics(spark, base).filter(F.col("sharpe").isNotNull())
    rows = _members(spark, base).join(figs, "symbol")
    w = Window.partitionBy("sector_list").orderBy(F.col("sharpe").desc())
    rows = rows.withColumns({"sharpe_rank": F.rank().over(w).cast("long"),
                             "n": F.count(F.lit(1)).over(Window.partitionBy("sector_list"))})
    return rows.select("sector_list", "symbol", "sharpe", "volatility", "sharpe_rank", "n")


def return_correlations(spark: SparkSession, base: str, min_obs: int = 20) -> DataFrame:
    """Correlation of daily returns for every member pair of each sector list (last year).

    Returns are blocked by calendar month; each (list, month) task builds the
    co-moment sums of its members' pairs, and the sums add up across months.
    """
    r = _returns_1y(spark, base).join(_members(spark, base), "symbol")
    r = r.withColumn("block", F.date_trunc("month", "ts"))
    out = risk.pairwise_correlation(r, "sector_list", "block")
    return out.filter(F.col("n") >= min_obs).select("sector_list", "symbol_a", "symbol_b", "corr", "n")


def approx_volume_quantiles(spark: SparkSession, base: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily volume per symbol; exact count.

    ``accuracy`` 1000 bounds the rank error by 0.1% of the count, inside the
    1% allowed, while each sketch stays small.
    """
    vols = latest_loads(tables.daily_bars(spark, base), columns=("volume",)).filter(F.col("volume").isNotNull())
    g = vols.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("volume", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return g.select("symbol", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_return_quantiles_by_sector(spark: SparkSession, base: str, accuracy: int = 1000) -> DataFrame:
    """Approximate 5th percentile and median of pooled daily returns per sector list."""
    r = _returns_1y(spark, base).join(_members(spark, base), "symbol")
    g = r.groupBy("sector_list").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("r", [0.05, 0.5], accuracy).alias("q"))
    return g.select("sector_list", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"))


def _summary_1y(spark, base, rounded=True):
    return ind.summarize(period_daily(spark, base, "1y"), rounded=rounded)


def attach_sectors(spark: SparkSession, base: str) -> DataFrame:
    """Each 1y summary tagged with its sector lists; unlisted symbols get one NULL row.

    The join runs after every window, because it multiplies rows.
    """
    s = _summary_1y(spark, base)
    out = s.join(_members(spark, base), "symbol", "left")
    return out.select("symbol", "sector_list", "trend", "rsi_signal", "price", "change_pct")


def sector_signal_breadth(spark: SparkSession, base: str) -> DataFrame:
    """Per sector list: members, summarised members and counts by trend, RSI zone and momentum."""
    s = _summary_1y(spark, base).withColumn("has", F.lit(True))
    rows = _members(spark, base).join(s, "symbol", "left")

    def n_with(cond):
        return F.count(F.when(cond, 1))

    return rows.groupBy("sector_list").agg(
        F.count_distinct("symbol").alias("members"),
        n_with(F.col("has")).alias("summarised"),
        n_with(F.col("trend") == "bullish").alias("bullish"),
        n_with(F.col("trend") == "bearish").alias("bearish"),
        n_with(F.col("trend") == "mixed").alias("mixed"),
        n_with(F.col("rsi_signal") == "overbought").alias("overbought"),
        n_with(F.col("rsi_signal") == "oversold").alias("oversold"),
        n_with(F.col("momentum") == "bullish").alias("momentum_bullish"),
        F.avg("change_pct").alias("avg_change_pct"),
    )


def technical_screener(spark: SparkSession, base: str) -> DataFrame:
    """Oversold stocks in a long-term uptrend and overbought stocks in a downtrend."""
    s = _summary_1y(spark, base, rounded=False)
    screen = (F.when((F.col("rsi") <= 30) & (F.col("price") > F.col("sma200")), "oversold_uptrend")
              .when((F.col("rsi") >= 70) & (F.col("price") < F.col("sma200")), "overbought_downtrend"))
    out = s.withColumn("screen", screen).filter(F.col("screen").isNotNull())
    return out.select("symbol", "screen", "rsi", "price", "sma200")


def fundamentals_screen(spark: SparkSession, base: str, pe_max: float = 25.0,
                        roe_min: float = 0.15, de_max: float = 100.0) -> DataFrame:
    """Reasonably valued, profitable, moderately indebted stocks in a bullish 1y trend."""
    f = load_company_fundamentals(spark, base).filter(
        (F.col("pe_ratio") > 0) & (F.col("pe_ratio") <= pe_max) & (F.col("roe") >= roe_min)
        & (F.col("debt_to_equity") <= de_max))
    s = _summary_1y(spark, base).filter(F.col("trend") == "bullish").select("symbol", "trend")
    out = f.join(s, "symbol")
    return out.select("symbol", "company_name", "pe_ratio", "roe", "debt_to_equity", "trend")


def sector_rotation(spark: SparkSession, base: str) -> DataFrame:
    """Sector lists ranked by equal-weight basket momentum over 1, 3 and 6 months.

    Our definition. Returns of the last six months' bars (each against the
    previous bar in that window) are averaged per sector list and date into a
    basket return; momentum over a period is the compounded basket return on
    the dates ending at the newest ts of daily_bars. rank_3mo orders the lists
    by 3-month momentum, strongest first (ties share a rank). The ranking holds
    one row per sector list.
    """
    r = risk.with_returns(period_daily(spark, base, "6mo").select("symbol", "ts", "close"))
    r = r.filter(F.col("r").isNotNull()).select("symbol", "ts", "r")
    basket = r.join(_members(spark, base), "symbol").groupBy("sector_list", "ts").agg(F.avg("r").alias("rb"))
    basket = basket.withColumn("as_of", as_of(spark, base))

    def momentum(months: int):
        inside = F.col("ts") > F.col("as_of") - F.make_ym_interval(F.lit(0), F.lit(months))
        return (F.product(F.when(inside, 1 + F.col("rb"))) - 1).alias(f"mom_{months}mo")

    g = basket.groupBy("sector_list").agg(F.count(F.lit(1)).alias("days"), momentum(1), momentum(3), momentum(6))
    ranked = g.withColumn("rank_3mo", F.rank().over(Window.orderBy(F.col("mom_3mo").desc_nulls_last())))
    return ranked.select("sector_list", "days", "mom_1mo", "mom_3mo", "mom_6mo", F.col("rank_3mo").cast("long"))
