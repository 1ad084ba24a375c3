"""Stock selection: features per bar, forward-return labels, a linear model and its held-out check.

Our definition. Features are technical figures known at the bar's close
(momentum over 20 and 60 bars, RSI, distance from the 50- and 200-bar means,
20-bar volatility, volume against its 20-bar mean) plus two fundamentals as they
were known on the bar's date (P/E and ROE, with presence flags). The label is the return
over the next ``horizon`` bars. A Spark ML linear regression is fitted on bars
whose label ends before the held-out window, and scored on the held-out bars by
the mean daily rank correlation (information coefficient) between prediction
and realised return.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.windows import full, trailing, with_price_means, with_prev_close, rsi_from_deltas

TECHNICAL = ("mom20", "mom60", "rsi", "gap50", "gap200", "vol20", "volume_ratio")
FUNDAMENTAL = ("pe", "roe", "has_pe", "has_roe")
FEATURES = TECHNICAL + FUNDAMENTAL


def bar_features(bars: DataFrame, horizon: int = 20) -> DataFrame:
    """Per clean bar: the features and the forward return over ``horizon`` bars (NULL at the end)."""
    w = Window.partitionBy("symbol").orderBy("ts")
    df = with_prev_close(bars.select("symbol", "ts", "close", "volume"))
    df = with_price_means(df, "close", {"sma50": 50, "sma200": 200})
    r = F.when(F.col("prev_close") != 0, F.col("close") / F.col("prev_close") - 1)
    df = df.withColumn("r", r).withColumns({
        "rsi": rsi_from_deltas(),
        "vol20": full(F.stddev_samp, "r", trailing(20), 20),
        "vol_mean20": full(F.avg, "volume", trailing(20), 20),
        "close20": F.lag("close", 20).over(w),
        "close60": F.lag("close", 60).over(w),
        "future": F.lead("close", horizon).over(w),
        "label_end": F.lead("ts", horizon).over(w),
    })

    def ratio(a, b):
        return F.when(F.col(b) != 0, F.col(a) / F.col(b) - 1)

    return df.select(
        "symbol", "ts", "close",
        ratio("close", "close20").alias("mom20"), ratio("close", "close60").alias("mom60"),
        (F.col("rsi") / 100).alias("rsi"),
        ratio("close", "sma50").alias("gap50"), ratio("close", "sma200").alias("gap200"),
        "vol20", ratio("volume", "vol_mean20").alias("volume_ratio"),
        ratio("future", "close").alias("label"), "label_end",
    )


def with_fundamentals(features: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add P/E and ROE of the newest snapshot fetched by each bar's ``ts``, with presence flags.

    A later snapshot never changes an earlier bar: its P/E holds a price that
    was not known yet.
    """
    until = F.lead("fetched_at").over(Window.partitionBy("symbol").orderBy("fetched_at"))
    known = snapshots.dropDuplicates(["symbol", "fetched_at"]).select(
        F.col("symbol").alias("of"), "fetched_at", until.alias("until"), "pe_ratio", "roe")
    valid = (F.col("ts") >= F.col("fetched_at")) & (F.col("until").isNull() | (F.col("ts") < F.col("until")))
    out = features.join(known, (F.col("symbol") == F.col("of")) & valid, "left").drop("of", "fetched_at", "until")
    return out.withColumns({
        "has_pe": F.col("pe_ratio").isNotNull().cast("double"),
        "has_roe": F.col("roe").isNotNull().cast("double"),
        "pe": F.coalesce(F.col("pe_ratio") / 100, F.lit(0.0)),
        "roe": F.coalesce(F.col("roe"), F.lit(0.0)),
    }).drop("pe_ratio")


def missing_features(cols=FEATURES) -> Column:
    """The names of the features that are NULL or NaN, comma-joined; empty if none is."""
    return F.concat_ws(", ", *(F.when(F.col(c).isNull() | F.isnan(c), F.lit(c)) for c in cols))


def complete(df: DataFrame, cols=FEATURES) -> DataFrame:
    """Rows with every feature present and not NaN."""
    return df.filter(missing_features(cols) == "")


def fit_and_check(rows: DataFrame, holdout_start, features=FEATURES, reg: float = 0.01):
    """Fit on labelled rows before ``holdout_start``; return (model, held-out IC, held-out rows).

    ``rows`` needs the feature columns, ``label`` and ``ts``. The model is
    trained only on rows whose forward window closes before the held-out start.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    labelled = complete(rows.filter(F.col("label").isNotNull()), features)
    train = assembler.transform(labelled.filter(F.col("label_end") < holdout_start))
    test = assembler.transform(labelled.filter(F.col("ts") >= holdout_start))
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=reg).fit(train)
    scored = model.transform(test)
    return model, information_coefficient(scored), scored


def information_coefficient(scored: DataFrame) -> DataFrame:
    """Mean across dates of the rank correlation of prediction and realised return.

    A date has none where all predictions or all returns are equal, as with one stock.
    """
    by_day = Window.partitionBy("ts")
    ranked = scored.withColumns({
        "rp": F.percent_rank().over(by_day.orderBy("prediction")),
        "rl": F.percent_rank().over(by_day.orderBy("label")),
    })
    daily = ranked.groupBy("ts").agg(F.covar_pop("rp", "rl").alias("cov"), (F.stddev_pop("rp") * F.stddev_pop("rl")).alias("spread"))
    daily = daily.select(F.when(F.col("spread") > 0, F.col("cov") / F.col("spread")).alias("ic"))
    return daily.agg(F.avg("ic").alias("holdout_ic"), F.count("ic").alias("holdout_days"))
