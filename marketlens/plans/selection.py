"""Stock selection job: rank every stock by its predicted return over the next 20 bars."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators import selection as sel
from marketlens.operators.fundamentals import extract_fundamentals
from marketlens.plans.inputs import as_of, clean_daily
from marketlens.session import work_root
from marketlens.sources import tables


def stock_selection_model(spark: SparkSession, base: str, horizon: int = 20, holdout_months: int = 6) -> DataFrame:
    """Each symbol's latest bar scored by a linear model of technical and fundamental features.

    Columns: symbol, ts, predicted_return, rank (1 = highest), missing (the
    features that the latest bar lacks; such a stock has no prediction and no
    rank), holdout_ic and holdout_days from the held-out check of the final
    ``holdout_months``.
    """
    feats = sel.with_fundamentals(sel.bar_features(clean_daily(spark, base), horizon), extract_fundamentals(tables.company_info(spark, base)))
    work_root(spark)
    rows = feats.withColumn("as_of", as_of(spark, base)).checkpoint()
    start = F.col("as_of") - F.make_ym_interval(F.lit(0), F.lit(holdout_months))
    model, check, _ = sel.fit_and_check(rows.withColumn("holdout_start", start), F.col("holdout_start"))
    latest = rows.groupBy("symbol").agg(F.max("ts").alias("ts"))
    last = rows.join(latest, ["symbol", "ts"]).withColumn("missing", sel.missing_features())
    scored = model.transform(VectorAssembler(inputCols=list(sel.FEATURES), outputCol="features").transform(last.where("missing = ''")))
    listed = scored.select("symbol", "ts", "missing", "prediction").unionByName(
        last.where("missing <> ''").select("symbol", "ts", "missing", F.lit(None).cast("double").alias("prediction")))
    # One row per symbol: the ranking holds as many rows as there are stocks.
    place = F.rank().over(Window.orderBy(F.col("prediction").desc_nulls_last(), "symbol"))
    ranked = listed.withColumns({
        "rank": F.when(F.col("prediction").isNotNull(), place),
        "check": check.select(F.struct("holdout_ic", "holdout_days")).scalar(),
    })
    return ranked.select("symbol", "ts", F.col("prediction").alias("predicted_return"), F.col("rank").cast("int"), "missing", "check.*")
