"""Series cut into blocks against the same series in one piece; prices are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import indicators, long_series
from marketlens.operators.ema import macd_frame
from marketlens.plans.ticks import band_indicators


def _bars(spark, n, symbol="L.NS"):
    """Minute bars of one series with 1,000 bars a day, spread over the partitions in no order."""
    wave = F.round(100 + 10 * F.sin(F.col("id") / 50) + F.pmod(F.hash("id"), F.lit(200)) / 20, 2)
    ts = F.timestamp_seconds(1_600_000_000 + F.floor(F.col("id") / 1000) * 86_400 + F.pmod("id", F.lit(1000)) * 60)
    rows = spark.range(n).select(F.lit(symbol).alias("symbol"), ts.alias("ts"), wave.alias("close"), F.pmod(F.hash("id"), F.lit(999)).cast("long").alias("volume"))
    return rows.select("symbol", "ts", F.col("close").alias("open"), (F.col("close") + 1).alias("high"), (F.col("close") - 1).alias("low"), "close",
                       F.when(F.col("volume") > 3, F.col("volume")).alias("volume")).repartition(7, "close")


def test_indicators_in_blocks_equal_one_piece(spark):
    bars = _bars(spark, 5_000).unionByName(_bars(spark, 150, "S.NS")).unionByName(_bars(spark, 1, "ONE.NS"))
    whole = indicators.compute_indicators(bars).toPandas().sort_values(["symbol", "ts"]).reset_index(drop=True)
    parts = long_series.compute_long_indicators(bars, block_bars=700).toPandas().sort_values(["symbol", "ts"]).reset_index(drop=True)
    assert list(whole.columns) == list(parts.columns) and len(whole) == len(parts) == 5_151
    for c in whole.columns:
        if whole[c].dtype == float:
            assert np.allclose(whole[c], parts[c], rtol=1e-11, atol=1e-11, equal_nan=True), c
        else:
            assert whole[c].equals(parts[c]), c


def test_no_block_holds_more_than_its_share(spark):
    sizes = long_series.in_blocks(_bars(spark, 5_000), block_bars=700).groupBy("block").agg(
        F.count_if(~F.col("carried")).alias("own"), F.count_if("carried").alias("carried")).where("own > 0").collect()
    assert sorted((r.block, r.own, r.carried) for r in sizes) == [(i, 700 if i < 7 else 100, 200 if i else 0) for i in range(8)]
    with pytest.raises(ValueError):
        long_series.in_blocks(_bars(spark, 10), block_bars=100)


def test_moving_averages_of_a_million_bars(spark):
    bars = _bars(spark, 1_000_000).select("symbol", "ts", "close")
    blocks = long_series.number_distributed(bars).withColumn("block", F.floor((F.col("bar_no") - 1) / 50_000))
    found = long_series.add_ema_in_blocks(blocks).select("bar_no", "block", "close", "ema12", "ema26", "macd_signal").toPandas().sort_values("bar_no")
    assert found["bar_no"].tolist() == list(range(1, 1_000_001)) and found["block"].nunique() == 20
    plain = macd_frame(found["close"].to_numpy())
    for c in ("ema12", "ema26", "macd_signal"):
        assert np.allclose(found[c], plain[c], rtol=1e-12, atol=1e-12), c


def test_intraday_bands_in_blocks_equal_one_piece(spark):
    bars = _bars(spark, 1_500).withColumnRenamed("ts", "bucket")
    whole, parts = (band_indicators(bars, size).toPandas().sort_values("bucket") for size in (None, 400))
    assert list(whole.columns) == list(parts.columns) and len(parts) == 1_500
    assert np.allclose(whole.drop(columns=["symbol", "bucket"]), parts.drop(columns=["symbol", "bucket"]), rtol=1e-11, atol=1e-11, equal_nan=True)
