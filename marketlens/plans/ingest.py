"""Ingest jobs: clean bar tables, typed text uploads and load-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from marketlens.operators.clean import latest_loads, require_columns, with_nan_as_null
from marketlens.operators.text_bars import type_text_bars
from marketlens.schemas import BARS, DAILY_BARS, OHLCV, extended
from marketlens.session import new_work_dir
from marketlens.sources import tables

CLEAN_COLUMNS = ("symbol", "ts", "open", "high", "low", "close", "volume", "ohlc_ok")


def validate_bars(latest: DataFrame) -> DataFrame:
    """Add ``ohlc_ok``: all four prices present and the range holds open and close."""
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    ok = (o.isNotNull() & h.isNotNull() & lo.isNotNull() & c.isNotNull()
          & (lo <= F.least(o, c)) & (h >= F.greatest(o, c)))
    return latest.withColumn("ohlc_ok", F.coalesce(ok, F.lit(False)))


def ingest_bars(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Load daily bars at ``path``, keep the latest load per key, validate and write.

    Clean bars go to ``<out_dir>/bars`` partitioned by month; bars without a
    close go to ``<out_dir>/quarantine`` with the reason. Fails, naming the
    columns found, if an OHLCV column is absent. Returns the clean table read back.
    """
    require_columns(spark.read.parquet(path))
    raw = spark.read.schema(DAILY_BARS).parquet(path)
    latest = with_nan_as_null(latest_loads(raw, columns=OHLCV))
    quarantine = latest.filter(F.col("close").isNull()).withColumn("reason", F.lit("missing close"))
    clean = validate_bars(latest.filter(F.col("close").isNotNull()))
    clean = clean.withColumn("month", F.date_format("ts", "yyyy-MM"))
    clean.write.mode("errorifexists").partitionBy("month").parquet(f"{out_dir}/bars")
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    schema = extended(BARS, ("ohlc_ok", BooleanType()), ("month", StringType()))
    return spark.read.schema(schema).parquet(f"{out_dir}/bars").select(*CLEAN_COLUMNS)


def ingest_daily_bars(spark: SparkSession, base: str) -> DataFrame:
    """Clean, validated daily bars written partitioned by month, with a quarantine."""
    return ingest_bars(spark, tables.table_path(base, "daily_bars"), new_work_dir(spark, "ingest_daily_bars"))


def ingest_bar_text(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Typed bars from the all-text upload; unreadable dates go to a quarantine table."""
    out = out_dir or new_work_dir(spark, "ingest_bar_text")
    bars, rejected = type_text_bars(tables.bar_text_rows(spark, base))
    bars.write.mode("errorifexists").parquet(f"{out}/bars")
    rejected.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/bars")


def bar_quality_report(spark: SparkSession, base: str, late_days: int = 3) -> DataFrame:
    """Per symbol: repeats, corrections, missing or bad prices, inverted ranges, late loads, gaps.

    Gaps count trading dates (dates any symbol has) strictly inside a symbol's
    first and last bar on which it has none: the calendar dates between the two,
    found by numbering the calendar, less the symbol's own keys between them.
    """
    raw = tables.daily_bars(spark, base)
    cols = raw.columns
    # rows equal in every column count once; NaN equals NaN in Spark's grouping
    distinct_rows = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_key = distinct_rows.groupBy("symbol", "ts").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("load_seq").alias("loads"),
        F.max_by(F.struct("open", "high", "low", "close", "volume", "loaded_at"), "load_seq").alias("b"),
    )
    b = F.col("b")
    nan_any = F.isnan(b.open) | F.isnan(b.high) | F.isnan(b.low) | F.isnan(b.close)
    keys = per_key.select(
        "symbol", "ts", "rows", "distinct_rows", "loads",
        (b.close.isNull() | F.isnan(b.close)).alias("missing_close"),
        (b.close == 0).alias("zero_close"),
        F.coalesce(nan_any, F.lit(False)).alias("nan_prices"),
        (b.high.isNotNull() & b.low.isNotNull() & ~F.isnan(b.high) & ~F.isnan(b.low) & (b.high < b.low)).alias("inverted"),
        b.volume.isNull().alias("missing_volume"),
        (b.loaded_at > F.col("ts") + F.make_dt_interval(F.lit(late_days))).alias("late"),
    )

    def n(c):
        return F.count(F.when(F.coalesce(F.col(c), F.lit(False)), 1))

    rep = keys.groupBy("symbol").agg(
        F.sum("rows").alias("rows"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("repeated_rows"),
        F.count(F.when(F.col("loads") > 1, 1)).alias("corrected_keys"),
        F.count(F.lit(1)).alias("bars"),
        n("missing_close").alias("missing_close"), n("zero_close").alias("zero_close"),
        n("nan_prices").alias("nan_prices"), n("inverted").alias("inverted"),
        n("missing_volume").alias("missing_volume"), n("late").alias("late_loads"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )
    # Trading calendar: one row per date any symbol has, numbered in time. It
    # grows with calendar days, not with symbols, so numbering it in one
    # ordered pass is cheap.
    calendar = raw.select("ts").distinct()
    calendar = calendar.withColumn("day_no", F.row_number().over(Window.orderBy("ts")))
    first = calendar.select(F.col("ts").alias("first_ts"), F.col("day_no").alias("first_no"))
    last = calendar.select(F.col("ts").alias("last_ts"), F.col("day_no").alias("last_no"))
    out = rep.join(first, "first_ts").join(last, "last_ts")
    inside = F.col("last_no") - F.col("first_no") - 1
    own_inside = F.greatest(F.col("bars") - 2, F.lit(0))
    out = out.withColumn("gaps", F.greatest(inside - own_inside, F.lit(0)).cast("long"))
    return out.select("symbol", "rows", "repeated_rows", "corrected_keys", "bars", "missing_close", "zero_close",
                      "nan_prices", "inverted", "missing_volume", "late_loads", "first_ts", "last_ts", "gaps")
