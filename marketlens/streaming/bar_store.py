"""A restartable bar store fed by daily-bar loads.

Each micro-batch of loads is appended to the store, one row per (symbol, ts);
of all stored rows of a key, that of the largest ``load_seq`` counts. So the
store does not depend on how loads are batched or ordered, and applying a batch
again after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.clean import with_nan_as_null
from marketlens.streaming.signals import read_bar_stream
from marketlens.streaming.tables import newest, read_epochs, write_epoch

STORE_COLUMNS = ("symbol", "ts", "open", "high", "low", "close", "volume", "exchange", "load_seq", "loaded_at")
KEY = ("symbol", "ts")


def run_bar_store(spark: SparkSession, source: str, out_dir: str, pattern: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """Merge the new loads at ``source`` into the store under ``out_dir``; return the whole store."""
    def apply(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(newest(with_nan_as_null(batch.select(*STORE_COLUMNS)), KEY, "load_seq"), epoch_id, f"{out_dir}/store")

    q = (read_bar_stream(spark, source, pattern, max_files).writeStream.foreachBatch(apply)
         .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return read_epochs(spark, f"{out_dir}/store", KEY, "load_seq").select(*STORE_COLUMNS)
