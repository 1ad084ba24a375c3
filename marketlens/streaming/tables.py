"""Tables that streams keep up to date, as plain Parquet folders.

Every micro-batch writes its rows to a folder of its own, named by its number,
so a batch that is repeated after a restart writes the same rows again. The
newest row of each key counts; it is picked when the table is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, schema: StructType, path: str, pattern: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """The table at ``path``, one Parquet file or a folder of them, as a stream.

    A run takes all files that are new since its checkpoint as one micro-batch,
    so rows of one day may be spread over files in any way. ``max_files``
    limits a micro-batch to so many files, for feeds whose files land in order;
    ``pattern`` picks files by name.
    """
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    path = path.rstrip("/")
    if set(path) & set("*?[{"):
        return reader.parquet(path)
    # Streams take a plain path for a folder only; a pattern may also match a single file.
    return reader.option("basePath", path.rpartition("/")[0]).parquet(f"{path[:-1]}[{path[-1]}]")


def write_epoch(batch: DataFrame, epoch_id: int, table_dir: str) -> None:
    """Store the rows of micro-batch ``epoch_id``."""
    batch.write.mode("overwrite").parquet(f"{table_dir}/epoch={epoch_id}")


def commit_epoch(spark: SparkSession, epoch_id: int, table_dir: str) -> None:
    """Note that micro-batch ``epoch_id`` has written all its rows, for tables whose last folder is read by itself."""
    spark.range(1).write.mode("overwrite").parquet(f"{table_dir}/_commits/epoch={epoch_id}")


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """The folder of the newest committed micro-batch, or None before the first."""
    try:
        commits = spark.read.parquet(f"{table_dir}/_commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # anything else must not pass for an empty table
            raise
        return None
    return f"{table_dir}/epoch={commits.agg(F.max('epoch')).first()[0]}"


def newest(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Per key, the row with the largest ``order``."""
    others = [c for c in rows.columns if c not in keys]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), order).alias("_r"))
    return best.select(*keys, *(F.col(f"_r.{c}").alias(c) for c in others))


def read_epochs(spark: SparkSession, table_dir: str, keys: Sequence[str], order: str = "epoch") -> DataFrame:
    """The table's current rows: the newest row of each key over all micro-batches."""
    return newest(spark.read.parquet(table_dir), keys, order).drop("epoch")
