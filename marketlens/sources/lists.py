"""Ticker list files: symbol lists split by first character and sector lists.

A list file is Markdown: a heading, a note, then one bullet per ticker. A line
is a bullet when, after trimming white space (carriage returns included), it
starts with ``-`` or ``*``, white space and a ticker. The ticker is trimmed and
upper-cased and otherwise kept as written (``&``, ``-``, leading digits and the
``.NS`` suffix stay). Symbol lists are ``symbols-<shard>.md``; sector lists are
``sector/<name>.md`` and the file stem, with its case, names the sector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BULLET = r"^[-*]\s+(\S.*)$"
SYMBOL_LIST = r"^symbols-(.+)\.md$"
SECTOR_LIST = r"^sector/(.+)\.md$"


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of every kind, not only spaces."""
    x = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(x, r"^\s+|\s+$", "")


def bullet_ticker(text="text") -> Column:
    """The upper-cased ticker of a bullet line, NULL for any other line."""
    line = strip_ws(text)
    ticker = F.regexp_extract(line, BULLET, 1)
    return F.when(line.rlike(BULLET), F.upper(strip_ws(ticker)))


def read_list_files(spark: SparkSession, root: str) -> DataFrame:
    """Read Markdown list files under ``root`` into ``(path, line_no, text)`` rows.

    ``path`` is relative to ``root`` (``symbols-A.md``, ``sector/IT.md``). Line
    numbers are not needed to parse bullets, so they are left NULL.
    """
    root = root.rstrip("/")
    lines = (spark.read.option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.md").text(root)
             .select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("text")))
    rel = F.regexp_extract(F.col("file"), r"((sector/)?[^/]+\.md)$", 1)
    return lines.select(rel.alias("path"), F.lit(None).cast("long").alias("line_no"), "text")


def symbol_lists(lines: DataFrame) -> DataFrame:
    """One row per distinct (symbol, shard) of the symbol lists."""
    listed = lines.filter(F.col("path").rlike(SYMBOL_LIST))
    out = listed.select(bullet_ticker().alias("symbol"),
                        F.regexp_extract("path", SYMBOL_LIST, 1).alias("shard"))
    return out.filter(F.col("symbol").isNotNull()).distinct()


def sector_lists(lines: DataFrame) -> DataFrame:
    """One row per distinct (symbol, sector_list) of the sector lists."""
    listed = lines.filter(F.col("path").rlike(SECTOR_LIST))
    out = listed.select(bullet_ticker().alias("symbol"),
                        F.regexp_extract("path", SECTOR_LIST, 1).alias("sector_list"))
    return out.filter(F.col("symbol").isNotNull()).distinct()


def listed_symbols(lines: DataFrame) -> DataFrame:
    """Distinct symbols of the symbol lists, whatever their shard."""
    return symbol_lists(lines).select("symbol").distinct()


def read_symbol_lists(spark: SparkSession, root: str) -> DataFrame:
    """Listed symbols with their shard from the ``symbols-<shard>.md`` files under ``root``."""
    return symbol_lists(read_list_files(spark, root))


def read_sector_lists(spark: SparkSession, root: str) -> DataFrame:
    """(symbol, sector_list) memberships from the ``sector/<name>.md`` files under ``root``."""
    return sector_lists(read_list_files(spark, root))


def list_overlap(members: DataFrame, item: str = "symbol", group: str = "sector_list") -> DataFrame:
    """(sector_a, sector_b, shared): items common to each pair of groups, a < b.

    Items are first grouped by their exact set of groups, so the group pairs
    are generated once per distinct combination (weighted by how many items
    have it) rather than once per item, and no rows are joined pairwise.
    """
    sets = members.groupBy(item).agg(F.array_sort(F.collect_set(group)).alias("lists"))
    combos = sets.filter(F.size("lists") >= 2).groupBy("lists").agg(F.count(F.lit(1)).alias("n"))
    last = F.size("lists") - 1
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(0), last - 1),
        lambda i: F.transform(F.sequence(i + 1, last),
                              lambda j: F.struct(F.col("lists")[i].alias("a"), F.col("lists")[j].alias("b")))))
    exploded = combos.select("n", F.explode(pairs).alias("p"))
    return exploded.groupBy(F.col("p.a").alias("sector_a"), F.col("p.b").alias("sector_b")).agg(
        F.sum("n").alias("shared"))
