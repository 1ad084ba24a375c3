"""Tables written between steps, and connected components of link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketlens.session import new_work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back: later steps start from the files, on any executor."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """The connected components of an undirected graph given as links (a, b) of long ids.

    Returns ``node`` and ``component`` (the smallest node reachable) for every
    node with a link to another one. In each round every node joins the
    neighbour that comes first in a random order, and the links between the
    joined groups make the next, much smaller graph; the rounds grow with the
    logarithm of the longest chain. Nodes with very many links are only ever
    aggregated or joined, never gathered.
    """
    joined = None
    links = saved(links.select("a", "b").where("a <> b").distinct(), "links")
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy(F.col("a").alias("node")).agg(F.min_by("b", F.xxhash64("b")).alias("to"))
        first = saved(first.select("node", F.when(F.xxhash64("to") < F.xxhash64("node"), F.col("to")).otherwise(F.col("node")).alias("to")), "joined")
        if joined is None:
            joined = first
        else:
            step = first.select(F.col("node").alias("to"), F.col("to").alias("next"))
            joined = saved(joined.join(step, "to", "left").select("node", F.coalesce("next", "to").alias("to")), "joined")
        for end in ("a", "b"):
            links = links.join(first.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("to", end)
        links = saved(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct(), "links")
    if joined is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = joined.groupBy("to").agg(F.min("node").alias("component"))
    return joined.join(smallest, "to").select("node", "component")
