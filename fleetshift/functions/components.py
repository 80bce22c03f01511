"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def star(edges: DataFrame, large: bool) -> DataFrame:
    """Point neighbours of each node to the smallest of them: the larger ones, or the smaller ones."""
    if large:
        edges = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    joined = edges.join(smallest.withColumn("m", F.least("u", "m")), "u")
    if large:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = (joined.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(smallest.select("u", F.col("m").alias("v"))))
    return moved.where("u <> v").distinct()


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of all nodes with an edge.

    ``edges`` holds pairs ``u``, ``v`` of any type that has an order, also structs.
    Neighbours are re-pointed to their smallest common neighbour, in turn larger
    and smaller ones, until only stars are left; this takes few rounds even on
    long chains.  Each round is written below ``folder``, so a lost executor
    repeats one round at most.
    """
    current = stored(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                     .where("u <> v").distinct(), f"{folder}/start")
    before, step = None, 0
    while True:
        size = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 40))).first()
        if size == before or not size[0]:
            break
        before, step = size, step + 1
        current = stored(star(star(current, large=True), large=False), f"{folder}/{step}")
    roots = current.select(F.col("v").alias("node")).distinct()
    return (current.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))
