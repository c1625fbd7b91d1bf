"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.runtime import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them: the larger
    neighbours in a large star, the node and its smaller ones in a small star.
    Links are held as (u, v) with u > v."""
    around = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v"))) if large else links
    smallest = around.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    moved = around.join(smallest, "u")
    if large:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(smallest.select("u", F.col("m").alias("v")))
    return moved.where("u > v").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node that has a link, where the component
    is the smallest node that can be reached.

    Alternates large and small stars until every node links straight to its
    smallest node; the number of turns grows with the logarithm of the
    component's size. Links from a node to itself and null ends are ignored.
    """
    current = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(f"{a} <> {b}").distinct(), "links")
    digest = None
    while True:
        found = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == digest or not found[0]:
            break
        digest = found
        current = stored(_star(_star(current, large=True), large=False), "links")
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
