"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b); component is its smallest reachable node.

    Links are turned into stars around the smallest node in alternating steps, each of which
    keeps every component connected and its links no more than they were.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        # each node hands its larger neighbours to the smallest node it knows
        both = saved(links.select("a", "b").union(links.select("b", "a")), "links")
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        links = saved(both.filter("b > a").join(least, "a").filter("b <> least")
                      .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "links")
        # each node joins itself and its smaller neighbours to the smallest of these
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        joined = links.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = saved(joined.filter("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = now
