"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelytics.session import materialize


def components(links: DataFrame) -> DataFrame:
    """For links (a, b) the smallest node that each node reaches: (node, component).
    Nodes that are the smallest of their component are left out.

    Each round hangs the larger neighbours of every node on its smallest one, then
    does the same for the smaller neighbours.  A component of any shape becomes a
    star in about log(size) rounds; its rows never grow in number.  Minima are
    combined before the shuffle, so a node with very many links is no hot spot.
    """
    def shrink(pairs: DataFrame, larger: bool) -> DataFrame:
        """From (a, b) with a > b: link each node's larger (or smaller) neighbours,
        and for the smaller ones the node itself, to the least of them."""
        both = pairs.select(F.col("a").alias("n"), F.col("b").alias("m"))
        if larger:
            both = both.union(pairs.select(F.col("b").alias("n"), F.col("a").alias("m")))
        least = both.groupBy("n").agg(F.min("m").alias("low"))
        least = least.select("n", F.least("n", "low").alias("low"))
        if larger:
            moved = both.join(least, "n").filter("m > n").select(F.col("m").alias("a"),
                                                                 F.col("low").alias("b"))
        else:
            moved = both.join(least, "n").select(F.col("m").alias("a"), F.col("low").alias("b"))
            moved = moved.union(least.select(F.col("n").alias("a"), F.col("low").alias("b")))
        return moved.filter("a != b").distinct()

    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = links.filter("a != b").distinct(), None
    while True:
        links = materialize(shrink(shrink(links, True), False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
