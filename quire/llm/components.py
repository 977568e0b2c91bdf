"""Connected components of a link table, by alternating star contraction.

Each pass links every node to the smallest node it sees: first its larger
neighbours (large star), then its smaller ones (small star). The link table
never grows, passes are few (about the logarithm of the longest chain), and
what leaves a pass is written to the checkpoint folder, so a lost executor
costs one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame) -> DataFrame:
    """Link each ``a``'s neighbours and ``a`` itself to the smallest of them all."""
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return links.join(least, "a")


def connected(links: DataFrame) -> DataFrame:
    """Give each linked node its component's smallest node.

    ``links`` has two columns, ``a`` and ``b``, of one orderable type; direction,
    repeats, loops and nulls don't matter. Returns ``node``, ``root``, one row
    per node that has a link, roots included. No links give no rows.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = links.checkpoint()
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        small = _star(large)
        links = (
            small.select(F.col("b").alias("a"), F.col("root").alias("b"))
            .union(small.select("a", F.col("root").alias("b")))
            .filter("a <> b")
            .distinct()
            .checkpoint()
        )
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
