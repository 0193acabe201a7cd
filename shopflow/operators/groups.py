"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest member of its group, for every node that is not its own root.

    ``links`` has columns ``a`` and ``b``; nulls, loops and repeated links add nothing. In each
    round every node hands its larger neighbours, then its smaller ones, to the smallest that it
    knows, until each group is a star. Only minima and links move, so a node with very many
    links is never held by one task.
    """
    nodes = links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct().checkpoint()
    state = None
    while state != (state := nodes.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()):
        both = nodes.union(nodes.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = both.filter("other > node").join(least, "node").select(F.col("other").alias("node"), F.least("node", "least").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").filter("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        nodes = smaller.union(least).distinct().checkpoint()
    return nodes
