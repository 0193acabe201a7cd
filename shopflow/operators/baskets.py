"""Products bought together: exact counts of product pairs over all orders.

An order with n products has n(n-1)/2 pairs. Its products are dealt into blocks of
bounded size, and each pair of blocks is a piece of work of its own, so that one order
of thousands of products is counted by many tasks. Pairs are added up before they
are exchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 500  # products of one order that are paired in one piece


def baskets_of(items: DataFrame) -> DataFrame:
    """Which products each order holds, whatever their quantity."""
    return items.select("order_id", "product_id").dropna().distinct()


def pair_counts(baskets: DataFrame, block: int = BLOCK) -> DataFrame:
    """``a`` < ``b`` and how many orders hold both."""
    sizes = baskets.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    placed = baskets.join(sizes, "order_id").withColumn("own", F.pmod(F.xxhash64("product_id"), "blocks").cast("int"))
    # A product takes part in the pieces that its block forms with every block of the order.
    dealt = placed.select("order_id", "product_id", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    first = F.col("own") <= F.col("other")
    pieces = dealt.groupBy("order_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).agg(
        F.collect_list(F.when(first, F.col("product_id"))).alias("left"), F.collect_list(F.when(~first, F.col("product_id"))).alias("right"))
    # Within a single block all products are on the left and meet each other once.
    within = F.col("low") == F.col("high")
    left = pieces.select(within.alias("within"), F.explode("left").alias("x"), F.when(within, F.col("left")).otherwise(F.col("right")).alias("partners"))
    pairs = left.select("within", "x", F.explode("partners").alias("y")).filter(~F.col("within") | (F.col("x") < F.col("y")))
    return pairs.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.count(F.lit(1)).alias("orders_together"))


def bought_together(items: DataFrame, top: int = 5, block: int = BLOCK) -> DataFrame:
    """For each product, the ``top`` other products most often found in the same orders.

    ``share`` is the part of the product's orders that hold the other one too; ``lift``
    compares it with the other product's part of all orders.
    """
    baskets = baskets_of(items).checkpoint()
    counts = pair_counts(baskets, block)
    both = counts.select(F.col("a").alias("product_id"), F.col("b").alias("other_product_id"), "orders_together").unionByName(
        counts.select(F.col("b").alias("product_id"), F.col("a").alias("other_product_id"), "orders_together"))
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "other_product_id")
    ranked = both.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    total = baskets.select("order_id").distinct().count()
    share = F.col("orders_together") / F.col("orders")
    return (
        ranked.join(orders, "product_id")
        .join(orders.select(F.col("product_id").alias("other_product_id"), F.col("orders").alias("other_orders")), "other_product_id")
        .select("product_id", "rank", "other_product_id", "orders_together", share.alias("share"), (share / (F.col("other_orders") / F.lit(total))).alias("lift"))
    )
