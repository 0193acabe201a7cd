"""Jobs about single products: what is bought with them, and a scorecard from all sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import kpis
from shopflow.operators.baskets import bought_together
from shopflow.operators.current import latest_per_key
from shopflow.plans.clickstream import CLEAN_EVENTS_SQL, clean_events
from shopflow.plans.gold import CURRENT_INVENTORY_SQL, CURRENT_ITEMS_SQL, CURRENT_ORDERS_SQL, ShopTables
from shopflow.sources.files import image_metadata, parse_reviews
from shopflow.sources.landing import read_table


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """The five products most often ordered with each product, for recommendations on its page."""
    return bought_together(read_table(spark, root, "order_items"))


def product_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Stock, sales, returns, page views, reviews and image of every product in one table.

    Each source is reduced to one row per product before it meets the others.
    """
    shop = ShopTables(spark, root)

    def per_product(rows: DataFrame, *figures: F.Column) -> DataFrame:
        return rows.groupBy("product_id").agg(*figures)

    orders = kpis.active(kpis.current_orders(shop.orders, ["order_date", "status"])).filter("order_date IS NOT NULL").select("order_id")
    items = kpis.current_items(shop.items, ["order_id", "product_id", "quantity", "unit_price"])
    returned = read_table(spark, root, "order_returns").select("order_id").dropna().distinct().withColumn("returned", F.lit(1))
    sold = items.groupBy("product_id", "order_id").agg(
        F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("unit_price")).alias("value")).join(orders, "order_id").join(returned, "order_id", "left")
    sources = [
        per_product(kpis.current_inventory(shop.inventory, ["product_id", "stock_qty"]), F.sum("stock_qty").alias("stock")),
        per_product(sold, F.sum("units").alias("units_sold"), F.sum("value").alias("revenue"), F.count(F.lit(1)).alias("orders"), F.count("returned").alias("returned_orders")),
        per_product(clean_events(spark, root).filter(F.col("event_type") == "view"), F.count(F.lit(1)).alias("views")),
        per_product(parse_reviews(read_table(spark, root, "reviews")), F.count(F.lit(1)).alias("reviews")),
        per_product(image_metadata(read_table(spark, root, "product_images")), F.bool_or(~F.col("is_corrupt")).alias("has_image")),
    ]
    products = latest_per_key(read_table(spark, root, "products").select("product_id", "_ingest_ts", "category_name", "price"), "product_id")
    card = reduce(lambda left, right: left.join(right, "product_id", "left"), sources, products.drop("_ingest_ts"))
    return card.select(
        "product_id", "category_name", "price",
        *[F.coalesce(name, F.lit(0)).alias(name) for name in ("stock", "units_sold")],
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in ("orders", "returned_orders", "views", "reviews")],
        F.coalesce("has_image", F.lit(False)).alias("has_image"),
    )


# Reference SQL (DuckDB dialect) over the landed tables. Image headers cannot be read in SQL.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
held AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id),
pairs AS (
  SELECT x.product_id, y.product_id AS other_product_id, count(*) AS orders_together
  FROM baskets x JOIN baskets y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, other_product_id)::INTEGER AS rank FROM pairs
)
SELECT r.product_id, rank, other_product_id, orders_together, orders_together / h.orders AS share,
  orders_together / h.orders / (o.orders / (SELECT count(DISTINCT order_id) FROM baskets)) AS lift
FROM ranked r JOIN held h ON r.product_id = h.product_id JOIN held o ON r.other_product_id = o.product_id WHERE rank <= 5
"""

PRODUCT_FIGURES_SQL = f"""
WITH sold AS (
  SELECT i.* FROM ({CURRENT_ITEMS_SQL}) i JOIN ({CURRENT_ORDERS_SQL}) o ON i.order_id = o.order_id
  WHERE o.status <> 'CANCELLED' AND o.order_date IS NOT NULL
), latest AS (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _ingest_ts DESC) = 1)
SELECT p.product_id, p.category_name, p.price,
  (SELECT coalesce(sum(stock_qty), 0)::BIGINT FROM ({CURRENT_INVENTORY_SQL}) v WHERE v.product_id = p.product_id) AS stock,
  (SELECT coalesce(sum(quantity), 0)::BIGINT FROM sold WHERE sold.product_id = p.product_id) AS units_sold,
  (SELECT coalesce(sum(quantity * unit_price), 0) FROM sold WHERE sold.product_id = p.product_id) AS revenue,
  (SELECT count(DISTINCT order_id) FROM sold WHERE sold.product_id = p.product_id) AS orders,
  (SELECT count(DISTINCT order_id) FROM sold WHERE sold.product_id = p.product_id
     AND order_id IN (SELECT order_id FROM order_returns WHERE order_id IS NOT NULL)) AS returned_orders,
  (SELECT count(*) FROM ({CLEAN_EVENTS_SQL}) e WHERE e.product_id = p.product_id AND event_type = 'view') AS views,
  (SELECT count(*) FROM reviews WHERE file_path LIKE '%.txt'
     AND split_part(regexp_replace(parse_filename(file_path), '\\.txt$', ''), '_', 2) = p.product_id) AS reviews
FROM latest p
"""
