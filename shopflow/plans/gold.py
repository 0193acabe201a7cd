"""Gold jobs and dashboard views over the landed tables.

Each job cleans its inputs with the silver cleaners (row-wise projections that
fuse into the scan stage), reduces them to current versions, computes its KPI
and, for the five KPI tables, publishes the run date's gold snapshot.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import kpis, silver
from shopflow.plans.silver import (
    SILVER_CUSTOMERS_SQL,
    SILVER_INVENTORY_SQL,
    SILVER_ORDER_ITEMS_SQL,
    SILVER_ORDERS_SQL,
    SILVER_PRODUCTS_SQL,
    SILVER_RETURNS_SQL,
    refresh_silver,
    silver_path,
)
from shopflow.sources import storage
from shopflow.sources.landing import new_workspace, read_table

# Published name of each KPI table.
GOLD_TABLES = {
    "daily_gmv": "kpi_01_gmv",
    "return_rate_by_category": "kpi_06_return_rate_by_category",
    "inventory_value": "kpi_07_inventory_turnover",
    "aov_by_segment": "kpi_08_aov",
    "repeat_purchase_rate": "kpi_09_repeat_purchase_rate",
}


# The silver tables that each KPI is computed from.
KPI_INPUTS = {
    "daily_gmv": ("orders", "order_items"),
    "return_rate_by_category": ("order_items", "products", "returns"),
    "inventory_value": ("inventory", "products"),
    "aov_by_segment": ("orders", "customers"),
    "repeat_purchase_rate": ("orders",),
}


class ShopTables:
    """The silver view of the landed shop tables under one root, built lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def customers(self) -> DataFrame:
        return silver.clean_customers(self._read("customers"))

    @property
    def orders(self) -> DataFrame:
        return silver.clean_orders(self._read("shop_orders"))

    @property
    def items(self) -> DataFrame:
        return silver.clean_order_items(self._read("order_items"))

    @property
    def products(self) -> DataFrame:
        return silver.clean_products(self._read("products"))

    @property
    def inventory(self) -> DataFrame:
        return silver.clean_inventory(self._read("inventory"))

    @property
    def returns(self) -> DataFrame:
        return silver.clean_returns(self._read("order_returns"))

    @property
    def clickstream(self) -> DataFrame:
        return silver.clean_clickstream(self._read("clickstream"))


class PublishedTables:
    """The silver tables that were published on one day, under the same names as in ``ShopTables``."""

    NAMES = {"customers": "customers", "orders": "orders", "items": "order_items", "products": "products",
             "inventory": "inventory", "returns": "returns", "clickstream": "clickstream_events"}

    def __init__(self, spark: SparkSession, lake: str, run_date: dt.date):
        self.spark, self.lake, self.run_date = spark, lake, run_date

    def __getattr__(self, name: str) -> DataFrame:
        if name not in self.NAMES:
            raise AttributeError(name)
        return storage.read_snapshot(self.spark, silver_path(self.lake, self.NAMES[name]), self.run_date)


def compute_kpi(t: ShopTables | PublishedTables, name: str) -> DataFrame:
    if name == "daily_gmv":
        return kpis.daily_gmv(t.orders, t.items)
    if name == "aov_by_segment":
        return kpis.aov_by_segment(t.orders, t.customers)
    if name == "repeat_purchase_rate":
        return kpis.repeat_purchase_rate(t.orders)
    if name == "return_rate_by_category":
        return kpis.return_rate_by_category(t.items, t.products, t.returns)
    if name == "inventory_value":
        return kpis.inventory_value(t.inventory, t.products)
    raise KeyError(name)


def gold_path(lake: str, name: str) -> str:
    return os.path.join(lake, "gold", GOLD_TABLES[name])


def publish_kpi(spark: SparkSession, root: str, name: str, lake: str | None = None,
                run_date: dt.date | None = None) -> DataFrame:
    """Compute one KPI and write it as the run date's gold snapshot; returns the stored rows."""
    lake = lake or new_workspace(spark, "gold")
    run_date = run_date or dt.date.today()
    path = gold_path(lake, name)
    storage.write_snapshot(compute_kpi(ShopTables(spark, root), name), path, run_date)
    return storage.read_snapshot(spark, path, run_date)


def gold_daily_gmv(spark: SparkSession, root: str, lake: str | None = None, run_date=None) -> DataFrame:
    """Daily gross merchandise value of active orders, published to gold."""
    return publish_kpi(spark, root, "daily_gmv", lake, run_date)


def gold_aov_by_segment(spark: SparkSession, root: str, lake: str | None = None, run_date=None) -> DataFrame:
    """Average order value and order count per customer segment, published to gold."""
    return publish_kpi(spark, root, "aov_by_segment", lake, run_date)


def gold_repeat_purchase_rate(spark: SparkSession, root: str, lake: str | None = None, run_date=None) -> DataFrame:
    """Share of customers with repeat orders, published to gold."""
    return publish_kpi(spark, root, "repeat_purchase_rate", lake, run_date)


def gold_return_rate_by_category(spark: SparkSession, root: str, lake: str | None = None,
                                 run_date=None) -> DataFrame:
    """Return rate per product category with a high-risk flag, published to gold."""
    return publish_kpi(spark, root, "return_rate_by_category", lake, run_date)


def gold_inventory_value(spark: SparkSession, root: str, lake: str | None = None, run_date=None) -> DataFrame:
    """Mean stock value per product, published to gold."""
    return publish_kpi(spark, root, "inventory_value", lake, run_date)


def refresh_gold(spark: SparkSession, root: str, lake: str | None = None,
                 run_date: dt.date | None = None) -> DataFrame:
    """Compute and publish all five KPI tables from the day's silver snapshot; one row per table with its row count.

    Silver is refreshed first if the lake has no table of that day. A KPI whose silver table was not
    published, because it failed its gate, is left out and has no row count.
    """
    lake = lake or new_workspace(spark, "gold")
    run_date = run_date or dt.date.today()

    def published(table: str) -> bool:
        return storage.table_exists(spark, storage.snapshot_path(silver_path(lake, table), run_date))

    if not any(map(published, PublishedTables.NAMES.values())):
        refresh_silver(spark, root, lake, dt.datetime.combine(run_date, dt.datetime.now().time()))
    tables, rows = PublishedTables(spark, lake, run_date), []
    for name, table in GOLD_TABLES.items():
        count = None
        if all(map(published, KPI_INPUTS[name])):
            storage.write_snapshot(compute_kpi(tables, name), gold_path(lake, name), run_date)
            count = storage.read_snapshot(spark, gold_path(lake, name), run_date).count()
        rows.append((table, name, count))
    return spark.createDataFrame(rows, "table_name string, kpi string, row_count bigint")


def executive_monthly_view(spark: SparkSession, root: str) -> DataFrame:
    """Monthly value, orders, mean value and active customers of non-cancelled orders."""
    return kpis.executive_monthly(ShopTables(spark, root).orders)


def customer_ltv_view(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime order count, value and tier of every customer."""
    t = ShopTables(spark, root)
    return kpis.customer_ltv(t.customers, t.orders)


def inventory_health_view(spark: SparkSession, root: str) -> DataFrame:
    """Mean stock, write-offs and inventory rows per product category."""
    t = ShopTables(spark, root)
    return kpis.inventory_health(t.inventory, t.products)


def ltv_tier_summary_view(spark: SparkSession, root: str) -> DataFrame:
    """Customers and mean lifetime value per value tier."""
    return kpis.ltv_tier_summary(customer_ltv_view(spark, root))


def top_stock_categories_view(spark: SparkSession, root: str) -> DataFrame:
    """The ten categories with the highest mean stock."""
    return kpis.top_stock_categories(inventory_health_view(spark, root))


def return_rate_ranking_view(spark: SparkSession, root: str) -> DataFrame:
    """Categories ranked by return rate in percent beside the 15% line."""
    t = ShopTables(spark, root)
    return kpis.return_rate_ranking(kpis.return_rate_by_category(t.items, t.products, t.returns))


# Reference SQL (DuckDB dialect) for each KPI and view, over the landed tables.
CURRENT_ORDERS_SQL = f"""
SELECT * FROM ({SILVER_ORDERS_SQL}) o
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingest_ts DESC) = 1
"""
CURRENT_ITEMS_SQL = f"""
SELECT * FROM ({SILVER_ORDER_ITEMS_SQL}) i
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY _ingest_ts DESC) = 1
"""
CURRENT_PRODUCTS_SQL = f"""
SELECT * FROM ({SILVER_PRODUCTS_SQL}) p
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _ingest_ts DESC) = 1
"""
CURRENT_INVENTORY_SQL = f"""
SELECT * FROM ({SILVER_INVENTORY_SQL}) v
QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY _ingest_ts DESC) = 1
"""

DAILY_GMV_SQL = f"""
SELECT o.order_date, sum(i.quantity * i.unit_price) AS gmv
FROM ({CURRENT_ORDERS_SQL}) o JOIN ({CURRENT_ITEMS_SQL}) i ON o.order_id = i.order_id
WHERE o.status <> 'CANCELLED' AND o.order_date IS NOT NULL
GROUP BY o.order_date
"""

AOV_BY_SEGMENT_SQL = f"""
SELECT c.segment, round_even(avg(o.total_amount), 2) AS aov, count(DISTINCT o.order_id) AS order_count
FROM ({CURRENT_ORDERS_SQL}) o LEFT JOIN ({SILVER_CUSTOMERS_SQL}) c ON o.customer_id = c.customer_id
WHERE o.status <> 'CANCELLED' AND c.segment IS NOT NULL
GROUP BY c.segment
"""

REPEAT_PURCHASE_RATE_SQL = f"""
SELECT 'repeat_purchase_rate' AS metric, round_even(avg(CASE WHEN n >= 2 THEN 1.0 ELSE 0.0 END), 4) AS value
FROM (SELECT customer_id, count(*) AS n FROM ({CURRENT_ORDERS_SQL}) o
      WHERE customer_id IS NOT NULL GROUP BY customer_id)
"""

RETURN_RATE_BY_CATEGORY_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT i.order_id, p.category_name
  FROM ({CURRENT_ITEMS_SQL}) i LEFT JOIN ({CURRENT_PRODUCTS_SQL}) p ON i.product_id = p.product_id
  WHERE p.category_name IS NOT NULL
), rets AS (SELECT DISTINCT order_id, return_id FROM order_returns WHERE order_id IS NOT NULL),
tot AS (SELECT category_name, count(*) AS total_orders FROM pairs GROUP BY category_name),
rc AS (SELECT category_name, count(DISTINCT return_id) AS return_count
       FROM pairs JOIN rets USING (order_id) GROUP BY category_name)
SELECT tot.category_name, total_orders, coalesce(return_count, 0)::BIGINT AS return_count,
  round_even(coalesce(return_count, 0) / total_orders, 4) AS return_rate,
  round_even(coalesce(return_count, 0) / total_orders, 4) > 0.15 AS high_risk
FROM tot LEFT JOIN rc ON tot.category_name = rc.category_name
"""

INVENTORY_VALUE_SQL = f"""
SELECT v.product_id, avg(v.stock_qty * p.price) AS avg_inventory_value,
  coalesce(avg(v.stock_qty * p.price) > 0, false) AS is_dead_stock
FROM ({CURRENT_INVENTORY_SQL}) v LEFT JOIN ({CURRENT_PRODUCTS_SQL}) p ON v.product_id = p.product_id
GROUP BY v.product_id
"""

INVENTORY_HEALTH_SQL = f"""
SELECT p.category_name, avg(v.stock_qty) AS avg_stock, count_if(v.is_writeoff) AS writeoff_count,
  count(*) AS total_skus
FROM ({CURRENT_INVENTORY_SQL}) v JOIN ({CURRENT_PRODUCTS_SQL}) p ON v.product_id = p.product_id
GROUP BY p.category_name
"""

TOP_STOCK_CATEGORIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_stock DESC, category_name ASC NULLS LAST) AS INTEGER) AS rank,
  category_name, avg_stock, writeoff_count, total_skus
FROM ({INVENTORY_HEALTH_SQL}) h
ORDER BY avg_stock DESC, category_name ASC NULLS LAST LIMIT 10
"""

RETURN_RATE_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY return_rate DESC, category_name ASC) AS INTEGER) AS rank,
  category_name, return_rate * 100 AS return_rate_pct, 15.0 AS threshold_pct, high_risk
FROM ({RETURN_RATE_BY_CATEGORY_SQL}) r
"""


def promotion_performance_view(spark: SparkSession, root: str) -> DataFrame:
    """Orders, customers, value and in-window share of the orders carrying each promotion."""
    return kpis.promotion_performance(read_table(spark, root, "promotions"), ShopTables(spark, root).orders)


PROMOTION_PERFORMANCE_SQL = f"""
WITH p AS (
  SELECT promo_id, promo_name,
    CASE WHEN regexp_matches(start_date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END
      AS start_date,
    CASE WHEN regexp_matches(end_date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END
      AS end_date,
    TRY_CAST(trim(regexp_replace(discount_pct, '%$', '')) AS DOUBLE) AS discount_pct
  FROM promotions QUALIFY row_number() OVER (PARTITION BY promo_id ORDER BY _ingest_ts DESC) = 1
), o AS (SELECT * FROM ({CURRENT_ORDERS_SQL}) co WHERE promo_id IS NOT NULL),
a AS (SELECT o.promo_id, count(*) AS orders, count(DISTINCT o.customer_id) AS customers,
        sum(o.total_amount) AS total_amount, avg(o.total_amount) AS avg_amount,
        sum(CASE WHEN o.order_date BETWEEN p.start_date AND p.end_date THEN 1 ELSE 0 END) AS inside
      FROM o JOIN p ON o.promo_id = p.promo_id GROUP BY o.promo_id)
SELECT p.promo_id, p.promo_name, p.discount_pct, coalesce(a.orders, 0) AS orders, coalesce(a.customers, 0) AS customers,
  a.total_amount, a.avg_amount, a.inside / a.orders AS in_window_share
FROM p LEFT JOIN a ON p.promo_id = a.promo_id
"""
