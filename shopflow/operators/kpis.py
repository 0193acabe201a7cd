"""Gold KPIs and the analytic dashboard views.

Inputs are silver tables; each operator first reduces them to the current
version per key. Facts are aggregated to their join key before joining
dimensions where the definition allows, so the big side shuffles once and
the join sees one row per key. Dimension joins are left to adaptive execution,
which broadcasts a side only after measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.numeric import round_half_even, safe_ratio
from shopflow.operators.current import latest_per_key

HIGH_RISK_RETURN_RATE = 0.15
LTV_HIGH = 5000
LTV_MID = 1000


def _current(df: DataFrame, key: str, columns: list[str] | None) -> DataFrame:
    """Latest version per key, reading only ``columns`` (all when None).

    Projecting first lets the scan read just those columns; versions of a key
    delivered at the same time are identical, so the chosen row is the same.
    """
    if columns is not None:
        df = df.select(key, "_ingest_ts", *[c for c in columns if c not in (key, "_ingest_ts")])
    return latest_per_key(df, key)


def current_orders(orders: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return _current(orders, "order_id", columns)


def current_items(items: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return _current(items, "order_item_id", columns)


def current_products(products: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return _current(products, "product_id", columns)


def current_inventory(inventory: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return _current(inventory, "inventory_id", columns)


def active(orders: DataFrame) -> DataFrame:
    """Orders that are not cancelled (UNKNOWN counts as active)."""
    return orders.filter(F.col("status") != F.lit("CANCELLED"))


def daily_gmv(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order date: sum of quantity x unit price over items of active orders."""
    per_order = (
        current_items(items, ["order_id", "quantity", "unit_price"])
        .groupBy("order_id")
        .agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("gmv"))
    )
    live = active(current_orders(orders, ["order_date", "status"])).filter(F.col("order_date").isNotNull()).select("order_id", "order_date")
    return live.join(per_order, "order_id", "inner").groupBy("order_date").agg(F.sum("gmv").alias("gmv"))


def aov_by_segment(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer segment: mean amount (2 places, half to even) and distinct orders, active orders only."""
    # Current orders are unique per order_id, so per-customer partial sums and
    # counts combine exactly into per-segment means and distinct order counts.
    per_customer = (
        active(current_orders(orders, ["customer_id", "status", "total_amount"]))
        .groupBy("customer_id")
        .agg(
            F.sum("total_amount").alias("amount"),
            F.count("total_amount").alias("priced"),
            F.count(F.lit(1)).alias("orders"),
        )
    )
    seg = customers.select("customer_id", "segment")
    joined = per_customer.join(seg, "customer_id", "inner").filter(F.col("segment").isNotNull())
    return joined.groupBy("segment").agg(
        round_half_even(safe_ratio(F.sum("amount"), F.sum("priced")), 2).alias("aov"),
        F.sum("orders").cast("long").alias("order_count"),
    )


def repeat_purchase_rate(orders: DataFrame) -> DataFrame:
    """Share of ordering customers with two or more orders, any status (4 places)."""
    per_customer = (
        current_orders(orders, ["customer_id"])
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_customer.agg(
        round_half_even(F.avg((F.col("n") >= 2).cast("double")), 4).alias("value")
    ).select(F.lit("repeat_purchase_rate").alias("metric"), "value")


def order_categories(items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (order_id, category_name) pairs of current items, named categories only."""
    cats = current_products(products, ["category_name"]).select("product_id", "category_name")
    return (
        current_items(items, ["order_id", "product_id"])
        .select("order_id", "product_id")
        .join(cats, "product_id", "left")
        .filter(F.col("category_name").isNotNull())
        .select("order_id", "category_name")
        .distinct()
    )


def return_rate_by_category(items: DataFrame, products: DataFrame, returns: DataFrame) -> DataFrame:
    """Per category: distinct orders, distinct linked returns, rate (4 places) and high-risk flag."""
    pairs = order_categories(items, products)
    totals = pairs.groupBy("category_name").agg(F.count(F.lit(1)).alias("total_orders"))
    rets = returns.filter(F.col("order_id").isNotNull()).select("order_id", "return_id").distinct()
    counted = (
        pairs.join(rets, "order_id", "inner")
        .groupBy("category_name")
        .agg(F.countDistinct("return_id").alias("return_count"))
    )
    rate = round_half_even(safe_ratio(F.col("return_count"), F.col("total_orders")), 4)
    return (
        totals.join(counted, "category_name", "left")
        .select(
            "category_name",
            "total_orders",
            F.coalesce(F.col("return_count"), F.lit(0)).cast("long").alias("return_count"),
        )
        .withColumn("return_rate", rate)
        .withColumn("high_risk", F.col("return_rate") > F.lit(HIGH_RISK_RETURN_RATE))
    )


def inventory_value(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Per product in inventory: mean stock x price, and whether any value is held."""
    prices = current_products(products, ["price"]).select("product_id", "price")
    value = (
        current_inventory(inventory, ["product_id", "stock_qty"])
        .select("product_id", "stock_qty")
        .join(prices, "product_id", "left")
        .groupBy("product_id")
        .agg(F.avg(F.col("stock_qty") * F.col("price")).alias("avg_inventory_value"))
    )
    return value.withColumn("is_dead_stock", F.coalesce(F.col("avg_inventory_value") > 0, F.lit(False)))


def executive_monthly(orders: DataFrame) -> DataFrame:
    """Per month of active orders: value, order count, mean value and distinct customers."""
    cols = ["customer_id", "order_date", "status", "total_amount"]
    live = active(current_orders(orders, cols)).withColumn("month", F.date_format("order_date", "yyyy-MM"))
    return live.groupBy("month").agg(
        F.sum("total_amount").alias("gmv"),
        F.countDistinct("order_id").alias("order_count"),
        F.avg("total_amount").alias("aov"),
        F.countDistinct("customer_id").alias("active_customers"),
    )


def customer_ltv(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every customer with lifetime order count and value (all statuses) and a value tier."""
    per_customer = (
        current_orders(orders, ["customer_id", "total_amount"])
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("total_amount").alias("lifetime_value"),
            F.avg("total_amount").alias("avg_order_value"),
        )
    )
    ltv = F.col("lifetime_value")
    return (
        customers.select("customer_id", "segment", "city")
        .join(per_customer, "customer_id", "left")
        .select(
            "customer_id",
            "segment",
            "city",
            F.coalesce(F.col("order_count"), F.lit(0)).cast("long").alias("order_count"),
            "lifetime_value",
            "avg_order_value",
            F.when(ltv > LTV_HIGH, "High").when(ltv > LTV_MID, "Mid").otherwise("Low").alias("ltv_tier"),
        )
    )


def inventory_health(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: mean stock, write-off rows and inventory rows of inventory joined to products."""
    cats = current_products(products, ["category_name"]).select("product_id", "category_name")
    return (
        current_inventory(inventory, ["product_id", "stock_qty", "is_writeoff"])
        .join(cats, "product_id", "inner")
        .groupBy("category_name")
        .agg(
            F.avg("stock_qty").alias("avg_stock"),
            F.count_if(F.col("is_writeoff")).alias("writeoff_count"),
            F.count(F.lit(1)).alias("total_skus"),
        )
    )


def ltv_tier_summary(ltv: DataFrame) -> DataFrame:
    return ltv.groupBy("ltv_tier").agg(F.count(F.lit(1)).alias("cnt"), F.avg("lifetime_value").alias("avg_ltv"))


def top_stock_categories(health: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with the highest mean stock (ties by name, nulls last), ranked."""
    order = [F.col("avg_stock").desc(), F.col("category_name").asc_nulls_last()]
    top = health.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "category_name", "avg_stock", "writeoff_count", "total_skus",
    )


def return_rate_ranking(rates: DataFrame, threshold: float = HIGH_RISK_RETURN_RATE) -> DataFrame:
    """Categories by return rate, as percentages beside the risk line.

    The input has one row per product category, a small bounded table, so a
    single ordered window over it is cheap.
    """
    order = [F.col("return_rate").desc(), F.col("category_name").asc()]
    return rates.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "category_name",
        (F.col("return_rate") * 100).alias("return_rate_pct"),
        F.lit(threshold * 100).alias("threshold_pct"),
        "high_risk",
    )


def promotion_performance(promotions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per promotion: its discount, the current orders that carry it, their customers and value,
    and the share of those orders placed inside the promotion's own date window.

    Orders are aggregated per promotion before joining the (small) promotion
    table, so each side shuffles once.
    """
    from shopflow.functions.cleaning import parse_iso_date, strip_ws

    promos = latest_per_key(promotions, "promo_id").select(
        "promo_id", "promo_name",
        parse_iso_date("start_date").alias("start_date"), parse_iso_date("end_date").alias("end_date"),
        strip_ws(F.regexp_replace(F.col("discount_pct"), "%$", "")).try_cast("double").alias("discount_pct"),
    )
    used = current_orders(orders, ["customer_id", "order_date", "total_amount", "promo_id"]).filter(
        F.col("promo_id").isNotNull()
    )
    dated = used.join(promos.select("promo_id", "start_date", "end_date"), "promo_id", "inner")
    inside = F.col("order_date").between(F.col("start_date"), F.col("end_date"))
    per_promo = dated.groupBy("promo_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum("total_amount").alias("total_amount"),
        F.avg("total_amount").alias("avg_amount"),
        F.count_if(inside).alias("_inside"),
    )
    return promos.join(per_promo, "promo_id", "left").select(
        "promo_id", "promo_name", "discount_pct",
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
        "total_amount", "avg_amount",
        safe_ratio(F.col("_inside"), F.col("orders")).alias("in_window_share"),
    )
