"""Jobs about the conduct of customers: refunds, linked accounts, and visits before an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.cleaning import parse_amount, parse_iso_date, strip_ws
from shopflow.operators import kpis
from shopflow.operators.groups import linked_groups
from shopflow.operators.visits import viewed_up_to, visits_up_to
from shopflow.plans.clickstream import CLEAN_EVENTS_SQL, clean_events
from shopflow.plans.gold import CURRENT_ORDERS_SQL, ShopTables
from shopflow.plans.silver import EDGE_SPACE_SQL, amount_sql, iso_date_sql
from shopflow.sources.landing import read_table, source_columns

DAYS_BEFORE_ORDER = 30


def refund_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every returned order with its refunds, and what does not fit the order itself.

    Redelivered returns count once. Returns are summed per order before they meet the orders;
    the smallest and the largest customer id tell whether any return names somebody else.
    """
    landed = read_table(spark, root, "order_returns")
    amount = parse_amount(F.replace("refund_amount", F.lit(","), F.lit("")), "Rs.")
    returned = landed.filter("order_id IS NOT NULL").select(*source_columns(landed)).distinct().groupBy("order_id").agg(
        F.count(F.lit(1)).alias("returns"), F.sum(amount).alias("refunded"), F.min(parse_iso_date("return_date")).alias("first_return"),
        F.min("customer_id").alias("least"), F.max("customer_id").alias("greatest"))
    orders = kpis.current_orders(ShopTables(spark, root).orders, ["customer_id", "order_date", "status", "total_amount"])
    both = returned.join(orders.withColumn("known", F.lit(True)), "order_id", "left")

    def flag(name: str, condition: str) -> F.Column:
        return F.coalesce(F.expr(condition), F.lit(False)).alias(name)

    return both.select(
        "order_id", "returns", "refunded", F.col("total_amount").alias("paid"), F.col("known").isNull().alias("unknown_order"),
        flag("not_shipped", "status <> 'SHIPPED'"), flag("other_customer", "least <> customer_id OR greatest <> customer_id"),
        flag("too_early", "first_return < order_date"), flag("over_refunded", "refunded - total_amount >= 0.005"))


def linked_account_groups(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that share an email or return each other's orders, directly or through others.

    Every account is listed with its group's smallest id, number of accounts, orders and returns.
    Accounts with the same email are each linked to the first of them, not to each other.
    """
    customers = read_table(spark, root, "customers").select("customer_id", F.lower(strip_ws("email")).alias("email")).distinct()
    accounts = customers.select("customer_id").distinct()
    orders = kpis.current_orders(ShopTables(spark, root).orders, ["customer_id"]).select("order_id", "customer_id")
    returns = read_table(spark, root, "order_returns").select("return_id", "order_id", "customer_id").distinct()
    mailed = customers.filter("email <> ''")
    by_email = mailed.join(mailed.groupBy("email").agg(F.min("customer_id").alias("b")), "email").select(F.col("customer_id").alias("a"), "b")
    by_return = returns.select("order_id", F.col("customer_id").alias("a")).join(orders.withColumnRenamed("customer_id", "b"), "order_id").select("a", "b").distinct()
    for side in ("a", "b"):
        by_return = by_return.join(accounts.withColumnRenamed("customer_id", side), side, "left_semi")
    groups = linked_groups(by_email.unionByName(by_return))
    members = accounts.join(groups.withColumnRenamed("node", "customer_id"), "customer_id", "left").select(
        "customer_id", F.coalesce("root", "customer_id").alias("group_id")).checkpoint()
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("accounts"))
    ordered = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")).join(members, "customer_id").groupBy("group_id").agg(F.sum("n").alias("orders"))
    # One return may name several accounts of a group.
    returned = returns.select("return_id", "customer_id").distinct().join(members, "customer_id").select("group_id", "return_id").distinct().groupBy(
        "group_id").agg(F.count(F.lit(1)).alias("returns"))
    figures = sizes.join(ordered, "group_id", "left").join(returned, "group_id", "left").fillna(0, ["orders", "returns"])
    return members.join(figures, "group_id").select("customer_id", "group_id", "accounts", "orders", "returns")


def visits_before_orders(spark: SparkSession, root: str, days: int = DAYS_BEFORE_ORDER) -> DataFrame:
    """Visits in the thirty days up to each order, and how many of its products the customer had viewed."""
    orders = kpis.current_orders(ShopTables(spark, root).orders, ["customer_id", "order_date"]).filter(
        "customer_id IS NOT NULL AND order_date IS NOT NULL").select("order_id", "customer_id", F.col("order_date").alias("day"))
    events = clean_events(spark, root).filter("customer_id IS NOT NULL AND event_timestamp IS NOT NULL").select(
        "customer_id", "session_id", "product_id", "event_type", F.to_date("event_timestamp").alias("day"))
    bought = read_table(spark, root, "order_items").select("order_id", "product_id").dropna().distinct().join(orders, "order_id")
    asked = ["customer_id", "product_id", "day"]
    viewed = viewed_up_to(events.filter("event_type = 'view' AND product_id IS NOT NULL"), bought.select(*asked).distinct(), days)
    items = bought.join(viewed.withColumn("viewed", F.lit(1)), asked, "left").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("products"), F.count("viewed").alias("viewed_products"))
    visits = visits_up_to(events, orders.select("customer_id", "day").distinct(), days)
    return orders.join(visits, ["customer_id", "day"], "left").join(items, "order_id", "left").fillna(
        0, ["visits", "products", "viewed_products"]).select(
        "order_id", "customer_id", F.col("day").alias("order_date"), "visits", "last_visit", "products", "viewed_products")


# Reference SQL (DuckDB dialect) over the landed tables.
REFUND_AUDIT_SQL = f"""
WITH r AS (SELECT DISTINCT return_id, order_id, customer_id, return_date, refund_amount, reason FROM order_returns WHERE order_id IS NOT NULL),
checked AS (
  SELECT r.order_id, {amount_sql("replace(r.refund_amount, ',', '')", 'Rs.')} AS refund, o.total_amount AS paid, o.order_id IS NULL AS unknown,
    o.status <> 'SHIPPED' AS unshipped, r.customer_id <> o.customer_id AS other, {iso_date_sql('r.return_date')} < o.order_date AS early
  FROM r LEFT JOIN ({CURRENT_ORDERS_SQL}) o ON r.order_id = o.order_id
)
SELECT order_id, count(*) AS returns, sum(refund) AS refunded, any_value(paid) AS paid, bool_or(unknown) AS unknown_order,
  coalesce(bool_or(unshipped), false) AS not_shipped, coalesce(bool_or(other), false) AS other_customer,
  coalesce(bool_or(early), false) AS too_early, coalesce(sum(refund) - any_value(paid) >= 0.005, false) AS over_refunded
FROM checked GROUP BY order_id
"""

LINKED_ACCOUNT_GROUPS_SQL = f"""
WITH RECURSIVE o AS (SELECT order_id, customer_id FROM ({CURRENT_ORDERS_SQL}) c),
mail AS (SELECT DISTINCT customer_id, lower(regexp_replace(email, {EDGE_SPACE_SQL}, '', 'g')) AS email FROM customers),
directed AS (
  SELECT x.customer_id AS a, y.customer_id AS b FROM mail x JOIN mail y ON x.email = y.email AND x.email <> ''
  UNION SELECT r.customer_id, o.customer_id FROM order_returns r JOIN o ON r.order_id = o.order_id
    WHERE r.customer_id IN (SELECT customer_id FROM customers) AND o.customer_id IN (SELECT customer_id FROM customers)
), link AS (SELECT a, b FROM directed UNION SELECT b, a FROM directed),
reach AS (SELECT DISTINCT customer_id AS a, customer_id AS b FROM customers UNION SELECT reach.a, link.b FROM reach JOIN link ON reach.b = link.a),
member AS (SELECT a AS customer_id, min(b) AS group_id FROM reach GROUP BY a)
SELECT customer_id, group_id, (SELECT count(*) FROM member n WHERE n.group_id = m.group_id) AS accounts,
  (SELECT count(*) FROM o JOIN member n ON o.customer_id = n.customer_id WHERE n.group_id = m.group_id) AS orders,
  (SELECT count(DISTINCT return_id) FROM order_returns r JOIN member n ON r.customer_id = n.customer_id WHERE n.group_id = m.group_id) AS returns
FROM member m
"""

VISITS_BEFORE_ORDERS_SQL = f"""
WITH o AS (SELECT order_id, customer_id, order_date FROM ({CURRENT_ORDERS_SQL}) c WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
e AS (SELECT *, event_timestamp::DATE AS day FROM ({CLEAN_EVENTS_SQL}) c WHERE event_timestamp IS NOT NULL),
near AS (SELECT o.order_id, e.* FROM o JOIN e ON o.customer_id = e.customer_id AND day BETWEEN order_date - 30 AND order_date),
seen AS (SELECT order_id, count(DISTINCT session_id) AS visits, max(day) AS last_visit FROM near GROUP BY order_id),
held AS (
  SELECT order_id, count(DISTINCT product_id) AS products,
    count(DISTINCT CASE WHEN (order_id, product_id) IN (SELECT (order_id, product_id) FROM near WHERE event_type = 'view') THEN product_id END) AS viewed
  FROM order_items GROUP BY order_id
)
SELECT o.*, coalesce(visits, 0) AS visits, last_visit, coalesce(products, 0) AS products, coalesce(viewed, 0) AS viewed_products
FROM o LEFT JOIN seen USING (order_id) LEFT JOIN held USING (order_id)
"""
