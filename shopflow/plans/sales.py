"""Sales analyses that bring several landed sources together.

Facts are summed per key before they meet another table, so a best-selling
product or a busy customer adds few rows to a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from shopflow.functions.cleaning import parse_amount, parse_iso_date, strip_ws
from shopflow.operators import kpis
from shopflow.operators.current import latest_per_key
from shopflow.plans.clickstream import CLEAN_EVENTS_SQL, clean_events
from shopflow.plans.gold import CURRENT_ITEMS_SQL, CURRENT_ORDERS_SQL, ShopTables
from shopflow.plans.silver import EDGE_SPACE_SQL, amount_sql, iso_date_sql
from shopflow.sources.files import parse_catalogue
from shopflow.sources.landing import read_table

FUNNEL = ["view", "add_to_cart", "checkout", "purchase"]


def _agrees() -> Column:
    same = (F.col("reported_units") == F.col("actual_units")) & (F.abs(F.col("reported_revenue") - F.col("actual_revenue")) < 0.005)
    return F.coalesce(same, F.lit(False)).alias("agrees")


def weekly_sales_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Hand-kept weekly sales against order items, per week and product, and each sheet's subtotal against its lines."""
    rows = read_table(spark, root, "sales_reports").select(
        "workbook", "week_start", "row_no", "product_id",
        F.coalesce(parse_amount("units_sold", ","), F.lit(0.0)).alias("units"),
        F.coalesce(parse_amount("revenue", ","), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.col("product_id").isNull() & (F.col("product_name") == "SUBTOTAL"), F.lit(False)).alias("subtotal"),
    )
    lines = rows.filter(~F.col("subtotal"))

    def sums(side: str) -> list[Column]:
        return [F.sum("units").cast("long").alias(f"{side}_units"), F.sum("revenue").alias(f"{side}_revenue")]

    shop = ShopTables(spark, root)
    orders = kpis.active(kpis.current_orders(shop.orders, ["order_date", "status"])).filter("order_date IS NOT NULL")
    items = kpis.current_items(shop.items, ["order_id", "product_id", "quantity", "unit_price"]).filter("product_id IS NOT NULL")
    sold = items.join(orders, "order_id").select(
        F.trunc("order_date", "week").alias("week_start"), F.col("product_id").alias("item"),
        F.col("quantity").alias("units"), (F.col("quantity") * F.col("unit_price")).alias("revenue"),
    ).groupBy("week_start", "item").agg(*sums("actual"))
    reported = lines.filter("product_id IS NOT NULL").groupBy("week_start", F.col("product_id").alias("item")).agg(*sums("reported"))
    products = reported.join(sold, ["week_start", "item"], "full").withColumn("kind", F.lit("product"))

    sheet = ["week_start", F.col("workbook").alias("item")]
    last = rows.filter("subtotal").groupBy(*sheet).agg(F.max(F.struct("row_no", "units", "revenue")).alias("last"))
    stated = last.select("week_start", "item", F.col("last.units").cast("long").alias("reported_units"),
                         F.col("last.revenue").alias("reported_revenue"))
    sheets = stated.join(lines.groupBy(*sheet).agg(*sums("actual")), ["week_start", "item"], "left")
    sheets = sheets.fillna(0, ["actual_units", "actual_revenue"]).withColumn("kind", F.lit("subtotal"))
    return products.unionByName(sheets).select(
        "kind", "week_start", "item", "reported_units", "actual_units", "reported_revenue", "actual_revenue", _agrees())


def campaign_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Orders per day of each promoted customer inside and outside the promotion's window."""
    windows = read_table(spark, root, "promotions").select(
        "promo_id", parse_iso_date("start_date").alias("start_date"), parse_iso_date("end_date").alias("end_date"),
    ).filter("start_date <= end_date").distinct()
    orders = kpis.current_orders(ShopTables(spark, root).orders, ["customer_id", "order_date", "promo_id"])
    orders = orders.filter("customer_id IS NOT NULL AND order_date IS NOT NULL").select("customer_id", "order_date", "promo_id")
    period = orders.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).first()
    first, last = F.lit(period["first"]).cast("date"), F.lit(period["last"]).cast("date")
    promoted = windows.join(orders.select("promo_id", "customer_id").distinct(), "promo_id")
    days = orders.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("n"))
    inside = F.col("order_date").between(F.col("start_date"), F.col("end_date"))
    out = promoted.join(days, "customer_id").groupBy("promo_id", "start_date", "end_date", "customer_id").agg(
        F.sum(F.when(inside, F.col("n")).otherwise(0)).alias("orders_inside"),
        F.sum(F.when(inside, 0).otherwise(F.col("n"))).alias("orders_outside"),
    )
    days_inside = F.greatest(F.date_diff(F.least("end_date", last), F.greatest("start_date", first)) + 1, F.lit(0))
    days_outside = F.date_diff(last, first) + 1 - days_inside
    return out.select(
        "*", F.try_divide("orders_inside", days_inside).alias("rate_inside"),
        F.try_divide("orders_outside", days_outside).alias("rate_outside"),
    ).withColumn("uplift", F.col("rate_inside") - F.col("rate_outside"))


def catalogue_price_drift(spark: SparkSession, root: str) -> DataFrame:
    """Mean supplier price per catalogue file and product beside the shop's current price."""
    lines, _ = parse_catalogue(read_table(spark, root, "catalogue_lines"))
    text = strip_ws("price")
    quoted = lines.filter("product_id IS NOT NULL").groupBy("file_name", "product_id").agg(
        F.count(F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), 1)).alias("quotes"),
        F.avg(F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), text.try_cast("double"))).alias("catalogue_price"),
    )
    shop = latest_per_key(read_table(spark, root, "products").select("product_id", "_ingest_ts", "price"), "product_id")
    return quoted.join(shop.select("product_id", F.col("price").alias("shop_price")), "product_id", "left").select(
        "file_name", "product_id", "quotes", "catalogue_price", "shop_price",
        F.try_divide("catalogue_price", "shop_price").alias("price_ratio"))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of the customers who first ordered in a month that order again in each later month."""
    orders = kpis.current_orders(ShopTables(spark, root).orders, ["customer_id", "order_date"])
    months = orders.filter("customer_id IS NOT NULL AND order_date IS NOT NULL").select(
        "customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    cohorts = months.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    since = F.months_between("month", "cohort").cast("int").alias("months_since")
    counted = cohorts.groupBy("cohort", since).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counted.select(F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since", "customers",
                          size.alias("cohort_size"), (F.col("customers") / size).alias("retention"))


def conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Visits per month that view, then add to the cart, then check out, then purchase."""
    events = clean_events(spark, root).filter("session_id IS NOT NULL AND event_timestamp IS NOT NULL")
    events = events.filter(F.col("event_type").isin(FUNNEL)).select("session_id", "event_type", "event_timestamp").checkpoint()

    def reach(reached: DataFrame, step: str) -> DataFrame:
        """Add when each visit first takes ``step`` at or after the step before."""
        before = reached.columns[-1]
        taken = events.filter(F.col("event_type") == step).join(reached.select("session_id", before), "session_id")
        taken = taken.filter(F.col("event_timestamp") >= F.col(before)).groupBy("session_id").agg(F.min("event_timestamp").alias(step))
        return reached.join(taken, "session_id", "left")

    viewed = events.filter(F.col("event_type") == FUNNEL[0]).groupBy("session_id").agg(F.min("event_timestamp").alias(FUNNEL[0]))
    visits = reduce(reach, FUNNEL[1:], viewed)
    return visits.groupBy(F.date_format("view", "yyyy-MM").alias("month")).agg(
        F.count("view").alias("viewed"), F.count("add_to_cart").alias("added"), F.count("checkout").alias("checked_out"),
        F.count("purchase").alias("purchased"), (F.count("purchase") / F.count("view")).alias("conversion"))


# Reference SQL (DuckDB dialect) over the landed tables.
WEEKLY_SALES_RECONCILIATION_SQL = f"""
WITH r AS (
  SELECT *, coalesce({amount_sql('units_sold', ',')}, 0) AS units, coalesce({amount_sql('revenue', ',')}, 0) AS money,
    coalesce(product_id IS NULL AND product_name = 'SUBTOTAL', false) AS subtotal FROM sales_reports
), a AS (
  SELECT CAST(date_trunc('week', o.order_date) AS DATE) AS week_start, i.product_id AS item,
    sum(i.quantity) AS units, sum(i.quantity * i.unit_price) AS money
  FROM ({CURRENT_ORDERS_SQL}) o JOIN ({CURRENT_ITEMS_SQL}) i ON o.order_id = i.order_id
  WHERE o.status <> 'CANCELLED' AND o.order_date IS NOT NULL AND i.product_id IS NOT NULL GROUP BY ALL
), p AS (
  SELECT week_start, product_id AS item, sum(units) AS units, sum(money) AS money
  FROM r WHERE NOT subtotal AND product_id IS NOT NULL GROUP BY ALL
), l AS (SELECT week_start, workbook AS item, sum(units) AS units, sum(money) AS money FROM r WHERE NOT subtotal GROUP BY ALL),
s AS (
  SELECT week_start, workbook AS item, units, money FROM r WHERE subtotal
  QUALIFY row_number() OVER (PARTITION BY week_start, workbook ORDER BY row_no DESC) = 1
), b AS (
  SELECT 'product' AS kind, week_start, item, p.units AS ru, a.units AS au, p.money AS rm, a.money AS am
  FROM p FULL JOIN a USING (week_start, item)
  UNION ALL
  SELECT 'subtotal', week_start, item, s.units, coalesce(l.units, 0), s.money, coalesce(l.money, 0)
  FROM s LEFT JOIN l USING (week_start, item)
)
SELECT kind, week_start, item, CAST(ru AS BIGINT) AS reported_units, CAST(au AS BIGINT) AS actual_units,
  rm AS reported_revenue, am AS actual_revenue, coalesce(ru = au AND abs(rm - am) < 0.005, false) AS agrees
FROM b
"""

CAMPAIGN_UPLIFT_SQL = f"""
WITH w AS (
  SELECT DISTINCT promo_id, {iso_date_sql('start_date')} AS start_date, {iso_date_sql('end_date')} AS end_date FROM promotions
), o AS (SELECT * FROM ({CURRENT_ORDERS_SQL}) c WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
p AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM o),
c AS (
  SELECT w.*, m.customer_id, greatest(least(end_date, hi) - greatest(start_date, lo) + 1, 0) AS days, hi - lo + 1 AS all_days
  FROM w JOIN (SELECT DISTINCT promo_id, customer_id FROM o) m ON w.promo_id = m.promo_id, p WHERE start_date <= end_date
), n AS (
  SELECT c.promo_id, start_date, end_date, c.customer_id, days, all_days,
    count_if(order_date BETWEEN start_date AND end_date) AS orders_inside,
    count_if(NOT order_date BETWEEN start_date AND end_date) AS orders_outside
  FROM c JOIN o ON c.customer_id = o.customer_id GROUP BY ALL
)
SELECT *, orders_inside / nullif(days, 0) AS rate_inside, orders_outside / nullif(all_days - days, 0) AS rate_outside,
  orders_inside / nullif(days, 0) - orders_outside / nullif(all_days - days, 0) AS uplift
FROM n
"""

CATALOGUE_PRICE_DRIFT_SQL = f"""
WITH f AS (
  SELECT file_name, string_split(replace(regexp_replace(line, '^\ufeff', ''), ';', ','), ',') AS v FROM catalogue_lines
), q AS (
  SELECT file_name, v[1] AS product_id, regexp_replace(v[3], {EDGE_SPACE_SQL}, '', 'g') AS price
  FROM f WHERE len(v) <= 5 AND v[1] NOT IN ('', 'N/A', 'NULL')
), c AS (
  SELECT file_name, product_id, count_if(regexp_full_match(price, '-?[0-9]+([.][0-9]+)?')) AS quotes,
    avg(CASE WHEN regexp_full_match(price, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(price AS DOUBLE) END) AS catalogue_price
  FROM q GROUP BY ALL
), s AS (
  SELECT product_id, price AS shop_price FROM products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _ingest_ts DESC) = 1
)
SELECT c.*, shop_price, catalogue_price / nullif(shop_price, 0) AS price_ratio FROM c LEFT JOIN s ON c.product_id = s.product_id
"""

COHORT_RETENTION_SQL = f"""
WITH o AS (
  SELECT customer_id, date_trunc('month', order_date) AS m, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS c
  FROM ({CURRENT_ORDERS_SQL}) x WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), s AS (SELECT c, count(DISTINCT customer_id) AS cohort_size FROM o GROUP BY c)
SELECT strftime(o.c, '%Y-%m') AS cohort_month, CAST(date_diff('month', o.c, m) AS INT) AS months_since,
  count(DISTINCT customer_id) AS customers, cohort_size, count(DISTINCT customer_id) / cohort_size AS retention
FROM o JOIN s ON o.c = s.c GROUP BY o.c, m, cohort_size
"""

CONVERSION_FUNNEL_SQL = f"""
WITH e AS (
  SELECT session_id AS s, event_type AS k, event_timestamp AS t FROM ({CLEAN_EVENTS_SQL}) x
  WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
), v AS (SELECT s, min(t) AS t FROM e WHERE k = 'view' GROUP BY s),
a AS (SELECT e.s, min(e.t) AS t FROM e JOIN v ON e.s = v.s AND e.t >= v.t WHERE k = 'add_to_cart' GROUP BY e.s),
c AS (SELECT e.s, min(e.t) AS t FROM e JOIN a ON e.s = a.s AND e.t >= a.t WHERE k = 'checkout' GROUP BY e.s),
p AS (SELECT e.s, min(e.t) AS t FROM e JOIN c ON e.s = c.s AND e.t >= c.t WHERE k = 'purchase' GROUP BY e.s)
SELECT strftime(v.t, '%Y-%m') AS month, count(*) AS viewed, count(a.t) AS added, count(c.t) AS checked_out,
  count(p.t) AS purchased, count(p.t) / count(*) AS conversion
FROM v LEFT JOIN a USING (s) LEFT JOIN c USING (s) LEFT JOIN p USING (s) GROUP BY 1
"""
