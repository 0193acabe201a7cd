"""Profiling and exploration jobs over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import kpis, profiling
from shopflow.operators.features import FEATURES, LABEL
from shopflow.operators.silver import clean_returns
from shopflow.plans.features import CUSTOMER_FEATURES_SQL, features_at
from shopflow.plans.gold import (
    CURRENT_ITEMS_SQL,
    CURRENT_ORDERS_SQL,
    CURRENT_PRODUCTS_SQL,
    ShopTables,
)
from shopflow.plans.silver import SILVER_CUSTOMERS_SQL, SILVER_INVENTORY_SQL, amount_sql
from shopflow.sources import files
from shopflow.sources.landing import KEYS, LANDED_TABLES, read_table, source_columns

# Bin counts of the distribution charts.
HISTOGRAM_BINS = {"order_amount": 50, "price": 40, "refund_amount": 40, "image_width": 20, "image_height": 20}
STACKED_TABLES = ["customers", "shop_orders", "products"]
RECORD_TABLES = list(KEYS)


def _tables(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def table_overview(spark: SparkSession, root: str) -> DataFrame:
    """Row and column count of every landed table."""
    return profiling.table_overview(_tables(spark, root, LANDED_TABLES))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, null percent and distinct values of every column of every landed table."""
    return profiling.column_profile(_tables(spark, root, LANDED_TABLES))


def stacked_null_rates(spark: SparkSession, root: str) -> DataFrame:
    """Customers, orders and products stacked by column name: the fifteen highest null rates."""
    tables = {n: df.select(*source_columns(df)) for n, df in _tables(spark, root, STACKED_TABLES).items()}
    return profiling.stacked_null_rates(tables)


def null_findings(spark: SparkSession, root: str) -> DataFrame:
    """Non-zero null percentages of the record tables' source columns against a 5% line."""
    return profiling.null_findings(_tables(spark, root, RECORD_TABLES))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows beyond the first per primary key in each keyed landed table."""
    return profiling.duplicate_keys({n: (read_table(spark, root, n), k) for n, k in KEYS.items()})


def measure_values(spark: SparkSession, root: str) -> DataFrame:
    """Long (measure, value) table of the distributions charted by :func:`histogram`."""
    t = ShopTables(spark, root)
    orders = kpis.current_orders(t.orders, ["total_amount"]).select(F.lit("order_amount").alias("measure"),
                                                  F.col("total_amount").alias("value"))
    prices = kpis.current_products(read_table(spark, root, "products"), ["price"]).select(
        F.lit("price").alias("measure"), F.col("price").alias("value"))
    raw = read_table(spark, root, "order_returns")
    refunds = clean_returns(raw.select(*source_columns(raw)).distinct()).select(
        F.lit("refund_amount").alias("measure"), F.col("refund_amount").alias("value"))
    images = files.image_metadata(read_table(spark, root, "product_images"))
    sides = images.select(
        F.explode(F.array(
            F.struct(F.lit("image_width").alias("measure"), F.col("width").cast("double").alias("value")),
            F.struct(F.lit("image_height").alias("measure"), F.col("height").cast("double").alias("value")),
        )).alias("m")
    ).select("m.measure", "m.value")
    return orders.unionByName(prices).unionByName(refunds).unionByName(sides)


def histogram(spark: SparkSession, root: str) -> DataFrame:
    """Equal-width histograms of order amount, price, refund amount and image sides."""
    return profiling.histogram(measure_values(spark, root), HISTOGRAM_BINS)


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and shares of order status, customer segment and return reason values."""
    t = ShopTables(spark, root)
    raw = read_table(spark, root, "order_returns")
    return profiling.value_counts({
        "status": kpis.current_orders(t.orders, ["status"]).select("status"),
        "segment": t.customers.select("segment"),
        "reason": raw.select(*source_columns(raw)).distinct().select("reason"),
    })


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of positive stock quantities of current inventory rows."""
    inv = kpis.current_inventory(ShopTables(spark, root).inventory, ["stock_qty"])
    return profiling.box_stats(inv.filter(F.col("stock_qty") > 0), "stock_qty")


def describe_features(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of the twelve features and the churn label at 2024-07-01."""
    return profiling.describe(features_at(spark, root), FEATURES + [LABEL])


def segment_order_value(spark: SparkSession, root: str) -> DataFrame:
    """Mean order amount per customer segment, cancelled orders included."""
    t = ShopTables(spark, root)
    return profiling.segment_order_value(kpis.current_orders(t.orders, ["customer_id", "total_amount"]), t.customers)


def top_return_categories(spark: SparkSession, root: str) -> DataFrame:
    """The eight product categories with the most return rows."""
    t = ShopTables(spark, root)
    raw = read_table(spark, root, "order_returns")
    returns = raw.select(*source_columns(raw)).distinct().filter(F.col("order_id").isNotNull())
    return profiling.top_return_categories(returns, kpis.order_categories(t.items, t.products))


def repeat_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of order amount with being a repeat customer."""
    return profiling.repeat_correlation(
        kpis.current_orders(ShopTables(spark, root).orders, ["customer_id", "total_amount"]))


def promo_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Order count, mean and total amount with and without a promotion."""
    return profiling.promo_comparison(
        kpis.current_orders(ShopTables(spark, root).orders, ["promo_id", "total_amount"]))


def script_language(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per script language guessed from character ranges."""
    return profiling.script_language(read_table(spark, root, "reviews"))


def word_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """The eighty most frequent review words after removing punctuation, emoji, numbers and stop words."""
    return profiling.word_frequencies(read_table(spark, root, "reviews"))


def image_summary(spark: SparkSession, root: str) -> DataFrame:
    """Valid and corrupt product image counts and valid size ranges."""
    return profiling.image_summary(files.image_metadata(read_table(spark, root, "product_images")))


# Reference SQL (DuckDB dialect) over the landed tables.
_SOURCE = {
    "customers": ["customer_id", "full_name", "email", "city", "signup_date", "segment"],
    "shop_orders": ["order_id", "customer_id", "order_date", "status", "total_amount", "ship_date", "promo_id"],
    "order_items": ["order_item_id", "order_id", "product_id", "quantity", "unit_price"],
    "products": ["product_id", "product_name", "description", "category_id", "category_name", "price"],
    "inventory": ["inventory_id", "product_id", "warehouse_id", "stock_qty", "last_updated"],
    "promotions": ["promo_id", "promo_name", "start_date", "end_date", "discount_pct", "promo_code"],
    "clickstream": ["event_id", "customer_id", "product_id", "event_type", "session_id", "timestamp", "cart_value"],
    "order_returns": ["return_id", "order_id", "customer_id", "return_date", "refund_amount", "reason"],
}

NULL_FINDINGS_SQL = " UNION ALL ".join(
    f"SELECT '{t}.{c}' AS table_column, round_even(100.0 * count_if(\"{c}\" IS NULL) / count(*), 2) AS null_pct, "
    f"round_even(100.0 * count_if(\"{c}\" IS NULL) / count(*), 2) > 5 AS above_line FROM {t} "
    f"HAVING round_even(100.0 * count_if(\"{c}\" IS NULL) / count(*), 2) > 0"
    for t, cols in _SOURCE.items() for c in cols
)

DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, count(*) AS rows, "
    f"count(DISTINCT {k}) + max(CASE WHEN {k} IS NULL THEN 1 ELSE 0 END) AS distinct_keys, "
    f"count(*) - count(DISTINCT {k}) - max(CASE WHEN {k} IS NULL THEN 1 ELSE 0 END) AS duplicate_rows FROM {t}"
    for t, k in KEYS.items()
)

_STACK_COLS = sorted({c for t in STACKED_TABLES for c in _SOURCE[t]})
_STACK_ROWS = " UNION ALL ".join(
    "SELECT " + ", ".join((f"\"{c}\"::VARCHAR" if c in _SOURCE[t] else "NULL::VARCHAR") + f" AS \"{c}\""
                          for c in _STACK_COLS) + f" FROM {t}"
    for t in STACKED_TABLES
)
STACKED_NULL_RATES_SQL = f"""
WITH s AS ({_STACK_ROWS}),
r AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, count_if(\"{c}\" IS NULL) / count(*) AS null_rate FROM s"
                          for c in _STACK_COLS)})
SELECT CAST(row_number() OVER (ORDER BY null_rate DESC, column_name) AS INTEGER) AS rank, column_name, null_rate
FROM r WHERE null_rate > 0 ORDER BY null_rate DESC, column_name LIMIT 15
"""

VALUE_COUNTS_SQL = f"""
WITH v AS (
  SELECT 'status' AS column_name, status AS value FROM ({CURRENT_ORDERS_SQL}) o
  UNION ALL SELECT 'segment', segment FROM ({SILVER_CUSTOMERS_SQL}) c
  UNION ALL SELECT 'reason', reason FROM (SELECT DISTINCT {", ".join(_SOURCE["order_returns"])} FROM order_returns) r
), c AS (SELECT column_name, value, count(*) AS count FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, count, count / sum(count) OVER (PARTITION BY column_name) AS share FROM c
"""

_POSITIVE_STOCK_SQL = f"""
SELECT stock_qty::DOUBLE AS v FROM ({SILVER_INVENTORY_SQL}) s
QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY _ingest_ts DESC) = 1 AND stock_qty > 0
"""
BOX_STATS_SQL = f"""
WITH v AS ({_POSITIVE_STOCK_SQL}),
q AS (SELECT count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3 FROM v)
SELECT q.n, q.q1, q.median, q.q3,
  (SELECT min(v) FROM v WHERE v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  (SELECT max(v) FROM v WHERE v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  (SELECT count(*) FROM v WHERE v < q.q1 - 1.5 * (q.q3 - q.q1) OR v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q
"""

DESCRIBE_FEATURES_SQL = f"""
WITH f AS ({CUSTOMER_FEATURES_SQL}),
l AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM f" for c in FEATURES + [LABEL])})
SELECT feature, count(value) AS count, count_if(value IS NULL) AS null_count,
  round_even(avg(value), 2) AS mean,
  round_even(CASE WHEN count(value) >= 2 THEN stddev_samp(value) END, 2) AS std,
  round_even(min(value), 2) AS min, round_even(quantile_cont(value, 0.25), 2) AS q25,
  round_even(quantile_cont(value, 0.5), 2) AS q50, round_even(quantile_cont(value, 0.75), 2) AS q75,
  round_even(max(value), 2) AS max
FROM l GROUP BY feature
"""

SEGMENT_ORDER_VALUE_SQL = f"""
SELECT c.segment, avg(o.total_amount) AS avg_amount, count(*) AS order_count
FROM ({CURRENT_ORDERS_SQL}) o JOIN ({SILVER_CUSTOMERS_SQL}) c ON o.customer_id = c.customer_id
WHERE c.segment IS NOT NULL GROUP BY c.segment
"""

TOP_RETURN_CATEGORIES_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT i.order_id, p.category_name
  FROM ({CURRENT_ITEMS_SQL}) i LEFT JOIN ({CURRENT_PRODUCTS_SQL}) p ON i.product_id = p.product_id
  WHERE p.category_name IS NOT NULL
), r AS (SELECT DISTINCT {", ".join(_SOURCE["order_returns"])} FROM order_returns WHERE order_id IS NOT NULL),
c AS (SELECT category_name, count(*) AS return_rows FROM r JOIN pairs USING (order_id) GROUP BY category_name)
SELECT CAST(row_number() OVER (ORDER BY return_rows DESC, category_name) AS INTEGER) AS rank, category_name, return_rows
FROM c ORDER BY return_rows DESC, category_name LIMIT 8
"""

REPEAT_CORRELATION_SQL = f"""
WITH o AS (SELECT * FROM ({CURRENT_ORDERS_SQL}) co WHERE customer_id IS NOT NULL),
r AS (SELECT o.total_amount AS x, CASE WHEN count(*) OVER (PARTITION BY customer_id) > 1 THEN 1.0 ELSE 0.0 END AS y
      FROM o)
SELECT count(x) AS orders,
  CASE WHEN count(x) >= 2 AND var_pop(x) FILTER (WHERE x IS NOT NULL) > 0
        AND var_pop(y) FILTER (WHERE x IS NOT NULL) > 0 THEN corr(x, y) END AS correlation
FROM r
"""

PROMO_COMPARISON_SQL = f"""
SELECT promo_id IS NOT NULL AS has_promo, count(*) AS orders, avg(total_amount) AS mean_amount,
  sum(total_amount) AS total_amount
FROM ({CURRENT_ORDERS_SQL}) o GROUP BY 1
"""

SCRIPT_LANGUAGE_SQL = r"""
SELECT CASE WHEN regexp_matches(text, '[\x{0900}-\x{097F}]') THEN 'Hindi'
            WHEN regexp_matches(text, '[\x{0080}-\x{00FF}]') THEN 'French/Latin' ELSE 'English' END AS language,
  count(*) AS reviews
FROM reviews GROUP BY 1
"""

_STOP_SQL = ", ".join(f"'{w}'" for w in profiling.STOP_WORDS)
WORD_FREQUENCIES_SQL = rf"""
WITH t AS (SELECT lower(regexp_replace(regexp_replace(text, '[\x{{10000}}-\x{{10FFFF}}]', '', 'g'),
                  '[^\p{{L}}\p{{M}}\p{{N}}_]', ' ', 'g')) AS t FROM reviews),
w AS (SELECT unnest(string_split_regex(t, '\s+')) AS word FROM t),
c AS (SELECT word, count(*) AS count FROM w
      WHERE word <> '' AND NOT regexp_matches(word, '^\p{{N}}+$') AND word NOT IN ({_STOP_SQL}) GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 80
"""

_CURRENT_PRICES_SQL = f"""
SELECT price FROM products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _ingest_ts DESC) = 1
"""
_REFUNDS_SQL = f"""
SELECT {amount_sql('refund_amount', 'Rs.')} AS v FROM (SELECT DISTINCT {", ".join(_SOURCE["order_returns"])}
  FROM order_returns) r
"""
# Histogram of the three money measures (image sides need the JPEG reader).
MONEY_HISTOGRAM_SQL = f"""
WITH v AS (
  SELECT 'order_amount' AS measure, total_amount AS value, 50 AS k FROM ({CURRENT_ORDERS_SQL}) o
  UNION ALL SELECT 'price', price, 40 FROM ({_CURRENT_PRICES_SQL}) p
  UNION ALL SELECT 'refund_amount', v, 40 FROM ({_REFUNDS_SQL}) r
), f AS (SELECT * FROM v WHERE value IS NOT NULL AND NOT isnan(value)),
e AS (SELECT measure, any_value(k) AS k,
        CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
        CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi FROM f GROUP BY measure),
b AS (SELECT f.measure, least(CAST(floor((f.value - e.lo) * e.k / (e.hi - e.lo)) AS INTEGER) + 1, e.k) AS bin
      FROM f JOIN e USING (measure)),
c AS (SELECT measure, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT measure, k, lo, hi, unnest(range(1, k + 1)) AS bin FROM e)
SELECT g.measure, g.bin::INTEGER AS bin, g.lo + (g.bin - 1) * (g.hi - g.lo) / g.k AS lower,
  CASE WHEN g.bin = g.k THEN g.hi ELSE g.lo + g.bin * (g.hi - g.lo) / g.k END AS upper, coalesce(c.n, 0) AS count
FROM g LEFT JOIN c ON g.measure = c.measure AND g.bin = c.bin
"""
