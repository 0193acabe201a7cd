"""Feature store jobs: point-in-time features, monthly backfill, forward labels, model input."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import features as feat
from shopflow.operators import silver
from shopflow.plans.gold import CURRENT_ORDERS_SQL, PublishedTables, ShopTables
from shopflow.plans.silver import SILVER_CLICKSTREAM_SQL, SILVER_CUSTOMERS_SQL
from shopflow.sources import storage
from shopflow.sources.landing import new_workspace, read_table

DEFAULT_FEATURE_DATE = dt.date(2024, 7, 1)
# Feature dates of the standard backfill: each month start of 2024.
BACKFILL_DATES = [dt.date(2024, m, 1) for m in range(1, 13)]

STORE_COLUMNS = ["customer_id"] + feat.FEATURES + [feat.LABEL, "feature_date", "_created_ts"]
SNAPSHOT_COLUMNS = ["customer_id", "feature_date"] + feat.FEATURES + [feat.LABEL]


def store_path(lake: str) -> str:
    return os.path.join(lake, "feature_store")


def features_at(spark: SparkSession, root: str, feature_date: dt.date = DEFAULT_FEATURE_DATE) -> DataFrame:
    """Features of every customer at ``feature_date``, computed from the landed tables (not stored)."""
    t = ShopTables(spark, root)
    orders, returns, clicks = feat.feature_inputs(t.orders, t.returns, t.clickstream)
    customers = silver.clean_customers(read_table(spark, root, "customers"), ["segment", "signup_date"])
    return feat.customer_features(customers, orders, returns, clicks, feature_date)


def features_from(tables: ShopTables | PublishedTables, feature_date: dt.date) -> DataFrame:
    """Features of every customer at ``feature_date`` from cleaned tables."""
    orders, returns, clicks = feat.feature_inputs(tables.orders, tables.returns, tables.clickstream)
    customers = tables.customers.select("customer_id", "segment", "signup_date")
    return feat.customer_features(customers, orders, returns, clicks, feature_date)


def customer_features(spark: SparkSession, root: str, feature_date: dt.date = DEFAULT_FEATURE_DATE,
                      lake: str | None = None) -> DataFrame:
    """Compute features at ``feature_date`` and write that feature store partition (a rerun replaces it)."""
    lake = lake or new_workspace(spark, "features")
    path = store_path(lake)
    storage.write_partitioned(features_at(spark, root, feature_date), path, "feature_date")
    stored = spark.read.parquet(path).filter(F.col("feature_date") == F.lit(feature_date))
    return stored.select(*STORE_COLUMNS)


def stored_dates(spark: SparkSession, path: str) -> set[dt.date]:
    """Feature dates already in the store (partition values only; no data files are read)."""
    if not storage.table_exists(spark, path):
        return set()
    return {r[0] for r in spark.read.parquet(path).select("feature_date").distinct().collect()}


def feature_backfill(spark: SparkSession, root: str, lake: str | None = None,
                     dates: list[dt.date] | None = None) -> DataFrame:
    """Fill the feature store for each date, skipping dates already written (resumable).

    The date-independent inputs (current orders, distinct returns and clicks)
    are written once to the lake, so each date reads compact Parquet instead of
    re-cleaning and re-deduplicating the raw landings.
    """
    lake = lake or new_workspace(spark, "features")
    dates = dates or BACKFILL_DATES
    path = store_path(lake)
    todo = [d for d in dates if d not in stored_dates(spark, path)]
    if todo:
        t = ShopTables(spark, root)
        staged = {}
        for name, frame in zip(("orders", "returns", "clicks"), feat.feature_inputs(t.orders, t.returns, t.clickstream)):
            stage = os.path.join(lake, "feature_inputs", name)
            frame.write.mode("overwrite").parquet(stage)
            staged[name] = spark.read.parquet(stage)
        customers = silver.clean_customers(read_table(spark, root, "customers"), ["segment", "signup_date"])
        cstage = os.path.join(lake, "feature_inputs", "customers")
        customers.write.mode("overwrite").parquet(cstage)
        customers = spark.read.parquet(cstage)
        for d in todo:
            rows = feat.customer_features(customers, staged["orders"], staged["returns"], staged["clicks"], d)
            storage.write_partitioned(rows, path, "feature_date")
    wanted = [F.lit(d) for d in dates]
    return spark.read.parquet(path).filter(F.col("feature_date").isin(*wanted)).select(*SNAPSHOT_COLUMNS)


def training_set(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """All feature store snapshots with every feature and the label present."""
    return feat.complete_rows(feature_backfill(spark, root, lake))


def forward_churn_label(spark: SparkSession, root: str, feature_date: dt.date = DEFAULT_FEATURE_DATE,
                        horizon_days: int = 180) -> DataFrame:
    """Whether each customer places no order in the ``horizon_days`` days after ``feature_date``."""
    t = ShopTables(spark, root)
    customers = silver.clean_customers(read_table(spark, root, "customers"), [])
    return feat.forward_churn_label(customers, t.orders, feature_date, horizon_days)


# Reference SQL (DuckDB dialect) for the features at one date.
def features_sql(feature_date: dt.date) -> str:
    d = f"DATE '{feature_date.isoformat()}'"
    c = f"TIMESTAMP '{feature_date.isoformat()} 00:00:00'"
    return f"""
WITH cust AS ({SILVER_CUSTOMERS_SQL}),
o AS (SELECT * FROM ({CURRENT_ORDERS_SQL}) co WHERE order_date <= {d}),
oa AS (
  SELECT customer_id, max(order_date) AS last_order_date,
    count_if(order_date >= {d} - 30) AS c30, count_if(order_date >= {d} - 90) AS c90,
    CAST(sum(CASE WHEN order_date >= {d} - 90 THEN CAST(total_amount AS DECIMAL(38,9)) END) AS DOUBLE)
      / count(CASE WHEN order_date >= {d} - 90 THEN total_amount END) AS a90,
    CAST(sum(CAST(total_amount AS DECIMAL(38,9))) AS DOUBLE) AS spend, count(*) AS n, count(promo_id) AS np
  FROM o WHERE customer_id IS NOT NULL GROUP BY customer_id
),
r AS (SELECT DISTINCT return_id, order_id, customer_id, return_date, refund_amount, reason
      FROM order_returns WHERE order_id IS NOT NULL),
ra AS (
  SELECT coalesce(r.customer_id, ow.customer_id) AS cid, count(*) AS nr
  FROM r LEFT JOIN (SELECT DISTINCT order_id, customer_id FROM o) ow ON r.order_id = ow.order_id
  WHERE (CASE WHEN regexp_matches(r.return_date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
              THEN try_strptime(r.return_date, '%Y-%m-%d')::DATE END) <= {d}
  GROUP BY 1 HAVING cid IS NOT NULL
),
clk AS (SELECT DISTINCT event_id, customer_id, product_id, event_type, session_id, event_timestamp, cart_value
        FROM ({SILVER_CLICKSTREAM_SQL}) sc),
ca AS (
  SELECT customer_id,
    count(DISTINCT CASE WHEN event_timestamp >= {c} - INTERVAL 7 DAY THEN session_id END) AS s7,
    count_if(event_type = 'add_to_cart') AS adds, count_if(event_type = 'purchase') AS pur
  FROM clk WHERE event_timestamp <= {c} AND customer_id IS NOT NULL GROUP BY customer_id
)
SELECT cust.customer_id,
  least(coalesce(date_diff('day', oa.last_order_date, {d}), 999), 365)::BIGINT AS days_since_last_order,
  coalesce(oa.c30, 0)::BIGINT AS order_count_30d,
  coalesce(oa.c90, 0)::BIGINT AS order_count_90d,
  coalesce(oa.a90, 0.0) AS avg_order_value_90d,
  coalesce(oa.spend, 0.0) AS total_spend_lifetime,
  CASE WHEN coalesce(oa.n, 0) > 0 THEN least(coalesce(ra.nr, 0) / oa.n, 1.0) ELSE 0.0 END AS return_rate,
  CASE WHEN coalesce(oa.n, 0) > 0 THEN oa.np / oa.n ELSE 0.0 END AS promo_usage_rate,
  coalesce(ca.s7, 0)::BIGINT AS session_count_7d,
  CASE WHEN coalesce(ca.adds, 0) > 0 THEN (ca.adds - least(ca.pur, ca.adds)) / ca.adds ELSE 0.0 END
    AS cart_abandonment_rate,
  (CASE cust.segment WHEN 'premium' THEN 2 WHEN 'occasional' THEN 0 ELSE 1 END)::INTEGER AS customer_segment_encoded,
  coalesce(date_diff('day', cust.signup_date, {d}), 0)::BIGINT AS days_since_signup,
  (coalesce(oa.spend, 0.0) > 5000)::INTEGER AS is_high_value,
  (coalesce(date_diff('day', oa.last_order_date, {d}), 999) > 30)::INTEGER AS churned,
  {d} AS feature_date
FROM cust LEFT JOIN oa ON cust.customer_id = oa.customer_id
  LEFT JOIN ra ON cust.customer_id = ra.cid
  LEFT JOIN ca ON cust.customer_id = ca.customer_id
"""


CUSTOMER_FEATURES_SQL = features_sql(DEFAULT_FEATURE_DATE)

FEATURE_BACKFILL_SQL = "\nUNION ALL\n".join(f"SELECT * FROM ({features_sql(d)})" for d in BACKFILL_DATES)

FORWARD_CHURN_LABEL_SQL = f"""
WITH o AS (SELECT * FROM ({CURRENT_ORDERS_SQL}) co WHERE customer_id IS NOT NULL
           AND order_date > DATE '2024-07-01' AND order_date <= DATE '2024-07-01' + 180)
SELECT c.customer_id, DATE '2024-07-01' AS feature_date,
  (CASE WHEN EXISTS (SELECT 1 FROM o WHERE o.customer_id = c.customer_id) THEN 0 ELSE 1 END)::INTEGER
    AS churned_forward
FROM ({SILVER_CUSTOMERS_SQL}) c
"""
