"""Clickstream analysis jobs over the landed events (first delivery of each event, cleaned)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import clickstream as ops
from shopflow.plans.gold import CURRENT_ORDERS_SQL, ShopTables
from shopflow.plans.silver import EDGE_SPACE_SQL, event_timestamp_sql
from shopflow.sources.landing import read_table


def clean_events(spark: SparkSession, root: str) -> DataFrame:
    """First delivery of every event, cleaned (the result the cleaning stream converges to)."""
    return ops.deduplicated_events(read_table(spark, root, "clickstream"))


def sessionize_clickstream(spark: SparkSession, root: str) -> DataFrame:
    """Browsing sessions per customer with a thirty-minute inactivity gap."""
    return ops.sessionize(clean_events(spark, root))


def approx_daily_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers with events per day."""
    return ops.approx_daily_active_customers(clean_events(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per event date: events, events landed over a day late, and the longest delay."""
    return ops.late_arrival_report(clean_events(spark, root))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amount per month."""
    return ops.approx_order_value_quantiles(ShopTables(spark, root).orders)


# Reference SQL (DuckDB dialect) over the landed tables.
CLEAN_EVENTS_SQL = f"""
WITH f AS (
  SELECT * FROM clickstream
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _ingest_ts, _file_name, customer_id NULLS FIRST,
    product_id NULLS FIRST, event_type NULLS FIRST, session_id NULLS FIRST, "timestamp" NULLS FIRST,
    cart_value NULLS FIRST) = 1
), t AS (SELECT *, regexp_replace(CAST("timestamp" AS VARCHAR), {EDGE_SPACE_SQL}, '', 'g') AS ts_text FROM f)
SELECT event_id, customer_id, product_id,
  CASE WHEN event_type = 'veiw' THEN 'view' WHEN event_type = 'clck' THEN 'click' ELSE event_type END AS event_type,
  session_id, {event_timestamp_sql('ts_text')} AS event_timestamp, cart_value,
  session_id IS NULL AS has_null_session, _ingest_ts, _file_name
FROM t
"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT CAST(event_timestamp AS DATE) AS event_date, count(*) AS events,
  count_if((epoch_us(_ingest_ts) - epoch_us(event_timestamp)) / 1e6 > 86400) AS late_events,
  max((epoch_us(_ingest_ts) - epoch_us(event_timestamp)) / 1e6) / 3600.0 AS max_delay_hours
FROM ({CLEAN_EVENTS_SQL}) e WHERE event_timestamp IS NOT NULL GROUP BY 1
"""

SESSIONIZE_CLICKSTREAM_SQL = f"""
WITH e AS (SELECT * FROM ({CLEAN_EVENTS_SQL}) c WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_timestamp) OVER w IS NULL
                       OR epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER w) > 1800000000 THEN 1 ELSE 0 END
                  AS s
      FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY event_timestamp, event_id)),
n AS (SELECT *, sum(s) OVER (PARTITION BY customer_id ORDER BY event_timestamp, event_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn FROM g)
SELECT customer_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
  count(*) AS events, sum(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS purchases,
  sum(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) AS cart_adds,
  count(DISTINCT session_id) AS distinct_session_ids
FROM n GROUP BY customer_id, sn
"""

HOURLY_EVENT_COUNTS_SQL = f"""
SELECT date_trunc('hour', event_timestamp) AS hour, event_type,
  count_if((epoch_us(_ingest_ts) - epoch_us(event_timestamp)) / 1e6 <= 21600) AS events,
  count_if((epoch_us(_ingest_ts) - epoch_us(event_timestamp)) / 1e6 > 21600) AS late_events,
  sum(CASE WHEN (epoch_us(_ingest_ts) - epoch_us(event_timestamp)) / 1e6 <= 21600 THEN cart_value END) AS cart_value_sum
FROM ({CLEAN_EVENTS_SQL}) e WHERE event_timestamp IS NOT NULL GROUP BY 1, 2
"""

EXACT_DAILY_ACTIVE_CUSTOMERS_SQL = f"""
SELECT CAST(event_timestamp AS DATE) AS event_date, count(DISTINCT customer_id) AS active_customers
FROM ({CLEAN_EVENTS_SQL}) e WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1
"""

EXACT_ORDER_VALUE_QUANTILES_SQL = f"""
SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS orders, list(total_amount ORDER BY total_amount) AS amounts
FROM ({CURRENT_ORDERS_SQL}) o WHERE order_date IS NOT NULL AND total_amount IS NOT NULL GROUP BY 1
"""
