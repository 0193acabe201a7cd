"""Silver jobs: clean each landed table, gate it, and publish a dated snapshot.

The gate runs before the write, so a failing table is never published; the
report is stored either way. ``refresh_silver`` keeps going after a failed
table and returns all seven reports.
"""

from __future__ import annotations

import datetime as dt
import os

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import quality, silver
from shopflow.sources import storage
from shopflow.sources.landing import new_workspace, read_table

_BY_NAME = {name: (fn, source, key) for name, fn, source, key in silver.SILVER_TABLES}


def silver_path(lake: str, table: str) -> str:
    return os.path.join(lake, "silver", table)


def reports_path(lake: str) -> str:
    return os.path.join(lake, "quality_reports")


def store_reports(spark: SparkSession, lake: str, reports: list[dict], run_date: dt.date) -> DataFrame:
    """Store each table's report of the day beside those of the other tables and return all given."""
    for report in reports:
        path = os.path.join(reports_path(lake), report["table"])
        storage.write_snapshot(quality.report_frame(spark, [report]), path, run_date, "report_date")
    return quality.report_frame(spark, reports)


def publish_silver(spark: SparkSession, bronze: DataFrame, table: str, lake: str,
                   run_ts: dt.datetime) -> tuple[dict, DataFrame | None]:
    """Clean, gate and (if passed) write one table. Returns the report and the published rows."""
    clean, _, key = _BY_NAME[table]
    cleaned = clean(bronze)
    report = quality.check(table, bronze, cleaned, key, run_ts)
    if not report["passed"]:
        return report, None
    path = silver_path(lake, table)
    storage.write_snapshot(cleaned, path, run_ts.date())
    return report, storage.read_snapshot(spark, path, run_ts.date())


def _clean_job(spark: SparkSession, root: str, table: str, lake: str | None, run_ts: dt.datetime | None) -> DataFrame:
    lake = lake or new_workspace(spark, "silver")
    run_ts = run_ts or dt.datetime.now()
    _, source, _ = _BY_NAME[table]
    report, published = publish_silver(spark, read_table(spark, root, source), table, lake, run_ts)
    store_reports(spark, lake, [report], run_ts.date())
    if published is None:
        raise quality.QualityGateError(report)
    return published


def build_silver_customers(spark: SparkSession, root: str, lake: str | None = None, run_ts=None) -> DataFrame:
    """Silver customers: one row per customer from its first delivery, cleaned, gated, published."""
    return _clean_job(spark, root, "customers", lake, run_ts)


def build_silver_orders(spark: SparkSession, root: str, lake: str | None = None, run_ts=None) -> DataFrame:
    """Silver orders: canonical status, numeric amount, typed dates, ship-date flag."""
    return _clean_job(spark, root, "orders", lake, run_ts)


def build_silver_order_items(spark: SparkSession, root: str, lake: str | None = None, run_ts=None) -> DataFrame:
    """Silver order items: filled quantity and price, flag for non-positive quantity."""
    return _clean_job(spark, root, "order_items", lake, run_ts)


def build_silver_products(spark: SparkSession, root: str, lake: str | None = None, run_ts=None) -> DataFrame:
    """Silver products: tags stripped, text trimmed, whole category ids."""
    return _clean_job(spark, root, "products", lake, run_ts)


def build_silver_inventory(spark: SparkSession, root: str, lake: str | None = None, run_ts=None) -> DataFrame:
    """Silver inventory: trimmed warehouse ids, stock filled, write-offs flagged and raised to zero."""
    return _clean_job(spark, root, "inventory", lake, run_ts)


def build_silver_returns(spark: SparkSession, root: str, lake: str | None = None, run_ts=None) -> DataFrame:
    """Silver returns: numeric refunds, flag for returns without an order."""
    return _clean_job(spark, root, "returns", lake, run_ts)


def build_silver_clickstream(spark: SparkSession, root: str, lake: str | None = None, run_ts=None) -> DataFrame:
    """Silver clickstream: event-type typos fixed, one event timestamp, null-session flag."""
    return _clean_job(spark, root, "clickstream_events", lake, run_ts)


def customers_quality_gate(spark: SparkSession, root: str, run_ts: dt.datetime | None = None,
                           lake: str | None = None) -> DataFrame:
    """Store and return the gate report of silver customers against all landed customer rows.

    Raises QualityGateError after storing the report if the gate fails.
    """
    run_ts = run_ts or dt.datetime.now()
    bronze = read_table(spark, root, "customers")
    report = quality.check("customers", bronze, silver.clean_customers(bronze), "customer_id", run_ts)
    stored = store_reports(spark, lake or new_workspace(spark, "silver"), [report], run_ts.date())
    if not report["passed"]:
        raise quality.QualityGateError(report)
    return stored


def refresh_table(spark: SparkSession, root: str, table: str, lake: str, run_ts: dt.datetime) -> dict:
    """Clean, gate and publish one table. A source that cannot be read gives a failed report, too."""
    _, source, key = _BY_NAME[table]
    try:
        report, _ = publish_silver(spark, read_table(spark, root, source), table, lake, run_ts)
    except (PySparkException, Py4JJavaError) as error:  # a missing, broken or unreadable source
        report = quality.gate_figures(table, key, 0, 0, 0, run_ts)
        report["issues"] = [f"CRITICAL: {_first_reason(error)}"]
    return report


def _first_reason(error: Exception) -> str:
    lines = [line.strip() for line in str(error).splitlines() if line.strip()]
    causes = [line for line in lines if line.startswith("Caused by:")]
    return (causes or lines or [type(error).__name__])[0]


def refresh_silver(spark: SparkSession, root: str, lake: str | None = None,
                   run_ts: dt.datetime | None = None) -> DataFrame:
    """Clean, gate and publish all seven silver tables; a failed table does not stop the others."""
    lake = lake or new_workspace(spark, "silver")
    run_ts = run_ts or dt.datetime.now()
    reports = [refresh_table(spark, root, table, lake, run_ts) for table in _BY_NAME]
    return store_reports(spark, lake, reports, run_ts.date())


# Reference SQL (DuckDB dialect, landed tables as views) stating what each
# cleaner returns; the tests compare the Spark jobs with it.
EDGE_SPACE_SQL = r"'^[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]+$'"

SILVER_CUSTOMERS_SQL = rf"""
WITH first AS (
  SELECT * FROM customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingest_ts) = 1
), t AS (SELECT *, regexp_replace(signup_date, {EDGE_SPACE_SQL}, '', 'g') AS sd FROM first)
SELECT customer_id,
  array_to_string(list_transform(regexp_extract_all(full_name, '(\p{{L}}+|\P{{L}}+)', 1),
    lambda x: CASE WHEN regexp_matches(x, '^\p{{L}}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') AS full_name,
  sha256(email) AS email_hashed,
  coalesce(city, 'Unknown') AS city,
  coalesce(
    CASE WHEN regexp_matches(sd, '^\d{{1,2}}-\d{{1,2}}-\d{{4}}$') THEN try_strptime(sd, '%d-%m-%Y')::DATE END,
    CASE WHEN regexp_matches(sd, '^\d{{4}}-\d{{1,2}}-\d{{1,2}}$') THEN try_strptime(sd, '%Y-%m-%d')::DATE END,
    CASE WHEN regexp_matches(sd, '^\d{{1,2}}/\d{{1,2}}/\d{{4}}$') THEN try_strptime(sd, '%m/%d/%Y')::DATE END
  ) AS signup_date,
  segment, _source_system, _ingest_ts, _ingest_date, _batch_id
FROM t
"""



def amount_sql(col: str, token: str) -> str:
    num = f"TRY_CAST(regexp_replace(replace({col}, '{token}', ''), " + EDGE_SPACE_SQL + ", '', 'g') AS DOUBLE)"
    return f"CASE WHEN isnan({num}) THEN NULL ELSE {num} END"


def iso_date_sql(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN try_strptime({col}, '%Y-%m-%d')::DATE END"

SILVER_ORDERS_SQL = f"""
SELECT order_id, customer_id,
  {iso_date_sql('order_date')} AS order_date,
  CASE WHEN status IN ('placed','Placed','order_placed','new','PLACED','pending') THEN 'PLACED'
       WHEN status IN ('shipped','Shipped','dispatched','in_transit','SHIPPED','out_for_delivery') THEN 'SHIPPED'
       WHEN status IN ('cancelled','Canceled','CANCELLED','cancel','void','VOID') THEN 'CANCELLED'
       ELSE 'UNKNOWN' END AS status,
  {amount_sql('total_amount', ',')} AS total_amount,
  {iso_date_sql('ship_date')} AS ship_date,
  promo_id,
  ({iso_date_sql('ship_date')}) IS NULL AS has_missing_ship_date,
  _source_system, _ingest_ts, _ingest_date, _batch_id
FROM shop_orders
"""

SILVER_ORDER_ITEMS_SQL = """
SELECT order_item_id, order_id, product_id, coalesce(quantity, 0) AS quantity,
  coalesce(CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END, 0.0) AS unit_price,
  coalesce(quantity, 0) <= 0 AS has_invalid_quantity,
  _source_system, _ingest_ts, _ingest_date, _batch_id
FROM order_items
"""

SILVER_PRODUCTS_SQL = f"""
SELECT product_id,
  regexp_replace(product_name, {EDGE_SPACE_SQL}, '', 'g') AS product_name,
  regexp_replace(regexp_replace(description, '<[^>]+>', '', 'g'), {EDGE_SPACE_SQL}, '', 'g') AS description,
  coalesce(TRY_CAST(trunc(CASE WHEN isnan(category_id) THEN NULL ELSE category_id END) AS BIGINT), -1) AS category_id,
  category_name, price, _source_system, _ingest_ts, _ingest_date, _batch_id
FROM products
"""

SILVER_INVENTORY_SQL = f"""
SELECT inventory_id, product_id,
  regexp_replace(warehouse_id, {EDGE_SPACE_SQL}, '', 'g') AS warehouse_id,
  greatest(coalesce(stock_qty, 0), 0) AS stock_qty, last_updated,
  coalesce(stock_qty, 0) < 0 AS is_writeoff,
  _source_system, _ingest_ts, _ingest_date, _batch_id
FROM inventory
"""

SILVER_RETURNS_SQL = f"""
SELECT return_id, order_id, customer_id, return_date,
  {amount_sql('refund_amount', 'Rs.')} AS refund_amount,
  reason, order_id IS NULL AS has_missing_order_id,
  _source_system, _ingest_ts, _ingest_date, _batch_id, _file_name
FROM order_returns
"""



def event_timestamp_sql(t: str) -> str:
    n = f"TRY_CAST({t} AS BIGINT)"
    return (
        f"CASE WHEN regexp_matches({t}, '^[0-9]+$') THEN "
        f"CASE WHEN {n} > 1000000000 AND {n} <= 253402300799 "
        f"THEN TIMESTAMP '1970-01-01 00:00:00' + to_seconds({n}) END "
        f"WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}([T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?)?$') "
        f"THEN TRY_CAST({t} AS TIMESTAMP) END"
    )


SILVER_CLICKSTREAM_SQL = f"""
WITH t AS (SELECT *, regexp_replace(CAST("timestamp" AS VARCHAR), {EDGE_SPACE_SQL}, '', 'g') AS ts_text FROM clickstream)
SELECT event_id, customer_id, product_id,
  CASE WHEN event_type = 'veiw' THEN 'view' WHEN event_type = 'clck' THEN 'click' ELSE event_type END AS event_type,
  session_id,
  {event_timestamp_sql('ts_text')} AS event_timestamp,
  cart_value, session_id IS NULL AS has_null_session,
  _source_system, _ingest_ts, _ingest_date, _batch_id, _file_name
FROM t
"""
