"""Serving: expose the KPI tables, silver tables and analytic views to SQL by name."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import kpis, silver
from shopflow.plans import gold
from shopflow.plans import silver as silver_jobs
from shopflow.sources import storage
from shopflow.sources.landing import new_workspace

# Analytic views and how each is built from the registered silver views.
DASHBOARD_VIEWS = {
    "dashboard_executive": lambda s: kpis.executive_monthly(s.table("orders")),
    "dashboard_customer_ltv": lambda s: kpis.customer_ltv(s.table("customers"), s.table("orders")),
    "dashboard_inventory_health": lambda s: kpis.inventory_health(s.table("inventory"), s.table("products")),
}


def _has_snapshot(spark: SparkSession, path: str, run_date: dt.date | None) -> bool:
    return storage.table_exists(spark, storage.snapshot_path(path, run_date) if run_date else path)


def register_tables(spark: SparkSession, lake: str, run_date: dt.date | None = None) -> list[str]:
    """Register the latest (or the given day's) silver and KPI snapshots as temporary views."""
    names = []
    for table, *_ in silver.SILVER_TABLES:
        path = silver_jobs.silver_path(lake, table)
        if _has_snapshot(spark, path, run_date):
            storage.read_snapshot(spark, path, run_date).createOrReplaceTempView(table)
            names.append(table)
    for kpi, table in gold.GOLD_TABLES.items():
        path = gold.gold_path(lake, kpi)
        if _has_snapshot(spark, path, run_date):
            storage.read_snapshot(spark, path, run_date).createOrReplaceTempView(table)
            names.append(table)
    return names


def ensure_dashboards(spark: SparkSession) -> list[str]:
    """(Re)build the three analytic views when any of them is missing and their inputs are registered."""
    if all(spark.catalog.tableExists(v) for v in DASHBOARD_VIEWS):
        return list(DASHBOARD_VIEWS)
    built = []
    for name, build in DASHBOARD_VIEWS.items():
        try:
            build(spark).createOrReplaceTempView(name)
            built.append(name)
        except Exception as err:
            if "TABLE_OR_VIEW_NOT_FOUND" not in str(err):
                raise
    return built


def register_views(spark: SparkSession, root: str, lake: str | None = None,
                   run_ts: dt.datetime | None = None) -> DataFrame:
    """Refresh silver and gold, register every table and view by name, and report row counts."""
    lake = lake or new_workspace(spark, "serving")
    run_ts = run_ts or dt.datetime.now()
    silver_jobs.refresh_silver(spark, root, lake, run_ts)
    gold.refresh_gold(spark, root, lake, run_ts.date())
    for name in DASHBOARD_VIEWS:
        spark.catalog.dropTempView(name)
    names = register_tables(spark, lake, run_ts.date()) + ensure_dashboards(spark)
    # one count per registered name: a handful of scalars
    rows = [(n, spark.table(n).count()) for n in names]
    return spark.createDataFrame(rows, "view_name string, row_count bigint")


def _register_views_sql() -> str:
    from shopflow.plans.silver import (
        SILVER_CLICKSTREAM_SQL, SILVER_CUSTOMERS_SQL, SILVER_INVENTORY_SQL, SILVER_ORDER_ITEMS_SQL,
        SILVER_ORDERS_SQL, SILVER_PRODUCTS_SQL, SILVER_RETURNS_SQL,
    )
    parts = {
        "customers": SILVER_CUSTOMERS_SQL, "orders": SILVER_ORDERS_SQL, "order_items": SILVER_ORDER_ITEMS_SQL,
        "products": SILVER_PRODUCTS_SQL, "inventory": SILVER_INVENTORY_SQL, "returns": SILVER_RETURNS_SQL,
        "clickstream_events": SILVER_CLICKSTREAM_SQL,
        "kpi_01_gmv": gold.DAILY_GMV_SQL, "kpi_06_return_rate_by_category": gold.RETURN_RATE_BY_CATEGORY_SQL,
        "kpi_07_inventory_turnover": gold.INVENTORY_VALUE_SQL, "kpi_08_aov": gold.AOV_BY_SEGMENT_SQL,
        "kpi_09_repeat_purchase_rate": gold.REPEAT_PURCHASE_RATE_SQL,
        "dashboard_executive": f"SELECT DISTINCT date_trunc('month', order_date) FROM ({gold.CURRENT_ORDERS_SQL}) o WHERE status <> 'CANCELLED'",
        "dashboard_customer_ltv": SILVER_CUSTOMERS_SQL,
        "dashboard_inventory_health": gold.INVENTORY_HEALTH_SQL,
    }
    return " UNION ALL ".join(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM ({q}) t" for n, q in parts.items())


# Reference SQL (DuckDB dialect): row counts of every registered name when all gates pass.
REGISTER_VIEWS_SQL = _register_views_sql()
