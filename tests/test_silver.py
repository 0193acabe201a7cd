import datetime as dt

import pytest

from shopflow.operators import silver
from shopflow.plans import silver as jobs
from shopflow.sources.landing import read_table
from tests.oracle import assert_same_rows, duck

CASES = [
    (silver.clean_customers, "customers", jobs.SILVER_CUSTOMERS_SQL),
    (silver.clean_orders, "shop_orders", jobs.SILVER_ORDERS_SQL),
    (silver.clean_order_items, "order_items", jobs.SILVER_ORDER_ITEMS_SQL),
    (silver.clean_products, "products", jobs.SILVER_PRODUCTS_SQL),
    (silver.clean_inventory, "inventory", jobs.SILVER_INVENTORY_SQL),
    (silver.clean_returns, "order_returns", jobs.SILVER_RETURNS_SQL),
    (silver.clean_clickstream, "clickstream", jobs.SILVER_CLICKSTREAM_SQL),
]


@pytest.mark.parametrize("clean,table,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_cleaner_matches_sql(spark, request, which, clean, table, sql):
    root = request.getfixturevalue(which)
    out = clean(read_table(spark, root, table))
    assert assert_same_rows(out, duck(root), sql) > 0


def test_refresh_reports_missing_sources_and_keeps_all_reports(spark, tmp_path, sf001):
    from shopflow.plans import silver
    from shopflow.sources import storage
    from shopflow.sources.landing import read_table

    root, lake = str(tmp_path / "landing"), str(tmp_path / "lake")
    read_table(spark, sf001, "inventory").write.parquet(f"{root}/inventory.parquet")
    reports = {r.table: r for r in silver.refresh_silver(spark, root, lake).collect()}
    assert len(reports) == 7 and [t for t, r in reports.items() if r.passed] == ["inventory"]
    assert "PATH_NOT_FOUND" in reports["orders"].issues[0]
    assert all(storage.read_snapshot(spark, f"{silver.reports_path(lake)}/{table}", date_col="report_date").count() == 1 for table in reports)
