import pytest

from shopflow.operators import kpis
from shopflow.plans import gold
from tests.oracle import assert_same_rows, duck


def _cases(t):
    return {
        "daily_gmv": (lambda: kpis.daily_gmv(t.orders, t.items), gold.DAILY_GMV_SQL),
        "aov_by_segment": (lambda: kpis.aov_by_segment(t.orders, t.customers), gold.AOV_BY_SEGMENT_SQL),
        "repeat_purchase_rate": (lambda: kpis.repeat_purchase_rate(t.orders), gold.REPEAT_PURCHASE_RATE_SQL),
        "return_rate_by_category": (
            lambda: kpis.return_rate_by_category(t.items, t.products, t.returns),
            gold.RETURN_RATE_BY_CATEGORY_SQL,
        ),
        "inventory_value": (lambda: kpis.inventory_value(t.inventory, t.products), gold.INVENTORY_VALUE_SQL),
        "inventory_health": (lambda: kpis.inventory_health(t.inventory, t.products), gold.INVENTORY_HEALTH_SQL),
        "top_stock_categories": (
            lambda: kpis.top_stock_categories(kpis.inventory_health(t.inventory, t.products)),
            gold.TOP_STOCK_CATEGORIES_SQL,
        ),
        "return_rate_ranking": (
            lambda: kpis.return_rate_ranking(kpis.return_rate_by_category(t.items, t.products, t.returns)),
            gold.RETURN_RATE_RANKING_SQL,
        ),
    }


NAMES = list(_cases(None))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_kpi_matches_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    build, sql = _cases(gold.ShopTables(spark, root))[name]
    assert assert_same_rows(build(), duck(root), sql) > 0


def test_publish_replaces_same_day(spark, sf001, tmp_path):
    import datetime as dt

    lake = str(tmp_path / "lake")
    day = dt.date(2025, 1, 6)
    first = gold.gold_daily_gmv(spark, sf001, lake, day).count()
    again = gold.gold_daily_gmv(spark, sf001, lake, day).count()
    assert first == again > 0
    stored = spark.read.parquet(gold.gold_path(lake, "daily_gmv"))
    assert stored.count() == first


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_promotion_performance_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    out = gold.promotion_performance_view(spark, root)
    assert assert_same_rows(out, duck(root), gold.PROMOTION_PERFORMANCE_SQL) > 0


def test_monthly_and_lifetime_values_of_a_small_shop(spark):
    # Made up: one order delivered twice, one cancelled, one without a customer, and a customer without orders.
    orders = spark.createDataFrame([
        ("o1", 1, "a", "2024-01-05", "PLACED", 900.0), ("o1", 2, "a", "2024-01-05", "SHIPPED", 1000.0),
        ("o2", 1, "a", "2024-01-20", "UNKNOWN", 500.0), ("o3", 1, "b", "2024-02-01", "CANCELLED", 6000.0),
        ("o4", 1, None, "2024-02-03", "PLACED", 50.0),
    ], "order_id string, _ingest_ts long, customer_id string, order_date string, status string, total_amount double")
    orders = orders.withColumn("order_date", orders.order_date.cast("date"))
    customers = spark.createDataFrame([(c, "regular", "Pune") for c in "abc"], "customer_id string, segment string, city string")
    assert sorted(tuple(r) for r in kpis.executive_monthly(orders).collect()) == [("2024-01", 1500.0, 2, 750.0, 1), ("2024-02", 50.0, 1, 50.0, 0)]
    ltv = kpis.customer_ltv(customers, orders)
    assert sorted((r.customer_id, r.order_count, r.lifetime_value, r.ltv_tier) for r in ltv.collect()) == [
        ("a", 2, 1500.0, "Mid"), ("b", 1, 6000.0, "High"), ("c", 0, None, "Low")]
    tiers = {r["ltv_tier"]: tuple(r)[1:] for r in kpis.ltv_tier_summary(ltv).collect()}
    assert tiers == {"Mid": (1, 1500.0), "High": (1, 6000.0), "Low": (1, None)}
