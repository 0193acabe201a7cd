import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopflow.operators import silver as cleaners
from shopflow.plans import features, gold, refresh, silver
from shopflow.sources.landing import read_table

DAY = dt.datetime(2025, 1, 6, 4)
SOURCES = [source for _, _, source, _ in cleaners.SILVER_TABLES]


@pytest.fixture
def landing(spark, odd, tmp_path):
    """A copy of the landed tables that a test may damage."""
    for source in SOURCES:
        read_table(spark, odd, source).write.parquet(f"{tmp_path}/landing/{source}.parquet")
    return f"{tmp_path}/landing"


def states(table):
    return {r.table_name: (r.state, r.rows) for r in table.collect()}


def test_whole_run_publishes_what_the_single_jobs_return(spark, odd, tmp_path):
    done = states(refresh.daily_refresh(spark, odd, str(tmp_path), DAY))
    assert len(done) == 16 and {state for state, _ in done.values()} == {"published"}
    shop = gold.ShopTables(spark, odd)
    for result in refresh.RESULTS[:-1]:
        assert done[result.name][1] == result.build(shop).count(), result.name
    path = f"{tmp_path}/features/customer_features/snapshot_date=2025-01-06"
    stored, direct = spark.read.parquet(path).drop("_created_ts"), features.features_at(spark, odd).drop("_created_ts")
    assert stored.select(direct.columns).exceptAll(direct).count() == 0 and stored.count() == direct.count()


def test_nothing_is_computed_from_a_failed_table(spark, landing, tmp_path):
    lake = str(tmp_path / "lake")
    assert states(refresh.daily_refresh(spark, landing, lake, DAY))["daily_gmv"][0] == "published"
    # Made up: a delivery of the next day in which a tenth of the items have lost their key.
    items = spark.read.parquet(f"{landing}/order_items.parquet")
    damaged = items.withColumn("order_item_id", F.when(F.rand(1) > 0.1, F.col("order_item_id")))
    damaged.write.parquet(f"{tmp_path}/next/order_items.parquet")
    for source in SOURCES:
        if source != "order_items":
            read_table(spark, landing, source).write.parquet(f"{tmp_path}/next/{source}.parquet")
    done = states(refresh.daily_refresh(spark, f"{tmp_path}/next", lake, DAY + dt.timedelta(days=1)))
    assert done["order_items"] == ("failed", None)
    assert {name for name, (state, _) in done.items() if state == "skipped"} == {"daily_gmv", "return_rate_by_category"}


def test_a_stopped_run_goes_on_where_it_was(spark, landing, tmp_path, monkeypatch):
    lake, calls, refresh_table = str(tmp_path / "lake"), [], silver.refresh_table

    def stop_at_products(spark, root, table, *rest):
        calls.append(table)
        if table == "products" and calls.count(table) == 1:
            raise KeyboardInterrupt
        return refresh_table(spark, root, table, *rest)

    monkeypatch.setattr(silver, "refresh_table", stop_at_products)
    with pytest.raises(KeyboardInterrupt):
        refresh.daily_refresh(spark, landing, lake, DAY)
    first = states(refresh.daily_refresh(spark, landing, lake, DAY))
    assert len(first) == 16 and calls.count("customers") == 1 and calls.count("products") == 2
    assert states(refresh.daily_refresh(spark, landing, lake, DAY)) == first and calls.count("customers") == 2


def test_a_broken_file_fails_its_table_alone(spark, landing, tmp_path):
    # Made up: a file that is no Parquet.
    (tmp_path / "landing" / "broken").mkdir()
    (tmp_path / "landing" / "broken" / "shop_orders.parquet").write_bytes(b"PAR1 not a table PAR1")
    for source in SOURCES:
        if source != "shop_orders":
            read_table(spark, landing, source).write.parquet(f"{landing}/broken/{source}.parquet")
    reports = {r.table: r for r in silver.refresh_silver(spark, f"{landing}/broken", str(tmp_path / "lake")).collect()}
    assert [table for table, r in reports.items() if not r.passed] == ["orders"] and reports["orders"].issues
