import pytest

from shopflow.plans import history as jobs
from tests.oracle import assert_same_rows, duck

CASES = {
    "upsert_current_orders": (jobs.upsert_current_orders, jobs.UPSERT_CURRENT_ORDERS_SQL),
    "upsert_current_customers": (jobs.upsert_current_customers, jobs.UPSERT_CURRENT_CUSTOMERS_SQL),
    "customer_history": (jobs.customer_history, jobs.CUSTOMER_HISTORY_SQL),
    "incremental_silver_refresh": (jobs.incremental_silver_refresh, jobs.INCREMENTAL_SILVER_REFRESH_SQL),
}


@pytest.mark.parametrize("name", list(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_incremental_job_matches_sql(spark, request, which, name, tmp_path):
    root = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert assert_same_rows(job(spark, root, str(tmp_path / "lake")), duck(root), sql) > 0


def test_rerun_changes_nothing(spark, sf001, tmp_path):
    lake = str(tmp_path / "lake")
    first = sorted(map(tuple, jobs.upsert_current_orders(spark, sf001, lake).collect()), key=str)
    again = sorted(map(tuple, jobs.upsert_current_orders(spark, sf001, lake).collect()), key=str)
    assert first == again
