import os

import pytest

from shopflow.plans import sales
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", [
    (sales.weekly_sales_reconciliation, sales.WEEKLY_SALES_RECONCILIATION_SQL),
    (sales.campaign_uplift, sales.CAMPAIGN_UPLIFT_SQL),
    (sales.catalogue_price_drift, sales.CATALOGUE_PRICE_DRIFT_SQL),
    (sales.cohort_retention, sales.COHORT_RETENTION_SQL),
    (sales.conversion_funnel, sales.CONVERSION_FUNNEL_SQL),
], ids=["weekly", "uplift", "drift", "cohorts", "funnel"])
def test_matches_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    con = duck(root)
    con.execute(f"CREATE VIEW sales_reports AS SELECT * FROM read_parquet('{os.path.join(root, 'sales_reports.parquet')}')")
    assert assert_same_rows(query(spark, root), con, sql) > 0
