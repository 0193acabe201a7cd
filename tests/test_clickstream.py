import math

import pytest
from shopflow.plans import clickstream as jobs
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_clean_events_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert assert_same_rows(jobs.clean_events(spark, root), duck(root), jobs.CLEAN_EVENTS_SQL) > 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sessions_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    out = jobs.sessionize_clickstream(spark, root)
    assert assert_same_rows(out, duck(root), jobs.SESSIONIZE_CLICKSTREAM_SQL) > 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_late_arrivals_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    out = jobs.late_arrival_report(spark, root)
    assert assert_same_rows(out, duck(root), jobs.LATE_ARRIVAL_REPORT_SQL) > 0


def test_approx_daily_active_within_five_percent(spark, sf001):
    got = {r["event_date"]: r["active_customers"] for r in jobs.approx_daily_active_customers(spark, sf001).collect()}
    want = {r[0]: r[1] for r in duck(sf001).execute(jobs.EXACT_DAILY_ACTIVE_CUSTOMERS_SQL).fetchall()}
    assert set(got) == set(want)
    assert all(abs(got[d] - want[d]) <= 0.05 * want[d] for d in want)


def test_approx_quantiles_rank_error(spark, sf001):
    got = {r["month"]: r for r in jobs.approx_order_value_quantiles(spark, sf001).collect()}
    want = {r[0]: (r[1], r[2]) for r in duck(sf001).execute(jobs.EXACT_ORDER_VALUE_QUANTILES_SQL).fetchall()}
    assert set(got) == set(want)
    for month, (n, amounts) in want.items():
        row = got[month]
        assert row["orders"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)
