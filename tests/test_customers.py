import datetime as dt
import random

import pytest

from shopflow.operators.groups import linked_groups
from shopflow.operators.visits import viewed_up_to, visits_up_to
from shopflow.plans import customers
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (customers.refund_audit, customers.REFUND_AUDIT_SQL),
    (customers.linked_account_groups, customers.LINKED_ACCOUNT_GROUPS_SQL),
    (customers.visits_before_orders, customers.VISITS_BEFORE_ORDERS_SQL),
])
def test_jobs_match_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, root), duck(root), sql) > 0


def test_groups_equal_brute_force(spark):
    # Made up: a long chain, a hub with many links, random links, loops and missing ends.
    rng = random.Random(5)
    links = [(f"c{i:03}", f"c{i + 1:03}") for i in range(60)] + [("hub", f"h{i}") for i in range(300)]
    links += [(f"r{rng.randrange(200)}", f"r{rng.randrange(200)}") for _ in range(120)]
    group = {node: {node} for link in links for node in link}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for node in group[b]:
                group[node] = group[a]
    found = linked_groups(spark.createDataFrame([*links, ("x", "x"), (None, "hub")], "a string, b string"))
    assert {r.node: r.root for r in found.collect()} == {n: min(g) for n, g in group.items() if n != min(g)}
    assert linked_groups(spark.createDataFrame([], "a string, b string")).count() == 0


def test_visits_equal_brute_force(spark):
    # Made up: sessions that go on over weeks, and activity without a session.
    rng, first = random.Random(6), dt.date(2024, 1, 1)

    def day():
        return first + dt.timedelta(rng.randrange(60))

    events = [(rng.choice("ab"), rng.choice(["s1", "s2", "s3", "s4", None]), rng.choice("pqr"), day()) for _ in range(40)]
    dates = [(who, first + dt.timedelta(i)) for who in "abc" for i in range(80)]
    rows = spark.createDataFrame(events, "customer_id string, session_id string, product_id string, day date")
    asked = spark.createDataFrame(dates, "customer_id string, day date")

    def near(who, at, days=7):
        return [e for e in events if e[0] == who and dt.timedelta(0) <= at - e[3] <= dt.timedelta(days)]

    found = {(r.customer_id, r.day): (r.visits, r.last_visit) for r in visits_up_to(rows, asked, 7).collect()}
    assert found == {(who, at): (len({e[1] for e in near(who, at)} - {None}), max((e[3] for e in near(who, at)), default=None)) for who, at in dates}
    products = spark.createDataFrame([(who, p, at) for who, at in dates for p in "pqr"], "customer_id string, product_id string, day date")
    viewed = {tuple(r) for r in viewed_up_to(rows, products, 7).collect()}
    assert viewed == {(who, e[2], at) for who, at in dates for e in near(who, at)}
