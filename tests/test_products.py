import itertools
import random
from collections import Counter

import pytest

from shopflow.operators import baskets
from shopflow.plans import products
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_bought_together_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert assert_same_rows(products.products_bought_together(spark, root), duck(root), products.PRODUCTS_BOUGHT_TOGETHER_SQL) > 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_scorecard_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    card = products.product_scorecard(spark, root)
    assert assert_same_rows(card.drop("has_image"), duck(root), products.PRODUCT_FIGURES_SQL) > 0
    assert {r.has_image for r in card.select("has_image").distinct().collect()} <= {True, False}


def test_one_large_order_is_counted_whole(spark):
    # Made up: one order of 1,500 products beside small ones, with repeated lines and missing ids.
    rng = random.Random(3)
    orders = {"big": {f"p{i}" for i in range(1500)}} | {f"o{i}": {f"p{rng.randrange(40)}" for _ in range(6)} for i in range(200)}
    rows = [(order, product) for order, held in orders.items() for product in held] + [("big", "p1"), (None, "p1"), ("o1", None)]
    items = spark.createDataFrame(rows, "order_id string, product_id string")
    counts = {(r.a, r.b): r.orders_together for r in baskets.pair_counts(baskets.baskets_of(items), block=100).collect()}
    assert counts == Counter(pair for held in orders.values() for pair in itertools.combinations(sorted(held), 2))


def test_no_orders_give_no_pairs(spark):
    assert baskets.bought_together(spark.createDataFrame([], "order_id string, product_id string")).count() == 0
