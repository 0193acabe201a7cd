import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopflow.operators import features as feat
from shopflow.plans import features as jobs
from tests.oracle import assert_same_rows, duck

COLS = ["customer_id"] + feat.FEATURES + [feat.LABEL, "feature_date"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_features_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    out = jobs.features_at(spark, root)
    assert assert_same_rows(out, duck(root), jobs.CUSTOMER_FEATURES_SQL, COLS) > 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_forward_label_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    out = jobs.forward_churn_label(spark, root)
    assert assert_same_rows(out, duck(root), jobs.FORWARD_CHURN_LABEL_SQL) > 0


def test_backfill_resumes_and_matches(spark, sf001, tmp_path):
    lake = str(tmp_path / "lake")
    first = jobs.feature_backfill(spark, sf001, lake, dates=jobs.BACKFILL_DATES[:2])
    assert first.select("feature_date").distinct().count() == 2
    full = jobs.feature_backfill(spark, sf001, lake)
    stamps = spark.read.parquet(jobs.store_path(lake)).groupBy("feature_date").agg(F.min("_created_ts").alias("t"))
    by_date = {r[0]: r[1] for r in stamps.collect()}
    # the two dates written by the first run were not recomputed
    assert by_date[dt.date(2024, 1, 1)] < by_date[dt.date(2024, 12, 1)]
    assert assert_same_rows(full, duck(sf001), jobs.FEATURE_BACKFILL_SQL) > 0


def test_features_ignore_rows_after_cutoff(spark, sf001):
    t = jobs.ShopTables(spark, sf001)
    d = dt.date(2024, 3, 1)
    orders, returns, clicks = feat.feature_inputs(t.orders, t.returns, t.clickstream)
    full = feat.customer_features(t.customers, orders, returns, clicks, d)
    cut = F.lit(dt.datetime(2024, 3, 1))
    trimmed = feat.customer_features(
        t.customers,
        orders.filter(F.col("order_date") <= F.lit(d)),
        returns.filter(F.col("return_date") <= F.lit(d)),
        clicks.filter(F.col("event_timestamp") <= cut.cast("timestamp_ntz")),
        d,
    )
    a = full.drop("_created_ts").exceptAll(trimmed.drop("_created_ts")).count()
    assert a == 0
