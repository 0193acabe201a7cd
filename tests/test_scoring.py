import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shopflow.operators import evaluation, silver
from shopflow.operators.features import FEATURES, forward_churn_label
from shopflow.plans import scoring
from shopflow.plans.gold import ShopTables
from shopflow.sources.landing import read_table

DATES = [dt.date(2024, 2, 1), dt.date(2024, 9, 1)]
SOURCES = ("customers", "order_returns", "clickstream")


@pytest.fixture(scope="module")
def served(spark, sf001, tmp_path_factory):
    lake = str(tmp_path_factory.mktemp("lake"))
    return lake, scoring.monthly_churn_scoring(spark, sf001, lake, DATES)


def test_outcomes_are_those_of_each_date(spark, sf001, served):
    customers = silver.clean_customers(read_table(spark, sf001, "customers"), [])
    for date in DATES:
        want = forward_churn_label(customers, ShopTables(spark, sf001).orders, date, 30).select("customer_id", "churned_forward")
        got = served[1].filter(F.col("prediction_date") == F.lit(date)).select("customer_id", "actual_value")
        assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_scores_tell_customers_apart_and_equal_features_get_equal_scores(spark, sf001, served):
    lake, rows = served
    assert evaluation.monitor_predictions(rows).filter("metric = 'auc_roc'").first().value >= 0.6
    scored = rows.join(scoring.features_on(spark, sf001, lake, DATES), ["customer_id", "prediction_date"])
    assert scored.groupBy(*FEATURES).agg(F.countDistinct("confidence_score").alias("n")).filter("n > 1").count() == 0
    assert spark.read.parquet(f"{lake}/scoring_metrics").select("prediction_date").distinct().count() == 2


def test_a_month_is_scored_again_with_the_saved_model(spark, sf001, served, monkeypatch):
    lake, rows = served
    before = rows.toPandas().sort_values(["prediction_date", "customer_id"], ignore_index=True)
    monkeypatch.setattr(scoring.tr, "fit_logistic", lambda *args, **kwargs: pytest.fail("fitted again"))
    again = scoring.monthly_churn_scoring(spark, sf001, lake, DATES[1:]).toPandas().sort_values("customer_id", ignore_index=True)
    assert again.equals(before[before.prediction_date == DATES[1]].reset_index(drop=True))
    assert spark.read.parquet(f"{lake}/prediction_store").count() == len(before)


def test_equal_outcomes_give_that_outcome_as_score(spark, sf001, tmp_path):
    # Made up: a shop without orders, so that everybody counts as gone.
    for source in SOURCES:
        read_table(spark, sf001, source).write.parquet(f"{tmp_path}/in/{source}.parquet")
    read_table(spark, sf001, "shop_orders").limit(0).write.parquet(f"{tmp_path}/in/shop_orders.parquet")
    rows = scoring.monthly_churn_scoring(spark, f"{tmp_path}/in", str(tmp_path / "lake"), DATES[:1])
    assert {(r.confidence_score, r.predicted_value, r.actual_value) for r in rows.collect()} == {(1.0, 1, 1)}
    assert isinstance(scoring.serving_model(spark, "", str(tmp_path / "lake"))[1], PipelineModel)
