"""A churn model in service: fitted once, scoring every month, judged when the outcomes are known.

The model is saved under its version and always loaded from there, so a month can be scored
again with the model that served it. Predictions are stored by date before anybody knows
their outcome, and the outcome is joined to what was stored.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import evaluation
from shopflow.operators import training as tr
from shopflow.operators.features import FEATURES, LABEL, forward_outcomes
from shopflow.plans.features import feature_backfill
from shopflow.plans.gold import ShopTables
from shopflow.sources import storage
from shopflow.sources.landing import new_workspace

TRAINING_DATE = dt.date(2024, 1, 1)
SCORING_DATES = [dt.date(2024, month, 1) for month in range(2, 13)]
HORIZON_DAYS = 30


def features_on(spark: SparkSession, root: str, lake: str, dates: list[dt.date]) -> DataFrame:
    """Stored features of all customers at the given dates; missing ones are computed."""
    stored = feature_backfill(spark, root, lake, dates)
    return stored.select("customer_id", F.col("feature_date").alias("prediction_date"), *FEATURES)


def serving_model(spark: SparkSession, root: str, lake: str, training_date: dt.date = TRAINING_DATE) -> tuple[str, PipelineModel]:
    """The saved model of the training date and its version; fitted and saved if there is none yet."""
    version = f"churn_{training_date:%Y%m%d}"
    path = os.path.join(lake, "models", version)
    if not storage.table_exists(spark, os.path.join(path, "versions")):
        rows = features_on(spark, root, lake, [training_date])
        labelled = forward_outcomes(rows, ShopTables(spark, root).orders, [training_date], HORIZON_DAYS).withColumn(LABEL, F.col("churned_forward").cast("double")).checkpoint()
        stats = {r["feature"]: (r["mean"], r["scale"]) for r in tr.scaling_stats(labelled).collect()}
        tr.fit_logistic(labelled, stats, balanced=False).write().overwrite().save(os.path.join(path, "pipeline"))
        # Written last: a model without this entry was not saved whole.
        spark.createDataFrame([(version, training_date)], "model_version string, training_date date").write.mode("overwrite").parquet(os.path.join(path, "versions"))
    return version, PipelineModel.load(os.path.join(path, "pipeline"))


def score_months(spark: SparkSession, root: str, lake: str, dates: list[dt.date]) -> None:
    """Score all customers at the given dates and store the predictions; a rerun replaces those dates."""
    version, model = serving_model(spark, root, lake)
    scored = tr.churn_probability(model, features_on(spark, root, lake, dates))
    storage.write_partitioned(scored.select(
        "customer_id", "prediction_date", F.col("probability").alias("confidence_score"),
        (F.col("probability") > 0.5).cast("int").alias("predicted_value"), F.lit(version).alias("model_version"),
    ), os.path.join(lake, "prediction_store"), "prediction_date")


def judged_predictions(spark: SparkSession, root: str, lake: str, dates: list[dt.date]) -> DataFrame:
    """Stored predictions with their outcomes; accuracy, F1 and ROC AUC of each date go to the metric store."""
    stored = spark.read.parquet(os.path.join(lake, "prediction_store")).filter(F.col("prediction_date").isin(*[F.lit(d) for d in dates]))
    judged = forward_outcomes(stored, ShopTables(spark, root).orders, dates, HORIZON_DAYS).withColumnRenamed("churned_forward", "actual_value").checkpoint()
    for date in dates:
        metrics = evaluation.monitor_predictions(judged.filter(F.col("prediction_date") == F.lit(date)))
        storage.write_snapshot(metrics, os.path.join(lake, "scoring_metrics"), date, "prediction_date")
    return judged.select("customer_id", "prediction_date", "confidence_score", "predicted_value", "actual_value")


def monthly_churn_scoring(spark: SparkSession, root: str, lake: str | None = None, dates: list[dt.date] | None = None) -> DataFrame:
    """Every customer's churn score at each month start of 2024 from February on, beside what then happened."""
    lake, dates = lake or new_workspace(spark, "scoring"), dates or SCORING_DATES
    score_months(spark, root, lake, dates)
    return judged_predictions(spark, root, lake, dates)
