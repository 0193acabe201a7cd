"""Classification metrics for churn scores: counts, rates and exact ROC AUC.

AUC is the probability that a random positive scores above a random negative,
ties counting half. It is computed exactly from per-score class counts and a
distributed prefix sum over the distinct scores, never by sorting all rows in
one task. Every metric comes out of one aggregate row, so no join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.numeric import round_half_even, safe_ratio
from shopflow.operators.ordering import running_sum


def summary(df: DataFrame, label: str, score: str, pred: str) -> DataFrame:
    """One row: n, tp, fp, fn, tn and the raw AUC (null with a single class)."""
    y, p = F.col(label), F.col(pred)
    per_score = df.groupBy(score).agg(
        F.count_if(y == 1).cast("long").alias("pos"),
        F.count_if(y == 0).cast("long").alias("neg"),
        F.count_if((y == 1) & (p == 1)).cast("long").alias("tp"),
        F.count_if((y == 0) & (p == 1)).cast("long").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("long").alias("fn"),
        F.count_if((y == 0) & (p == 0)).cast("long").alias("tn"),
        F.count(F.lit(1)).cast("long").alias("n"),
    )
    cum = running_sum(per_score, [score], ["neg"])
    # negatives strictly below each score, plus half of the tied ones
    wins = F.col("pos") * ((F.col("neg_cum") - F.col("neg")) + F.col("neg") * F.lit(0.5))
    agg = cum.agg(
        F.sum(wins).alias("w"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ["pos", "neg", "tp", "fp", "fn", "tn", "n"]],
    )
    auc = F.when((F.col("pos") > 0) & (F.col("neg") > 0), F.col("w") / (F.col("pos") * F.col("neg")))
    return agg.withColumn("auc_roc", auc)


def _rates(places: int) -> dict:
    tp, fp, fn, tn, n = (F.col(c) for c in ["tp", "fp", "fn", "tn", "n"])
    return {
        "accuracy": round_half_even(safe_ratio(tp + tn, n), places),
        "precision": round_half_even(safe_ratio(tp, tp + fp, 0.0), places),
        "recall": round_half_even(safe_ratio(tp, tp + fn, 0.0), places),
        "f1": round_half_even(safe_ratio(2 * tp, 2 * tp + fp + fn, 0.0), places),
        "auc_roc": round_half_even(F.col("auc_roc"), places),
    }


def classification_metrics(df: DataFrame, label: str = "label", score: str = "score",
                           pred: str = "prediction", places: int = 4) -> DataFrame:
    """Long table (metric, value): accuracy, precision, recall, f1 for class 1, auc_roc."""
    rates = _rates(places)
    wide = summary(df, label, score, pred).select(*[v.alias(k) for k, v in rates.items()])
    return wide.unpivot([], list(rates), "metric", "value")


def confusion_matrix(df: DataFrame, label: str = "label", pred: str = "prediction") -> DataFrame:
    """Counts for actual 0/1 by predicted 0/1, empty cells as 0."""
    y, p = F.col(label), F.col(pred)
    c = df.agg(*[
        F.count_if((y == a) & (p == b)).alias(f"c{a}{b}") for a in (0, 1) for b in (0, 1)
    ])
    cells = F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(b).alias("predicted"), F.col(f"c{a}{b}").alias("count"))
        for a in (0, 1) for b in (0, 1)
    ])
    return c.select(F.inline(cells)).select(
        F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("count").cast("long")
    )


def monitor_predictions(preds: DataFrame, places: int = 4) -> DataFrame:
    """Accuracy, f1, prediction_count and auc_roc over complete stored predictions.

    Rows with any null are dropped; no rows give no metrics, and auc_roc is
    absent when only one class is present.
    """
    full = preds.dropna(subset=["actual_value", "predicted_value", "confidence_score"])
    rates = _rates(places)
    wide = summary(full, "actual_value", "confidence_score", "predicted_value").filter(F.col("n") > 0).select(
        rates["accuracy"].alias("accuracy"),
        rates["f1"].alias("f1"),
        F.col("n").cast("double").alias("prediction_count"),
        rates["auc_roc"].alias("auc_roc"),
    )
    long = wide.unpivot([], ["accuracy", "f1", "prediction_count", "auc_roc"], "metric", "value")
    return long.filter(F.col("value").isNotNull())
