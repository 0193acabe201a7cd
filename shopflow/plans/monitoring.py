"""Model monitoring jobs: drift between feature store windows, prediction metrics, metric store, alert.

The feature store is the monthly backfill; the prediction store used for the
monitoring metrics holds a transparent recency score (days since last order
over a year) against the forward-looking churn label, so monitoring can run
before any model is trained.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import drift, evaluation
from shopflow.operators.features import FEATURES
from shopflow.plans import features as feature_jobs
from shopflow.sources import storage
from shopflow.sources.landing import new_workspace

RECENCY_SCALE_DAYS = 365


def windowed_store(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    store = feature_jobs.feature_backfill(spark, root, lake)
    return drift.assign_windows(store)


def drift_windows(spark: SparkSession, root: str) -> DataFrame:
    """Reference (first 70% by date) and current window of the feature store, with date ranges."""
    return drift.window_ranges(windowed_store(spark, root))


def psi(spark: SparkSession, root: str) -> DataFrame:
    """Population stability index per feature between the windows."""
    return drift.psi(drift.long_values(windowed_store(spark, root)))


def wasserstein_drift(spark: SparkSession, root: str) -> DataFrame:
    """Normalized Wasserstein distance per feature between the windows."""
    return drift.wasserstein(drift.long_values(windowed_store(spark, root)))


def jensen_shannon_drift(spark: SparkSession, root: str) -> DataFrame:
    """Jensen-Shannon distance per feature between the windows' value shares."""
    return drift.jensen_shannon(drift.long_values(windowed_store(spark, root)))


def drift_tests(spark: SparkSession, root: str) -> DataFrame:
    """KS, chi-square and z statistics with p-values per feature."""
    return drift.drift_tests(drift.long_values(windowed_store(spark, root)))


def drift_scores(spark: SparkSession, root: str) -> DataFrame:
    """One drift score per feature with the method chosen by reference size and distinct values."""
    return drift.drift_scores(windowed_store(spark, root))


def retrain_alert(spark: SparkSession, root: str) -> DataFrame:
    """Drifted features, worst first, and whether retraining is due."""
    return drift.retrain_alert(drift_scores(spark, root))


def recency_predictions(spark: SparkSession, root: str, feature_date: dt.date = feature_jobs.DEFAULT_FEATURE_DATE,
                        horizon_days: int = 180) -> DataFrame:
    """Prediction-store rows scoring churn by recency against the forward churn label."""
    feats = feature_jobs.features_at(spark, root, feature_date).select("customer_id", "days_since_last_order")
    label = feature_jobs.forward_churn_label(spark, root, feature_date, horizon_days)
    score = F.least(F.col("days_since_last_order"), F.lit(RECENCY_SCALE_DAYS)) / F.lit(float(RECENCY_SCALE_DAYS))
    return feats.join(label, "customer_id", "inner").select(
        "customer_id",
        F.col("churned_forward").alias("actual_value"),
        score.alias("confidence_score"),
        (score > 0.5).cast("int").alias("predicted_value"),
    )


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and ROC AUC of the recency score against forward churn."""
    p = recency_predictions(spark, root)
    return evaluation.classification_metrics(p, "actual_value", "confidence_score", "predicted_value")


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Customers by actual and predicted churn class for the recency score."""
    return evaluation.confusion_matrix(recency_predictions(spark, root), "actual_value", "predicted_value")


def monitor_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, F1, count and AUC over the stored predictions that carry an outcome."""
    return evaluation.monitor_predictions(recency_predictions(spark, root))


def metric_rows(model_metrics: DataFrame, scores: DataFrame, ranges: dict, model_version: str,
                evaluation_date: dt.date, created_ts: dt.datetime) -> DataFrame:
    """Long metric-store rows: model metrics carry the current window, drift scores the reference window.

    ``ranges`` maps each window name to its (start_date, end_date).
    """
    cur_s, cur_e = ranges[drift.CURRENT]
    ref_s, ref_e = ranges[drift.REFERENCE]
    model = model_metrics.select(
        F.col("metric").alias("metric_name"),
        F.col("value").alias("metric_value"),
        F.lit(None).cast("double").alias("feature_drift_score"),
        F.lit(cur_s).cast("date").alias("data_window_start"),
        F.lit(cur_e).cast("date").alias("data_window_end"),
    )
    feats = scores.select(
        F.concat(F.lit("drift_"), F.col("feature")).alias("metric_name"),
        F.lit(None).cast("double").alias("metric_value"),
        F.col("score").alias("feature_drift_score"),
        F.lit(ref_s).cast("date").alias("data_window_start"),
        F.lit(ref_e).cast("date").alias("data_window_end"),
    )
    return model.unionByName(feats).select(
        F.lit(model_version).alias("model_version"),
        F.lit(evaluation_date).alias("evaluation_date"),
        "metric_name", "metric_value", "feature_drift_score", "data_window_start", "data_window_end",
        F.lit(created_ts).cast("timestamp").alias("_created_ts"),
    )


METRIC_COLUMNS = ["model_version", "evaluation_date", "metric_name", "metric_value", "feature_drift_score",
                  "data_window_start", "data_window_end", "_created_ts"]


def _monitoring_run(spark: SparkSession, root: str, model_version: str, lake: str | None,
                    run_ts: dt.datetime | None) -> tuple[DataFrame, DataFrame, dict]:
    lake = lake or new_workspace(spark, "monitoring")
    run_ts = run_ts or dt.datetime.now()
    windowed = windowed_store(spark, root, lake).checkpoint(eager=True)
    scores = drift.drift_scores(windowed).checkpoint(eager=True)
    # two rows of window dates: a per-run summary
    ranges = {r["window"]: (r["start_date"], r["end_date"]) for r in drift.window_ranges(windowed).collect()}
    rows = metric_rows(monitor_predictions(spark, root), scores, ranges, model_version, run_ts.date(), run_ts)
    path = os.path.join(lake, "metric_store")
    storage.write_partitioned(rows, path, "evaluation_date")
    stored = spark.read.parquet(path).filter(F.col("evaluation_date") == F.lit(run_ts.date())).select(*METRIC_COLUMNS)
    return stored, scores, ranges


def metric_store(spark: SparkSession, root: str, model_version: str = "baseline", lake: str | None = None,
                 run_ts: dt.datetime | None = None) -> DataFrame:
    """Append model metrics and drift scores for the evaluation date (a same-day rerun replaces them)."""
    stored, _, _ = _monitoring_run(spark, root, model_version, lake, run_ts)
    return stored


def drift_monitoring(spark: SparkSession, root: str, model_version: str = "baseline", lake: str | None = None,
                     run_ts: dt.datetime | None = None) -> DataFrame:
    """Whole monitoring run: windows, drift scores, prediction metrics, metric store write, retrain decision.

    Returns one row: both windows' date ranges, the drifted features, the
    alert and the number of metric rows stored.
    """
    stored, scores, ranges = _monitoring_run(spark, root, model_version, lake, run_ts)
    decided = drift.retrain_alert(scores)
    return decided.select(
        F.lit(ranges[drift.REFERENCE][0]).cast("date").alias("reference_start"),
        F.lit(ranges[drift.REFERENCE][1]).cast("date").alias("reference_end"),
        F.lit(ranges[drift.CURRENT][0]).cast("date").alias("current_start"),
        F.lit(ranges[drift.CURRENT][1]).cast("date").alias("current_end"),
        "drifted_features", "drifted_count", "alert",
        F.lit(stored.count()).cast("long").alias("metrics_stored"),
    )


# Reference SQL (DuckDB dialect) for the window split and the distance scores.
_STORE_SQL = feature_jobs.FEATURE_BACKFILL_SQL
_UNPIVOT = " UNION ALL ".join(
    f"SELECT \"window\", '{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM w" for f in FEATURES
)
WINDOWED_STORE_SQL = f"""
WITH s AS ({_STORE_SQL}),
r AS (SELECT *, row_number() OVER (ORDER BY feature_date, customer_id) AS rn, count(*) OVER () AS n FROM s)
SELECT *, CASE WHEN rn <= floor(n * 0.7) THEN 'reference' ELSE 'current' END AS "window" FROM r
"""

DRIFT_WINDOWS_SQL = f"""
WITH w AS ({WINDOWED_STORE_SQL}), k("window") AS (VALUES ('reference'), ('current'))
SELECT k."window", min(w.feature_date) AS start_date, max(w.feature_date) AS end_date, count(w."window") AS rows
FROM k LEFT JOIN w ON k."window" = w."window" GROUP BY k."window"
"""

LONG_VALUES_SQL = f"""
WITH w AS ({WINDOWED_STORE_SQL}) SELECT * FROM ({_UNPIVOT}) u WHERE value IS NOT NULL
"""

PSI_SQL = f"""
WITH l AS ({LONG_VALUES_SQL}),
st AS (SELECT feature, count_if("window"='reference') AS n_ref, count_if("window"='current') AS n_cur,
         min(value) FILTER (WHERE "window"='reference') AS mn, max(value) FILTER (WHERE "window"='reference') AS mx
       FROM l GROUP BY feature HAVING n_ref > 10 AND n_cur > 10),
e AS (SELECT feature, n_ref, n_cur, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
         CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM st),
b AS (SELECT l.feature, l."window",
         least(CAST(floor((l.value - e.lo) * 10.0 / (e.hi - e.lo)) AS INTEGER) + 1, 10) AS bin
       FROM l JOIN e ON l.feature = e.feature WHERE l.value >= e.lo AND l.value <= e.hi),
c AS (SELECT feature, bin, count_if("window"='reference') AS c_ref, count_if("window"='current') AS c_cur
      FROM b GROUP BY feature, bin),
g AS (SELECT e.feature, e.n_ref, e.n_cur, unnest(range(1, 11)) AS bin FROM e)
SELECT g.feature, round_even(sum(
  (coalesce(c.c_cur, 0) / g.n_cur + 1e-6 - (coalesce(c.c_ref, 0) / g.n_ref + 1e-6))
  * ln((coalesce(c.c_cur, 0) / g.n_cur + 1e-6) / (coalesce(c.c_ref, 0) / g.n_ref + 1e-6))), 4) AS psi
FROM g LEFT JOIN c ON g.feature = c.feature AND g.bin = c.bin
GROUP BY g.feature
"""

_ECDF_SQL = f"""
WITH l AS ({LONG_VALUES_SQL}),
v AS (SELECT feature, value, count_if("window"='reference') AS ref, count_if("window"='current') AS cur
      FROM l GROUP BY feature, value),
t AS (SELECT feature, count_if("window"='reference') AS n_ref, count_if("window"='current') AS n_cur,
        stddev_pop(value) FILTER (WHERE "window"='reference') AS sd FROM l GROUP BY feature)
SELECT v.feature, v.value, lead(v.value) OVER (PARTITION BY v.feature ORDER BY v.value) AS next_value,
  v.ref, v.cur, t.n_ref, t.n_cur, t.sd,
  sum(v.ref) OVER (PARTITION BY v.feature ORDER BY v.value) / t.n_ref AS f_ref,
  sum(v.cur) OVER (PARTITION BY v.feature ORDER BY v.value) / t.n_cur AS f_cur
FROM v JOIN t ON v.feature = t.feature WHERE t.n_ref > 0 AND t.n_cur > 0
"""

WASSERSTEIN_DRIFT_SQL = f"""
SELECT feature, sum(coalesce((next_value - value) * abs(f_ref - f_cur), 0)) / greatest(max(sd), 0.001) AS wasserstein
FROM ({_ECDF_SQL}) e GROUP BY feature
"""

JENSEN_SHANNON_DRIFT_SQL = f"""
WITH e AS ({_ECDF_SQL}),
p AS (SELECT feature, ref / n_ref AS p, cur / n_cur AS q FROM e)
SELECT feature, sqrt(greatest((
  sum(CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END)
  + sum(CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END)) / 2, 0)) AS js_distance
FROM p GROUP BY feature
"""

RECENCY_PREDICTIONS_SQL = f"""
WITH f AS ({feature_jobs.CUSTOMER_FEATURES_SQL}), l AS ({feature_jobs.FORWARD_CHURN_LABEL_SQL})
SELECT f.customer_id, l.churned_forward AS actual_value,
  least(f.days_since_last_order, 365) / 365.0 AS confidence_score,
  (least(f.days_since_last_order, 365) / 365.0 > 0.5)::INTEGER AS predicted_value
FROM f JOIN l ON f.customer_id = l.customer_id
"""

_SUMMARY_SQL = f"""
WITH p AS ({RECENCY_PREDICTIONS_SQL}),
s AS (SELECT confidence_score, count_if(actual_value = 1) AS pos, count_if(actual_value = 0) AS neg
      FROM p GROUP BY confidence_score),
c AS (SELECT pos, neg, sum(neg) OVER (ORDER BY confidence_score) - neg AS below FROM s),
a AS (SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
             THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc FROM c),
k AS (SELECT count(*) AS n,
        count_if(actual_value = 1 AND predicted_value = 1) AS tp, count_if(actual_value = 0 AND predicted_value = 1) AS fp,
        count_if(actual_value = 1 AND predicted_value = 0) AS fn, count_if(actual_value = 0 AND predicted_value = 0) AS tn
      FROM p)
SELECT * FROM k, a
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH m AS ({_SUMMARY_SQL})
SELECT 'accuracy' AS metric, round_even((tp + tn) / n, 4) AS value FROM m
UNION ALL SELECT 'precision', round_even(CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END, 4) FROM m
UNION ALL SELECT 'recall', round_even(CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END, 4) FROM m
UNION ALL SELECT 'f1', round_even(CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END, 4) FROM m
UNION ALL SELECT 'auc_roc', round_even(auc, 4) FROM m
"""

CONFUSION_MATRIX_SQL = f"""
WITH p AS ({RECENCY_PREDICTIONS_SQL}), g(actual, predicted) AS (VALUES (0, 0), (0, 1), (1, 0), (1, 1))
SELECT g.actual::INTEGER AS actual, g.predicted::INTEGER AS predicted, count(p.customer_id) AS count
FROM g LEFT JOIN p ON p.actual_value = g.actual AND p.predicted_value = g.predicted
GROUP BY g.actual, g.predicted
"""

MONITOR_PREDICTIONS_SQL = f"""
WITH m AS ({_SUMMARY_SQL})
SELECT 'accuracy' AS metric, round_even((tp + tn) / n, 4) AS value FROM m WHERE n > 0
UNION ALL SELECT 'f1', round_even(CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END, 4)
  FROM m WHERE n > 0
UNION ALL SELECT 'prediction_count', n::DOUBLE FROM m WHERE n > 0
UNION ALL SELECT 'auc_roc', round_even(auc, 4) FROM m WHERE n > 0 AND auc IS NOT NULL
"""
