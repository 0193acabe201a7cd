import pytest
from pyspark.sql import functions as F

from shopflow.operators import drift, evaluation
from shopflow.plans import monitoring as mon
from tests.oracle import assert_same_rows, duck


@pytest.fixture(scope="module")
def windowed(spark, sf001):
    return mon.windowed_store(spark, sf001).checkpoint(eager=True)


def test_drift_windows(spark, sf001, windowed):
    assert assert_same_rows(drift.window_ranges(windowed), duck(sf001), mon.DRIFT_WINDOWS_SQL) == 2


def test_psi(spark, sf001, windowed):
    assert assert_same_rows(drift.psi(drift.long_values(windowed)), duck(sf001), mon.PSI_SQL) > 0


def test_wasserstein(spark, sf001, windowed):
    out = drift.wasserstein(drift.long_values(windowed))
    assert assert_same_rows(out, duck(sf001), mon.WASSERSTEIN_DRIFT_SQL) > 0


def test_jensen_shannon(spark, sf001, windowed):
    out = drift.jensen_shannon(drift.long_values(windowed))
    assert assert_same_rows(out, duck(sf001), mon.JENSEN_SHANNON_DRIFT_SQL) > 0


def test_drift_tests_and_scores(spark, windowed):
    tests = drift.drift_tests(drift.long_values(windowed)).collect()
    assert tests and all(r["p_value"] is None or 0.0 <= r["p_value"] <= 1.0 for r in tests)
    assert {r["test"] for r in tests} >= {"ks"}
    scores = drift.drift_scores(windowed).collect()
    assert len(scores) == 12
    alert = drift.retrain_alert(drift.drift_scores(windowed)).first()
    assert alert["drifted_count"] == len(alert["drifted_features"])


def test_known_psi_and_wasserstein(spark):
    # reference 0..19, current 5..24
    rows = [("reference", float(v)) for v in range(20)] + [("current", float(v)) for v in range(5, 25)]
    long = spark.createDataFrame(rows, "window string, value double").withColumn("feature", F.lit("x"))
    assert drift.psi(long).first()["psi"] == pytest.approx(2.3372, abs=1e-4)
    assert drift.wasserstein(long).first()["wasserstein"] == pytest.approx(0.8671, abs=1e-4)


def test_metrics_golden(spark):
    rows = [(1, 0.9, 1), (1, 0.6, 1), (0, 0.6, 1), (0, 0.2, 0), (1, 0.4, 0)]
    df = spark.createDataFrame(rows, "label int, score double, prediction int")
    got = {r["metric"]: r["value"] for r in evaluation.classification_metrics(df).collect()}
    assert got == pytest.approx({"accuracy": 0.6, "precision": 0.6667, "recall": 0.6667, "f1": 0.6667,
                                 "auc_roc": 0.75})
    cm = {(r["actual"], r["predicted"]): r["count"] for r in evaluation.confusion_matrix(df).collect()}
    assert cm == {(0, 0): 1, (0, 1): 1, (1, 0): 1, (1, 1): 2}


def test_alert_threshold(spark):
    def scores(n):
        return spark.createDataFrame(
            [(f"f{i}", "wasserstein", 0.5 if i < n else 0.1) for i in range(12)], "feature string, method string, score double"
        )
    assert drift.retrain_alert(scores(3)).first()["alert"] is False
    assert drift.retrain_alert(scores(4)).first()["alert"] is True


@pytest.mark.parametrize("job,sql", [
    (mon.classification_metrics, mon.CLASSIFICATION_METRICS_SQL),
    (mon.confusion_matrix, mon.CONFUSION_MATRIX_SQL),
    (mon.monitor_predictions, mon.MONITOR_PREDICTIONS_SQL),
], ids=["classification_metrics", "confusion_matrix", "monitor_predictions"])
def test_prediction_metrics_match_sql(spark, sf001, job, sql):
    assert assert_same_rows(job(spark, sf001), duck(sf001), sql) > 0


def test_metric_store_and_monitoring_run(spark, sf001, tmp_path):
    import datetime as dt

    lake = str(tmp_path / "lake")
    run = dt.datetime(2025, 1, 6, 3, 0)
    stored = mon.metric_store(spark, sf001, lake=lake, run_ts=run)
    names = {r["metric_name"] for r in stored.collect()}
    assert {"accuracy", "f1", "prediction_count", "auc_roc"} <= names
    assert sum(n.startswith("drift_") for n in names) == 12
    first_count = stored.count()
    again = mon.drift_monitoring(spark, sf001, lake=lake, run_ts=run).first()
    # a same-day rerun replaces the day's rows instead of adding to them
    assert again["metrics_stored"] == first_count


def test_asymptotic_p_values():
    # 5% critical values of the chi-square (1-4 degrees of freedom) and Kolmogorov distributions
    for x, dof in [(3.841, 1), (5.991, 2), (7.815, 3), (9.488, 4)]:
        assert drift._chi2_sf(x, dof) == pytest.approx(0.05, abs=2e-4)
    assert drift._kolmogorov_sf(1.358) == pytest.approx(0.05, abs=2e-4)
    assert drift._chi2_sf(0.0, 2) == 1.0
