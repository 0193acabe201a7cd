"""Feature drift between a reference window and a current window of the feature store.

Feature rows are unpivoted to a long (window, feature, value) table; every
statistic then comes from per-(feature, value) class counts, which Spark
aggregates map-side. Empirical distribution functions use the distributed
prefix sums of :mod:`shopflow.operators.ordering`, so no feature's values are
ever gathered into one task. Only per-feature summaries (a few dozen rows)
reach Python, for the asymptotic p-values.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from shopflow.functions.numeric import bin_edges, bin_index, round_half_even
from shopflow.operators.features import FEATURES
from shopflow.operators.ordering import row_number, running_sum, unpivot_features

REFERENCE, CURRENT = "reference", "current"
REFERENCE_SHARE = 0.70
PSI_BINS = 10
PSI_EPS = 1e-6
MIN_PSI_VALUES = 10
LARGE_REFERENCE = 1000
FEW_VALUES = 5
DISTANCE_DRIFT = 0.2
P_VALUE_DRIFT = 0.05
ALERT_SHARE = 0.3
P_VALUE_METHODS = ["ks", "chi_square", "z"]


def assign_windows(store: DataFrame, share: float = REFERENCE_SHARE) -> DataFrame:
    """Tag each feature store row: the first floor(n x share) rows by (feature_date, customer_id) are reference."""
    n = store.count()
    cut = int(n * share)
    ranked = row_number(store, ["feature_date", "customer_id"], name="_row")
    return ranked.withColumn("window", F.when(F.col("_row") <= cut, REFERENCE).otherwise(CURRENT)).drop("_row")


def window_ranges(windowed: DataFrame) -> DataFrame:
    """Two rows (reference, current) with first and last feature_date and the row count."""
    parts = []
    for w in (REFERENCE, CURRENT):
        inw = F.col("window") == w
        parts.append(F.min(F.when(inw, F.col("feature_date"))).alias(f"{w}_start"))
        parts.append(F.max(F.when(inw, F.col("feature_date"))).alias(f"{w}_end"))
        parts.append(F.count_if(inw).alias(f"{w}_rows"))
    agg = windowed.agg(*parts)
    cells = F.array(*[
        F.struct(F.lit(w).alias("window"), F.col(f"{w}_start").alias("start_date"),
                 F.col(f"{w}_end").alias("end_date"), F.col(f"{w}_rows").cast("long").alias("rows"))
        for w in (REFERENCE, CURRENT)
    ])
    return agg.select(F.inline(cells))


def long_values(windowed: DataFrame, features: list[str] | None = None) -> DataFrame:
    """(window, feature, value) for every non-null feature value."""
    long = unpivot_features(windowed, ["window"], features or FEATURES)
    return long.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def value_counts(long: DataFrame) -> DataFrame:
    """Per (feature, value): reference and current counts."""
    return long.groupBy("feature", "value").agg(
        F.count_if(F.col("window") == REFERENCE).cast("long").alias("ref"),
        F.count_if(F.col("window") == CURRENT).cast("long").alias("cur"),
    )


def feature_stats(long: DataFrame) -> DataFrame:
    """Per feature: window sizes, reference range and reference population deviation."""
    ref = F.col("window") == REFERENCE
    return long.groupBy("feature").agg(
        F.count_if(ref).cast("long").alias("n_ref"),
        F.count_if(~ref).cast("long").alias("n_cur"),
        F.min(F.when(ref, F.col("value"))).alias("ref_min"),
        F.max(F.when(ref, F.col("value"))).alias("ref_max"),
        F.stddev_pop(F.when(ref, F.col("value"))).alias("ref_std"),
        F.countDistinct("value").alias("k"),
    )


def psi(long: DataFrame, bins: int = PSI_BINS) -> DataFrame:
    """Population stability index per feature with equal bins over the reference range."""
    stats = feature_stats(long).filter((F.col("n_ref") > MIN_PSI_VALUES) & (F.col("n_cur") > MIN_PSI_VALUES))
    start, stop = bin_edges(F.col("ref_min"), F.col("ref_max"))
    edges = stats.select("feature", "n_ref", "n_cur", start.alias("lo"), stop.alias("hi"))
    # one row per feature: a bounded broadcast
    binned = long.join(F.broadcast(edges), "feature").withColumn(
        "bin", bin_index(F.col("value"), F.col("lo"), F.col("hi"), bins)
    )
    counts = binned.filter(F.col("bin").isNotNull()).groupBy("feature", "bin").agg(
        F.count_if(F.col("window") == REFERENCE).alias("c_ref"),
        F.count_if(F.col("window") == CURRENT).alias("c_cur"),
    )
    grid = edges.select("feature", "n_ref", "n_cur", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    full = grid.join(counts, ["feature", "bin"], "left")
    ref_share = F.coalesce(F.col("c_ref"), F.lit(0)) / F.col("n_ref") + F.lit(PSI_EPS)
    cur_share = F.coalesce(F.col("c_cur"), F.lit(0)) / F.col("n_cur") + F.lit(PSI_EPS)
    term = (cur_share - ref_share) * F.log(cur_share / ref_share)
    return full.groupBy("feature").agg(round_half_even(F.sum(term), 4).alias("psi"))


def ecdf_table(long: DataFrame) -> DataFrame:
    """Per (feature, distinct value): both empirical CDFs at the value and the next distinct value."""
    counts = value_counts(long).withColumn("_one", F.lit(1).cast("long"))
    cum = running_sum(counts, ["value"], ["ref", "cur", "_one"], ["feature"])
    totals = long.groupBy("feature").agg(
        F.count_if(F.col("window") == REFERENCE).alias("n_ref"), F.count_if(F.col("window") == CURRENT).alias("n_cur")
    )
    nxt = cum.select("feature", (F.col("_one_cum") - 1).alias("_one_cum"), F.col("value").alias("next_value"))
    return (
        cum.join(F.broadcast(totals), "feature")
        .join(nxt, ["feature", "_one_cum"], "left")
        .select(
            "feature", "value", "next_value", "ref", "cur", "n_ref", "n_cur",
            (F.col("ref_cum") / F.col("n_ref")).alias("f_ref"),
            (F.col("cur_cum") / F.col("n_cur")).alias("f_cur"),
        )
    )


def wasserstein(long: DataFrame, ecdf: DataFrame | None = None) -> DataFrame:
    """Area between the two empirical CDFs over the reference population deviation (at least 0.001)."""
    e = ecdf if ecdf is not None else ecdf_table(long)
    both = e.filter((F.col("n_ref") > 0) & (F.col("n_cur") > 0))
    area = both.groupBy("feature").agg(
        F.sum(F.coalesce((F.col("next_value") - F.col("value")) * F.abs(F.col("f_ref") - F.col("f_cur")), F.lit(0.0)))
        .alias("area")
    )
    std = feature_stats(long).select("feature", "ref_std")
    return area.join(std, "feature").select(
        "feature", (F.col("area") / F.greatest(F.col("ref_std"), F.lit(0.001))).alias("wasserstein")
    )


def jensen_shannon(long: DataFrame) -> DataFrame:
    """Jensen-Shannon distance (natural log) between the windows' value shares."""
    counts = value_counts(long)
    totals = long.groupBy("feature").agg(
        F.count_if(F.col("window") == REFERENCE).alias("n_ref"), F.count_if(F.col("window") == CURRENT).alias("n_cur")
    ).filter((F.col("n_ref") > 0) & (F.col("n_cur") > 0))
    j = counts.join(F.broadcast(totals), "feature")
    p = F.col("ref") / F.col("n_ref")
    q = F.col("cur") / F.col("n_cur")
    m = (p + q) / 2

    def kl(a):
        return F.when(a > 0, a * F.log(a / m)).otherwise(F.lit(0.0))

    div = j.groupBy("feature").agg(((F.sum(kl(p)) + F.sum(kl(q))) / 2).alias("div"))
    return div.select("feature", F.sqrt(F.greatest(F.col("div"), F.lit(0.0))).alias("js_distance"))


def _kolmogorov_sf(z: float) -> float:
    if z <= 0:
        return 1.0
    if z < 0.27:
        return 1.0
    total = 0.0
    for k in range(1, 101):
        total += (-1) ** (k - 1) * math.exp(-2.0 * k * k * z * z)
    return min(max(2.0 * total, 0.0), 1.0)


def _chi2_sf(x: float, dof: int) -> float:
    """Upper tail of the chi-square distribution for integer degrees of freedom."""
    if dof <= 0 or x is None or math.isnan(x):
        return float("nan")
    if x <= 0:
        return 1.0
    half = x / 2.0
    if dof % 2 == 0:
        term, total = 1.0, 1.0
        for i in range(1, dof // 2):
            term *= half / i
            total += term
        return min(math.exp(-half) * total, 1.0)
    total = math.erfc(math.sqrt(half))
    term = math.sqrt(half) * math.exp(-half) * 2.0 / math.sqrt(math.pi)
    for i in range(1, (dof - 1) // 2 + 1):
        total += term
        term *= half / (i + 0.5)
    return min(total, 1.0)


@pandas_udf(T.DoubleType())
def _p_value(test: pd.Series, statistic: pd.Series, dof: pd.Series) -> pd.Series:
    out = []
    for t, s, d in zip(test, statistic, dof):
        if s is None or pd.isna(s):
            out.append(None)
        elif t == "ks":
            out.append(_kolmogorov_sf(float(s) * math.sqrt(float(d))))
        elif t == "chi_square":
            v = _chi2_sf(float(s), int(d)) if d else 1.0  # a constant feature cannot differ
            out.append(None if math.isnan(v) else v)
        else:
            out.append(math.erfc(abs(float(s)) / math.sqrt(2.0)))
    return pd.Series(out, dtype="float64")


def drift_tests(long: DataFrame, ecdf: DataFrame | None = None) -> DataFrame:
    """KS for every feature; chi-square for at most 5 distinct values; z for exactly 2."""
    e = ecdf if ecdf is not None else ecdf_table(long)
    e = e.filter((F.col("n_ref") > 0) & (F.col("n_cur") > 0))
    ks = e.groupBy("feature").agg(
        F.max(F.abs(F.col("f_ref") - F.col("f_cur"))).alias("statistic"),
        F.first("n_ref").alias("n_ref"), F.first("n_cur").alias("n_cur"),
    ).select(
        "feature", F.lit("ks").alias("test"), "statistic",
        (F.col("n_ref") * F.col("n_cur") / (F.col("n_ref") + F.col("n_cur"))).alias("dof"),
    )
    n_all = F.col("n_ref") + F.col("n_cur")
    exp_ref = (F.col("ref") + F.col("cur")) * F.col("n_ref") / n_all
    exp_cur = (F.col("ref") + F.col("cur")) * F.col("n_cur") / n_all
    cell = (F.pow(F.col("ref") - exp_ref, 2) / exp_ref) + (F.pow(F.col("cur") - exp_cur, 2) / exp_cur)
    per_feature = e.groupBy("feature").agg(
        F.count(F.lit(1)).alias("k"),
        F.sum(cell).alias("chi"),
        F.max("value").alias("top"),
        F.max_by(F.col("ref"), F.col("value")).alias("x_ref"),
        F.max_by(F.col("cur"), F.col("value")).alias("x_cur"),
        F.first("n_ref").alias("n_ref"), F.first("n_cur").alias("n_cur"),
    )
    chi = per_feature.filter(F.col("k") <= FEW_VALUES).select(
        "feature", F.lit("chi_square").alias("test"),
        F.when(F.col("k") >= 2, F.col("chi")).otherwise(0.0).alias("statistic"), (F.col("k") - 1).cast("double").alias("dof"),
    )
    p1 = F.col("x_ref") / F.col("n_ref")
    p2 = F.col("x_cur") / F.col("n_cur")
    pooled = (F.col("x_ref") + F.col("x_cur")) / n_all
    se = F.sqrt(pooled * (1 - pooled) * (1 / F.col("n_ref") + 1 / F.col("n_cur")))
    z = per_feature.filter(F.col("k") == 2).select(
        "feature", F.lit("z").alias("test"), F.when(se > 0, (p1 - p2) / se).alias("statistic"),
        F.lit(1.0).alias("dof"),
    )
    tests = ks.unionByName(chi).unionByName(z)
    return tests.select(
        "feature", "test", "statistic", _p_value(F.col("test"), F.col("statistic"), F.col("dof")).alias("p_value")
    )


def drift_scores(windowed: DataFrame, features: list[str] | None = None) -> DataFrame:
    """One score per feature, choosing the method by reference size and distinct values, PSI as fallback."""
    long = long_values(windowed, features).checkpoint(eager=True)
    ecdf = ecdf_table(long).checkpoint(eager=True)
    ref_rows = windowed.filter(F.col("window") == REFERENCE).count()
    stats = feature_stats(long).select("feature", "k")
    cands = (
        jensen_shannon(long).select("feature", F.lit("jensen_shannon").alias("method"), F.col("js_distance").alias("v"))
        .unionByName(wasserstein(long, ecdf).select("feature", F.lit("wasserstein").alias("method"),
                                                    F.col("wasserstein").alias("v")))
        .unionByName(drift_tests(long, ecdf).select("feature", F.col("test").alias("method"), F.col("p_value").alias("v")))
        .filter(F.col("v").isNotNull())
    )
    k = F.col("k")
    if ref_rows > LARGE_REFERENCE:
        chosen = F.when(k <= FEW_VALUES, "jensen_shannon").otherwise("wasserstein")
    else:
        chosen = F.when(k == 2, "z").when(k <= FEW_VALUES, "chi_square").otherwise("ks")
    picks = stats.withColumn("method", chosen)
    primary = picks.join(cands, ["feature", "method"], "inner").select("feature", "method", "v")
    fallback = psi(long).select("feature", F.lit("psi").alias("method"), F.col("psi").alias("v"))
    missing = fallback.join(primary.select("feature"), "feature", "left_anti")
    both = primary.unionByName(missing)
    return both.select("feature", "method", round_half_even(F.col("v"), 4).alias("score"))


def retrain_alert(scores: DataFrame, configured: int = len(FEATURES), share: float = ALERT_SHARE) -> DataFrame:
    """Drifted features (distances above 0.2 worst first, then p-values below 0.05 ascending) and the alert."""
    is_p = F.col("method").isin(P_VALUE_METHODS)
    drifted = scores.filter(F.when(is_p, F.col("score") < P_VALUE_DRIFT).otherwise(F.col("score") > DISTANCE_DRIFT))
    # sort key: distances first by descending score, then p-values ascending, ties by name
    key = F.struct(
        is_p.cast("int").alias("g"),
        F.when(is_p, F.col("score")).otherwise(-F.col("score")).alias("s"),
        F.col("feature").alias("f"),
    )
    agg = drifted.agg(F.sort_array(F.collect_list(key)).alias("k"), F.count(F.lit(1)).alias("n"))
    return agg.select(
        F.transform("k", lambda x: x.getField("f")).alias("drifted_features"),
        F.col("n").cast("long").alias("drifted_count"),
        (F.col("n") > F.lit(share * configured)).alias("alert"),
    )
