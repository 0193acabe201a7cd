import numpy as np
import pytest

from shopflow.operators.ordering import exact_quantiles, row_number, running_sum


def test_ranks_prefix_sums_and_quantiles_match_numpy(spark):
    # made-up values: two groups, repeated values and a null
    rng = np.random.default_rng(3)
    rows = [(("a" if i % 3 else "b"), i, float(rng.integers(0, 20)) if i != 7 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, k long, v double")

    ranked = {(r["g"], r["k"]): r["row_no"] for r in row_number(df, ["k"], ["g"]).collect()}
    for g in ("a", "b"):
        keys = sorted(k for gg, k, _ in rows if gg == g)
        assert [ranked[(g, k)] for k in keys] == list(range(1, len(keys) + 1))

    sums = {r["k"]: r["k_cum"] for r in running_sum(df, ["k"], ["k"]).collect()}
    assert [sums[k] for k in range(300)] == list(np.cumsum(range(300)))

    q = {r["g"]: r for r in exact_quantiles(df, "g", "v", {"q1": 0.25, "med": 0.5, "q3": 0.75}).collect()}
    for g in ("a", "b"):
        vals = np.array([v for gg, _, v in rows if gg == g and v is not None])
        want = np.percentile(vals, [25, 50, 75])
        assert [q[g]["q1"], q[g]["med"], q[g]["q3"]] == pytest.approx(list(want))
