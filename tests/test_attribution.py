import itertools
import math
import os

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from shopflow.operators import attribution as shap


@pytest.fixture(scope="module")
def small_model(spark, tmp_path_factory):
    # made-up rows with three features and a label depending on two of them
    rows = [(float(i % 7), float((i * 3) % 5), float(i % 4), float((i % 7) > 3 or (i % 5) == 0)) for i in range(300)]
    df = spark.createDataFrame(rows, "a double, b double, c double, label double")
    x = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)
    model = GBTClassifier(maxIter=4, maxDepth=3, seed=1).fit(x)
    path = str(tmp_path_factory.mktemp("gbt"))
    model.write().overwrite().save(path)
    trees = shap.load_trees(spark, path, list(model.treeWeights))
    return model, trees, x


def _brute_force(trees, x, m):
    def cond(tree, subset, node=0):
        if tree.left[node] < 0:
            return tree.value[node]
        f = tree.feature[node]
        if f in subset:
            nxt = tree.left[node] if x[f] <= tree.threshold[node] else tree.right[node]
            return cond(tree, subset, nxt)
        l, r = tree.left[node], tree.right[node]
        return (tree.cover[l] * cond(tree, subset, l) + tree.cover[r] * cond(tree, subset, r)) / tree.cover[node]

    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for size in range(m):
            for s in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                for t in trees:
                    phi[i] += t.weight * w * (cond(t, set(s) | {i}) - cond(t, set(s)))
    return phi


def test_contributions_equal_brute_force_shapley(small_model):
    _, trees, _ = small_model
    rows = np.array([[1.0, 0.0, 2.0], [6.0, 4.0, 0.0], [3.5, 2.0, 3.0], [np.nan, 4.0, 1.0]])
    phi, _ = shap.LeafPaths(trees).contributions(rows)
    for x, found in zip(rows, phi):
        assert np.allclose(found, _brute_force(trees, x, 3), atol=1e-9)


def test_contributions_do_not_depend_on_the_blocks(small_model, monkeypatch):
    _, trees, _ = small_model
    rows = np.random.default_rng(3).uniform(0, 7, (50, 3))
    paths = shap.LeafPaths(trees)
    whole = paths.contributions(rows)
    monkeypatch.setattr(shap, "LEAVES", 3)
    monkeypatch.setattr(shap, "CELLS", 40)
    for found, wanted in zip(paths.contributions(rows), whole):
        assert np.allclose(found, wanted, atol=1e-12)


def test_contributions_add_up_to_margin(spark, small_model):
    model, trees, x = small_model
    rows = x.withColumn("customer_id", F.monotonically_increasing_id().cast("string"))
    out = shap.explain(rows, trees, features=["a", "b", "c"]).toPandas()
    total = out[["a", "b", "c"]].sum(axis=1) + out["expected"]
    assert np.allclose(total, out["margin"], atol=1e-9)
    raw = model.transform(x).select(vector_to_array("rawPrediction")[1].alias("m")).toPandas()["m"]
    assert np.allclose(sorted(out["margin"]), sorted(raw), atol=1e-9)
