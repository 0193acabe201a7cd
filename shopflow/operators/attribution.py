"""Exact Shapley attributions of a boosted-tree churn model.

The fitted trees are model parameters, bounded by the number of trees and the
depth, so they are read from the saved model once and broadcast as a table of
leaf paths. Rows are explained where they live, a whole batch at a time; each
row's contributions to the model margin add up, with the expected value, to
the margin itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.features import FEATURES

LEAVES = 512  # leaves evaluated at once
CELLS = 1 << 20  # rows times leaves times path length held at once


class Tree:
    """Flat arrays of one regression tree: children (-1 at leaves), split, leaf value and cover."""

    def __init__(self, nodes: list[dict], weight: float):
        n = max(d["id"] for d in nodes) + 1
        self.left = np.full(n, -1)
        self.right = np.full(n, -1)
        self.feature = np.full(n, -1)
        self.threshold = np.zeros(n)
        self.value = np.zeros(n)
        self.cover = np.zeros(n)
        for d in nodes:
            i = d["id"]
            self.left[i], self.right[i] = d["leftChild"], d["rightChild"]
            self.value[i] = d["prediction"]
            self.cover[i] = float(d["rawCount"] or d["impurityStats"][0])
            if d["leftChild"] >= 0:
                self.feature[i] = d["split"]["featureIndex"]
                self.threshold[i] = d["split"]["leftCategoriesOrThreshold"][0]
        self.weight = weight


def load_trees(spark: SparkSession, model_path: str, weights: list[float]) -> list[Tree]:
    """Trees of a saved tree-ensemble model (its ``data`` folder), with their ensemble weights."""
    rows = spark.read.parquet(os.path.join(model_path, "data")).select("treeID", "nodeData").collect()
    by_tree: dict[int, list[dict]] = {}
    for r in rows:
        by_tree.setdefault(r["treeID"], []).append(r["nodeData"].asDict(recursive=True))
    return [Tree(by_tree[t], weights[t]) for t in sorted(by_tree)]


class LeafPaths:
    """Every leaf of an ensemble as the ranges that its path allows for each feature on it.

    ``low < x <= high`` holds for rows that the path lets through, and ``share`` is the part of the
    training rows that it lets through where the feature is unknown. Paths are padded to one width
    with ranges that let every row through.
    """

    def __init__(self, trees: list[Tree]):
        paths, values = [], []
        for tree in trees:
            open_nodes = [(0, {})]
            while open_nodes:
                node, path = open_nodes.pop()
                if tree.left[node] < 0:
                    paths.append(path)
                    values.append(tree.weight * tree.value[node])
                    continue
                feature, cut = int(tree.feature[node]), tree.threshold[node]
                low, high, share = path.get(feature, (-np.inf, np.inf, 1.0))
                for child, limits in ((tree.left[node], (low, min(high, cut))), (tree.right[node], (max(low, cut), high))):
                    open_nodes.append((child, path | {feature: (*limits, share * tree.cover[child] / tree.cover[node])}))
        shape = len(paths), max(map(len, paths), default=0) or 1
        self.feature = np.zeros(shape, int)
        self.low, self.high, self.share = np.full(shape, -np.inf), np.full(shape, np.inf), np.ones(shape)
        for i, path in enumerate(paths):
            for j, (feature, (low, high, share)) in enumerate(path.items()):
                self.feature[i, j], self.low[i, j], self.high[i, j], self.share[i, j] = feature, low, high, share
        self.value = np.array(values)
        self.expected = float((self.value * self.share.prod(axis=1)).sum())

    def contributions(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact Shapley values (rows by features) and the margin of every row of ``x``.

        A feature's Shapley value is its mean effect when the others are known with chance t, over
        all t from 0 to 1. For one leaf that is a polynomial in t of a degree below the path's
        length, so Gauss-Legendre quadrature integrates it exactly.
        """
        width = self.feature.shape[1]
        nodes, weights = np.polynomial.legendre.leggauss(width // 2 + 1)
        phi, margin = np.zeros(x.shape), np.zeros(len(x))
        rows = max(CELLS // (LEAVES * width), 1)
        for first in range(0, len(self.value), LEAVES):
            leaves = slice(first, first + LEAVES)
            feature, share, value = self.feature[leaves], self.share[leaves], self.value[leaves]
            to_feature = np.eye(x.shape[1])[feature.ravel()]
            for start in range(0, len(x), rows):
                part = slice(start, start + rows)
                seen = x[part][:, feature]
                # A missing value fails every comparison, which sends it to the right.
                passes = ~(seen <= self.low[leaves]) & ((seen <= self.high[leaves]) | np.isinf(self.high[leaves]))
                others = np.zeros(passes.shape)
                for t, weight in zip((nodes + 1) / 2, weights / 2):
                    chance = share * (1 - t) + passes * t
                    others += weight * chance.prod(axis=2, keepdims=True) / chance
                effect = (passes - share) * others * value[:, None]
                phi[part] += effect.reshape(len(effect), -1) @ to_feature
                margin[part] += passes.all(axis=2) @ value
        return phi, margin


def explain(rows: DataFrame, trees: list[Tree], key: str = "customer_id",
            features: list[str] = FEATURES) -> DataFrame:
    """Per row: contribution of each feature to the margin, the expected value and the margin."""
    shared = rows.sparkSession.sparkContext.broadcast(LeafPaths(trees))
    schema = f"{key} string, " + ", ".join(f"{f} double" for f in features) + ", expected double, margin double"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        paths = shared.value
        for pdf in batches:
            phi, margin = paths.contributions(pdf[features].to_numpy(dtype=float))
            frame = pd.DataFrame(phi, columns=features)
            frame.insert(0, key, pdf[key].to_numpy())
            yield frame.assign(expected=paths.expected, margin=margin)

    cols = [F.col(key)] + [F.col(f).cast("double") for f in features]
    return rows.select(*cols).mapInPandas(run, schema)


def mean_abs_attribution(contributions: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Mean absolute contribution per feature, largest first."""
    wide = contributions.agg(*[F.avg(F.abs(F.col(f))).alias(f) for f in features])
    return wide.unpivot([], features, "feature", "mean_abs_shap")
