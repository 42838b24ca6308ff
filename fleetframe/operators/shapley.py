"""Exact Shapley values of tree ensembles, from the paths of their trees.

A feature's value is the change in the prediction that knowing it makes, averaged over all orders in which features could become
known; a tree follows the known ones and weighs its branches by their training rows for the others (Lundberg 2018).  A row either
meets or fails what a path asks of each feature, so each leaf has a small table of values, one line for every
combination, and rows look theirs up.  Nothing is sampled and no row is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import factorial, inf
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.operators.boosting import BoostedTrees


class Path(NamedTuple):
    """The way to a leaf: what it adds to the prediction and, for each feature asked on the way, the range (above, up to) and
    the share of training rows that go this way."""

    value: float
    features: tuple[int, ...]
    above: tuple[float, ...]
    upto: tuple[float, ...]
    share: tuple[float, ...]


def read_paths(model, folder: str, spark) -> list[Path]:
    """The paths of a fitted boosted-tree or forest ``model`` with numeric features, which is saved to ``folder`` to read its nodes."""
    if isinstance(model, BoostedTrees):
        model.save(spark, folder)
        return list(own_paths(model))
    model.write().save(folder)
    nodes = {}
    for row in spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*").collect():  # a model's nodes
        nodes[row["treeID"], row["id"]] = row
    out = []

    def walk(tree: int, number: int, weight: float, asked: dict[int, tuple[float, float, float]]) -> None:
        node = nodes[tree, number]
        if node["leftChild"] < 0:
            out.append(Path(weight * node["prediction"], tuple(asked), *(tuple(x[i] for x in asked.values()) for i in range(3))))
            return
        feature, cut = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"][0]
        above, upto, share = asked.get(feature, (-inf, inf, 1.0))
        for child, low, high in ((node["leftChild"], above, min(upto, cut)), (node["rightChild"], max(above, cut), upto)):
            walk(tree, child, weight, asked | {feature: (low, high, share * nodes[tree, child]["rawCount"] / node["rawCount"])})

    for tree, weight in enumerate(model.treeWeights):
        walk(tree, 0, weight, {})
    return out


def own_paths(model: BoostedTrees) -> Iterator[Path]:
    for tree, weight in zip(model.trees, model.weights):
        ways = [(0, 0, {})]
        while ways:
            level, at, asked = ways.pop()
            if level == len(tree.features):
                yield Path(weight * tree.values[at], tuple(asked), *(tuple(x[i] for x in asked.values()) for i in range(3)))
                continue
            feature, cut = int(tree.features[level][at]), tree.thresholds[level][at]
            if cut == inf:  # not split: all rows go left
                ways.append((level + 1, 2 * at, asked))
                continue
            above, upto, share = asked.get(feature, (-inf, inf, 1.0))
            left, right = tree.rows[level + 1][2 * at:2 * at + 2] / tree.rows[level][at]
            ways += [(level + 1, 2 * at, asked | {feature: (above, min(upto, cut), share * left)}),
                     (level + 1, 2 * at + 1, asked | {feature: (max(above, cut), upto, share * right)})]


def path_table(path: Path) -> np.ndarray:
    """Values of the path's features (columns) for every combination of features met (bits of the row number)."""
    m = len(path.features)
    met = (np.arange(1 << m)[:, None] >> np.arange(m) & 1).astype(float)
    table = np.zeros_like(met)
    orders = np.array([factorial(k) * factorial(m - 1 - k) / factorial(m) for k in range(m)])
    for j in range(m):
        known = np.zeros((1 << m, m))  # by number of known features, the summed product over all such sets
        known[:, 0] = 1
        for i in (i for i in range(m) if i != j):
            more = known * path.share[i]
            more[:, 1:] += known[:, :-1] * met[:, i:i + 1]
            known = more
        table[:, j] = path.value * (met[:, j] - path.share[j]) * (known @ orders)
    return table


def explain(paths: list[Path], tables: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    """The Shapley values of every cell of ``x``."""
    out = np.zeros_like(x)
    for path, table in zip(paths, tables, strict=True):
        if path.features:
            own = x[:, path.features]
            met = ((own <= path.upto) | np.isinf(path.upto)) & ~(own <= path.above)
            out[:, path.features] += table[met @ (1 << np.arange(len(path.features)))]
    return out


def shapley_values(paths: list[Path], rows: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """``keep`` columns of ``rows`` and ``phi``, the values of ``features`` (in the model's order)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = [path_table(p) for p in paths]
        for pdf in batches:
            yield pdf[keep].assign(phi=list(explain(paths, tables, pdf[features].to_numpy(float))))

    kept = rows.select(*keep)
    return rows.select(*keep, *(F.col(f).cast("double") for f in features if f not in keep)).mapInPandas(run, kept.withColumn("phi", F.array().cast("array<double>")).schema)


def mean_values(values: DataFrame, features: list[str]) -> DataFrame:
    """Per ``feature`` the mean and the mean absolute value over all rows."""
    names: Column = F.array(*map(F.lit, features))
    return (values.select(F.posexplode("phi").alias("place", "value")).groupBy("place")
            .agg(F.avg(F.abs("value")).alias("mean_abs"), F.avg("value").alias("mean")).select(F.get(names, F.col("place")).alias("feature"), "mean_abs", "mean"))
