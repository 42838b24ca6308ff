"""Exact Shapley values against brute force over all coalitions."""

from itertools import combinations
from math import factorial

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor

from fleetframe.operators import shapley
from fleetframe.session import new_run_dir

NAMES = ["a", "b", "c", "d"]


def known_value(nodes, number, x, known):
    """The tree's answer if only ``known`` features are given: the others follow both branches, by training rows."""
    node = nodes[number]
    if node["leftChild"] < 0:
        return node["prediction"]
    left, right, j = node["leftChild"], node["rightChild"], node["split"]["featureIndex"]
    if j in known:
        return known_value(nodes, left if x[j] <= node["split"]["leftCategoriesOrThreshold"][0] else right, x, known)
    return sum(nodes[c]["rawCount"] / node["rawCount"] * known_value(nodes, c, x, known) for c in (left, right))


def test_values_equal_all_coalitions(spark):
    rows = spark.range(400).selectExpr("id", "round(rand(1), 1) a", "rand(2) b", "rand(3) c", "rand(4) d").selectExpr("*", "a * b + if(c > 0.5, d, a) y")
    rows = VectorAssembler(inputCols=NAMES, outputCol="features").transform(rows).cache()
    model = GBTRegressor(labelCol="y", maxIter=4, maxDepth=5, stepSize=0.3, seed=1).fit(rows)
    folder = new_run_dir(spark, "test")
    paths = shapley.read_paths(model, folder, spark)
    trees = {}
    for r in spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*").collect():
        trees.setdefault(r["treeID"], {})[r["id"]] = r
    answer = lambda x, known: sum(w * known_value(trees[t], 0, x, known) for t, w in enumerate(model.treeWeights))
    values = shapley.shapley_values(paths, rows, NAMES, ["id"])
    phi = {r["id"]: r["phi"] for r in values.collect()}
    predicted = {r["id"]: r for r in model.transform(rows).collect()}
    for i in list(phi)[:25]:
        x = [predicted[i][n] for n in NAMES]
        want = [sum(factorial(k) * factorial(3 - k) / factorial(4) * (answer(x, {*s, j}) - answer(x, set(s)))
                    for k in range(4) for s in combinations([o for o in range(4) if o != j], k)) for j in range(4)]
        assert np.allclose(phi[i], want)
    assert all(np.isclose(sum(phi[i]) + answer([], set()), predicted[i]["prediction"]) for i in phi)
    means = {r["feature"]: r for r in shapley.mean_values(values, NAMES).collect()}
    table = np.array(list(phi.values()))
    assert np.allclose([means[n]["mean_abs"] for n in NAMES], np.abs(table).mean(axis=0)) and np.allclose([means[n]["mean"] for n in NAMES], table.mean(axis=0))
