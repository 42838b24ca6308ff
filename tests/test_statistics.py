"""Greedy pruning, correlation edge cases and the paired t-test distribution."""

import math

import numpy as np
import pandas as pd

from fleetframe.operators.correlation import correlation_matrix, prune_correlated


def test_prune_keeps_features_blocked_only_by_dropped_ones():
    matrix = {("B", "A"): 0.96, ("C", "B"): 0.96, ("C", "A"): 0.90}
    out = prune_correlated(["A", "B", "C"], matrix, 0.95)
    assert [(f, kept, blocker) for f, _, kept, blocker, _ in out] == [("A", True, None), ("B", False, "A"),
                                                                       ("C", True, None)]


def test_prune_null_never_blocks():
    out = prune_correlated(["A", "B"], {("B", "A"): None}, 0.95)
    assert all(kept for _, _, kept, _, _ in out)


def test_correlation_matrix_with_nulls_ties_and_constants(spark):
    rng = np.random.default_rng(7)
    x = rng.integers(0, 5, 60).astype(float)
    y = x * 2 + rng.normal(0, 1, 60)
    y[::7] = np.nan
    const = np.full(60, 3.0)
    pdf = pd.DataFrame({"x": x, "y": y, "c": const})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "x double, y double, c double")
    got = {(r["a"], r["b"]): r for r in correlation_matrix(df, ["x", "y", "c"]).collect()}
    both = pdf.dropna()
    assert got[("x", "y")]["n"] == len(both)
    assert math.isclose(got[("x", "y")]["pearson"], both["x"].corr(both["y"]), rel_tol=1e-9)
    ranks = both.rank(method="average")
    assert math.isclose(got[("x", "y")]["spearman"], ranks["x"].corr(ranks["y"]), rel_tol=1e-9)
    assert got[("x", "c")]["pearson"] is None and got[("c", "c")]["spearman"] is None
    assert got[("y", "y")]["pearson"] == 1.0 and got[("y", "x")]["spearman"] == got[("x", "y")]["spearman"]


def test_rows_of_a_frequent_value_are_ranked_in_many_tasks(spark):
    from pyspark.sql import functions as F

    from fleetframe.operators.correlation import average_ranks, rank_keys
    from fleetframe.session import new_run_dir
    rng = np.random.default_rng(3)
    # made-up measures: one is 0 all night and has ties by day, the other has no ties
    day = np.where(rng.random(4000) < 0.6, 0.0, rng.integers(1, 5000, 4000) / 10)
    pdf = pd.DataFrame({"day": day, "noise": day + rng.normal(0, 40, 4000)})
    rows = spark.createDataFrame(pdf)
    got = {(r["a"], r["b"]): r for r in correlation_matrix(rows, ["day", "noise"]).collect()}
    for method in ("pearson", "spearman"):
        assert math.isclose(got["day", "noise"][method], pdf.corr(method=method).loc["day", "noise"], rel_tol=1e-9)
    values = rows.select(F.monotonically_increasing_id().alias("_row"), F.lit(0).alias("_c"), F.col("day").alias("_v")).cache()
    ranks = average_ranks(values.select("_c", "_v"), new_run_dir(spark, "test"))
    assert rank_keys(values, ranks, 4000).groupBy("_key", "_v").count().agg(F.max("count")).first()[0] < 40
