"""Pearson and Spearman correlation for every pair of columns.

Pearson of all pairs (pairwise-complete: rows with a null on either side do not
count) comes from one pass: each task multiplies its rows, less the column
means, as matrices, and Spark adds up the sums of the tasks.  A constant column
gives a null r.  Spearman is Pearson of average ranks.  All columns are ranked
together, as rows (row, column, value), by the distributed running count of
:mod:`fleetframe.operators.ordered` over the counts of values.  Frequent values
get their rank from a broadcast table and are spread over all tasks, so a
measure that is 0 all night does not end up in one of them.  A pair that
involves a column with nulls is ranked again on its own complete rows.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.columns import q
from fleetframe.operators.ordered import running_total
from fleetframe.session import new_run_dir, write_and_reload


#: A value that this share of the rows holds is frequent; a column has at most 1000 such values.
FREQUENT = 0.001
#: Keys over which the rows of frequent values are spread.
SPREAD = 1000


def average_ranks(values: DataFrame, path: str) -> DataFrame:
    """(``_c``, ``_v``, count, average ``_rank``) of each value of each column, from rows (``_c``, ``_v``);
    ties share the mean of the ranks they span.  The counts are stored at ``path``."""
    counts = write_and_reload(values.groupBy("_c", "_v").agg(F.count(F.lit(1)).alias("_n")), path)
    before = running_total(counts, ["_c"], ["_v"], F.col("_n"), "_before", inclusive=False)
    return before.select("_c", "_v", F.col("_n").alias("_count"), (F.col("_before") + (F.col("_n") + 1) / 2.0).alias("_rank"))


def _columns(batches):
    """Each batch as a matrix of values and one that tells where they are not null."""
    for batch in batches:
        yield (np.column_stack([c.fill_null(0.0).to_numpy(zero_copy_only=False) for c in batch.columns]),
               np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns]))


def _rows_of(width: int):
    """As :func:`_columns`, for batches with one value per row, ``width`` of which follow each other as one row."""
    def matrices(batches):
        rest = np.empty(0)
        for batch in batches:
            values = np.concatenate([rest, batch.column("_rank").to_numpy(zero_copy_only=False)])
            whole = len(values) // width * width
            rest = values[whole:]
            block = values[:whole].reshape(-1, width)
            yield block, np.ones(block.shape, dtype=bool)
    return matrices


def _pair_sums(rows: DataFrame, centre: list[float], matrices=_columns) -> dict[tuple[int, int], tuple]:
    """Per pair of columns (x, y) and over the rows where both are set: n, the sums of x, x * x and x * y less
    ``centre``, and the least and largest x."""
    middle = np.array(centre)

    def sums(batches):
        total = None
        for x, valid in matrices(batches):
            if not len(x):
                continue
            m = valid.astype(float)
            v = np.where(valid, x - middle, 0.0)
            both = [valid & valid[:, j:j + 1] for j in range(x.shape[1])]
            low = np.column_stack([np.where(b, x, np.inf).min(axis=0) for b in both])
            high = np.column_stack([np.where(b, x, -np.inf).max(axis=0) for b in both])
            part = np.stack([m.T @ m, v.T @ m, (v * v).T @ m, v.T @ v]), low, high
            total = part if total is None else (total[0] + part[0], np.minimum(total[1], low), np.maximum(total[2], high))
        if total is not None:
            i, j = np.indices(total[1].shape)
            yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (i, j, *total[0], total[1], total[2])],
                                             ["i", "j", "n", "x", "xx", "xy", "low", "high"])

    parts = rows.mapInArrow(sums, "i long, j long, n double, x double, xx double, xy double, low double, high double")
    found = parts.groupBy("i", "j").agg(*[F.sum(c) for c in ("n", "x", "xx", "xy")], F.min("low"), F.max("high"))
    return {(r[0], r[1]): tuple(r[2:]) for r in found.collect()}  # one row per pair of columns


def _correlations(sums: dict, cols: list[str]) -> dict[tuple[str, str], tuple[int, float | None]]:
    """n and r of each pair of ``cols``, the first before the second or the same."""
    out = {}
    for i, a in enumerate(cols):
        for j, b in enumerate(cols[i:], i):
            n, x, xx, xy, xlo, xhi = sums.get((i, j), (0, 0, 0, 0, None, None))
            _, y, yy, _, ylo, yhi = sums.get((j, i), (0, 0, 0, 0, None, None))
            r = _r((n, xy - x * y / n, xx - x * x / n, yy - y * y / n, xlo, xhi, ylo, yhi), i == j) if n else None
            out[a, b] = int(n), r
    return out


def rank_keys(values: DataFrame, ranks: DataFrame, n: int) -> DataFrame:
    """``values`` (``_row``, ``_c``, ``_v``) with the rank of frequent ones as ``_known``, and ``_key``: the column where
    the rank is still to be looked up, else a number below 0 that deals the rows out."""
    frequent = ranks.filter(F.col("_count") >= max(n * FREQUENT, 2)).select("_c", "_v", F.col("_rank").alias("_known"))
    dealt = -1 - F.pmod(F.xxhash64("_row"), F.lit(SPREAD))
    return values.join(F.broadcast(frequent), ["_c", "_v"], "left").withColumn(
        "_key", F.when(F.col("_known").isNull(), F.col("_c")).otherwise(dealt).cast("int"))


def rank_correlations(rows: DataFrame, cols: list[str], n: int) -> dict[tuple[str, str], tuple[int, float | None]]:
    """n and Spearman's r of each pair of ``cols``, none of which has a null in the ``n`` rows."""
    run = new_run_dir(rows.sparkSession, "ranks")
    values = rows.select(F.monotonically_increasing_id().alias("_row"), F.posexplode(F.array(*[q(c) for c in cols])).alias("_c", "_v"))
    ranks = write_and_reload(average_ranks(values.select("_c", "_v"), f"{run}/counts"), f"{run}/ranks")
    ranked = rank_keys(values, ranks, n).join(ranks.select(F.col("_c").alias("_key"), "_v", "_rank"), ["_key", "_v"], "left").select(
        "_row", "_c", F.coalesce("_known", "_rank").alias("_rank"))
    together = ranked.repartition("_row").sortWithinPartitions("_row", "_c")
    return _correlations(_pair_sums(together, [(n + 1) / 2] * len(cols), _rows_of(len(cols))), cols)


#: Aggregates per pair: count, co-moments and the ranges that detect a
#: constant side exactly (a sum of squares of equal values can come out as
#: rounding noise instead of 0).
W = 8


def _pearson(x: str, y: str) -> list:
    both = q(x).isNotNull() & q(y).isNotNull()
    return [F.count_if(both), F.regr_sxy(q(y), q(x)), F.regr_sxx(q(y), q(x)), F.regr_syy(q(y), q(x)),
            F.min(F.when(both, q(x))), F.max(F.when(both, q(x))), F.min(F.when(both, q(y))),
            F.max(F.when(both, q(y)))]


def _r(values, same: bool):
    _, sxy, sxx, syy, xlo, xhi, ylo, yhi = values
    if sxy is None or xlo is None or xlo == xhi or ylo == yhi or not sxx or not syy:
        return None
    if same:
        return 1.0
    return max(-1.0, min(1.0, sxy / (sxx * syy) ** 0.5))


def correlation_matrix(df: DataFrame, cols: list[str], spearman: bool = True) -> DataFrame:
    """One row per ordered pair (a, b): n, pearson and spearman.

    ``df`` should be a stored table, as it is read more than once.
    Only the per-pair sums reach the driver: a few numbers per pair.
    """
    spark = df.sparkSession
    rows = df.select(*[q(c).cast("double").alias(c) for c in cols])
    known = rows.agg(F.count(F.lit(1)), *[f(q(c)) for f in (F.count, F.avg) for c in cols]).first()
    n, filled, means = known[0], known[1:len(cols) + 1], known[len(cols) + 1:]
    stats = _correlations(_pair_sums(rows, [m or 0.0 for m in means]), cols)
    ranked = {}
    if spearman:
        complete = [c for c, k in zip(cols, filled) if k == n]
        if len(complete) > 1 and n:
            ranked = rank_correlations(rows.select(*map(q, complete)), complete, n)
        for a, b in combinations(cols, 2):
            if (a, b) not in ranked and stats[a, b][0]:
                both = rows.filter(q(a).isNotNull() & q(b).isNotNull()).select(q(a), q(b))
                ranked[a, b] = rank_correlations(both, [a, b], stats[a, b][0])[a, b]
        ranked |= {(c, c): stats[c, c] for c in cols}  # 1 unless constant, as for the values themselves
    out = []
    for (a, b), (pairs, r) in stats.items():
        s = ranked.get((a, b), (0, None))[1]
        out += [(x, y, pairs, r, s) for x, y in dict.fromkeys([(a, b), (b, a)])]
    return spark.createDataFrame(out, "a string, b string, n bigint, pearson double, spearman double")


def target_correlation(df: DataFrame, target: str, features: list[str], high: float = 0.9,
                       low: float = 0.5) -> DataFrame:
    """Pearson r of each feature with ``target``; strong when |r| >= high,
    weak when |r| <= low, else middle; rank by |r| descending, ties by name."""
    spark = df.sparkSession
    aggs = []
    for f in features:
        aggs += _pearson(f, target)
    res = df.agg(*aggs).first()
    rows = []
    for i, f in enumerate(features):
        r = _r(res[W * i: W * i + W], False)
        group = None if r is None else ("strong" if abs(r) >= high else "weak" if abs(r) <= low else "middle")
        rows.append((f, r, group))
    order = sorted(rows, key=lambda t: (t[1] is None, -abs(t[1]) if t[1] is not None else 0.0, t[0]))
    ranked = [(f, r, g, i + 1) for i, (f, r, g) in enumerate(order)]
    return spark.createDataFrame(ranked, "feature string, r double, group string, rank int")


def prune_correlated(ranking: list[str], matrix: dict[tuple[str, str], float | None],
                     threshold: float = 0.95) -> list[tuple[str, int, bool, str | None, float | None]]:
    """Greedy walk in rank order: a feature is dropped when |r| >= threshold
    with a feature already kept (the best-ranked such one is the blocker);
    a null r never blocks.  Works on the small feature-by-feature matrix."""
    kept: list[str] = []
    out = []
    for rank, f in enumerate(ranking, start=1):
        blocker, r_block = None, None
        for k in kept:
            r = matrix.get((f, k))
            if r is not None and abs(r) >= threshold:
                blocker, r_block = k, r
                break
        if blocker is None:
            kept.append(f)
        out.append((f, rank, blocker is None, blocker, r_block))
    return out
