"""Data-quality operators: repeats, completeness, validity and profiles.

All of them are plain column expressions, windows or one-pass aggregates,
so a chain of them compiles into a few whole-stage-codegen spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetframe.functions.columns import all_true, any_null, null_count, q


def keep_most_complete(df: DataFrame, keys: list[str], order: list[str], measures: list[str],
                       prefer_high: list[str] = (), tiebreak: list[str] = ()) -> DataFrame:
    """Keep one row per ``keys``: fewest nulls among ``measures`` first, then
    the largest non-null ``prefer_high`` values, then ``tiebreak`` ascending.

    ``order`` is the series ordering (e.g. the timestamp) that later windows
    use.  Windows are partitioned by ``keys[:-len(order)]`` when ``order``
    ends ``keys``, so a following time-series window reuses the same shuffle
    and sort instead of adding another one.
    """
    series = [k for k in keys if k not in order]
    sort = ([q(c) for c in order] + [null_count(measures)]
            + [q(c).desc_nulls_last() for c in prefer_high]
            + [q(c).asc_nulls_last() for c in tiebreak])
    w = Window.partitionBy(*[q(c) for c in series]).orderBy(*sort)
    same_key = all_true([F.lag(q(c)).over(w) == q(c) for c in order])
    first = F.lag(F.lit(1)).over(w).isNull() | ~same_key
    return df.withColumn("_first", first).filter("_first").drop("_first")


def drop_incomplete(df: DataFrame, subset: list[str]) -> DataFrame:
    return df.filter(~any_null(subset))


def range_condition(rules: dict[str, tuple], present: list[str]) -> Column:
    """A conjunction of bounds ``{col: (low, high, low_open, high_open)}``.

    ``None`` leaves a side unbounded.  Null fails.  Rules for columns not in
    ``present`` are skipped.
    """
    conds = []
    for name, rule in rules.items():
        if name not in present:
            continue
        low, high, low_open, high_open = (list(rule) + [False, False])[:4]
        c = q(name)
        cond = c.isNotNull()
        if low is not None:
            cond = cond & ((c > low) if low_open else (c >= low))
        if high is not None:
            cond = cond & ((c < high) if high_open else (c <= high))
        conds.append(cond)
    return all_true(conds)


def filter_ranges(df: DataFrame, rules: dict[str, tuple]) -> DataFrame:
    """Keep rows inside every bound; null fails; absent columns are skipped."""
    return df.filter(range_condition(rules, df.columns))


def mask_ranges(df: DataFrame, rules: dict[str, tuple]) -> DataFrame:
    """Null each out-of-range cell and keep the row."""
    out = df
    for name, rule in rules.items():
        if name not in df.columns:
            continue
        inside = range_condition({name: rule}, df.columns)
        out = out.withColumn(name, F.when(inside, q(name)))
    return out


def missing_profile(df: DataFrame) -> DataFrame:
    """Null count, share and dense rank (largest share first) per column, in one pass."""
    total = F.count(F.lit(1))
    aggs = [total.alias("_rows")] + [F.count_if(q(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    row = df.agg(*aggs)
    stacked = row.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("nulls"))
        for i, c in enumerate(df.columns)])).alias("_p"))
    out = stacked.select(F.col("_p.column").alias("column"), F.col("_p.nulls").alias("nulls"),
                         F.try_divide(F.col("_p.nulls").cast("double"), F.col("_rows")).alias("ratio"))
    return out.withColumn("rank", F.dense_rank().over(Window.orderBy(F.col("ratio").desc())).cast("int"))


def drop_sparse_columns(df: DataFrame, max_ratio: float, protect: list[str] = ()) -> list[str]:
    """Columns whose null share is below ``max_ratio`` (plus protected ones).

    Returns the kept names; one aggregate row reaches the driver.
    """
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(q(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]).first()
    rows = row["_rows"] or 0
    keep = []
    for i, c in enumerate(df.columns):
        ratio = (row[f"_n{i}"] / rows) if rows else 1.0
        if c in protect or ratio < max_ratio:
            keep.append(c)
    return keep


def constant_columns(df: DataFrame, cols: list[str]) -> list[str]:
    """Numeric columns whose non-null values are all equal (or absent)."""
    row = df.agg(*[F.min(q(c)).alias(f"_lo{i}") for i, c in enumerate(cols)],
                 *[F.max(q(c)).alias(f"_hi{i}") for i, c in enumerate(cols)]).first()
    return [c for i, c in enumerate(cols)
            if row[f"_lo{i}"] is None or row[f"_lo{i}"] == row[f"_hi{i}"]]


def stack_columns(df: DataFrame, cols: list[str], keep: list[str] = ()) -> DataFrame:
    """Long form (keep..., column, value) of ``cols``, nulls dropped.

    Wide tables are profiled in this form: one aggregate grouped by column
    instead of hundreds of aggregate expressions in one code-generated stage.
    """
    long = df.select(*[q(k) for k in keep], F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), q(c).cast("double").alias("value")) for c in cols])).alias("_p"))
    return long.select(*keep, "_p.column", "_p.value").filter(F.col("value").isNotNull())


def fence_columns(k: float = 1.5) -> list[Column]:
    iqr = F.col("q3") - F.col("q1")
    return [(F.col("q1") - k * iqr).alias("lower"), (F.col("q3") + k * iqr).alias("upper")]


def box_stats(long: DataFrame, group: list[str], k: float = 1.5) -> DataFrame:
    """Exact interpolated quartiles, whiskers and outlier counts per group of
    (group..., value) rows.

    Quartiles go through the distributed exact-quantile helper; the fences
    (one row per group) are joined back to the values for the whiskers.
    """
    from fleetframe.operators.ordered import exact_quantiles
    quarts = exact_quantiles(long, group, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    fences = quarts.select(*group, "n", "q1", "median", "q3", *fence_columns(k))
    v = F.col("value")
    inside = (v >= F.col("lower")) & (v <= F.col("upper"))
    whiskers = (long.join(fences.select(*group, "lower", "upper"), group)
                .groupBy(*group)
                .agg(F.min(F.when(inside, v)).alias("lo_whisker"), F.max(F.when(inside, v)).alias("hi_whisker"),
                     F.count_if(~inside).alias("outliers")))
    return fences.join(whiskers, group, "left").select(
        *group, "n", "q1", "median", "q3", "lo_whisker", "hi_whisker", F.col("outliers").cast("long"))


def approx_fences(long: DataFrame, group: list[str], k: float = 1.5, accuracy: int = 10_000) -> DataFrame:
    """Fences from approximate quartiles (rank error at most n / accuracy) and
    the count of values strictly outside them, per group."""
    quarts = long.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.25, 0.75], accuracy).alias("_q"))
    fences = quarts.select(*group, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3")).select(
        "*", *fence_columns(k))
    v = F.col("value")
    outside = long.join(fences.select(*group, "lower", "upper"), group).groupBy(*group).agg(
        F.count_if((v < F.col("lower")) | (v > F.col("upper"))).alias("outliers"))
    return fences.join(outside, group, "left").select(
        *group, "n", "q1", "q3", "lower", "upper", F.coalesce(F.col("outliers"), F.lit(0)).cast("long").alias("outliers"))
