"""Training-set preparation: seeded splits, scaling, encodings and weights.

Seeded choices use ``xxhash64(seed, id)`` so a split or a resample is a pure
function of the row, reproducible and independent of partitioning.
Positions inside a class come from the distributed running count, so a class
holding most of the rows is still cut into ranges handled by many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetframe.functions.columns import q
from fleetframe.operators.ordered import running_total

#: Rows of a class that one task puts in order for a split.
ROWS_PER_RANGE = 500_000
#: Largest vocabulary an encoding will collect to the driver.
MAX_VOCABULARY = 10_000


def seeded_hash(seed: int, *cols: str) -> Column:
    return F.xxhash64(F.lit(seed), *[q(c) for c in cols])


def seeded_uniform(seed: int, *cols: str) -> Column:
    """A uniform number in [0, 1) drawn from the row's id."""
    h = F.xxhash64(F.lit(seed), F.lit("uniform"), *[q(c) for c in cols])
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)


def stratified_split(df: DataFrame, id_col: str, label_col: str | None,
                     fractions=(("train", 0.6), ("validation", 0.2), ("test", 0.2)),
                     seed: int = 42) -> DataFrame:
    """Add ``subset``: within each label, rows ordered by a seeded hash of the
    id; the first floor(f1*n) go to the first subset, the next floor(f2*n) to
    the second, and so on; the last subset takes the rest."""
    groups = [label_col] if label_col else []
    base = df.withColumn("_h", seeded_hash(seed, id_col))
    if not groups:
        base = base.withColumn("_all", F.lit(0))
        groups = ["_all"]
    pos = running_total(base, groups, ["_h", id_col], F.lit(1), "_pos", rows_per_bucket=ROWS_PER_RANGE)
    sizes = base.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    # one row per label: a handful of classes
    pos = pos.join(F.broadcast(sizes), groups)
    subset = None
    edge = F.lit(0)
    for i, (name, frac) in enumerate(fractions):
        if i == len(fractions) - 1:
            subset = subset.otherwise(F.lit(name)) if subset is not None else F.lit(name)
            break
        edge = edge + F.floor(F.col("_n") * frac)
        subset = (F.when(F.col("_pos") <= edge, F.lit(name)) if subset is None
                  else subset.when(F.col("_pos") <= edge, F.lit(name)))
    return pos.withColumn("subset", subset).drop("_h", "_pos", "_n", "_all")


def fit_standard(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each column over non-null values."""
    row = df.agg(*[F.avg(q(c)).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(q(c)).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols)}


def apply_standard(df: DataFrame, params: dict[str, tuple[float, float]]) -> DataFrame:
    """(x - mean) / deviation; a zero deviation gives 0 and null stays null."""
    out = df
    for c, (mean, std) in params.items():
        if mean is None:
            out = out.withColumn(c, F.lit(None).cast("double"))
        elif not std:
            out = out.withColumn(c, F.when(q(c).isNotNull(), F.lit(0.0)))
        else:
            out = out.withColumn(c, (q(c) - F.lit(mean)) / F.lit(std))
    return out


def fit_minmax(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    row = df.agg(*[F.min(q(c)).alias(f"lo{i}") for i, c in enumerate(cols)],
                 *[F.max(q(c)).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(cols)}


def apply_minmax(df: DataFrame, params: dict[str, tuple[float, float]], suffix: str = "") -> DataFrame:
    """Scale to 0..1 with fitted bounds; a constant column gives 0."""
    out = df
    for c, (lo, hi) in params.items():
        if lo is None:
            value = F.lit(None).cast("double")
        elif hi == lo:
            value = F.when(q(c).isNotNull(), F.lit(0.0))
        else:
            value = (q(c) - F.lit(lo)) / F.lit(hi - lo)
        out = out.withColumn(c + suffix, value)
    return out


def fit_vocabulary(df: DataFrame, col: str) -> list[str]:
    """Sorted distinct trimmed values; raises if it would not be small."""
    values = df.select(F.trim(q(col)).alias("v")).filter("v IS NOT NULL").distinct()
    vocab = [r["v"] for r in values.limit(MAX_VOCABULARY + 1).collect()]
    if len(vocab) > MAX_VOCABULARY:
        raise ValueError(f"{col} has more than {MAX_VOCABULARY} categories")
    return sorted(vocab)


def apply_vocabulary(df: DataFrame, col: str, vocab: list[str], prefix: str | None = None) -> DataFrame:
    """``<col>_index`` (0-based, null when unknown) and one-hot columns for
    every category but the first."""
    value = F.trim(q(col))
    index = F.lit(None).cast("int")
    for i, v in reversed(list(enumerate(vocab))):
        index = F.when(value == v, F.lit(i)).otherwise(index)
    prefix = prefix or col
    out = df.withColumn(f"{prefix}_index", index)
    for v in vocab[1:]:
        out = out.withColumn(f"{prefix}_{v}", F.coalesce((value == v).cast("int"), F.lit(0)))
    return out


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Per label: count, negatives/positives (label 1; 1 otherwise), inverse
    count and the balanced weight n / (classes * count)."""
    counts = df.groupBy(q(label).alias("label")).agg(F.count(F.lit(1)).alias("count"))
    # one row per class, so a whole-table window over it is tiny
    every = Window.partitionBy()
    out = (counts.withColumn("_n", F.sum("count").over(every))
           .withColumn("_k", F.count(F.lit(1)).over(every))
           .withColumn("_pos", F.sum(F.when(F.col("label") == 1, F.col("count"))).over(every)))
    return out.select(
        "label", "count",
        F.when(F.col("label") == 1, F.try_divide(F.col("_n") - F.col("_pos"), F.col("_pos")))
        .otherwise(F.lit(1.0)).alias("ratio_weight"),
        (F.lit(1.0) / F.col("count")).alias("inverse"),
        (F.col("_n") / (F.col("_k") * F.col("count"))).alias("balanced"))


def balanced_resample(df: DataFrame, id_col: str, label: str, seed: int = 42) -> DataFrame:
    """Draw each row floor(m) or floor(m)+1 times, m = n / (classes * count of
    its label), so every label has an expected share of 1/classes and the
    expected total is n.  Adds ``copy`` (1-based)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    every = Window.partitionBy()
    means = counts.select(label, (F.sum("_c").over(every)
                                  / (F.count(F.lit(1)).over(every) * F.col("_c"))).alias("_m"))
    drawn = df.join(F.broadcast(means), label)
    copies = (F.floor("_m") + (seeded_uniform(seed, id_col) < (F.col("_m") - F.floor("_m"))).cast("int")).cast("int")
    drawn = drawn.withColumn("_k", copies).filter(F.col("_k") > 0)
    return drawn.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_k")))).drop("_m", "_k")


def polynomial_terms(names: list[str], degree: int) -> list[tuple[str, ...]]:
    """All monomials of degree 1..degree as tuples of factor names."""
    from itertools import combinations_with_replacement
    terms = []
    for d in range(1, degree + 1):
        terms += list(combinations_with_replacement(names, d))
    return terms


def monomial(term: tuple[str, ...]) -> Column:
    out = None
    for name in term:
        out = q(name) if out is None else out * q(name)
    return out


def ceil_div(a: int, b: int) -> int:
    return int(math.ceil(a / b))
