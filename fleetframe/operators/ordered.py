"""Order-dependent aggregates that stay distributed when one group is huge.

Running totals, exact quantiles, ROC sums and "previous row" lookups all
need a group's rows in order.  A plain window over the group sends the whole
group to one task, which is fine while groups are small and a straggler (or
an out-of-memory) when one key holds a large share of the table.

The helpers here first count rows per group.  Groups above
``rows_per_bucket`` are *hot*: their ordering value is cut into value ranges
by approximate quantiles, so each range is handled by its own task, and the
per-range totals (at most ``rows / rows_per_bucket`` entries) are joined back
as offsets.  Small
groups keep a single range and pay only the one counting pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows a single ordered task may receive before its group is split.
DEFAULT_ROWS_PER_BUCKET = 4_000_000


def _cols(names) -> list[Column]:
    return [F.col(n) for n in names]


def range_key(df: DataFrame, column: str) -> Column:
    """A number that never falls while ``column`` rises: the value itself, the
    seconds of a time, or the first six bytes of a text."""
    kind = df.schema[column].dataType.simpleString()
    if kind == "string":
        return F.conv(F.rpad(F.hex(F.substring(F.col(column).cast("binary"), 1, 6)), 12, "0"), 16, 10).cast("double")
    if kind in ("date", "timestamp_ntz"):
        return F.col(column).cast("timestamp").cast("double")
    return F.col(column).cast("double")


def assign_buckets(df: DataFrame, group_cols: list[str], order_col: str,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``_bucket``: 0 for ordinary groups, a value-range index for hot ones.

    Equal ordering values always share a bucket, so ties stay together.
    """
    counts = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.filter(F.col("_n") > rows_per_bucket)
    summary = hot.agg(F.count(F.lit(1)).alias("groups"), F.max("_n").alias("largest")).first()
    if not summary["groups"]:
        return df.withColumn("_bucket", F.lit(0))
    buckets = math.ceil(summary["largest"] / rows_per_bucket)
    probs = [i / buckets for i in range(1, buckets)]
    value = range_key(df, order_col)
    bounds = (df.join(hot.select(*group_cols), group_cols, "left_semi").groupBy(*group_cols)
              .agg(F.percentile_approx(value, probs, max(10_000, 10 * buckets)).alias("_bounds")))
    bucket = F.size(F.filter(F.col("_bounds"), lambda b: b < value))
    return (df.join(bounds, group_cols, "left")
            .withColumn("_bucket", F.coalesce(bucket, F.lit(0)))
            .drop("_bounds"))


def running_total(df: DataFrame, group_cols: list[str], order_cols: list[str], weight: Column,
                  out_col: str, inclusive: bool = True,
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Cumulative sum of ``weight`` within each group, in ``order_cols`` order.

    ``order_cols[0]`` (a number, time or text) decides the ranges of hot groups.  With ``inclusive=False`` the current row is left out.
    """
    staged = assign_buckets(df.withColumn("_w", weight), group_cols, order_cols[0], rows_per_bucket)
    totals = staged.groupBy(*group_cols, "_bucket").agg(F.sum("_w").alias("_bt"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (totals.withColumn("_off", F.coalesce(F.sum("_bt").over(before), F.lit(0)))
               .filter(F.col("_bucket") > 0)
               .drop("_bt"))
    upper = 0 if inclusive else -1
    inside = (Window.partitionBy(*group_cols, "_bucket").orderBy(*_cols(order_cols))
              .rowsBetween(Window.unboundedPreceding, upper))
    out = staged.join(offsets, [*group_cols, "_bucket"], "left")
    return (out.withColumn(out_col, F.coalesce(F.col("_off"), F.lit(0))
                           + F.coalesce(F.sum("_w").over(inside), F.lit(0)))
            .drop("_w", "_off", "_bucket"))


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str, probs: dict[str, float],
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Linearly interpolated quantiles per group (pandas' default method).

    Works on (group, value, count) rows, so repeated values shrink the data
    before the ordered pass.  Nulls are ignored.  Returns one row per group
    with ``n`` and one column per entry of ``probs`` (name -> probability).
    """
    counted = (df.filter(F.col(value_col).isNotNull())
               .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c")))
    cum = running_total(counted, group_cols, [value_col], F.col("_c"), "_cum", True, rows_per_bucket)
    sizes = counted.groupBy(*group_cols).agg(F.sum("_c").alias("n"))
    cum = cum.join(sizes, group_cols).withColumn("_start", F.col("_cum") - F.col("_c"))
    picks = []
    keep = F.lit(False)
    for name, p in probs.items():
        h = (F.col("n") - 1) * F.lit(p)
        lo, hi = F.floor(h), F.ceil(h)
        has_lo = (F.col("_start") <= lo) & (lo < F.col("_cum"))
        has_hi = (F.col("_start") <= hi) & (hi < F.col("_cum"))
        keep = keep | has_lo | has_hi
        picks += [F.max(F.when(has_lo, F.col(value_col))).alias(f"_{name}_lo"),
                  F.max(F.when(has_hi, F.col(value_col))).alias(f"_{name}_hi"),
                  F.first(h - lo).alias(f"_{name}_frac")]
    agg = cum.filter(keep).groupBy(*group_cols, "n").agg(*picks)
    out = agg
    for name in probs:
        lo_v, hi_v, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        out = out.withColumn(name, lo_v + frac * (hi_v - lo_v))
    return out.select(*group_cols, "n", *probs.keys())


def previous_in_order(df: DataFrame, group_cols: list[str], order_cols: list[str],
                      value_col: str, out_col: str,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """``lag(value_col)`` within each group, in ``order_cols`` order.

    Hot groups are cut into ordered ranges; the first row of each range reads
    the last value of the range before it.
    """
    staged = assign_buckets(df, group_cols, order_cols[0], rows_per_bucket)
    order_struct = F.struct(*_cols(order_cols), F.col(value_col).alias("_v"))
    last_in_bucket = staged.groupBy(*group_cols, "_bucket").agg(F.max(order_struct).alias("_last"))
    prior = Window.partitionBy(*group_cols).orderBy("_bucket")
    carry = (last_in_bucket.withColumn("_carry", F.lag("_last").over(prior).getField("_v"))
             .filter(F.col("_bucket") > 0).drop("_last"))
    inside = Window.partitionBy(*group_cols, "_bucket").orderBy(*_cols(order_cols))
    out = staged.join(carry, [*group_cols, "_bucket"], "left")
    first_row = F.row_number().over(inside) == 1
    return (out.withColumn(out_col, F.when(first_row, F.col("_carry"))
                           .otherwise(F.lag(value_col).over(inside)))
            .drop("_carry", "_bucket"))


def roc_curve(scored: DataFrame, group_cols: list[str], label_col: str, score_col: str,
              rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """One row per group and distinct score, from the highest on (``point`` 1): the rows of label 1 (``tp``) and of
    other labels (``fp``) that score as much or more, and the ``positives`` and ``negatives`` of the group.
    Null scores or labels are skipped."""
    valid = scored.filter(F.col(label_col).isNotNull() & F.col(score_col).isNotNull())
    pts = (valid.groupBy(*group_cols, score_col)
           .agg(F.count_if(F.col(label_col) == 1).alias("_pos"), F.count_if(F.col(label_col) != 1).alias("_neg"))
           .withColumn("_desc", -F.col(score_col).cast("double")))
    totals = pts.groupBy(*group_cols).agg(F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"))
    for name, weight in (("tp", F.col("_pos")), ("fp", F.col("_neg")), ("point", F.lit(1))):
        pts = running_total(pts, group_cols, ["_desc"], weight, name, True, rows_per_bucket)
    return pts.join(totals, group_cols).select(*group_cols, F.col("point").cast("long"), score_col, "tp", "fp", "positives", "negatives")


def thin_curve(curve: DataFrame, group_cols: list[str], max_points: int) -> DataFrame:
    """At most ``max_points`` points per group of a :func:`roc_curve`, for plotting: the last one in each square of a
    grid.  The area below changes by less than 8 / ``max_points``."""
    cells = max(max_points // 2, 1)
    cell = lambda hits, all_: F.least(F.floor(F.try_divide(F.col(hits), F.col(all_)) * cells), F.lit(cells - 1))
    columns = [c for c in curve.columns if c not in group_cols]
    last = curve.groupBy(*group_cols, cell("tp", "positives").alias("_y"), cell("fp", "negatives").alias("_x")).agg(
        F.max(F.struct("point", *[c for c in columns if c != "point"])).alias("_last"))
    return last.select(*group_cols, *[F.col(f"_last.{c}").alias(c) for c in columns])


def roc_auc(scored: DataFrame, group_cols: list[str], label_col: str, score_col: str,
            rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Trapezoidal area under the ROC curve per group; tied scores form one point.

    Label 1 is positive.  Null scores or labels are skipped.  Groups without
    both classes get a null area.
    """
    valid = scored.filter(F.col(label_col).isNotNull() & F.col(score_col).isNotNull())
    pts = (valid.groupBy(*group_cols, score_col)
           .agg(F.sum((F.col(label_col) == 1).cast("long")).alias("_pos"),
                F.sum((F.col(label_col) != 1).cast("long")).alias("_neg"))
           .withColumn("_desc", -F.col(score_col).cast("double")))
    pts = running_total(pts, group_cols, ["_desc"], F.col("_pos"), "_tp", True, rows_per_bucket)
    pts = running_total(pts, group_cols, ["_desc"], F.col("_neg"), "_fp", True, rows_per_bucket)
    area = ((F.col("_fp") - (F.col("_fp") - F.col("_neg")))
            * (F.col("_tp") + (F.col("_tp") - F.col("_pos"))) / 2.0)
    return (pts.groupBy(*group_cols)
            .agg(F.sum(area).alias("_area"), F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
            .select(*group_cols, F.try_divide(F.col("_area"), F.col("_p") * F.col("_n")).alias("auc")))
