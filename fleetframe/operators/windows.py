"""Time-series window operators for many series at once.

Each series is identified by ``keys`` and ordered by ``ts``.  A series is
one site or plant: after repeats are resolved it holds at most one row per
time step, so its size is bounded by the calendar span, not by the table.
Features are emitted in one ``select`` over one window specification so they
share a single sort.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetframe.functions.columns import q


def series_window(keys: list[str], ts: str) -> Window:
    return Window.partitionBy(*[q(k) for k in keys]).orderBy(q(ts))


def interpolate_short_gaps(df: DataFrame, keys: list[str], ts: str, limits: dict[str, int],
                           count_col: str | None = None) -> DataFrame:
    """Fill interior null runs linearly by row position when the run is short.

    A run is filled only if all of it is at most ``limits[col]`` rows long
    and it has a non-null value on both sides; longer, leading and trailing
    runs stay null.  ``count_col`` receives the number of cells filled in
    the row.

    Every column's previous value and position come from one forward window
    pass and its next value and position from one backward pass, so the
    whole fill costs two sorted window operators over the series, whatever
    the number of columns.
    """
    w = series_window(keys, ts)
    fwd = w.rowsBetween(Window.unboundedPreceding, 0)
    bwd = (Window.partitionBy(*[q(k) for k in keys]).orderBy(q(ts).desc())
           .rowsBetween(Window.unboundedPreceding, 0))
    names = list(limits)
    out = df.withColumn("_pos", F.row_number().over(w))

    def pos_if(name: str) -> Column:
        return F.when(q(name).isNotNull(), F.col("_pos"))

    out = out.select("*", *[e for i, name in enumerate(names) for e in (
        F.last(q(name), True).over(fwd).alias(f"_pv{i}"), F.last(pos_if(name), True).over(fwd).alias(f"_pp{i}"))])
    out = out.select("*", *[e for i, name in enumerate(names) for e in (
        F.last(q(name), True).over(bwd).alias(f"_nv{i}"), F.last(pos_if(name), True).over(bwd).alias(f"_np{i}"))])
    fills, values = [], {}
    for i, name in enumerate(names):
        pv, pp, nv, np_ = (F.col(f"_{k}{i}") for k in ("pv", "pp", "nv", "np"))
        fill = q(name).isNull() & pp.isNotNull() & np_.isNotNull() & ((np_ - pp - 1) <= limits[name])
        value = pv + (nv - pv) * (F.col("_pos") - pp) / (np_ - pp)
        values[name] = F.when(fill, value).otherwise(q(name)).alias(name)
        fills.append(fill.cast("int"))
    extra = [sum(fills[1:], fills[0]).alias(count_col)] if count_col and fills else []
    return out.select(*[values.get(c, q(c)) for c in df.columns], *extra)


def forward_fill(df: DataFrame, keys: list[str], ts: str, cols: list[str]) -> DataFrame:
    """Carry the last non-null value of each column forward within a series."""
    fwd = series_window(keys, ts).rowsBetween(Window.unboundedPreceding, 0)
    return df.select(*[F.last(q(c), True).over(fwd).alias(c) if c in cols else q(c) for c in df.columns])


def segment_ids(df: DataFrame, keys: list[str], ts: str, step_seconds: int = 3600,
                out_col: str = "segment_id") -> DataFrame:
    """1-based run number that rises whenever the step to the previous row is
    not exactly ``step_seconds``; also adds ``_gap_s``, the step in seconds."""
    w = series_window(keys, ts)
    secs = q(ts).cast("timestamp").cast("double")
    gap = secs - F.lag(secs).over(w)
    new_run = F.when(gap.isNull() | (gap != step_seconds), 1).otherwise(0)
    return (df.withColumn("_gap_s", gap)
            .withColumn(out_col, F.sum(new_run).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long")))


def gap_safe_features(df: DataFrame, keys: list[str], ts: str, segment: str, cols: list[str],
                      lags=(1, 3, 24), rolls=(3, 24), diffs=(1, 24)) -> DataFrame:
    """Lags, rolling mean/sample deviation of the previous rows and
    differences that never read across a segment break or the current row.

    Everything uses the one series window ordered by ``ts``; the segment
    guard compares the segment id ``k`` rows back with the current one, which
    is exact because segments are contiguous runs.
    """
    w = series_window(keys, ts)
    seg = q(segment)

    def same_seg(k: int) -> Column:
        return F.lag(seg, k).over(w) == seg

    exprs = []
    for name in cols:
        c = q(name)
        for k in lags:
            exprs.append(F.when(same_seg(k), F.lag(c, k).over(w)).alias(f"{name}_lag_{k}"))
        for k in rolls:
            frame = w.rowsBetween(-k, -1)
            ok = same_seg(k) & (F.count(c).over(frame) == k)
            exprs.append(F.when(ok, F.avg(c).over(frame)).alias(f"{name}_mean_{k}"))
            exprs.append(F.when(ok, F.stddev_samp(c).over(frame)).alias(f"{name}_std_{k}"))
        for d in diffs:
            exprs.append(F.when(same_seg(1 + d), F.lag(c, 1).over(w) - F.lag(c, 1 + d).over(w))
                         .alias(f"{name}_diff_{d}"))
    return df.select("*", *exprs)


def calendar_features(ts_col: Column) -> list[Column]:
    """Hour, month, day of year and the hour on the unit circle."""
    hour = F.hour(ts_col)
    angle = 2 * math.pi * hour / 24.0
    return [hour.alias("hour"), F.month(ts_col).alias("month"), F.dayofyear(ts_col).alias("day_of_year"),
            F.sin(angle).alias("hour_sin"), F.cos(angle).alias("hour_cos")]


def drop_tainted_periods(df: DataFrame, keys: list[str], period: Column, cols: list[str]) -> DataFrame:
    """Remove every (keys, period) that holds a null in any of ``cols``."""
    bad = F.lit(False)
    for c in cols:
        bad = bad | q(c).isNull()
    w = Window.partitionBy(*[q(k) for k in keys], period)
    return df.withColumn("_bad", F.max(bad).over(w)).filter(~F.col("_bad")).drop("_bad")


def sequence_windows(df: DataFrame, keys: list[str], ts: str, segment: str, features: list[str],
                     target: str, length: int = 24, keep: list[str] = ()) -> DataFrame:
    """Training windows: for each row t, ``x`` holds the feature rows
    t-length..t-1 (oldest first), ``y`` the target of row t and ``keep`` its
    other columns.  Windows that cross a segment break or hold a null are skipped.

    The frame is ``rowsBetween(-length, -1)`` on the series window, so the
    rows of one series are sorted once; project to the needed columns first
    since every output row carries ``length`` feature rows.
    """
    w = series_window(keys, ts)
    frame = w.rowsBetween(-length, -1)
    row = F.array(*[q(c).cast("double") for c in features])
    nulls = sum([q(c).isNull().cast("int") for c in features[1:]], q(features[0]).isNull().cast("int"))
    slim = df.select(*[q(k) for k in keys], q(ts), q(segment), *[q(c) for c in dict.fromkeys([*features, target, *keep])])
    out = slim.select(
        *[q(k) for k in keys], q(ts), *[q(c) for c in keep],
        F.collect_list(row).over(frame).alias("x"),
        q(target).cast("double").alias("y"),
        (F.lag(q(segment), length).over(w) == q(segment)).alias("_same"),
        F.sum(nulls).over(frame).alias("_nulls"))
    return (out.filter(F.col("_same") & (F.col("_nulls") == 0) & F.col("y").isNotNull()
                       & (F.size("x") == length))
            .drop("_same", "_nulls"))


def sequence_patches(x: Column, length: int, patch: int = 16, stride: int = 8) -> Column:
    """Overlapping runs of ``patch`` rows, ``stride`` apart, of a window of ``length`` rows."""
    return F.array(*[F.slice(x, start + 1, patch) for start in range(0, length - patch + 1, stride)])
