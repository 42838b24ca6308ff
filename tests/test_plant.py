"""Plant jobs: sun position, hourly features, zone handling and training windows."""

import datetime as dt
import math

import pandas as pd
from fleetframe.operators.windows import segment_ids, sequence_windows


def test_sequence_windows_never_cross_gaps_or_nulls(spark):
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(40):
        if i == 30:
            continue  # a missing hour breaks the series
        v = None if i == 5 else float(i)
        rows.append((1, start + dt.timedelta(hours=i), v, float(i) * 2))
    df = spark.createDataFrame(rows, "pid long, ts timestamp_ntz, a double, y double")
    seg = segment_ids(df, ["pid"], "ts").drop("_gap_s")
    got = sequence_windows(seg, ["pid"], "ts", "segment_id", ["a", "y"], "y", length=4).orderBy("ts").collect()
    hours = [int((r["ts"] - start).total_seconds() // 3600) for r in got]
    # t needs rows t-4..t-1 present, non-null and in the same run
    want = [t for t in range(4, 40) if t != 30 and not (t - 4 <= 5 <= t - 1) and not (t - 4 <= 30 <= t)]
    assert hours == want
    first, t0 = got[0], hours[0]
    assert first["x"] == [[float(i), float(i) * 2] for i in range(t0 - 4, t0)]
    assert first["y"] == hours[0] * 2.0
