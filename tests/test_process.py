"""Process-table profiling and screening against pandas."""

import math

import numpy as np
import pandas as pd

from fleetframe.plans import process


def _exact_rank_bounds(values: np.ndarray, p: float):
    s = np.sort(values)
    n = len(s)
    lo = s[max(0, math.floor((p - 0.01) * n) - 1)]
    hi = s[min(n - 1, math.ceil((p + 0.01) * n))]
    return lo, hi


def test_approx_fences_within_rank_error(spark, sf_dir):
    raw = process.load(spark, sf_dir).toPandas()
    got = process.process_approx_fences(spark, sf_dir).toPandas().set_index("column")
    for c in process.sensor_columns(process.load(spark, sf_dir)):
        vals = raw[c].dropna().to_numpy()
        row = got.loc[c]
        assert row["n"] == len(vals)
        if not len(vals):
            assert pd.isna(row["q1"])
            continue
        for p, name in ((0.25, "q1"), (0.75, "q3")):
            lo, hi = _exact_rank_bounds(vals, p)
            assert lo <= row[name] <= hi, (c, name)
        outside = ((vals < row["lower"]) | (vals > row["upper"])).sum()
        assert outside == row["outliers"]


def _screen_pandas(df: pd.DataFrame) -> pd.DataFrame:
    body = [c for c in df.columns if c != "run_id"]
    df = df.sort_values("run_id").drop_duplicates(subset=body)
    feats = [c for c in df.columns if c not in process.META]
    ratio = df[feats].isnull().mean()
    kept = [c for c in feats if ratio[c] < process.MAX_NULL_RATIO]
    df = df[[c for c in df.columns if c in process.META or c in kept]].dropna()
    numeric = [c for c in kept if pd.api.types.is_numeric_dtype(df[c])]
    q1, q3 = df[numeric].quantile(0.25), df[numeric].quantile(0.75)
    iqr = q3 - q1
    mask = (df[numeric] < q1 - 1.5 * iqr) | (df[numeric] > q3 + 1.5 * iqr)
    df = df[mask.sum(axis=1) / len(numeric) < process.MAX_OUTLIER_RATIO]
    var = df[numeric].var()
    keep = [c for c in df.columns if c in process.META or (c in numeric and not var[c] == 0)]
    return df[keep]


def test_cleaning_effect_matches_pandas(spark, sf_dir):
    raw = process.load(spark, sf_dir).toPandas()
    after = _screen_pandas(raw)
    got = process.process_cleaning_effect(spark, sf_dir).toPandas().set_index("column").sort_index()
    shared = sorted(c for c in raw.columns if c.startswith("sensor_") and c in after.columns)
    assert list(got.index) == shared
    for c in shared:
        for side, frame in (("before", raw), ("after", after)):
            v = frame[c].dropna()
            q1, q3 = v.quantile(0.25), v.quantile(0.75)
            out = ((v < q1 - 1.5 * (q3 - q1)) | (v > q3 + 1.5 * (q3 - q1))).sum()
            assert got.loc[c, f"outliers_{side}"] == out, (c, side)
            assert math.isclose(got.loc[c, f"std_{side}"], v.std(), rel_tol=1e-9), (c, side)
