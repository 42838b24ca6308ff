"""Compare a Spark result with a DuckDB result, row for row."""

import datetime
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None).to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rtol, atol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= atol + rtol * max(abs(a), abs(b))
    return a == b


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql, cols):
    res = con.execute(sql).fetchdf()
    res.columns = [c.lower() for c in res.columns]
    lower = [c.lower() for c in cols]
    missing = [c for c in lower if c not in res.columns]
    assert not missing, f"reference SQL lacks columns {missing}"
    return [tuple(_norm(v) for v in row) for row in res[lower].itertuples(index=False, name=None)]


def _key(row):
    def one(v):
        if v is None:
            return (0, 0.0, "")
        if isinstance(v, (int, float)):
            return (1, float(v), "")
        return (2, 0.0, str(v))
    return tuple(one(v) for v in row)


def assert_same(df, con, sql, key=None, rtol=1e-6, atol=1e-9):
    cols, got = spark_rows(df)
    want = duck_rows(con, sql, cols)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def k(row):
        return _key(tuple(row[i] for i in idx))

    got, want = sorted(got, key=k), sorted(want, key=k)
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            assert _close(a, b, rtol, atol), f"column {c}: {a!r} != {b!r} in row {g} vs {w}"
