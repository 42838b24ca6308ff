"""ARMA-type forecasts for many series at once.

Each series (one site's daily totals, one plant's hours) is bounded by its
calendar span, so a series is one group of ``applyInPandas``: Spark shuffles
the series to executors in parallel and each group solves two small least
squares problems with NumPy.  Coefficients follow Hannan and Rissanen
(1982): a long autoregression estimates the innovations, then the series is
regressed on its own lags and the lagged innovations.  ``d = 1`` differences
the series first and integrates the forecast back.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def _lags(x: np.ndarray, k: int, start: int) -> np.ndarray:
    return np.column_stack([x[start - i: len(x) - i] for i in range(1, k + 1)]) if k else np.empty((len(x) - start, 0))


def fit_arma(y: np.ndarray, p: int, q: int, long_ar: int | None = None):
    """(mean, ar, ma, residuals) of a demeaned ARMA(p, q) by Hannan-Rissanen,
    or None when the series is too short."""
    y = np.asarray(y, dtype=float)
    mean = float(y.mean()) if len(y) else 0.0
    z = y - mean
    m = long_ar or max(p + q, min(8, len(z) // 10))
    if len(z) <= m + max(p, q) + 2:
        return None
    xa = _lags(z, m, m)
    coef_long, *_ = np.linalg.lstsq(xa, z[m:], rcond=None)
    eps = np.zeros_like(z)
    eps[m:] = z[m:] - xa @ coef_long
    start = m + max(p, q)
    x = np.hstack([_lags(z, p, start), _lags(eps, q, start)])
    coef, *_ = np.linalg.lstsq(x, z[start:], rcond=None)
    ar, ma = coef[:p], coef[p:]
    if p and np.max(np.abs(np.roots(np.concatenate([[1.0], -ar])))) >= 1.0:
        # a non-stationary autoregression would make multi-step forecasts diverge
        ar = np.zeros(p)
    if q and np.max(np.abs(np.roots(np.concatenate([[1.0], ma])))) >= 1.0:
        # a non-invertible moving average makes the innovation recursion explode
        ma = np.zeros(q)
    resid = np.zeros_like(z)
    for t in range(len(z)):
        pred = sum(ar[i] * z[t - 1 - i] for i in range(p) if t - 1 - i >= 0)
        pred += sum(ma[j] * resid[t - 1 - j] for j in range(q) if t - 1 - j >= 0)
        resid[t] = z[t] - pred
    return mean, ar, ma, resid


def forecast_arma(y: np.ndarray, order: tuple[int, int, int], steps: int) -> np.ndarray | None:
    """Multi-step forecast from the end of ``y``; future innovations are 0.
    A series too short for the lags is forecast by its (differenced) mean."""
    p, d, q = order
    y = np.asarray(y, dtype=float)
    if len(y) <= d:
        return None
    series = np.diff(y) if d == 1 else y
    fit = fit_arma(series, p, q)
    if fit is None:
        fit = (float(series.mean()), np.zeros(p), np.zeros(q), np.zeros_like(series))
    mean, ar, ma, resid = fit
    z = list(series - mean)
    e = list(resid)
    out = []
    for _ in range(steps):
        pred = sum(ar[i] * z[-1 - i] for i in range(p) if len(z) > i)
        pred += sum(ma[j] * e[-1 - j] for j in range(q) if len(e) > j)
        z.append(pred)
        e.append(0.0)
        out.append(pred + mean)
    out = np.array(out)
    if d == 1:
        out = y[-1] + np.cumsum(out)
    return out


def forecast_series(df: DataFrame, key: str, time: str, value: str, train_flag: str,
                    orders: list[tuple[int, int, int]], key_type: str, time_type: str) -> DataFrame:
    """For every series: fit each order on the rows flagged as training (in
    time order) and forecast every later row.  Output: key, order (text),
    time, forecast, actual."""
    schema = f"{key} {key_type}, order string, {time} {time_type}, forecast double, actual double"

    def one(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(time)
        train = pdf[pdf[train_flag]]
        rest = pdf[~pdf[train_flag]]
        rows = []
        if len(rest) == 0:
            return pd.DataFrame(rows, columns=[key, "order", time, "forecast", "actual"])
        history = train[value].to_numpy(dtype=float)
        for order in orders:
            fc = forecast_arma(history, order, len(rest)) if len(history) else None
            for i, (t, actual) in enumerate(zip(rest[time], rest[value])):
                rows.append((pdf[key].iloc[0], f"({order[0]},{order[1]},{order[2]})", t,
                             None if fc is None else float(fc[i]), None if pd.isna(actual) else float(actual)))
        return pd.DataFrame(rows, columns=[key, "order", time, "forecast", "actual"])

    return df.select(key, time, value, train_flag).groupBy(key).applyInPandas(one, schema)
