"""Live power forecasts on made-up inverters: what each model sees, blending, and restarts."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from fleetframe.session import new_run_dir
from fleetframe.streaming import live_forecast as live

START = dt.datetime(2024, 6, 3, 0, 0)


def samples():
    """Two inverters whose power follows the irradiance, one with four readings, and one that never reports power."""
    rng, rows = random.Random(4), []
    for inverter, n in (("01", 400), ("02", 400), ("short", 9), ("silent", 20)):
        sun = 500.0
        for i in range(n):
            sun = min(max(sun + rng.uniform(-60, 60), 50.0), 900.0)
            power = None if inverter == "silent" or i % 17 == 5 or (inverter == "short" and i > 3) else sun * (1 + (inverter == "02")) + rng.uniform(-5, 5)
            rows.append(("P", inverter, START + dt.timedelta(minutes=i), power, 100.0, sun, 20.0, None if i % 11 == 3 else 30.0, 1.0, 50.0))
    return rows


def test_earlier_power_is_what_was_measured_before():
    rng = random.Random(1)
    rows = pd.DataFrame({"ts": [START + dt.timedelta(minutes=m) for m in sorted(rng.sample(range(300), 90))]})
    rows["ac_power"] = [rng.choice([None, i]) for i in range(90)]
    known = pd.DataFrame({"ts": [START + dt.timedelta(minutes=m, seconds=30) for m in range(0, 60, 9)], "ac_power": [float(-m) for m in range(0, 60, 9)]})
    out, times, powers = live.with_earlier_power(rows.astype({"ac_power": float}), live._micros(known["ts"]), known["ac_power"].to_numpy())
    whole = pd.concat([rows, known]).dropna().sort_values("ts")
    for r in out.itertuples():
        before = whole[whole["ts"] < r.ts]["ac_power"].tolist()[::-1]
        assert [getattr(r, f"lag_{k}") for k in range(1, live.LAGS + 1)] == pytest.approx((before + [np.nan] * 4)[:live.LAGS], nan_ok=True)
    assert powers.tolist() == whole["ac_power"].tolist() and len(times) == len(whole)


def test_blend_and_restart(spark):
    run = new_run_dir(spark, "test")
    table = live.split_history(spark.createDataFrame(samples(), live.SAMPLE))
    assert {r["inverter_id"]: r["n"] for r in table.where("history").groupBy("inverter_id").agg({"*": "count"}).toDF("inverter_id", "n").collect()} == {
        "01": 320, "02": 320, "short": 7, "silent": 16}
    live.fit_models(table.where("history"), f"{run}/models")
    arriving = table.where("not history").select(*(c.split()[0] for c in live.SAMPLE.split(", ")))
    cuts = [START, START + dt.timedelta(minutes=340), START + dt.timedelta(minutes=370), START + dt.timedelta(days=1)]
    for begin, end in zip(cuts, cuts[1:], strict=False):
        arriving.where((arriving["ts"] >= begin) & (arriving["ts"] < end)).coalesce(1).write.mode("append").parquet(f"{run}/arrivals")
    live.run_forecasts(spark, f"{run}/arrivals", f"{run}/models", f"{run}/whole")
    live.run_forecasts(spark, f"{run}/arrivals", f"{run}/models", f"{run}/parts", files_per_batch=1, stop_after_batches=1)
    live.run_forecasts(spark, f"{run}/arrivals", f"{run}/models", f"{run}/parts", files_per_batch=1)
    whole, parts = (spark.read.parquet(f"{run}/{name}/forecasts").toPandas().sort_values(["inverter_id", "ts"], ignore_index=True) for name in ("whole", "parts"))
    pd.testing.assert_frame_equal(whole, parts)
    assert whole.groupby("inverter_id").size().to_dict() == {"01": 80, "02": 80, "short": 2}
    short, rest = (whole[whole["inverter_id"] == "short"], whole[whole["inverter_id"] != "short"])
    assert short["series_w"].isna().all() and (short["forecast_w"] == short["tree_w"]).all()
    blend = rest["tree_weight"] * rest["tree_w"] + (1 - rest["tree_weight"]) * rest["series_w"]
    assert np.allclose(rest["forecast_w"], blend) and rest["tree_weight"].between(0, 1, inclusive="neither").all()
    previous = rest.groupby("inverter_id")["ac_power"].shift()
    error = lambda forecast: (forecast - rest["ac_power"]).abs().mean()
    assert error(rest["forecast_w"]) < error(previous)
