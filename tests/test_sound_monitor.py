"""Sound monitoring on made-up clips, sketches against exact decompositions, and curves against counting."""

import random

import numpy as np
import pytest

from fleetframe.operators.ordered import roc_curve, thin_curve
from fleetframe.operators.sketches import main_directions, merge_sketches, sketch
from fleetframe.plans import sound_monitor


def clips(rng, rate=400):
    """Hums of two machines; abnormal clips whistle in their second second."""
    rows = []
    for i in range(60):
        machine, label, split = "fan" if i % 2 else "pump", int(i >= 40 and i % 4 < 2), "train" if i < 40 else "test"
        t = np.arange(int(rate * rng.choice([0.6, 2.0, 2.5, 3.0]) if i < 40 else 3 * rate)) / rate
        x = np.sin(2 * np.pi * (50 if i % 2 else 80) * t) * rng.uniform(0.8, 1.2) + 0.05 * np.random.default_rng(i).normal(size=len(t))
        if label:
            x += np.where((t >= 1) & (t < 2), np.sin(2 * np.pi * 150 * t), 0)
        rows.append((i, machine, split, label, rate, [float(v) for v in x]))
    return [*rows, (100, "valve", "train", 0, rate, rows[0][5]), (101, "slider", "test", 0, rate, rows[0][5]), (102, "fan", "test", 0, rate, [])]


@pytest.mark.parametrize("seconds", [512, 7])
def test_timeline_finds_the_abnormal_seconds(spark, monkeypatch, seconds):
    monkeypatch.setattr(sound_monitor, "BANDS", 200)
    monkeypatch.setattr(sound_monitor, "SECONDS_PER_TASK", seconds)
    rows = clips(random.Random(1))
    table = spark.createDataFrame(rows, "clip_id long, machine string, split string, label int, sample_rate int, samples array<float>")
    out = sound_monitor.monitor(table, sound_monitor.new_run_dir(spark, "test")).toPandas()
    want = {(r[0], s) for r in rows for s in range(max(len(r[5]) // 400, bool(r[5])))if r[1] != "slider"}
    assert set(zip(out["clip_id"], out["second"], strict=True)) == want and len(out) == len(want)
    label = {r[0]: r[3] for r in rows}
    whistle = [label[c] == 1 and s == 1 for c, s in zip(out["clip_id"], out["second"], strict=True)]
    assert out[whistle]["abnormal"].all() and out[[not w for w in whistle]]["abnormal"].mean() < 0.3
    checks = {m: [r[0] for r in rows if r[1] == m and r[2] == "train"][1::2] for m in ("fan", "pump")} | {"valve": [100]}
    for machine, own in out.groupby("machine"):
        assert np.allclose(own["threshold"], np.percentile(own[own["clip_id"].isin(checks[machine])]["score"], 95))


def test_merged_sketches_keep_the_main_directions(spark):
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(900, 5)) * [9, 7, 5, 3, 2] @ np.linalg.qr(rng.normal(size=(40, 5)))[0].T + 0.1 * rng.normal(size=(900, 40))
    parts = [("m", i, 40, sketch(block, 12).tobytes()) for i, block in enumerate(np.split(rows, 30))]
    merged = merge_sketches(spark.createDataFrame(parts, "machine string, part int, width int, sketch binary"), "machine", 30, 12).collect()
    held = np.frombuffer(merged[0]["sketch"]).reshape(-1, 40)
    assert len(merged) == 1 and len(held) <= 12
    exact = np.linalg.svd(rows, full_matrices=False)
    left = (exact[1][5:] ** 2).sum()
    assert np.linalg.norm(rows.T @ rows - held.T @ held, 2) <= left / (12 - 5) + 1e-6
    assert np.allclose(np.abs((main_directions(held, 5) @ exact[2][:5].T).diagonal()), 1, atol=1e-3)


def test_curve_matches_counting_with_ties(spark):
    rng = random.Random(3)
    rows = [(m, rng.randint(0, 1), rng.choice([round(rng.random(), 1), rng.random(), None])) for m in ("fan", "pump") for _ in range(300)] + [("valve", 1, 0.5)]
    table = spark.createDataFrame(rows, "machine string, label int, score double")
    out = sound_monitor.detection_curve(table).toPandas().sort_values(["machine", "point"])
    assert set(out["machine"]) == {"fan", "pump"}
    area = lambda c: np.trapezoid(c["tpr"], c["fpr"])
    for machine, curve in out.groupby("machine"):
        own = [(label, s) for m, label, s in rows if m == machine and s is not None]
        n = [sum(label == k for label, _ in own) for k in (0, 1)]
        want = [(0, 0, 0.0)]
        for cut in sorted({s for _, s in own}, reverse=True):
            tp, fp = (sum(label == k and s >= cut for label, s in own) for k in (1, 0))
            want.append((tp, fp, 2 * tp / (tp + fp + n[1])))
        assert list(zip(curve["tp"], curve["fp"], strict=True)) == [w[:2] for w in want] and np.allclose(curve["f1"], [w[2] for w in want])
        assert curve["point"].tolist() == list(range(len(want))) and (curve["tpr"].iloc[-1], curve["fpr"].iloc[-1]) == (1, 1)
        best = curve[curve["best"]]
        assert len(best) == 1 and best["threshold"].iloc[0] == curve[np.isclose(curve["f1"], curve["f1"].max())]["threshold"].min()
        pairs = [(a > b) + (a == b) / 2 for x, a in own if x for y, b in own if not y]
        assert np.isclose(area(curve), np.mean(pairs))
        thin = thin_curve(roc_curve(table.where(f"machine = '{machine}'"), ["machine"], "label", "score"), ["machine"], 20).toPandas().sort_values("point")
        assert len(thin) <= 20
        thin = {"tpr": np.append(0, thin["tp"] / thin["positives"]), "fpr": np.append(0, thin["fp"] / thin["negatives"])}
        assert abs(area(thin) - area(curve)) < 8 / 20
