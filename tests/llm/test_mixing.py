from collections import defaultdict

import numpy as np
import pytest

from fleetframe.llm import mixing
from tests.llm.rows import SCHEMA, documents


def targets(sizes):
    """Share by weight, cut at three times the source, and share the excess again until none is over."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    open_, left, out = set(order), sum(sizes.values()), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > 3 * sizes[s]}
        for s in over or open_:
            out[s] = min(weight[s] * level, 3 * sizes[s])
        open_ -= over or open_
        left -= sum(3 * sizes[s] for s in over)
    return out


@pytest.mark.parametrize("node", [5000, 4])
def test_sources_meet_their_targets(spark, tmp_path, monkeypatch, node):
    monkeypatch.setattr(mixing, "NODE", node)
    rows = documents(n=200)
    rows = [(*r[:3], "tiny" if i == 5 else r[3], r[4]) for i, r in enumerate(rows)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    words, longest = defaultdict(int), defaultdict(int)
    for _, text, _, source, _ in rows:
        words[source] += len((text or "").encode().split())
        longest[source] = max(longest[source], 2 * len((text or "").encode().split()))
    out = mixing.mixed_sources(spark, str(tmp_path)).toPandas()
    assert len(out) == len(rows) and (out["taken"] <= 3 * out["size"]).all() and (out["taken"] % out["size"].clip(lower=1) == 0).all()
    got = out.groupby("source_size").agg({"target": "first", "taken": "sum"})
    for source, target in targets(words).items():
        row = got.loc[words[source]]
        assert row["target"] == pytest.approx(target)
        assert abs(row["taken"] - target) <= longest[source]
    again = mixing.mixed_sources(spark, str(tmp_path)).toPandas()
    assert sorted(map(str, out.itertuples(index=False))) == sorted(map(str, again.itertuples(index=False)))


def test_settling_keeps_the_sum_and_the_odds():
    rng = np.random.default_rng(1)
    words = rng.integers(1, 50, 400)
    taken = np.array([mixing.settle(np.full(400, 0.3), words, rng.random(400)) for _ in range(300)])
    assert np.allclose((taken * words).sum(axis=1), 0.3 * words.sum())
    assert ((0 < taken) & (taken < 1)).sum(axis=1).max() <= 1
    assert abs(taken.mean(axis=0) - 0.3).max() < 0.12


def test_mix_repeats_rows(spark):
    docs = spark.createDataFrame([(1, "a b c", "x", 1), (2, None, "x", 2), (3, "d " * 90, "y", 3), (None, "e f", None, 4)],
                                 "doc_id long, text string, source string, size int")
    out = mixing.mix(docs)
    assert out.columns == docs.columns
    assert sorted(r["size"] for r in out.where("source = 'x' and text is not null").collect()) == [1, 1, 1]
    assert mixing.mix(docs.where("false")).count() == 0


def test_any_column_name_may_stand_beside_the_text(spark):
    names = ("key", "copies", "copy", "size", "target", "place")
    docs = spark.createDataFrame([(i, "a b c", "xy"[i % 2], *names) for i in range(9)], "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    out = mixing.mix(docs)
    assert out.columns == docs.columns and {tuple(r)[3:] for r in out.collect()} == {names}
