import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from fleetframe.llm import language_model
from tests.llm.rows import SCHEMA, documents


@pytest.mark.parametrize("size", [12 << 20, 300])
def test_counts_match_brute_force(spark, tmp_path, monkeypatch, size):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", size)
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 20 * size)
    rows = documents()
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    tokens = [[*(text or "").encode().lower().split(), b"\n"] for _, text, *_ in rows]
    held = [zlib.crc32(b"" if r[0] is None else str(r[0]).encode()) % 7 == 2 for r in rows]
    count = Counter(w for own, out in zip(tokens, held, strict=True) if not out for w in own)
    total = sum(count.values())
    want = sorted(((str(r[0]), out, len(own), sum(count[w] > 0 for w in own), total,
                    round(sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in own), 4)) for r, own, out in zip(rows, tokens, held, strict=True)))
    got = language_model.text_scores(spark, str(tmp_path)).collect()
    assert sorted((str(r["doc_id"]), *tuple(r)[1:5], round(r["base_score"], 4)) for r in got) == want
    assert all(math.isfinite(r["score"]) and r["score"] < 0 for r in got)


def test_mixture_beats_word_counts_on_held_out_texts(spark):
    """Made-up language in which every word has three likely successors."""
    rng = random.Random(4)
    nexts = {w: rng.choices(range(300), k=3) for w in range(300)}

    def text():
        word, out = rng.randrange(300), []
        for _ in range(200):
            out.append(f"w{word}")
            word = rng.choice(nexts[word]) if rng.random() < 0.9 else rng.randrange(300)
        return " ".join(out)

    docs = spark.createDataFrame([(i, text(), i % 7 == 2) for i in range(210)], "doc_id long, text string, held_out boolean")
    out = language_model.score_texts(docs).where("held_out").toPandas()
    assert (out["score"] > 0.5 * out["base_score"]).all()
    assert language_model.score_texts(docs.where("false")).count() == 0


def test_scores_match_the_mixture_in_memory(spark):
    """Weights fitted on the tuning texts word by word, with the counts of all others."""
    rng = random.Random(3)
    rows = [(i, " ".join(f"w{min(int(rng.expovariate(0.08)), 90)}" for _ in range(80)), i % 7 == 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    tuning = {r[0] for r in docs.where(f"not held_out and pmod(xxhash64(text), {language_model.TUNING}) = 0").collect()}
    tokens = {i: [*t.encode().split(), b"\n"] for i, t, _ in rows}
    pairs = {i: list(zip([b"\n", *own], own, strict=False)) for i, own in tokens.items()}

    def shares(ids):
        words, both = Counter(w for i in ids for w in tokens[i]), Counter(p for i in ids for p in pairs[i])
        total = sum(words.values())
        return lambda a, b: (math.frexp(words[a])[1], np.array([1 / (len(words) + 1), words[b] / total, both[a, b] / max(words[a], 1)]))

    train = {i for i, _, held in rows if not held}
    cells = {}
    rest = shares(train - tuning)
    for pair in (p for i in tuning for p in pairs[i]):
        context, s = rest(*pair)
        cells.setdefault(context, []).append(s)

    def fit(own):
        own, weights = np.array(own), np.full(3, 1 / 3)
        for _ in range(200):
            part = own * weights
            weights = (part / part.sum(axis=1, keepdims=True)).mean(axis=0)
        return weights

    weights, whole = {c: fit(own) for c, own in cells.items()}, shares(train)
    everything = fit([s for own in cells.values() for s in own])
    for r in language_model.score_texts(docs).collect():
        want = sum(math.log10(weights.get(c, everything) @ s) for c, s in (whole(*p) for p in pairs[r["doc_id"]]))
        assert abs(r["score"] / want - 1) < 0.01

    other = docs.selectExpr("doc_id", "if(held_out, 'w1 w1 w1 other words', text) as text", "held_out")
    score = lambda df: {r["doc_id"]: round(r["score"], 6) for r in language_model.score_texts(df).where("not held_out").collect()}
    assert score(docs) == score(other)


def test_weights_match_the_mixture_that_made_the_counts():
    rng = np.random.default_rng(1)
    import pandas as pd
    source = rng.choice(3, 200_000, p=[0.1, 0.3, 0.6])  # each source likes its own third of three outcomes
    outcome = np.where(rng.random(200_000) < 0.8, source, rng.integers(0, 3, 200_000))
    likes = np.full((3, 3), 0.2 / 3) + 0.8 * np.eye(3)
    steps = 2 * np.log2(likes[1:] / likes[0])
    cells = pd.DataFrame({"class": 1, "word": steps[0][outcome], "pair": steps[1][outcome]}).value_counts().rename("n").reset_index()
    assert np.allclose(language_model.learn_weights(cells)[1], [0.1, 0.3, 0.6], atol=0.02)
