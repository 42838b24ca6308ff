import random
import re

from fleetframe.llm import licenses
from tests.llm.rows import SCHEMA, documents

BASE = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by", "mit": "mit license"}


def expected(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    places = [(i, label) for label, phrase in BASE.items() for i in range(len(w)) if w[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(w), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))


NOTICES = ["Licensed under the Apache License, Version 2.0.", "CC-BY\ncc by CC  BY-NC", "the GNU general PUBLIC license; MIT License\nMIT license",
           "gnuK general public license", "liKense mit liceṅse", "Redistribution and use, in source and binary forms", "by cc", "cc", "İ mit license"]


def check(spark, folder, rows):
    got = sorted((tuple(r)[:6] for r in licenses.license_notices(spark, folder).collect()), key=str)
    assert got == sorted(((r[0], *expected(r[1])) for r in rows), key=str)


def test_named_notices_match_brute_force(spark, tmp_path, odd_dir):
    rows = documents() + [(900 + i, t, "en", "s", 1) for i, t in enumerate(NOTICES)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    check(spark, str(tmp_path), rows)
    out = {r["doc_id"]: r for r in licenses.license_notices(spark, str(tmp_path)).collect()}
    assert (out[905]["base_labels"], out[905]["labels"]) == ("", "bsd")
    assert (out[901]["base_labels"], out[901]["labels"]) == ("cc-by", "cc-by,cc-by-nc")
    assert out[900]["score"] == 1 and 0 < out[902]["score"] < 1 and out[0]["score"] == 0
    check(spark, odd_dir, spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect())
    assert licenses.scan(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_all_labels_and_scores_match_brute_force(spark):
    """Files put together from licence words, whole texts and texts with a changed word."""
    rng = random.Random(3)
    every = licenses.NAMED + licenses.IMPLIED
    vocabulary = [w for _, key, _ in every for w in key.split()]
    rows = [" ".join(rng.choices(vocabulary, k=30) + rng.choice(every)[1].split() + rng.choices(vocabulary, k=9)) for _ in range(80)]
    for _, _, text in every:
        words = text.split()
        words[-1] = "changed"
        rows += [f"Copyright 2020. {text}.", "x " + " ".join(words)]

    def scores(words):
        for label, key, text in every:
            key, text = key.split(), text.split()
            before = next(i for i in range(len(text)) if text[i:i + len(key)] == key)
            for i in range(len(words)):
                if words[i:i + len(key)] == key:
                    at = i - before
                    yield label, i, round(sum(0 <= at + j < len(words) and words[at + j] == w for j, w in enumerate(text)) / len(text), 9)

    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    for r in licenses.scan(table).collect():
        words = re.findall("[a-z0-9]+", rows[r["doc_id"]].lower())
        assert sorted((p["label"], p["start"], round(p["score"], 9)) for p in r["places"]) == sorted(scores(words))
