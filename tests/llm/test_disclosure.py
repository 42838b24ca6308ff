"""All addresses, names and numbers here are made up for the tests."""

import random
import re

from fleetframe.llm import disclosure
from tests.llm.rows import documents, words

KINDS = disclosure.KINDS


def slow_spans(text):
    """The stated patterns as they are, with their checks."""
    digits = lambda s: re.sub("[^0-9]", "", s)

    def luhn(s):
        return sum(int(c) if i % 2 == 0 else (2 * int(c)) % 10 + (2 * int(c)) // 10 for i, c in enumerate(s[::-1])) % 10 == 0

    found = [(m, 0) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m, 1) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m, 2) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    found += [(m, 3) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m[0])) <= 15]
    return sorted((m.start(), k, m.end()) for m, k in found)


def test_forms_match_the_stated_patterns():
    rng = random.Random(5)
    parts = ["a@b.co", "x.y+z@mail-1.example.com", "_", "@", ".", "-", " ", "+", "1", "23", "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.1", "300.1.2.3",
             "+1 (743) 555-3824", "(", ")", "é", "\n", "١", "0", "0000000000000000", "00010.1.1.1"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        assert disclosure.personal_spans(text) == slow_spans(text), text
    for text in ("1" * 200_000, "a" * 200_000 + "@", "a@" * 100_000, "1.2" * 50_000):
        disclosure.personal_spans(text)


def corpus():
    """An address that a surname always stands with, a common word beside it, a copied text with an address of its own, and plain prose."""
    rng = random.Random(6)
    rows = [(i, f"{words(rng, 20)}. Ask Quorvane about it at q.v@mail.example.com, flat K-77. {words(rng, 12)}") for i in range(6)]
    rows += [(100 + i, f"Ask about it at once: {words(rng, 30)}") for i in range(200)]
    rows += [(400 + i, "Zilphian wrote from z@mail.example.com last week.") for i in range(20)]
    return rows + [(500, None), (501, ""), (None, "Quorvane " * 20_000), (502, "q.v@mail.example.com"), (3, rows[3][1]), (3, "other")]


def test_telling_words_are_marked_and_masked(spark):
    rows = corpus()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, digest string")
    out = disclosure.find_personal_data(docs).collect()
    assert len(out) == len(rows)
    texts = {(r[0], len(disclosure.personal_spans(r[1] or ""))): r[1] or "" for r in rows}
    for r in out:
        base = [tuple(s) for s in r["spans"] if s["kind"] < 4]
        text = texts[(r["doc_id"], len(base))]
        assert base == slow_spans(text)
        terms = {text[s["start"]:s["end"]] for s in r["spans"] if s["kind"] == 4}
        assert ({"Quorvane", "K-77", "flat"} if base and r["doc_id"] in range(6) else set()) <= terms
        assert terms <= {"Quorvane", "K-77", "flat"}
    clean = disclosure.sanitize(docs)
    assert clean.columns == docs.columns
    kept = sorted(clean.select("doc_id", "text").collect(), key=str)
    assert len(kept) == len(rows)
    masked = next(t for i, t in kept if i == 1)
    assert "Ask [...] about it at [email], [...] x-00." in masked
    assert {t for i, t in kept if i and 100 <= i < 300} == {t for i, t in rows if i and 100 <= i < 300}
    assert disclosure.find_personal_data(docs.where("false")).count() == 0


def test_shares_match_brute_force(spark, monkeypatch):
    """Every pair of entity and word, by counting documents in memory."""
    import math
    monkeypatch.setattr(disclosure, "DISCLOSURE", 0.1)
    monkeypatch.setattr(disclosure, "COUNTED", 50)
    rng = random.Random(9)
    names = [f"p{i}@mail.example.com" for i in range(8)]
    rows = []
    for i in range(300):
        text = [rng.choice(["ba", "ri", "so", "té", "Mo"]) + str(rng.randint(0, 12)) for _ in range(40)]
        for name in rng.sample(names, rng.choice([0, 0, 1, 2])):
            text.insert(rng.randint(0, 40), f"n{name[1]}, {name}")
        rows.append((i, " ".join(text)))
    split = [(t or "").lower().split() for _, t in rows]
    strip = lambda w: w.strip(".,")
    near = lambda ws, e: {strip(w) for i, x in enumerate(ws) if x == e for w in ws[max(0, i - 8):i + 9] if "@" not in w}
    want = {}
    for e in names:
        around = [near(ws, e) for ws in split if e in ws]
        for term in set().union(*around):
            if len({frozenset(a) for a in around if term in a}) >= 3:
                n, with_term = sum(term in a for a in around), sum(term in map(strip, ws) for ws in split)
                share = math.log2(n * len(rows) / (with_term * len(around))) / math.log2(len(rows) / len(around))
                if share >= 0.1:
                    want[f"email:{e}", term] = round(share, 6)
    found = disclosure.stored(disclosure._read(spark.createDataFrame([*rows], "doc_id long, text string")), "test")
    assert {(r["entity"], r["term"]): round(r["share"], 6) for r in disclosure.telling_terms(found).collect()} == want and len(want) > 8


def test_shared_rows(spark):
    docs = spark.createDataFrame(documents(), "doc_id long, text string, lang string, source string, n_chars long")
    assert disclosure.sanitize(docs).count() == docs.count()
