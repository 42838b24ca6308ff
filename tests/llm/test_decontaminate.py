import random
import re
from collections import Counter

from pyspark.sql import functions as F

from fleetframe.llm import decontaminate
from tests.llm.test_passages import prose


def shingles(words):
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def expected(docs, items):
    """Every window of every item's size that shares a shingle, compared in full."""
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    found = set()
    for doc_id, text in docs:
        words = split(text)
        for item_id, item in items:
            item = split(item)
            want = shingles(item)
            if 0 < len(item) < 5 and any(words[i:i + len(item)] == item for i in range(len(words))):
                found.add((doc_id, item_id))
            for start in range(len(words)) if want else ():
                own = shingles(words[start:start + len(item)])
                if want and sum((own & want).values()) >= 0.8 * sum((own | want).values()):
                    found.add((doc_id, item_id))
    return found


def test_matches_brute_force(spark, monkeypatch):
    rng = random.Random(2)
    items = [(i, prose(rng, rng.randint(5, 70))) for i in range(25)] + [(50, None), (51, "too short"), (52, "mo " * 30), (53, "ta")]
    docs = []
    for i in range(120):
        words = items[i % 25][1].upper().split()
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(words))
            words[at:at + 1] = rng.choice([[], ["new"], [words[at], "new"]])
        docs.append((i, f"{prose(rng, rng.randint(0, 50))}; {', '.join(words)}\n{prose(rng, rng.randint(0, 50))}"))
    docs += [(200, None), (201, ""), (202, "mo " * 200), docs[3], (None, items[4][1]), (203, items[5][1])]
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    want = expected(docs, items)
    for shingles_at_once in (250_000, 100):
        monkeypatch.setattr(decontaminate, "BLOCK_SHINGLES", shingles_at_once)
        out = decontaminate.find_items(*tables).collect()
        assert {(r["doc_id"], r["item_id"]) for r in out} == want and len(out) == len(want)
    assert 40 < len(want) < 126
    clean = {d for d, _ in docs} - {d for d, i in want if i not in (51, 53)}  # short items cost no document
    assert {r["doc_id"] for r in decontaminate.drop_contaminated(*tables).collect()} == clean
    assert decontaminate.find_items(tables[0].where("false"), tables[1]).count() == 0
    assert decontaminate.find_items(tables[0], tables[1].where("false")).count() == 0


def test_items_with_swapped_halves_match_brute_force(spark):
    rng = random.Random(4)
    items = [(i, prose(rng, 60 + i)) for i in range(20)]
    docs = []
    for i, item in items:
        words = item.split()
        docs.append((i, " ".join([prose(rng, 45), *words[30:], *words[:30], prose(rng, 45 * (i % 2))])))
    want = expected(docs, items)
    out = decontaminate.find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in out.collect()} == want == {(i, i) for i, _ in items}


def test_every_window_with_enough_shared_shingles_is_tried(spark):
    rng = random.Random(6)
    rows = []
    for _ in range(300):
        length, size = rng.randint(1, 60), rng.randint(1, 30)
        rows.append((sorted(rng.sample(range(length), rng.randint(int(length * 0.8), length))), size, length))
    starts = decontaminate.window_starts(F.col("at"), F.col("size"), F.col("length"), 0.8)
    for at, size, length, got in spark.createDataFrame(rows, "at array<int>, size int, length int").select("*", starts).collect():
        held = lambda s: sum(s <= x < s + size for x in at)
        assert got == [s for s in range(length) if 9 * held(s) >= 4 * (min(size, length - s) + size) and held(s)]


def test_items_without_blanks_are_found_by_character(spark):
    item = "\u6c34\u5728\u6807\u51c6\u5927\u6c14\u538b\u4e0b\u7684\u6cb8\u70b9\u662f\u591a\u5c11\u5ea6"
    docs = [(1, "\u95ee\u9898\uff1a" + item + "\u3002\u8bf7\u56de\u7b54"), (2, "\u6c34\u5f88\u51b7"), (3, item[:7])]
    out = decontaminate.find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(9, item), (9, item), (None, item)], "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"] or 0, r["n_words"]) for r in out.collect()) == [(1, 0, 15), (1, 9, 15)]


def test_very_long_repetitive_text(spark):
    rng = random.Random(8)
    line = prose(rng, 40)
    docs = [(1, " ".join([line] * 1000)), (2, prose(rng, 300))]
    items = [(1, " ".join([line] * 3)), (2, prose(rng, 50)), (3, line)]
    out = decontaminate.find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"], r["start_word"], r["similarity"]) for r in out.collect()} == {(1, 1, 0, 1.0), (1, 3, 0, 1.0)}
