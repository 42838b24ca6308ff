"""All credentials here are made up for the tests."""

import hashlib
import random
import re

from fleetframe.llm import credentials
from tests.llm.rows import SCHEMA, documents

KINDS = ["assign", "access", "hex"]
PATTERNS = [re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
            re.compile("(AKIA[A-Z0-9]+)"), re.compile("([0-9a-f]+)")]
TEXTS = ["token=secret:abcdefghi", "password = 'hunter2hunter2' and API_KEY:\"abc\" apikey=12345678é", "AKIA AKIAABCD AKIAQWERTYUIOPAS12 é AKIAAKIAAKIAAKIA1",
         "é😀 deadbeef" * 8 + " 0123456789abcdef0123456789abcdef0", "x" * 3000 + "\nsecret: 0123456789abcdef0123456789abcdef\n" * 40, "ſecret=12345678 TOKEN==========="]
KEY = "Ab3" * 13 + "Z"


def expected(text):
    found = []
    for k, pattern in enumerate(PATTERNS):
        for m in pattern.finditer(text or ""):
            if len(m[1]) >= (8, 16, 32)[k]:
                found.append((m.start(), k, m.end()))
    told = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))
    return (*(sum(x[1] == k for x in found) for k in range(3)), hashlib.sha256(told.encode()).hexdigest())


def check(spark, folder, rows):
    got = sorted((tuple(r)[:5] for r in credentials.credential_spans(spark, folder).collect()), key=str)
    assert got == sorted(((r[0], *expected(r[1])) for r in rows), key=str)


def test_strong_kinds_match_brute_force(spark, tmp_path, odd_dir):
    rows = documents() + [(900 + i, t, "en", "s", 1) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    check(spark, str(tmp_path), rows)
    check(spark, odd_dir, spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect())


def test_weak_parts_need_their_complement_in_scope(spark):
    texts = {1: f"{KEY} alone", 2: f"AKIAQWERTYUIOPAS12 {KEY}", 3: "AKIAQWERTYUIOPAS12 " + "word " * 200 + KEY, 4: "user=anna at https://db.example.com/x",
             5: "user=anna password=abcdefgh1 at https://db.example.com/x", 6: f"{KEY} " + "w " * 190 + "login: anna"}
    out = credentials.find_credentials(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    kinds = {r["doc_id"]: [credentials.KINDS[p["kind"]][0] for p in r["linked"]] for r in out.collect()}
    assert kinds == {1: [], 2: ["key"], 3: [], 4: [], 5: ["user", "endpoint"], 6: ["key", "user"]}
    assert credentials.find_credentials(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_parts_and_cell_borders_match_brute_force(spark):
    rng = random.Random(3)
    place = lambda: (a := rng.choice([rng.randrange(3000), 400 * rng.randrange(8) + rng.randint(-1, 1) + 1]), a + rng.choice([3, 40, 399, 400, 401, 900, 1500]))
    parts = [(0, 0, 900), (1, 390, 450), (2, 0, 1500)] + [(r, *place()) for r in range(3, 300)]
    others = [(0, 950, 970), (1, 840, 860), (2, 1200, 1240)] + [(r, *place()) for r in range(3, 300)]
    frames = [spark.createDataFrame(x, "row long, start long, end long") for x in (parts, others)]
    want = [p for p, o in zip(parts, others, strict=True) if o[1] - p[2] <= 400 and p[1] - o[2] <= 400]
    assert sorted(map(tuple, credentials.near(*frames, 400).collect())) == want and 100 < len(want) < 290


def test_long_address_is_linked_to_parts_behind_it(spark):
    text = f"https://files.example.com/{'a-' * 440} login: anna password=abcdefgh1"
    out = credentials.find_credentials(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [credentials.KINDS[p["kind"]][0] for p in out["linked"]] == ["endpoint", "user"]
