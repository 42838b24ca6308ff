import random
import re
from collections import Counter

from fleetframe.llm import quality
from tests.llm.rows import SCHEMA, documents, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    w = WORD.findall(text)
    windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
    often = Counter(windows)
    covered = {j for i, x in enumerate(windows) if often[x] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered),
            len(w) < 20 or 100 * len(covered) > 30 * len(w))


def check(spark, folder, rows):
    got = sorted((tuple(r)[:7] for r in quality.document_quality(spark, folder).collect()), key=str)
    assert got == sorted(((r[0], *expected(r[1])) for r in rows), key=str)


def test_measures_match_brute_force(spark, tmp_path, odd_dir):
    rows = documents()
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    check(spark, str(tmp_path), rows)
    check(spark, odd_dir, spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect())


def test_boilerplate_depletes_but_copies_do_not(spark):
    """Made-up host: 60 pages under one long banner, ten of them hardly anything else, and 60 copies of an article."""
    rng = random.Random(5)
    banner = words(rng, 40)
    pages = [(i, f"{banner} {i}\n{words(rng, 60 if i >= 10 else 3)}\n{words(rng, 4)}", "en", "h", 1) for i in range(60)]
    article = "\n".join(words(rng, 30) for _ in range(6))
    rows = pages + [(100 + i, article, "en", "h", 1) for i in range(60)] + [(500, None, "en", None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r["doc_id"]: r["kept"] for r in quality.judge(docs).collect()}
    assert sorted(i for i, ok in kept.items() if not ok) == [*range(10), 500]
    assert sorted(r["doc_id"] for r in quality.drop_poor_documents(docs).collect()) == sorted(i for i, ok in kept.items() if ok)
    assert quality.judge(docs.where("false")).count() == 0


def test_pages_with_many_shared_lines_are_depleted(spark):
    """Made-up host: pages of 20 equal menu lines and one own line; one page is spared, as nothing else holds the menu."""
    rng = random.Random(6)
    menu = "\n".join(words(rng, 3) for _ in range(20))
    rows = [(i, f"{menu}\n{words(rng, 5)}", "en", "h", 1) for i in range(200)]
    out = quality.judge(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(r["n_boilerplate"] == 60 for r in out) and sum(r["kept"] for r in out) == 1


def test_one_near_copy_is_spared_with_its_text(spark):
    """Made-up host: 50 near copies of an article, each with another last line, among 50 other pages."""
    rng = random.Random(7)
    article = "\n".join(words(rng, 30) for _ in range(6))
    rows = [(i, f"{article}\n{words(rng, 4)}", "en", "h", 1) for i in range(50)] + [(100 + i, words(rng, 60), "en", "h", 1) for i in range(50)]
    left = {r["doc_id"]: r["text"] for r in quality.drop_poor_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(left) == 51 and [t for i, t in left.items() if i < 100] == [t for i, t, *_ in rows if i in left and i < 100]


def test_copies_do_not_hide_boilerplate(spark):
    """Made-up host: 600 copies of an article and 400 other pages, 90 of them under a banner."""
    rng = random.Random(8)
    banner, article = words(rng, 10), words(rng, 60)
    rows = [(i, article, "en", "h", 1) for i in range(600)]
    rows += [(1000 + i, (banner + "\n") * (i < 90) + words(rng, 40), "en", "h", 1) for i in range(400)]
    out = quality.judge(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"] for r in out if r["n_boilerplate"]} == set(range(1000, 1090))


def test_boilerplate_lines_are_removed(spark, tmp_path):
    """Made-up host: pages with short menu lines and a page number."""
    rng = random.Random(9)
    own = {i: words(rng, 40) for i in range(60)}
    rows = [(i, f"Home\n{t}\n\n Page {i} of 60", "en", None, 1) for i, t in own.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    want = {i: f"{t}\n" for i, t in own.items()}
    assert {r["doc_id"]: r["clean_text"] for r in quality.document_quality(spark, str(tmp_path)).collect()} == want
    docs = quality.drop_poor_documents(spark.createDataFrame(rows, SCHEMA))
    assert {r["doc_id"]: r["text"] for r in docs.collect()} == want and docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
