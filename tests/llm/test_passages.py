import random

from fleetframe.llm import passages
from tests.llm.rows import SCHEMA, documents


def prose(rng, n, dots=True):
    out = ["".join(rng.choice(["ta", "ri", "mo", "né", "sul", "k"]) for _ in range(rng.randint(2, 6))) for _ in range(n)]
    return " ".join(w + ("." if dots and rng.random() < 0.12 else "") for w in out)


def test_sentences_add_up_to_the_text():
    for _, text, *_ in documents():
        found = passages.sentences(text or "")
        assert "".join(p for p, _ in found) == (text or "")
        assert [w for _, words in found for w in words] == (text or "").encode().lower().split()
        assert all(len(words) <= passages.MAX_SENTENCE for _, words in found)


def test_shared_passages_go_and_other_text_stays(spark):
    """Passages of 51 words inside other sentences, with and without full stops."""
    rng = random.Random(7)
    rows, own = [], {}
    for i in range(40):
        passage = prose(rng, 51, dots=i % 2 == 0)
        for k in range(3):
            own[3 * i + k] = prose(rng, 60), prose(rng, 60)
            rows.append((3 * i + k, f"{own[3 * i + k][0]} {passage} {own[3 * i + k][1]}", "en", "s", 1))
    rows += [(1000 + i, prose(rng, 200), "en", "s", 1) for i in range(40)]
    out = {r["doc_id"]: r for r in passages.drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all((out[i]["n_removed"] > 0) == (i < 1000 and i % 3 > 0) for i in out)
    assert all(i - i % 3 in out[i]["kept_in"] for i in out if out[i]["n_removed"])
    for i, text, *_ in rows:
        if i >= 1000 or i % 3 == 0:
            assert out[i]["text"] == text
        else:
            lost = len(text.split()) - len(out[i]["text"].split())
            assert passages.MIN_WORDS <= lost <= 53  # the words beside two copies can be equal by chance
            assert out[i]["text"].startswith(own[i][0][:200]) and out[i]["text"].endswith(own[i][1][-200:])


def test_odd_rows(spark, odd_dir):
    docs = spark.createDataFrame(documents(), SCHEMA)
    out = passages.drop_repeated_passages(docs).collect()
    assert len(out) == docs.count() and all(r["n_removed"] == 0 for r in out if r["text"] is None)
    assert passages.drop_repeated_passages(docs.where("false")).count() == 0
    assert passages.repeated_passages(spark, odd_dir).count() > 0


def test_exact_copies_lose_all_their_sentences(spark):
    rng = random.Random(8)
    rows = []
    for i, sizes in enumerate([(10, 15, 15, 5, 6), (12, 8, 11), (11, 5, 11), *([rng.randint(1, 16) for _ in range(rng.randint(20, 40))] for _ in range(40))]):
        text = " ".join(prose(rng, n, dots=False) + "." for n in sizes)
        rows += [(2 * i, text), (2 * i + 1, text)]
    for r in passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert r["text"] == ("" if r["doc_id"] % 2 else dict(rows)[r["doc_id"]])


def slow_runs(found):
    """Every run of two sentences and MIN_WORDS words or more that none of the same start, or of the same end, is shorter than."""
    full = [i for i, (_, words) in enumerate(found) if words]
    enough = [(a, b) for a in range(len(full)) for b in range(a + 2, len(full) + 1) if sum(len(found[i][1]) for i in full[a:b]) >= passages.MIN_WORDS]
    shortest = {min((b - a, a, b) for a, b in enough if a == x) for x in {a for a, _ in enough}} | {min((b - a, a, b) for a, b in enough if b == x) for x in {b for _, b in enough}}
    return [(full[a], full[b - 1] + 1, b" ".join(w for i in full[a:b] for w in found[i][1])) for _, a, b in sorted(shortest, key=lambda r: r[1:])]


def test_runs_first_places_and_overlaps_match_brute_force(spark):
    """Documents put together from a few sentences, so that runs repeat, overlap and stand in very many documents."""
    rng = random.Random(12)
    pool = [prose(rng, rng.randint(1, 14), dots=False) + rng.choice([". ", "! ", "\n"]) for _ in range(25)]
    rows = [(i // 2 if i % 50 == 1 else i, "".join(rng.choices(pool, k=rng.randint(0, 12)) + [prose(rng, 5, dots=False)])) for i in range(300)]
    rows += [(1000 + i, pool[0] + "".join(pool[:8])) for i in range(300)]
    first = {}
    for i, text in rows:
        for _, _, run in slow_runs(passages.sentences(text)):
            first[run] = min(first.get(run, i), i)
    want = []
    for i, text in rows:
        found, seen, covered = passages.sentences(text), set(), set()
        for start, end, run in slow_runs(found):
            if first[run] < i or run in seen:
                covered.update(range(start, end))
            seen.add(run)
        want.append((i, "".join(p for k, (p, _) in enumerate(found) if k not in covered), len(covered)))
    out = passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert sorted((r["doc_id"], r["text"], r["n_removed"]) for r in out.collect()) == sorted(want)
