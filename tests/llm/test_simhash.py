import re

import numpy as np
import xxhash

from fleetframe.llm import simhash
from tests.llm.rows import SCHEMA, documents


def slow_print(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(w[i:i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(ids, prints, distance=3):
    """Smallest id reachable, by comparing all pairs."""
    label = list(range(len(ids)))
    prints = np.array(prints, np.uint64)
    for i in range(len(ids)):
        for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= distance):
            a, b = label[i], label[j]
            if a != b:
                label = [min(a, b) if x in (a, b) else x for x in label]
    least = {}
    for i, x in zip(ids, label, strict=True):
        if i is not None:
            least[x] = min(least.get(x, i), i)
    return [least.get(x) for x in label]


def check(spark, folder, rows):
    prints = [slow_print(r[1]) for r in rows]
    want = sorted(((r[0], f"{p:016x}", g) for r, p, g in zip(rows, prints, groups([r[0] for r in rows], prints), strict=True)), key=str)
    assert sorted(map(tuple, simhash.simhash_groups(spark, folder).collect()), key=str) == want


def test_matches_brute_force(spark, tmp_path):
    rows = documents()
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    check(spark, str(tmp_path), rows)


def test_whole_table_matches_brute_force(spark, odd_dir):
    check(spark, odd_dir, [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()])


def test_links_chains_and_large_groups(spark):
    """Chains three bits apart and a cloud of fingerprints around one centre, at several distances."""
    rng = np.random.default_rng(3)
    chain = np.bitwise_xor.accumulate(np.concatenate([[9 << 40], [sum(1 << b for b in rng.choice(63, 3, False)) for _ in range(60)]]))
    cloud = [int(7 << 50) ^ sum(1 << int(b) for b in rng.choice(20, rng.integers(0, 4), False)) for _ in range(300)]
    prints = [int(x) for x in chain] + cloud + [int(x) for x in rng.integers(0, 2**62, 100)]
    ids = list(range(len(prints)))
    table = spark.createDataFrame(list(zip(ids, prints, strict=True)), "doc_id long, fingerprint long")
    for distance in (0, 1, 2, 3, 4):
        got = {r["doc_id"]: r["component_id"] for r in simhash.near_groups(table, distance).collect()}
        assert [got[i] for i in ids] == groups(ids, prints, distance)


def test_keeps_one_document_of_each_group(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("n_chars", "fingerprint")
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    prints = [slow_print(r[1]) for r in rows]
    ids = [r[0] for r in rows]
    least = dict(zip(groups(range(len(ids)), prints), groups(ids, prints), strict=True))  # by group, as ids repeat
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(least.values())
    assert simhash.keep_one_per_group(docs.where("false")).count() == 0
