import hashlib
import random

import pytest
from pyspark.sql import functions as F

from fleetframe.llm import merkle
from tests.llm.rows import SCHEMA, documents


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def slow_tree(leaves):
    """The root, and for every leaf its siblings from left to right, level by level."""
    nodes, proofs, under = list(leaves), [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    proofs[leaf] += [nodes[k] for k in run if k != i]
        under = [[leaf for i in run for leaf in under[i]] for run in runs]
        nodes = [sha(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def check(spark, rows):
    """``rows`` of source, id and leaf, against trees built in memory."""
    table = spark.createDataFrame(rows, "source string, doc_id long, leaf string").withColumn("root", F.lit("taken"))
    out = merkle.manifest(table).withColumn("again", merkle.root_from_proof(F.col("leaf"), F.col("proof"))).collect()
    first = lambda x: (x is not None, x if x is not None else 0)
    trees = {}
    for source, doc_id, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), first(r[1]), r[2])):
        trees.setdefault(source, []).append((doc_id, leaf))
    roots = {s: slow_tree([x for _, x in own]) for s, own in trees.items()}
    root, above = slow_tree([r for r, _ in roots.values()])
    want = [(str(s), str(doc_id), leaf, roots[s][0], root, "".join(roots[s][1][i] + up))
            for (s, own), up in zip(trees.items(), above, strict=True) for i, (doc_id, leaf) in enumerate(own)]
    got = [(str(r["source"]), str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], "".join(s["before"] + s["after"] for s in r["proof"])) for r in out]
    assert sorted(got) == sorted(want)
    assert all(r["again"] == root for r in out)


@pytest.mark.parametrize("levels", [1, 2, 5])
def test_trees_and_proofs_match_brute_force(spark, monkeypatch, levels):
    """Sources of many sizes, one with most rows, with missing and repeated ids."""
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "SUBTREE", 3 ** levels)
    rng = random.Random(levels)
    rows = [(None if n == 4 else f"é{n}", rng.choice([None, i, i, i // 2]), sha(str(rng.random()))) for n in (1, 2, 3, 4, 9, 10, 27, 28, 600) for i in range(n)]
    check(spark, [*rows, rows[30], rows[30]])


def test_one_document_and_none(spark):
    check(spark, [("a", 1, sha("x"))])
    assert merkle.manifest(spark.createDataFrame([], "source string, doc_id long, leaf string")).count() == 0


def test_leaf_digest_tells_nulls_and_lengths(spark):
    rows = [r for r in documents() if r[0] != 12]
    table = spark.createDataFrame(rows, SCHEMA).select("*", merkle.leaf_digest(*(F.col(c) for c in ("doc_id", "text", "source"))).alias("leaf"))
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    assert all(r["leaf"] == sha(part(r["doc_id"]), part(r["text"]), part(r["source"])) for r in table.collect())
