import hashlib
from collections import defaultdict

import numpy as np
import pytest

from fleetframe.llm import line_dedup, perfect_hash
from tests.llm.rows import SCHEMA, documents

BLANKS = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def expected(rows):
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            for line in (text or "").split("\n"):
                holders[key(line)].add(doc_id)
    out = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(key(x)) < 10 or doc_id == min(holders[key(x)])]
        out.append((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("requests", [1_000_000, 3])
def test_matches_brute_force(spark, tmp_path, monkeypatch, requests):
    monkeypatch.setattr(line_dedup, "TASK_REQUESTS", requests)
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 3 * requests)
    rows = documents()
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(map(tuple, line_dedup.line_dedup_digest(spark, str(tmp_path)).collect()), key=str) == expected(rows)


def test_whole_table_matches_brute_force(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, line_dedup.line_dedup_digest(spark, odd_dir).collect()), key=str) == expected(rows)


def test_other_columns_stay_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a shared line here", [1], 5), (2, "a shared line here", None, None)],
                                 "doc_id long, text string, drops array<int>, n_lines int")
    out = {r["doc_id"]: r for r in line_dedup.drop_shared_lines(docs).collect()}
    assert (out[1]["text"], out[1]["drops"], out[2]["text"], out[2]["n_dropped"]) == ("a shared line here", [1], "", 1)
    assert line_dedup.drop_shared_lines(docs.where("false")).count() == 0


def test_perfect_hash_fills_all_slots():
    keys = np.random.default_rng(1).integers(0, 2**63, (2, 5000)).astype(np.uint64)
    sizes, bits = perfect_hash.build(*keys)
    assert sorted(perfect_hash.slots(sizes, bits, *keys)) == list(range(5000))
    assert perfect_hash.build(keys[0][:0], keys[1][:0]) == ([], b"")
