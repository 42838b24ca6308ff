"""Remove lines that several documents share, keeping each in one document.

A line's key is the line without white space at its ends and with A-Z in lower
case.  Keys are hashed to 128 bits.  The hashes found in two or more documents
are split into shards; a shard holds a minimal perfect hash and, by slot, arrays
of fingerprints (the half of the hash that does not choose the shard), of
document counts and of the first document.  Documents send their line hashes to
the shards and probe the arrays, so no two sets of lines are ever joined.

Skew: a very common line is one row after partial aggregation when counted.
When probed, a shard with many requests is copied to several tasks which share
the requests between them.

Defined results: a null text counts as one empty line; keys shorter than the
limit are never removed; rows that repeat a ``doc_id`` count as one document and
lose the same lines; rows without a ``doc_id`` stay whole and are not counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.llm import perfect_hash
from fleetframe.llm.frames import pieces, spare_name, stored
from fleetframe.session import read_table

BLANKS = " \t\n\x0b\x0c\r"

#: Lines in a shard's index, and requests that one task answers, at most.
SHARD_LINES = 250_000
TASK_REQUESTS = 500_000


def line_hashes(lines: list[str], min_chars: int) -> list[bytes | None]:
    """The 128-bit hash of each line's key, None for keys below ``min_chars`` code points."""
    keys = (line.strip(BLANKS) for line in lines)
    return [xxhash.xxh3_128_digest(k.encode().lower()) if len(k) >= min_chars else None for k in keys]


def _hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """A row (doc_id, high, low) for each document and distinct line key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b, "text")):
            found, counts = [], []
            for text in batch.column("text"):
                own = set(line_hashes((text.as_py() or "").split("\n"), min_chars)) - {None}
                found.extend(own)
                counts.append(len(own))
            halves = np.frombuffer(b"".join(found), "<i8").reshape(-1, 2)
            ids = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(counts)), counts)))
            yield pa.RecordBatch.from_arrays([ids, pa.array(halves[:, 0]), pa.array(halves[:, 1])],
                                             names=["doc_id", "high", "low"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.where("doc_id is not null").mapInArrow(run, f"doc_id {kind}, high long, low long")


def build_index(hashes: DataFrame) -> DataFrame:
    """One row per shard: perfect hash, fingerprint, count and first-document
    arrays of the lines that two or more documents hold, and ``slices``, the
    number of tasks that its requests need."""
    shared = stored(
        hashes.groupBy("high", "low")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first < last").drop("last"), "line-counts")
    shards = max(shared.count() // SHARD_LINES, hashes.count() // TASK_REQUESTS) + 1

    def index(key: tuple, lines: pd.DataFrame) -> pd.DataFrame:
        high, low = lines["high"].to_numpy().view(np.uint64), lines["low"].to_numpy().view(np.uint64)
        sizes, bits = perfect_hash.build(high, low)
        order = np.argsort(perfect_hash.slots(sizes, bits, high, low))
        arrays = [lines[c].to_numpy().astype("<i8")[order] for c in ("low", "n", "first")]
        return pd.DataFrame([[key[0], sizes, bits, *(a.tobytes() for a in arrays),
                              int(lines["n"].sum()) // TASK_REQUESTS + 1]])

    built = shared.withColumn("shard", F.pmod("high", F.lit(shards))).groupBy("shard").applyInPandas(
        index, "shard long, sizes array<long>, bits binary, fingerprints binary, counts binary, firsts binary, slices int")
    return stored(built.withColumn("shards", F.lit(shards)), "line-index")


def probe(hashes: DataFrame, index: DataFrame) -> DataFrame:
    """The requests (doc_id, high) whose line stays in an earlier document."""
    shards = index.agg(F.max("shards")).first()[0] or 1
    slices = index.select("shard", "slices")
    requests = (hashes.withColumn("shard", F.pmod("high", F.lit(shards))).join(slices, "shard")
                .withColumn("slice", F.pmod(F.xxhash64("doc_id", "low"), "slices").cast("int")).drop("slices"))
    copies = index.withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))

    def answer(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or shard.empty:
            return asked[["doc_id", "high"]]
        row = shard.iloc[0]
        high, low = asked["high"].to_numpy().view(np.uint64), asked["low"].to_numpy()
        slot = perfect_hash.slots(list(row["sizes"]), row["bits"], high, low.view(np.uint64))
        known = (slot >= 0) & (np.frombuffer(row["fingerprints"], "<i8")[slot] == low)
        shared = np.frombuffer(row["counts"], "<i8")[slot] >= 2
        later = np.frombuffer(row["firsts"], "<i8")[slot] != asked["doc_id"].to_numpy()
        return asked.loc[known & shared & later, ["doc_id", "high"]]

    return (requests.groupBy("shard", "slice").cogroup(copies.groupBy("shard", "slice"))
            .applyInPandas(answer, "doc_id long, high long"))


def drop_shared_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` (integer ``doc_id``, ``text``, any other columns) with shared
    lines removed from every document but the one with the smallest ``doc_id``,
    and two more columns: ``n_lines`` before and ``n_dropped``.

    Columns of ``docs`` with those two names are replaced."""
    docs = docs.drop("n_lines", "n_dropped")
    hashes = stored(_hashes(docs.select(F.col("doc_id").cast("long"), "text"), min_chars), "line-hashes")
    drops = spare_name(docs, "drops")
    gone = (probe(hashes, build_index(hashes)).groupBy("doc_id").agg(F.collect_set("high").alias(drops)))
    names = [*docs.columns, drops]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b, "text")):
            texts, lengths, dropped = [], [], []
            for text, high in zip(batch.column("text"), batch.column(drops), strict=True):
                text, high = text.as_py(), high.as_py()
                lines = (text or "").split("\n")
                lengths.append(len(lines))
                if high:
                    high = set(high)
                    kept = [line for line, h in zip(lines, line_hashes(lines, min_chars), strict=True)
                            if h is None or int.from_bytes(h[:8], "little", signed=True) not in high]
                    text = "\n".join(kept)
                    dropped.append(len(lines) - len(kept))
                else:
                    dropped.append(0)
                texts.append(text)
            columns = {n: batch.column(n) for n in names[:-1]} | {"text": pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_pydict(
                columns | {"n_lines": pa.array(lengths, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())})

    joined = docs.join(gone, "doc_id", "left").select(*names)
    schema = docs.withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema
    return joined.mapInArrow(apply, schema)


def line_dedup_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines of at least 10 characters that several documents share, and
    report per document its lines, the lines dropped and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
