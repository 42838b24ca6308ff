"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint is the bitwise majority of the hashes of all word shingles.
Candidates meet in the middle: every distinct fingerprint emits all variants
within half the allowed distance, and two fingerprints within an even distance
share a variant.  For an odd distance the 64 bits are cut into blocks and the
variants leave out one block at a time; one of the differing bits lies in some
block, so the rest is even again.  Fingerprints that meet are compared bit by
bit.  Each task hands on a spanning forest of the links it found rather than all
pairs, and the groups are the connected components of those links.

Skew: equal texts have equal fingerprints and are one row from the start, so
groups of exact copies cost nothing.

Defined results: a text without words has fingerprint zero and is linked like any
other; rows without a ``doc_id`` belong to the group of their fingerprint but do not
name it; repeated rows fall into the same group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetframe.llm.components import connected_components, forest
from fleetframe.llm.frames import pieces, spare_name, stored
from fleetframe.session import read_table

SEED = 42
BLOCKS = 3


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text: lower-case words, shingles of ``shingle`` words
    (fewer words: all of them), unsigned XXH64 hashes, bits set in over half."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        hashes = np.array([xxhash.xxh64_intdigest(joined, SEED)], "<u8")
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - shingle + 1]
        spans = map(slice, starts.tolist(), ends[shingle - 1:].tolist())
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(SEED)),
                             "<u8", len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        some = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, name: str, shingle: int) -> DataFrame:
    """``docs`` with the fingerprint of its ``text`` as the long column ``name``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b, "text")):
            prints = [fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            yield batch.append_column(name, pa.array(prints, pa.int64()))

    return docs.mapInArrow(run, docs.withColumn(name, F.lit(0).cast("long")).schema)


def _masks(distance: int) -> list[tuple[int, int, list[int]]]:
    """(bits kept, mark, the bits to flip) for each set of variants."""
    if distance % 2 == 0:
        return [(2**64 - 1, 0, list(range(64)))]
    edges = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
    blocks = [range(a, b) for a, b in zip(edges, edges[1:], strict=False)]
    return [(2**64 - 1 - sum(1 << b for b in block), (i + 1) << block[0], [b for b in range(64) if b not in block])
            for i, block in enumerate(blocks)]


def _balls(prints: np.ndarray, distance: int) -> np.ndarray:
    """One row per fingerprint: all its variants within half the distance."""
    columns = []
    for kept, mark, bits in _masks(distance):
        flips = {0}
        for _ in range(distance // 2):
            flips |= {f ^ (1 << b) for f in flips for b in bits}
        masks = np.array(sorted(flips), np.uint64) | np.uint64(mark)
        columns.append((prints[:, None] & np.uint64(kept)) ^ masks[None, :])
    return np.concatenate(columns, axis=1)


def _links(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A forest of the fingerprints (uint64) within ``distance`` that share a key; ``keys`` is sorted."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.concatenate([starts, [len(keys)]]))
    run_end = np.repeat(starts + sizes, sizes)
    left = np.flatnonzero(np.repeat(sizes, sizes) > 1)
    found, step = [np.zeros((2, 0), np.int64)], 0
    while len(left):
        step += 1
        left = left[left + step < run_end[left]]
        a, b = prints[left], prints[left + step]
        near = (np.bitwise_count(a ^ b) <= distance) & (a != b)
        if near.any():
            found.append(np.stack([a[near], b[near]]).view(np.int64))
        if len(found) > 64:
            found = [np.stack(forest(*np.concatenate(found, axis=1)))]
    a, b = np.concatenate(found, axis=1)
    return forest(a, b) if len(a) else (a, b)


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``distance`` bits apart,
    for distinct fingerprints in the only column of ``prints``."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for at in range(0, len(own), 2000):
                balls = _balls(own[at:at + 2000], distance)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(balls.ravel().view(np.int64)),
                     pa.array(np.repeat(own[at:at + 2000], balls.shape[1]).view(np.int64))], names=["variant", "print"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = prints = np.zeros(0, np.uint64)

        def links(keys, prints):
            a, b = _links(keys, prints, distance)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy().view(np.uint64)])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            if len(keys):
                whole = np.searchsorted(keys.view(np.int64), keys.view(np.int64)[-1])  # the last key may go on
                if whole:
                    yield links(keys[:whole], prints[:whole])
                    keys, prints = keys[whole:], prints[whole:]
        if len(keys):
            yield links(keys, prints)

    return (prints.mapInArrow(emit, "variant long, print long").repartition("variant")
            .sortWithinPartitions("variant").mapInArrow(meet, "a long, b long"))


def near_groups(prints: DataFrame, distance: int) -> DataFrame:
    """The group of every row of ``prints`` (``doc_id``, ``fingerprint``):
    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints at
    most ``distance`` bits apart."""
    firsts = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    roots = connected_components(near_links(firsts.select("fingerprint"), distance))
    groups = (firsts.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    groups = groups.join(groups.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return prints.join(groups.select("fingerprint", "root", "component_id"), "fingerprint")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` without near-duplicates: of each group the row with the smallest
    ``doc_id`` stays; of rows that share it, one with the smallest fingerprint."""
    name, rank = spare_name(docs, "fingerprint"), spare_name(docs, "rank")
    marked = stored(with_fingerprint(docs, name, shingle), "simhash")
    groups = near_groups(marked.select("doc_id", F.col(name).alias("fingerprint")), distance)
    best = F.min(F.struct(F.isnull("doc_id"), "doc_id", "fingerprint")).alias("best")
    chosen = groups.groupBy("root").agg(best).select(F.col("best.doc_id").alias("id"), F.col("best.fingerprint").alias("print"))
    one = Window.partitionBy("doc_id", name).orderBy(F.lit(0))
    return (marked.join(chosen, marked["doc_id"].eqNullSafe(chosen["id"]) & (marked[name] == chosen["print"]), "left_semi")
            .withColumn(rank, F.row_number().over(one)).where(F.col(rank) == 1).select(*docs.columns))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash over three-word shingles differs in at most
    three bits: fingerprint in hex, and the smallest ``doc_id`` of the group."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    prints = stored(with_fingerprint(docs, "fingerprint", 3).drop("text"), "simhash")
    return near_groups(prints, 3).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
