"""Remove passages that an earlier document holds already.

A text is cut into sentences, and sentences of more than MAX_SENTENCE words are cut
further at words chosen by their hash, so that equal passages are cut alike wherever
they stand.  The shortest runs of at least two sentences and MIN_WORDS words are hashed,
one from every sentence on and one up to every sentence, so that a repeated passage is
covered from its first sentence to its last.  A run found in several documents stays in the one with the
smallest ``doc_id``, a run repeated within a document stays in its first place, and
sentences covered by any other repeated run are removed.  The lengths are chosen so that
a shared passage of over 50 words holds a whole run, with or without full stops.

Runs are shuffled once.  A run found everywhere is one row for each batch of documents, which
lists those that hold it.

Defined results: a null text has no sentences; rows that repeat a ``doc_id`` count as one
document; rows without a ``doc_id`` lose only what they repeat themselves.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetframe.llm.frames import pieces, spare_name
from fleetframe.session import read_table

MAX_SENTENCE = 16
CUT_WINDOW = 12
MIN_WORDS = 20
SENTENCE = re.compile(r"[^.!?\n]+(?:[.!?\n]+(?=\s|$)|[.!?]+|$|\n+)\s*|[.!?\n]+\s*")


def _cut(words: list[bytes]) -> list[int]:
    """Where to cut a long sentence: before the word with the smallest hash of every CUT_WINDOW words."""
    hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    least = np.lib.stride_tricks.sliding_window_view(hashes[::-1], CUT_WINDOW).argmin(axis=1)
    return sorted({len(words) - 1 - int(i) for i in np.arange(len(least)) + least} - {0})


def sentences(text: str) -> list[tuple[str, list[bytes]]]:
    """Pieces that add up to ``text``, each with its words in lower case."""
    out = []
    for m in SENTENCE.finditer(text):
        piece = m[0]
        words = piece.encode().lower().split()
        if len(words) <= MAX_SENTENCE:
            out.append((piece, words))
            continue
        parts = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+", piece)
        parts[-1] += piece[sum(map(len, parts)):]
        edges = [0, *_cut(words), len(words)]
        out += [("".join(parts[a:b]), words[a:b]) for a, b in zip(edges, edges[1:], strict=False)]
    return out


def runs(found: list[tuple[str, list[bytes]]]) -> list[tuple[int, int, bytes]]:
    """(first sentence, end, 128-bit hash) of the shortest run from every sentence with words on, and of the shortest up to it."""
    full = [i for i, (_, words) in enumerate(found) if words]
    sizes = [len(found[i][1]) for i in full]
    lines = [b" ".join(found[i][1]) for i in full]
    run = lambda k, end: (full[k], full[end - 1] + 1, xxhash.xxh3_128_digest(b" ".join(lines[k:end])))
    out, end, held = [], 0, 0
    for k in range(len(full)):
        before = end
        while end < len(full) and (held < MIN_WORDS or end - k < 2):
            held += sizes[end]
            end += 1
        enough = held >= MIN_WORDS and end - k >= 2
        if out:  # up to the sentences that this run passes over, the shortest run starts one sentence earlier
            out += [run(k - 1, e) for e in range(before + 1, end if enough else len(full) + 1)]
        if not enough:
            break
        out.append(run(k, end))
        held -= sizes[k]
    return out


def _hashes(docs: DataFrame) -> DataFrame:
    """A row (high, low, least, others) for each distinct run of a batch of documents, with the smallest ``doc_id`` and the others that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b, "text", 8 << 20)):
            found, counts = [], []
            for text in batch.column("text"):
                own = {h for _, _, h in runs(sentences(text.as_py() or ""))}
                found.extend(own)
                counts.append(len(own))
            high, low = np.frombuffer(b"".join(found), "<i8").reshape(-1, 2).T
            ids = np.repeat(batch.column("doc_id").to_numpy(), counts)
            order = np.lexsort((ids, low, high))
            high, low, ids = high[order], low[order], ids[order]
            new = np.concatenate([[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])[:len(high)]
            others = pa.ListArray.from_arrays(np.append(np.cumsum(~new)[new], (~new).sum()).astype(np.int32), ids[~new])
            yield pa.RecordBatch.from_arrays([pa.array(high[new]), pa.array(low[new]), pa.array(ids[new]), others], names=["high", "low", "least", "others"])

    return docs.where("doc_id is not null").mapInArrow(run, "high long, low long, least long, others array<long>")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (integer ``doc_id``, ``text``, any other columns) without repeated
    passages, and three more columns: ``n_sentences`` before, ``n_removed``, and
    ``kept_in``, the documents that hold the removed passages.  Columns of ``docs``
    with those names are replaced."""
    docs = docs.drop("n_sentences", "n_removed", "kept_in")
    name = spare_name(docs, "gone")
    first = F.min("least").over(Window.partitionBy("high", "low"))
    later = F.explode(F.filter(F.concat(F.array("least"), "others"), lambda doc_id: doc_id > F.col("first")))
    gone = (_hashes(docs.select(F.col("doc_id").cast("long"), "text")).withColumn("first", first).select("high", "first", later.alias("doc_id"))
            .groupBy("doc_id").agg(F.collect_set(F.struct("high", "first")).alias(name)))
    columns = docs.columns

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b, "text", 4 << 20)):
            texts, totals, removed, kept_in = [], [], [], []
            for text, drop in zip(batch.column("text"), batch.column(name), strict=True):
                text = text.as_py()
                found = sentences(text or "")
                elsewhere = {x["high"]: x["first"] for x in drop.as_py() or ()}
                seen, covered, holders = set(), set(), set()
                for start, end, digest in runs(found):
                    high = int.from_bytes(digest[:8], "little", signed=True)
                    if high in elsewhere or digest in seen:
                        covered.update(range(start, end))
                        holders.add(elsewhere.get(high))
                    seen.add(digest)
                texts.append("".join(p for i, (p, _) in enumerate(found) if i not in covered) if covered else text)
                totals.append(len(found))
                removed.append(len(covered))
                kept_in.append(sorted(holders - {None}))
            yield pa.RecordBatch.from_pydict(
                {n: batch.column(n) for n in columns}
                | {"text": pa.array(texts, pa.string()), "n_sentences": pa.array(totals, pa.int64()),
                   "n_removed": pa.array(removed, pa.int64()), "kept_in": pa.array(kept_in, pa.list_(pa.int64()))})

    schema = docs.withColumns({"n_sentences": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long"),
                               "kept_in": F.array().cast("array<long>")}).schema
    return docs.join(gone, "doc_id", "left").select(*columns, name).mapInArrow(apply, schema)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that lose passages held by an earlier document or by
    themselves: which documents keep those passages, and the text that is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs).where("n_removed > 0").select("doc_id", "kept_in", "n_sentences", "n_removed", F.col("text").alias("kept_text"))
