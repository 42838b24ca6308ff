"""Score texts by a word model with deleted interpolation.

The probability of a word after another mixes three estimates: how often the pair
occurs among the pairs of the first word, how often the word occurs at all, and one
share for each known word and one for all unknown ones.  The mixture weights depend on
how frequent the first word is.  They are learned by expectation-maximisation on one training text
in TUNING, with the counts of all other training texts; the scores use the counts of both.

Counting and looking up pairs of words moves more rows than there are words, so documents
are packed into chunks.  A chunk sends each of its distinct words and pairs once, as arrays
dealt by hash; the totals come back as arrays in the same order.  No word is a hot key, as
even the most frequent one is a single entry per chunk, and all counts cover the whole
corpus.  A chunk is held as one number per word, so that a task needs little more than its texts.

Defined results: a null text is empty and consists of the end token only; a null
``doc_id`` counts as empty text when documents are held out; repeated rows count as often as
they occur and get equal scores; the three estimates weigh the same where no text tells better.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.llm.frames import pieces, stored
from fleetframe.session import read_table

END = b"\n"
CHUNK_BYTES = 12 << 20
#: Text per hash bucket; the distinct words and pairs of a bucket meet in one task.
BUCKET_BYTES = 8 << 20
#: One training text in so many tells the mixture weights; copies of a text go together.
TUNING = 8
TRAIN, TUNE, HELD_OUT = range(3)
ROUNDS = 200
LEAST = 1e-6


def _pack(values: np.ndarray) -> bytes:
    return len(values).to_bytes(8, "little") + pa.compress(values.astype("<i8").tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], 8 * size, codec="zstd", asbytes=True), "<i8") if size else np.zeros(0, np.int64)


def chunks(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``part``) packed: compressed texts of about CHUNK_BYTES with their ids and lengths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = {part: ([], [], 0) for part in (TRAIN, TUNE, HELD_OUT)}

        def row(part):
            ids, texts, size = waiting[part]
            waiting[part] = ([], [], 0)
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "ids": pa.array([ids], pa.list_(pa.int64())), "lengths": pa.array([list(map(len, texts))], pa.list_(pa.int64())),
                "size": pa.array([size]), "texts": pa.array([pa.compress(b"".join(texts), codec="zstd", asbytes=True) if size else b""])})

        for batch in (p for b in batches for p in pieces(b, "text", CHUNK_BYTES)):
            for doc_id, text, part in zip(*(batch.column(c) for c in ("doc_id", "text", "part")), strict=True):
                part, text = part.as_py(), (text.as_py() or "").encode()
                ids, texts, size = waiting[part]
                if texts and size + len(text) > CHUNK_BYTES:
                    yield row(part)
                    ids, texts, size = waiting[part]
                ids.append(doc_id.as_py())
                texts.append(text)
                waiting[part] = (ids, texts, size + len(text))
        yield from (row(part) for part in (TRAIN, TUNE, HELD_OUT) if waiting[part][1])

    packed = docs.mapInArrow(run, "part int, ids array<long>, lengths array<long>, size long, texts binary")
    return stored(packed.withColumn("chunk", F.monotonically_increasing_id()), "chunks")


class Tokens:
    """The tokens of a chunk as numbers into its distinct pairs (``first`` and ``second`` word), and the hashes of words and pairs, dealt into buckets."""

    def __init__(self, texts: bytes, lengths: list[int], buckets: int):
        whole = memoryview(pa.decompress(texts, int(sum(lengths)), codec="zstd", asbytes=True) if texts else b"")
        number, words, at = defaultdict(), [np.zeros(1, np.int32)], 0  # every text begins after an end
        number.default_factory = number.__len__
        number[END] = 0
        for length in lengths:
            own = bytes(whole[at:at + length]).lower().split()
            own.append(END)
            words.append(np.fromiter(map(number.__getitem__, own), np.int32, len(own)))
            at += length
        del whole
        self.sizes = [len(w) for w in words[1:]]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, number), np.uint64, len(number))
        del number
        word = np.concatenate(words)
        del words
        pairs, pair = np.unique(word[:-1] * np.int64(len(hashes)) + word[1:], return_inverse=True)
        del word
        self.pair = pair.astype(np.int32)
        self.first, self.second = (x.astype(np.int32) for x in np.divmod(pairs, len(hashes)))
        with np.errstate(over="ignore"):
            mixed = (hashes[self.first] * np.uint64(0x9E3779B97F4A7C15)) ^ (hashes[self.second] + np.uint64(0x632BE59BD9B4E019))
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            mixed ^= mixed >> np.uint64(32)
        self.keys = [hashes, mixed]
        self.orders = [np.argsort(k % np.uint64(buckets), kind="stable").astype(np.int32) for k in self.keys]
        self.ends = [np.searchsorted((k % np.uint64(buckets))[o], np.arange(buckets + 1, dtype=np.uint64)) for k, o in zip(self.keys, self.orders, strict=True)]

    def seen(self) -> list[np.ndarray]:
        """How often each word and each pair occurs."""
        pairs = np.bincount(self.pair, minlength=len(self.first))
        return [np.bincount(self.second, pairs, len(self.keys[0])).astype(np.int64), pairs]


def count_tokens(packed: DataFrame, buckets: int) -> DataFrame:
    """Totals over all training texts, for the words (kind 0) and pairs (kind 1) of every
    chunk: rows (chunk, kind, bucket, totals), with the totals over tuning texts alone (``tuned``) for chunks
    of such texts.  ``n_words`` and ``n_tokens`` of each bucket of words stand on one of its rows,
    and so do ``rest_words`` and ``rest_tokens``, which leave the tuning texts out."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            tokens, out, size = Tokens(row["texts"], row["lengths"], buckets), [], 0
            for kind, seen in enumerate(tokens.seen()):
                order, ends = tokens.orders[kind], tokens.ends[kind]
                for b, (s, e) in enumerate(zip(ends, ends[1:], strict=False)):
                    if e > s:
                        own = order[s:e]
                        out.append({"chunk": row["chunk"], "part": row["part"], "kind": kind, "bucket": b, "asked": tokens.keys[kind][own].tobytes(),
                                    "seen": _pack(seen[own] * (row["part"] != HELD_OUT))})
                        size += e - s
                    if size > 100_000:
                        yield pa.RecordBatch.from_pylist(out)
                        out, size = [], 0
            if out:
                yield pa.RecordBatch.from_pylist(out)

    def add(key: tuple, asked: pd.DataFrame) -> pd.DataFrame:
        keys = [np.frombuffer(x, "<i8") for x in asked["asked"]]
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        totals, tuned = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
        for own, part, seen in zip(np.split(at, cuts), asked["part"], asked["seen"], strict=True):
            found = _unpack(seen)
            totals[own] += found  # the keys of a chunk are distinct
            if part == TUNE:
                tuned[own] += found
        one = (key[0] == 0) * (np.arange(len(asked)) == 0)
        rest = totals - tuned
        return pd.DataFrame({
            "chunk": asked["chunk"], "kind": key[0], "bucket": key[1], "totals": [_pack(totals[x]) for x in np.split(at, cuts)],
            "tuned": [_pack(tuned[x]) if part == TUNE else b"" for x, part in zip(np.split(at, cuts), asked["part"], strict=True)],
            "n_words": one * int((totals > 0).sum()), "n_tokens": one * int(totals.sum()), "rest_words": one * int((rest > 0).sum()), "rest_tokens": one * int(rest.sum())})

    asked = packed.mapInArrow(ask, "chunk long, part long, kind long, bucket long, asked binary, seen binary")
    return stored(asked.groupBy("kind", "bucket").applyInPandas(
        add, "chunk long, kind long, bucket long, totals binary, tuned binary, n_words long, n_tokens long, rest_words long, rest_tokens long"), "token-counts")


def estimates(chunk: pd.DataFrame, counts: pd.DataFrame, buckets: int, n_words: int, n_tokens: int, rest: bool = False):
    """The tokens of a chunk; for each distinct pair the count of its second word, the frequency class of the
    first, and the three estimates.  ``rest``: leave the tuning texts out of the counts."""
    row = chunk.iloc[0]
    tokens = Tokens(row["texts"], list(row["lengths"]), buckets)
    totals = []
    for kind in (0, 1):
        own = counts[counts["kind"] == kind].sort_values("bucket")
        dealt = np.empty(len(tokens.keys[kind]), np.int64)
        dealt[tokens.orders[kind]] = np.concatenate([_unpack(x) for x in own["totals"]])
        if rest:
            dealt[tokens.orders[kind]] -= np.concatenate([_unpack(x) for x in own["tuned"]])
        totals.append(dealt)
    count, context = totals[0][tokens.second], totals[0][tokens.first]
    shares = np.stack([np.full(len(count), 1 / (n_words + 1)), count / max(n_tokens, 1), totals[1] / np.maximum(context, 1)])
    return row, tokens, count, np.frexp(context.astype(float))[1], shares


def learn_weights(cells: pd.DataFrame) -> dict[int, np.ndarray]:
    """Mixture weights by frequency class, by expectation-maximisation over the tokens
    of tuning texts: rows (class, word, pair, n), where word and pair are the two estimates
    relative to the first, as half steps of their binary logarithm (-1000 for none)."""

    def fit(cells: pd.DataFrame) -> np.ndarray:
        ratio = np.stack([np.ones(len(cells)), *(np.where(cells[c] > -1000, 2.0 ** (cells[c] / 2), 0) for c in ("word", "pair"))])
        n, weights = cells["n"].to_numpy(), np.full(3, 1 / 3)
        for _ in range(ROUNDS):
            part = weights[:, None] * ratio
            weights = (part / part.sum(axis=0) * n).sum(axis=1) / n.sum()
        weights = np.maximum(weights, LEAST)
        return weights / weights.sum()

    return {int(c): fit(own) for c, own in cells.groupby("class")} | {-1: fit(cells) if len(cells) else np.full(3, 1 / 3)}


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores of ``docs`` (integer ``doc_id``, ``text``, boolean ``held_out``): tokens, known
    tokens, tokens learned from, ``base_score`` by smoothed word counts alone and
    ``score`` by the mixture, both the log10 probability of the text."""
    tuning = F.pmod(F.xxhash64("text"), F.lit(TUNING)) == 0
    packed = chunks(docs.select("doc_id", "text", F.when(F.col("held_out"), HELD_OUT).when(tuning, TUNE).otherwise(TRAIN).alias("part")))
    buckets = int((packed.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES + 1)
    counts = count_tokens(packed, buckets)
    n_words, n_tokens, rest_words, rest_tokens = (int(x or 0) for x in counts.agg(*map(F.sum, ("n_words", "n_tokens", "rest_words", "rest_tokens"))).first())
    by_chunk = lambda df, *columns: df.groupBy("chunk").cogroup(counts.select("chunk", "kind", "bucket", "totals", *columns).groupBy("chunk"))

    def tally(chunk: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        if chunk.empty:
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("class", "word", "pair", "n")})
        _, tokens, _, context, shares = estimates(chunk, counts, buckets, rest_words, rest_tokens, rest=True)
        with np.errstate(divide="ignore"):
            steps = np.maximum(np.round(2 * np.log2(shares[1:] / shares[0])), -1000).astype(np.int64)
        cells = pd.DataFrame({"class": context.astype(np.int64), "word": steps[0], "pair": steps[1], "n": tokens.seen()[1]})
        return cells.groupby(["class", "word", "pair"], as_index=False)["n"].sum()

    cells = by_chunk(packed.where(F.col("part") == TUNE), "tuned").applyInPandas(tally, "class long, word long, pair long, n long")
    cells = cells.groupBy("class", "word", "pair").agg(F.sum("n").alias("n")).orderBy("class", "word", "pair").toPandas()
    weights = learn_weights(cells)  # the steps of a logarithm: some thousand rows for a corpus of any size
    table = np.stack([weights.get(c, weights[-1]) for c in range(65)])

    def score(chunk: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        row, tokens, count, context, shares = estimates(chunk, counts, buckets, n_words, n_tokens)
        starts = np.cumsum([0, *tokens.sizes[:-1]])
        total = lambda of_pair: np.add.reduceat(of_pair[tokens.pair], starts)
        return pd.DataFrame({
            "doc_id": pd.array(row["ids"], "Int64") if row["ids"] is not None else [], "held_out": bool(row["part"] == HELD_OUT), "n_tokens": tokens.sizes,
            "n_known": total((count > 0).astype(np.int64)), "train_tokens": n_tokens,
            "base_score": total(np.log10((count + 1) / (n_tokens + n_words + 1))), "score": total(np.log10(sum(table[context, i] * shares[i] for i in range(3))))})

    return by_chunk(packed).applyInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model of all documents but a seventh, which is held out."""
    docs = read_table(spark, folder, "documents")
    held = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    return score_texts(docs.select("doc_id", "text", held.alias("held_out")))
