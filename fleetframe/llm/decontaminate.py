"""Find benchmark items in documents, by SimHash over windows of an item's size.

Texts are compared as words without case and punctuation, in shingles of five.  A window
has as many words as the item.  It can reach the similarity asked for only if it holds
enough shingles of items of that size, in whatever order; every window that does is tried,
so an item whose parts have changed places is found as well.  Window and item get a SimHash in which a shingle weighs as often
as it occurs.  Fingerprints of windows and items of equal size are cut into blocks, one
more than the radius has bits: within the radius at least one block is equal, so a join on
blocks misses none.  The pairs within the radius are verified by the similarity of their
weighted shingles.

A window is only compared with the items whose shingles it holds.

Scripts without blanks between words (Chinese, Japanese, Thai and others) count every
character as a word.  An item of fewer than five words is one shingle, its whole sequence.
The SimHash of a single shingle is its hash, so such an item is found where the sequence stands.

The benchmark is a query set: its shingles are broadcast in blocks of bounded size, and
documents are read once for each.  Nothing groups documents by shingle, so a passage
that stands in very many documents is no hot key.

Defined results: null texts and texts without words match nothing; repeated rows and
repeated items are reported once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.llm.frames import let, plain_words, stored
from fleetframe.session import read_table

SHINGLE = 5
MIN_SIMILARITY = 0.8
#: Differing bits allowed between the fingerprints.  At a similarity of 0.8 a bit differs with
#: probability 0.15, about 10 of 64 bits with a deviation of 3; the radius is 3.6 deviations beyond.
RADIUS = 20
#: Shingles in one broadcast block of the benchmark, about 8 million bytes.
BLOCK_SHINGLES = 250_000
#: Starts of windows that are cut out of a text together, which bounds the memory for long repetitive texts.
SPAN = 1024
#: Characters of scripts that put no blanks between words: Thai, Lao, Burmese, Khmer, kana, Chinese characters.
UNSPACED = (r"[\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}"
            r"\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]")


def text_words(text: str) -> Column:
    """The words of column ``text``, with every character of an unspaced script as a word."""
    return plain_words(F.regexp_replace(text, UNSPACED, " $0 "))


def shingles(words: Column, length: int = SHINGLE) -> Column:
    """The hash of every run of ``length`` words, in order."""
    starts = lambda w: F.when(F.size(w) >= length, F.sequence(F.lit(1), F.size(w) - length + 1)).otherwise(F.array().cast("array<int>"))
    return let(words, lambda w: F.transform(starts(w), lambda i: F.xxhash64(F.slice(w, i, length))))


def simhash(hashes: Column) -> Column:
    """64 bits, each the majority over all ``hashes``, repeats included."""
    ones = lambda bit: F.size(F.filter(hashes, lambda h: F.call_function("getbit", h, bit) == 1))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda out, bit: F.when(
        2 * ones(bit) > F.size(hashes), out.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))).otherwise(out))


def blocks(fingerprint: Column) -> Column:
    """The fingerprint cut into RADIUS + 1 pieces."""
    edges = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*(F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << b - a) - 1)) for a, b in zip(edges, edges[1:], strict=False)))


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two arrays of shingle hashes, a shingle weighing as often as it occurs."""
    times = lambda hashes, x: F.size(F.filter(hashes, lambda h: h == x))
    both = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return let(both, lambda n: n / (F.size(a) + F.size(b) - n))


def window_starts(at: Column, size: Column, length: Column, min_similarity: float) -> Column:
    """Starts of all windows of ``size`` shingles that can be similar enough to an item of that size.

    ``at`` has the sorted places of the item shingles in a text of ``length`` shingles.  With
    c of them in a window of k shingles, the similarity is at most c / (k + size - c)."""
    share = min_similarity / (1 + min_similarity)
    need = F.ceil(2 * share * size - 1e-6).cast("int")
    between = lambda low, high: F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<int>"))

    def up_to(x: Column, i: Column) -> Column:
        """Starts after the place before ``x``, so that ``x`` is the first in the window."""
        low = F.coalesce(F.get(at, i - 1) + 1, F.lit(0))
        whole = F.greatest(low, F.coalesce(F.get(at, i + need - 1), length + size) - size + 1)
        cut_off = F.greatest(low, length - size + 1, F.ceil(length + size - (F.size(at) - i) / share - 1e-6).cast("int"))
        return F.concat(between(whole, F.least(x, length - size)), between(cut_off, x))

    return F.flatten(F.transform(at, up_to))


def lookup(places: DataFrame, index: DataFrame) -> DataFrame:
    """``places`` joined with ``index`` on ``shingle``; the index is broadcast in blocks of about BLOCK_SHINGLES rows."""
    blocks_needed = index.count() // BLOCK_SHINGLES + 1
    found = None
    for block in range(blocks_needed):
        part = index.where(F.pmod(F.xxhash64("shingle", "item"), F.lit(blocks_needed)) == block)
        some = places.join(F.broadcast(part), "shingle")
        found = some if found is None else found.union(some)
    return found


def windows(docs: DataFrame, items: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Places (doc_id, text_hash, item, words, start) of item-sized windows that hold enough shingles of the item."""
    index = items.select("item", "words", F.explode("hashes").alias("shingle")).distinct()
    places = docs.select("doc_id", "text_hash", F.size("hashes").alias("length"), F.posexplode_outer("hashes").alias("pos", "shingle"))
    held = lookup(places, index).groupBy("doc_id", "text_hash", "length", "item", "words").agg(F.sort_array(F.collect_set("pos")).alias("at"))
    starts = let(F.col("at"), lambda at: window_starts(at, F.col("words") - SHINGLE + 1, F.col("length"), min_similarity))
    return held.select("doc_id", "text_hash", "item", "words", F.explode(starts).alias("start"))


def by_document(places: DataFrame) -> DataFrame:
    """``places`` as one row per text (``id``, ``hash``), its starts grouped by item and span."""
    spans = places.groupBy("doc_id", "text_hash", "item", "words", F.expr(f"start div {SPAN}").cast("int").alias("span")).agg(F.collect_list("start").alias("starts"))
    return spans.groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).agg(F.collect_list(F.struct("item", "words", "span", "starts")).alias("spans"))


def cut_windows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The windows of :func:`by_document` with their shingles (``own``); of equal windows in a span the first stays.
    Texts are cut into spans first, and the spans into windows."""
    texts = docs.withColumn("text_hash", F.xxhash64("text"))
    near = texts.join(keys, texts["doc_id"].eqNullSafe(keys["id"]) & (texts["text_hash"] == keys["hash"]))
    cut = let(shingles(text_words("text")), lambda h: F.transform("spans", lambda s: F.struct(
        s["item"].alias("item"), s["words"].alias("words"), s["span"].alias("span"), s["starts"].alias("starts"),
        F.slice(h, s["span"] * SPAN + 1, s["words"] + SPAN).alias("part"))))
    pieces = near.select("doc_id", "text_hash", F.explode(cut).alias("c")).select("doc_id", "text_hash", "c.*")
    own = lambda start: F.slice("part", start - F.col("span") * SPAN + 1, F.col("words") - SHINGLE + 1)
    hashed = F.sort_array(F.transform("starts", lambda start: F.struct(F.xxhash64(own(start)).alias("own"), start.alias("start"))))
    unlike = let(hashed, lambda all_: F.filter(all_, lambda x, i: (i == 0) | (F.get(all_, i - 1)["own"] != x["own"])))
    return (pieces.select("doc_id", "text_hash", "item", "words", "span", "part", F.explode(unlike).alias("first"))
            .select("doc_id", "text_hash", "item", "words", F.col("first.start").alias("start"), own(F.col("first.start")).alias("own")))


def find_short_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """First places of the items of fewer than SHINGLE words, which must stand in the text word for word."""
    found = None
    for n in sorted(r["words"] for r in items.select("words").distinct().collect()):  # at most SHINGLE - 1 lengths
        index = items.where(F.col("words") == n).select("item", F.xxhash64("w").alias("shingle"))
        places = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode_outer(shingles(text_words("text"), n)).alias("start_word", "shingle"))
        some = lookup(places, index).groupBy("doc_id", "text_hash", "item").agg(F.min("start_word").alias("start_word")).select(
            "*", F.lit(n).alias("n_words"), F.lit(1.0).alias("similarity"), F.lit(0).alias("bits"))
        found = some if found is None else found.union(some)
    return found


def find_items(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The items of ``benchmark`` (``item_id``, ``text``) in ``docs`` (``doc_id``,
    ``text``): a row per document and item with its best place (``start_word``,
    ``n_words``), ``similarity`` and differing ``bits``.  ``text_hash`` tells apart
    rows that share a ``doc_id``."""
    split = benchmark.select("item_id", text_words("text").alias("w")).where(F.size("w") > 0)
    # Items with equal words are looked up once, under the hash of their words.
    named = stored(split.groupBy(F.xxhash64("w").alias("item"), "w").agg(F.collect_set("item_id").alias("ids"), F.max(F.col("item_id").isNull()).alias("unnamed"))
                   .withColumn("words", F.size("w")), "benchmark")
    items = named.where(F.col("words") >= SHINGLE).select("item", "words", shingles(F.col("w")).alias("hashes"))
    items = stored(items.withColumn("print", simhash(F.col("hashes"))).withColumn("blocks", blocks(F.col("print"))), "benchmark")
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), shingles(text_words("text")).alias("hashes"))
    # Stored, so that Spark knows the size and broadcasts the places while they are few, in place of shuffling texts.
    places = stored(by_document(windows(hashed, items, min_similarity)), "windows")
    cut = stored(cut_windows(docs, places).withColumn("own_print", simhash(F.col("own"))), "windows").withColumn("own_blocks", blocks(F.col("own_print")))

    cells = lambda df, name: df.select("*", F.posexplode(name).alias("block", "value"))
    met = cells(cut, "own_blocks").join(cells(items.drop("words"), "blocks"), ["item", "block", "value"])
    first = F.size(F.filter(F.sequence(F.lit(0), F.col("block")), lambda i: F.get("own_blocks", i) == F.get("blocks", i))) == 1  # each pair once
    bits = F.bit_count(F.col("own_print").bitwiseXOR(F.col("print")))
    close = met.where(first & (bits <= RADIUS)).select(
        "doc_id", "text_hash", "item", F.struct(similarity(F.col("own"), F.col("hashes")).alias("similarity"), (-F.col("start")).alias("before"),
                                                F.col("words").alias("n_words"), bits.alias("bits")).alias("m"))
    best = (close.where(F.col("m.similarity") >= min_similarity).groupBy("doc_id", "text_hash", "item").agg(F.max("m").alias("m"))
            .select("doc_id", "text_hash", "item", (-F.col("m.before")).alias("start_word"), "m.n_words", "m.similarity", "m.bits"))
    short = find_short_items(docs, named.where(F.col("words") < SHINGLE))
    ids = named.select("item", F.explode(F.when(F.col("unnamed"), F.concat("ids", F.array(F.lit(None)))).otherwise(F.col("ids"))).alias("item_id"))
    return (best if short is None else best.union(short)).join(ids, "item").select("doc_id", "text_hash", "item_id", "start_word", "n_words", "similarity", "bits")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = SHINGLE) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item of ``min_words`` or more.  Shorter
    items, such as a bare answer, stand in ordinary prose too and say nothing about a leak."""
    telling = benchmark.where(F.size(text_words("text")) >= min_words)
    found = find_items(docs.select("doc_id", "text"), telling).select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).distinct()
    found = stored(found, "contaminated")
    return docs.join(found, docs["doc_id"].eqNullSafe(found["id"]) & (F.xxhash64(docs["text"]) == found["hash"]), "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark items, with the items and their places."""
    return find_items(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark")).drop("text_hash")
