"""Quality rules for documents, built on how often lines recur within a host.

Navigation bars, cookie notices and footers recur in many documents of a host.
Lines are normalised (trimmed, lower case, digits as 0) and hashed; a line found
in more than a share of the host's distinct documents is boilerplate and is removed.  A
document is rejected if too few words are left without its boilerplate, or if one of the
text rules fails: too few words, or too many words in repeated passages.

Copies of one document are no boilerplate, however many there are: documents with the
same set of lines count as one.  Near copies differ in some line, so what they share does
count as boilerplate.  If most documents with such a line have hardly anything else, one
of them is spared, with its whole text, so that no article is lost with all its copies.

Skew: lines are counted after a partial aggregation per host and line, so a host with
most documents or a line found everywhere is a few rows per task.

Defined results: a null text has no words and is rejected; a null host is a host of
its own; repeated rows get the same verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.llm.frames import WORD_PATTERN, let, stored
from fleetframe.session import read_table

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: A line is boilerplate in more than this share of a host's documents, and in no fewer than MIN_DOCUMENTS.
MAX_SHARE = 0.1
MIN_DOCUMENTS = 20
#: A document is depleted if less than this share of its words is left.
MIN_LEFT = 0.2


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"({WORD_PATTERN})"), F.lit(1))


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Number of words that lie in a run of ``window`` words found twice or more."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def recurring(p: Column) -> Column:
            same = lambda i, j: F.get(p, j)["h"] == F.get(p, i)["h"]
            hit = F.filter(p, lambda x, i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False)))
            return F.sort_array(F.transform(hit, lambda x: x["i"]))

        gaps = lambda at: F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(window)), F.lit(window)))
        return F.aggregate(let(let(placed, recurring), gaps), F.lit(0), lambda total, gap: total + gap)

    starts = lambda w: F.when(F.size(w) >= window, F.sequence(F.lit(1), F.size(w) - window + 1)).otherwise(F.array().cast("array<int>"))
    hashes = let(words, lambda w: F.transform(starts(w), lambda i: F.xxhash64(F.slice(w, i, window))))
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)).cast("long")


def line_hash(line: Column) -> Column:
    """Equal for lines that differ only in case, digits and white space around them."""
    return F.xxhash64(F.regexp_replace(F.lower(F.regexp_replace(line, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "")), "[0-9]+", "0"))


def without_lines(text: Column, hashes: Column) -> Column:
    """``text`` without the lines whose hash is in ``hashes``."""
    left = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(hashes, line_hash(line)))
    return F.when(F.size(hashes) > 0, F.array_join(left, "\n")).otherwise(text)


def measures(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``, ``host``): the text, its
    measures, for every line with a word its hash and number of words, and a hash of the set of lines."""
    text = F.coalesce("text", F.lit(""))
    full = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    lines = lambda ls: F.transform(ls, lambda line: F.struct(
        line_hash(line).alias("line"), F.regexp_count(line, F.lit(WORD_PATTERN)).alias("words")))
    summary = let(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))
    found = let(full, lambda ls: F.struct(
        (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"), lines(ls).alias("lines")))
    symbols = F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]", ""))
    return (docs.select("doc_id", "host", "text", F.xxhash64("text").alias("text_hash"), summary.alias("s"), found.alias("f"),
                        symbols.cast("long").alias("n_symbols"))
            .select("doc_id", "host", "text", "text_hash", "s.n_words", "s.word_chars", "n_symbols", "f.n_dup_lines",
                    "s.n_repeat_words", "f.lines")
            .withColumn("line_set", F.xxhash64(F.array_sort(F.array_distinct(F.transform("lines", lambda x: x["line"]))))))


def boilerplate(measured: DataFrame, max_share: float = MAX_SHARE, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Rows (host, line) of the lines that recur in too many distinct documents of a host."""
    lines = measured.select("host", "line_set", F.explode("lines").alias("x")).select("host", "line_set", "x.line").distinct()
    counted = lines.groupBy("host", "line").agg(F.count("*").alias("documents")).where(F.col("documents") >= min_documents)
    hosts = measured.select("host", "line_set").distinct().groupBy("host").agg(F.count("*").alias("of"))
    return (counted.join(hosts, counted["host"].eqNullSafe(hosts["host"])).where(F.col("documents") > max_share * F.col("of"))
            .select(counted["host"], "line"))


def spared(judged: DataFrame) -> DataFrame:
    """Rows (host, line_set): for each boilerplate line whose documents are mostly depleted, one that keeps it."""
    lines = judged.where(~F.col("base_failed")).select("host", "line_set", "depleted", F.explode("boilerplate").alias("line")).distinct()
    return (lines.groupBy("host", "line").agg(F.count("*").alias("n"), F.count_if("depleted").alias("n_depleted"),
                                              F.min(F.when(F.col("depleted"), F.col("line_set"))).alias("line_set"))
            .where(2 * F.col("n_depleted") > F.col("n")).select("host", "line_set").distinct())


def judge(docs: DataFrame, host: str = "source", texts: bool = False) -> DataFrame:
    """A verdict for every row of ``docs`` (``doc_id``, ``text`` and the column
    named by ``host``): text measures, ``n_boilerplate`` words, ``base_failed``,
    ``kept`` and ``removed``, the hashes of the lines to remove.  ``text_hash`` tells apart
    rows that share a ``doc_id``.  With ``texts``, ``text`` is returned too, without those lines."""
    measured = measures(docs.select("doc_id", "text", F.col(host).alias("host")))
    measured = stored(measured if texts else measured.drop("text"), "quality")
    common = stored(boilerplate(measured).groupBy(F.col("host").alias("of")).agg(F.collect_list("line").alias("common")), "boilerplate")
    none = F.array().cast("array<long>")
    found = F.coalesce(F.array_intersect(F.transform("lines", lambda x: x["line"]), "common"), none)
    spent = F.aggregate(F.filter("lines", lambda x: F.array_contains("boilerplate", x["line"])), F.lit(0).cast("long"), lambda n, x: n + x["words"])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = (measured.join(common, F.col("host").eqNullSafe(F.col("of")), "left").withColumn("boilerplate", found)
              .withColumn("n_boilerplate", spent).withColumn("base_failed", failed)
              .withColumn("depleted", F.col("n_words") - F.col("n_boilerplate") < MIN_LEFT * F.col("n_words")).drop("of", "common", "lines"))
    whole = stored(spared(judged), "spared").select(F.col("host").alias("of"), F.col("line_set").alias("whole"))
    out = (judged.join(whole, F.col("host").eqNullSafe(F.col("of")) & (F.col("line_set") == F.col("whole")), "left")
           .withColumn("kept", ~F.col("base_failed") & (~F.col("depleted") | F.col("whole").isNotNull()))
           .withColumn("removed", F.when(F.col("whole").isNull(), F.col("boilerplate")).otherwise(none))
           .drop("of", "whole", "line_set", "boilerplate", "depleted"))
    return out.withColumn("text", without_lines(F.col("text"), F.col("removed"))) if texts else out


def drop_poor_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """``docs`` without the rejected documents, the others without their boilerplate lines."""
    changed = judge(docs, host).where(~F.col("kept") | (F.size("removed") > 0)).select(
        F.struct(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), F.col("host").alias("of"), "kept", F.array_sort("removed").alias("removed")).alias("c"))
    changed = stored(changed.distinct(), "quality").select("c", "c.id", "c.hash", "c.of")
    met = docs.join(changed, docs["doc_id"].eqNullSafe(changed["id"]) & (F.xxhash64(docs["text"]) == changed["hash"]) & docs[host].eqNullSafe(changed["of"]), "left")
    text = F.when(changed["c"].isNull(), docs["text"]).otherwise(without_lines(docs["text"], changed["c"]["removed"]))
    return met.where(changed["c"].isNull() | changed["c"]["kept"]).select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by its length, its repeated passages and the
    boilerplate of its source, and return its text without that boilerplate."""
    docs = read_table(spark, folder, "documents")
    return judge(docs, texts=True).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                          "base_failed", "kept", "n_boilerplate", F.col("text").alias("clean_text"))
