"""Mix sources to target weights by choosing how often each document is taken.

A source's target divided by its size is the expected number of copies of each of
its documents.  The whole part is certain; the fraction is rounded by the pivotal
method: two documents at a time, words are moved from one to the other at random until
one of them is in or out, so that the expected copies stay right and the words taken
stay at the target.  Documents are dealt into nodes; each node leaves one document
undecided at most, and these meet in the nodes of the next level, up to one per source.
A source of any size is thus spread over many tasks, and misses its target by less
than one document.

Defined results: a null text has size 0; null is a source of its own; rows that repeat
document, source and size are taken or left together; an empty table gives an empty
mix.  Draws depend on the documents only, so a second run agrees with the first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetframe.llm.frames import WORD_PATTERN, spare_name, stored
from fleetframe.session import read_table

WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
#: Documents, or undecided documents of the level below, in one node.
NODE = 5000


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Per source (in the order of its code points, null last) its words and target.

    Weights repeat along the sources.  The targets share all words by weight; what
    exceeds ``max_copies`` times a source goes to the others by weight.  With the
    sources in the order in which they reach that limit, ``level`` is the words per
    weight if all before a source are at their limit; its maximum is the final one.
    The windows run over one row per source."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1).alias("place")
    ranked = totals.select("*", place).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")).cast("double"))
    limit = F.col("source_size") * max_copies
    order = Window.orderBy(limit / F.col("weight"), "place")
    before = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = ranked.withColumn("level", (F.sum("source_size").over(everything) - before) / after)
    return levels.select("source", "place", "source_size", "documents", F.least(
        limit.cast("double"), F.col("weight") * F.max("level").over(everything)).alias("target"))


def settle(share: np.ndarray, words: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Round ``share`` to 0 or 1 pair by pair, keeping the sum of share * words; one entry at most stays a fraction."""
    share = share.astype(float).copy()
    open_at = -1
    for j in range(len(share)):
        if words[j] == 0:
            share[j] = float(draws[j] < share[j])
        if not 0 < share[j] < 1:
            continue
        if open_at < 0:
            open_at = j
            continue
        i = open_at
        up = min((1 - share[i]) * words[i], share[j] * words[j])
        down = min(share[i] * words[i], (1 - share[j]) * words[j])
        move = up if draws[j] * (up + down) < down else -down
        share[i] += move / words[i]
        share[j] -= move / words[j]
        share[[i, j]] = np.where(np.abs(share[[i, j]] - np.round(share[[i, j]])) < 1e-9, np.round(share[[i, j]]), share[[i, j]])
        open_at = i if 0 < share[i] < 1 else j if 0 < share[j] < 1 else -1
    return share


def _round_level(rows: DataFrame, level: int, seed: int) -> DataFrame:
    """``rows`` (place, item, node, share, words) with the shares settled within every node."""

    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["item", "words"], ignore_index=True)
        draws = np.random.default_rng([seed, level, *map(int, key)]).random(len(group))
        return group.assign(share=settle(group["share"].to_numpy(), group["words"].to_numpy(), draws))

    return rows.groupBy("place", "node").applyInPandas(run, rows.schema)


def choose_copies(sizes: DataFrame, seed: int = 1) -> DataFrame:
    """How often to take each document: distinct rows of ``sizes`` (``doc_id``,
    ``source``, ``size``) with ``rows``, ``source_size``, ``target`` and ``copies``."""
    targets = stored(source_targets(sizes), "mix-targets")
    units = sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows"))
    units = units.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    wanted = F.coalesce(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size")), F.lit(1.0))
    item = F.xxhash64("doc_id", "size")
    units = (units.withColumn("whole", F.floor(wanted)).withColumn("share", wanted - F.col("whole"))
             .withColumn("item", item).withColumn("node", F.pmod("item", F.floor((F.col("documents") - 1) / NODE) + 1)))
    rows = units.select("place", "item", "node", "share", (F.col("size") * F.col("rows")).alias("words"))
    levels = []
    while True:
        levels.append(stored(_round_level(rows, len(levels), seed), "mix-level"))
        undecided = levels[-1].where("share > 0 and share < 1")
        if not (undecided.agg(F.max("node")).first()[0] or 0):
            break
        rows = undecided.select("place", F.col("node").alias("item"), F.floor(F.col("node") / NODE).alias("node"), "share", "words")
    chance = F.pmod(F.xxhash64("place", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    decided = levels[-1].withColumn("taken", (F.col("share") > chance).cast("int"))
    for level in reversed(levels[:-1]):
        above = decided.select("place", F.col("item").alias("node"), F.col("taken").alias("above"))
        decided = level.join(above, ["place", "node"], "left").withColumn(
            "taken", F.when((F.col("share") > 0) & (F.col("share") < 1), F.col("above")).otherwise(F.col("share")).cast("int"))
    return units.join(decided.select("place", "item", "words", "taken").distinct(),
                      (units["place"] == decided["place"]) & (units["item"] == decided["item"])
                      & (F.col("size") * F.col("rows") == F.col("words"))).select(
        "doc_id", "source", "size", "rows", "source_size", "target", (F.col("whole") + F.col("taken")).alias("copies"))


def word_count(text: str):
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def mix(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``source``, ...) with every row repeated as often as the mix takes it."""
    name = spare_name(docs, "size")
    docs_sized = docs.withColumn(name, word_count("text"))
    sizes = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "mix-sizes")
    key, copies, copy = (spare_name(docs, stem) for stem in ("key", "copies", "copy"))
    chosen = choose_copies(sizes).where("copies > 0").select(F.struct("doc_id", "source", "size").alias(key), F.col("copies").alias(copies))
    same = [docs_sized[a].eqNullSafe(chosen[key][b]) for a, b in (("doc_id", "doc_id"), ("source", "source"), (name, "size"))]
    return (docs_sized.join(chosen, same[0] & same[1] & same[2]).withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies).cast("int"))))
            .select(*docs.columns))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents so that the words of the sources share weights 1, 2, 3 in turn."""
    docs = read_table(spark, folder, "documents")
    sizes = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "mix-sizes")
    return choose_copies(sizes).withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
