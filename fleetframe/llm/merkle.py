"""A Merkle tree over a dataset, with a proof for every document.

The documents of a source, in the order of their ids, are the leaves of its tree: every three
consecutive nodes are hashed into one until one is left.  The roots of the sources are
joined in the same way.  Whoever keeps the last root alone can check any document against it.

Only every LEVELS-th level of a tree is stored.  A proof needs the levels between as well, so
each aligned subtree is rebuilt from its stored nodes, gives out the siblings of each node,
and is dropped.  A subtree has at most 3 ** LEVELS nodes, whatever the size of its source.

Leaves are numbered by a range shuffle and the row counts before each range, so no source is
sorted in one task.  A digest is its lower-case hexadecimal SHA-256, and inputs are joined as text.

Defined results: null sources and ids sort first; leaves with equal ids are ordered by their
digests; repeated rows are leaves of their own; a tree of one leaf has that leaf as its
root; an empty table has no root and no proofs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetframe.llm.frames import let, stored

ARITY = 3
LEVELS = 5
SUBTREE = ARITY ** LEVELS


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or ``-`` if null."""
    part = lambda v: F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
    return F.sha2(F.concat(*(part(v.cast("string")) for v in values)).cast("binary"), 256)


def joined(digests: Column) -> Column:
    """Digest of an array of digests."""
    return F.sha2(F.array_join(digests, "").cast("binary"), 256)


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings ``before`` and ``after`` it on each level of ``proof``."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]).cast("binary"), 256))


def _numbered(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` stored with their ``number`` from 0 within ``tree`` and the ``size`` of the tree."""
    leaves = stored(leaves, "leaves")  # as the ranges are found by a pass of its own
    ranged = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(ranged.withColumn("row", F.monotonically_increasing_id()), "leaves")  # the high bits name the range, the low ones count its rows
    rows = rows.withColumn("range", F.shiftright("row", 33))
    ranges = rows.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    every = Window.partitionBy("tree")
    before = every.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("tree", "range", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(every).alias("size"))
    ranges = ranges.withColumnsRenamed({"tree": "of", "range": "part"})
    return (rows.join(ranges, F.col("tree").eqNullSafe(F.col("of")) & (F.col("range") == F.col("part")))
            .withColumn("number", F.col("row") + F.col("shift")).drop("row", "range", "of", "part", "shift"))


def _height(size: Column) -> Column:
    """Levels to rebuild above the nodes of a subtree: LEVELS, or fewer if the tree ends sooner."""
    return sum((size > ARITY ** k).cast("int") for k in range(LEVELS))


def _above(nodes: Column) -> Column:
    """The next level: a digest for every run of nodes."""
    return F.transform(F.sequence(F.lit(0), F.ceil(F.size(nodes) / ARITY).cast("int") - 1), lambda i: joined(F.slice(nodes, ARITY * i + 1, ARITY)))


def _subtrees(level: DataFrame, *columns: str) -> DataFrame:
    """A row for each aligned subtree: its ``nodes`` in order, as structs of ``digest`` and ``columns``."""
    return (level.groupBy("tree", "size", F.floor(F.col("number") / SUBTREE).alias("number"))
            .agg(F.array_sort(F.collect_list(F.struct((F.col("number") % SUBTREE).cast("int").alias("place"), "digest", *columns))).alias("nodes")))


def _stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """The leaves and every LEVELS-th level above them, up to the roots."""
    levels, size = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while size > 1:
        trees = _subtrees(levels[-1])
        root = F.aggregate(F.sequence(F.lit(0), _height(F.col("size"))), F.col("nodes.digest"), lambda nodes, i: F.when(i == 0, nodes).otherwise(_above(nodes)))
        above = F.ceil(F.col("size") / SUBTREE).cast("long")
        levels.append(stored(trees.select("tree", "number", above.alias("size"), root[0].alias("digest")), "tree-levels"))
        size = -(-size // SUBTREE)
    return levels


def _steps(digests: Column, height: Column, carried: Column) -> Column:
    """``carried`` nodes of a subtree, each with ``own``: the siblings before and after it and its ancestors."""
    rebuilt = F.aggregate(F.sequence(F.lit(0), height), F.array(digests), lambda levels, i: F.when(i < 2, levels).otherwise(F.concat(levels, F.array(_above(levels[i - 2])))))

    def siblings(levels: Column, place: Column) -> Column:
        def step(k: Column) -> Column:
            at = F.floor(place / F.pow(F.lit(ARITY), k)).cast("int")
            mine, first = at % ARITY, at - at % ARITY + 1
            return F.struct(F.array_join(F.slice(levels[k], first, mine), "").alias("before"),
                            F.array_join(F.slice(levels[k], first + mine + 1, ARITY - 1 - mine), "").alias("after"))
        return F.when(height > 0, F.transform(F.sequence(F.lit(0), height - 1), step)).otherwise(F.array().cast("array<struct<before:string,after:string>>"))

    return let(rebuilt, lambda levels: F.transform(carried, lambda node: F.struct(node.alias("node"), siblings(levels, node["place"]).alias("own"))))


def _prove(levels: list[DataFrame], carried: list[str]) -> DataFrame:
    """Every leaf with its ``proof`` up to the ``top`` of its tree: from the stored levels downwards, each subtree takes over the proof of its root."""
    path = levels[-1].select("tree", "number", F.array().cast("array<struct<before:string,after:string>>").alias("proof"), F.col("digest").alias("top"))
    if len(levels) == 1:
        return levels[0].join(path.drop("number").withColumnRenamed("tree", "of"), F.col("tree").eqNullSafe(F.col("of"))).select("tree", "digest", *carried, "proof", "top")
    for depth in range(len(levels) - 2, -1, -1):
        columns = carried if depth == 0 else []
        trees = _subtrees(levels[depth], *columns)
        path = path.withColumnsRenamed({"tree": "of", "number": "at"})
        trees = trees.join(path, F.col("tree").eqNullSafe(F.col("of")) & (F.col("number") == F.col("at")))
        nodes = trees.select("tree", "number", "proof", "top", F.explode(_steps(F.col("nodes.digest"), _height(F.col("size")), F.col("nodes"))).alias("x"))
        path = nodes.select("tree", (F.col("number") * SUBTREE + F.col("x.node.place")).alias("number"), F.concat("x.own", "proof").alias("proof"), "top",
                            *(F.col(f"x.node.{c}").alias(c) for c in (["digest", *columns] if depth == 0 else [])))
    return path.select("tree", "digest", *carried, "proof", "top")


def manifest(leaves: DataFrame, source: str = "source", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """``leaves`` with the root of their source (``subroot``), the ``root`` of the dataset, and the ``proof`` that leads
    from the leaf to it: for each level the digests ``before`` and ``after`` the node.  Columns of ``leaves`` with those names are replaced."""
    leaves = leaves.drop("subroot", "root", "proof")
    others = [c for c in leaves.columns if c not in (source, leaf)]
    held = {c: f"c{i}" for i, c in enumerate(others)}
    trees = _numbered(leaves.select(F.col(source).alias("tree"), F.col(leaf).alias("digest"), *(F.col(c).alias(a) for c, a in held.items())), held[order], "digest")
    levels = _stored_levels(trees)
    subroots = levels[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("name"), "digest")
    tops = _prove(_stored_levels(_numbered(subroots, "name")), ["name"])
    tops = stored(tops.select("name", F.col("proof").alias("rest"), F.col("top").alias("root")), "subroots")
    proofs = _prove(levels, list(held.values())).join(tops, F.col("tree").eqNullSafe(F.col("name")))
    out = {source: F.col("tree"), leaf: F.col("digest")} | {c: F.col(a) for c, a in held.items()}
    return proofs.select(*(out[c].alias(c) for c in leaves.columns), F.col("top").alias("subroot"), "root", F.concat("proof", "rest").alias("proof"))
