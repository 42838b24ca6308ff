"""Find credentials, alone or in parts that stand close together.

Strong kinds are reported wherever they occur: assigned secrets, access key ids and
long hexadecimal strings.  Weak kinds are too common to report alone: bare keys of 40
characters, user names and endpoints.  A weak part is reported if its complement lies
within the same scope of characters: a bare key needs an identifier, a user name needs a
secret, an endpoint needs both.  The parts are linked by an interval join: each part is
put in all cells it touches, its partners also in the cells of their scope, and candidates
come from equal document and cell.

Skew: only the found parts are joined, and a semi join stops at a part's first
partner, so many parts in one document produce no pairs.

Defined results: a null text has no parts; repeated rows get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.llm.frames import let, stored
from fleetframe.session import read_table

#: (kind, role, pattern with the deciding part in a group, least length of that part), in the order of reports.
STRONG = [
    ("assign", "secret", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    ("access", "identifier", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", "secret", r"([0-9a-f]{32,})", 32),
]
WEAK = [
    ("key", "secret", r"(?<![A-Za-z0-9+/=])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])([A-Za-z0-9+/]{40})(?![A-Za-z0-9+/=])", 40),
    ("user", "identifier", r"""(?i:user_?name|user|login|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""", 3),
    ("endpoint", "endpoint", r"""((?:https?|jdbc:[a-z]+)://[^\x00-\x20"'<>]+)""", 10),
]
KINDS = STRONG + WEAK
SCOPE = 400
NO_SPANS = "array<struct<start:long,kind:int,end:long>>"


def spans(text: Column, order: int) -> Column:
    """Places (start, kind, end) of one kind, in code points: leftmost matches that
    do not overlap, less those whose deciding part is too short.

    SQL gives the matched strings but not their places; so each match is taken
    with the text since the match before, and the lengths are added up."""
    _, _, pattern, least = KINDS[order]
    part = lambda group: F.regexp_extract_all(text, F.lit(rf"\G([\s\S]*?)({pattern})"), F.lit(group))
    sizes = F.arrays_zip(*(F.transform(part(g), F.length).alias(n) for g, n in ((1, "gap"), (2, "match"), (3, "value"))))
    empty = F.array().cast(NO_SPANS)

    def place(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        span = F.struct(start.alias("start"), F.lit(order).alias("kind"), (start + m["match"]).alias("end"))
        return F.struct((start + m["match"]).alias("at"),
                        F.when(m["value"] >= least, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    start = F.struct(F.lit(0).cast("long").alias("at"), empty.alias("found"))
    return F.when(text.rlike(pattern), F.aggregate(sizes, start, place)["found"]).otherwise(empty)


def near(parts: DataFrame, others: DataFrame, scope: int) -> DataFrame:
    """The ``parts`` (row, start, end, ...) with one of ``others`` in the same row at most ``scope`` characters away."""
    cells = F.sequence(F.floor((F.col("start") - scope) / scope), F.floor((F.col("end") + scope) / scope))
    there = others.select(F.col("row").alias("r"), F.col("start").alias("s"), F.col("end").alias("e"), F.explode(cells).alias("cell"))
    here = parts.withColumn("own", F.explode(F.sequence(F.floor(F.col("start") / scope), F.floor(F.col("end") / scope))))
    return here.join(there, (F.col("row") == F.col("r")) & (F.col("own") == F.col("cell"))
                     & (F.col("s") - F.col("end") <= scope) & (F.col("start") - F.col("e") <= scope), "left_semi").drop("own").distinct()


def find_credentials(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``doc_id``, ``strong`` and ``linked`` for every row of ``docs`` (``doc_id``,
    ``text``): sorted places (start, kind, end), kind as an index of ``KINDS``."""
    found = let(F.coalesce("text", F.lit("")), lambda t: F.struct(
        F.sort_array(F.concat(*(spans(t, i) for i in range(len(STRONG))))).alias("strong"),
        F.concat(*(spans(t, len(STRONG) + i) for i in range(len(WEAK)))).alias("weak")))
    rows = stored(docs.select("doc_id", found.alias("f")).select("doc_id", "f.*")
                  .withColumn("row", F.monotonically_increasing_id()), "credentials")
    parts = rows.select("row", F.explode(F.concat("strong", "weak")).alias("p")).select("row", "p.*")
    of = lambda role: parts.where(F.col("kind").isin([i for i, k in enumerate(KINDS) if k[1] == role]))
    weak = {k[0]: parts.where(F.col("kind") == i) for i, k in enumerate(KINDS)}
    linked = (near(weak["key"], of("identifier"), scope).union(near(weak["user"], of("secret"), scope))
              .union(near(near(weak["endpoint"], of("identifier"), scope), of("secret"), scope)))
    linked = linked.groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("linked"))
    return rows.drop("weak").join(linked, "row", "left").select(
        "doc_id", "strong", F.sort_array(F.coalesce("linked", F.array().cast(NO_SPANS))).alias("linked"))


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts of the strong kinds, and all places as kind:start:end."""
    names = F.array(*(F.lit(k[0]) for k in KINDS))
    told = lambda places: F.array_join(F.transform(places, lambda p: F.concat_ws(":", F.get(names, p["kind"]), p["start"], p["end"])), ",")
    count = lambda i: F.size(F.filter("strong", lambda p: p["kind"] == i)).cast("long")
    return find_credentials(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", *(count(i).alias(f"n_{k[0]}") for i, k in enumerate(STRONG)), F.sha2(told("strong"), 256).alias("base_sha256"),
        told(F.sort_array(F.concat("strong", "linked"))).alias("spans"))
