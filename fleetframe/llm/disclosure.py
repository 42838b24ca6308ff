"""Find personal data, and the words around it that would still give it away.

Addresses, numbers and cards are found by their form.  Masking them is not enough if a word
next to them stands with hardly anyone else: a surname beside an e-mail address tells the
address.  So the corpus is asked how strongly a word reveals an entity.  An entity carries
-log2 p(entity) bits, and a word tells log2 p(entity | word) / p(entity) of them, where
p counts documents.  Words that tell DISCLOSURE of the bits or more, and do so
in at least CONTEXTS different surroundings, are marked within WINDOW words of the entity.
When texts are sanitised, a marked word with digits is generalised to its shape, and any other is removed.

One pass over the texts finds the entities and their surroundings and counts the documents of every
word; all that follows joins these short rows.  Copies of a document count as
documents but as one surrounding, so a text copied often proves nothing by itself.

Defined results: a null text has no personal data; repeated rows get equal results; an entity
that stands in every document carries nothing to tell; an empty table gives an empty result.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.llm.frames import pieces, spare_name, stored
from fleetframe.session import read_table

KINDS = ("email", "ip", "card", "phone", "term")
WINDOW = 8
CONTEXTS = 3
DISCLOSURE = 0.9
#: Distinct words that a task counts before it hands the counts on.
COUNTED = 500_000

LOCAL = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A number is read from its first digit on, so that long runs of digits are read once.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"\S+")
DIGITS = str.maketrans("", "", string.printable.translate(str.maketrans("", "", string.digits)))

SPAN = "struct<start:int,kind:int,end:int>"
FOUND = f"doc_id long, digest long, spans array<{SPAN}>, entity string, context long, term string, start int, end int, n long"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """An address is read around its ``@``: the characters before it, then the domain."""
    free, at = 0, text.find("@")
    while at >= 0:
        name = text[free:at]
        start = free + len(name.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def luhn(digits: str) -> bool:
    """Whether every second digit from the right, doubled, makes the sum of digits end in 0."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of e-mail addresses, IP addresses, card and phone numbers, in order."""
    out = [(s, 0, e) for s, e in _emails(text)]
    out += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := m[0].translate(DIGITS)) <= 19 and luhn(digits):
            out.append((m.start(), 2, m.end()))
    if "+" in text:
        out += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(m[0].translate(DIGITS)) <= 15]
    return sorted(out)


def _surroundings(text: str, spans: list[tuple[int, int, int]]) -> Iterator[dict]:
    """For each entity a row that counts its document, and one for every word near it; ``n`` is 1 where a word comes first."""
    places = [m.span() for m in WORD.finditer(text)]
    ends = [e for _, e in places]
    taken = set()
    near: dict[str, set[int]] = {}
    for start, kind, end in spans:
        first = last = bisect_left(ends, start + 1)
        while last < len(places) and places[last][0] < end:
            taken.add(last)
            last += 1
        value = text[start:end]
        entity = f"{KINDS[kind]}:{value.lower() if kind < 2 else value.translate(DIGITS)}"
        near.setdefault(entity, set()).update(range(max(first - WINDOW, 0), min(last + WINDOW, len(places))))
    for entity, own in near.items():
        terms = []
        for i in sorted(own - taken):
            word = text[places[i][0]:ends[i]]
            term = word.strip(string.punctuation)
            if term:
                start = places[i][0] + word.index(term)
                terms.append((term.lower(), start, start + len(term)))
        context = xxhash.xxh64_intdigest("\n".join(sorted({t for t, _, _ in terms}))) - (1 << 63)
        yield {"entity": entity, "n": 1}
        seen = set()
        for term, start, end in terms:
            yield {"entity": entity, "context": context, "term": term, "start": start, "end": end, "n": int(term not in seen)}
            seen.add(term)


def _read(docs: DataFrame) -> DataFrame:
    """One pass over the texts.  Rows with ``spans`` stand for documents, rows with an ``entity`` for what surrounds it,
    and other rows tell in how many documents (``n``) a ``term`` stands."""
    names = ("doc_id", "digest", "spans", "entity", "context", "term", "start", "end", "n")
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
    kinds = (pa.int64(), pa.int64(), pa.list_(span), pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int64())
    schema = pa.schema(list(zip(names, kinds, strict=True)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def counted():
            rows = {"term": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())}
            return pa.RecordBatch.from_arrays([rows.get(c, pa.nulls(len(counts), k)) for c, k in zip(names, kinds, strict=True)], schema=schema)

        for batch in (p for b in batches for p in pieces(b, "text", 8 << 20)):
            rows = []
            for doc_id, digest, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "digest", "text")), strict=True):
                text = text or ""
                counts.update({w.strip(string.punctuation) for w in text.lower().split()})
                spans = personal_spans(text)
                rows.append({"doc_id": doc_id, "digest": digest, "spans": [{"start": s, "kind": k, "end": e} for s, k, e in spans]})
                for row in _surroundings(text, spans) if spans else ():
                    rows.append(row | {"doc_id": doc_id, "digest": digest})
                    if len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                if len(counts) >= COUNTED:
                    yield counted()
                    counts.clear()
            yield pa.RecordBatch.from_pylist(rows, schema)
        yield counted()

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("digest"), "text").mapInArrow(run, FOUND)


def telling_terms(found: DataFrame) -> DataFrame:
    """The pairs of ``entity`` and ``term`` where the word gives the entity away, with the share of its information that it tells."""
    around = found.where("entity is not null")
    pairs = (around.where("term is not null").groupBy("entity", "term", "context").agg(F.sum("n").alias("n"))
             .groupBy("entity", "term").agg(F.sum("n").alias("together"), F.count("*").alias("contexts")).where(F.col("contexts") >= CONTEXTS))
    entities = around.where("term is null").groupBy("entity").agg(F.sum("n").alias("with_entity"))
    terms = found.where("spans is null and entity is null").groupBy("term").agg(F.sum("n").alias("with_term"))
    total = found.where("spans is not null").count()
    told = F.log2(F.col("together") * total / (F.col("with_term") * F.col("with_entity")))
    return (pairs.join(entities, "entity").join(terms, "term")
            .select("entity", "term", F.try_divide(told, F.log2(total / F.col("with_entity"))).alias("share")).where(F.col("share") >= DISCLOSURE))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (integer ``doc_id``, ``text``): ``doc_id``, the ``digest`` of its text, and ``spans``: the ``start``
    and ``end`` (exclusive, in code points) and the number in KINDS of everything found, in order."""
    found = stored(_read(docs), "personal-data")
    words = found.where("entity is not null and term is not null").join(telling_terms(found), ["entity", "term"], "left_semi")
    words = (words.groupBy(F.col("doc_id").alias("id"), F.col("digest").alias("of"))
             .agg(F.collect_set(F.struct("start", F.lit(KINDS.index("term")).alias("kind"), "end")).alias("terms")))
    rows = found.where("spans is not null").select("doc_id", "digest", "spans")
    rows = rows.join(words, F.col("doc_id").eqNullSafe(F.col("id")) & F.col("digest").eqNullSafe(F.col("of")), "left")
    none = F.array().cast(f"array<{SPAN}>")
    return rows.select("doc_id", "digest", F.array_sort(F.concat("spans", F.coalesce("terms", none))).alias("spans"))


def _mask(text: str, spans: list[dict]) -> str:
    out, at = [], 0
    for span in spans:
        start, end = max(span["start"], at), span["end"]
        if start >= end:
            continue
        out.append(text[at:start])
        value = text[start:end]
        if KINDS[span["kind"]] != "term":
            out.append(f"[{KINDS[span['kind']]}]")
        elif any(c.isdigit() for c in value):
            out.append("".join("0" if c.isdigit() else "x" if c.isalpha() else c for c in value))
        else:
            out.append("[...]")
        at = end
    return "".join([*out, text[at:]])


def sanitize(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced by its kind and telling words generalised or removed; all columns stay."""
    found = find_personal_data(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id", "digest"])
    key, name = spare_name(docs, "digest_of_text"), spare_name(docs, "found_spans")
    found = found.select(F.col("doc_id").alias(f"{name}_id"), F.col("digest").alias(f"{name}_of"), F.col("spans").alias(name))
    columns, rows = docs.columns, docs.withColumn(key, F.xxhash64("text"))
    rows = rows.join(found, F.col("doc_id").cast("long").eqNullSafe(F.col(f"{name}_id")) & (F.col(key) == F.col(f"{name}_of")), "left").select(*columns, name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b, "text", 8 << 20)):
            texts = [_mask(t, s) if s else t for t, s in zip(batch.column("text").to_pylist(), batch.column(name).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in columns} | {"text": pa.array(texts, pa.string())})

    return rows.mapInArrow(run, docs.schema)


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def disclosing_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of what is found by form alone, and all spans with the telling words."""
    rows = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    by_form = F.filter("spans", lambda s: s["kind"] < KINDS.index("term"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return rows.select("doc_id", *(count(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:-1])),
                       F.sha2(_listed(by_form).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
