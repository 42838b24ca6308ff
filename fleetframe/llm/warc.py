"""Write web pages to WARC archives and read them back.

Pages are cut into shards by ranges of ``page_id`` and sorted; a shard starts a new
file whenever the compressed size passes a limit.  Headers, record ids and digests
are made anew from the page, so equal input gives equal files.  A page whose payload
is also that of an earlier page becomes a revisit record without the payload.

Tasks write under temporary names and hand on a manifest row per file.  Only rows
of successful attempts count; those files get their final names, and the stored
manifest marks the archive as complete.  A lost executor costs a rerun of its shards.

The folder must be on storage that every executor reaches; anything pyarrow opens by
its path or address will do.

Defined results: a null page is an empty payload; rows that repeat a ``page_id`` and its
payload are all responses or all revisits; rows without a ``page_id`` are revisits if a page
with an id has their payload, else responses.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.llm.frames import pieces, stored
from fleetframe.session import new_run_dir, read_table

FILE_BYTES = 32 << 20
SHARD_BYTES = 32 << 20
#: Pages looked at to place the cuts between shards, about.
SAMPLE = 20_000
DATE = "2000-01-01T00:00:00Z"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str = DATE) -> bytes:
    """One WARC record; ``first`` is the page that holds the same payload already."""
    digest = sha1(payload)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": "response", "WARC-Record-ID": record_id(page_id, digest), "WARC-Date": date,
              "WARC-Target-URI": re.sub(r"[\x00-\x20]+", "%20", url or "about:blank"), "WARC-Payload-Digest": f"sha1:{digest}"}
    if first is None:
        block += payload
    else:
        fields |= {"WARC-Type": "revisit", "WARC-Profile": REVISIT, "WARC-Refers-To": record_id(first, digest), "Refers-To-Page": first}
    fields |= {"WARC-Block-Digest": f"sha1:{sha1(block)}", "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if page_id is not None:
        fields["Page"] = page_id
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _with_shard(pages: DataFrame, payload_bytes: Column) -> tuple[DataFrame, int]:
    """Add ``shard``, from cuts of about equal bytes between sorted page ids.  The
    cuts come from a sample chosen by a hash of the ids, so they are the same in
    every run; every page is written."""
    rows, size = pages.agg(F.count("*"), F.sum(payload_bytes)).first()
    shards = (size or 0) // SHARD_BYTES + 1
    sample = (pages.where(F.pmod(F.xxhash64("page_id"), F.lit(rows // SAMPLE + 1)) == 0).where("page_id is not null")
              .groupBy("page_id").agg(F.sum(payload_bytes).alias("bytes")).orderBy("page_id").collect())
    upto = np.cumsum([r["bytes"] for r in sample] or [0])
    ids = np.array([r["page_id"] for r in sample] or [0])
    cuts = ids[np.minimum(np.searchsorted(upto, upto[-1] * np.arange(1, shards) / shards), len(ids) - 1)]

    @F.pandas_udf("int")
    def place(page_id):
        return page_id.fillna(ids[0]).map(lambda x: int(np.searchsorted(cuts, x, side="right")))

    return pages.withColumn("shard", place(F.col("page_id").cast("long"))), int(shards)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to ``folder``/archives and
    return the manifest: a row per file with its records, bytes and SHA-256.
    Payloads below ``min_revisit_bytes`` are written in full each time."""
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    digest = F.sha1(F.col("html").cast("binary"))
    firsts = stored(pages.select("page_id", digest.alias("digest"), F.octet_length("html").alias("bytes"))
              .where(F.col("bytes") >= min_revisit_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "warc-copies")
    marked = pages.withColumn("digest", digest).join(firsts, "digest", "left")
    first = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    sharded, shards = _with_shard(marked.withColumn("first", first), F.octet_length("html"))
    temporary = f"{folder}/temporary-{uuid.uuid4().hex}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = FileSystem.from_uri(temporary)
        out, done, state = None, [], {}

        def close():
            out.close()
            done.append({k: v.hexdigest() if k == "sha256" else v for k, v in state.items()})

        for batch in (p for b in batches for p in pieces(b, "html")):
            for row in batch.to_pylist():
                if out is None or state["shard"] != row["shard"] or state["bytes"] >= file_bytes:
                    part = state["part"] + 1 if out is not None and state["shard"] == row["shard"] else 0
                    if out is not None:
                        close()
                    name = f"pages-{row['shard']:06d}-{part:04d}.warc.gz"
                    state = {"name": name, "temporary": f"{uuid.uuid4().hex}-{name}", "shard": row["shard"], "part": part,
                             "records": 0, "bytes": 0, "sha256": hashlib.sha256()}
                    files.create_dir(base, recursive=True)
                    out = files.open_output_stream(f"{base}/{state['temporary']}", compression=None)
                data = gzip.compress(record(row["page_id"], row["url"], row["html"].encode(), row["first"]), 6, mtime=0)
                out.write(data)
                state["sha256"].update(data)
                state["records"] += 1
                state["bytes"] += len(data)
        if out is not None:
            close()
        if done:
            yield pa.RecordBatch.from_pylist(done)

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = FileSystem.from_uri(temporary)
        final = f"{base.rpartition('/')[0]}/archives"
        files.create_dir(final, recursive=True)
        for batch in batches:
            for row in batch.to_pylist():
                source = f"{base}/{row['temporary']}"
                if files.get_file_info(source).type != FileType.NotFound:  # else an earlier attempt has moved it
                    files.move(source, f"{final}/{row['name']}")
            yield batch

    schema = "name string, temporary string, shard long, part long, records long, bytes long, sha256 string"
    written = stored(sharded.drop("digest").repartitionById(shards, F.col("shard"))
                     .sortWithinPartitions("shard", "page_id", "url", "html").mapInArrow(write, schema), "warc-files")
    written.mapInArrow(publish, schema).drop("temporary").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record in a compressed archive."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)), 1 << 16)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one should start: {line[:40]!r}")
        fields = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        block = stream.read(int(fields["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n" or f"sha1:{sha1(block)}" != fields["WARC-Block-Digest"]:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        yield fields, block


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records below ``folder``/archives: ``page_id``, ``url``, ``record_type``,
    ``refers_to``, length and SHA-1 of the full payload, and the payload (null for
    revisits).  A damaged record raises an error, and so does a folder whose files are not those of the manifest, in number, name or size."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for fields, block in records(content.as_py()):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    full = fields["WARC-Type"] == "response"
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if full and sha1(payload) != digest:
                        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
                    number = lambda name: int(fields[name]) if name in fields else None
                    rows.append((number("Page"), fields["WARC-Target-URI"], fields["WARC-Type"], number("Refers-To-Page"),
                                 int(head.rpartition(b"Content-Length: ")[2]), digest, payload if full else None))
                    held += len(block)
                    if held > 16 << 20:
                        yield table(rows)
                        rows, held = [], 0
                if rows:
                    yield table(rows)

    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    table = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    files = spark.read.schema("path string, modificationTime timestamp, length long, content binary").format("binaryFile").load(f"{folder}/archives")
    there = files.select(F.substring_index("path", "/", -1).alias("name"), "length")  # lists the files without reading them
    wrong = spark.read.parquet(f"{folder}/manifest").join(there, "name", "full").where(~F.col("bytes").eqNullSafe(F.col("length"))).orderBy("name").limit(5).collect()
    if wrong:
        raise ValueError(f"archives differ from the manifest: {', '.join(row['name'] for row in wrong)}")
    return files.select("content").mapInArrow(parse, schema)


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives below the shared folder and report what the archives hold."""
    target = new_run_dir(spark, "warc")
    if write_archives(read_table(spark, folder, "pages"), target).isEmpty():
        return spark.createDataFrame([], "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
    return read_archives(spark, target).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
