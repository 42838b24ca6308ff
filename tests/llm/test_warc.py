import base64
import gzip
import hashlib

import pytest
from pyarrow.fs import FileSystem

from fleetframe.llm import warc

ROWS = [(5, "http://a/x y", "same é"), (3, "http://b/\r\nWARC-Type: no", "same é"), (9, None, None), (4, "u", ""), (7, "u", "x" * 200_000), (7, "u", "x" * 200_000),
        (None, "u", "same é"), (None, "u", "alone"), (2**40, "u", "\r\n\r\nWARC/1.1\r\n")]


def expected(rows, least=0):
    out = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        same = [r[0] for r in rows if (r[2] or "") == (html or "") and r[0] is not None]
        first = min(same, default=None) if len(data) >= least else None
        revisit = first is not None and first != page_id
        out.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if revisit else "response", first if revisit else None))
    return sorted(out, key=str)


def got(df):
    return sorted((tuple(r) for r in df.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()), key=str)


@pytest.mark.parametrize("least", [0, 7])
def test_round_trip(spark, tmp_path, monkeypatch, least):
    monkeypatch.setattr(warc, "SHARD_BYTES", 150_000)
    pages = spark.createDataFrame(ROWS, "page_id long, url string, html string")
    files = {}
    for name in ("one", "two"):
        manifest = warc.write_archives(pages.repartition(3), str(tmp_path / name), least, file_bytes=1000).toPandas()
        assert manifest["records"].sum() == len(ROWS)
        assert got(warc.read_archives(spark, str(tmp_path / name))) == expected(ROWS, least)
        files[name] = {p.name: p.read_bytes() for p in (tmp_path / name / "archives").glob("*.warc.gz")}
        assert {n: hashlib.sha256(d).hexdigest() for n, d in files[name].items()} == dict(zip(manifest["name"], manifest["sha256"], strict=True))
    assert files["one"] == files["two"] and len(files["one"]) > 2
    payloads = {r["page_id"]: r["payload"] for r in warc.read_archives(spark, str(tmp_path / "one")).where("record_type = 'response'").collect()}
    assert payloads[3] == "same é".encode() and payloads[2**40] == b"\r\n\r\nWARC/1.1\r\n"


def test_whole_table_and_empty_table(spark, odd_dir, tmp_path):
    pages = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/pages.parquet").select("page_id", "url", "html").collect()]
    assert got(warc.archive_round_trip(spark, odd_dir)) == expected(pages)
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert warc.archive_round_trip(spark, str(tmp_path)).count() == 0


def test_damage_is_noticed():
    data = warc.record(1, "u", b"payload", None).replace(b"payload\r\n", b"damaged\r\n")
    with pytest.raises(ValueError, match="damaged"):
        list(warc.records(gzip.compress(data)))
    assert FileSystem.from_uri("/tmp")[1] == "/tmp"


def test_archives_must_match_their_manifest(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "SHARD_BYTES", 150_000)
    warc.write_archives(spark.createDataFrame(ROWS, "page_id long, url string, html string"), str(tmp_path), file_bytes=1000)
    files = sorted((tmp_path / "archives").glob("*.warc.gz"))
    assert warc.read_archives(spark, str(tmp_path)).count() == len(ROWS)
    whole = files[1].read_bytes()
    files[1].write_bytes(b"")
    with pytest.raises(ValueError, match=files[1].name):
        warc.read_archives(spark, str(tmp_path))
    files[1].write_bytes(whole)
    files[1].with_name("more.warc.gz").write_bytes(whole)
    with pytest.raises(ValueError, match="more"):
        warc.read_archives(spark, str(tmp_path))
