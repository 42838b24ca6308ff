"""Delimited text sources and the media catalogue on files the tests write."""

import os
import uuid

import pytest
from fleetframe.sources.media import scan_media


def _folder(spark):
    base = spark.sparkContext.getCheckpointDir().replace("file:", "")
    path = os.path.join(base, f"sources-{uuid.uuid4().hex}")
    os.makedirs(path)
    return path


def test_media_catalogue_reads_split_and_class(spark):
    folder = _folder(spark)
    for split, cls, name in (("train", "good", "a.png"), ("test", "crack", "b.png"), ("test", "good", "c.png")):
        os.makedirs(os.path.join(folder, split, cls), exist_ok=True)
        with open(os.path.join(folder, split, cls, name), "wb") as f:
            f.write(b"x" * 10)
    got = sorted((r["split"], r["class"], r["file"], r["bytes"]) for r in scan_media(spark, folder, "*.png").collect())
    assert got == [("test", "crack", "b.png", 10), ("test", "good", "c.png", 10), ("train", "good", "a.png", 10)]
