"""Catalogue a folder tree of media files (sound clips, images).

The tree is read with Spark's ``binaryFile`` source and recursive lookup;
only file metadata is selected, so file contents are never read.  The split
and class come from the first two folder levels below the root (plain names
or ``key=value`` names).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _level(parts, i: int):
    part = F.element_at(parts, i)
    return F.when(part.contains("="), F.substring_index(part, "=", -1)).otherwise(part)


def scan_media(spark: SparkSession, root: str, file_glob: str = "*") -> DataFrame:
    """One row per file below ``root`` matching ``file_glob``: path, split,
    class, file name, extension, size in bytes and modification time."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", file_glob).load(root)
             .select("path", "length", "modificationTime"))
    base = root.rstrip("/")
    rel = F.regexp_replace(F.regexp_replace(F.col("path"), "^file:", ""), "^" + base.replace("file:", "") + "/", "")
    parts = F.split(rel, "/")
    name = F.element_at(parts, -1)
    return files.select(
        "path", _level(parts, 1).alias("split"),
        F.when(F.size(parts) > 2, _level(parts, 2)).alias("class"),
        name.alias("file"), F.lower(F.regexp_extract(name, r"\.([^.]+)$", 1)).alias("extension"),
        F.col("length").alias("bytes"), F.col("modificationTime").alias("modified"))
