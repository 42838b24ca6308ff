"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.session import new_run_dir, write_and_reload

#: White space as the corpus jobs understand it: a blank and the control characters 9 to 13.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def spare_name(df: DataFrame, stem: str) -> str:
    """``stem``, lengthened until no column of ``df`` bears that name."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back: a stage that
    later steps read several times, and that survives lost executors."""
    return write_and_reload(df, new_run_dir(df.sparkSession, job))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, although ``body`` may use
    it inside functions that run for every element of an array."""
    return F.transform(F.array(value), body)[0]


def plain_words(text: Column) -> Column:
    """Words without case or punctuation: runs of digits, A-Z in lower case and
    characters beyond ASCII; none for a null text.

    The Kelvin sign is set aside: it is the one character beyond ASCII whose
    lower case is an ASCII letter alone."""
    plain = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u0137")))
    return F.array_remove(F.split(plain, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def pieces(batch: pa.RecordBatch, text: str, max_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``max_bytes`` of ``text`` each (one row at
    least), so that Python holds few long texts at a time."""
    start, held = 0, 0
    sizes = pc.binary_length(batch.column(text)).to_pylist()
    for i, size in enumerate(sizes):
        if held and held + (size or 0) > max_bytes:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size or 0
    if start < batch.num_rows:
        yield batch.slice(start)
