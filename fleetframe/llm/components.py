"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.llm.frames import stored


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node of its component) that connect what the links (a, b) connect."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[:len(a)], at[len(a):]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[a], label[b])
        before = label.copy()
        for side in (label[a], label[b], a, b):
            np.minimum.at(label, side, least)
        label = label[label]
        if np.array_equal(label, before):
            break
    inner = label != np.arange(len(nodes))
    return nodes[inner], nodes[label[inner]]


def _forests(links: DataFrame) -> DataFrame:
    """Every batch of links replaced by its forest, to shorten the rounds to come."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = forest(batch.column(0).to_numpy(), batch.column(1).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return links.mapInArrow(run, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (a, b): every linked node and the smallest node of its component,
    for ``links`` (a, b) of type long; the smallest node itself has no row.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller ones.  Both need only a
    minimum per node and a join with it, so a node with very many neighbours
    does not have to fit in one task.  Each round is written to the shared
    folder."""
    larger = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = stored(_forests(links.where("a != b")).select(*larger).distinct(), "components")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen or not state[0]:
            return links
        seen = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        wide = wide.where("a != b").select(*larger).distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("least"))
        near = wide.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(_forests(near.union(least)).select(*larger).distinct(), "components")
