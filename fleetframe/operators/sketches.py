"""A small matrix that stands for a large one, to find its main directions in one pass.

Frequent directions (Liberty 2013): rows gather in a buffer; when it is full, every direction loses the
strength of the weakest one kept, and the rest fit into ``size`` rows.  Sketches of parts of a table are
merged in the same way, so partitions work apart and no task sees more than a few sketches.  For the matrix A and its sketch B,
|A'A - B'B| is at most the squared error of the best rank-k copy of A divided by ``size`` - k.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketches merged by one task.
FAN_IN = 16


def shrink(rows: np.ndarray, size: int) -> np.ndarray:
    """At most ``size`` rows with nearly the same directions and strengths as ``rows``."""
    if len(rows) <= size:
        return rows
    _, strength, directions = np.linalg.svd(rows, full_matrices=False)
    least = strength[size] if len(strength) > size else 0.0
    return np.sqrt(np.maximum(strength[:size] ** 2 - least ** 2, 0.0))[:, None] * directions[:size]


def sketch(rows: np.ndarray, size: int) -> np.ndarray:
    """The sketch of ``rows``, taken in by blocks of ``size``."""
    held = np.empty((0, rows.shape[1]))
    for start in range(0, len(rows), size):
        held = shrink(np.vstack([held, rows[start:start + size]]), size)
    return held


def main_directions(held: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` strongest directions of a sketch, as rows of length 1; fewer if the sketch has no more."""
    _, strength, directions = np.linalg.svd(held, full_matrices=False)
    return directions[:count][strength[:count] > 1e-9 * max(strength[0], 1e-300)]


def merge_sketches(parts: DataFrame, group: str, n_parts: int, size: int) -> DataFrame:
    """One sketch for each ``group``.  ``parts`` holds ``group``, ``part`` (0 to ``n_parts`` - 1), ``width`` and ``sketch``,
    the numbers of its rows as bytes."""

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = np.vstack([np.frombuffer(s).reshape(-1, w) for s, w in zip(pdf["sketch"], pdf["width"], strict=True)])
        return pd.DataFrame({group: [pdf[group].iloc[0]], "part": [pdf["part"].iloc[0] // FAN_IN], "width": [rows.shape[1]], "sketch": [sketch(rows, size).tobytes()]})

    while n_parts > 1:
        parts = parts.select(group, "part", "width", "sketch").groupBy(group, F.floor(F.col("part") / FAN_IN)).applyInPandas(merge, parts.schema)
        n_parts = -(-n_parts // FAN_IN)
    return parts
