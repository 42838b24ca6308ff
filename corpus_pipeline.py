"""Prepare a corpus: drop poor documents, shared lines, near-duplicates and
benchmark leaks, then mix the sources to their target weights.

Every stage takes (spark, docs, folder) and works on all documents that the stage
before it kept.  All but the last return the columns of ``docs``; the last repeats each
document as often as the mix takes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.llm import decontaminate, line_dedup, mixing, quality, simhash
from fleetframe.llm.frames import stored
from fleetframe.session import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the text rules and are more than the boilerplate of their source, without that boilerplate."""
    return quality.drop_poor_documents(docs)


def shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each line of at least 10 characters stays in one document only; documents that this leaves with too few words go."""
    left = line_dedup.drop_shared_lines(docs)
    return left.where((F.col("n_dropped") == 0) | (mixing.word_count("text") >= quality.MIN_WORDS)).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints over three-word shingles are at most three bits apart."""
    return simhash.keep_one_per_group(docs, shingle=3, distance=3)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without items of the benchmark table in ``folder``."""
    return decontaminate.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated so that the words of the sources share weights 1, 2, 3 in turn."""
    return mixing.mix(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", shared_lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_leaks),
    ("source mix", source_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each written to the shared folder before the next."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "pipeline")
    return STAGES[-1][1](spark, docs, folder)
