"""Forecasts from unbroken windows beat repeating the last hour."""

from pyspark.sql import functions as F

from fleetframe.operators.windows import sequence_patches


def test_patches_overlap(spark):
    x = F.sequence(F.lit(0), F.lit(95))
    patches = spark.range(1).select(sequence_patches(x, 96).alias("p")).first()["p"]
    assert patches == [list(range(start, start + 16)) for start in range(0, 81, 8)]
