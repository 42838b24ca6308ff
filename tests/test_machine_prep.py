"""Laws of the seeded split, resample, scaling and encoding of machine rows."""

import math

import pandas as pd
from pyspark.sql import functions as F

from fleetframe.plans import machine


def test_split_keeps_label_shares(spark, sf_dir):
    rows = machine.load(spark, sf_dir)
    split = machine.split(rows).select("udi", "machine_failure", "subset").toPandas()
    assert split["udi"].is_unique and len(split) == rows.count()
    for _, grp in split.groupby("machine_failure"):
        n = len(grp)
        counts = grp["subset"].value_counts()
        assert counts.get("train", 0) == math.floor(0.6 * n)
        assert counts.get("validation", 0) == math.floor(0.2 * n)
        assert counts.get("test", 0) == n - math.floor(0.6 * n) - math.floor(0.2 * n)
    again = machine.split(rows).select("udi", "subset").toPandas().sort_values("udi").reset_index(drop=True)
    assert again.equals(split[["udi", "subset"]].sort_values("udi").reset_index(drop=True))


def test_balanced_resample_laws(spark):
    import os
    big = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.1"
    rows = machine.load(spark, big)
    n = rows.count()
    drawn = machine.machine_balanced_resample(spark, big).toPandas()
    assert abs(len(drawn) - n) <= 0.05 * n
    share = (drawn["machine_failure"] == 1).mean()
    assert 0.45 <= share <= 0.55
    assert set(drawn["udi"]) <= set(r["udi"] for r in rows.select("udi").collect())
    assert not drawn.duplicated(["udi", "copy"]).any()
    again = machine.machine_balanced_resample(spark, big).toPandas()
    assert len(again) == len(drawn)


def test_standard_scale_matches_pandas(spark, sf_dir):
    rows = machine.split(machine.load(spark, sf_dir)).toPandas()
    train = rows[rows["subset"] == "train"]
    got = machine.machine_standard_scale(spark, sf_dir).toPandas().set_index("udi").sort_index()
    for c in machine.MEASUREMENTS:
        mean, std = train[c].mean(), train[c].std(ddof=0)
        want = ((rows.set_index("udi")[c] - mean) / std).sort_index()
        pd.testing.assert_series_equal(got[c], want, check_names=False, rtol=1e-9)


def test_type_encoding_drops_first_category(spark, sf_dir):
    enc = machine.machine_type_encoding(spark, sf_dir)
    assert enc.columns == ["udi", "type_index", "type_L", "type_M"]
    joined = enc.join(machine.load(spark, sf_dir).select("udi", F.trim("type").alias("t")), "udi").toPandas()
    assert (joined.loc[joined.t == "H", ["type_index", "type_L", "type_M"]].values == [0, 0, 0]).all()
    assert (joined.loc[joined.t == "M", ["type_index", "type_L", "type_M"]].values == [2, 0, 1]).all()
