"""Results that must not depend on how large a table is or where in it a value stands."""

import uuid

import pytest
from pyspark.sql import functions as F

from fleetframe.operators.ordered import previous_in_order, running_total
from fleetframe.plans.traffic import margin_probabilities


@pytest.mark.parametrize("key", ["id", "timestamp_ntz'2024-01-01' + make_dt_interval(0, id)", "concat('k', lpad(id, 4, '0'))", "-id / 7"])
def test_many_ranges_equal_one(spark, key):
    rows = spark.range(500).select(F.expr(key).alias("k"), (F.col("id") % 2).alias("g"), "id")
    for op in (lambda n: running_total(rows, ["g"], ["k"], F.col("id"), "out", rows_per_bucket=n),
               lambda n: previous_in_order(rows, ["g"], ["k"], "id", "out", rows_per_bucket=n)):
        many, one = ({r["id"]: r["out"] for r in op(n).collect()} for n in (9, 4_000_000))
        assert many == one


def test_margins_become_probabilities(spark):
    p = spark.range(1).select(margin_probabilities(F.array(F.lit(-3.0), F.lit(-1.0), F.lit(-2.0))).alias("p")).first()["p"]
    assert sum(p) == pytest.approx(1) and p.index(max(p)) == 1 and max(p) > 0.8


def test_a_table_for_model_fits_is_spread_over_tasks(spark):
    from fleetframe.session import new_run_dir, write_and_reload
    rows = write_and_reload(spark.range(0, 1000, 1, 1), f"{new_run_dir(spark, 'test')}/rows", rows_per_file=100)
    assert len(rows.inputFiles()) == 10 and rows.count() == 1000
