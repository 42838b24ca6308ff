"""Milling-machine snapshots: class balance, preparation, points store, plots as tables.

The model jobs (failure classifier, cascade, learning curve and
permutation importance) live in :mod:`fleetframe.plans.machine_models`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetframe.operators import prep
from fleetframe.session import new_run_dir, read_table, write_and_reload

MEASUREMENTS = ["air_temperature", "process_temperature", "rotational_speed", "torque", "tool_wear"]
FLAGS = ["machine_failure", "twf", "hdf", "pwf", "osf", "rnf"]
SEED = 42


def load(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "machine_status")


def machine_class_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = load(spark, sf_dir)
    per = rows.groupBy("machine_failure").agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(c).cast("long").alias(c) for c in FLAGS[1:]])
    # one row per label, so the whole-table window is tiny
    total = F.sum("rows").over(Window.partitionBy())
    return per.select("machine_failure", "rows", (F.lit(100.0) * F.col("rows") / total).alias("pct"), *FLAGS[1:])


def machine_class_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    return prep.class_weights(load(spark, sf_dir), "machine_failure").withColumn("label", F.col("label").cast("int"))


def failure_class(df: DataFrame) -> DataFrame:
    """``class`` = 1*twf + 2*hdf + 3*pwf and ``multiple`` (more than one of them set)."""
    return (df.withColumn("class", (F.col("twf") + 2 * F.col("hdf") + 3 * F.col("pwf")).cast("int"))
            .withColumn("multiple", (F.col("twf") + F.col("hdf") + F.col("pwf")) > 1))


def machine_encode_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = failure_class(load(spark, sf_dir)).filter(F.col("class").between(1, 3))
    return rows.select("udi", "class", (F.col("class") - 1).alias("index"), "multiple")


def split(rows: DataFrame) -> DataFrame:
    """Seeded 60/20/20 train, validation and test split within each label."""
    return prep.stratified_split(rows, "udi", "machine_failure", seed=SEED)


def machine_stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    return split(load(spark, sf_dir)).select("udi", "subset")


def machine_standard_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = split(load(spark, sf_dir))
    params = prep.fit_standard(rows.filter(F.col("subset") == "train"), MEASUREMENTS)
    return prep.apply_standard(rows, params).select("udi", *MEASUREMENTS)


def machine_type_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = split(load(spark, sf_dir))
    vocab = prep.fit_vocabulary(rows.filter(F.col("subset") == "train"), "type")
    encoded = prep.apply_vocabulary(rows, "type", vocab)
    return encoded.select("udi", "type_index", *[f"type_{v}" for v in vocab[1:]])


def machine_balanced_resample(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = load(spark, sf_dir).select("udi", "machine_failure")
    return prep.balanced_resample(rows, "udi", "machine_failure", seed=SEED).select(
        "udi", "machine_failure", F.col("copy").cast("int"))


def equal_width_histogram(long: DataFrame, bins: int = 20) -> DataFrame:
    """Histogram per (measurement, label) over (measurement, label, x) rows.

    Edges run from each measurement's min to max; bin i is
    [edge_i, edge_i+1), the last bin also holds the max; zero-count bins are
    kept.  Bounds are one row per measurement and reach the driver.
    """
    valid = long.filter(F.col("x").isNotNull())
    bounds = {r["measurement"]: (r["lo"], r["hi"]) for r in
              valid.groupBy("measurement").agg(F.min("x").alias("lo"), F.max("x").alias("hi")).collect()}
    labels = [r["label"] for r in long.select("label").distinct().collect()]
    lo = F.col("_lo")
    width = (F.col("_hi") - lo) / bins
    with_bounds = valid.join(
        F.broadcast(long.sparkSession.createDataFrame(
            [(m, a, b) for m, (a, b) in bounds.items()], "measurement string, _lo double, _hi double")),
        "measurement")
    raw_bin = F.floor(F.try_divide(F.col("x") - lo, width))
    fixed = (F.when(F.col("x") < lo + raw_bin * width, raw_bin - 1)
             .when(F.col("x") >= lo + (raw_bin + 1) * width, raw_bin + 1).otherwise(raw_bin))
    binned = with_bounds.withColumn(
        "bin", F.when(width == 0, F.lit(0)).otherwise(F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1))).cast("int"))
    counts = binned.groupBy("measurement", "label", "bin").agg(F.count(F.lit(1)).alias("count"))
    totals = binned.groupBy("measurement", "label").agg(F.count(F.lit(1)).alias("_n"))
    grid = long.sparkSession.createDataFrame(
        [(m, lab, b, a, c) for m, (a, c) in bounds.items() for lab in labels for b in range(bins)],
        "measurement string, label int, bin int, _lo double, _hi double")
    w = (F.col("_hi") - F.col("_lo")) / bins
    out = (grid.join(counts, ["measurement", "label", "bin"], "left")
           .join(totals, ["measurement", "label"], "left")
           .withColumn("count", F.coalesce("count", F.lit(0)).cast("long")))
    return out.select(
        "measurement", "label", "bin",
        (F.col("_lo") + F.col("bin") * w).alias("lower"),
        F.when(F.col("bin") == bins - 1, F.col("_hi")).otherwise(F.col("_lo") + (F.col("bin") + 1) * w).alias("upper"),
        "count",
        F.when(w > 0, F.try_divide(F.col("count").cast("double"), F.col("_n") * w)).alias("density"))


def machine_histogram(spark: SparkSession, sf_dir: str, bins: int = 20) -> DataFrame:
    rows = load(spark, sf_dir)
    long = rows.select(F.col("machine_failure").alias("label"), F.explode(F.array(*[
        F.struct(F.lit(m).alias("measurement"), F.col(m).cast("double").alias("x")) for m in MEASUREMENTS])).alias("_p"))
    long = long.select("label", "_p.measurement", "_p.x")
    return equal_width_histogram(long, bins)


def kernel_density(values: DataFrame, group: str, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on ``points`` evenly spaced grid
    points from the overall min to max, Scott's bandwidth s * n^(-1/5).

    Each row is scored against the grid inside its task and aggregated
    map-side, so only (group, point) partial sums are shuffled.
    """
    valid = values.filter(F.col(value).isNotNull())
    lo_hi = valid.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    lo, hi = lo_hi["lo"], lo_hi["hi"]
    if lo is None:
        return values.sparkSession.createDataFrame([], f"{group} int, point int, {value} double, density double")
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    stats = valid.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp(value).alias("_s"))
    bw = F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    scored = (valid.join(F.broadcast(stats), group)
              .withColumn("_h", bw)
              .select(group, "_n", "_s", "_h", F.col(value).alias("_x"),
                      F.posexplode(F.array_repeat(F.lit(0), points)).alias("point", "_z")))
    grid_value = F.lit(lo) + F.col("point") * F.lit(step)
    kernel = F.exp(-F.pow((grid_value - F.col("_x")) / F.col("_h"), 2) / 2) / (F.col("_h") * math.sqrt(2 * math.pi))
    dens = (scored.withColumn("_k", F.when((F.col("_n") >= 2) & (F.col("_s") > 0), kernel))
            .groupBy(group, "point").agg(F.avg("_k").alias("density")))
    return dens.select(group, F.col("point").cast("int"), grid_value.alias(value), "density")


def machine_torque_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = load(spark, sf_dir).select(F.col("machine_failure").alias("label"), "torque")
    return kernel_density(rows, "label", "torque", 200)


POINT_START = "2024-01-01 00:00:00"


def to_points(rows: DataFrame, measurement: str = "machine", fields: list[str] = MEASUREMENTS + FLAGS) -> DataFrame:
    """Tagged measurement points, one per non-null field; time is the start
    instant plus (udi mod 10,000,000) minutes."""
    ts = F.timestamp_add("MINUTE", F.pmod(F.col("udi"), F.lit(10_000_000)),
                         F.to_timestamp(F.lit(POINT_START)))
    long = rows.select(
        F.lit(measurement).alias("measurement"), "udi", ts.alias("ts"), "product_id", "type",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("double").alias("value"))
                            for f in fields])).alias("_p"))
    return (long.select("measurement", "udi", "ts", "product_id", "type", "_p.field", "_p.value")
            .filter(F.col("value").isNotNull()))


def write_points(points: DataFrame, path: str) -> DataFrame:
    """Store points partitioned by measurement and UTC date."""
    dated = points.withColumn("date", F.to_date("ts"))
    dated.write.partitionBy("measurement", "date").parquet(path)
    return dated


def query_points(spark: SparkSession, path: str, start: str, stop: str, fields: list[str],
                 measurement: str = "machine") -> DataFrame:
    """Points of one measurement in [start, stop), pivoted to one column per field."""
    stored = spark.read.parquet(path)
    lo, hi = F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(stop))
    chosen = stored.filter((F.col("measurement") == measurement)
                           & (F.col("date") >= F.to_date(lo)) & (F.col("date") <= F.to_date(hi))
                           & (F.col("ts") >= lo) & (F.col("ts") < hi)
                           & F.col("field").isin(fields))
    return chosen.groupBy("ts", "product_id", "type").pivot("field", fields).agg(F.first("value"))


def machine_points_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    run = new_run_dir(spark, "machine_points_write")
    write_points(to_points(load(spark, sf_dir)), f"{run}/points")
    stored = spark.read.parquet(f"{run}/points")
    return stored.select("measurement", "udi", "ts", "product_id", "type", "field", "value")


def machine_points_query(spark: SparkSession, sf_dir: str, start: str = "2024-01-01 00:00:00",
                         stop: str = "2024-01-31 00:00:00",
                         fields: tuple[str, ...] = ("torque", "tool_wear", "machine_failure")) -> DataFrame:
    run = new_run_dir(spark, "machine_points_query")
    write_points(to_points(load(spark, sf_dir)), f"{run}/points")
    return write_and_reload(query_points(spark, f"{run}/points", start, stop, list(fields)), f"{run}/result")
