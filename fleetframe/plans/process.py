"""Wide semiconductor process table: profiling, screening and its effect.

``process_runs`` has one row per run and one column per sensor.  Column
profiles are computed on the long form (column, value), grouped by column,
so the work is spread over all values of all columns and the number of
columns never widens a code-generated stage.  Only per-column summaries
(a few numbers per sensor, bounded by the schema) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetframe.functions.columns import q
from fleetframe.operators.ordered import exact_quantiles
from fleetframe.operators.quality import approx_fences, box_stats, stack_columns
from fleetframe.session import new_run_dir, read_table, write_and_reload

ID = "run_id"
META = ["run_id", "run_time", "pass_fail"]
#: A sensor column with this share of nulls or more is dropped by screening.
MAX_NULL_RATIO = 0.1
#: A run with this share of outlying cells or more is dropped by screening.
MAX_OUTLIER_RATIO = 0.04
FENCE_K = 1.5


def load(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "process_runs")


def sensor_columns(df: DataFrame) -> list[str]:
    numeric = ("double", "float", "int", "bigint", "smallint", "tinyint")
    return [c for c, t in df.dtypes if c not in META and t in numeric]


def _with_all_columns(spark: SparkSession, stats: DataFrame, cols: list[str]) -> DataFrame:
    names = spark.createDataFrame([(c,) for c in cols], "column string")
    return names.join(stats, "column", "left")


def process_box_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = load(spark, sf_dir)
    cols = sensor_columns(raw)
    stats = box_stats(stack_columns(raw, cols), ["column"], FENCE_K)
    out = _with_all_columns(spark, stats, cols)
    return out.select("column", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "q1", "median", "q3",
                      "lo_whisker", "hi_whisker", F.col("outliers").cast("long"))


def process_approx_fences(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = load(spark, sf_dir)
    cols = sensor_columns(raw)
    stats = approx_fences(stack_columns(raw, cols), ["column"], FENCE_K)
    out = _with_all_columns(spark, stats, cols)
    return out.select("column", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "q1", "q3", "lower", "upper",
                      F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers"))


def screen(raw: DataFrame) -> DataFrame:
    """Uniqueness, completeness, validity and consistency screening.

    1. Runs repeated in every column but the id keep the smallest id.
    2. Sensor columns with a null share of ``MAX_NULL_RATIO`` or more are
       dropped, then runs with any remaining null.
    3. Runs whose share of cells outside the 1.5 IQR fences (exact linear
       quartiles of the complete runs) is ``MAX_OUTLIER_RATIO`` or more are
       dropped.
    4. Non-numeric and constant sensor columns are dropped.
    """
    body = [c for c in raw.columns if c != ID]
    unique = raw.groupBy(*[q(c) for c in body]).agg(F.min(ID).alias(ID)).select(*raw.columns)
    features = [c for c in raw.columns if c not in META]
    row = unique.agg(F.count(F.lit(1)).alias("_n"),
                     *[F.count_if(q(c).isNull()).alias(f"_z{i}") for i, c in enumerate(features)]).first()
    n = row["_n"] or 0
    kept = [c for i, c in enumerate(features) if n and row[f"_z{i}"] / n < MAX_NULL_RATIO]
    complete = unique.select(*[c for c in raw.columns if c in META or c in kept]).dropna()
    numeric = [c for c in sensor_columns(complete) if c in kept]
    if numeric:
        quarts = exact_quantiles(stack_columns(complete, numeric), ["column"], "value", {"q1": 0.25, "q3": 0.75})
        fences = {r["column"]: (r["q1"], r["q3"]) for r in quarts.collect()}  # one row per sensor column
        outside = []
        for c in numeric:
            q1, q3 = fences.get(c, (None, None))
            if q1 is None:
                continue
            lo, hi = q1 - FENCE_K * (q3 - q1), q3 + FENCE_K * (q3 - q1)
            outside.append(((q(c) < lo) | (q(c) > hi)).cast("int"))
        count = sum(outside[1:], outside[0]) if outside else F.lit(0)
        valid = complete.filter(count / F.lit(float(len(numeric))) < MAX_OUTLIER_RATIO)
    else:
        valid = complete
    spread = valid.agg(*[F.var_samp(q(c)).alias(c) for c in numeric]).first() if numeric else None
    constant = [c for c in numeric if spread[c] is not None and spread[c] == 0]
    final = [c for c in valid.columns if c in META or (c in numeric and c not in constant)]
    return valid.select(*final)


def cleaning_effect(before: DataFrame, after: DataFrame) -> DataFrame:
    """Outlier cells (fences recomputed on each side) and sample deviations of
    every sensor column present before and after screening."""
    shared = [c for c in sensor_columns(before) if c in sensor_columns(after)]
    long = (stack_columns(before, shared).withColumn("side", F.lit("before"))
            .unionByName(stack_columns(after, shared).withColumn("side", F.lit("after"))))
    stats = box_stats(long, ["side", "column"], FENCE_K)
    spread = long.groupBy("side", "column").agg(F.stddev_samp("value").alias("std"))
    both = stats.join(spread, ["side", "column"])
    wide = both.groupBy("column").agg(
        F.max(F.when(F.col("side") == "before", F.col("outliers"))).alias("outliers_before"),
        F.max(F.when(F.col("side") == "after", F.col("outliers"))).alias("outliers_after"),
        F.max(F.when(F.col("side") == "before", F.col("std"))).alias("std_before"),
        F.max(F.when(F.col("side") == "after", F.col("std"))).alias("std_after"))
    return wide.select("column", F.coalesce("outliers_before", F.lit(0)).cast("long").alias("outliers_before"),
                       F.coalesce("outliers_after", F.lit(0)).cast("long").alias("outliers_after"),
                       "std_before", "std_after",
                       F.coalesce(F.col("std_after") < F.col("std_before"), F.lit(False)).alias("std_fell"))


def process_cleaning_effect(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = load(spark, sf_dir)
    return cleaning_effect(raw, screen(raw))


# ------------------------------------------------------------ sensor screening and failure drivers

SENSOR_PREFIX = "sensor_"
DRIVERS_PER_TOOL = 10


def readings(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith(SENSOR_PREFIX)]


def screen_sensors(raw: DataFrame) -> tuple[DataFrame, list[tuple[str, int, int]]]:
    """Runs and sensors that pass all checks, and (step, runs removed, sensors removed) of each step.

    Sparse sensors go first, then runs with a missing reading, then runs with too many
    readings outside the fences of the complete runs, and last the sensors that are constant
    in the runs left.  The audit and the fences are bounded by the number of sensors.
    """
    sensors = readings(raw)
    row = raw.agg(F.count(F.lit(1)).alias("n"),
                  *[F.count(q(c)).alias(f"k{i}") for i, c in enumerate(sensors)]).first()
    total = row["n"]
    filled = [c for i, c in enumerate(sensors) if total and (total - row[f"k{i}"]) / total < MAX_NULL_RATIO]
    complete = raw.drop(*[c for c in sensors if c not in filled]).dropna(subset=filled) if filled else raw.drop(*sensors)
    quartiles = exact_quantiles(stack_columns(complete, filled), ["column"], "value",
                                {"q1": 0.25, "q3": 0.75}).collect() if filled else []
    outside = F.lit(0)
    for r in quartiles:
        reach = FENCE_K * (r["q3"] - r["q1"])
        value = q(r["column"])
        outside = outside + ((value < r["q1"] - reach) | (value > r["q3"] + reach)).cast("int")
    valid = complete.filter(outside / F.lit(float(max(len(filled), 1))) < MAX_OUTLIER_RATIO)
    left = valid.agg(F.count(F.lit(1)).alias("n"),
                     *[(F.min(q(c)) < F.max(q(c))).alias(f"v{i}") for i, c in enumerate(filled)]).first()
    varying = [c for i, c in enumerate(filled) if left[f"v{i}"]]
    n_complete = complete.count()
    audit = [("sparse sensors", 0, len(sensors) - len(filled)), ("incomplete runs", total - n_complete, 0),
             ("outlying runs", n_complete - left["n"], 0), ("constant sensors", 0, len(filled) - len(varying))]
    return valid.drop(*[c for c in filled if c not in varying]), audit


def process_quality_screening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The clean readings, one row per run and sensor; writes them with one
    column per sensor, and what each step removed."""
    run = new_run_dir(spark, "process_quality_screening")
    clean, audit = screen_sensors(load(spark, sf_dir))
    spark.createDataFrame(audit, "step string, runs_removed bigint, sensors_removed int").write.parquet(f"{run}/audit")
    clean = write_and_reload(clean, f"{run}/clean")
    if not readings(clean):
        return spark.createDataFrame([], "run_id bigint, sensor string, value double, pass_fail int")
    return stack_columns(clean, readings(clean), ["run_id", "pass_fail"]).select(
        "run_id", F.col("column").alias("sensor"), "value", F.col("pass_fail").cast("int").alias("pass_fail"))


def failure_drivers(raw: DataFrame, k: int = DRIVERS_PER_TOOL) -> DataFrame:
    """Per tool, the ``k`` sensors whose mean differs most between failed and passed
    runs, in sample deviations of the tool's readings."""
    tool = F.upper(F.regexp_replace("tool", r"^\s+|\s+$", ""))
    long = stack_columns(raw.withColumn("tool", tool).filter(F.col("tool") != ""), readings(raw), ["tool", "pass_fail"])
    value, failed, passed = F.col("value"), F.col("pass_fail") == 1, F.col("pass_fail") == -1
    stats = long.groupBy("tool", F.col("column").alias("sensor")).agg(
        F.count_if(failed).alias("failed"), F.count_if(passed).alias("passed"),
        F.avg(F.when(failed, value)).alias("mean_failed"), F.avg(F.when(passed, value)).alias("mean_passed"),
        F.stddev_samp(value).alias("_sd"), (F.min(value) < F.max(value)).alias("_varies"))
    ranked = (stats.filter("failed > 0 AND passed > 0 AND _varies")
              .withColumn("effect", (F.col("mean_failed") - F.col("mean_passed")) / F.col("_sd")))
    # a tool has one row per sensor here
    order = Window.partitionBy("tool").orderBy(F.abs("effect").desc(), "sensor")
    return (ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("tool", "rank", "sensor", "failed", "passed", "mean_failed", "mean_passed", "effect"))


def process_failure_drivers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return failure_drivers(load(spark, sf_dir))
