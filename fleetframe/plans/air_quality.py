"""Hourly air-quality exports: typed ingest and per-hour profiles.

The raw export is text: day-first dates, dotted times, decimal commas and
``-200`` for a missing value.  Ingest types it once with built-in
expressions (no Python per row); duplicates are resolved per
(station, time) with a window, so the work is partitioned by station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetframe.functions.columns import nan_to_null, null_count, number_from_text, q
from fleetframe.session import new_run_dir, read_table, write_and_reload

MEASURES = ["co_gt", "pt08_s1_co", "nmhc_gt", "c6h6_gt", "pt08_s2_nmhc", "nox_gt", "pt08_s3_nox", "no2_gt",
            "pt08_s4_no2", "pt08_s5_o3", "temperature", "rel_humidity", "abs_humidity"]
#: Value the export writes for a missing measurement.
MISSING = -200.0
TIME_FORMAT = "dd/MM/yyyy HH.mm.ss"


def empty_columns(df: DataFrame) -> list[str]:
    """Columns null in every row (one aggregate row reaches the driver)."""
    row = df.agg(*[F.count(q(c)).alias(f"_n{i}") for i, c in enumerate(df.columns)]).first()
    return [c for i, c in enumerate(df.columns) if row[f"_n{i}"] == 0]


def parse_time(date: str, time: str):
    text = F.concat_ws(" ", F.trim(q(date)), F.trim(q(time)))
    parsed = F.try_to_timestamp(text, F.lit(TIME_FORMAT)).cast("timestamp_ntz")
    return F.when(q(date).isNotNull() & q(time).isNotNull(), parsed)


def typed_rows(raw: DataFrame) -> DataFrame:
    """Typed rows with ``ts``; rows whose date or time fails are kept with a null ts."""
    drop = set(empty_columns(raw))
    measures = [m for m in MEASURES if m in raw.columns and m not in drop]
    values = []
    for m in measures:
        v = nan_to_null(number_from_text(q(m), decimal_comma=True))
        values.append(F.when(v != MISSING, v).alias(m))
    return raw.select("station_id", parse_time("obs_date", "obs_time").alias("ts"), *values)


def one_per_time(typed: DataFrame) -> DataFrame:
    """One row per (station, ts): fewest nulls, then the smallest values."""
    measures = [c for c in typed.columns if c not in ("station_id", "ts")]
    order = [null_count(measures)] + [q(m).asc_nulls_last() for m in measures]
    w = Window.partitionBy("station_id", "ts").orderBy(*order)
    return typed.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def ingest(raw: DataFrame) -> DataFrame:
    return one_per_time(typed_rows(raw).filter(F.col("ts").isNotNull()))


def air_quality_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed hourly table; writes it and the count of rows dropped for a bad date or time."""
    raw = read_table(spark, sf_dir, "air_quality")
    run = new_run_dir(spark, "air_quality_ingest")
    typed = typed_rows(raw)
    typed.agg(F.count_if(F.col("ts").isNull()).alias("bad_time_rows"),
              F.count(F.lit(1)).alias("raw_rows")).write.json(f"{run}/dropped")
    return write_and_reload(one_per_time(typed.filter(F.col("ts").isNotNull())), f"{run}/typed")


def hourly_profile(typed: DataFrame, value: str = "co_gt") -> DataFrame:
    """Mean of ``value`` per station and hour of day, one column per hour.

    Conditional averages in one aggregation: no pivot pre-pass and no second
    shuffle.  Stations without any value keep a row of nulls.
    """
    hour = F.hour("ts")
    return typed.groupBy("station_id").agg(
        *[F.avg(F.when(hour == h, q(value))).alias(f"h{h:02d}") for h in range(24)])


def air_quality_hourly_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hourly_profile(ingest(read_table(spark, sf_dir, "air_quality")))


# ---------------------------------------------------------------- forecast

WINDOW = 24
TARGET = "co_gt"
TRAIN_SHARE = 0.8
MAX_NULL_SHARE = 0.5


def forecast_samples(typed: DataFrame) -> tuple[DataFrame, list[str]]:
    """24-hour windows of min-max scaled measures (scaled on training hours)
    with the next hour's CO, tagged train or test by the target hour's
    position in its station's history."""
    from pyspark.ml.functions import array_to_vector

    from fleetframe.operators import prep
    from fleetframe.operators.windows import segment_ids, sequence_windows
    measures = [c for c in typed.columns if c not in ("station_id", "ts")]
    row = typed.agg(F.count(F.lit(1)).alias("_n"), *[F.count(q(m)).alias(m) for m in measures]).first()
    kept = [m for m in measures if row["_n"] and 1 - row[m] / row["_n"] < MAX_NULL_SHARE]
    w = Window.partitionBy("station_id").orderBy("ts")
    ranked = (typed.withColumn("_pos", F.row_number().over(w))
              .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("station_id")))
              .withColumn("subset", F.when(F.col("_pos") <= F.floor(F.col("_n") * TRAIN_SHARE), "train")
                          .otherwise("test")))
    bounds = prep.fit_minmax(ranked.filter(F.col("subset") == "train"), kept)
    scaled = prep.apply_minmax(ranked, bounds, suffix="_s")
    seg = segment_ids(scaled, ["station_id"], "ts").drop("_gap_s")
    feats = [f"{m}_s" for m in kept]
    windows = sequence_windows(seg.withColumn("_y", F.col(TARGET)), ["station_id"], "ts", "segment_id", feats, "_y",
                               WINDOW)
    tagged = windows.join(seg.select("station_id", "ts", "subset"), ["station_id", "ts"])
    last_value = F.element_at(F.element_at(F.col("x"), -1), feats.index(f"{TARGET}_s") + 1)
    lo, hi = bounds[TARGET]
    out = tagged.select("station_id", "ts", "subset", F.col("y").alias("label"),
                        array_to_vector(F.flatten("x")).alias("features"),
                        (F.lit(lo) + last_value * F.lit(hi - lo)).alias("persistence"))
    return out, kept


def air_quality_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per station: test samples and errors of one global next-hour CO model."""
    from pyspark.ml.regression import LinearRegression
    run = new_run_dir(spark, "air_quality_forecast")
    samples, _ = forecast_samples(ingest(read_table(spark, sf_dir, "air_quality")))
    samples = write_and_reload(samples, f"{run}/samples")
    if samples.filter(F.col("subset") == "train").isEmpty():
        # no complete 24-hour window to learn from: no station has test errors
        return spark.createDataFrame([], "station_id bigint, samples bigint, mae double, rmse double, r2 double")
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=1e-3, elasticNetParam=0.0).fit(
        samples.filter(F.col("subset") == "train"))
    model.write().save(f"{run}/model")
    pred = model.transform(samples.filter(F.col("subset") == "test"))
    e = F.col("prediction") - F.col("label")
    per = pred.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("samples"), F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
        F.sum(e * e).alias("_sse"), (F.var_pop("label") * F.count(F.lit(1))).alias("_sst"))
    return per.select("station_id", "samples", "mae", "rmse",
                      F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"))
