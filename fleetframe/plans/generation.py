"""Hourly solar generation per site: cleaning, audit, splits and features.

The cleaning job turns raw hourly rows into complete, validated site-days.
It is written once as a tagged table (each row carries the first step that
removed it), so the clean table, the step audit and the list of dropped
site-days all come from one pass over the input.

Every window is partitioned by ``site_id`` alone and ordered by ``ts``: the
repeat resolution, night fill, interpolation and the complete-day count all
share one shuffle.  A site holds one row per hour after repeats are
resolved, so a window partition is bounded by the calendar (about 44,000
rows for five years), whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetframe.functions.columns import any_null, q
from fleetframe.operators.correlation import correlation_matrix, prune_correlated, target_correlation
from fleetframe.operators.quality import keep_most_complete, missing_profile, range_condition
from fleetframe.operators.windows import (calendar_features, drop_tainted_periods, gap_safe_features,
                                          interpolate_short_gaps, segment_ids)
from fleetframe.session import new_run_dir, read_table, write_and_reload

KEY = ["site_id", "ts"]

#: The numeric measures of an hourly generation row.
MEASURES = ["capacity_mw", "generation_mwh", "temperature", "humidity", "wind_speed", "cloud_10",
            "cloud_3", "sunshine_hr", "extraterrestrial", "irradiance"]

#: Longest null run (in rows) that linear interpolation may fill, per measure.
GAP_LIMITS = {"temperature": 6, "humidity": 6, "wind_speed": 6, "cloud_10": 3, "cloud_3": 3,
              "sunshine_hr": 2, "irradiance": 2, "generation_mwh": 2}

#: Valid ranges: (low, high, low_open, high_open); None is unbounded.
VALID_RANGES = {
    "capacity_mw": (0, None, True, False),
    "temperature": (-30, 50),
    "humidity": (0, 100),
    "cloud_10": (0, 10),
    "cloud_3": (0, 3),
    "sunshine_hr": (0, 1),
    "generation_mwh": (0, None),
    "wind_speed": (0, None),
    "extraterrestrial": (0, None),
    "irradiance": (0, None),
}

CLEAN_COLUMNS = ["site_id", "region", "ts", *MEASURES, "filled"]

#: Names of the cleaning steps, in order.
STEPS = ["uniqueness", "night_fill", "interpolation", "completeness", "validity",
         "night_correction", "consistency", "complete_days"]


def resolve_repeats(raw: DataFrame) -> DataFrame:
    """One row per (site_id, ts), region trimmed.

    The row with the fewest null measures wins, then the larger non-null
    generation, then the smaller measure values in column order (so the
    choice is reproducible).
    """
    trimmed = raw.withColumn("region", F.trim("region")).withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    return keep_most_complete(trimmed, KEY, ["ts"], MEASURES, prefer_high=["generation_mwh"],
                              tiebreak=MEASURES + ["region", "leap_year"])


def tag_cleaning(raw: DataFrame) -> DataFrame:
    """Run every cleaning step on the de-duplicated rows and tag each row.

    Adds ``filled`` (a value was interpolated), ``_drop_step`` (number of
    the step that removed the row, null if kept), ``_night_cells`` (cells
    set to 0 at night), ``_interp_cells`` and ``_night_fix`` (generation
    forced from non-zero to 0).
    """
    rows = resolve_repeats(raw)
    night = F.col("extraterrestrial") == 0
    night_cells = F.lit(0)
    for c in ["irradiance", "sunshine_hr"]:
        hit = night & F.col(c).isNull()
        night_cells = night_cells + F.coalesce(hit.cast("int"), F.lit(0))
    rows = rows.withColumn("_night_cells", night_cells)
    for c in ["irradiance", "sunshine_hr"]:
        rows = rows.withColumn(c, F.when(night & F.col(c).isNull(), F.lit(0.0)).otherwise(F.col(c)))
    rows = interpolate_short_gaps(rows, ["site_id"], "ts", GAP_LIMITS, count_col="_interp_cells")
    rows = rows.withColumn("filled", F.col("_interp_cells") > 0)

    complete = ~any_null(MEASURES)
    valid = range_condition(VALID_RANGES, MEASURES)
    dark = (F.col("irradiance") == 0) & (F.col("extraterrestrial") == 0)
    corrected = F.when(dark, F.lit(0.0)).otherwise(F.col("generation_mwh"))
    rows = (rows.withColumn("_night_fix", complete & valid & dark & (F.col("generation_mwh") != 0))
            .withColumn("generation_mwh", F.when(complete & valid, corrected).otherwise(F.col("generation_mwh"))))
    consistent = F.col("generation_mwh") <= F.col("capacity_mw")
    step = (F.when(~complete, 4).when(~valid, 5).when(~consistent, 7))
    rows = rows.withColumn("_drop_step", step)
    day = Window.partitionBy("site_id", F.to_date("ts"))
    kept_in_day = F.sum(F.col("_drop_step").isNull().cast("int")).over(day)
    return rows.withColumn("_drop_step", F.when(F.col("_drop_step").isNull() & (kept_in_day != 24), 8)
                           .otherwise(F.col("_drop_step")))


def clean_hourly(raw: DataFrame) -> DataFrame:
    """The clean table: complete, valid site-days, as the forecasting job reads it."""
    return tag_cleaning(raw).filter(F.col("_drop_step").isNull()).select(*CLEAN_COLUMNS)


def cleaning_audit(raw: DataFrame, tagged: DataFrame) -> DataFrame:
    """Rows removed or cells changed per step, from one aggregate of the tagged rows."""
    spark = raw.sparkSession
    raw_rows = raw.agg(F.count(F.lit(1)).alias("n"))
    stats = tagged.agg(
        F.count(F.lit(1)).alias("dedup"),
        F.sum("_night_cells").alias("night"),
        F.sum("_interp_cells").alias("interp"),
        *[F.count_if(F.col("_drop_step") == s).alias(f"d{s}") for s in (4, 5, 7, 8)],
        F.count_if(F.col("_night_fix")).alias("fix"))
    row_raw = raw_rows.first()["n"]
    s = stats.first()
    after = s["dedup"]
    d4 = after - s["d4"]
    d5 = d4 - s["d5"]
    d7 = d5 - s["d7"]
    d8 = d7 - s["d8"]
    values = [(1, STEPS[0], row_raw - s["dedup"], after), (2, STEPS[1], s["night"] or 0, after),
              (3, STEPS[2], s["interp"] or 0, after), (4, STEPS[3], s["d4"], d4), (5, STEPS[4], s["d5"], d5),
              (6, STEPS[5], s["fix"], d5), (7, STEPS[6], s["d7"], d7), (8, STEPS[7], s["d8"], d8)]
    return spark.createDataFrame(values, "step_no int, step string, affected bigint, rows_after bigint")


def dropped_site_days(tagged: DataFrame) -> DataFrame:
    """Site-days removed by the complete-day rule, with the hours they had."""
    return (tagged.filter(F.col("_drop_step") == 8)
            .groupBy("site_id", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).cast("int").alias("hours_kept")))


def generation_hourly_cleaning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean hourly generation; writes the clean table partitioned by region,
    the step audit and the dropped site-days next to it."""
    raw = read_table(spark, sf_dir, "generation_hourly")
    run = new_run_dir(spark, "generation_hourly_cleaning")
    tagged = write_and_reload(tag_cleaning(raw), f"{run}/tagged")
    clean = tagged.filter(F.col("_drop_step").isNull()).select(*CLEAN_COLUMNS)
    clean_written = write_and_reload(clean, f"{run}/clean", partition_by=["region"])
    cleaning_audit(raw, tagged).write.parquet(f"{run}/audit")
    dropped_site_days(tagged).write.parquet(f"{run}/dropped_site_days")
    return clean_written


def generation_cleaning_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows removed or values changed by each cleaning step."""
    raw = read_table(spark, sf_dir, "generation_hourly")
    tagged = tag_cleaning(raw)
    return cleaning_audit(raw, tagged)


def safe_name(c):
    """File-safe name: reserved characters become ``_``, white space is
    removed and runs of ``_`` collapse to one."""
    reserved = F.regexp_replace(c, r'[\\/:*?"<>|]', "_")
    return F.regexp_replace(F.regexp_replace(reserved, r"\s+", ""), "_+", "_")


def split_by_region(raw: DataFrame, path: str) -> DataFrame:
    """Write one folder per safe region name and return the row-count report."""
    rows = (raw.withColumn("region", F.trim("region"))
            .filter(F.col("region").isNotNull() & (F.col("region") != ""))
            .withColumn("safe_name", safe_name(F.col("region"))))
    rows.write.partitionBy("safe_name").parquet(path)
    return (rows.groupBy("safe_name")
            .agg(F.array_join(F.array_sort(F.collect_set("region")), ",").alias("regions"),
                 F.count(F.lit(1)).alias("rows")))


def generation_region_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = read_table(spark, sf_dir, "generation_hourly")
    run = new_run_dir(spark, "generation_region_split")
    report = split_by_region(raw, f"{run}/regions")
    return write_and_reload(report, f"{run}/report")


def segments(raw: DataFrame) -> DataFrame:
    """Runs of exactly hourly distinct timestamps per site."""
    points = raw.select("site_id", F.col("ts").cast("timestamp_ntz").alias("ts")).distinct()
    seg = segment_ids(points, ["site_id"], "ts")
    return (seg.groupBy("site_id", "segment_id")
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                 F.count(F.lit(1)).alias("rows"),
                 F.min_by("_gap_s", "ts").alias("_gap"))
            .withColumn("gap_hours", F.when(F.col("segment_id") > 1, F.col("_gap") / 3600.0))
            .drop("_gap"))


def generation_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    return segments(read_table(spark, sf_dir, "generation_hourly"))


def generation_complete_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = read_table(spark, sf_dir, "generation_hourly")
    return (raw.groupBy("site_id", F.to_date("ts").alias("day"))
            .agg(F.count_distinct("ts").cast("int").alias("hours"))
            .withColumn("complete", F.col("hours") == 24))


def generation_missing_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return missing_profile(read_table(spark, sf_dir, "generation_hourly"))


#: Measures interpolated by the stand-alone gap filler (generation is left alone).
INTERPOLATED = ["temperature", "humidity", "wind_speed", "cloud_10", "cloud_3", "sunshine_hr", "irradiance"]


def generation_interpolate_short_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = resolve_repeats(read_table(spark, sf_dir, "generation_hourly"))
    limits = {c: GAP_LIMITS[c] for c in INTERPOLATED}
    filled = interpolate_short_gaps(rows, ["site_id"], "ts", limits, count_col="n_filled")
    return filled.select("site_id", "ts", *INTERPOLATED, "n_filled")


def daily_totals(rows: DataFrame) -> DataFrame:
    """Left-closed daily bins per site from its first to its last day; empty
    days appear with 0 hours and null values."""
    daily = (rows.groupBy("site_id", F.to_date("ts").alias("day"))
             .agg(F.count(F.lit(1)).cast("int").alias("hours"),
                  (F.avg("generation_mwh") * 24).alias("generation"),
                  F.avg("temperature").alias("temperature")))
    grid = (daily.groupBy("site_id").agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
            .select("site_id", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("day")))
    return (grid.join(daily, ["site_id", "day"], "left")
            .select("site_id", "day", F.coalesce("hours", F.lit(0)).alias("hours"), "generation", "temperature"))


def generation_daily_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return daily_totals(resolve_repeats(read_table(spark, sf_dir, "generation_hourly")))


#: Series that receive lag, rolling and difference features.
FEATURE_VARS = ["y", "irradiance", "temperature"]
CALENDAR = ["hour", "month", "day_of_year", "hour_sin", "hour_cos"]
SERIES_FEATURES = [f"{v}_{f}" for v in FEATURE_VARS for f in
                   ["lag_1", "lag_3", "lag_24", "mean_3", "std_3", "mean_24", "std_24", "diff_1", "diff_24"]]
FEATURE_COLUMNS = ["site_id", "ts", "segment_id", "y", *CALENDAR, *SERIES_FEATURES]
#: Weather of the hour itself, known when the hour is forecast.
CURRENT_WEATHER = ["irradiance", "temperature", "humidity", "wind_speed", "cloud_10", "cloud_3",
                   "sunshine_hr", "extraterrestrial"]


def feature_frame(clean: DataFrame) -> DataFrame:
    """Gap-safe features of the clean table, keeping the columns the models
    also need (capacity, actual generation and current weather)."""
    seg = segment_ids(clean, ["site_id"], "ts").drop("_gap_s")
    seg = seg.withColumn("y", F.try_divide(F.col("generation_mwh"), F.col("capacity_mw")))
    feats = gap_safe_features(seg, ["site_id"], "ts", "segment_id", FEATURE_VARS)
    feats = feats.select("*", *calendar_features(F.col("ts")))
    return drop_tainted_periods(feats, ["site_id"], F.to_date("ts"), CALENDAR + SERIES_FEATURES)


def generation_gap_safe_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feature table of all sites; writes it and the segment break report."""
    raw = read_table(spark, sf_dir, "generation_hourly")
    run = new_run_dir(spark, "generation_gap_safe_features")
    feats = write_and_reload(feature_frame(clean_hourly(raw)).select(*FEATURE_COLUMNS), f"{run}/features")
    segments(clean_hourly(raw)).filter(F.col("segment_id") > 1).write.parquet(f"{run}/segment_breaks")
    return feats


def clean_table(spark: SparkSession, sf_dir: str, job: str) -> DataFrame:
    """The clean hourly table written once below the shared folder; the
    statistics jobs read it several times."""
    raw = read_table(spark, sf_dir, "generation_hourly")
    return write_and_reload(clean_hourly(raw), f"{new_run_dir(spark, job)}/clean")


def generation_correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    clean = clean_table(spark, sf_dir, "generation_correlation_matrix")
    return correlation_matrix(clean, MEASURES)


def generation_target_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    clean = clean_table(spark, sf_dir, "generation_target_correlation")
    return target_correlation(clean, "generation_mwh", [m for m in MEASURES if m != "generation_mwh"])


#: Years whose rows fit models (and the correlations that prune their inputs).
TRAIN_YEARS = (2020, 2022)


def generation_prune_correlated(spark: SparkSession, sf_dir: str, threshold: float = 0.95) -> DataFrame:
    clean = clean_table(spark, sf_dir, "generation_prune_correlated")
    features = [m for m in MEASURES if m != "generation_mwh"]
    ranking = [r["feature"] for r in target_correlation(clean, "generation_mwh", features)
               .orderBy("rank").collect()]  # one row per feature
    train = clean.filter(F.year("ts").between(*TRAIN_YEARS))
    matrix = {(r["a"], r["b"]): r["pearson"] for r in
              correlation_matrix(train, features, spearman=False).collect()}  # features squared, small
    rows = prune_correlated(ranking, matrix, threshold)
    return spark.createDataFrame(rows, "feature string, rank int, kept boolean, blocked_by string, "
                                       "r_with_blocker double")


# ------------------------------------------------------------ comparison with peers

def peer_performance(clean: DataFrame) -> DataFrame:
    """Monthly output of each site against what the sites of its region made of their capacity in the same hours.
    Hours that a site lacks do not count against it; ``performance`` is null where nothing was to be expected."""
    peers = clean.groupBy("region", "ts").agg(F.coalesce(F.try_divide(F.sum("generation_mwh"), F.sum("capacity_mw")), F.lit(0.0)).alias("yield"))
    month = F.trunc("ts", "month").alias("month")
    rows = clean.join(peers, ["region", "ts"]).groupBy("region", "site_id", month).agg(
        F.count("*").alias("hours"), F.sum("generation_mwh").alias("generation_mwh"), F.sum(F.col("capacity_mw") * F.col("yield")).alias("expected_mwh"))
    return rows.withColumn("performance", F.try_divide("generation_mwh", "expected_mwh"))


def generation_peer_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly performance of every site against its region, to find underperformers."""
    return peer_performance(clean_hourly(read_table(spark, sf_dir, "generation_hourly")))
