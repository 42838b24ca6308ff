"""Forecasts of each inverter's power, sample by sample, as samples arrive.

Two models look at every sample: a forest of trees over time, weather and earlier power, shared by all inverters, and an
autoregression of the inverter's own power.  They are blended by how well each did on history that neither was fitted on.
The state of an inverter is its latest readings, so a sample that comes late is forecast from what was
measured before it, and a restart goes on where the last batch ended.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import StructType

from fleetframe.functions.solar import solar_altitude
from fleetframe.operators import learners
from fleetframe.operators.arima import fit_arma
from fleetframe.session import write_and_reload
from fleetframe.streaming.telemetry import LOCAL_ZONE, SITE_LAT, SITE_LON

INVERTER = ["plant_id", "inverter_id"]
#: Earlier readings that the models see, and readings kept for samples that come late.
LAGS, KEPT = 4, 64
HISTORY_SHARE, FIT_SHARE = 0.8, 0.8
WEATHER = ["dhi", "dni", "ambient_temp", "module_temp", "ws", "rh"]
CLOCK, READINGS = ["altitude", "hour_sin", "hour_cos"], [*WEATHER, *(f"lag_{k}" for k in range(1, LAGS + 1))]
#: Stands for a missing reading; trees put it on a branch of its own.
MISSING = -1000.0
SAMPLE = "plant_id string, inverter_id string, ts timestamp, ac_power double, " + ", ".join(f"{c} double" for c in WEATHER)
EARLIER = SAMPLE + ", " + ", ".join(f"lag_{k} double" for k in range(1, LAGS + 1))


def _micros(times: pd.Series) -> np.ndarray:
    return times.to_numpy("datetime64[us]").astype(np.int64)


def with_earlier_power(rows: pd.DataFrame, times: np.ndarray, powers: np.ndarray) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """``rows`` of one inverter with the powers last measured before each (``lag_1`` the latest), and all that is known
    then: the given ``times`` and ``powers`` and those of ``rows``, in order."""
    at = _micros(rows["ts"])
    measured = rows["ac_power"].notna().to_numpy()
    times, order = np.unique(np.concatenate([times, at[measured]]), return_index=True)
    powers = np.concatenate([powers, rows["ac_power"].to_numpy(float)[measured]])[order]
    before = np.searchsorted(times, at)
    padded = np.concatenate([np.full(LAGS, np.nan), powers])
    return rows.assign(**{f"lag_{k}": padded[before + LAGS - k] for k in range(1, LAGS + 1)}), times, powers


def inputs(samples: DataFrame) -> DataFrame:
    """``samples`` with sun and clock beside their weather and earlier power, missing readings marked."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(LOCAL_ZONE), F.col("ts").cast("timestamp_ntz"))
    angle = (F.hour(local) + F.minute(local) / 60) * (np.pi / 12)
    clock = {"altitude": solar_altitude(F.col("ts"), F.lit(SITE_LAT), F.lit(SITE_LON)), "hour_sin": F.sin(angle), "hour_cos": F.cos(angle)}
    return samples.withColumns(clock | {f"in_{c}": F.coalesce(F.nanvl(c, F.lit(None).cast("double")), F.lit(MISSING)) for c in READINGS})


def series_forecast() -> Column:
    """The autoregression's next value from the lags; null without a model or with a lag missing."""
    terms = sum((F.get("ar", F.lit(k - 1)) * (F.nanvl(f"lag_{k}", F.lit(None).cast("double")) - F.col("mean")) for k in range(1, LAGS + 1)), F.lit(0.0))
    value = F.col("mean") + terms
    return F.when(value < 0, 0.0).otherwise(value)


def _series_model(rows: pd.DataFrame) -> pd.DataFrame:
    """The autoregression of an inverter, fitted on its rows to ``fit``, and its latest readings."""
    rows = rows[rows["ac_power"].notna()].sort_values("ts")
    if rows.empty:
        return pd.DataFrame()
    fitted = fit_arma(rows[rows["fit"]]["ac_power"].to_numpy(float), LAGS, 0)
    works = fitted is not None and np.isfinite(fitted[1]).all() and np.any(fitted[1])
    last = rows.tail(KEPT)
    return pd.DataFrame({"plant_id": [last["plant_id"].iloc[0]], "inverter_id": [last["inverter_id"].iloc[0]], "mean": [fitted[0] if works else None],
                         "ar": [fitted[1].tolist() if works else None], "times": [_micros(last["ts"]).tolist()], "powers": [last["ac_power"].tolist()]})


def split_history(samples: DataFrame) -> DataFrame:
    """``samples`` with ``history`` for the first part of each inverter's rows and ``fit`` for the first part of those."""
    place = F.row_number().over(Window.partitionBy(*INVERTER).orderBy("ts"))
    past = F.floor(F.count("*").over(Window.partitionBy(*INVERTER)) * HISTORY_SHARE)
    return samples.withColumns({"place": place, "past": past}).select("*", (F.col("place") <= F.col("past")).alias("history"),
                                                                    (F.col("place") <= F.floor(F.col("past") * FIT_SHARE)).alias("fit")).drop("place", "past")


def fit_models(history: DataFrame, folder: str) -> None:
    """Fit on ``history`` (samples with ``fit``) and save below ``folder``: the forest, the order of its features, and for each
    inverter its autoregression, latest readings and the weight of the forest."""
    spark = history.sparkSession
    names = [f.split()[0] for f in SAMPLE.split(", ")]

    def earlier(rows: pd.DataFrame) -> pd.DataFrame:
        return with_earlier_power(rows, np.zeros(0, np.int64), np.zeros(0))[0]

    rows = history.select(*names, "fit").groupBy(*INVERTER).applyInPandas(earlier, EARLIER + ", fit boolean")
    rows = write_and_reload(inputs(rows), f"{folder}/history")
    columns = [*CLOCK, *(f"in_{c}" for c in READINGS)]
    forest = learners.forest(trees=40, depth=10, features="onethird").setLabelCol("ac_power").setPredictionCol("tree_w")
    model = Pipeline(stages=[VectorAssembler(inputCols=columns, outputCol="features"), forest]).fit(rows.where("fit and ac_power is not null"))
    model.write().save(f"{folder}/forest")
    spark.createDataFrame([(json.dumps({"features": CLOCK + READINGS, "target": "ac_power"}),)], "manifest string").coalesce(1).write.text(f"{folder}/manifest")
    series = history.select("plant_id", "inverter_id", "ts", "ac_power", "fit").groupBy(*INVERTER).applyInPandas(
        _series_model, "plant_id string, inverter_id string, mean double, ar array<double>, times array<long>, powers array<double>")
    series = write_and_reload(series, f"{folder}/series")
    checked = model.transform(rows.where("not fit and dhi + dni > 0 and ac_power is not null")).join(series, INVERTER)
    worth = lambda forecast: F.coalesce(F.try_divide(F.lit(1.0), F.avg(F.abs(forecast - F.col("ac_power")))), F.lit(0.0))
    weights = checked.withColumn("series_w", series_forecast()).groupBy(*INVERTER).agg(worth(F.col("tree_w")).alias("tree"), worth(F.col("series_w")).alias("series"))
    weight = F.coalesce(F.try_divide(F.col("tree"), F.col("tree") + F.col("series")), F.lit(0.5))
    series.join(weights, INVERTER, "left").withColumn("tree_weight", weight).drop("tree", "series").write.parquet(f"{folder}/inverters")


class EarlierPower(StatefulProcessor):
    """Gives each sample the powers measured before it; the first batch of an inverter starts from its history."""

    def init(self, handle) -> None:
        self.known = handle.getValueState("known", "times ARRAY<BIGINT>, powers ARRAY<DOUBLE>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows)).sort_values("ts", kind="stable")
        times, powers = self.known.get() if self.known.exists() else (batch["times"].iloc[0], batch["powers"].iloc[0])
        out, times, powers = with_earlier_power(batch.drop(columns=["times", "powers"]), np.asarray(times, np.int64), np.asarray(powers, float))
        self.known.update((times[-KEPT:].tolist(), powers[-KEPT:].tolist()))
        yield out

    def close(self) -> None:
        pass


def run_forecasts(spark: SparkSession, arrivals: str, folder: str, out: str, files_per_batch: int | None = None, stop_after_batches: int | None = None) -> None:
    """Forecast the samples that land in ``arrivals`` with the models saved in ``folder``, and append them to ``out/forecasts``.
    A second run resumes where the first stopped."""
    model, inverters = PipelineModel.load(f"{folder}/forest"), spark.read.parquet(f"{folder}/inverters")
    reader = spark.readStream.schema(SAMPLE)
    stream = (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(arrivals)
    known = stream.join(inverters.select(*INVERTER, "times", "powers"), INVERTER)
    rows = known.groupBy(*INVERTER).transformWithStateInPandas(EarlierPower(), StructType.fromDDL(EARLIER), "Append", "None")
    rows = model.transform(inputs(rows)).join(inverters.drop("times", "powers"), INVERTER).withColumn("series_w", series_forecast())
    blended = F.col("tree_weight") * F.col("tree_w") + (1 - F.col("tree_weight")) * F.col("series_w")
    rows = rows.select(*INVERTER, "ts", "ac_power", "tree_w", "series_w", "tree_weight", F.coalesce(blended, "tree_w").alias("forecast_w"))
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query = (rows.writeStream.format("parquet").option("path", f"{out}/forecasts").option("checkpointLocation", f"{out}/forecast_checkpoint")
                 .outputMode("append").trigger(availableNow=True).start())
    finally:
        spark.conf.set(provider, before)
    while not query.awaitTermination(0.2):
        progress = query.lastProgress
        if stop_after_batches and progress and progress["batchId"] + 1 >= stop_after_batches:
            query.stop()
