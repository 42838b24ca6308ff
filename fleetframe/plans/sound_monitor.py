"""Sound monitoring second by second, and how well clip scores tell abnormal machines.

Every second of a clip is a spectrum with one band per hertz.  Per machine, the spectra of
normal training clips are standardised and reduced to their main directions; a second that
these do not explain is abnormal.  The directions come from mergeable sketches, so one
pass over the spectra fits all machines, and a machine with most of the recordings is spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.operators import signals
from fleetframe.operators.ordered import exact_quantiles, roc_curve, running_total
from fleetframe.operators.sketches import main_directions, merge_sketches, sketch
from fleetframe.plans import sound
from fleetframe.session import new_run_dir, read_table, write_and_reload

#: Bands kept: 1 Hz each, up to half the usual sample rate.  Bands above a clip's own limit are silent.
BANDS = 8000
COMPONENTS = 8
SKETCH_ROWS = 32
#: Seconds of one machine that a task holds at once, about 16 MB of spectra.
SECONDS_PER_TASK = 512
THRESHOLD_QUANTILE = 0.95


def roles(clips: DataFrame) -> DataFrame:
    """Normal training clips, numbered per machine: odd ones ``fits`` the model, even ones ``checks`` it; a lone clip does both."""
    normal = clips.where("split = 'train' and label = 0").select("machine", "clip_id")
    numbered = running_total(normal, ["machine"], ["clip_id"], F.lit(1), "number")
    counts = normal.groupBy("machine").agg(F.count("*").alias("clips"))
    return numbered.join(counts, "machine").select("clip_id", (F.col("number") % 2 == 1).alias("fits"), ((F.col("number") % 2 == 0) | (F.col("clips") == 1)).alias("checks"))


def second_spectra(clips: DataFrame) -> DataFrame:
    """log(1 + amplitude) of every full second of each clip; a clip of less than a second keeps its padded one."""
    frames = signals.frame_signal(clips, "clip_id", "samples", F.col("sample_rate"), keep=["machine", "sample_rate"])
    frames = frames.where((F.col("frame") == 0) | (F.col("n_real") == F.col("sample_rate")))
    loud = F.transform(F.slice(signals.frame_amplitude("samples"), 1, BANDS), lambda a: F.log1p(a).cast("float"))
    frames = frames.select("clip_id", "machine", F.col("frame").alias("second"), loud.alias("spectrum"))
    return frames.withColumn("spectrum", F.concat("spectrum", F.array_repeat(F.lit(0.0).cast("float"), BANDS - F.size("spectrum"))))


def _matrix(rows: pd.DataFrame, model: pd.DataFrame) -> np.ndarray:
    """Standardised spectra; a band that never varies in training is only centred."""
    deviation = np.nan_to_num(np.asarray(model["deviation"].iloc[0]))
    return (np.stack(rows["spectrum"]) - np.asarray(model["mean"].iloc[0])) / np.where(deviation > 0, deviation, 1.0)


def _sketch_part(rows: pd.DataFrame, moments: pd.DataFrame) -> pd.DataFrame:
    if rows.empty:
        return pd.DataFrame()
    held = sketch(_matrix(rows, moments), SKETCH_ROWS)
    return pd.DataFrame({"machine": [moments["machine"].iloc[0]], "part": [rows["part"].iloc[0]], "width": [held.shape[1]], "sketch": [held.tobytes()]})


def _score_part(rows: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
    if rows.empty or model.empty:
        return pd.DataFrame()
    z = _matrix(rows, model)
    directions = np.stack(model["directions"].iloc[0]) if len(model["directions"].iloc[0]) else np.zeros((0, z.shape[1]))
    rest = z - (z @ directions.T) @ directions
    return pd.DataFrame({"clip_id": rows["clip_id"], "second": rows["second"], "score": np.mean(rest ** 2, axis=1)})


def monitor(clips: DataFrame, run: str) -> DataFrame:
    """Each second of every clip with its reconstruction error (``score``), the ``threshold`` of its machine and whether it
    is ``abnormal``.  Writes the models and thresholds below ``run``; machines without normal training clips are left out."""
    spectra = second_spectra(clips).join(roles(clips), "clip_id", "left").fillna(False, ["fits", "checks"])
    sizes = clips.where(F.size("samples") > 0).groupBy("machine").agg(
        F.ceil(F.sum(F.greatest(F.floor(F.size("samples") / F.col("sample_rate")), F.lit(1))) / SECONDS_PER_TASK).cast("int").alias("parts"))
    sizes = write_and_reload(sizes, f"{run}/sizes")
    part = F.pmod(F.xxhash64("clip_id", "second"), F.col("parts")).cast("int")
    spectra = write_and_reload(spectra.join(sizes, "machine").withColumn("part", part).drop("parts"), f"{run}/spectra")
    every_part = sizes.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    together = lambda rows, models: rows.groupBy("machine", "part").cogroup(models.join(every_part, "machine").groupBy("machine", "part"))

    fitting = spectra.where("fits")
    moments = fitting.groupBy("machine").agg(Summarizer.metrics("mean", "std").summary(array_to_vector("spectrum")).alias("s")).select(
        "machine", vector_to_array("s.mean").alias("mean"), vector_to_array("s.std").alias("deviation"))
    moments = write_and_reload(moments, f"{run}/moments")
    parts = together(fitting, moments).applyInPandas(_sketch_part, "machine string, part int, width int, sketch binary")
    n_parts = sizes.agg(F.max("parts")).first()[0] or 0

    def directions(batches):
        for pdf in batches:
            found = [main_directions(np.frombuffer(s).reshape(-1, w), COMPONENTS).tolist() for s, w in zip(pdf["sketch"], pdf["width"], strict=True)]
            yield pd.DataFrame({"machine": pdf["machine"].tolist(), "directions": found})

    found = merge_sketches(parts, "machine", n_parts, SKETCH_ROWS).mapInPandas(directions, "machine string, directions array<array<double>>")
    models = write_and_reload(moments.join(found, "machine"), f"{run}/models")
    scores = together(spectra, models).applyInPandas(_score_part, "clip_id long, second int, score double")
    scores = write_and_reload(scores, f"{run}/scores").join(spectra.select("clip_id", "second", "machine", "checks"), ["clip_id", "second"])
    thresholds = exact_quantiles(scores.where("checks"), ["machine"], "score", {"threshold": THRESHOLD_QUANTILE}).drop("n")
    thresholds = write_and_reload(thresholds, f"{run}/thresholds")
    return scores.join(thresholds, "machine").select("clip_id", "second", "machine", "score", "threshold", (F.col("score") >= F.col("threshold")).alias("abnormal"))


def sound_anomaly_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monitor every machine second by second."""
    return monitor(read_table(spark, sf_dir, "clips"), new_run_dir(spark, "sound_anomaly_timeline"))


def detection_curve(scored: DataFrame) -> DataFrame:
    """Per machine, what each distinct ``score`` would flag as threshold (``label`` 1 is abnormal), from point 0 that flags
    nothing; ``best`` marks the highest F1, with the lowest threshold on ties."""
    curve = roc_curve(scored, ["machine"], "label", "score").where("positives > 0 and negatives > 0")
    start = curve.where("point = 1").select("machine", F.lit(0).cast("long").alias("point"), F.lit(None).cast("double").alias("score"),
                                            F.lit(0).cast("long").alias("tp"), F.lit(0).cast("long").alias("fp"), "positives", "negatives")
    f1 = 2 * F.col("tp") / (F.col("tp") + F.col("fp") + F.col("positives"))
    curve = curve.unionByName(start).withColumn("f1", f1)
    best = curve.groupBy("machine").agg(F.max(F.struct("f1", "point")).getField("point").alias("chosen"))
    return curve.join(best, "machine").select("machine", F.col("point").cast("int"), F.col("score").alias("threshold"), "tp", "fp", (F.col("tp") / F.col("positives")).alias("tpr"),
                                              (F.col("fp") / F.col("negatives")).alias("fpr"), "f1", (F.col("point") == F.col("chosen")).alias("best"))


def sound_detection_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """ROC curve of the clip scores of each machine type, on its test clips."""
    spectra = sound.spectra(read_table(spark, sf_dir, "clips"), keep=["machine", "split", "label"])
    scored = write_and_reload(sound.score_clips(spectra), f"{new_run_dir(spark, 'sound_detection_curve')}/scores")
    return detection_curve(scored.where("split = 'test'"))
