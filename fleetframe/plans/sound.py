"""Machine sound clips: framing, spectra, mel images and anomaly scoring.

Clips arrive as sample arrays.  Framing and averaging are Spark
expressions; only the per-frame FFTs run in Python (Arrow-batched pandas
UDFs).  The anomaly model is a low-rank linear reconstruction (principal
components fitted with MLlib on normal training clips of each machine
type), the linear counterpart of an autoencoder.
"""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.operators import signals
from fleetframe.operators.ordered import exact_quantiles, roc_auc
from fleetframe.session import new_run_dir, read_table, write_and_reload

INFO = ["machine", "label"]
#: Mel image settings: FFT size, hop, bands and frames kept.
N_FFT = 2048
HOP = 512
N_MELS = 128
MEL_FRAMES = 128
#: Dynamic range of the mel image in decibels.
TOP_DB = 80.0
#: Spectrum bins averaged into one band before the low-rank model.
POOL = 32
MAX_COMPONENTS = 8
THRESHOLD_QUANTILE = 0.95


def load(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "clips")


def frames(clips: DataFrame) -> DataFrame:
    """One-second tumbling frames at each clip's own sample rate."""
    return signals.frame_signal(clips, "clip_id", "samples", F.col("sample_rate"))


def clip_frames(spark: SparkSession, sf_dir: str) -> DataFrame:
    return frames(load(spark, sf_dir)).select("clip_id", "frame", "n_real", "samples")


def spectra(clips: DataFrame, keep: list[str] = INFO) -> DataFrame:
    framed = signals.frame_signal(clips, "clip_id", "samples", F.col("sample_rate"), keep=keep)
    amps = framed.select("clip_id", *keep, signals.frame_amplitude(F.col("samples")).alias("amp"))
    return signals.mean_spectrum(amps, "clip_id", "amp", keep)


def clip_spectrum(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spectra(load(spark, sf_dir)).select("clip_id", "machine", "label", "spectrum")


def mel_images(clips: DataFrame) -> DataFrame:
    """Mel power, at each clip's own sample rate, of centred, zero-padded STFT frames in decibels relative to
    the clip's maximum, floored at -80 dB, scaled to 0..1, cropped or padded
    with zero frames to ``MEL_FRAMES``.  ``mel`` is frame-major."""
    pad = F.array_repeat(F.lit(0.0).cast("float"), N_FFT // 2)
    padded = F.concat(pad, F.col("samples"), pad)
    count = (F.size(padded) - N_FFT) / HOP + 1
    starts = F.sequence(F.lit(0), F.floor(count).cast("int") - 1)
    framed = (clips.filter(F.col("samples").isNotNull() & (F.size("samples") > 0))
              .select("clip_id", *INFO, "sample_rate", F.posexplode(F.transform(starts, lambda t: F.slice(padded, t * HOP + 1, N_FFT)))
                      .alias("frame", "chunk")))
    power = framed.select("clip_id", *INFO, "frame", signals.mel_power_udf(N_FFT, N_MELS)(F.col("chunk"), F.col("sample_rate")).alias("p"))
    per_clip = power.groupBy("clip_id", *INFO).agg(
        F.max(F.array_max("p")).alias("_ref"),
        F.collect_list(F.when(F.col("frame") < MEL_FRAMES, F.struct("frame", "p"))).alias("_kept"))
    ref_db = 10 * F.log10(F.greatest(F.col("_ref"), F.lit(1e-10)))

    def scaled(entry):
        return F.transform(entry["p"], lambda x: (F.greatest(10 * F.log10(F.greatest(x, F.lit(1e-10))) - ref_db,
                                                             F.lit(-TOP_DB)) + TOP_DB) / TOP_DB)

    kept = F.array_sort(F.col("_kept"))
    rows = F.transform(kept, scaled)
    zeros = F.array_repeat(F.array_repeat(F.lit(0.0), N_MELS), F.greatest(F.lit(0), MEL_FRAMES - F.size(rows)))
    return per_clip.select("clip_id", *INFO, F.concat(rows, zeros).alias("mel"))


def clip_mel_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mel_images(load(spark, sf_dir))


def pooled(spectrum: str, width: int = POOL):
    """Mean of each run of ``width`` bins (the last run may be shorter)."""
    n = F.size(F.col(spectrum))
    bands = F.sequence(F.lit(0), F.ceil(n / width).cast("int") - 1)

    def band(i):
        part = F.slice(F.col(spectrum), i * width + 1, width)
        return F.aggregate(part, F.lit(0.0), lambda a, x: a + x) / F.size(part)

    return F.transform(bands, band)


def score_clips(spec: DataFrame) -> DataFrame:
    """Reconstruction score of every clip by its machine type's model.

    Per machine, pooled log spectra are standardised with the normal
    training clips' mean and deviation, and the model keeps the leading
    principal components of those clips.  score = squared distance to the
    component subspace divided by the number of bands.
    """
    feats = spec.select("clip_id", "machine", "split", "label", array_to_vector(pooled("spectrum")).alias("f"))
    normal = feats.filter((F.col("split") == "train") & (F.col("label") == 0))
    stats = normal.groupBy("machine").agg(Summarizer.metrics("mean", "std", "count").summary(F.col("f")).alias("s"))
    stats = stats.select("machine", vector_to_array(F.col("s.mean")).alias("_mu"),
                         vector_to_array(F.col("s.std")).alias("_sd"), F.col("s.count").alias("_n"))
    mu, sd = F.col("_mu"), F.col("_sd")
    standard = F.transform(vector_to_array(F.col("f")),
                           lambda x, i: (x - mu[i]) / (F.coalesce(F.nanvl(sd[i], F.lit(0.0)), F.lit(0.0)) + 1e-8))
    z = (feats.join(stats, "machine")  # one row per machine type
         .select("clip_id", "machine", "split", "label", standard.alias("z")))
    # the spectra feed one fit and one scoring pass per machine type: write them once
    z = write_and_reload(z.withColumn("zv", array_to_vector("z")), f"{new_run_dir(spec.sparkSession, 'clip_features')}")
    scored = []
    for row in stats.select("machine", "_n").collect():  # one row per machine type
        machine, n = row["machine"], row["_n"]
        mine = z.filter(F.col("machine") == machine)
        # keep fewer components than half the training clips, so training scores stay informative
        k = int(min(MAX_COMPONENTS, max((n - 1) // 2, 0)))
        sq = F.aggregate(F.col("z"), F.lit(0.0), lambda a, x: a + x * x)
        if k >= 1:
            model = PCA(k=k, inputCol="zv", outputCol="proj").fit(
                mine.filter((F.col("split") == "train") & (F.col("label") == 0)))
            proj = vector_to_array(F.col("proj"))
            kept = F.aggregate(proj, F.lit(0.0), lambda a, x: a + x * x)
            out = model.transform(mine).withColumn("score", (sq - kept) / F.size("z"))
        else:
            out = mine.withColumn("score", sq / F.size("z"))
        scored.append(out.select("clip_id", "machine", "split", "label", "score"))
    result = scored[0]
    for part in scored[1:]:
        result = result.unionByName(part)
    return result


def anomaly_report(scored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per-machine report, per-clip status)."""
    normal = scored.filter((F.col("split") == "train") & (F.col("label") == 0))
    thresholds = exact_quantiles(normal, ["machine"], "score", {"threshold": THRESHOLD_QUANTILE}).drop("n")
    status = scored.join(thresholds, "machine").withColumn("anomalous", F.col("score") >= F.col("threshold"))
    test = status.filter(F.col("split") == "test")
    auc = roc_auc(test, ["machine"], "label", "score")
    counts = test.groupBy("machine").agg(
        F.count(F.lit(1)).alias("test_clips"),
        F.count_if(F.col("anomalous") & (F.col("label") == 1)).alias("_tp"),
        F.count_if(F.col("anomalous") & (F.col("label") != 1)).alias("_fp"),
        F.count_if(~F.col("anomalous") & (F.col("label") == 1)).alias("_fn"))
    f1 = F.when(2 * F.col("_tp") + F.col("_fp") + F.col("_fn") > 0,
                2 * F.col("_tp") / (2 * F.col("_tp") + F.col("_fp") + F.col("_fn"))).otherwise(F.lit(0.0))
    report = (thresholds.join(counts, "machine", "left").join(auc, "machine", "left")
              .select("machine", "threshold", "auc", f1.alias("f1"),
                      F.coalesce("test_clips", F.lit(0)).cast("long").alias("test_clips")))
    return report, status


def sound_clip_anomaly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per machine type: threshold, test ROC area and F1; writes per-clip scores and status."""
    clips = load(spark, sf_dir)
    spec = spectra(clips, keep=["machine", "split", "label"])
    report, status = anomaly_report(score_clips(spec))
    run = new_run_dir(spark, "sound_clip_anomaly")
    status.select("clip_id", "machine", "split", "label", "score", "threshold", "anomalous").write.parquet(
        f"{run}/clip_scores")
    return report
