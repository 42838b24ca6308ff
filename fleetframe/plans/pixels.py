"""Product images as pixel rows: channel profiles, red coverage and edge strength.

Every job reads ``pixels`` once, partitions it by image and works with
column expressions and row/column windows inside each image (see
:mod:`fleetframe.operators.images`).  Results are one small row per image
or per image and channel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.operators import images
from fleetframe.operators.images import IMAGE
from fleetframe.session import read_table

CHANNELS = ["r", "g", "b", "grey"]
#: Red in 8-bit HSV: two hue bands with enough saturation and brightness.
RED_HUES = [(0, 10), (170, 179)]
MIN_SATURATION = 50
MIN_VALUE = 50
MORPH_SIZE = 5
#: Binomial 5-tap kernel; its outer product / 256 is the 5x5 Gaussian blur.
BINOMIAL = [1, 4, 6, 4, 1]
SOBEL_SMOOTH = [1, 2, 1]
SOBEL_DIFF = [-1, 0, 1]
STRONG_EDGE = 128


def load(spark: SparkSession, sf_dir: str) -> DataFrame:
    return images.by_image(read_table(spark, sf_dir, "pixels"))


def channel_profile(pixels: DataFrame) -> DataFrame:
    """Pixels, mean, population deviation, min, max and 256-bin histogram per
    image and channel.

    Values are first counted per (image, channel, value), which a
    map-side combine shrinks to at most 256 rows per image and channel;
    all statistics follow exactly from those counts in integer arithmetic.
    """
    gray = images.grey(F.col("r"), F.col("g"), F.col("b"))
    long = pixels.select(IMAGE, F.explode(F.array(
        *[F.struct(F.lit(c).alias("channel"), F.col(c).cast("int").alias("v")) for c in ["r", "g", "b"]],
        F.struct(F.lit("grey").alias("channel"), gray.alias("v")))).alias("_p"))
    counts = (long.select(IMAGE, "_p.channel", "_p.v").filter(F.col("v").isNotNull())
              .groupBy(IMAGE, "channel", "v").agg(F.count(F.lit(1)).alias("c")))
    v, c = F.col("v").cast("long"), F.col("c")
    agg = counts.groupBy(IMAGE, "channel").agg(
        F.sum(c).alias("pixels"), F.sum(c * v).alias("_s1"), F.sum(c * v * v).alias("_s2"),
        F.min("v").alias("min"), F.max("v").alias("max"),
        F.map_from_entries(F.collect_list(F.struct("v", "c"))).alias("_m"))
    n = F.col("pixels")
    var = (n * F.col("_s2") - F.col("_s1") * F.col("_s1")).cast("double") / (n * n).cast("double")
    hist = F.transform(F.sequence(F.lit(0), F.lit(255)),
                       lambda i: F.coalesce(F.try_element_at(F.col("_m"), i), F.lit(0).cast("long")))
    return agg.select(IMAGE, "channel", "pixels", (F.col("_s1") / n).alias("mean"),
                      F.sqrt(F.greatest(var, F.lit(0.0))).alias("std"),
                      F.col("min").cast("int"), F.col("max").cast("int"), hist.alias("hist"))


def pixel_channel_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return channel_profile(load(spark, sf_dir))


def red_mask(pixels: DataFrame) -> DataFrame:
    h, s, v = images.opencv_hsv(F.col("r"), F.col("g"), F.col("b"))
    hue_ok = None
    for lo, hi in RED_HUES:
        band = h.between(lo, hi)
        hue_ok = band if hue_ok is None else hue_ok | band
    red = hue_ok & (s >= MIN_SATURATION) & (v >= MIN_VALUE)
    return pixels.select(IMAGE, "y", "x", red.cast("int").alias("raw"))


def color_coverage(pixels: DataFrame, size: int = MORPH_SIZE) -> DataFrame:
    """Red pixels before and after opening then closing with a square, and
    the cleaned share of each image."""
    m = red_mask(pixels).withColumn("mask", F.col("raw"))
    m = images.erode(m, "mask", size)
    m = images.dilate(m, "mask", size)
    m = images.dilate(m, "mask", size)
    m = images.erode(m, "mask", size)
    return (m.groupBy(IMAGE)
            .agg(F.count(F.lit(1)).alias("pixels"), F.sum("raw").cast("long").alias("red_raw"),
                 F.sum("mask").cast("long").alias("red_clean"))
            .withColumn("coverage", F.col("red_clean") / F.col("pixels")))


def pixel_color_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return color_coverage(load(spark, sf_dir))


def blurred_grey(pixels: DataFrame) -> DataFrame:
    """``pixels`` with the grey image and its 5x5 Gaussian blur (rounded half up)."""
    g = pixels.withColumn("grey", images.grey(F.col("r"), F.col("g"), F.col("b")).cast("long"))
    g = images.convolve_1d(g, "grey", "x", BINOMIAL, "_bx")
    g = images.convolve_1d(g, "_bx", "y", BINOMIAL, "_bxy")
    return g.withColumn("blur", F.floor((F.col("_bxy") + 128) / 256).cast("long")).drop("_bx", "_bxy")


def edge_profile(pixels: DataFrame) -> DataFrame:
    """Absolute Sobel x and y responses of the blurred grey image, saturated at
    255 and combined by bitwise OR; totals per image."""
    g = blurred_grey(pixels.select(IMAGE, "y", "x", "r", "g", "b"))
    g = images.convolve_1d(g, "blur", "x", SOBEL_DIFF, "_dx")
    g = images.convolve_1d(g, "blur", "x", SOBEL_SMOOTH, "_sx")
    g = images.convolve_1d(g, "_dx", "y", SOBEL_SMOOTH, "gx")
    g = images.convolve_1d(g, "_sx", "y", SOBEL_DIFF, "gy")
    edge = F.least(F.abs("gx"), F.lit(255)).bitwiseOR(F.least(F.abs("gy"), F.lit(255)))
    g = g.withColumn("edge", edge.cast("int"))
    return g.groupBy(IMAGE).agg(F.sum("edge").cast("long").alias("edge_sum"),
                                F.count_if(F.col("edge") >= STRONG_EDGE).alias("edge_pixels"),
                                F.max("edge").alias("max_edge"))


def pixel_edge_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return edge_profile(load(spark, sf_dir))


# ------------------------------------------------------------ defect scoring

BLUR_SIZE = 15
GOOD_TRAIN_SHARE = 0.8
SCORE_QUANTILE = 0.95
SEED = 42


def defect_scores(pixels: DataFrame) -> DataFrame:
    """Score each image by the maximum of its blurred per-pixel error against
    the mean good training image.

    Good images are split 80/20 by a seeded hash; the mean of the training
    good images per pixel and channel is the reconstruction (the rank-0
    linear model), so the model is one aggregate over pixels.  The
    channel-mean squared error map is blurred with a 15 x 15 Gaussian and its
    maximum is the image score.
    """
    from fleetframe.operators import prep
    # the side of an image is a function of its id and label, so no join is needed
    subset = F.when((F.col("label") == 0) & (prep.seeded_uniform(SEED, IMAGE) < GOOD_TRAIN_SHARE),
                    F.lit("train")).otherwise(F.lit("test"))
    px = pixels.withColumn("subset", subset)
    split = px.groupBy(IMAGE).agg(F.first("label").alias("label"), F.first("subset").alias("subset"))
    scaled = px.select(IMAGE, "y", "x", "subset", *[(F.col(c) / 255.0).alias(c) for c in ("r", "g", "b")])
    mean = (scaled.filter(F.col("subset") == "train").groupBy("y", "x")
            .agg(*[F.avg(c).alias(f"m_{c}") for c in ("r", "g", "b")]))
    # the mean image is one row per pixel position: bounded by the resolution
    err = scaled.join(F.broadcast(mean), ["y", "x"]).select(
        IMAGE, "y", "x", (sum((F.col(c) - F.col(f"m_{c}")) ** 2 for c in ("r", "g", "b")) / 3).alias("e"))
    width = pixels.agg(F.max("x").alias("w"), F.max("y").alias("h")).first()
    k = images.gaussian_kernel(BLUR_SIZE)
    blurred = images.convolve_wide(err, "e", "x", k, width["w"] + 1, "_bx")
    blurred = images.convolve_wide(blurred, "_bx", "y", k, width["h"] + 1, "blur")
    scores = blurred.groupBy(IMAGE).agg(F.max("blur").alias("score"))
    return scores.join(split, IMAGE)


def image_defect_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Image scores, the threshold (95th percentile of good training scores)
    and the defective flag (score >= threshold)."""
    from fleetframe.operators.ordered import exact_quantiles
    scores = defect_scores(load(spark, sf_dir))
    good = scores.filter(F.col("subset") == "train").withColumn("_g", F.lit(0))
    threshold = exact_quantiles(good, ["_g"], "score", {"threshold": SCORE_QUANTILE}).select("threshold")
    return (scores.crossJoin(threshold)  # a single threshold row
            .select(IMAGE, "label", "subset", "score", "threshold",
                    (F.col("score") >= F.col("threshold")).alias("defective")))


# ------------------------------------------------------------ classifier inputs

BOX = [1, 1, 1]
BEFORE = [1, 0, 0]
NEIGHBOURS = [1, 0, 1]
TENSOR_SIZE = 256


def feature_table(pixels: DataFrame) -> DataFrame:
    """YUV means and deviations and the summed responses of four edge filters, one row per image."""
    g = blurred_grey(pixels)
    for source, axis, kernel, out in (
            ("blur", "x", SOBEL_DIFF, "_dx"), ("_dx", "y", BOX, "prewitt_x"),
            ("blur", "x", BOX, "_box_x"), ("_box_x", "y", SOBEL_DIFF, "prewitt_y"), ("_box_x", "y", BOX, "_box"),
            ("blur", "x", BEFORE, "left"), ("blur", "y", BEFORE, "up"), ("left", "y", BEFORE, "up_left"),
            ("blur", "x", NEIGHBOURS, "_beside"), ("blur", "y", NEIGHBOURS, "_above_below")):
        g = images.convolve_1d(g, source, axis, kernel, out)

    def chroma(weight, channel):
        value = F.floor(weight * (F.col(channel) - F.col("grey")) + 128 + 0.5)
        return F.least(F.greatest(value, F.lit(0)), F.lit(255))

    def response(c):
        return F.least(F.abs(c), F.lit(255))

    blur = F.col("blur")
    colours = {"y": F.col("grey"), "u": chroma(0.492, "b"), "v": chroma(0.877, "r")}
    edges = {"prewitt": response(F.col("prewitt_x")).bitwiseOR(response(F.col("prewitt_y"))),
             "roberts": response(F.col("up_left") - blur).bitwiseOR(response(F.col("up") - F.col("left"))),
             "laplace4": response(4 * blur - F.col("_beside") - F.col("_above_below")),
             "laplace8": response(9 * blur - F.col("_box"))}
    return g.groupBy(IMAGE).agg(
        F.first("label").cast("int").alias("label"),
        *[f(c).alias(f"{name}_{stat}") for name, c in colours.items()
          for stat, f in (("mean", F.avg), ("std", F.stddev_pop))],
        *[F.sum(c).cast("long").alias(f"{name}_sum") for name, c in edges.items()])


def image_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feature_table(load(spark, sf_dir))


def training_tensors(pixels: DataFrame, size: int = TENSOR_SIZE) -> DataFrame:
    """Images resized to ``size`` x ``size`` by linear interpolation between pixel
    centres and scaled to 0..1, as channel x row x column.  A task holds one image
    at a time."""
    import numpy as np
    import pandas as pd

    def sources(length):
        at = np.clip((np.arange(size) + 0.5) * length / size - 0.5, 0, length - 1)
        low = np.floor(at).astype(int)
        return low, np.minimum(low + 1, length - 1), at - low

    def resize(px: pd.DataFrame) -> pd.DataFrame:
        height, width = int(px["y"].max()) + 1, int(px["x"].max()) + 1
        image = np.zeros((3, height, width))
        image[:, px["y"], px["x"]] = px[["r", "g", "b"]].to_numpy(dtype=float).T
        top, bottom, down = sources(height)
        left, right, across = sources(width)
        rows = image[:, top] * (1 - down)[:, None] + image[:, bottom] * down[:, None]
        out = (rows[:, :, left] * (1 - across) + rows[:, :, right] * across) / 255
        return pd.DataFrame({IMAGE: [px[IMAGE].iloc[0]], "label": [px["label"].iloc[0]], "height": [height],
                             "width": [width], "tensor": [out.astype("float32").tolist()]})

    return pixels.select(IMAGE, "label", "y", "x", "r", "g", "b").groupBy(IMAGE).applyInPandas(
        resize, f"{IMAGE} bigint, label int, height int, width int, tensor array<array<array<float>>>")


def image_training_tensors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return training_tensors(load(spark, sf_dir))
