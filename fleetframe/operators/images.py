"""Image operators on pixel tables ``(image_id, y, x, r, g, b)``.

A pixel table is repartitioned by image once; every neighbourhood step is
then a window over one row (``partitionBy(image, y).orderBy(x)``) or one
column (``partitionBy(image, x).orderBy(y)``) of an image.  Hash
partitioning by image already clusters both, so the passes add sorts but no
shuffles, and an image (bounded by its resolution) is the largest unit any
task sees.  Separable kernels keep each pass to a few ``lag``/``lead`` terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

IMAGE = "image_id"


def by_image(pixels: DataFrame) -> DataFrame:
    """Rows hash-partitioned by image, repeated pixels removed (the
    de-duplication reuses the image partitioning, so this is one shuffle)."""
    return pixels.repartition(IMAGE).dropDuplicates([IMAGE, "y", "x"])


def grey(r: Column, g: Column, b: Column) -> Column:
    """Luma 0.299 r + 0.587 g + 0.114 b rounded half up, as an integer."""
    return F.floor(0.299 * r + 0.587 * g + 0.114 * b + 0.5).cast("int")


def _row(axis: str) -> Window:
    other = "y" if axis == "x" else "x"
    return Window.partitionBy(IMAGE, other).orderBy(axis)


def reflect_taps(col: str, axis: str, radius: int) -> dict[int, Column]:
    """Values at offsets -radius..radius (radius 1 or 2) along ``axis`` with
    mirrored borders that do not repeat the edge pixel: index -1 reads 1 and
    -2 reads 2.  Needs complete rows of at least three pixels."""
    if radius not in (1, 2):
        raise ValueError("radius must be 1 or 2")
    w = _row(axis)
    v = F.col(col)
    lag1, lead1 = F.lag(v, 1).over(w), F.lead(v, 1).over(w)
    taps = {0: v, -1: F.coalesce(lag1, lead1), 1: F.coalesce(lead1, lag1)}
    if radius == 2:
        lag2, lead2 = F.lag(v, 2).over(w), F.lead(v, 2).over(w)
        # one pixel from the edge, offset 2 mirrors onto the pixel itself
        taps[-2] = F.coalesce(lag2, F.when(lag1.isNotNull(), v).otherwise(lead2))
        taps[2] = F.coalesce(lead2, F.when(lead1.isNotNull(), v).otherwise(lag2))
    return taps


def convolve_1d(df: DataFrame, col: str, axis: str, kernel: list[int], out: str) -> DataFrame:
    """Integer 1-D correlation of ``col`` along ``axis`` with mirrored borders."""
    radius = len(kernel) // 2
    taps = reflect_taps(col, axis, radius)
    total = None
    for i, k in enumerate(kernel):
        if k == 0:
            continue
        term = taps[i - radius] * F.lit(k)
        total = term if total is None else total + term
    return df.withColumn(out, total)


def sliding_extreme(df: DataFrame, col: str, axis: str, radius: int, fn, out: str) -> DataFrame:
    """Minimum or maximum of ``col`` over +-radius along ``axis``; positions
    outside the image are ignored, i.e. neutral for the operation."""
    w = _row(axis).rangeBetween(-radius, radius)
    return df.withColumn(out, fn(F.col(col)).over(w))


def erode(df: DataFrame, col: str, size: int = 5) -> DataFrame:
    r = size // 2
    df = sliding_extreme(df, col, "x", r, F.min, col)
    return sliding_extreme(df, col, "y", r, F.min, col)


def dilate(df: DataFrame, col: str, size: int = 5) -> DataFrame:
    r = size // 2
    df = sliding_extreme(df, col, "x", r, F.max, col)
    return sliding_extreme(df, col, "y", r, F.max, col)


def opencv_hsv(r: Column, g: Column, b: Column) -> tuple[Column, Column, Column]:
    """8-bit HSV (hue 0..179, saturation and value 0..255) with the 12-bit
    fixed-point rounding of the common 8-bit RGB to HSV conversion."""
    shift = 12
    half = 1 << (shift - 1)
    v = F.greatest(r, g, b)
    vmin = F.least(r, g, b)
    diff = v - vmin
    sdiv = F.when(v == 0, F.lit(0)).otherwise(F.round(F.lit(float(255 << shift)) / v).cast("long"))
    hdiv = F.when(diff == 0, F.lit(0)).otherwise(F.round(F.lit(float(180 << shift)) / (6 * diff)).cast("long"))
    s = F.shiftright(diff.cast("long") * sdiv + half, shift)
    raw = (F.when(v == r, g - b)
           .when(v == g, b - r + 2 * diff)
           .otherwise(r - g + 4 * diff)).cast("long")
    h = F.shiftright(raw * hdiv + half, shift)
    h = F.when(h < 0, h + 180).otherwise(h)
    return h.cast("int"), s.cast("int"), v.cast("int")


def reflect101(i: int, n: int) -> int:
    """Index ``i`` mirrored into 0..n-1 without repeating the edge pixel."""
    if n == 1:
        return 0
    while i < 0 or i >= n:
        i = -i if i < 0 else 2 * (n - 1) - i
    return i


def gaussian_kernel(size: int, sigma: float | None = None) -> list[float]:
    """Normalised 1-D Gaussian weights; a missing sigma follows the usual
    0.3 * ((size - 1) / 2 - 1) + 0.8 rule."""
    import math
    sigma = sigma or 0.3 * ((size - 1) * 0.5 - 1) + 0.8
    r = size // 2
    w = [math.exp(-(d * d) / (2 * sigma * sigma)) for d in range(-r, r + 1)]
    s = sum(w)
    return [v / s for v in w]


def convolve_wide(df: DataFrame, value: str, axis: str, kernel: list[float], length: int, out: str) -> DataFrame:
    """1-D correlation along ``axis`` with any kernel width and mirrored borders.

    A tap table (target, source, weight) of ``length * len(kernel)`` rows,
    bounded by the image size, is broadcast; each pixel joins the taps it
    feeds and the weighted values are summed per target pixel.  The sum is
    grouped by image first, so it reuses the image partitioning.
    """
    spark = df.sparkSession
    r = len(kernel) // 2
    taps = {}
    for t in range(length):
        for d in range(-r, r + 1):
            key = (t, reflect101(t + d, length))
            taps[key] = taps.get(key, 0.0) + kernel[d + r]
    tap_df = spark.createDataFrame([(s, t, w) for (t, s), w in taps.items()], "_src int, _dst int, _w double")
    other = "y" if axis == "x" else "x"
    joined = df.select(IMAGE, other, F.col(axis).alias("_src"), F.col(value).alias("_v")).join(
        F.broadcast(tap_df), "_src")
    summed = joined.groupBy(IMAGE, other, "_dst").agg(F.sum(F.col("_w") * F.col("_v")).alias(out))
    return summed.select(IMAGE, other, F.col("_dst").alias(axis), out)
