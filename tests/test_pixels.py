"""Image jobs against straightforward NumPy versions of the same filters."""

import numpy as np

from fleetframe.plans import pixels


def _images(spark, folder):
    pdf = pixels.load(spark, folder).toPandas()
    out = {}
    for image_id, grp in pdf.groupby("image_id"):
        h, w = grp["y"].max() + 1, grp["x"].max() + 1
        rgb = np.zeros((h, w, 3), dtype=np.int64)
        rgb[grp["y"], grp["x"]] = grp[["r", "g", "b"]].to_numpy()
        out[image_id] = rgb
    return out


def _grey(rgb):
    return np.floor(0.299 * rgb[..., 0] + 0.587 * rgb[..., 1] + 0.114 * rgb[..., 2] + 0.5).astype(np.int64)


def _correlate(img, kernel):
    r = kernel.shape[0] // 2
    pad = np.pad(img, r, mode="reflect")
    out = np.zeros_like(img)
    for dy in range(kernel.shape[0]):
        for dx in range(kernel.shape[1]):
            out += kernel[dy, dx] * pad[dy:dy + img.shape[0], dx:dx + img.shape[1]]
    return out


def _edges(rgb):
    k = np.array([1, 4, 6, 4, 1])
    blur = (_correlate(_grey(rgb), np.outer(k, k)) + 128) // 256
    sx = _correlate(blur, np.array([[-1, 0, 1], [-2, 0, 2], [-1, 0, 1]]))
    sy = _correlate(blur, np.array([[-1, -2, -1], [0, 0, 0], [1, 2, 1]]))
    return np.minimum(np.abs(sx), 255) | np.minimum(np.abs(sy), 255)


def _hsv(rgb):
    r, g, b = rgb[..., 0], rgb[..., 1], rgb[..., 2]
    v = rgb.max(axis=-1)
    diff = v - rgb.min(axis=-1)
    with np.errstate(divide="ignore"):
        sdiv = np.where(v == 0, 0, np.round((255 << 12) / np.maximum(v, 1))).astype(np.int64)
        hdiv = np.where(diff == 0, 0, np.round((180 << 12) / (6 * np.maximum(diff, 1)))).astype(np.int64)
    s = (diff * sdiv + 2048) >> 12
    raw = np.where(v == r, g - b, np.where(v == g, b - r + 2 * diff, r - g + 4 * diff))
    h = (raw * hdiv + 2048) >> 12
    return np.where(h < 0, h + 180, h), s, v


def _morph(mask, fn, outside):
    pad = np.pad(mask, 2, constant_values=outside)
    stack = [pad[dy:dy + mask.shape[0], dx:dx + mask.shape[1]] for dy in range(5) for dx in range(5)]
    return fn(np.stack(stack), axis=0)


def test_edge_profile_matches_numpy(spark, sf_dir):
    got = {r["image_id"]: r for r in pixels.pixel_edge_profile(spark, sf_dir).collect()}
    for image_id, rgb in _images(spark, sf_dir).items():
        e = _edges(rgb)
        row = got[image_id]
        assert (row["edge_sum"], row["edge_pixels"], row["max_edge"]) == (e.sum(), (e >= 128).sum(), e.max())


def test_color_coverage_matches_numpy(spark, sf_dir):
    # a made-up image with a red square, a lone red pixel and a dark red area
    rows = []
    for y in range(16):
        for x in range(16):
            red = (3 <= y <= 9 and 3 <= x <= 9) or (y, x) == (13, 13)
            dark = y >= 14 and x <= 4
            rows.append((1, 0, y, x, 200 if red else (40 if dark else 90), 20 if red else 90, 25 if red else 90))
    df = spark.createDataFrame(rows, "image_id long, label int, y int, x int, r int, g int, b int")
    got = pixels.color_coverage(pixels.images.by_image(df)).collect()[0]
    rgb = np.zeros((16, 16, 3), dtype=np.int64)
    for _, _, y, x, r, g, b in rows:
        rgb[y, x] = (r, g, b)
    h, s, v = _hsv(rgb)
    mask = (((h <= 10) | ((h >= 170) & (h <= 179))) & (s >= 50) & (v >= 50)).astype(int)
    m = _morph(_morph(mask, np.min, 1), np.max, 0)
    m = _morph(_morph(m, np.max, 0), np.min, 1)
    assert (got["red_raw"], got["red_clean"], got["pixels"]) == (mask.sum(), m.sum(), 256)
    assert got["red_clean"] == 49


def test_hsv_matches_numpy_on_table(spark, sf_dir):
    got = pixels.red_mask(pixels.load(spark, sf_dir)).toPandas()
    imgs = _images(spark, sf_dir)
    for image_id, grp in got.groupby("image_id"):
        h, s, v = _hsv(imgs[image_id])
        mask = (((h <= 10) | ((h >= 170) & (h <= 179))) & (s >= 50) & (v >= 50)).astype(int)
        assert (mask[grp["y"], grp["x"]] == grp["raw"].to_numpy()).all()


def test_wide_gaussian_blur_matches_numpy(spark):
    from fleetframe.operators import images
    rng = np.random.default_rng(11)
    img = rng.random((9, 12))
    # made-up single-channel image as (image_id, y, x, value) rows
    rows = [(1, int(y), int(x), float(img[y, x])) for y in range(9) for x in range(12)]
    df = spark.createDataFrame(rows, "image_id long, y int, x int, e double")
    k = images.gaussian_kernel(7)
    out = images.convolve_wide(df, "e", "x", k, 12, "bx")
    out = images.convolve_wide(out, "bx", "y", k, 9, "b")
    got = np.zeros_like(img)
    for r in out.collect():
        got[r["y"], r["x"]] = r["b"]
    want = _correlate_float(img, np.outer(k, k))
    assert np.allclose(got, want, atol=1e-12)


def _correlate_float(img, kernel):
    r = kernel.shape[0] // 2
    pad = np.pad(img, r, mode="reflect")
    out = np.zeros_like(img)
    for dy in range(kernel.shape[0]):
        for dx in range(kernel.shape[1]):
            out += kernel[dy, dx] * pad[dy:dy + img.shape[0], dx:dx + img.shape[1]]
    return out
