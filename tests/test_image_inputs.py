"""Classifier inputs of images against the same formulas on whole numpy arrays."""

import numpy as np
import pytest

from fleetframe.plans import pixels


def table(spark, images):
    rows = [(i, 0, y, x, *map(int, image[y, x])) for i, image in enumerate(images)
            for y in range(image.shape[0]) for x in range(image.shape[1])]
    return spark.createDataFrame(rows, "image_id bigint, label int, y int, x int, r int, g int, b int")


@pytest.fixture(scope="module")
def images():
    noise = np.random.default_rng(1).integers(0, 256, (7, 9, 3))
    return [noise, np.full((5, 5, 3), 77)]


def test_edge_filters_and_colours(spark, images):
    got = {r["image_id"]: r for r in pixels.feature_table(table(spark, images)).collect()}
    assert all(got[1][f"{f}_sum"] == 0 for f in ("prewitt", "roberts", "laplace4", "laplace8"))
    r, g, b = images[0].astype(float).transpose(2, 0, 1)
    grey = np.floor(0.299 * r + 0.587 * g + 0.114 * b + 0.5)
    u = np.clip(np.floor(0.492 * (b - grey) + 128.5), 0, 255)
    assert got[0]["u_mean"] == pytest.approx(u.mean()) and got[0]["u_std"] == pytest.approx(u.std())
    h, w = grey.shape
    taps = np.outer([1, 4, 6, 4, 1], [1, 4, 6, 4, 1])
    wide = np.pad(grey, 2, mode="reflect")
    blur = np.floor((sum(taps[i, j] * wide[i:i + h, j:j + w] for i in range(5) for j in range(5)) + 128) / 256)
    p = np.pad(blur, 1, mode="reflect").astype(int)
    at = {(i, j): p[1 + i:1 + i + h, 1 + j:1 + j + w] for i in (-1, 0, 1) for j in (-1, 0, 1)}

    def limit(v):
        return np.minimum(np.abs(v), 255)

    px = sum(at[i, 1] - at[i, -1] for i in (-1, 0, 1))
    py = sum(at[1, j] - at[-1, j] for j in (-1, 0, 1))
    assert got[0]["prewitt_sum"] == (limit(px) | limit(py)).sum()
    assert got[0]["roberts_sum"] == (limit(at[-1, -1] - at[0, 0]) | limit(at[-1, 0] - at[0, -1])).sum()
    assert got[0]["laplace4_sum"] == limit(4 * at[0, 0] - at[0, 1] - at[0, -1] - at[1, 0] - at[-1, 0]).sum()
    assert got[0]["laplace8_sum"] == limit(9 * at[0, 0] - sum(at.values())).sum()


def test_resized_tensors(spark, images):
    size = 16
    got = {r["image_id"]: r for r in pixels.training_tensors(table(spark, images), size).collect()}
    assert np.allclose(got[1]["tensor"], 77 / 255) and (got[0]["height"], got[0]["width"]) == (7, 9)
    tensor = np.array(got[0]["tensor"])
    assert tensor.shape == (3, size, size)
    y, x = (min(max((k + 0.5) * n / size - 0.5, 0), n - 1) for k, n in ((5, 7), (11, 9)))
    corners = [(int(y) + i, int(x) + j, abs(1 - i - y % 1) * abs(1 - j - x % 1)) for i in (0, 1) for j in (0, 1)]
    assert tensor[1, 5, 11] == pytest.approx(sum(images[0][i, j, 1] * w for i, j, w in corners) / 255, abs=1e-6)
