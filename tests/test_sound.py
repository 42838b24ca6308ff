"""Clip framing, spectra and anomaly scoring against NumPy."""

import math

import numpy as np

from fleetframe.plans import sound


def test_frames_and_spectrum_match_numpy(spark, sf_dir):
    clips = {r["clip_id"]: r for r in sound.load(spark, sf_dir).collect()}
    frames = sound.clip_frames(spark, sf_dir).collect()
    spectra = {r["clip_id"]: np.array(r["spectrum"]) for r in sound.clip_spectrum(spark, sf_dir).collect()}
    by_clip = {}
    for r in frames:
        by_clip.setdefault(r["clip_id"], []).append(r)
    for clip_id, clip in clips.items():
        x = np.asarray(clip["samples"], dtype=np.float32)
        size = clip["sample_rate"]
        got = sorted(by_clip[clip_id], key=lambda r: r["frame"])
        assert len(got) == math.ceil(len(x) / size)
        amps = []
        for f, row in enumerate(got):
            want = np.zeros(size, dtype=np.float32)
            part = x[f * size:(f + 1) * size]
            want[:len(part)] = part
            assert row["n_real"] == len(part)
            assert np.array_equal(np.asarray(row["samples"], dtype=np.float32), want)
            w = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(size) / size)
            amps.append(4 * np.abs(np.fft.fft(want.astype(np.float64) * w))[: size // 2] / size)
        np.testing.assert_allclose(spectra[clip_id], np.log1p(np.mean(amps, axis=0)), rtol=1e-9, atol=1e-12)


def test_anomaly_report_one_row_per_machine(spark):
    import os
    folder = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.1"
    report = sound.sound_clip_anomaly(spark, folder).toPandas()
    machines = sound.load(spark, folder).select("machine").distinct().count()
    assert report["machine"].is_unique and len(report) == machines
    assert (report["threshold"] > 0).all()


def test_mel_image_shape_and_range(spark, sf_dir):
    rows = sound.clip_mel_features(spark, sf_dir).collect()
    for r in rows:
        mel = np.array(r["mel"])
        assert mel.shape == (sound.MEL_FRAMES, sound.N_MELS)
        assert mel.min() >= 0 and mel.max() <= 1 and math.isclose(mel.max(), 1.0)


def test_mel_bands_follow_the_sample_rate(spark):
    """One tone recorded at two rates peaks in the same band."""
    rows = [(i, "fan", 0, rate, [math.sin(2 * math.pi * 3000 * t / rate) for t in range(rate)]) for i, rate in enumerate((16000, 32000))]
    table = spark.createDataFrame(rows, "clip_id long, machine string, label int, sample_rate int, samples array<float>")
    from fleetframe.operators.signals import mel_filterbank
    for r in sound.mel_images(table).collect():
        rate = (16000, 32000)[r["clip_id"]]
        centre = mel_filterbank(rate, sound.N_FFT, sound.N_MELS)[int(np.argmax(r["mel"][10]))].argmax() * rate / sound.N_FFT
        assert abs(centre - 3000) < 150


def test_spectra_of_many_frames_take_little_more_memory_than_the_result():
    import tracemalloc

    import numpy as np
    import pandas as pd

    from fleetframe.operators.signals import hann_amplitude
    # made-up noise: 600 frames of a second
    frames = pd.Series(list(np.random.default_rng(5).normal(size=(600, 16000)).astype("float32")))
    tracemalloc.start()
    out = hann_amplitude.func(frames)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    print("peak MB", peak / 1e6)
    assert peak < 2.5 * sum(a.nbytes for a in out)


def test_spectra_of_a_batch_share_one_block_of_memory():
    """Frames of several lengths, a null and an empty one, in one batch: no spectrum is held twice."""
    import numpy as np
    import pyarrow as pa

    from fleetframe.operators.signals import frame_amplitude
    frames = [np.sin(np.arange(n) * 0.7).astype("float32") for n in (16, 9, 16)]
    batch = pa.array([frames[0], None, frames[1], [], frames[2]], pa.list_(pa.float32()))
    out = frame_amplitude.func(batch)
    assert out.is_valid().to_pylist() == [True, False, True, False, True] and len(out.values) == 8 + 4 + 8
    for got, frame in zip(out.drop_null().to_pylist(), frames):
        n = len(frame)
        window = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(n) / n)
        assert np.allclose(got, 4 * np.abs(np.fft.rfft(frame * window))[: n // 2] / n)
