"""Signal operators on clips stored as sample arrays.

Framing is pure Spark (``transform``/``slice``/``explode``), so a clip is
cut where it lies and each output row holds one frame only.  The Fourier
transforms run in Arrow-batched UDFs on one frame per row with NumPy;
averaging over frames uses MLlib's ``Summarizer``, a JVM-side aggregate
that combines partially before the shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType


def frame_signal(clips: DataFrame, id_col: str, samples: str, size: Column, hop: Column | None = None,
                 keep: list[str] = ()) -> DataFrame:
    """Cut each clip into frames of ``size`` samples every ``hop`` samples
    (default: tumbling), zero-padding the last partial frame.

    Output: id, keep..., ``frame`` (0-based), ``n_real`` and ``samples``.
    Empty or null arrays give no frames.
    """
    hop = size if hop is None else hop
    n = F.size(F.col(samples))
    count = F.ceil(n / hop).cast("int")
    zero = F.lit(0.0).cast("float")

    def one(f):
        part = F.slice(F.col(samples), f * hop + 1, size)
        return F.struct(f.alias("frame"), F.size(part).alias("n_real"),
                        F.concat(part, F.array_repeat(zero, size - F.size(part))).alias("samples"))

    valid = clips.filter(F.col(samples).isNotNull() & (n > 0) & (size > 0))
    framed = valid.select(id_col, *keep, F.transform(F.sequence(F.lit(0), count - 1), one).alias("_frames"))
    return framed.select(id_col, *keep, F.explode("_frames").alias("_f")).select(
        id_col, *keep, F.col("_f.frame").cast("int").alias("frame"), F.col("_f.n_real").cast("int").alias("n_real"),
        F.col("_f.samples").alias("samples"))


#: Samples that one FFT call takes at most (unless a single frame has more).  The call needs several times their memory.
BLOCK_SAMPLES = 1_000_000


def amplitudes(frames: pa.Array) -> pa.Array:
    """Amplitude spectra of a batch of frames (null for a null or empty one).  They are written in place into the memory of
    the result, so a task needs little more than one batch of frames and their spectra."""
    lengths = np.nan_to_num(frames.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    samples, starts = frames.flatten().to_numpy(zero_copy_only=False), np.cumsum(lengths) - lengths
    ends = np.concatenate([[0], np.cumsum(lengths // 2)])
    out = np.empty(ends[-1])
    for n in np.unique(lengths[lengths > 0]):
        same = np.flatnonzero(lengths == n)
        window = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(n) / n)
        step = max(BLOCK_SAMPLES // n, 1)
        for some in (same[i:i + step] for i in range(0, len(same), step)):
            block = samples[starts[some][:, None] + np.arange(n)].astype(np.float64) * window
            amp = 4.0 * np.abs(np.fft.rfft(block, axis=1))[:, : n // 2] / n
            for i, own in zip(some, amp):
                out[ends[i]:ends[i + 1]] = own
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(out), mask=pa.array(lengths == 0))


@F.arrow_udf(ArrayType(DoubleType()))
def frame_amplitude(frames: pa.Array) -> pa.Array:
    """One-sided amplitude 4 |DFT_k| / N, k = 0..N/2-1, of a periodic-Hann
    windowed frame."""
    return amplitudes(frames)


@pandas_udf(ArrayType(DoubleType()))
def hann_amplitude(frames: pd.Series) -> pd.Series:
    """:func:`frame_amplitude` for frames held by pandas, which take several times the memory."""
    found = amplitudes(pa.array(frames))
    values, ends = found.values.to_numpy(), found.offsets.to_numpy()
    return pd.Series([values[a:b] if known else None for a, b, known in zip(ends, ends[1:], found.is_valid().to_pylist())])


def mean_spectrum(amplitudes: DataFrame, id_col: str, amp: str, keep: list[str] = ()) -> DataFrame:
    """Element-wise mean of the frame spectra of each clip, then log(1 + x)."""
    vec = amplitudes.select(id_col, *keep, array_to_vector(F.col(amp)).alias("_v"))
    mean = vec.groupBy(id_col, *keep).agg(Summarizer.mean(F.col("_v")).alias("_m"))
    return mean.select(id_col, *keep, F.transform(vector_to_array(F.col("_m")), lambda x: F.log1p(x)).alias("spectrum"))


def _hz_to_mel(f):
    """Slaney's mel scale: linear below 1 kHz, logarithmic above."""
    f = np.asanyarray(f, dtype=np.float64)
    lin = f / (200.0 / 3)
    log = 15.0 + np.log(np.maximum(f, 1e-10) / 1000.0) / (np.log(6.4) / 27.0)
    return np.where(f >= 1000.0, log, lin)


def _mel_to_hz(m):
    m = np.asanyarray(m, dtype=np.float64)
    lin = m * (200.0 / 3)
    log = 1000.0 * np.exp((np.log(6.4) / 27.0) * (m - 15.0))
    return np.where(m >= 15.0, log, lin)


def mel_filterbank(sr: int, n_fft: int, n_mels: int) -> np.ndarray:
    """Triangular mel filters with area (Slaney) normalisation, shape (n_mels, n_fft//2 + 1)."""
    fft_freqs = np.linspace(0, sr / 2, 1 + n_fft // 2)
    hz = _mel_to_hz(np.linspace(_hz_to_mel(0.0), _hz_to_mel(sr / 2), n_mels + 2))
    weights = np.zeros((n_mels, len(fft_freqs)))
    for i in range(n_mels):
        lower = (fft_freqs - hz[i]) / (hz[i + 1] - hz[i])
        upper = (hz[i + 2] - fft_freqs) / (hz[i + 2] - hz[i + 1])
        weights[i] = np.maximum(0, np.minimum(lower, upper)) * (2.0 / (hz[i + 2] - hz[i]))
    return weights


def mel_power_udf(n_fft: int, n_mels: int):
    """A pandas UDF of frames and their sample rates: power spectrum of a periodic-Hann windowed
    frame of ``n_fft`` samples projected on ``n_mels`` mel bands."""
    window = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(n_fft) / n_fft)

    @pandas_udf(ArrayType(DoubleType()))
    def mel_power(frames: pd.Series, rates: pd.Series) -> pd.Series:
        if len(frames) == 0:
            return pd.Series([], dtype=object)
        block = np.stack([np.asarray(f, dtype=np.float64) for f in frames])
        power = np.abs(np.fft.rfft(block * window, axis=1)) ** 2
        out = np.empty((len(frames), n_mels))
        for rate in rates.unique():
            own = (rates == rate).to_numpy()
            out[own] = power[own] @ mel_filterbank(rate, n_fft, n_mels).T
        return pd.Series(list(out))

    return mel_power
