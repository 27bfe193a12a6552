"""Welch power spectral density of a batch of equal-length leads."""

from __future__ import annotations

import numpy as np

# Segment length of the spectral estimate; overlap is half a segment.
WELCH_SEGMENT = 1024


def welch_rows(x: np.ndarray, fs: float, segment: int = WELCH_SEGMENT) -> tuple[np.ndarray, np.ndarray]:
    """One-sided Welch density per row: (frequencies, psd rows).

    Segments of `segment` samples (the whole lead when shorter) overlap by half
    a segment, have their mean removed, are weighted by a periodic Hann window
    and are averaged after scaling by 1 / (fs * sum of squared window).
    """
    x = np.asarray(x, dtype=np.float64)
    n = x.shape[1]
    nper = min(segment, n)
    overlap = nper // 2
    step = nper - overlap
    count = (n - overlap) // step
    window = 0.5 - 0.5 * np.cos(2.0 * np.pi * np.arange(nper) / nper)
    power = float(np.sum(window * window))
    scale = 1.0 / (fs * power) if power else 0.0  # a lone sample has no power beside its mean
    starts = np.arange(count) * step
    segs = x[:, starts[:, None] + np.arange(nper)[None, :]]
    segs = segs - segs.mean(axis=2, keepdims=True)
    spec = np.fft.rfft(segs * window, axis=2)
    psd = (spec.real ** 2 + spec.imag ** 2) * scale
    if nper % 2 == 0:
        psd[..., 1:-1] *= 2.0
    else:
        psd[..., 1:] *= 2.0
    freqs = np.arange(nper // 2 + 1) * (fs / nper)
    return freqs, psd.mean(axis=1)
