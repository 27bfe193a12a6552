"""R-peak detection on one cleaned lead by the gradient-envelope method.

The absolute gradient is smoothed with a short boxcar (0.1 s) and again with a
long one (0.75 s). Runs where the short envelope exceeds 1.5 times the long one
are QRS candidates; runs shorter than 0.4 of the mean run length are dropped.
Each remaining run contributes its most prominent local maximum, provided it
lies more than 0.3 s after the previously accepted peak (or sample 0).
"""

from __future__ import annotations

import numpy as np

# Detector settings, in seconds or as multipliers, as the method defines them.
SMOOTH_WINDOW_S = 0.1
AVERAGE_WINDOW_S = 0.75
GRADIENT_THRESHOLD = 1.5
MIN_LENGTH_WEIGHT = 0.4
MIN_DELAY_S = 0.3


def boxcar(x: np.ndarray, size: int) -> np.ndarray:
    """Centred moving average with edge values repeated outside the signal.

    The window covers i - size//2 .. i + size - size//2 - 1.
    """
    n = x.shape[0]
    left = size // 2
    right = size - left - 1
    padded = np.concatenate([np.full(left, x[0]), x, np.full(right, x[-1])])
    csum = np.concatenate([[0.0], np.cumsum(padded)])
    return (csum[size:size + n] - csum[:n]) / size


def local_maxima(x: np.ndarray) -> np.ndarray:
    """Middles (rounded down) of the runs of equal values that are higher than both neighbouring runs."""
    bounds = np.concatenate([[0], np.flatnonzero(np.diff(x)) + 1, [x.shape[0]]])
    level = x[bounds[:-1]]
    top = np.flatnonzero((level[1:-1] > level[:-2]) & (level[1:-1] > level[2:])) + 1
    return (bounds[top] + bounds[top + 1] - 1) // 2


def prominences(x: np.ndarray, peaks: np.ndarray) -> np.ndarray:
    """Height of each peak above the higher of the two lowest points on its way to higher ground or the signal's end."""
    out = np.empty(peaks.shape[0])
    for k, peak in enumerate(peaks):
        higher = np.flatnonzero(x > x[peak])
        after = np.searchsorted(higher, peak)
        begin = higher[after - 1] + 1 if after else 0
        end = higher[after] if after < higher.shape[0] else x.shape[0]
        out[k] = x[peak] - max(x[begin:peak + 1].min(), x[peak:end].min())
    return out


def find_r_peaks(signal: np.ndarray, fs: float) -> np.ndarray:
    """Ascending R-peak sample positions of one cleaned lead."""
    x = np.asarray(signal, dtype=np.float64)
    n = x.shape[0]
    smooth = int(np.rint(SMOOTH_WINDOW_S * fs))
    average = int(np.rint(AVERAGE_WINDOW_S * fs))
    if n < 2:
        return np.empty(0, dtype=np.int32)
    grad = np.abs(np.gradient(x))
    s1 = boxcar(grad, smooth)
    s2 = boxcar(s1, average)
    above = np.concatenate([[False], s1 > GRADIENT_THRESHOLD * s2, [False]])
    # First sample of each run above the threshold, and the one after its last; runs may touch the lead's start or end.
    starts, ends = np.flatnonzero(above[1:] != above[:-1]).reshape(-1, 2).T
    if starts.size == 0:
        return np.empty(0, dtype=np.int32)
    min_len = np.mean(ends - starts) * MIN_LENGTH_WEIGHT
    delay = int(np.rint(MIN_DELAY_S * fs))
    accepted = []
    last = 0
    for beg, end in zip(starts, ends):
        if end - beg < min_len:
            continue
        window = x[beg:end]
        cands = local_maxima(window)
        if cands.size == 0:
            continue
        best = beg + int(cands[int(np.argmax(prominences(window, cands)))])
        if best - last > delay:
            accepted.append(best)
            last = best
    return np.asarray(accepted, dtype=np.int32)
