"""Shape of a recording's average beat: PR interval, QRS width and ST level of each lead.

Positions are samples from the R-peak at 500 a second. A beat counts when it lies
wholly inside the recording. Averages are taken position by position over all
beats at once, so memory doesn't grow with beats times window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ecglake.functions import kernels
from ecglake.operators.beats import MAX_RR_S, MIN_RR_S
from ecglake.schemas import FS, LEADS

# First and last position of a beat, and of its parts.
BEAT = (-120, 80)
BASELINE = (-40, -30)
QRS = (-30, 50)
P_WAVE = (-120, -41)

# The QRS complex exceeds this share of its greatest deflection, the P wave reaches this share of its own.
QRS_SHARE = 0.1
P_SHARE = 0.5

# The ST level is read this long after the QRS complex ends.
ST_DELAY_S = 0.06


def part(beat: np.ndarray, bounds: tuple[int, int]) -> np.ndarray:
    """The samples of an average beat between two positions, both included."""
    return beat[..., bounds[0] - BEAT[0]:bounds[1] - BEAT[0] + 1]


def usable_beats(peaks: np.ndarray, n_samples: int, fs: int = FS) -> np.ndarray:
    """R-peaks at a plausible distance from the one before, with a whole beat around them."""
    intervals = np.diff(peaks) / fs
    valid = peaks[1:][(intervals >= MIN_RR_S) & (intervals <= MAX_RR_S)]
    return valid[(valid + BEAT[0] >= 0) & (valid + BEAT[1] < n_samples)]


def average_beat(leads: np.ndarray, peaks: np.ndarray) -> np.ndarray:
    """Mean beat of each lead (one row per lead), less its level before the QRS complex."""
    mean = np.stack([leads[:, peaks + k].mean(axis=1) for k in range(BEAT[0], BEAT[1] + 1)], axis=1)
    return mean - part(mean, BASELINE).mean(axis=1, keepdims=True)


def measure(beat: np.ndarray, fs: int = FS) -> tuple[int, int, float] | None:
    """(PR interval in ms, QRS width in ms, ST level) of one lead's average beat; None for a level line."""
    qrs, p_wave = np.abs(part(beat, QRS)), np.abs(part(beat, P_WAVE))
    inside = np.flatnonzero(qrs > QRS_SHARE * qrs.max())
    if inside.size == 0:
        return None
    start, end = QRS[0] + int(inside[0]), QRS[0] + int(inside[-1])
    p_start = P_WAVE[0] + int(np.argmax(p_wave >= P_SHARE * p_wave.max()))
    level = beat[end + round(ST_DELAY_S * fs) - BEAT[0]]
    return (start - p_start) * 1000 // fs, (end - start) * 1000 // fs, float(level)


def shapes_of_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(record_id, content) of usable MAT files to one row per record and lead."""
    for batch in batches:
        for record_id, content in zip(batch.column("record_id").to_pylist(), batch.column("content").to_pylist()):
            raw = np.ascontiguousarray(kernels.decode_matrix(content))
            rows = pa.array(list(raw), pa.list_(pa.int16()))
            peaks = kernels.peaks_of_leads(rows.slice(LEADS.index("II"), 1))[0]
            beats = np.empty(0, dtype=np.int64) if peaks is None else usable_beats(peaks.astype(np.int64), raw.shape[1])
            found = [None] * len(LEADS)
            if beats.size:
                means = average_beat(np.stack(kernels.transform_leads(rows, ("notch",))), beats)
                found = [None if np.ptp(lead) == 0 else measure(beat) for lead, beat in zip(raw.astype(np.int32), means)]
            pr, qrs, st = zip(*(shape or (None, None, None) for shape in found))
            yield pa.RecordBatch.from_arrays(
                [pa.array([record_id] * len(LEADS), pa.string()), pa.array(LEADS, pa.string()),
                 pa.array([beats.size] * len(LEADS), pa.int32()), pa.array(pr, pa.int32()), pa.array(qrs, pa.int32()),
                 pa.array(st, pa.float64())],
                names=["record_id", "lead", "n_beats", "pr_ms", "qrs_ms", "st_level"])
