"""Average beats: a made-up recording of known shape, and each measure by its definition."""

import os

import numpy as np
import pyarrow as pa
import pytest

from ecglake.functions import average_beats, kernels
from ecglake.operators import morphology
from ecglake.plans.archive import Archive
from ecglake.schemas import LEADS


def test_a_known_shape_is_measured():
    beat = np.zeros(201)
    at = lambda k: k + 120
    beat[at(-90):at(-70)] = 20      # P wave
    beat[at(-15):at(20)] = 100      # QRS complex
    beat[at(49)] = 7                # 60 ms after its last sample
    assert average_beats.measure(beat) == ((-15 + 90) * 2, (19 + 15) * 2, 7.0)
    assert average_beats.measure(-beat) == ((-15 + 90) * 2, (19 + 15) * 2, -7.0)
    assert average_beats.measure(np.zeros(201)) is None


def test_beats_are_whole_and_plausible():
    peaks = np.array([50, 300, 350, 800, 2500, 2950])
    # 350 follows too soon, 2500 after too long a pause, and 2950 has no whole beat in 3000 samples.
    assert average_beats.usable_beats(peaks, 3000).tolist() == [300, 800]


def test_shapes_follow_their_definition(spark, data_dir):
    a = Archive.open(spark, os.path.join(data_dir, "sf0.001"))
    got = {(r.record_id, r.lead): r for r in morphology.beat_morphology(a.usable_files).collect()}
    files = a.usable_files.collect()
    valid = {}
    for r in a.peaks.collect():
        p = r.peaks or []
        valid[r.record_id] = [later for earlier, later in zip(p, p[1:]) if 100 <= later - earlier <= 1000]
    assert len(got) == 12 * len(files) > 0
    measured = 0
    for f in files:
        raw = kernels.decode_matrix(f.content)
        leads = kernels.transform_leads(pa.array([np.ascontiguousarray(x) for x in raw], pa.list_(pa.int16())), ("notch",))
        beats = [p for p in valid[f.record_id] if p >= 120 and p + 80 < raw.shape[1]]
        for name, x, samples in zip(LEADS, leads, raw):
            r = got[f.record_id, name]
            assert r.n_beats == len(beats)
            if not beats or samples.min() == samples.max():
                assert r.pr_ms is None and r.qrs_ms is None and r.st_level is None
                continue
            mean = np.mean([x[p - 120:p + 81] - x[p - 40:p - 29].mean() for p in beats], axis=0)
            size = {k: abs(mean[k + 120]) for k in range(-120, 81)}
            top = max(size[k] for k in range(-30, 51))
            inside = [k for k in range(-30, 51) if size[k] > top / 10]
            half = max(size[k] for k in range(-120, -40)) / 2
            start = next(k for k in range(-120, -40) if size[k] >= half)
            assert (r.pr_ms, r.qrs_ms) == (2 * (inside[0] - start), 2 * (inside[-1] - inside[0]))
            assert r.st_level == pytest.approx(mean[inside[-1] + 30 + 120], abs=1e-9)
            measured += 1
    assert measured
