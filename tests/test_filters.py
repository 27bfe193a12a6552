"""Analytic laws of the cleaning filters, the spectrum and the R-peak detector (NumPy kernels)."""

import math

import numpy as np
import pyarrow as pa
import pytest

from ecglake.functions import kernels, peaks, spectrum

FS = 500.0


def tone(freq, n=5000, amp=1.0):
    return amp * np.sin(2 * np.pi * freq * np.arange(n) / FS)


def test_welch_bins_and_peak_frequency():
    freqs, psd = spectrum.welch_rows(tone(25.0)[None, :], FS)
    assert len(freqs) == 513 and freqs[1] == pytest.approx(FS / 1024)
    assert freqs[int(np.argmax(psd[0]))] == pytest.approx(25.0, abs=FS / 1024)
    # Parseval: total power of a unit sine is 0.5.
    assert np.sum(psd[0]) * (FS / 1024) == pytest.approx(0.5, rel=0.05)


def test_planted_r_peaks_are_recovered():
    n = 5000
    t = np.arange(n)
    planted = np.arange(300, n - 200, 400)
    x = 0.05 * np.sin(2 * np.pi * 1.1 * t / FS)
    for p in planted:
        x = x + np.exp(-0.5 * ((t - p) / 6.0) ** 2)
    found = peaks.find_r_peaks(x, FS)
    assert len(found) == len(planted)
    assert np.max(np.abs(found - planted)) <= 2


def test_peaks_in_a_short_lead_and_in_runs_cut_by_its_end():
    beat = lambda n, at: np.exp(-0.5 * ((np.arange(n) - at) / 5) ** 2)
    assert peaks.find_r_peaks(beat(360, 200), 500).tolist() == [200]
    assert peaks.find_r_peaks(beat(1500, 700) + beat(1500, 1480), 500).tolist() == [700, 1480]


def test_flat_lead_has_no_peaks():
    assert peaks.find_r_peaks(np.zeros(5000), FS).size == 0


def test_spectrum_of_one_sample_is_zero():
    from ecglake.functions.spectrum import welch_rows

    freqs, density = welch_rows(np.array([[3.0]]), FS)
    assert freqs.tolist() == [0.0] and density.tolist() == [[0.0]]
