"""Beat intervals, plausibility filter, instantaneous rate and per-record summary."""

import pytest
from pyspark.sql import functions as F

from ecglake.operators import beats


def peaks_table(spark, rows):
    return spark.createDataFrame(rows, "record_id string, fs int, n_samples int, peaks array<int>")


def test_intervals_are_recomputed_between_survivors(spark):
    # Peaks 0, 500, 1000, 2500, 3000: the 3 s gap drops 2500, so 3000 follows 1000 at 15 bpm.
    df = peaks_table(spark, [("a", 500, 5000, [0, 500, 1000, 2500, 3000])])
    rr = {r.peak: r.rr_s for r in beats.rr_intervals(df).collect()}
    assert rr == {500: 1.0, 1000: 1.0, 2500: 3.0, 3000: 1.0}
    assert [r.peak for r in beats.valid_peaks(df).orderBy("peak").collect()] == [500, 1000, 3000]
    hr = {r.peak: r.hr_bpm for r in beats.instant_heart_rate(df).collect()}
    assert hr == {1000: 60.0, 3000: 15.0}


def test_bounds_are_inclusive(spark):
    # 100 samples is exactly 0.2 s and 1000 exactly 2.0 s at 500 Hz: both survive.
    df = peaks_table(spark, [("b", 500, 5000, [0, 100, 1100, 2101])])
    assert [r.peak for r in beats.valid_peaks(df).orderBy("peak").collect()] == [100, 1100]


def test_metrics_of_surviving_peaks(spark):
    df = peaks_table(spark, [
        ("case", 500, 5000, [0, 500, 1000, 1250, 1750]),
        ("one_rate", 500, 5000, [0, 500, 1000]),
        ("too_few", 500, 5000, [0, 500]),
        ("none", 500, 5000, []),
        ("null", 500, 5000, None),
    ])
    got = {r.record_id: r for r in beats.heart_rate_metrics(df).collect()}
    c = got["case"]
    assert (c.median_hr, c.mean_hr, c.min_hr, c.max_hr) == (60.0, 80.0, 60.0, 120.0)
    assert c.std_hr == pytest.approx(28.284271, abs=1e-6)
    assert got["one_rate"].std_hr == 0.0 and got["one_rate"].median_hr == 60.0
    for rid in ("too_few", "none", "null"):
        assert all(getattr(got[rid], k) is None for k in ("median_hr", "mean_hr", "std_hr", "min_hr", "max_hr"))


def test_even_count_median_is_mean_of_middle(spark):
    df = peaks_table(spark, [("e", 500, 5000, [0, 500, 1000, 1250, 1750, 2000])])
    # Rates 60, 120, 60, 120 -> median 90.
    assert beats.heart_rate_metrics(df).select("median_hr").first()[0] == 90.0


def test_rows_from_exploded_peaks(spark):
    rows = spark.createDataFrame([("a", 1000), ("a", 0), ("a", 500)], "record_id string, peak int")
    arr = beats.peak_arrays_from_rows(rows).select("peaks").first()[0]
    assert arr == [0, 500, 1000]
    assert beats.instant_heart_rate(beats.peak_arrays_from_rows(rows)).count() == 1
    assert beats.instant_heart_rate(beats.peak_arrays_from_rows(rows)).select(F.col("hr_bpm")).first()[0] == 60.0
