"""Beat intervals and heart-rate metrics from R-peak arrays.

A record's peaks arrive as one ascending array, so intervals, the plausibility
filter, instantaneous rates and the per-record summary are all array
expressions evaluated in place: no shuffle and no window sort per record.

Interval rules: the interval to the previous detected peak must lie in
[0.2, 2.0] s for a peak to survive, and the first peak never survives.
Rates are recomputed between survivors and not checked again, so a long
pause gives a rate below 30 bpm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Physiological bounds on the interval to the previous beat, in seconds.
MIN_RR_S = 0.2
MAX_RR_S = 2.0


def _pairs(arr: Column) -> Column:
    """Array of (later, earlier) neighbours of an ascending array."""
    n = F.size(arr)
    return F.when(
        n >= 2,
        F.arrays_zip(F.slice(arr, 2, n - 1).alias("later"), F.slice(arr, 1, n - 1).alias("earlier")),
    ).otherwise(F.array().cast("array<struct<later:int,earlier:int>>"))


def rr_array(peaks: Column, fs: Column) -> Column:
    """Array of (peak, rr_s) for every peak with an earlier one."""
    return F.transform(
        _pairs(peaks),
        lambda p: F.struct(p["later"].alias("peak"), ((p["later"] - p["earlier"]) / fs).alias("rr_s")),
    )


def valid_peak_array(peaks: Column, fs: Column) -> Column:
    """Peaks whose preceding detected interval lies in [0.2, 2.0] s."""
    kept = F.filter(rr_array(peaks, fs), lambda r: (r["rr_s"] >= MIN_RR_S) & (r["rr_s"] <= MAX_RR_S))
    return F.transform(kept, lambda r: r["peak"])


def heart_rate_array(peaks: Column, fs: Column) -> Column:
    """Array of (peak, hr_bpm) between consecutive surviving peaks."""
    return F.transform(
        _pairs(valid_peak_array(peaks, fs)),
        lambda p: F.struct(p["later"].alias("peak"), (F.lit(60.0) / ((p["later"] - p["earlier"]) / fs)).alias("hr_bpm")),
    )


def summary_columns(rates: Column) -> dict[str, Column]:
    """Median, mean, population std, min and max of a double array; null when empty."""
    n = F.size(rates)
    ordered = F.array_sort(rates)
    half = F.floor(n / 2).cast("int")
    median = F.when(
        n % 2 == 1, F.element_at(ordered, half + 1)
    ).otherwise((F.element_at(ordered, F.greatest(half, F.lit(1))) + F.element_at(ordered, half + 1)) / 2.0)
    mean = F.aggregate(rates, F.lit(0.0), lambda acc, x: acc + x) / n
    var = F.aggregate(rates, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)) / n
    has = n > 0
    return {
        "median_hr": F.when(has, median),
        "mean_hr": F.when(has, mean),
        "std_hr": F.when(has, F.sqrt(var)),
        "min_hr": F.when(has, F.array_min(rates)),
        "max_hr": F.when(has, F.array_max(rates)),
    }


def heart_rate_columns(peaks: Column, fs: Column) -> dict[str, Column]:
    """The heart-rate metrics of a peak array; all null with fewer than two surviving peaks."""
    rates = F.transform(heart_rate_array(peaks, fs), lambda h: h["hr_bpm"])
    return summary_columns(F.coalesce(rates, F.array().cast("array<double>")))


def rr_intervals(peak_arrays: DataFrame) -> DataFrame:
    """(record_id, peak, rr_s) for every peak after the first."""
    return peak_arrays.select("record_id", F.explode(rr_array(F.col("peaks"), F.col("fs"))).alias("r")).select(
        "record_id", "r.peak", "r.rr_s"
    )


def valid_peaks(peak_arrays: DataFrame) -> DataFrame:
    """(record_id, peak) for peaks whose preceding interval is plausible."""
    return peak_arrays.select("record_id", F.explode(valid_peak_array(F.col("peaks"), F.col("fs"))).alias("peak"))


def instant_heart_rate(peak_arrays: DataFrame) -> DataFrame:
    """(record_id, peak, hr_bpm) between consecutive surviving peaks."""
    return peak_arrays.select("record_id", F.explode(heart_rate_array(F.col("peaks"), F.col("fs"))).alias("h")).select(
        "record_id", "h.peak", "h.hr_bpm"
    )


def heart_rate_metrics(peak_arrays: DataFrame) -> DataFrame:
    """One row per record: median, mean, population std, min and max heart rate.

    Records with fewer than two surviving peaks (or no usable lead) keep their
    row with all five metrics null.
    """
    cols = heart_rate_columns(F.col("peaks"), F.col("fs"))
    return peak_arrays.select("record_id", *[c.alias(name) for name, c in cols.items()])


def peak_arrays_from_rows(peak_rows: DataFrame, fs: int = 500) -> DataFrame:
    """Gather (record_id, peak) rows into ascending arrays; bounded by one recording's beats."""
    return peak_rows.groupBy("record_id").agg(F.array_sort(F.collect_list(F.col("peak").cast("int"))).alias("peaks")).select(
        "record_id", F.lit(fs).alias("fs"), "peaks"
    )
