"""Names and types shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Lead order of a 12-lead recording; row i of a waveform matrix is lead i.
LEADS = ("I", "II", "III", "aVR", "aVL", "aVF", "V1", "V2", "V3", "V4", "V5", "V6")

# Sampling rate of every recording in the archive.
FS = 500

# Model features in their fixed order.
HR_FEATURES = ("median_hr", "mean_hr", "std_hr", "min_hr", "max_hr")
FEATURES = HR_FEATURES + ("age",)

# Default root of the record tree.
DEFAULT_ROOT = "/lake/ecg/records"

# Group name used when no taxonomy code matches a record.
FALLBACK_GROUP = "Others"

WAVEFORM_SCHEMA = T.StructType([
    T.StructField("record_id", T.StringType()),
    T.StructField("lead", T.StringType()),
    T.StructField("fs", T.IntegerType()),
    T.StructField("n_samples", T.IntegerType()),
    T.StructField("samples", T.ArrayType(T.ShortType())),
])

VALUES_SCHEMA = T.StructType([
    T.StructField("record_id", T.StringType()),
    T.StructField("lead", T.StringType()),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])

PEAKS_SCHEMA = T.StructType([
    T.StructField("record_id", T.StringType()),
    T.StructField("fs", T.IntegerType()),
    T.StructField("n_samples", T.IntegerType()),
    T.StructField("peaks", T.ArrayType(T.IntegerType())),
])

SPECTRUM_SCHEMA = T.StructType([
    T.StructField("record_id", T.StringType()),
    T.StructField("lead", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("freq_hz", T.DoubleType()),
    T.StructField("psd", T.DoubleType()),
])

TAXONOMY_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("severity", T.IntegerType()),
    T.StructField("group_position", T.IntegerType()),
])
