"""Signal operators: each takes and returns a DataFrame of leads.

Waveform work runs in `mapInArrow` kernels; everything around them (lead
selection, pairing, ordinals) stays in Spark SQL. No operator here shuffles
waveforms except where two waveform tables must be paired by key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ecglake.functions import kernels
from ecglake.functions.filters import CLEAN_CHAIN
from ecglake.operators.ordering import ordinal_within
from ecglake.session import broadcast_if_small
from ecglake.schemas import LEADS, PEAKS_SCHEMA, SPECTRUM_SCHEMA, VALUES_SCHEMA, WAVEFORM_SCHEMA

RAW_FILTERED_SCHEMA = T.StructType([
    T.StructField("record_id", T.StringType()),
    T.StructField("lead", T.StringType()),
    T.StructField("raw", T.ArrayType(T.DoubleType())),
    T.StructField("filtered", T.ArrayType(T.DoubleType())),
])


def spread(df: DataFrame) -> DataFrame:
    """Round-robin df over the cluster's cores when it has fewer partitions than cores.

    Large scans already have many partitions and pass through untouched; a
    small file read as one split would otherwise filter on a single core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def decode_waveforms(files: DataFrame, leads: Sequence[str] = LEADS, keep: Sequence[str] = ()) -> DataFrame:
    """(record_id, keep..., content) of usable MAT files to (record_id, lead, keep..., fs, n_samples, samples)."""
    schema = T.StructType(WAVEFORM_SCHEMA.fields[:2] + [files.schema[k] for k in keep] + WAVEFORM_SCHEMA.fields[2:])
    return spread(files.select("record_id", *keep, "content")).mapInArrow(
        partial(kernels.decode_waveforms, leads=tuple(leads), keep=tuple(keep)), schema
    )


def select_lead(waveforms: DataFrame, lead: str = "II") -> DataFrame:
    """One named lead (exact, case-sensitive) of every record, samples unchanged."""
    return waveforms.where(F.col("lead") == lead).select("record_id", "lead", "samples")


def apply_filters(waveforms: DataFrame, steps: Sequence[str] = CLEAN_CHAIN, source: str = "samples",
                  keep: Sequence[str] = ()) -> DataFrame:
    """Run the filter steps on every lead: (record_id, lead, keep..., values array<double>)."""
    schema = T.StructType(
        VALUES_SCHEMA.fields[:2] + [waveforms.schema[k] for k in keep] + VALUES_SCHEMA.fields[2:]
    )
    return waveforms.select("record_id", "lead", *keep, source).mapInArrow(
        partial(kernels.filter_leads, steps=tuple(steps), source=source, keep=tuple(keep)), schema
    )


def detrend(waveforms: DataFrame) -> DataFrame:
    return apply_filters(waveforms, ("detrend",))


def highpass(waveforms: DataFrame) -> DataFrame:
    return apply_filters(waveforms, ("highpass",))


def lowpass(waveforms: DataFrame) -> DataFrame:
    return apply_filters(waveforms, ("lowpass",))


def notch(waveforms: DataFrame) -> DataFrame:
    return apply_filters(waveforms, ("notch",))


def clean_signals(waveforms: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Detrend, high-pass, low-pass and notch, in that order, on all leads (keep columns pass through)."""
    return apply_filters(waveforms, CLEAN_CHAIN, keep=keep)


def _pair_kernel(batches, steps, keep=()):
    import pyarrow as pa

    from ecglake.functions.kernels import _list_array, transform_leads

    for batch in batches:
        samples = batch.column("samples")
        cleaned = transform_leads(samples, steps)
        raw = samples.cast(pa.list_(pa.float64()))
        filtered = _list_array(cleaned, pa.float64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("record_id"), *[batch.column(k) for k in keep], batch.column("lead"), raw, filtered],
            names=["record_id", *keep, "lead", "raw", "filtered"],
        )


def raw_and_clean(waveforms: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw samples as doubles beside their cleaned values, from one pass over the leads."""
    schema = T.StructType(RAW_FILTERED_SCHEMA.fields[:1] + [waveforms.schema[k] for k in keep]
                          + RAW_FILTERED_SCHEMA.fields[1:])
    return waveforms.select("record_id", *keep, "lead", "samples").mapInArrow(
        partial(_pair_kernel, steps=CLEAN_CHAIN, keep=tuple(keep)), schema
    )


def raw_filtered_pair(cleaned: DataFrame, raw: DataFrame | None = None) -> DataFrame:
    """Cleaned leads paired with raw ones; the cleaned values stand in for a missing raw lead."""
    if raw is None:
        return cleaned.select("record_id", "lead", F.col("values").alias("raw"), F.col("values").alias("filtered"))
    raw_side = raw.select("record_id", "lead", F.col("samples").cast("array<double>").alias("raw"))
    return cleaned.join(raw_side, ["record_id", "lead"], "left").select(
        "record_id", "lead", F.coalesce("raw", "values").alias("raw"), F.col("values").alias("filtered")
    )


def power_spectrum(waveforms: DataFrame) -> DataFrame:
    """Welch density of each lead, raw and cleaned: (record_id, lead, kind, freq_hz, psd)."""
    pairs = raw_and_clean(waveforms)
    both = pairs.select(
        "record_id",
        "lead",
        F.explode(F.array(
            F.struct(F.lit("raw").alias("kind"), F.col("raw").alias("values")),
            F.struct(F.lit("filtered").alias("kind"), F.col("filtered").alias("values")),
        )).alias("s"),
    ).select("record_id", "lead", "s.kind", "s.values")
    return both.mapInArrow(kernels.welch_leads, SPECTRUM_SCHEMA)


def quality_report(waveforms: DataFrame) -> DataFrame:
    """Per record and lead: whether it is flat, its power, the shares of drift (below 5 Hz), mains hum (49 to 51 Hz)
    and high-frequency noise (above 140 Hz), and the share that cleaning keeps. Spectra never leave the task."""
    return waveforms.select("record_id", "lead", "samples").mapInArrow(
        kernels.quality_of_leads, "record_id string, lead string, flat boolean, raw_power double, drift_share double, "
                                  "mains_share double, high_share double, kept_share double")


def detect_peaks(cleaned_lead: DataFrame) -> DataFrame:
    """R-peaks of a cleaned lead as one array per record: (record_id, fs, n_samples, peaks)."""
    return cleaned_lead.select("record_id", "values").mapInArrow(kernels.peaks_from_values, PEAKS_SCHEMA)


def peaks_from_files(files: DataFrame, lead: str = "II") -> DataFrame:
    """Decode, clean and detect R-peaks of one lead straight from MAT content."""
    return spread(files.select("record_id", "content")).mapInArrow(
        partial(kernels.peaks_from_files, lead=lead), PEAKS_SCHEMA
    )


def file_peaks(content: Column) -> Column:
    """R-peaks of the cleaned lead II of usable MAT content, as an array; null where content is null."""
    return F.pandas_udf(kernels.peaks_of_contents, "array<int>")(content)


def peak_rows(peak_arrays: DataFrame) -> DataFrame:
    """One row per detected peak: (record_id, peak)."""
    return peak_arrays.select("record_id", F.explode("peaks").alias("peak"))


def record_ordinals(record_ids: DataFrame) -> DataFrame:
    """Distinct record ids numbered 1, 2, ... in byte order: (record_id, ordinal)."""
    ids = record_ids.select("record_id").distinct()
    return ordinal_within(ids, [], ["record_id"], "ordinal")


def quality_sample(files: DataFrame, record_ids: DataFrame, every: int = 10) -> DataFrame:
    """Every `every`-th record by record id, with raw and cleaned traces of all its leads.

    The ordinal is computed on ids alone; waveform files are filtered to the
    kept ids before decoding (the id table is broadcast when its size allows,
    otherwise joined), and the ordinal rides through the kernel.
    """
    kept = record_ordinals(record_ids).where(F.col("ordinal") % every == 0).select(
        "record_id", F.col("ordinal").cast("int").alias("ordinal"))
    chosen = files.join(broadcast_if_small(kept), "record_id")
    pairs = raw_and_clean(decode_waveforms(chosen, keep=("ordinal",)), keep=("ordinal",))
    return pairs.select("record_id", "ordinal", "lead", "raw", "filtered")


def limit_records(record_ids: DataFrame, n: int | None = 100) -> DataFrame:
    """The n least record ids (all when n is null or 0), with rank 1 = least."""
    if not n:
        return record_ordinals(record_ids).select("record_id", F.col("ordinal").cast("int").alias("rank"))
    least = record_ids.select("record_id").distinct().orderBy("record_id").limit(n)
    return least.select("record_id", F.row_number().over(Window.orderBy("record_id")).cast("int").alias("rank"))
