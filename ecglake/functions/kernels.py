"""Arrow batch kernels for `mapInArrow`: waveform decoding, cleaning, spectra, peaks.

Each kernel takes an iterator of Arrow record batches and yields batches. Leads
of equal length inside a batch are stacked into one 2-D array, so the NumPy
filters run once per length group rather than once per lead.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from ecglake.functions import filters, peaks as peak_detection, spectrum
from ecglake.schemas import FS, LEADS

MAT_HEADER_BYTES = 24
MAT_ROWS = 12

# Samples filtered at once; the filters' temporary arrays take about ten times their size.
SAMPLES_AT_ONCE = 250_000


def _list_array(rows: list[np.ndarray | None], value_type: pa.DataType) -> pa.Array:
    """Arrow list array from NumPy rows; None becomes a null list."""
    lengths = np.array([0 if r is None else len(r) for r in rows], dtype=np.int32)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    present = [r for r in rows if r is not None and len(r)]
    values = np.concatenate(present) if present else np.empty(0)
    mask = pa.array([r is None for r in rows])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(values.astype(value_type.to_pandas_dtype(), copy=False), value_type),
        mask=mask if any(r is None for r in rows) else None,
    )


def decode_matrix(content: bytes) -> np.ndarray:
    """The 12 x N int16 matrix of a usable MAT level-4 file (validated beforehand)."""
    n = (len(content) - MAT_HEADER_BYTES) // (2 * MAT_ROWS)
    flat = np.frombuffer(content, dtype="<i2", offset=MAT_HEADER_BYTES, count=n * MAT_ROWS)
    return flat.reshape(n, MAT_ROWS).T


def decode_waveforms(batches: Iterator[pa.RecordBatch], leads: Sequence[str] = LEADS,
                     keep: Sequence[str] = ()) -> Iterator[pa.RecordBatch]:
    """(record_id, keep..., content) to one row per record and lead with raw int16 samples."""
    wanted = [(LEADS.index(name), name) for name in leads]
    for batch in batches:
        ids = batch.column("record_id").to_pylist()
        contents = batch.column("content").to_pylist()
        out_ids, out_leads, out_n, out_samples, source = [], [], [], [], []
        for i, (rid, content) in enumerate(zip(ids, contents)):
            matrix = decode_matrix(content)
            for row, name in wanted:
                out_ids.append(rid)
                out_leads.append(name)
                out_n.append(matrix.shape[1])
                out_samples.append(np.ascontiguousarray(matrix[row]))
                source.append(i)
        taken = pa.array(source, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(out_ids, pa.string()),
                pa.array(out_leads, pa.string()),
                *[batch.column(k).take(taken) for k in keep],
                pa.array(np.full(len(out_ids), FS, dtype=np.int32), pa.int32()),
                pa.array(np.array(out_n, dtype=np.int32), pa.int32()),
                _list_array(out_samples, pa.int16()),
            ],
            names=["record_id", "lead", *keep, "fs", "n_samples", "samples"],
        )


def _rows_by_length(values: pa.ListArray) -> dict[int, list[int]]:
    groups: dict[int, list[int]] = {}
    lengths = values.value_lengths().to_numpy(zero_copy_only=False)
    valid = values.is_valid().to_numpy(zero_copy_only=False)
    for i, (n, ok) in enumerate(zip(lengths, valid)):
        if ok:
            groups.setdefault(int(n), []).append(i)
    return groups


def _stack(values: pa.ListArray, rows: list[int], n: int) -> np.ndarray:
    taken = values.take(pa.array(rows, pa.int64()))
    flat = taken.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(rows), n)


def transform_leads(values: pa.ListArray, steps: Sequence[str], fs: float = FS) -> list[np.ndarray | None]:
    """Apply the named filter steps to every lead of a list column; short leads give None."""
    out: list[np.ndarray | None] = [None] * len(values)
    for n, rows in _rows_by_length(values).items():
        if n == 0:
            continue
        at_once = max(1, SAMPLES_AT_ONCE // n)
        for start in range(0, len(rows), at_once):
            some = rows[start:start + at_once]
            result = filters.apply_steps(_stack(values, some, n), fs, steps)
            if result is None:
                break
            for k, i in enumerate(some):
                out[i] = result[k]
    return out


def filter_leads(batches: Iterator[pa.RecordBatch], steps: Sequence[str], source: str = "samples",
                 keep: Sequence[str] = ()) -> Iterator[pa.RecordBatch]:
    """(record_id, lead, keep..., <source>) to (record_id, lead, keep..., values) after the steps."""
    for batch in batches:
        cleaned = transform_leads(batch.column(source), steps)
        yield pa.RecordBatch.from_arrays(
            [batch.column("record_id"), batch.column("lead"), *[batch.column(k) for k in keep],
             _list_array(cleaned, pa.float64())],
            names=["record_id", "lead", *keep, "values"],
        )


def welch_leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(record_id, lead, kind, values) to one row per frequency bin."""
    for batch in batches:
        values = batch.column("values")
        ids = batch.column("record_id").to_pylist()
        leads = batch.column("lead").to_pylist()
        kinds = batch.column("kind").to_pylist()
        o_id, o_lead, o_kind, o_freq, o_psd = [], [], [], [], []
        for n, rows in _rows_by_length(values).items():
            if n == 0:
                continue
            freqs, psd = spectrum.welch_rows(_stack(values, rows, n), FS)
            for k, i in enumerate(rows):
                o_id.extend([ids[i]] * len(freqs))
                o_lead.extend([leads[i]] * len(freqs))
                o_kind.extend([kinds[i]] * len(freqs))
                o_freq.append(freqs)
                o_psd.append(psd[k])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(o_id, pa.string()),
                pa.array(o_lead, pa.string()),
                pa.array(o_kind, pa.string()),
                pa.array(np.concatenate(o_freq) if o_freq else np.empty(0), pa.float64()),
                pa.array(np.concatenate(o_psd) if o_psd else np.empty(0), pa.float64()),
            ],
            names=["record_id", "lead", "kind", "freq_hz", "psd"],
        )


def quality_of_leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(record_id, lead, samples) to each lead's raw power and its shares by frequency, and the power that cleaning keeps."""
    names = ["flat", "raw_power", "drift_share", "mains_share", "high_share", "kept_share"]
    for batch in batches:
        samples = batch.column("samples")
        cleaned = transform_leads(samples, filters.CLEAN_CHAIN)
        found = [None] * len(batch)
        for n, rows in _rows_by_length(samples).items():
            if n == 0:
                continue
            raw = _stack(samples, rows, n)
            freqs, psd = spectrum.welch_rows(raw, FS)
            width = FS / min(n, spectrum.WELCH_SEGMENT)
            bands = [freqs < 5, np.abs(freqs - 50) <= 1, freqs > 140]
            for k, i in enumerate(rows):
                flat = bool((raw[k] == raw[k][0]).all())
                power = 0.0 if flat else float(psd[k].sum() * width)
                shares = [float(psd[k][b].sum() * width / power) if power else None for b in bands]
                kept = None
                if power and cleaned[i] is not None:
                    kept = float(spectrum.welch_rows(cleaned[i][None, :], FS)[1].sum() * width / power)
                found[i] = dict(zip(names, [flat, power, *shares, kept]))
        columns = [pa.array([None if f is None else f[c] for f in found], pa.bool_() if c == "flat" else pa.float64()) for c in names]
        yield pa.RecordBatch.from_arrays([batch.column("record_id"), batch.column("lead"), *columns], ["record_id", "lead", *names])


def peaks_of_leads(samples: pa.ListArray, fs: float = FS) -> list[np.ndarray | None]:
    """R-peaks of raw leads, cleaned first; None for a lead that is null or too short."""
    cleaned = transform_leads(samples, filters.CLEAN_CHAIN, fs)
    return [None if c is None else peak_detection.find_r_peaks(c, fs) for c in cleaned]


def peaks_of_contents(contents: pd.Series) -> pd.Series:
    """R-peaks of lead II of usable MAT files; None where the content is null."""
    row = LEADS.index("II")
    raw = [None if c is None else np.ascontiguousarray(decode_matrix(c)[row]) for c in contents]
    return pd.Series(peaks_of_leads(_list_array(raw, pa.int16())), dtype=object)


def _peak_batch(ids: list, n_samples: list, cleaned: list[np.ndarray | None]) -> pa.RecordBatch:
    found = [None if c is None else peak_detection.find_r_peaks(c, FS) for c in cleaned]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids, pa.string()),
            pa.array(np.full(len(ids), FS, dtype=np.int32), pa.int32()),
            pa.array(n_samples, pa.int32()),
            _list_array(found, pa.int32()),
        ],
        names=["record_id", "fs", "n_samples", "peaks"],
    )


def peaks_from_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(record_id, values) of cleaned lead II to (record_id, fs, n_samples, peaks)."""
    for batch in batches:
        values = batch.column("values")
        cleaned = [None if v is None else np.asarray(v, dtype=np.float64) for v in values.to_pylist()]
        lengths = [None if v is None else len(v) for v in cleaned]
        yield _peak_batch(batch.column("record_id").to_pylist(), lengths, cleaned)


def peaks_from_files(batches: Iterator[pa.RecordBatch], lead: str = "II") -> Iterator[pa.RecordBatch]:
    """(record_id, content) straight to R-peaks of the cleaned lead: decode, clean, detect.

    Only the one lead is decoded and filtered, and no waveform leaves the task.
    """
    row = LEADS.index(lead)
    for batch in batches:
        ids = batch.column("record_id").to_pylist()
        raw = [np.ascontiguousarray(decode_matrix(c)[row]) for c in batch.column("content").to_pylist()]
        leads = _list_array(raw, pa.int16())
        cleaned = transform_leads(leads, filters.CLEAN_CHAIN)
        yield _peak_batch(ids, [len(r) for r in raw], cleaned)
