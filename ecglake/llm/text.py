"""Shared helpers: Arrow passes over a text column and vectorised word hashing.

Words are maximal runs of bytes other than space and the control characters
tab to carriage return. All kernels work on the UTF-8 buffer of an Arrow string
array, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ecglake.session import ship_package

# Java regular expression for a run of word separators, and the same characters for trim().
SEPARATORS = r"[\x20\x09-\x0D]+"
SEPARATOR_CHARS = " \t\n\x0b\f\r"

# Bytes of text worked on at once inside a task; temporary arrays are about 50 times this.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# For bytes.translate: separators as spaces and A to Z in lower case.
WORD_BYTES = bytes(np.where(_SPACE, 0x20, _LOWER).astype(np.uint8))
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


def words_of(text) -> F.Column:
    """Array column of the words of a text column; empty for null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SEPARATOR_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SEPARATORS))


def word_count(text) -> F.Column:
    """Number of words of a text column (0 for null)."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SEPARATOR_CHARS))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, SEPARATORS))).cast("long")


def with_fields(df: DataFrame, fields: str, drop: tuple[str, ...] = ()) -> T.StructType:
    """Schema of df without drop, with the new fields appended; a new field replaces a column of its name."""
    new = T._parse_datatype_string(fields)
    gone = {f.name for f in new} | set(drop)
    return T.StructType([f for f in df.schema if f.name not in gone] + list(new))


def map_text(df: DataFrame, text: str, fields: str, compute: Callable[[pa.Array], list], drop_text: bool = False) -> DataFrame:
    """Append columns computed from whole texts, Arrow batch by batch, without a shuffle.

    `compute` takes a large_string array without nulls (null counts as empty)
    and returns one array per new field. Other columns pass through unchanged.
    """
    ship_package(df.sparkSession)
    schema = with_fields(df, fields, (text,) if drop_text else ())
    n_new = len(T._parse_datatype_string(fields))
    kept = [f.name for f in schema][: len(schema) - n_new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                new = compute(texts_of(part.column(text)))
                yield pa.RecordBatch.from_arrays([*(part.column(k) for k in kept), *new], [f.name for f in schema])

    return df.mapInArrow(run, schema)


def word_runs(text: bytes, limit: int = 1 << 20) -> Iterator[list[bytes]]:
    """Words of a text that has spaces between them, `limit` bytes of text at a time."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + limit)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def sorted_groups(batches: Iterator[pa.RecordBatch], by: str, columns: list[str]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Whole groups of rows with equal numbers in `by`, from batches sorted by it."""
    held, last = [], None
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(by).to_numpy()
        values = [batch.column(c).to_numpy() for c in columns]
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for a, b in zip([0, *cuts], [*cuts, len(keys)], strict=True):
            if held and keys[a] != last:
                yield last, [np.concatenate(c) for c in zip(*held, strict=True)]
                held = []
            last = keys[a]
            held.append([v[a:b] for v in values])
    if held:
        yield last, [np.concatenate(c) for c in zip(*held, strict=True)]


def texts_of(column: pa.Array) -> pa.Array:
    """A text column as large_string, null as empty."""
    return column.cast(pa.large_string()).fill_null("")


def slices(batch: pa.RecordBatch, text: str, limit: int = 3 * SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows holding about `limit` bytes of text each."""
    if not len(batch):
        return
    _, offsets = buffer_of(texts_of(batch.column(text)))
    for a, b in runs(offsets, limit):
        yield batch.slice(a, b - a)


def runs(offsets: np.ndarray, limit: int = SLICE_BYTES) -> list[tuple[int, int]]:
    """Row ranges whose texts span about `limit` bytes; a longer text stands alone."""
    out, a, n = [], 0, len(offsets) - 1
    while a < n:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + limit, side="right")) - 1)
        out.append((a, min(b, n)))
        a = out[-1][1]
    return out


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a large_string array without nulls, without copying."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    return data, offsets


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words within data, and per text the index of its first word.

    `offsets` are the texts' bounds within data; a word never crosses them.
    """
    inside = ~_SPACE[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def overlapping_parts(data: np.ndarray, width: int, limit: int | None = None) -> Iterator[np.ndarray]:
    """A text in parts of about `limit` bytes that share width - 1 words, so that each run of `width` words lies in one part."""
    at, size = 0, limit or SLICE_BYTES
    end = len(data) - int(np.argmin(_SPACE[data[::-1]])) if len(data) > size else len(data)  # the last part must have a new word
    step = size
    while end - at > step:
        space = _SPACE[data[at : at + step]]
        starts = np.flatnonzero(~space & np.append(True, space[:-1]))
        starts = starts[: len(starts) - (not space[-1])]  # the last word may go on
        if len(starts) < width:
            step *= 2
            continue
        cut = np.flatnonzero(space)[-1]
        yield data[at : at + cut]
        at, step = at + int(starts[1 - width]), size
    yield data[at:end]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case."""
    return _LOWER[data]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans from one running polynomial sum over data."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_terms(data), out=total[1:])
    return mixed((total[ends] - total[starts]) * powers("down", len(data) + 1)[starts])


def byte_terms(data: np.ndarray) -> np.ndarray:
    """Each byte's summand in the polynomial over data."""
    return _BYTE[data] * powers("up", len(data))


def powers(way: str, n: int) -> np.ndarray:
    """The first n powers of the hash base ("up") or of its inverse modulo 2**64 ("down")."""
    if way not in _POWERS or len(_POWERS[way]) < n:
        base = _BASE if way == "up" else pow(_BASE, -1, 2**64)
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _POWERS[way] = np.cumprod(steps)
    return _POWERS[way][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over all output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` items within each group, and each run's group.

    `first` bounds the groups (one more entry than groups). A group of fewer
    items gives one run of all of them; an empty group gives none.
    """
    sizes = np.diff(first)
    counts = np.where(sizes >= width, sizes - width + 1, np.minimum(sizes, 1))
    group = np.repeat(np.arange(len(sizes)), counts)
    start = np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts) + first[:-1][group]
    room = first[1:][group] - start
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    total = np.zeros(len(group), np.uint64)
    for k in range(width):
        item = np.where(room > k, padded[start + k], np.uint64(0))
        total = mixed(total * np.uint64(0x9FB21C651E98DF25) + item + np.uint64(k + 1))
    return total, group



def take_ragged(values: np.ndarray, offsets: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the picked groups of a ragged array; returns values and new offsets."""
    sizes = offsets[picks + 1] - offsets[picks]
    out = np.concatenate([[0], np.cumsum(sizes)])
    index = np.arange(out[-1]) + np.repeat(offsets[picks] - out[:-1], sizes)
    return values[index], out


def binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Binary array whose row i is the bytes of values[offsets[i]:offsets[i + 1]]."""
    data = np.ascontiguousarray(values)
    bounds = (np.asarray(offsets, np.int64) * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
