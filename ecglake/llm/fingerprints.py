"""Document fingerprints that add up over paragraphs.

A fingerprint is a vector of 32-bit lanes, the sum modulo 2**32 of one vector
per paragraph (line). It does not depend on the paragraphs' order, and
paragraphs can be added or taken away without reading the rest of the text.

The first lanes are a cryptographic digest of the paragraph and decide
equality. The others count its runs of three words: each run adds or subtracts
1 in a lane picked by its hash, so that the squared length of the difference of
two fingerprints estimates how many runs differ.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecglake.llm import text as tx
from ecglake.session import ship_package

EQUALITY = 8
LIKENESS = 256
LANES = EQUALITY + LIKENESS
_RUN = 3


def paragraph_sums(paragraphs: pa.Array, owner: np.ndarray, n: int) -> np.ndarray:
    """Fingerprints of n texts given as paragraphs (large_string) and the text that each belongs to."""
    out = np.zeros((n, LANES), np.uint32)
    data, offsets = tx.buffer_of(paragraphs)
    for a, b in tx.runs(offsets):
        inner, bounds = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        raw, cuts = inner.tobytes(), bounds.tolist()
        digests = b"".join(hashlib.blake2b(raw[i:j], digest_size=4 * EQUALITY).digest() for i, j in zip(cuts[:-1], cuts[1:], strict=True))
        whose = owner[a:b]
        starts, ends, first = tx.word_spans(inner, bounds)
        runs, line = tx.windows(tx.span_hashes(inner, starts, ends), first, _RUN)
        rows, place = np.unique(whose, return_inverse=True)
        equality = np.zeros((len(rows), EQUALITY), np.uint32)
        np.add.at(equality, place, np.frombuffer(digests, "<u4").reshape(-1, EQUALITY))
        lane = place[line] * LIKENESS + (runs % np.uint64(LIKENESS)).astype(np.int64)
        sign = 1.0 - 2.0 * (runs >> np.uint64(63)).astype(float)
        counts = np.bincount(lane, sign, len(rows) * LIKENESS).astype(np.int64).astype(np.uint32)
        out[rows, :EQUALITY] += equality
        out[rows, EQUALITY:] += counts.reshape(-1, LIKENESS)
    return out


def fingerprints(texts: pa.Array) -> np.ndarray:
    """Fingerprints of whole texts; the empty text is one empty paragraph."""
    lines = pc.split_pattern(texts, "\n")
    sizes = np.diff(lines.offsets.to_numpy())
    return paragraph_sums(lines.flatten(), np.repeat(np.arange(len(texts)), sizes), len(texts))


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Likeness of fingerprints row by row, 0 to 1: 1 for equal ones, else one less the share of word runs that differ."""
    length = lambda v: (v[:, EQUALITY:].view(np.int32).astype(float) ** 2).sum(axis=1)
    both = length(a) + length(b)
    near = 1 - length(a - b) / np.where(both > 0, both, 1)
    same = (a == b).all(axis=1)
    return np.where(same, 1.0, np.where(both > 0, np.clip(near, 0, 1), 0.0))


def as_text(prints: np.ndarray) -> pa.Array:
    """Fingerprints as base64 strings of little-endian lanes."""
    return pa.array([base64.b64encode(row.tobytes()).decode() for row in prints.astype("<u4")], pa.string())


def fingerprint(docs: DataFrame, text: str = "text", drop_text: bool = False) -> DataFrame:
    """Append the fingerprint of each whole text (null counts as empty); a column of that name is replaced."""
    return tx.map_text(docs, text, "fingerprint string", lambda texts: [as_text(fingerprints(texts))], drop_text)


def edited(texts: list[str], following: list[str]) -> tuple[list[str], list[int]]:
    """Each text with its last quarter replaced by as much from the start of the following text, and the cut's place."""
    cuts = [len(t) - len(t) // 4 for t in texts]
    return [t[:c] + f[: len(t) - c] for t, f, c in zip(texts, following, cuts, strict=True)], cuts


def edited_prints(texts: list[str], prints: np.ndarray, changed: list[str], cuts: list[int]) -> np.ndarray:
    """Fingerprints after the edit: take away the paragraphs from the cut on, then add the new ones."""
    starts = [t.rfind("\n", 0, c) + 1 for t, c in zip(texts, cuts, strict=True)]
    tails = lambda all_texts: pa.array([t[s:] for t, s in zip(all_texts, starts, strict=True)], pa.large_string())
    return prints - fingerprints(tails(texts)) + fingerprints(tails(changed))


def following_pairs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Deal documents into ranges of ascending id, each range followed by the next range's first document.

    Columns: range, doc_id, text, borrowed (true for that extra row). The last
    range borrows the very first document. Ranges are cut at quantiles of the
    ids, so texts are moved once and no range grows with the table. Rows
    without id come first; rows with equal ids stay together.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ids = docs.select(F.coalesce(F.col(doc_id), F.lit(-(2**63))).alias("id"))
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = ids.agg(F.percentile_approx("id", [k / n for k in range(1, n)] or [0.5], 10 * n)).first()[0] if n > 1 else None
    bounds = np.unique(np.array(cuts or [], np.int64))
    number = F.pandas_udf(lambda s: s.map(lambda i: int(np.searchsorted(bounds, i, side="right"))).astype("int32"), "int")
    firsts = sorted((r[1], r[0]) for r in ids.groupBy(number("id").alias("range")).agg(F.min("id")).collect())
    before = {first: firsts[k - 1][1] for k, (first, _) in enumerate(firsts)}

    @F.pandas_udf("array<struct<range:int,borrowed:boolean>>")
    def places(column):
        own = np.searchsorted(bounds, column.to_numpy(), side="right")
        return column.__class__([
            [{"range": int(r), "borrowed": False}] + ([{"range": before[i], "borrowed": True}] if i in before else [])
            for i, r in zip(column.tolist(), own, strict=True)
        ])

    placed = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                         F.explode(places(F.coalesce(F.col(doc_id), F.lit(-(2**63))))).alias("at"))
    return placed.select("at.range", "doc_id", "text", "at.borrowed").repartition(n, "range").sortWithinPartitions("range", "borrowed", "doc_id", "text")


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, its edited text and the next document, and rate their likeness.

    The edit replaces a text's last quarter by the start of the next document
    in ascending id; after the last comes the first.
    """
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches):
        held = None  # the last row so far, whose next document is still to come
        for batch in batches:
            for piece in tx.slices(batch, "text"):
                columns = [piece.column(k).to_pylist() for k in ("range", "doc_id", "borrowed")] + [tx.texts_of(piece.column("text")).to_pylist()]
                rows = ([held] if held else []) + list(zip(*columns, strict=True))
                held = rows[-1]
                own = [k for k in range(len(rows) - 1) if not rows[k][2]]
                if not own:
                    continue
                texts = [r[3] for r in rows]
                prints = fingerprints(pa.array(texts, pa.large_string()))
                mine, following = [texts[k] for k in own], [texts[k + 1] for k in own]
                changed, cuts = edited(mine, following)
                here = prints[own]
                after = edited_prints(mine, here, changed, cuts)
                yield pa.RecordBatch.from_arrays([
                    pa.array([rows[k][1] for k in own], pa.int64()), pa.array([len(t) for t in mine], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed]), as_text(here), as_text(after),
                    pa.array(likeness(here, after)), pa.array(likeness(here, prints[np.array(own) + 1])),
                ], names)

    return following_pairs(docs).mapInArrow(run, schema)


def fingerprint_documents(spark, folder: str) -> DataFrame:
    """Fingerprints and likeness of every document, its edited text and its successor."""
    return compare_edits(spark.read.parquet(f"{folder}/documents.parquet"))
