"""Near copies by similarity hashes: 64-bit fingerprints that differ in few bits.

Each word shingle of a text votes on every bit of its fingerprint, so texts that
share most shingles get fingerprints with few different bits. Near fingerprints
are found by blocks: if 64 bits are cut into more blocks than bits may differ,
some blocks agree. Fingerprints meet in buckets, one for each choice of agreeing
blocks, and only the Hamming distance decides whether they are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecglake.llm import files
from ecglake.llm import text as tx
from ecglake.llm.components import components
from ecglake.session import ship_package

SHINGLE = 4
DISTANCE = 4
SEED = 42

# Fingerprints that a bucket holds on average, at most, and those that one task compares at once.
BUCKET = 1 << 10
PART = 1 << 15


def shingle_hashes(text: bytes) -> Iterator[np.ndarray]:
    """XXH64 of each shingle of a text, some at a time; a text of fewer words is one shingle."""
    from xxhash import xxh64_intdigest

    words, found = [], False
    for run in tx.word_runs(text.translate(tx.WORD_BYTES)):
        words += run
        if len(words) >= SHINGLE:
            joined = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
            starts = np.concatenate([[0], ends[:-1] + 1])
            spans = zip(starts[: len(words) - SHINGLE + 1].tolist(), ends[SHINGLE - 1 :].tolist(), strict=True)
            yield np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, len(words) - SHINGLE + 1)
            words, found = words[1 - SHINGLE :], True
    if words and not found:
        yield np.array([xxh64_intdigest(b" ".join(words), SEED)], np.uint64)


def fingerprint_of(text: bytes) -> int:
    """Bits that are set in more than half of the text's shingle hashes; 0 without words."""
    votes, n = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text):
        for some in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)):
            votes += np.unpackbits(some.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text column by `bits`, the fingerprint of the whole text as a signed 64-bit number.

    A null text counts as empty. Other columns pass through; one named `bits` is replaced.
    """
    def compute(texts: pa.Array) -> list:
        prints = np.array([fingerprint_of(t) for t in texts.cast(pa.large_binary()).to_pylist()], np.uint64)
        return [pa.array(prints.view(np.int64))]

    return tx.map_text(docs, text, "bits long", compute, drop_text=True)


def agreeing_blocks(n: int, distance: int = DISTANCE) -> list[int]:
    """Masks of 64 bits; two fingerprints within `distance` agree on all bits of at least one.

    With `distance` + k blocks, k of them agree whatever bits differ. More
    fingerprints take more blocks, so that buckets stay small.
    """
    for blocks in range(distance + 1, 65):
        bounds = [64 * k // blocks for k in range(blocks + 1)]
        parts = [(1 << b) - (1 << a) for a, b in zip(bounds, bounds[1:])]
        masks = [sum(chosen) for chosen in combinations(parts, blocks - distance)]
        if n <= BUCKET << min(m.bit_count() for m in masks):
            break
    return masks


def near_links(prints: np.ndarray, distance: int = DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is connected by distances of at most `distance`: one tree per component.

    A fingerprint that was reached isn't compared with others again, so a
    crowd of near fingerprints costs far less than all its pairs.
    """
    left, near = prints, prints[:0]
    found_a, found_b = [prints[:0]], [prints[:0]]
    while len(left):
        if not len(near):
            near, left = left[:1], left[1:]
        one, near = near[0], near[1:]
        hit = np.bitwise_count(left ^ one) <= distance
        if hit.any():
            new, left = left[hit], left[~hit]
            near = np.concatenate([near, new])
            found_a.append(np.full(len(new), one))
            found_b.append(new)
    return np.concatenate(found_a), np.concatenate(found_b)


def links(nodes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links between different fingerprints within `distance` bits: columns a and b.

    `nodes` has each fingerprint once, in the column `bits`. Not every near pair is
    returned, but enough to connect them all. A bucket of more than PART
    fingerprints is dealt into parts, and every two parts meet in a task of
    their own.
    """
    ship_package(nodes.sparkSession)
    signed = lambda mask: mask - (1 << 64 if mask >> 63 else 0)
    masks = [F.col("bits").bitwiseAND(F.lit(signed(m))) for m in agreeing_blocks(nodes.count(), distance)]
    met = nodes.select("bits", F.posexplode(F.array(*masks))).select("bits", F.xxhash64("pos", "col").alias("bucket"))
    crowded = files.written(
        met.groupBy("bucket").count().where(F.col("count") > PART)
        .select(F.col("bucket").alias("_bucket"), F.ceil(F.col("count") / PART).cast("int").alias("parts")), "crowded-buckets")
    own = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    split = (
        met.join(crowded, F.col("bucket") == F.col("_bucket"))
        .select("bits", "bucket", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "bits")
    )
    rest = met.join(crowded, F.col("bucket") == F.col("_bucket"), "left_anti").select("bucket", "bits")
    dealt = rest.unionByName(split).repartition("bucket").sortWithinPartitions("bucket")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, (bits,) in tx.sorted_groups(batches, "bucket", ["bits"]):
            if len(bits) > 1:
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in near_links(bits.view(np.uint64), distance)], ["a", "b"])

    return dealt.mapInArrow(run, "a long, b long")


def link(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and group of each document: key, fingerprint, component_id.

    Documents are linked if their fingerprints differ in at most DISTANCE bits;
    component_id is the smallest key reachable over links, the document's own
    included. Texts without words have fingerprint 0 and are linked like any
    other. Rows without key never name a group that has others.
    """
    prints = files.written(fingerprints(docs.select(F.col(key).alias("key"), F.col(text).alias("text"))), "fingerprints")
    nodes = files.written(prints.groupBy("bits").agg(F.min("key").alias("low"), F.count("*").alias("n")), "fingerprint-nodes")
    found = components(files.written(links(nodes.select("bits")).distinct(), "fingerprint-links"))
    placed = nodes.join(found, F.col("bits") == F.col("node"), "left").withColumn("component", F.coalesce("component", "bits"))
    groups = placed.groupBy("component").agg(F.min("low").alias("component_id"), F.sum("n").alias("n")).where("n > 1").drop("n")
    names = files.written(placed.join(groups, "component").select(F.col("bits").alias("_bits"), "component_id"), "fingerprint-groups")
    return prints.join(names, F.col("bits") == F.col("_bits"), "left").select(
        F.col("key").alias(key), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), F.coalesce("component_id", "key").alias("component_id"))


def link_documents(spark, folder: str) -> DataFrame:
    """Groups of documents with near fingerprints."""
    return link(spark.read.parquet(f"{folder}/documents.parquet"))
