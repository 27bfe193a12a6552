"""Seeded, partition-independent sampling of labelled records.

Every random choice is a hash of (seed, record id) or (seed, replicate, draw),
so results do not depend on row order, partitioning or executor retries.
Per-class quotas come from a class count table, which holds at most one row
per taxonomy class; ranking within a class uses the distributed ordinal of
`ordering.ordinal_within`, so a class holding most rows is never sorted in
one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecglake.operators.ordering import ordinal_within
from ecglake.operators.quantiles import exact_medians
from ecglake.schemas import FEATURES
from ecglake.session import cut_lineage

TEST_SHARE = 0.2
SEED = 42
FOLDS = 5
REPLICATES = 20

# Largest class count table collected to the driver to size quotas (one row per class).
MAX_CLASSES = 10_000


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A non-negative 63-bit hash of the seed and columns, stable across engines' partitionings."""
    return F.abs(F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols]))


def _class_counts(df: DataFrame, label: str = "label") -> dict:
    rows = df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} classes")
    return {r[label]: r["n"] for r in rows}


def test_quotas(counts: dict, share: float = TEST_SHARE) -> dict:
    """Per-class test counts summing to ceil(share * n), each within 1 of share * n_c.

    Each class gets the floor of its exact share; the remaining rows go to the
    classes with the largest remainders (ties to the lesser class).
    """
    total = sum(counts.values())
    target = math.ceil(round(share * total, 9))
    exact = {c: share * n for c, n in counts.items()}
    quota = {c: math.floor(round(v, 9)) for c, v in exact.items()}
    extra = target - sum(quota.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - quota[c]), c))
    for c in order[:max(0, extra)]:
        quota[c] += 1
    return quota


def stratified_split(df: DataFrame, share: float = TEST_SHARE, seed: int = SEED, label: str = "label") -> DataFrame:
    """df plus `side` ('train' or 'test'), keeping each class's share of test rows."""
    quota = test_quotas(_class_counts(df, label), share)
    ranked = ordinal_within(
        df.withColumn("_h", seeded_hash(seed, "record_id")), [label], ["_h", "record_id"], "_rank"
    )
    q = F.lit(0)
    for c, k in quota.items():
        q = F.when(F.col(label).eqNullSafe(F.lit(c)), F.lit(k)).otherwise(q)
    return ranked.withColumn("side", F.when(F.col("_rank") <= q, "test").otherwise("train")).drop("_h", "_rank")


def place_in_cohorts(records: DataFrame, cohorts: DataFrame, share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """records (record_id, diagnosis_label) plus `listed_in`, their cohort so far, and `cohort`, the one they belong to now.

    A record that both lists name stays with 'development', since models have seen it. Records that neither
    names are drawn by the seed: `share` of each group goes to 'validation', the rest to 'development'.
    """
    known = cohorts.where(F.col("cohort").isin("development", "validation")).groupBy("record_id").agg(
        F.min("cohort").alias("listed_in"))
    placed = cut_lineage(records.select("record_id", "diagnosis_label").join(known, "record_id", "left"))
    new = stratified_split(placed.where(F.col("listed_in").isNull()), share, seed, "diagnosis_label")
    drawn = new.select("record_id", "diagnosis_label", "listed_in",
                       F.when(F.col("side") == "test", "validation").otherwise("development").alias("cohort"))
    return placed.where(F.col("listed_in").isNotNull()).withColumn("cohort", F.col("listed_in")).unionByName(drawn)


def stratified_folds(df: DataFrame, k: int = FOLDS, seed: int = SEED, label: str = "label") -> DataFrame:
    """df plus `fold` in 0..k-1: rows are dealt round-robin in seeded-hash order within each class.

    Each class starts dealing where the previous class (in class order) stopped,
    so fold sizes differ by at most one within every class and overall.
    """
    counts = _class_counts(df, label)
    start, offset = {}, 0
    for c in sorted(counts, key=lambda x: (x is None, x)):
        start[c] = offset % k
        offset += counts[c]
    first = F.lit(0)
    for c, o in start.items():
        first = F.when(F.col(label).eqNullSafe(F.lit(c)), F.lit(o)).otherwise(first)
    ranked = ordinal_within(
        df.withColumn("_h", seeded_hash(seed + 1, "record_id")), [label], ["_h", "record_id"], "_rank"
    )
    return ranked.withColumn("fold", ((F.col("_rank") - 1 + first) % k).cast("int")).drop("_h", "_rank")


def bootstrap_sample(df: DataFrame, replicates: int = REPLICATES, seed: int = SEED) -> DataFrame:
    """(replicate, draw, record_id): n uniform draws with replacement per replicate.

    Rows are numbered by record id (distributed), draws are generated by
    `range` and mapped to a row number by a seeded hash, then joined back.
    """
    spark = df.sparkSession
    numbered = ordinal_within(df.select("record_id"), [], ["record_id"], "_row")
    n = numbered.count()
    if n == 0:
        return spark.createDataFrame([], "replicate int, draw int, record_id string")
    draws = spark.range(replicates * n).select(
        (F.col("id") / n).cast("int").alias("replicate"),
        ((F.col("id") % n) + 1).cast("int").alias("draw"),
    )
    draws = draws.withColumn("_row", (seeded_hash(seed, "replicate", "draw") % n) + 1)
    return draws.join(numbered, "_row").select("replicate", "draw", "record_id")


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """(label, n, weight) with weight = rows / (classes present * class rows)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.agg(F.sum("n").alias("_rows"), F.count(F.lit(1)).alias("_k"))
    return counts.crossJoin(F.broadcast(totals)).select(
        F.col(label).cast("int").alias("label"), F.col("n").cast("bigint"),
        (F.col("_rows") / (F.col("_k") * F.col("n"))).cast("double").alias("weight"),
    )


def with_class_weights(df: DataFrame, label: str = "label", name: str = "weight") -> DataFrame:
    """df plus its balanced class weight column."""
    w = F.broadcast(class_weights(df, label).select(F.col("label").alias(label), F.col("weight").alias(name)))
    return df.join(w, label, "left")


def medians(df: DataFrame, features: Sequence[str] = FEATURES) -> dict[str, float | None]:
    """Exact median of each feature over its non-null values, ranked in a distributed way."""
    return exact_medians(df, list(features))


def fill_medians(df: DataFrame, fill: dict[str, float | None]) -> DataFrame:
    """Replace nulls of each feature by its fitted median; present values are kept."""
    cols = [
        F.coalesce(F.col(c), F.lit(fill[c]).cast("double")).alias(c) if c in fill else F.col(c)
        for c in df.columns
    ]
    return df.select(*cols)


def scale_stats(df: DataFrame, features: Sequence[str] = FEATURES) -> dict[str, tuple[float | None, float | None]]:
    """Per feature, mean and population standard deviation over non-null values."""
    row = df.agg(*[x for f in features for x in (F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}"))]).first()
    return {f: (row[f"m_{f}"], row[f"s_{f}"]) for f in features}


def apply_scale(df: DataFrame, stats: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """(x - mean) / std per feature, or x - mean when std is 0; nulls stay null."""
    cols = []
    for c in df.columns:
        if c not in stats:
            cols.append(F.col(c))
            continue
        m, s = stats[c]
        if m is None:
            cols.append(F.col(c))
        elif not s:
            cols.append((F.col(c) - F.lit(m)).alias(c))
        else:
            cols.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(c))
    return df.select(*cols)
