"""Cohort lists: named lists of record ids, with repeats and stray ids.

Listings are first reduced to one row per (cohort, record id) with a partial
aggregate, so a record id listed very often (such as a placeholder id) is
combined map-side before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cohort_members(cohorts: DataFrame, name: str) -> DataFrame:
    """(record_id, listed_at) of one cohort: each id once, with its earliest listing."""
    return (
        cohorts.where(F.col("cohort") == name)
        .groupBy("record_id")
        .agg(F.min("listed_at").alias("listed_at"))
    )


def disjoint_members(cohorts: DataFrame, first: str = "development", second: str = "validation") -> tuple[DataFrame, DataFrame]:
    """Record ids of two cohorts, each once; those that both list count for the first alone."""
    a, b = (cohort_members(cohorts, name).select("record_id") for name in (first, second))
    return a, b.join(a, "record_id", "left_anti")


def cohort_filter(records: DataFrame, cohorts: DataFrame, name: str | None) -> DataFrame:
    """Records whose id equals exactly an id listed under `name`; all records when name is None."""
    if name is None:
        return records.withColumn("listed_at", F.lit(None).cast("timestamp"))
    return records.join(cohort_members(cohorts, name), "record_id", "inner")


def cohort_overlap(cohorts: DataFrame, ingested_ids: DataFrame) -> DataFrame:
    """Per distinct listed id: listings, sorted cohorts, dev-and-validation flag, ingested flag."""
    per_id = cohorts.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.array_sort(F.collect_set("cohort")).alias("cohorts_listed"),
    )
    flags = per_id.select(
        "record_id", "n_listings", "cohorts_listed",
        (F.array_contains("cohorts_listed", "development") & F.array_contains("cohorts_listed", "validation"))
        .alias("in_dev_and_validation"),
    )
    ids = ingested_ids.select("record_id").distinct().withColumn("ingested", F.lit(True))
    return flags.join(ids, "record_id", "left").select(
        "record_id", "n_listings", "cohorts_listed", "in_dev_and_validation",
        F.coalesce("ingested", F.lit(False)).alias("ingested"),
    )
