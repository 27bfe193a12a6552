"""Diagnosis labels: the most severe taxonomy group matching a record's codes.

The taxonomy is a small dimension table (tens of codes), so it is read once
into a code-to-group map literal after its size is checked. Labelling is then
a projection over each record's code array: no explode, no shuffle. A taxonomy
beyond the size limit is joined and aggregated instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecglake.schemas import FALLBACK_GROUP
from ecglake.session import broadcast_if_small

# Largest taxonomy held as a map literal in the plan.
MAP_LIMIT = 10_000


def _ranked_taxonomy(taxonomy: DataFrame) -> DataFrame:
    """Best group per code: greatest severity, then least declaration position."""
    best = F.max(F.struct(
        F.col("severity").alias("severity"),
        (-F.col("group_position")).alias("neg_position"),
        F.col("group_name").alias("group_name"),
    ))
    return taxonomy.groupBy("code").agg(best.alias("rank"))


def _small_taxonomy(taxonomy: DataFrame):
    """The taxonomy rows when there are at most MAP_LIMIT of them (one job), else None."""
    rows = taxonomy.select("code", "group_name", "severity", "group_position").limit(MAP_LIMIT + 1).collect()
    return rows if len(rows) <= MAP_LIMIT else None


def _fallback_severity(taxonomy: DataFrame, rows=None):
    if rows is not None:
        found = sorted({r["severity"] for r in rows if r["group_name"] == FALLBACK_GROUP})
        return found[0] if found else None
    rows = taxonomy.where(F.col("group_name") == FALLBACK_GROUP).select("severity").distinct().limit(2).collect()
    return rows[0][0] if rows else None


def severity_label(records: DataFrame, taxonomy: DataFrame, codes_col: str = "diagnosis_code") -> DataFrame:
    """records plus diagnosis_label and label (the group's severity).

    Codes are trimmed and matched exactly; unmatched codes are ignored; no
    match, an empty list or a null list gives the fallback group.
    """
    small = _small_taxonomy(taxonomy)
    fallback = _fallback_severity(taxonomy, small)
    default = F.struct(F.lit(fallback).cast("int").alias("severity"), F.lit(FALLBACK_GROUP).alias("group_name"))
    if small is not None:
        best_of: dict = {}
        for r in small:
            if r["code"] is None:
                continue
            key = (r["severity"], -r["group_position"], r["group_name"])
            if r["code"] not in best_of or key > best_of[r["code"]]:
                best_of[r["code"]] = key
        if best_of:
            lookup = F.create_map(*[x for code in sorted(best_of) for x in (F.lit(code), F.struct(
                F.lit(best_of[code][0]).alias("severity"),
                F.lit(best_of[code][1]).alias("neg_position"),
                F.lit(best_of[code][2]).alias("group_name"),
            ))])
            codes = F.coalesce(F.col(codes_col), F.array().cast("array<string>"))
            hits = F.filter(F.transform(codes, lambda c: F.try_element_at(lookup, F.trim(c))), lambda h: h.isNotNull())
            best = F.array_max(hits)
        else:
            best = F.lit(None)
        chosen = F.when(best.isNotNull(), F.struct(best["severity"].alias("severity"), best["group_name"].alias("group_name"))).otherwise(default)
        return records.withColumn("_label", chosen).select(
            *records.columns,
            F.col("_label.group_name").alias("diagnosis_label"),
            F.col("_label.severity").cast("int").alias("label"),
        )
    ranked = _ranked_taxonomy(taxonomy)
    exploded = records.select("record_id", F.explode(codes_col).alias("code")).select("record_id", F.trim("code").alias("code"))
    best = exploded.join(broadcast_if_small(ranked), "code").groupBy("record_id").agg(F.max("rank").alias("rank"))
    joined = records.join(best, "record_id", "left")
    return joined.select(
        *records.columns,
        F.coalesce(F.col("rank.group_name"), F.lit(FALLBACK_GROUP)).alias("diagnosis_label"),
        F.coalesce(F.col("rank.severity"), F.lit(fallback)).cast("int").alias("label"),
    )


def group_severities(taxonomy: DataFrame) -> DataFrame:
    """(group_name, severity, group_position) per group of a taxonomy."""
    return taxonomy.groupBy("group_name").agg(
        F.min("severity").alias("severity"), F.min("group_position").alias("group_position")
    )


def relabelled(records: DataFrame, previous: DataFrame, revised: DataFrame) -> DataFrame:
    """How many records each pair of groups exchanges when one taxonomy replaces another.

    One row per previous_label and revised_label that occur together; percent is
    the share of the previous group's records.
    """
    old = severity_label(records.select("record_id", "diagnosis_code"), previous).withColumnRenamed("diagnosis_label", "previous_label").drop("label")
    both = severity_label(old, revised).groupBy("previous_label", F.col("diagnosis_label").alias("revised_label")).agg(F.count("*").alias("n_records"))
    whole = F.sum("n_records").over(Window.partitionBy("previous_label"))  # at most one row per pair of groups
    return both.withColumn("percent", 100 * F.col("n_records") / whole)


def encode_labels(labelled: DataFrame, taxonomy: DataFrame, name_col: str = "diagnosis_label") -> DataFrame:
    """Replace label by the severity of the group named exactly so in `taxonomy`, else -1."""
    groups = F.broadcast(group_severities(taxonomy).select(F.col("group_name").alias(name_col), F.col("severity").alias("_sev")))
    base = labelled.drop("label") if "label" in labelled.columns else labelled
    return base.join(groups, name_col, "left").select(
        *base.columns, F.coalesce(F.col("_sev"), F.lit(-1)).cast("int").alias("label")
    )


def class_names(taxonomy: DataFrame) -> DataFrame:
    """(label, diagnosis_label, position) with position 1 for the greatest severity."""
    groups = group_severities(taxonomy)
    return groups.select(
        F.col("severity").cast("int").alias("label"),
        F.col("group_name").alias("diagnosis_label"),
        F.row_number().over(_severity_desc()).cast("int").alias("position"),
    )


def _severity_desc():
    return Window.orderBy(F.col("severity").desc(), F.col("group_position"))


def validate_taxonomy(taxonomy: DataFrame) -> int:
    """Number of classes K; raises unless severities are exactly 0..K-1, one group each."""
    rows = group_severities(taxonomy).select("severity").collect()
    sev = sorted(r[0] for r in rows)
    if sev != list(range(len(sev))):
        raise ValueError(f"taxonomy severities must be 0..K-1 with one group each, got {sev}")
    return len(sev)


def unclassified_code_sets(labelled: DataFrame, min_count: int = 4, codes_col: str = "diagnosis_code") -> DataFrame:
    """Whole code lists (order and repeats kept) of fallback-labelled records seen more than min_count times.

    Grouping by the array is a partial aggregate, so a very common list is
    combined map-side before the shuffle.
    """
    others = labelled.where(F.col("diagnosis_label") == FALLBACK_GROUP)
    return (
        others.groupBy(F.col(codes_col).alias("diagnosis_code"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > min_count)
    )
