"""The diagnosis code dictionary and code-to-name mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecglake.schemas import FALLBACK_GROUP
from ecglake.session import broadcast_if_small

# A code is a base-10 integer: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def read_code_csv(spark: SparkSession, path: str) -> DataFrame:
    """The code dictionary from its CSV file: snomed_ct and full_name, kept exactly.

    Columns are found by the names `Snomed_CT` and `Full Name`, wherever they stand.
    """
    table = (spark.read.option("header", True).option("escape", '"').option("multiLine", True).option("encoding", "UTF-8")
             .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return table.select(F.trim("Snomed_CT").try_cast("bigint").alias("snomed_ct"), F.col("Full Name").alias("full_name"))


def code_dictionary(condition_names: DataFrame) -> DataFrame:
    """One display name per code: the least name, kept exactly; with its distinct name count."""
    return (
        condition_names.where(F.col("full_name").isNotNull() & F.col("snomed_ct").isNotNull())
        .groupBy(F.col("snomed_ct").alias("code"))
        .agg(F.min("full_name").alias("name"), F.count_distinct("full_name").cast("int").alias("n_names"))
    )


def diagnosis_names(metadata: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Each record's codes mapped to names in order, or null when any code has no name.

    The code list is exploded with positions, joined to the dictionary (broadcast
    when its size allows) and folded back in order; an empty list stays empty.
    """
    codes = metadata.select("record_id", F.posexplode("diagnosis_code").alias("pos", "code_text"))
    numbered = codes.select(
        "record_id", "pos",
        F.when(F.col("code_text").rlike(INTEGER_PATTERN), F.col("code_text").try_cast("bigint")).alias("code"),
    )
    names = broadcast_if_small(dictionary.select("code", "name"))
    looked = numbered.join(names, "code", "left")
    folded = looked.groupBy("record_id").agg(
        F.bool_and(F.col("name").isNotNull()).alias("complete"),
        F.array_sort(F.collect_list(F.struct("pos", "name"))).alias("pairs"),
    ).select("record_id", F.when(F.col("complete"), F.transform("pairs", lambda p: p["name"])).alias("names"))
    base = metadata.select("record_id", "diagnosis_code")
    return base.join(folded, "record_id", "left").select(
        "record_id",
        F.when(F.col("diagnosis_code").isNull(), F.lit(None))
        .when(F.size("diagnosis_code") == 0, F.array().cast("array<string>"))
        .otherwise(F.col("names"))
        .alias("diagnosis_name"),
    )


def code_census(labelled: DataFrame, dictionary: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Every diagnosis code of labelled records, with its name, group and record counts.

    Codes are compared as exact text; a record counts once for a code it repeats.
    n_others counts those records whose label is the fallback group.
    """
    carried = labelled.select("diagnosis_label", F.explode(F.array_distinct("diagnosis_code")).alias("code"))
    counts = carried.where(F.col("code").isNotNull()).groupBy("code").agg(
        F.count("*").alias("n_records"), F.count_if(F.col("diagnosis_label") == FALLBACK_GROUP).alias("n_others"))
    number = F.when(F.col("code").rlike(INTEGER_PATTERN), F.col("code").try_cast("bigint"))
    names = dictionary.select(F.col("code").alias("number"), "name")
    groups = taxonomy.groupBy("code").agg(F.min("group_name").alias("group_name"))
    return counts.withColumn("number", number).join(names, "number", "left").join(groups, "code", "left").select(
        "code", "name", "group_name", "n_records", "n_others")
