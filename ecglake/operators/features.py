"""Feature tables: heart-rate metrics, numeric age and their alignment to a model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecglake.schemas import FEATURES, HR_FEATURES
from ecglake.operators.quantiles import exact_medians

# A plain decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

FAMILIES = ("hr_metrics", "age")


def finite(x: Column) -> Column:
    """x as double with NaN and infinities turned into null."""
    d = x.cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def numeric(text: Column) -> Column:
    """Text read as a decimal number after trimming white space; anything else is null."""
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    return finite(F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double")))


def coerce_age(metadata: DataFrame) -> DataFrame:
    """(record_id, age double) from header age text."""
    return metadata.select("record_id", numeric(F.col("age")).alias("age"))


def coerce_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cast the named columns to double: numbers kept, NaN and unparseable text null."""
    out = []
    for name, dtype in df.dtypes:
        if name in cols:
            out.append((numeric(F.col(name)) if dtype == "string" else finite(F.col(name))).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def feature_table(hr: DataFrame, metadata: DataFrame, families: Sequence[str] = FAMILIES) -> DataFrame:
    """One row per record of hr with the chosen families of features."""
    cols = [F.col("record_id")]
    if "hr_metrics" in families:
        cols += [F.col(c) for c in HR_FEATURES]
    if "age" not in families:
        return hr.select(*cols)
    ages = coerce_age(metadata)
    return hr.join(ages, "record_id", "left").select(*cols, F.col("age"))


def attach_features(metadata: DataFrame, hr: DataFrame) -> DataFrame:
    """One row per patient with numeric age and heart-rate metrics (null without a signal)."""
    ages = coerce_age(metadata)
    return ages.join(hr.select("record_id", *HR_FEATURES), "record_id", "left").select(
        "record_id", "age", *HR_FEATURES
    )


def align_features(df: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """Project onto `features` in order: present columns as finite numbers, absent ones null."""
    types = dict(df.dtypes)
    out = [F.col(c) for c in keep if c in types]
    for name in features:
        if name not in types:
            out.append(F.lit(None).cast("double").alias(name))
        elif types[name] == "string":
            out.append(numeric(F.col(name)).alias(name))
        else:
            out.append(finite(F.col(name)).alias(name))
    return df.select(*out)


def age_split(ages: DataFrame, threshold: float = 65.0) -> DataFrame:
    """Age filled with the median of known ages, then '<65' or '>=65'."""
    median = exact_medians(ages, ["age"])["age"]
    filled = ages.select("record_id", F.coalesce(F.col("age"), F.lit(median).cast("double")).alias("age_filled"))
    return filled.select(
        "record_id", "age_filled",
        F.when(F.col("age_filled") < threshold, "<65").otherwise(">=65").alias("age_group"),
    )


def age_band(age: Column) -> Column:
    """'<40' for (0, 40], '40-65' for (40, 65], '>65' for (65, 100], else null."""
    return (
        F.when((age > 0) & (age <= 40), "<40")
        .when((age > 40) & (age <= 65), "40-65")
        .when((age > 65) & (age <= 100), ">65")
    )


def age_bands(ages: DataFrame) -> DataFrame:
    return ages.select("record_id", age_band(F.col("age")).alias("age_band"))
