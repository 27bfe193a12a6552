"""Beat shapes as tables and as model features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecglake.functions import average_beats
from ecglake.schemas import LEADS

# Measures of the average beat as model features: name to (measure, lead).
MORPHOLOGY_FEATURES = {f"{m}_{lead}": (m, lead) for lead in LEADS for m in ("pr_ms", "qrs_ms", "st_level")}


def beat_morphology(files: DataFrame) -> DataFrame:
    """PR interval, QRS width and ST level of every lead's average beat, from (record_id, content) of usable MAT files.

    Decoding, cleaning and measuring happen in one task per file; no waveform is shuffled.
    """
    return files.select("record_id", "content").mapInArrow(
        average_beats.shapes_of_files, "record_id string, lead string, n_beats int, pr_ms int, qrs_ms int, st_level double")


def morphology_features(shapes: DataFrame) -> DataFrame:
    """One row per record with each measure of each lead as a column, named as MORPHOLOGY_FEATURES."""
    held = {f: F.max(F.when(F.col("lead") == lead, F.col(m))).cast("double")
            for f, (m, lead) in MORPHOLOGY_FEATURES.items()}
    return shapes.groupBy("record_id").agg(*(c.alias(f) for f, c in held.items()))
