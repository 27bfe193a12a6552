"""ML pipeline stages around the labelling and evaluation operators.

`WaveformFeatures` turns raw waveforms into features, so that a saved model can
start from recordings. `SeverityLabeler` is the labelling step as a `Transformer` whose taxonomy is a
param, so a pipeline can swap taxonomies and save them with the model.
`ClinicalScoreEvaluator` is the clinical score as an `Evaluator`, so MLlib's
tuning utilities can select models by it.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecglake.functions import kernels
from ecglake.operators import beats, labels, metrics
from ecglake.operators.features import FAMILIES, numeric
from ecglake.schemas import FS, HR_FEATURES, TAXONOMY_SCHEMA
from ecglake.session import ship_package


class WaveformFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces a raw lead by its features: cleaning, R-peaks and heart rates, and the age read from header text.

    `families` chooses the features (`hr_metrics`, `age`); columns of their names
    are replaced. Leads without enough beats, or too short to clean, get null rates.
    The sampling rate must be above 280 a second, as cleaning filters up to 140 Hz.
    """

    samplingRate = Param(Params._dummy(), "samplingRate", "samples per second", typeConverter=TypeConverters.toInt)
    families = Param(Params._dummy(), "families", "feature families", typeConverter=TypeConverters.toListString)
    samplesCol = Param(Params._dummy(), "samplesCol", "column of raw samples of one lead", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, samplingRate=FS, families=FAMILIES, samplesCol="samples"):
        super().__init__()
        self._setDefault(samplingRate=FS, families=list(FAMILIES), samplesCol="samples")
        self._set(**{k: list(v) if k == "families" else v for k, v in self._input_kwargs.items()})

    def feature_names(self) -> tuple[str, ...]:
        chosen = self.getOrDefault(self.families)
        return (HR_FEATURES if "hr_metrics" in chosen else ()) + (("age",) if "age" in chosen else ())

    def _transform(self, df: DataFrame) -> DataFrame:
        ship_package(df.sparkSession)
        rate, samples, names = self.getOrDefault(self.samplingRate), self.getOrDefault(self.samplesCol), self.feature_names()

        @F.pandas_udf("array<int>")
        def peaks(leads: pd.Series) -> pd.Series:
            return pd.Series(kernels.peaks_of_leads(pa.array(leads, pa.list_(pa.float64())), rate))

        found = {"age": numeric(F.col("age").cast("string"))} if "age" in names else {}
        if "hr_metrics" in self.getOrDefault(self.families):
            df = df.withColumn("_peaks", peaks(F.col(samples).cast("array<double>")))
            found |= beats.heart_rate_columns(F.col("_peaks"), F.lit(rate))
        return df.withColumns(found).drop("_peaks", samples)


class SeverityLabeler(Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds diagnosis_label and label (severity) from a code-list column under a taxonomy param.

    The taxonomy is a list of rows [code, group_name, severity, group_position].
    """

    taxonomy = Param(Params._dummy(), "taxonomy", "taxonomy rows: code, group name, severity, group position",
                     typeConverter=TypeConverters.toList)

    @keyword_only
    def __init__(self, inputCol="diagnosis_code", taxonomy=None):
        super().__init__()
        self._setDefault(inputCol="diagnosis_code")
        self._set(**self._input_kwargs)

    @classmethod
    def from_table(cls, taxonomy: DataFrame, input_col: str = "diagnosis_code") -> "SeverityLabeler":
        """A labeler holding a (small) taxonomy table's rows."""
        rows = [[r["code"], r["group_name"], int(r["severity"]), int(r["group_position"])]
                for r in taxonomy.select("code", "group_name", "severity", "group_position").collect()]
        return cls(inputCol=input_col, taxonomy=rows)

    def _transform(self, df: DataFrame) -> DataFrame:
        rows = [tuple(r) for r in self.getOrDefault(self.taxonomy)]
        table = df.sparkSession.createDataFrame(rows, TAXONOMY_SCHEMA)
        return labels.severity_label(df, table, self.getInputCol())


class ClinicalScoreEvaluator(Evaluator, HasLabelCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Balanced accuracy minus 0.01 times the mean penalty for severe cases predicted Normal."""

    @keyword_only
    def __init__(self, labelCol="label", predictionCol="prediction"):
        super().__init__()
        self._setDefault(labelCol="label", predictionCol="prediction")
        self._set(**self._input_kwargs)

    def _evaluate(self, dataset: DataFrame) -> float:
        scored = dataset.select(
            F.monotonically_increasing_id().cast("string").alias("record_id"),
            F.col(self.getLabelCol()).cast("int").alias("label"),
            F.col(self.getPredictionCol()).cast("int").alias("prediction"),
        )
        row = metrics.macro_scores(scored).first()
        return float("nan") if row is None or row["clinical_score"] is None else float(row["clinical_score"])

    def isLargerBetter(self) -> bool:
        return True
