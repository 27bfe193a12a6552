"""The classifier: median imputation, optional scaling and a class-weighted random forest.

The whole chain is one `pyspark.ml.Pipeline`, so fitting, scoring, saving and
loading treat it as a unit. Imputation and scaling are small Python stages
whose learned state (medians, means, deviations) lives in ML params; they
compile to plain column expressions, so scoring stays inside the JVM up to the
forest.

Settings follow a tree library's vocabulary: unlimited depth becomes MLlib's
deepest tree (30), a minimum split size s becomes at least ceil(s / 2) rows per
child, and per-tree-sample weighting is treated as plain balanced weighting.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecglake import session
from ecglake.operators import sampling, trees
from ecglake.operators.features import finite, numeric
from ecglake.operators.metrics import NUM_CLASSES, argmax
from ecglake.schemas import FEATURES

SEED = 42
N_ESTIMATORS = 100
DEEPEST = 30
MAX_BINS = 256

# Most and least rows that one task of a fit reads. Every task returns statistics of all open tree nodes,
# so a fit's work grows with its tasks; fewer rows than the least aren't worth another one.
MOST_ROWS_PER_PARTITION = 20_000
LEAST_ROWS_PER_PARTITION = 500


class _Values(Params):
    values = Param(Params._dummy(), "values", "one learned value per input column (NaN when none)",
                   typeConverter=TypeConverters.toListFloat)
    spreads = Param(Params._dummy(), "spreads", "one learned spread per input column",
                    typeConverter=TypeConverters.toListFloat)


def _num(x: float) -> float | None:
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


def _aligned(df: DataFrame, name: str) -> Column:
    """A feature column as a finite double; absent columns are null."""
    types = dict(df.dtypes)
    if name not in types:
        return F.lit(None).cast("double")
    return numeric(F.col(name)) if types[name] == "string" else finite(F.col(name))


class MedianImputerModel(Model, HasInputCols, _Values, DefaultParamsReadable, DefaultParamsWritable):
    """Aligns inputs to the fitted feature list and fills nulls with the fitted medians."""

    @keyword_only
    def __init__(self, inputCols=None, values=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.getInputCols()
        fills = dict(zip(cols, self.getOrDefault(self.values)))
        others = [F.col(c) for c in df.columns if c not in fills]
        filled = [F.coalesce(_aligned(df, c), F.lit(_num(fills[c])).cast("double")).alias(c) for c in cols]
        return df.select(*others, *filled)


class MedianImputer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the exact median of each input column over its non-null values."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> MedianImputerModel:
        cols = self.getInputCols()
        aligned = df.select(*[_aligned(df, c).alias(c) for c in cols])
        med = sampling.medians(aligned, cols)
        return MedianImputerModel(inputCols=cols, values=[float("nan") if med[c] is None else med[c] for c in cols])


class PopulationScalerModel(Model, HasInputCols, _Values, DefaultParamsReadable, DefaultParamsWritable):
    """(x - mean) / population std, or x - mean for a constant column."""

    @keyword_only
    def __init__(self, inputCols=None, values=None, spreads=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        stats = {
            c: (_num(m), _num(s))
            for c, m, s in zip(self.getInputCols(), self.getOrDefault(self.values), self.getOrDefault(self.spreads))
        }
        return sampling.apply_scale(df, stats)


class PopulationScaler(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Learns each column's mean and population standard deviation."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> PopulationScalerModel:
        cols = self.getInputCols()
        stats = sampling.scale_stats(df, cols)
        nan = float("nan")
        return PopulationScalerModel(
            inputCols=cols,
            values=[nan if stats[c][0] is None else stats[c][0] for c in cols],
            spreads=[nan if stats[c][1] is None else stats[c][1] for c in cols],
        )


def min_rows_per_child(min_samples_split: int) -> int:
    return max(1, math.ceil(min_samples_split / 2))


def forest(
    n_estimators: int = N_ESTIMATORS,
    max_depth: int | None = None,
    min_samples_split: int = 2,
    weighted: bool = True,
    n_features: int = len(FEATURES),
    seed: int = SEED,
) -> RandomForestClassifier:
    """An MLlib forest with the given tree-library style settings."""
    rf = RandomForestClassifier(
        featuresCol="features", labelCol="label", predictionCol="rf_prediction",
        probabilityCol="rf_probability", rawPredictionCol="rf_raw",
        numTrees=n_estimators, maxDepth=DEEPEST if max_depth is None else min(max_depth, DEEPEST),
        minInstancesPerNode=min_rows_per_child(min_samples_split),
        featureSubsetStrategy=str(max(1, int(math.floor(math.sqrt(n_features))))),
        maxBins=MAX_BINS, seed=seed,
    )
    if weighted:
        rf.setWeightCol("weight")
    return rf


def pipeline(features: Sequence[str] = FEATURES, scaling: bool = True, **forest_args) -> Pipeline:
    """Imputation, optional scaling, vector assembly and the forest as one pipeline."""
    cols = list(features)
    stages = [MedianImputer(inputCols=cols)]
    if scaling:
        stages.append(PopulationScaler(inputCols=cols))
    stages.append(VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep"))
    stages.append(forest(n_features=len(cols), **forest_args))
    return Pipeline(stages=stages)


def with_label_metadata(df: DataFrame, k: int = NUM_CLASSES) -> DataFrame:
    """Declare the label as nominal with k values so every model has k class probabilities."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": k, "name": "label"}}
    return df.withColumn("label", F.col("label").cast("double").alias("label", metadata=meta))


def partitions_for(rows: int, cores: int = 1, fits: int = 1) -> int:
    """Partitions for a training table of `rows` feature rows, when `fits` forests share the cores."""
    shared = min(-(-cores // max(1, fits)), -(-rows // LEAST_ROWS_PER_PARTITION))
    return max(1, -(-rows // MOST_ROWS_PER_PARTITION), shared)


def dealt(table: DataFrame, partitions: int) -> DataFrame:
    """The rows spread evenly over the partitions, in an order of their own: trees draw their rows by partition and place."""
    return table.repartition(partitions).sortWithinPartitions(*table.columns)


def tree_settings(rf: RandomForestClassifier) -> dict:
    """What a batch of the forest's trees needs to know."""
    return {"depth": rf.getMaxDepth(), "min_rows": rf.getMinInstancesPerNode(), "tried": int(rf.getFeatureSubsetStrategy()), "seed": rf.getSeed()}


def grown(rf: RandomForestClassifier, table: DataFrame, k: int = NUM_CLASSES) -> RandomForestClassificationModel:
    """The forest fitted on assembled rows that a task can hold: its trees grow side by side and are read as one MLlib model.

    MLlib saves a forest as a table of nodes beside its settings. A forest of one row gives the settings,
    and the grown nodes take the place of its own.
    """
    spark = table.sparkSession
    path = session.new_work_dir(spark, "forest")
    rf.fit(table.limit(1)).write().save(path)
    rows = table.select(F.lit(0).alias("source"), "label", "features", F.col("weight") if "weight" in table.columns else F.lit(1.0).alias("weight"))
    nodes = trees.over_batches(
        rows, trees.batches(0, [rf.getNumTrees()], **tree_settings(rf)), k,
        lambda grown, batch, number, x, row: trees.node_table(grown, batch.first), trees.NODES)
    split = F.struct(
        F.col("featureIndex"), F.when(F.col("featureIndex") >= 0, F.array("threshold")).otherwise(F.array().cast("array<double>"))
        .alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories")).alias("split")
    nodes.select(F.col("tree").alias("treeID"), F.struct(
        "id", "prediction", "impurity", "impurityStats", "rawCount", "gain", "leftChild", "rightChild", split).alias("nodeData")
    ).write.mode("overwrite").parquet(f"{path}/data")
    return RandomForestClassificationModel.read().session(spark).load(path)


def fit(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    scaling: bool = True,
    weighted: bool = True,
    k: int = NUM_CLASSES,
    **forest_args,
) -> PipelineModel:
    """Fit the pipeline on labelled rows (label in 0..k-1); weights are balanced per class.

    The forest rejects labels outside 0..k-1 (the label is declared nominal
    with k values). The weighted training rows are persisted for the length
    of the fit, since every stage reads them, in as many partitions as their
    number is worth. Trees grow inside tasks as long as a task can hold the rows.
    """
    rows = sampling.with_class_weights(train) if weighted else train
    cols = ["label", *features] + (["weight"] if weighted else [])
    count = train.count()
    parts = partitions_for(count, train.sparkSession.sparkContext.defaultParallelism)
    rows = with_label_metadata(dealt(rows.select(*[c for c in cols if c in rows.columns]), parts), k).persist()
    try:
        whole = pipeline(features, scaling, weighted=weighted, **forest_args)
        if count > trees.MOST_ROWS:
            return whole.fit(rows)
        *earlier, rf = whole.getStages()
        prepared = Pipeline(stages=earlier).fit(rows)
        return PipelineModel(stages=[*prepared.stages, grown(rf, prepared.transform(rows), k)])
    finally:
        rows.unpersist()


def probabilities(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ("record_id", "label")) -> DataFrame:
    """keep columns plus prediction (least most-probable class) and probability array."""
    out = model.transform(df)
    prob = vector_to_array(F.col("rf_probability"))
    cols = [F.col(c).cast("int").alias(c) if c == "label" else F.col(c) for c in keep if c in df.columns]
    return out.select(*cols, prob.alias("probability")).select(
        *[c for c in keep if c in df.columns], argmax(F.col("probability")).alias("prediction"), "probability"
    )


def importances(model: PipelineModel, features: Sequence[str] = FEATURES) -> list[tuple[str, float]]:
    """Impurity importance of each feature (one entry per feature)."""
    vec = model.stages[-1].featureImportances.toArray()
    return [(f, float(vec[i])) for i, f in enumerate(features)]


def fitted_medians(model: PipelineModel) -> dict[str, float | None]:
    stage = next(s for s in model.stages if isinstance(s, MedianImputerModel))
    return {c: _num(v) for c, v in zip(stage.getInputCols(), stage.getOrDefault(stage.values))}
