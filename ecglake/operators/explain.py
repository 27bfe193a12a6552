"""Explaining the classifier: principal components, a decision grid and Shapley values.

PCA needs only the feature means and the feature-by-feature covariance, one
aggregate pass that returns a matrix of features x features; the eigenvectors
of that small matrix are taken on the driver and applied as column
expressions. Shapley values are exact and read off the forest's leaves.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecglake.operators import tree_values
from ecglake.operators.metrics import argmax
from ecglake.schemas import FEATURES

GRID_SIZE = 100
GRID_MARGIN = 1.0

# Background rows of the explainer, and the largest background accepted.
BACKGROUND_ROWS = 100
MAX_BACKGROUND_ROWS = 1_000


def pca_fit(rows: DataFrame, features: Sequence[str] = FEATURES, k: int = 2):
    """Means, top-k components (signed so the largest-magnitude loading is positive) and shares.

    Uses rows with no null feature. Returns (means, components k x d, explained shares, n).
    """
    full = rows.dropna(subset=list(features))
    d = len(features)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(f).alias(f"m{i}") for i, f in enumerate(features)]
    aggs += [F.covar_pop(features[i], features[j]).alias(f"c{i}_{j}") for i in range(d) for j in range(i, d)]
    row = full.agg(*aggs).first()
    n = row["n"]
    if not n:
        raise ValueError("no complete rows to fit principal components")
    means = np.array([row[f"m{i}"] for i in range(d)], dtype=float)
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    comps = vectors[:, :k].T.copy()
    for c in comps:
        if c[np.argmax(np.abs(c))] < 0:
            c *= -1.0
    total = float(values.sum())
    shares = [float(v / total) if total > 0 else 0.0 for v in values[:k]]
    return means, comps, shares, n


def pca_scores(rows: DataFrame, means, comps, features: Sequence[str] = FEATURES, keep: Sequence[str] = ("record_id",)):
    """keep columns plus pc1, pc2, ... for rows with no null feature."""
    full = rows.dropna(subset=list(features))
    pcs = []
    for k, comp in enumerate(comps):
        expr = F.lit(0.0)
        for f, m, w in zip(features, means, comp):
            expr = expr + (F.col(f) - F.lit(float(m))) * F.lit(float(w))
        pcs.append(expr.alias(f"pc{k + 1}"))
    return full.select(*keep, *pcs)


def pca_loadings(spark, comps, shares, features: Sequence[str] = FEATURES) -> DataFrame:
    rows = [(f, k + 1, float(comps[k][i]), shares[k]) for k in range(len(comps)) for i, f in enumerate(features)]
    return spark.createDataFrame(rows, "feature string, component int, loading double, explained double")


def decision_grid(model: PipelineModel, projection: DataFrame, means, comps,
                  features: Sequence[str] = FEATURES, size: int = GRID_SIZE, margin: float = GRID_MARGIN) -> DataFrame:
    """size x size grid over the pc1/pc2 range +- margin, mapped back to features and classified."""
    spark = projection.sparkSession
    box = projection.agg(F.min("pc1").alias("a1"), F.max("pc1").alias("b1"),
                         F.min("pc2").alias("a2"), F.max("pc2").alias("b2"))
    step = size - 1
    cells = spark.range(size * size).select(
        (F.col("id") / size).cast("int").alias("i"), (F.col("id") % size).cast("int").alias("j")
    ).crossJoin(F.broadcast(box))
    cells = cells.select(
        "i", "j",
        (F.col("a1") - margin + F.col("i") * ((F.col("b1") - F.col("a1") + 2 * margin) / step)).alias("pc1"),
        (F.col("a2") - margin + F.col("j") * ((F.col("b2") - F.col("a2") + 2 * margin) / step)).alias("pc2"),
    )
    mapped = cells.select(
        "i", "j", "pc1", "pc2",
        *[(F.lit(float(means[d])) + F.col("pc1") * float(comps[0][d]) + F.col("pc2") * float(comps[1][d])).alias(f)
          for d, f in enumerate(features)],
    )
    out = model.transform(mapped)
    prob = vector_to_array(F.col("rf_probability"))
    return out.select("i", "j", "pc1", "pc2", argmax(prob).alias("prediction")).withColumn(
        "is_abnormal", F.col("prediction") != 0
    )


def shap_values(model: PipelineModel, records: DataFrame, background: DataFrame,
                features: Sequence[str] = FEATURES) -> DataFrame:
    """Exact interventional Shapley values of each feature for each class probability.

    records and background carry record_id and the raw feature columns; the
    background's size is checked. Output: record_id, label (class), feature,
    value, base_value.
    """
    rows = background.count()
    if rows == 0 or rows > MAX_BACKGROUND_ROWS:
        raise ValueError(f"the background must hold 1..{MAX_BACKGROUND_ROWS} rows, got {rows}")
    return tree_values.shapley_values(model, records, features, background)
