"""Exact Shapley values of a forest's class probabilities, read off the trees.

A leaf is reached if every feature lies in the leaf's interval. With some
features known and the others not, its share of the prediction is a product or
a mean over those intervals that depends only on which features are known. A
record meets a leaf in one of 2^d ways, by the features that lie inside, and for
each way the Shapley values follow from the leaf's shares alone. They are tabled
per leaf, so a record costs one comparison per leaf and feature; no row is
scored more than once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecglake import session

# Most features that are explained: tables hold 2^d ways per leaf.
MAX_FEATURES = 10

# Table entries and record-leaf pairs held at once inside a task.
_ENTRIES = 2_000_000


@dataclass
class Leaves:
    """All leaves of a forest: bounds per feature (low < x <= high), class probabilities divided by the number of trees,
    and the training weight's share along the path that each feature's splits let through."""

    low: np.ndarray
    high: np.ndarray
    classes: np.ndarray
    passed: np.ndarray


def forest_leaves(spark: SparkSession, model: PipelineModel, n_features: int) -> Leaves:
    """The leaves of the pipeline's forest, read from the node table that the forest is saved as."""
    path = session.new_work_dir(spark, "forest")
    model.stages[-1].write().save(path)
    node = F.col("nodeData")
    table = spark.read.parquet(f"{path}/data").select(
        "treeID", node["id"].alias("id"), node["leftChild"].alias("left"), node["rightChild"].alias("right"), node["impurityStats"].alias("stats"),
        node["split"]["featureIndex"].alias("feature"), F.get(node["split"]["leftCategoriesOrThreshold"], F.lit(0)).alias("cut"),
        node["split"]["numCategories"].alias("categories")).toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")]).combine_chunks()
    tree, left, right, feature, cut, categories = (
        table[name].to_numpy() for name in ("treeID", "left", "right", "feature", "cut", "categories"))
    if ((left >= 0) & (categories >= 0)).any():
        raise ValueError("only splits by thresholds can be explained")
    stats = np.concatenate([c.flatten().to_numpy() for c in table["stats"].chunks]).reshape(len(tree), -1)
    weight = np.maximum(stats.sum(axis=1), 1e-300)
    start = np.searchsorted(tree, tree)
    at = np.unique(start)
    trees = len(at)
    low, high, passed = np.full((len(tree), n_features), -np.inf), np.full((len(tree), n_features), np.inf), np.ones((len(tree), n_features))
    while len(at := at[left[at] >= 0]):
        f, below, above = feature[at], start[at] + left[at], start[at] + right[at]
        for child in (below, above):
            low[child], high[child], passed[child] = low[at], high[at], passed[at]
            passed[child, f] *= stats[child].sum(axis=1) / weight[at]
        high[below, f] = np.minimum(high[at, f], cut[at])
        low[above, f] = np.maximum(low[at, f], cut[at])
        at = np.concatenate([below, above])
    leaf = left < 0
    return Leaves(low[leaf], high[leaf], stats[leaf] / weight[leaf, None] / trees, passed[leaf])


def _inside(x: np.ndarray, leaves: Leaves, part: slice) -> np.ndarray:
    """For each record (rows) and leaf, the set of features inside the leaf's interval, as bits."""
    ways = np.zeros((len(x), len(leaves.low[part])), np.int32)
    for f in range(x.shape[1]):
        value = x[:, f, None]
        ways |= ((leaves.low[part, f] < value) & (value <= leaves.high[part, f])).astype(np.int32) << f
    return ways


def path_shares(leaves: Leaves) -> np.ndarray:
    """Per leaf and set of unknown features: the training weight that their splits let through."""
    sets = np.arange(1 << leaves.low.shape[1])
    shares = np.ones((len(leaves.low), len(sets)))
    for f in range(leaves.low.shape[1]):
        shares *= np.where(sets >> f & 1, leaves.passed[:, f, None], 1.0)
    return shares


def background_shares(leaves: Leaves, background: np.ndarray) -> np.ndarray:
    """Per leaf and set of unknown features: the share of background rows that have them all inside the leaf."""
    d = background.shape[1]
    sets = np.arange(1 << d)
    shares = np.zeros((len(leaves.low), len(sets)))
    for at in range(0, len(leaves.low), 4096):
        part = slice(at, at + 4096)
        ways = _inside(background, leaves, part)
        counts = np.stack([(ways == way).sum(axis=0) for way in sets], axis=1)
        contains = (sets[:, None] & sets) == sets  # row: features inside, column: features asked for
        shares[part] = counts @ contains / len(background)
    return shares


def _weights(d: int) -> np.ndarray:
    """Matrix from a leaf's shares to the values of each feature (last axis) for each way of meeting it."""
    sets = np.arange(1 << d)
    everything = (1 << d) - 1
    out = np.zeros((1 << d, 1 << d, d))
    for known in sets.tolist():
        size = known.bit_count()
        met = (sets & known) == known
        for f in range(d):
            if known >> f & 1:
                out[everything ^ known, met, f] += math.factorial(size - 1) * math.factorial(d - size) / math.factorial(d)
            else:
                out[everything ^ known, met, f] -= math.factorial(size) * math.factorial(d - size - 1) / math.factorial(d)
    return out


def values_of(x: np.ndarray, leaves: Leaves, shares: np.ndarray) -> np.ndarray:
    """Shapley values of records: record, class, feature."""
    d = x.shape[1]
    weights = _weights(d).reshape(1 << d, -1)
    out = np.zeros((len(x), leaves.classes.shape[1], d))
    step = max(1, _ENTRIES // max(len(x), d << d))
    for at in range(0, len(leaves.low), step):
        part = slice(at, at + step)
        table = (shares[part] @ weights).reshape(-1, 1 << d, d)
        ways = _inside(x, leaves, part)
        leaf = np.arange(ways.shape[1])
        for f in range(d):
            out[:, :, f] += table[leaf, ways, f] @ leaves.classes[part]
    return out


def shapley_values(model: PipelineModel, records: DataFrame, features: Sequence[str], background: DataFrame | None = None) -> DataFrame:
    """Value of each feature for each class probability of each record: record_id, label, feature, value, base_value.

    With a background, an unknown feature takes the background rows' values
    (interventional values). Without one, a split on an unknown feature averages
    both branches by the training weight that reached them, so nothing but the
    model is needed. The pipeline's earlier stages are part of what is explained.
    The forest's leaves are broadcast; they are as large as the model.
    """
    if len(features) > MAX_FEATURES:
        raise ValueError(f"at most {MAX_FEATURES} features can be explained")
    spark = records.sparkSession
    session.ship_package(spark)
    leaves = forest_leaves(spark, model, len(features))
    prepare = PipelineModel(stages=model.stages[:-1])
    inputs = lambda rows, *keep: prepare.transform(rows.select(*keep, *features)).select(*keep, vector_to_array("features").alias("x"))
    if background is None:
        shares = path_shares(leaves)
    else:
        shares = background_shares(leaves, np.array([r.x for r in inputs(background).collect()], float))
    base = (shares[:, -1] @ leaves.classes).tolist()
    shared = spark.sparkContext.broadcast((leaves, shares))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = batch.column("x").flatten().to_numpy().reshape(len(batch), -1)
                flat = values_of(x, *shared.value).reshape(-1)
                bounds = pa.array(np.arange(0, len(flat) + 1, len(flat) // len(batch)), pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column("record_id"), pa.ListArray.from_arrays(bounds, pa.array(flat))], ["record_id", "found"])

    d = len(features)
    found = inputs(records, "record_id").mapInArrow(run, "record_id string, found array<double>")
    at = F.col("pos")
    return found.select("record_id", F.posexplode("found").alias("pos", "value")).select(
        "record_id", F.floor(at / d).cast("int").alias("label"), F.get(F.array(*map(F.lit, features)), at % d).alias("feature"),
        "value", F.get(F.array(*map(F.lit, base)), F.floor(at / d)).alias("base_value"))
