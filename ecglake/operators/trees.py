"""Many trees at once: forests over training tables that fit into a task's memory.

A forest over thousands of records has about a million nodes, nearly all of them
with a handful of rows. Growing them level by level with statistics gathered
from every task costs far more than the rows do. Here Spark deals each batch of
trees its training rows, and a task grows the batch on its own. A tree depends
on its rows, its number and the seed alone, so smaller forests of equal settings
are the first trees of larger ones. Larger training tables are left to MLlib.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecglake import session

# Most training rows of a forest whose trees grow inside tasks.
MOST_ROWS = 500_000

# Trees of a task, and the rows of all trees that are grown together there.
BATCH = 10
_ROWS_AT_ONCE = 500_000

# Votes are summed up as whole numbers of this size, so that their order doesn't matter.
VOTE = 2.0 ** -40

# Least decrease of impurity that counts as one.
_LEAST_GAIN = 1e-12

NODES = ("tree int, id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, gain double, "
         "leftChild int, rightChild int, featureIndex int, threshold double")


@dataclass(frozen=True)
class Batch:
    """Trees first to last (excluded) of a forest over the rows of one `source`."""

    source: int
    first: int
    last: int
    depth: int
    min_rows: int
    tried: int
    seed: int


@dataclass
class Grown:
    """Nodes of several trees, level by level; a node's right child follows its left one, and leaves have none (-1)."""

    tree: np.ndarray
    counts: np.ndarray
    stats: np.ndarray
    gain: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray


def _best_splits(key, value, label, times, nodes, counts, weights, min_rows):
    """Per node the greatest decrease of Gini impurity along one feature and the values on both sides of that split."""
    order = np.argsort(key * (value.max() + 1) + value, kind="stable")
    key, value = key[order], value[order]
    seen = np.zeros((len(key), len(weights)), np.int64)
    seen[np.arange(len(key)), label[order]] = times[order]
    seen = seen.cumsum(axis=0)
    ends = np.searchsorted(key, np.arange(nodes), "right")
    before = np.vstack([np.zeros((1, len(weights)), np.int64), seen])[np.r_[0, ends[:-1]]]
    at = np.flatnonzero((key[1:] == key[:-1]) & (value[1:] != value[:-1]))
    lower = seen[at] - before[key[at]]
    upper = counts[key[at]] - lower
    enough = (lower.sum(axis=1) >= min_rows) & (upper.sum(axis=1) >= min_rows)
    at, lower, upper = at[enough], lower[enough] * weights, upper[enough] * weights
    gain, low, high = np.zeros(nodes), np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)
    if len(at):
        whole, node = lower + upper, key[at]
        purity = lambda w: (w * w).sum(axis=1) / w.sum(axis=1)
        gains = (purity(lower) + purity(upper) - purity(whole)) / whole.sum(axis=1)
        best = np.lexsort((-gains, node))
        best = best[np.r_[True, node[best][1:] != node[best][:-1]]]
        gain[node[best]], low[node[best]], high[node[best]] = gains[best], value[at[best]], value[at[best] + 1]
    return gain, low, high


def grow(x: np.ndarray, label: np.ndarray, weights: np.ndarray, batch: Batch) -> Grown:
    """Trees of a batch over the same rows, each on its own draw with replacement; weights are per class."""
    k, d = len(weights), x.shape[1]
    kinds = [np.unique(x[:, f], return_inverse=True) for f in range(d)]
    ranks = np.stack([inverse for _, inverse in kinds], axis=1)
    chance = [np.random.default_rng([batch.seed, t]) for t in range(batch.first, batch.last)]
    draws = np.stack([c.poisson(1.0, len(x)) for c in chance])
    node, row = np.nonzero(draws)
    times = draws[node, row]
    tree = np.arange(len(chance))
    levels, made = [], 0
    for depth in range(batch.depth + 1):
        m = len(tree)
        counts = np.bincount(node * k + label[row], weights=times, minlength=m * k).reshape(m, k).astype(np.int64)
        gain, feature, threshold = np.zeros(m), np.full(m, -1), np.zeros(m)
        mixed = (counts > 0).sum(axis=1) > 1
        if depth < batch.depth and mixed.any():
            sizes = np.bincount(tree, minlength=len(chance))
            tried = np.concatenate([c.random((n, d)) for c, n in zip(chance, sizes)]).argsort(axis=1)[:, :batch.tried]
            keep = mixed[node]
            node, row, times = node[keep], row[keep], times[keep]
            for f in tried.T:
                found, low, high = _best_splits(node, ranks[row, f[node]], label[row], times, m, counts, weights, batch.min_rows)
                for at in np.unique(f):
                    better = (f == at) & (found > np.maximum(gain, _LEAST_GAIN))
                    below, above = kinds[at][0][low[better]], kinds[at][0][high[better]]
                    middle = below + (above - below) / 2
                    threshold[better] = np.where(middle < above, middle, below)
                    gain[better], feature[better] = found[better], at
        split = feature >= 0
        left = np.where(split, made + m + 2 * (np.cumsum(split) - 1), -1)
        levels.append(Grown(tree, counts, counts * weights, gain, feature, threshold, left))
        if not split.any():
            break
        keep = split[node]
        node, row, times = node[keep], row[keep], times[keep]
        right = ~(x[row, feature[node]] <= threshold[node])
        node = left[node] - made - m + right
        made, tree = made + m, np.repeat(tree[split], 2)
    return _merged(Grown(*(np.concatenate([getattr(level, name) for level in levels]) for name in Grown.__dataclass_fields__)),
                   [len(level.tree) for level in levels])


def _merged(g: Grown, sizes: Sequence[int]) -> Grown:
    """Without splits between two leaves of equal prediction, as MLlib's forests have none."""
    predicted = g.stats.argmax(axis=1)
    ends = np.cumsum(sizes)
    for start, end in reversed(list(zip(ends - sizes, ends))):
        at = start + np.flatnonzero(g.left[start:end] >= 0)
        child = g.left[at]
        alike = (g.left[child] < 0) & (g.left[child + 1] < 0) & (predicted[child] == predicted[child + 1])
        g.left[at[alike]] = g.feature[at[alike]] = -1
    reached = np.arange(len(g.left)) < sizes[0]
    for start, end in zip(ends - sizes, ends):
        child = g.left[start:end][reached[start:end] & (g.left[start:end] >= 0)]
        reached[child] = reached[child + 1] = True
    place = np.cumsum(reached) - 1
    g.left = np.where(g.left >= 0, place[g.left], -1)
    return Grown(*(getattr(g, name)[reached] for name in Grown.__dataclass_fields__))


def votes(g: Grown, x: np.ndarray) -> np.ndarray:
    """Sum over the trees of the class shares in each row's leaf."""
    shares = g.stats / np.maximum(g.stats.sum(axis=1, keepdims=True), 1e-300)
    total = np.zeros((len(x), shares.shape[1]))
    for root in range(g.tree.max() + 1):
        at, rows = np.full(len(x), root), np.arange(len(x))
        while len(rows := rows[g.left[at[rows]] >= 0]):
            now = at[rows]
            at[rows] = g.left[now] + ~(x[rows, g.feature[now]] <= g.threshold[now])
        total += shares[at]
    return total


def importances(g: Grown, d: int) -> np.ndarray:
    """Sum over the trees of each feature's share in the decrease of impurity."""
    trees, split = g.tree.max() + 1, g.left >= 0
    gains = np.bincount(g.tree[split] * d + g.feature[split], weights=(g.gain * g.stats.sum(axis=1))[split], minlength=trees * d).reshape(trees, d)
    return (gains / np.maximum(gains.sum(axis=1, keepdims=True), 1e-300)).sum(axis=0)


def node_table(g: Grown, first: int) -> pa.Table:
    """The nodes as the columns of NODES, numbered within each tree."""
    order = np.argsort(g.tree, kind="stable")
    starts = np.searchsorted(g.tree[order], np.arange(g.tree.max() + 1))
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order)) - starts[g.tree[order]]
    split = g.left >= 0
    total = g.stats.sum(axis=1)
    child = lambda step: np.where(split, number[g.left + step * split], -1)
    bounds = pa.array(np.arange(len(order) + 1) * g.stats.shape[1], pa.int32())
    columns = [
        first + g.tree, number, g.stats.argmax(axis=1).astype(float), 1 - (g.stats ** 2).sum(axis=1) / np.maximum(total, 1e-300) ** 2,
        pa.ListArray.from_arrays(bounds, pa.array(g.stats.reshape(-1))), g.counts.sum(axis=1), np.where(split, g.gain, -1.0),
        child(0), child(1), g.feature, g.threshold]
    types = [pa.int32(), pa.int32(), pa.float64(), pa.float64(), None, pa.int64(), pa.float64(), pa.int32(), pa.int32(), pa.int32(), pa.float64()]
    names = [column.split()[0] for column in NODES.split(", ")]
    return pa.table([c if t is None else pa.array(c, t) for c, t in zip(columns, types)], names=names)


def batches(source: int, trees: Sequence[int], size: int = BATCH, **settings) -> list[Batch]:
    """Batches that together make forests of each of the given numbers of trees."""
    cuts = sorted({*range(0, max(trees), size), *trees})
    return [Batch(source, first, last, **settings) for first, last in zip(cuts, cuts[1:])]


def over_batches(rows: DataFrame, work: Sequence[Batch], k: int, result: Callable, schema: str) -> DataFrame:
    """What `result` tells of each batch's trees, grown in a task per batch.

    rows carry source, label, features and, for training rows, their class's
    weight; rows without a weight are only scored, and known by `row`.
    `result(grown, batch, number, x, row)` returns an Arrow table of the schema, where x and
    row are those of the scored rows.
    """
    spark = rows.sparkSession
    session.ship_package(spark)
    work = list(work)
    sources = spark.createDataFrame([(n, b.source) for n, b in enumerate(work)], "batch int, source int")
    others = [F.col("row") if "row" in rows.columns else F.lit(None).cast("long").alias("row")]
    narrow = rows.select("source", F.col("label").cast("int").alias("label"), "weight", vector_to_array("features").alias("x"), *others)

    def run(arrived: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in arrived if len(b)]
        if not held:
            return
        table = pa.Table.from_batches(held)
        number = table["batch"].to_numpy()
        for n in np.unique(number).tolist():
            own = table.filter(pa.array(number == n)).combine_chunks()
            x = np.concatenate([c.flatten().to_numpy() for c in own["x"].chunks]).reshape(len(own), -1)
            weight = own["weight"].to_numpy()
            trains = ~np.isnan(weight)
            known, label, weight = x[trains], own["label"].to_numpy()[trains].astype(np.int64), weight[trains]
            order = np.lexsort((*known.T, label))
            per_class = np.ones(k)
            per_class[label] = weight
            scored = x[~trains], own.filter(pa.array(~trains))["row"].to_numpy()
            step = max(1, _ROWS_AT_ONCE // max(1, len(known)))
            for first in range(work[n].first, work[n].last, step):
                part = Batch(**{**vars(work[n]), "first": first, "last": min(first + step, work[n].last)})
                yield from result(grow(known[order], label[order], per_class, part), part, n, *scored).to_batches()

    return narrow.join(F.broadcast(sources), "source").repartitionById(len(work), "batch").mapInArrow(run, schema)
