"""Cohort profiles on hand-made feature tables."""

import math
import random
import statistics

import numpy as np
import pytest

from ecglake.operators import quantiles, sampling

FEATURES = ("median_hr", "mean_hr")


def table(spark, rows):
    return spark.createDataFrame(rows, "record_id string, median_hr double, mean_hr double, diagnosis_label string")


def test_class_weights_balance(spark):
    df = spark.createDataFrame([("a", 0), ("b", 0), ("c", 0), ("d", 1)], "record_id string, label int")
    w = {r.label: r.weight for r in sampling.class_weights(df).collect()}
    assert w[0] == pytest.approx(2 / 3) and w[1] == pytest.approx(2.0)


def test_split_and_folds_are_stratified_and_order_free(spark):
    rows = [(f"r{i:03d}", c) for c, n in ((0, 37), (3, 11), (5, 2), (7, 1)) for i in range(c * 100, c * 100 + n)]
    df = spark.createDataFrame(rows, "record_id string, label int")
    split = {r.record_id: r.side for r in sampling.stratified_split(df).collect()}
    shuffled = spark.createDataFrame(list(reversed(rows)), "record_id string, label int").repartition(5)
    assert {r.record_id: r.side for r in sampling.stratified_split(shuffled).collect()} == split
    n = len(rows)
    test = [rid for rid, side in split.items() if side == "test"]
    assert len(test) == -(-n * 2 // 10)
    for c, size in ((0, 37), (3, 11), (5, 2), (7, 1)):
        in_test = sum(1 for rid in test if dict(rows)[rid] == c)
        assert abs(in_test - 0.2 * size) <= 1
    folds = sampling.stratified_folds(df).groupBy("fold").count().collect()
    sizes = sorted(r["count"] for r in folds)
    assert len(sizes) == 5 and sizes[-1] - sizes[0] <= 1
    per_class = sampling.stratified_folds(df).groupBy("label", "fold").count().collect()
    by_class = {}
    for r in per_class:
        by_class.setdefault(r.label, []).append(r["count"])
    assert all(max(v) - min(v) <= 1 for c, v in by_class.items() if len(v) == 5)


def test_bootstrap_draws_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(f"r{i}",) for i in range(30)], "record_id string")
    a = sorted(sampling.bootstrap_sample(df, replicates=3).collect())
    b = sorted(sampling.bootstrap_sample(df.repartition(7), replicates=3).collect())
    assert a == b and len(a) == 90
    reps = {}
    for r in a:
        reps.setdefault(r.replicate, []).append(r.record_id)
    assert reps[0] != reps[1]


def test_quantiles_with_a_value_that_most_rows_share(spark):
    rng = random.Random(11)
    groups = {"hot": [7.0] * 700 + [rng.uniform(0, 20) for _ in range(300)], "one": [3.5], "two": [1.0, 4.0], "none": [None]}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v double").repartition(5)
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {(r.g, r.p): r.quantile for r in quantiles.exact_quantiles(df, ["g"], "v", probs).collect()}
    assert len(got) == 3 * len(probs)
    for g in ("hot", "one", "two"):
        for p in probs:
            assert got[g, p] == pytest.approx(float(np.quantile(groups[g], p)), abs=1e-12)
