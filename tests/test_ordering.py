"""Distributed ordinals and ROC areas are exact on more rows than a range sample holds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ecglake.operators import metrics, ordering


def test_ordinals_have_no_gaps_with_extra_columns(spark):
    rows = spark.range(300_000).select((F.xxhash64("id") % 1_000_000_007).alias("key"), "id", F.lit("g").alias("group"), F.sha1(F.col("id").cast("string")).alias("other"))
    got = ordering.ordinal_within(rows, ["group"], ["key", "id"]).agg(
        F.countDistinct("ordinal").alias("distinct"), F.min("ordinal").alias("low"), F.max("ordinal").alias("high")).first()
    assert tuple(got) == (300_000, 1, 300_000)


def test_auc_equals_the_rank_formula(spark):
    rng = np.random.default_rng(1)
    positive = rng.random(100_000) < 0.3
    score = rng.random(100_000) + 0.3 * positive
    path = spark.createDataFrame([(c,) for c in (0,)], "class int")
    scores = spark.createDataFrame(list(zip(positive.tolist(), score.tolist())), "positive boolean, score double").crossJoin(path)
    rank = np.empty(len(score))
    rank[np.argsort(score)] = np.arange(1, len(score) + 1)
    p, n = positive.sum(), (~positive).sum()
    expected = (rank[positive].sum() - p * (p + 1) / 2) / (p * n)
    assert metrics.roc_curves(scores).agg(F.max("auc")).first()[0] == pytest.approx(expected, abs=1e-9)


def test_normal_against_pathological(spark):
    rows = [(i, label, guess, [1.0 if k == guess else 0.0 for k in range(8)])
            for i, (label, guess) in enumerate(zip((0, 0, 7, 7, 7, 5), (0, 3, 0, 7, 5, 5)))]
    scored = spark.createDataFrame(rows, "record_id long, label int, prediction int, probability array<double>")
    got = metrics.normal_vs_pathological(scored).first()
    assert (got.n_normal, got.n_pathological, got.sensitivity, got.specificity) == (2, 4, 0.5, 0.75)
    assert got.specificity_by_class == pytest.approx(5 / 6)
    errors = {r.severity_error: (r.n, r.share) for r in metrics.severity_error_distribution(scored).collect()}
    assert errors == {0: (3, 0.5), -3: (1, pytest.approx(1 / 6)), 7: (1, pytest.approx(1 / 6)), 2: (1, pytest.approx(1 / 6))}
