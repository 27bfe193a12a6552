"""Importance stability reports from bootstrap importances."""

import pytest

from ecglake.plans import training


def importances(spark, reps):
    rows = [(r, f, v) for r, vals in enumerate(reps) for f, v in zip(("a", "b", "c"), vals)]
    return spark.createDataFrame(rows, "replicate int, feature string, importance double")


def test_rank_stability_example(spark):
    r = training.rank_stability(importances(spark, [(0.3, 0.5, 0.2), (0.2, 0.5, 0.3)]), ("a", "b", "c")).first()
    assert r.argsort_tau == pytest.approx(-1.0)
    assert r.rank_tau == pytest.approx(1 / 3)
    assert r.n_replicates == 2


def test_importance_stability_grades_and_ranks(spark):
    df = importances(spark, [(0.5, 0.3, 0.2), (0.5, 0.1, 0.4), (0.5, 0.2, 0.3)])
    rows = {r.feature: r for r in training.importance_stability(df, ("a", "b", "c")).collect()}
    assert rows["a"].rank == 1 and rows["a"].std == 0.0 and rows["a"].stability == "high"
    assert rows["b"].mean == pytest.approx(0.2) and rows["c"].mean == pytest.approx(0.3)
    assert rows["c"].rank == 2 and rows["b"].rank == 3
    assert rows["b"].cv == pytest.approx(rows["b"].std / (0.2 + 1e-10))
    assert rows["b"].stability == "medium"
