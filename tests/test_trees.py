"""Forests whose trees grow inside tasks (all rows are made up for the tests)."""

import numpy as np
import pytest

from ecglake.operators import forest, trees
from ecglake.plans import training

NAMES = ("a", "b")


def noisy(n, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 40, (n, 2)).astype(float)
    return x, (x[:, 0] + rng.normal(0, 12, n) > 20).astype(np.int64)


@pytest.fixture(scope="module")
def labelled(spark):
    x, y = noisy(300)
    return spark.createDataFrame([(f"r{i}", float(a), float(b), int(c), i % 5) for i, ((a, b), c) in enumerate(zip(x, y))],
                                 "record_id string, a double, b double, label int, fold int").localCheckpoint()


def test_the_first_split_is_the_best_of_all():
    x, y = noisy(60)
    weights = np.array([1.0, 2.5])
    g = trees.grow(x, y, weights, trees.Batch(0, 4, 5, 1, 3, 2, 42))
    times = np.random.default_rng([42, 4]).poisson(1.0, 60)

    def impurity(part):
        w = np.bincount(y[part], weights=times[part], minlength=2) * weights
        return w.sum() - (w ** 2).sum() / w.sum()

    every = np.ones(60, bool)
    gains = {}
    for f in range(2):
        for cut in np.arange(0.5, 39):
            low = x[:, f] <= cut
            if times[low].sum() >= 3 and times[~low].sum() >= 3:
                gains[f, cut] = impurity(every) - impurity(low) - impurity(~low)
    assert gains[g.feature[0], np.floor(g.threshold[0]) + 0.5] == pytest.approx(max(gains.values()))
    assert g.gain[0] * g.stats[0].sum() == pytest.approx(max(gains.values()))


def test_a_tree_does_not_depend_on_its_batch():
    x, y = noisy(200)
    many = trees.grow(x, y, np.ones(2), trees.Batch(0, 0, 6, 30, 1, 1, 42))
    one = trees.grow(x, y, np.ones(2), trees.Batch(0, 3, 4, 30, 1, 1, 42))
    own = many.tree == 3
    assert np.array_equal(one.threshold, many.threshold[own]) and np.array_equal(one.counts, many.counts[own])


def test_votes_are_the_saved_models_probabilities(labelled):
    settings = training.forest_settings({"n_estimators": 12})
    scored = training.fold_scores(labelled, [settings], NAMES, weighted=False, k=2).where("fold = 0").collect()
    model = forest.fit(labelled.where("fold != 0"), NAMES, weighted=False, k=2, n_estimators=12)
    expected = {r.record_id: r for r in forest.probabilities(model, labelled).collect()}
    assert len(scored) == len(expected) == 300
    for r in scored:
        assert r.probability == pytest.approx(expected[r.record_id].probability, abs=1e-9)


def test_settings_share_trees_and_keep_their_own_scores(labelled):
    small, large = (training.forest_settings({"n_estimators": n}) for n in (3, 12))
    alone = training.fold_scores(labelled, [small], NAMES, k=2).collect()
    both = training.fold_scores(labelled, [large, small], NAMES, k=2).where("setting = 1").collect()
    key = lambda r: (r.fold, r.record_id)
    for a, b in zip(sorted(alone, key=key), sorted(both, key=key), strict=True):
        assert a.probability == pytest.approx(b.probability, abs=1e-9) and a.side == b.side


def test_tables_too_large_for_a_task_are_fitted_too(labelled, monkeypatch):
    monkeypatch.setattr(trees, "MOST_ROWS", 100)
    model = forest.fit(labelled, NAMES, k=2, n_estimators=5)
    assert np.mean([r.prediction == r.label for r in forest.probabilities(model, labelled).collect()]) > 0.8
    scored = training.fold_scores(labelled, [training.forest_settings({"n_estimators": 2})], NAMES, k=2)
    assert scored.count() == 5 * 300
