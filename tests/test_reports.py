"""Reports and feature tables on small hand-made tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ecglake.operators import explain, features, forest, metrics, sampling, signals
from ecglake.plans import training

NAMES = ("median_hr", "age")


def scored(spark, rows):
    return spark.createDataFrame(rows, "record_id string, label int, prediction int, probability array<double>")


@pytest.fixture(scope="module")
def classes(spark):
    return spark.createDataFrame([(0, "Normal", 1), (1, "Mild", 2), (2, "Severe", 3)], "label int, diagnosis_label string, position int")


@pytest.fixture(scope="module")
def scores(spark):
    return scored(spark, [
        ("a", 0, 0, [0.8, 0.1, 0.1]), ("b", 0, 1, [0.3, 0.5, 0.2]), ("c", 1, 1, [0.2, 0.6, 0.2]),
        ("d", 2, 1, [0.1, 0.5, 0.4]), ("e", 2, 2, [0.1, 0.2, 0.7]), ("f", 1, 0, [0.5, 0.4, 0.1])])


def test_columns_are_aligned_to_a_model(spark):
    df = spark.createDataFrame([("a", " 63 ", float("nan"), 5), ("b", "old", 71.5, 6)], "record_id string, age string, median_hr double, extra int")
    rows = features.align_features(df, ("median_hr", "max_hr", "age")).orderBy("record_id").collect()
    assert [tuple(r) for r in rows] == [("a", None, None, 63.0), ("b", 71.5, None, None)]
    assert rows[0].__fields__ == ["record_id", "median_hr", "max_hr", "age"]
    kept = features.coerce_numeric(df, ("age", "median_hr")).orderBy("record_id").collect()
    assert [tuple(r) for r in kept] == [("a", 63.0, None, 5), ("b", None, 71.5, 6)]


def test_feature_families_and_patients_without_a_signal(spark):
    hr = spark.createDataFrame([("a", 60.0, 61.0, 1.0, 55.0, 70.0)],
                               "record_id string, median_hr double, mean_hr double, std_hr double, min_hr double, max_hr double")
    patients = spark.createDataFrame([("a", "50"), ("b", "1e2"), ("c", None)], "record_id string, age string")
    assert tuple(features.feature_table(hr, patients).first()) == ("a", 60.0, 61.0, 1.0, 55.0, 70.0, 50.0)
    assert features.feature_table(hr, patients, ("age",)).columns == ["record_id", "age"]
    assert "age" not in features.feature_table(hr, patients, ("hr_metrics",)).columns
    attached = {r.record_id: r for r in features.attach_features(patients, hr).collect()}
    assert attached["a"].max_hr == 70.0 and attached["b"].age == 100.0
    assert attached["b"].max_hr is None and attached["c"].age is None


def test_samples_of_records(spark):
    leads = spark.createDataFrame([("a", "II", [1, 2]), ("a", "ii", [3]), ("b", "I", [4])], "record_id string, lead string, samples array<short>")
    assert [tuple(r) for r in signals.select_lead(leads).collect()] == [("a", "II", [1, 2])]
    ids = spark.createDataFrame([(f"r{i:02d}",) for i in range(25, 0, -1)], "record_id string")
    assert sorted(r.record_id for r in signals.limit_records(ids, 3).collect()) == ["r01", "r02", "r03"]
    assert signals.limit_records(ids, None).count() == 25
    every_tenth = signals.record_ordinals(ids.union(ids)).where("ordinal % 10 = 0").collect()
    assert sorted(r.record_id for r in every_tenth) == ["r10", "r20"]


def test_scaled_columns_have_mean_zero_and_unit_spread(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0), ("b", 2.0, 5.0), ("c", 6.0, 5.0)], "record_id string, median_hr double, age double")
    scaled = sampling.apply_scale(df, sampling.scale_stats(df, NAMES)).orderBy("record_id").collect()
    values = np.array([1.0, 2.0, 6.0])
    assert [r.median_hr for r in scaled] == pytest.approx(list((values - 3) / values.std()))
    assert [r.age for r in scaled] == [0.0, 0.0, 0.0]


def test_outcomes_name_classes_and_errors(scores, classes):
    found = {r.record_id: r for r in metrics.prediction_outcomes(scores, classes).collect()}
    assert (found["d"].true_label, found["d"].predicted_label) == ("Severe", "Mild")
    assert (found["d"].correct, found["d"].severity_error, found["b"].severity_error) == (0, 1, -1)
    ranks = {(r.record_id, r.diagnosis_label): (r.probability, r.rank) for r in metrics.class_probabilities(scores, classes).collect()}
    assert len(ranks) == 18 and ranks["a", "Severe"] == (0.1, 1) and ranks["a", "Normal"] == (0.8, 3)


def test_bands_change_at_three_and_five(spark):
    rows = spark.range(8).coalesce(1).select(metrics.severity_band(F.col("id")).alias("band")).collect()
    assert [r.band for r in rows] == ["green"] * 3 + ["orange"] * 2 + ["red"] * 3


def test_accuracy_by_age_leaves_out_unknown_ages(spark, scores):
    bands = spark.createDataFrame([("a", "<40"), ("b", "<40"), ("c", ">65"), ("d", None)], "record_id string, age_band string")
    assert {r.age_band: (r.n, r.accuracy) for r in metrics.accuracy_by_age(scores, bands).collect()} == {"<40": (2, 0.5), ">65": (1, 1.0)}


def test_averages_of_a_class_report(spark):
    rows = [("none", 0, 1.0, 0.5, 0.4, 3.0), ("none", 1, 0.5, 1.0, 0.8, 1.0)]
    report = spark.createDataFrame(rows, "normalize string, label int, sensitivity double, specificity double, f1 double, support double")
    found = {r.average: (r.sensitivity, r.specificity, r.f1) for r in metrics.report_averages(report).collect()}
    assert found["macro"] == pytest.approx((0.75, 0.75, 0.6)) and found["weighted"] == pytest.approx((0.875, 0.625, 0.5))


def test_auc_against_normal_counts_ordered_pairs(scores):
    rows = scores.collect()
    found = {r.label: r.auc for r in metrics.roc_one_vs_normal(scores).collect()}
    assert set(found) == {1, 2}
    for c in (1, 2):
        own, normal = ([r.probability[c] for r in rows if r.label == k] for k in (c, 0))
        wins = [1.0 if x > y else 0.5 if x == y else 0.0 for x in own for y in normal]
        assert found[c] == pytest.approx(sum(wins) / len(wins))


def test_validation_report_states_counts_and_shares(scores, classes):
    found = {(r.section, r.name): r.value for r in training.validation_summary(scores, classes).collect()}
    assert found["size", "n"] == "6" and found["overall", "accuracy"] == "0.5000"
    assert found["class", "Severe"] == "0.5000 (n=2)" and found["critical", "count"] == "0 (0.0%)"


def test_tuning_reports(spark):
    rows = [(0, 100, None, 2, "balanced", "clinical_score", 0.5, 0.1), (1, 100, 10, 2, "balanced", "clinical_score", 0.7, 0.3),
            (2, 200, 10, 2, "balanced", "clinical_score", 0.7, 0.1), (2, 200, 10, 2, "balanced", "accuracy", 0.9, 0.1)]
    grid = spark.createDataFrame(rows, "candidate int, n_estimators int, max_depth int, min_samples_split int, class_weight string, "
                                       "metric string, mean_test double, std_test double")
    best = training.best_candidate(grid).first()
    assert (best.n_estimators, best.max_depth, best.mean_test) == (100, 10, 0.7)
    found = {(r.parameter, r.value): (r.mean_score, r.mean_std) for r in training.param_performance(grid).collect()}
    assert found["max_depth", "None"] == (0.5, 0.1) and found["max_depth", "10"] == pytest.approx((0.7, 0.2))
    assert found["n_estimators", "100"] == pytest.approx((0.6, 0.2))


def test_model_report_and_rankings(spark):
    cv = spark.createDataFrame([(f, side, "accuracy", v) for f, v in enumerate((0.5, 0.7, 0.9)) for side in ("test", "train")],
                               "fold int, side string, metric string, value double")
    row = training.cv_summary(cv).where("side = 'test'").first()
    assert (row["mean"], row["std"], row["min"], row["median"], row["max"]) == (0.7, 0.1633, 0.5, 0.7, 0.9)
    drawn = spark.createDataFrame([(0, "age", 0.5), (1, "age", 0.7), (0, "median_hr", 0.5), (1, "median_hr", 0.3)],
                                  "replicate int, feature string, importance double")
    assert [(r["rank"], r.feature) for r in training.importance_ranking(drawn).collect()] == [(1, "age"), (2, "median_hr")]
    report = training.model_summary(spark, {"max_depth": None}, NAMES, training.importance_stability(drawn, NAMES), cv)
    found = {(r.section, r.name): r.value for r in report.collect()}
    assert found["config", "max_depth"] == "None" and found["config", "features"] == "median_hr,age"
    assert found["importance", "1. age"] == "0.6000 ± 0.1000" and found["cv", "accuracy"] == "0.7000 ± 0.1633"


@pytest.fixture(scope="module")
def learnable(spark):
    """Two features that tell three classes apart."""
    rng = np.random.default_rng(4)
    rows = [(f"r{i:03d}", float(50 + 20 * (i % 3) + rng.normal()), float(30 + 15 * (i % 3) + rng.normal()), i % 3, i // 3 % 5) for i in range(90)]
    return spark.createDataFrame(rows, "record_id string, median_hr double, age double, label int, fold int")


def test_components_equal_a_singular_value_decomposition(spark, learnable):
    means, comps, shares, n = explain.pca_fit(learnable, NAMES)
    x = np.array([[r.median_hr, r.age] for r in learnable.orderBy("record_id").collect()])
    _, sizes, axes = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    assert n == 90 and shares == pytest.approx(list(sizes ** 2 / (sizes ** 2).sum()))
    assert np.abs(np.array(comps) @ axes.T) == pytest.approx(np.eye(2), abs=1e-8)
    placed = explain.pca_scores(learnable, means, comps, NAMES).orderBy("record_id").collect()
    assert np.array([[r.pc1, r.pc2] for r in placed]) == pytest.approx((x - x.mean(axis=0)) @ np.array(comps).T)
    loadings = {(r.feature, r.component): r.loading for r in explain.pca_loadings(spark, comps, shares, NAMES).collect()}
    assert loadings["age", 2] == comps[1][1]


def test_the_decision_grid_classifies_places_of_known_records(learnable):
    model = forest.fit(learnable, NAMES, k=3, n_estimators=10)
    means, comps, _, _ = explain.pca_fit(learnable, NAMES)
    placed = explain.pca_scores(learnable, means, comps, NAMES, ("record_id", "label"))
    grid = explain.decision_grid(model, placed, means, comps, NAMES, size=25, margin=1.0).collect()
    assert len(grid) == 625 and len({(r.i, r.j) for r in grid}) == 625
    records = placed.collect()
    assert min(r.pc1 for r in grid) == pytest.approx(min(r.pc1 for r in records) - 1)
    nearest = [min(grid, key=lambda g: (g.pc1 - r.pc1) ** 2 + (g.pc2 - r.pc2) ** 2).prediction == r.label for r in records]
    assert np.mean(nearest) > 0.9


def test_each_fold_tests_the_records_it_did_not_train_on(learnable):
    setting = training.forest_settings({"n_estimators": 5})
    rows = training.fold_scores(learnable, [setting], NAMES, k=3).collect()
    fold = {r.record_id: r.fold for r in learnable.collect()}
    assert len(rows) == 5 * 90
    assert all((r.side == "test") == (fold[r.record_id] == r.fold) for r in rows)
    tested = [r.prediction == r.label for r in rows if r.side == "test"]
    assert len(tested) == 90 and np.mean(tested) > 0.9
