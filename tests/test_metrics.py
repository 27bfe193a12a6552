"""Evaluation aggregates on small scored tables with known answers."""

import pytest

from ecglake.operators import metrics


def scored(spark, labels, predictions, probabilities=None):
    k = metrics.NUM_CLASSES
    rows = []
    for i, (y, p) in enumerate(zip(labels, predictions)):
        prob = probabilities[i] if probabilities else [1.0 if c == p else 0.0 for c in range(k)]
        rows.append((f"r{i}", y, p, prob))
    return spark.createDataFrame(rows, "record_id string, label int, prediction int, probability array<double>")


def test_macro_scores_and_clinical_score(spark):
    s = scored(spark, [0, 0, 7, 7], [0, 0, 0, 7])
    r = metrics.macro_scores(s).first()
    assert r.clinical_score == pytest.approx(0.7375)
    assert r.balanced_accuracy == pytest.approx(0.75)
    assert r.macro_precision == pytest.approx((2 / 3 + 1.0) / 2)


def test_critical_error_rate(spark):
    r = metrics.critical_error_rate(scored(spark, [0, 0, 7, 7], [0, 0, 0, 7])).first()
    assert (r.n_critical, r.n_severe, r.n) == (1, 2, 4)
    assert r.share_all == 0.25 and r.share_severe == 0.5


def test_critical_share_of_severe_is_null_without_severe_rows(spark):
    r = metrics.critical_error_rate(scored(spark, [0, 1], [0, 0])).first()
    assert r.n_critical == 0 and r.share_severe is None


def test_confusion_has_every_cell(spark):
    cm = metrics.confusion_matrix(scored(spark, [0, 0, 7, 7], [0, 0, 0, 7]))
    rows = {(r.label, r.prediction): r for r in cm.collect()}
    assert len(rows) == 64
    assert rows[(0, 0)].n == 2 and rows[(7, 0)].n == 1 and rows[(3, 3)].n == 0
    assert rows[(0, 0)].by_column == pytest.approx(2 / 3)
    assert rows[(7, 0)].by_row == pytest.approx(0.5)
    assert rows[(3, 3)].by_row == 0.0


def test_class_report_zero_denominators(spark):
    cm = metrics.confusion_matrix(scored(spark, [0, 0, 7, 7], [0, 0, 0, 7]))
    rep = {r.label: r for r in metrics.class_report(cm).collect()}
    assert rep[0].sensitivity == 1.0 and rep[0].precision == pytest.approx(2 / 3)
    assert rep[7].sensitivity == 0.5 and rep[7].specificity == 1.0
    assert rep[3].f1 == 0.0 and rep[3].support == 0.0


def test_roc_auc_with_tied_scores(spark):
    # Truth 0,0,1,1 for class 1 with scores 0.1, 0.5, 0.5, 0.9 gives AUC 0.875.
    probs = [[0.9, 0.1] + [0.0] * 6, [0.5, 0.5] + [0.0] * 6, [0.5, 0.5] + [0.0] * 6, [0.1, 0.9] + [0.0] * 6]
    s = scored(spark, [0, 0, 1, 1], [0, 0, 1, 1], probs)
    roc = metrics.roc_one_vs_rest(s)
    auc = {r.label: r.auc for r in roc.select("label", "auc").distinct().collect()}
    assert auc[1] == pytest.approx(0.875)
    pts = [(r.point, r.fpr, r.tpr) for r in roc.where("label = 1").orderBy("point").collect()]
    assert pts[0] == (0, 0.0, 0.0) and pts[-1][1:] == (1.0, 1.0)
    assert 2 not in auc


def test_accuracy_summary_omits_empty_classes(spark):
    acc = metrics.accuracy_summary(scored(spark, [0, 0, 7, 7], [0, 0, 0, 7])).collect()
    got = {r.label: (r.n, r.accuracy) for r in acc}
    assert got == {None: (4, 0.75), 0: (2, 1.0), 7: (2, 0.5)}


def test_a_ninth_class_is_counted(spark):
    """Made-up scores of a taxonomy with nine groups."""
    sure = lambda c: [1.0 if i == c else 0.0 for i in range(9)]
    s = scored(spark, [0, 8, 8], [0, 8, 0], [sure(0), sure(8), sure(0)])
    cm = metrics.confusion_matrix(s).collect()
    assert len(cm) == 81 and sum(r.n for r in cm) == 3
    assert {r.label: r.auc for r in metrics.roc_one_vs_rest(s).collect()} == {0: 0.75, 8: 0.75}


def test_cohorts_side_by_side(spark):
    """One cohort is predicted without fault, one always wrong; a record in both counts in both, an empty cohort is null."""
    p = lambda c: [0.9 if k == c else 0.1 / 7 for k in range(8)]
    rows = [("a", 0, 0, p(0)), ("b", 7, 7, p(7)), ("c", 0, 7, p(7)), ("d", 7, 0, p(0))]
    scored = spark.createDataFrame(rows, "record_id string, label int, prediction int, probability array<double>")
    lists = spark.createDataFrame([("a", "x"), ("b", "x"), ("b", "x"), ("c", "y"), ("d", "y")], "record_id string, cohort string")
    got = {(r.scope, r.metric): (r.x, r.y, r.z) for r in metrics.compare_cohorts(scored, lists, ("x", "y", "z")).collect()}
    assert len(got) == 6 and all(v[2] is None for v in got.values())
    assert got["normal_vs_pathological", "sensitivity"][:2] == (1.0, 0.0)
    assert got["normal_vs_pathological", "auc"][:2] == (1.0, 0.0) and got["overall", "auc"][:2] == (1.0, 0.0)
    assert got["overall", "sensitivity"][:2] == (0.25, 0.0)
