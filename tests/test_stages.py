"""Pipeline stages: the taxonomy-carrying labeler and the clinical-score evaluator."""

import math
import tempfile

import pytest

from ecglake.operators.stages import ClinicalScoreEvaluator, SeverityLabeler, WaveformFeatures
from ecglake.schemas import HR_FEATURES

# A made-up three-group taxonomy for the test.
TAXONOMY = [["111", "Severe", 2, 0], ["222", "Mild", 1, 1], ["333", "Others", 0, 2], ["444", "Mild", 1, 1]]


def test_labeler_picks_most_severe_and_survives_save(spark):
    df = spark.createDataFrame(
        [("a", ["222", " 111 "]), ("b", ["999"]), ("c", []), ("d", None), ("e", ["444", "999"])],
        "record_id string, diagnosis_code array<string>")
    stage = SeverityLabeler(taxonomy=TAXONOMY)
    path = tempfile.mkdtemp(prefix="ecglake-stage-test-") + "/labeler"
    stage.save(path)
    loaded = SeverityLabeler.load(path)
    for s in (stage, loaded):
        got = {r.record_id: (r.diagnosis_label, r.label) for r in s.transform(df).collect()}
        assert got == {"a": ("Severe", 2), "b": ("Others", 0), "c": ("Others", 0), "d": ("Others", 0), "e": ("Mild", 1)}


def test_clinical_score_evaluator(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (7, 0), (7, 7)], "label int, prediction int")
    ev = ClinicalScoreEvaluator()
    assert ev.evaluate(df) == pytest.approx(0.7375)
    assert ev.isLargerBetter()


def test_waveform_features_are_saved_with_their_settings(spark):
    """A made-up lead with a beat every 0.8 s, and one that is too short; 400 samples a second."""
    lead = [1000.0 * math.exp(-(((i % 320) - 160) / 5) ** 2) for i in range(4000)]
    df = spark.createDataFrame([("a", lead, " 61 "), ("b", [1.0, 2.0], "unknown"), ("c", None, None)], "record_id string, samples array<double>, age string")
    stage = WaveformFeatures(samplingRate=400)
    path = tempfile.mkdtemp(prefix="ecglake-stage-test-") + "/features"
    stage.save(path)
    for s in (stage, WaveformFeatures.load(path)):
        got = {r.record_id: r for r in s.transform(df).collect()}
        assert got["a"].median_hr == pytest.approx(75) and got["a"].std_hr < 1 and got["a"].age == 61
        assert all(got[k][f] is None for k in "bc" for f in s.feature_names())
    rates = WaveformFeatures(families=["hr_metrics"])
    assert rates.feature_names() == HR_FEATURES and rates.transform(df).where("record_id = 'a'").first().age == " 61 "
